"""Build each document's set of word n-grams (shingles), ordered by ascending corpus frequency.

Counting every shingle in a corpus is the largest shuffle of a similarity join, so it is limited to a few bytes per
shingle. Documents are hash-partitioned into slices. Each slice sends its pre-aggregated, packed shingle counts to the
buckets that own their hash ranges, and receives the corpus-wide counts in the same order. Even a very frequent shingle
is sent only once per slice, which avoids skewed buckets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack,
    prepare_workers,
    concat_ranges,
    run_start_mask,
    unpack,
    schema_with_doc_id,
)
from cohortmill.llm.words import WHITESPACE_RULE, GOLDEN_RATIO_64, mix64, split_words

TEXT_BYTES_PER_SLICE = 2**22
SLICES_PER_BUCKET = 2


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as an exact fraction, with the overlap bounds derived from it."""

    threshold: Fraction

    def least_overlap(self, size):
        """Return the minimum overlap with any matching set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of the given sizes to meet the threshold."""
        ratio = self.threshold / (1 + self.threshold)
        return -(-(size + other_size) * ratio.numerator // ratio.denominator)


def ordered_shingle_sets(
    texts: DataFrame, n: int, threshold: JaccardThreshold
) -> DataFrame:
    """Map ``doc_id, text`` rows to ``doc_id, n_shingles`` and ``set_key``, a digest of the set (null if empty).

    Shingles unique to one document sort first, so most prefixes contain nothing else and produce no join candidates.
    For every other set, at least one of its rows also has its ordered non-unique ``shingles``, their ``frequencies``,
    the subset in its ``prefix``, and ``family``, a MinHash value that similar sets are likely to share.
    """
    prepare_workers(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_slices = text_bytes // TEXT_BYTES_PER_SLICE + 1
    n_buckets = n_slices // SLICES_PER_BUCKET + 1

    def group_by_slice():
        return texts.withColumn(
            "slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slices))
        ).groupBy("slice")

    requests = group_by_slice().applyInArrow(
        lambda docs: _build_frequency_requests(docs, n, n_buckets),
        "slice bigint, bucket bigint, place bigint, keys binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _count_shingle_frequencies, "slice bigint, place bigint, counts binary"
    )
    fields = "n_shingles long, set_key binary, shingles binary, frequencies binary, prefix array<long>, family long"
    return (
        group_by_slice()
        .cogroup(responses.groupBy("slice"))
        .applyInArrow(
            lambda docs, counts: _order_by_frequency(docs, counts, n, threshold),
            schema_with_doc_id(texts, fields),
        )
    )


def shingle_sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets into it."""
    words = split_words(texts, WHITESPACE_RULE)
    # Zero-pad each text so that one with fewer than n words still produces a single shingle.
    padded_starts = sizes_to_offsets(words.counts + n - 1)
    padded = np.zeros(padded_starts[-1] + n, np.uint64)
    padded[concat_ranges(padded_starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = padded[:-n]
    for step in range(1, n):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + padded[step : step - n]
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def _build_frequency_requests(docs: pa.Table, n: int, n_buckets: int) -> pa.Table:
    """Pack a slice's shingle counts by bucket. A hash's high 32 bits select the bucket; its low 32 bits are the key.

    Shingles that collide on both are counted together. This only moves them later in the order, equally for all sets.
    """
    shingles, counts = np.unique(shingle_sets(docs["text"], n)[0], return_counts=True)
    buckets = ((shingles >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(shingles))
    return pa.table(
        {
            "slice": pa.repeat(docs["slice"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "place": bucket_starts,
            "keys": pack(shingles.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.float32), offsets),
        }
    )


def _count_shingle_frequencies(questions: pa.Table) -> pa.Table:
    keys, offsets = unpack(questions["keys"], np.uint32)
    _, shingle_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        shingle_ids, unpack(questions["counts"], np.float32)[0]
    ).astype(np.float32)
    return questions.select(["slice", "place"]).append_column(
        "counts", pack(totals[shingle_ids], offsets)
    )


def _order_by_frequency(
    docs: pa.Table, responses: pa.Table, n: int, threshold: JaccardThreshold
) -> pa.Table:
    shingles, offsets = shingle_sets(docs["text"], n)
    totals, _ = unpack(responses.sort_by("place")["counts"], np.float32)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    sizes = np.diff(offsets)
    n_shared = np.diff(sizes_to_offsets(frequencies > 1)[offsets])
    keys = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]

    is_representative = np.zeros(len(keys), bool)
    is_representative[list({key: row for row, key in enumerate(keys)}.values())] = True
    prefix_sizes = n_shared - threshold.least_overlap(sizes) + 1
    is_candidate = is_representative & (prefix_sizes > 0) & (sizes > 0)
    doc_indices = sizes_to_parent_indices(sizes)
    shared_indices = np.flatnonzero(is_candidate[doc_indices] & (frequencies > 1))
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], doc_indices[shared_indices]))
    ]
    sorted_shingles = shingles[shared_indices]
    starts = sizes_to_offsets(n_shared * is_candidate)
    prefixes = sorted_shingles[
        concat_ranges(starts[:-1], prefix_sizes * is_candidate)
    ].view(np.int64)
    min_hashes = np.zeros(len(keys), np.int64)
    min_hashes[is_candidate] = np.minimum.reduceat(
        mix64(sorted_shingles).view(np.int64), starts[:-1][is_candidate]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "set_key": pa.array(keys, pa.binary()),
            "shingles": pack(sorted_shingles, starts),
            "frequencies": pack(frequencies[shared_indices], starts),
            "prefix": pa.ListArray.from_arrays(
                sizes_to_offsets(prefix_sizes * is_candidate), prefixes
            ),
            "family": pa.array(min_hashes, mask=~is_candidate),
        }
    )
