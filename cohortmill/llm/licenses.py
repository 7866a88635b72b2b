"""Licence detection using the Dice coefficient of word bigrams. Requires no shuffle.

A notice is a small part of its document, so templates are compared with *passages*: the whole text, each paragraph,
each line, and each span of closely spaced template bigrams, regardless of line or paragraph boundaries. Normalisation
lower-cases A-Z, strips punctuation and comment markers, and canonicalises a few spelling variants.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortmill.functions.columns import ColumnOrName
from cohortmill.llm.batches import (
    map_values,
    sizes_to_offsets,
    sizes_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from cohortmill.llm.corpus import select_id_and_bytes
from cohortmill.llm.license_templates import COMMON_LICENSES, Template
from cohortmill.llm.words import GOLDEN_RATIO_64, ALPHANUMERIC_RULE, Words, split_words

# Maps spelling variants to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}
MAX_SPAN_GAP = 6
_BIGRAM_BATCH_SIZE = 2**16


class Match(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    threshold: float = 0.8,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Find licence texts and notices in each document.

    Returns one row per input row: ``doc_id`` and ``matches``, an array of ``license, dice, start, end`` structs, where
    ``start`` and ``end`` are byte offsets.

    A passage matches a template if their Dice coefficient is at least ``threshold``. When matches overlap, the one
    with the highest score (shared bigrams minus bigrams unique to either side) is kept, with ties going to the
    earlier passage and template. The array is sorted in the same order.

    Null or empty text has no matches, and texts are scanned in full regardless of length. Duplicate rows and null ids
    get no special handling. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be within (0, 1]")
    scanner = _Scanner(templates, threshold)
    schema = "matches array<struct<license: string, dice: double, start: bigint, end: bigint>>"
    return map_values(
        select_id_and_bytes(docs, doc_id, text),
        lambda texts: [scanner.scan(texts)],
        schema,
    )


def _split(texts: Sequence[str]) -> Words:
    return split_words(
        pa.array([text.encode() for text in texts], pa.binary()), ALPHANUMERIC_RULE
    )


def _bigrams(words: Words) -> np.ndarray:
    """Return bigram hashes, where element ``i`` combines words ``i`` and ``i + 1``."""
    hashes = words.hashes()
    for variant, canonical in zip(
        _split(CANONICAL_SPELLINGS).hashes(),
        _split(CANONICAL_SPELLINGS.values()).hashes(),
    ):
        hashes[hashes == variant] = canonical
    return hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]


def _distinct_bigrams_per_range(
    bigrams: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return range indices and bigram positions, with one entry per distinct bigram in each word range."""
    counts = np.maximum(ends - starts - 1, 0)
    range_ids = sizes_to_parent_indices(counts)
    positions = concat_ranges(starts, counts)
    positions = positions[np.lexsort((bigrams[positions], range_ids))]
    is_first = run_start_mask(range_ids) | run_start_mask(bigrams[positions])
    return range_ids[is_first], positions[is_first]


class _Scanner:
    """Matches passages using an inverted index from bigrams to templates, which are sorted by ascending size."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        words = _split([template.text for template in templates])
        bigrams = _bigrams(words)
        template_ids, positions = _distinct_bigrams_per_range(
            bigrams, words.offsets[:-1], words.offsets[1:]
        )
        sizes = np.bincount(template_ids, minlength=len(templates))
        if not len(sizes) or not sizes.all():
            raise ValueError("give at least one template, each of at least two words")
        self.by_size = np.argsort(sizes, kind="stable")
        self.licenses, self.sizes = [template.license for template in templates], sizes[
            self.by_size
        ]
        self.vocabulary, codes = np.unique(bigrams[positions], return_inverse=True)
        self.postings = np.sort(
            codes * len(sizes) + np.argsort(self.by_size)[template_ids]
        )
        self.threshold = threshold
        # Dice is at most 2 min(a, b) / (a + b), which bounds the size ratio. The tolerance allows for rounding error.
        self.least_ratio = threshold / (2 - threshold) * (1 - 1e-9)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_RULE)
        bigrams = _bigrams(words)
        codes = (
            pc.index_in(bigrams, pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        starts, ends = _find_candidate_passages(texts, words, codes >= 0)
        candidates = []
        for chunk in chunk_by_size(ends - starts, _BIGRAM_BATCH_SIZE):
            candidates += self._compare(bigrams, codes, starts[chunk], ends[chunk])

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.starts), bool)
        for _, start, end, template_id, dice in sorted(candidates):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                row = np.searchsorted(words.offsets, start, "right") - 1
                span = (
                    words.starts[start] - words.origins[row],
                    words.ends[end - 1] - words.origins[row],
                )
                matches[row].append(Match(self.licenses[template_id], dice, *span))
        return pa.array(matches, _MATCHES_TYPE)

    def _compare(
        self,
        bigrams: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple]:
        """Score passages by shared bigrams, skipping templates too small or too large to meet the threshold."""
        passage_ids, positions = _distinct_bigrams_per_range(bigrams, starts, ends)
        sizes = np.bincount(passage_ids, minlength=len(starts))
        lower_bound = np.searchsorted(self.sizes, sizes * self.least_ratio)
        upper_bound = np.searchsorted(self.sizes, sizes / self.least_ratio, "right")
        in_vocabulary = codes[positions] >= 0
        passage_ids, base_keys = passage_ids[in_vocabulary], codes[positions][
            in_vocabulary
        ] * len(self.sizes)
        lo, hi = (
            np.searchsorted(self.postings, base_keys + bound[passage_ids])
            for bound in (lower_bound, upper_bound)
        )
        candidates = self.postings[concat_ranges(lo, hi - lo)] % len(self.sizes)
        pair_keys, n_shared = np.unique_counts(
            np.repeat(passage_ids, hi - lo) * len(self.sizes) + candidates
        )
        passage_ids, candidates = np.divmod(pair_keys, len(self.sizes))
        total_sizes = sizes[passage_ids] + self.sizes[candidates]
        dice = 2 * n_shared / total_sizes
        negated_scores = (total_sizes - 2 * n_shared) - n_shared
        columns = (
            negated_scores,
            starts[passage_ids],
            ends[passage_ids],
            self.by_size[candidates],
            dice,
        )
        return zip(*(column[dice >= self.threshold].tolist() for column in columns))


def _find_candidate_passages(
    texts: pa.Array, words: Words, in_vocabulary: np.ndarray
) -> np.ndarray:
    """Return the start and exclusive end word indices of each distinct passage containing a template bigram."""
    text_bytes = np.frombuffer(b" ".join([b"", *texts.to_pylist()]), np.uint8)
    line_starts = np.searchsorted(words.starts, np.flatnonzero(text_bytes == ord("\n")))
    paragraph_starts = line_starts[~run_start_mask(line_starts)]
    boundaries = [
        words.offsets,
        np.union1d(words.offsets, paragraph_starts),
        np.union1d(words.offsets, line_starts),
    ]

    hits = np.flatnonzero(in_vocabulary)
    hits = hits[~np.isin(hits + 1, words.offsets)]
    is_span_start = run_start_mask(np.searchsorted(words.offsets, hits, "right")) | (
        hits - np.roll(hits, 1) > MAX_SPAN_GAP
    )
    starts = np.concatenate(
        [*(offsets[:-1] for offsets in boundaries), hits[is_span_start]]
    )
    ends = np.concatenate(
        [*(offsets[1:] for offsets in boundaries), hits[np.roll(is_span_start, -1)] + 2]
    )
    cumulative_hits = sizes_to_offsets(np.append(in_vocabulary, [False, False]))
    has_hit = cumulative_hits[np.maximum(ends - 1, starts)] > cumulative_hits[starts]
    return np.unique([starts[has_hit], ends[has_hit]], axis=1)
