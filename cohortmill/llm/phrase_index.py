"""A positional inverted index of a corpus, with phrase and proximity search.

The index is document-partitioned, as in a search engine: a *segment* holds a few megabytes of documents, numbers
their words consecutively, and has one posting list per term. Building it therefore needs no shuffle, and posting list
size is bounded even for the most frequent term. The index is one Parquet table with two kinds of rows:

- postings: ``segment, term, frequency, positions`` (ascending 32-bit integers). The empty term stores the start
  position of each document in the segment.
- documents: ``segment, document`` (its index within the segment), ``doc_id, n_words``.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName
from cohortmill.llm.batches import (
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    slice_batches,
    unpack,
    schema_with_doc_id,
)
from cohortmill.llm.corpus import select_id_and_bytes, stored
from cohortmill.llm.words import ALPHANUMERIC_RULE, split_words
from cohortmill.operators.joins import skew_aware_join

SEGMENT_BYTES = 2**22
CANDIDATES_AT_ONCE = 2**19

_INDEX_FIELDS = "segment bigint, document int, n_words bigint, term binary, frequency int, positions binary"
_DOCUMENT_STARTS = b""
# Stride between terms in the merged posting array. No 32-bit position plus offset can reach the next term's range.
_TERM_STRIDE = 2**34


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index that is built once and can be searched for any number of benchmarks."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> "PhraseIndex":
        """Build the index and write it to a new directory. Each row is a separate document, even if ids repeat."""
        texts = select_id_and_bytes(docs, doc_id, text).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        build_index = partial(_build_inverted_index, segment_bytes=SEGMENT_BYTES)
        map_batches(
            texts, build_index, schema_with_doc_id(texts, _INDEX_FIELDS)
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        return self.rows.where("document IS NOT NULL").select(
            "segment", "document", "doc_id", "n_words"
        )

    @property
    def postings(self) -> DataFrame:
        return self.rows.where("term IS NOT NULL").select(
            "segment", "term", "frequency", "positions"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as a unique ``phrase_id bigint`` and ``terms array<binary>``.

        Returns ``phrase_id, segment, document`` and the half-open word range ``start, end``. A positive ``slop`` allows
        up to that many other words between the terms, in which case the shortest matching range around each
        occurrence of the rarest term is returned.
        """
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_terms = stored(
            phrases.select(
                F.explode(F.array_append("terms", _DOCUMENT_STARTS)).alias("term")
            ).distinct()
        )
        postings = skew_aware_join(self.postings, query_terms, ["term"], "left_semi")
        lexicon = stored(postings.drop("positions"))
        plans = stored(_plan_phrase_queries(terms, lexicon))

        # Route each phrase only to segments containing its rarest term. Sort probes after postings to stream them.
        probes = plans.join(lexicon, "term").select("segment", "phrase_id", "plan")
        probed_postings = skew_aware_join(
            postings.drop("frequency"),
            stored(probes.select("segment").distinct()),
            ["segment"],
        )
        combined = probed_postings.unionByName(probes, allowMissingColumns=True)
        combined = combined.repartition("segment").sortWithinPartitions(
            "segment", F.col("phrase_id").isNotNull()
        )
        schema = (
            "phrase_id bigint, segment bigint, document int, start bigint, end bigint"
        )
        return map_batches(
            combined, lambda batches: _search_segments(batches, slop), schema
        )


def _plan_phrase_queries(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build each phrase's ``plan``: its terms and offsets, rarest first. Drop phrases with an unindexed term."""
    term_frequencies = stored(
        lexicon.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    return (
        skew_aware_join(terms, term_frequencies, ["term"])
        .groupBy("phrase_id", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "term", "offset"))).alias(
                "plan"
            )
        )
        .where(F.size("plan") == F.col("length"))
        .select("phrase_id", "plan", F.col("plan")[0]["term"].alias("term"))
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[Sequence]:
    for docs in slice_batches(batches, "text", segment_bytes):
        words = split_words(docs["text"], ALPHANUMERIC_RULE)
        terms, term_ids = words.vocabulary()
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        frequencies = np.append(
            np.bincount(term_ids, minlength=len(terms)), len(docs)
        ).astype(np.int32)
        postings = {
            "term": pa.concat_arrays([terms, pa.array([_DOCUMENT_STARTS])]),
            "frequency": frequencies,
            "positions": pack(
                np.append(positions, words.offsets[:-1].astype(np.int32)),
                sizes_to_offsets(frequencies),
            ),
        }
        doc_indices = np.arange(len(docs), dtype=np.int32)
        documents = {
            "doc_id": docs["doc_id"],
            "document": doc_indices,
            "n_words": words.counts,
        }
        rows = pa.concat_tables(
            [pa.table(documents), pa.table(postings)], promote_options="default"
        )
        for batch in rows.add_column(
            1, "segment", pa.repeat(docs["row_no"][0], len(rows))
        ).to_batches():
            yield batch.columns


def _search_segments(
    batches: Iterator[pa.RecordBatch], slop: int
) -> Iterator[Sequence]:
    for (segment, is_probe), sections in groupby(
        _split_sections(batches), key=lambda section: section[0]
    ):
        if not is_probe:
            postings = _PostingLists(
                pa.concat_batches(
                    [rows.select(["term", "positions"]) for _, rows in sections]
                )
            )
            continue
        for _, probes in sections:
            for phrase_ids, *match_columns in postings.matches(probes, slop):
                yield phrase_ids, np.full(len(phrase_ids), segment), *match_columns


def _split_sections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches at segment boundaries and between each segment's postings and probes."""
    for batch in batches:
        segments = batch["segment"].to_numpy()
        is_probe = np.asarray(batch["phrase_id"].is_valid())
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(segments) | run_start_mask(is_probe)),
                len(batch),
            ]
        ):
            yield (segments[start], is_probe[start]), batch[start:end]


class _PostingLists:
    """A segment's posting lists merged into one sorted array, with each term's positions shifted by its *base*."""

    def __init__(self, postings: pa.RecordBatch):
        positions, self.offsets = unpack(postings["positions"], np.int32)
        self.terms = postings["term"]
        shifted = (
            sizes_to_parent_indices(np.diff(self.offsets)) * _TERM_STRIDE + positions
        )
        self.entries = np.append(shifted, len(self.offsets) * _TERM_STRIDE)
        sentinel_idx = self.terms.index(_DOCUMENT_STARTS).as_py()
        self.document_starts = positions[
            self.offsets[sentinel_idx] : self.offsets[sentinel_idx + 1]
        ]

    def matches(self, probes: pa.RecordBatch, slop: int) -> Iterator[Sequence]:
        """Yield ``phrase_id, document, start, end`` columns. Phrases of equal length are searched together."""
        lengths = probes["plan"].value_lengths().to_numpy()
        is_indexed = np.asarray(
            pc.is_in(probes["plan"].flatten().field("term"), self.terms)
        )
        has_all_terms = np.logical_and.reduceat(
            is_indexed, sizes_to_offsets(lengths)[:-1]
        )
        for length in np.unique(lengths[has_all_terms]):
            batch = probes.filter(has_all_terms & (lengths == length))
            steps = batch["plan"].flatten()
            terms = (
                pc.index_in(steps.field("term"), self.terms)
                .to_numpy()
                .astype(np.int64)
                .reshape(-1, length)
            )
            offsets = steps.field("offset").to_numpy().reshape(-1, length)
            for chunk in chunk_by_size(
                np.diff(self.offsets)[terms[:, 0]], CANDIDATES_AT_ONCE
            ):
                phrases, starts, ends = self._intersect(
                    terms[chunk], offsets[chunk], slop
                )
                start_doc, end_doc = (
                    np.searchsorted(self.document_starts, pos, "right") - 1
                    for pos in (starts, ends - 1)
                )
                same_doc, doc_starts = (
                    start_doc == end_doc,
                    self.document_starts[start_doc],
                )
                columns = (
                    start_doc.astype(np.int32),
                    starts - doc_starts,
                    ends - doc_starts,
                )
                yield batch["phrase_id"][chunk].take(phrases[same_doc]), *(
                    column[same_doc] for column in columns
                )

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Sequence[np.ndarray]:
        """Intersect posting lists, rarest term first, aligning positions by each term's offset in the phrase."""
        counts = np.diff(self.offsets)[terms[:, 0]]
        phrases = sizes_to_parent_indices(counts)
        starts = (
            self.entries[concat_ranges(self.offsets[terms[:, 0]], counts)]
            % _TERM_STRIDE
            - offsets[phrases, 0]
        )
        for step in range(1, terms.shape[1]):
            expected = (
                terms[phrases, step] * _TERM_STRIDE + starts + offsets[phrases, step]
            )
            is_match = (
                self.entries[np.searchsorted(self.entries, expected - slop)]
                <= expected + slop
            )
            phrases = phrases[is_match]
            starts = starts[is_match]
        if not slop:
            return phrases, starts, starts + terms.shape[1]
        bases = np.take_along_axis(terms, np.argsort(offsets), axis=1) * _TERM_STRIDE
        return self._chain(
            bases, phrases, offsets[phrases, 0], starts + offsets[phrases, 0], slop
        )

    def _chain(
        self,
        bases: np.ndarray,
        phrases: np.ndarray,
        pivots: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ):
        """Greedily extend matches from the pivot terms (phrase offsets ``pivots``, found at ``positions``)."""
        first = positions.copy()
        last = positions.copy()
        length = bases.shape[1]
        for offset in range(length):
            after = np.flatnonzero(offset > pivots)
            base = bases[phrases[after], offset]
            last[after] = (
                self.entries.take(
                    np.searchsorted(self.entries, base + last[after] + 1), mode="clip"
                )
                - base
            )
        for offset in reversed(range(length)):
            before = np.flatnonzero(offset < pivots)
            base = bases[phrases[before], offset]
            entry_idx = np.searchsorted(self.entries, base + first[before]) - 1
            first[before] = np.where(
                entry_idx < 0, -_TERM_STRIDE, self.entries[entry_idx] - base
            )
        within_slop = last - first < length + slop
        return phrases[within_slop], first[within_slop], last[within_slop] + 1
