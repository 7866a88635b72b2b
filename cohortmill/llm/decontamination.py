"""Detect benchmark contamination in training documents by searching the corpus index for benchmark word n-grams."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, evaluate_once
from cohortmill.llm.batches import (
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    slice_batches,
    schema_with_doc_id,
)
from cohortmill.llm.corpus import select_id_and_bytes, stored, to_utf8_bytes, row_struct
from cohortmill.llm.phrase_index import PhraseIndex
from cohortmill.llm.words import ALPHANUMERIC_RULE, split_words
from cohortmill.operators.joins import skew_aware_join
from cohortmill.sources.storage import join_path, create_scratch_folder


def build_temporary_index(
    docs: DataFrame, doc_id: ColumnOrName = "doc_id", text: ColumnOrName = "text"
) -> PhraseIndex:
    """Index the documents in shared scratch storage. The index lasts until the application ends."""
    return PhraseIndex.build(
        docs,
        join_path(create_scratch_folder(docs.sparkSession, "index"), "rows"),
        doc_id,
        text,
    )


def find_benchmark_matches(
    index: PhraseIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``segment, document, item_id, start, end`` for each occurrence of a benchmark n-gram.

    ``benchmark_df`` has columns ``item_id, text``. An n-gram is ``window`` consecutive words of an item, or the whole
    item if it is shorter. Items with null text or no words produce no n-grams, and duplicate items count once. See
    ``PhraseIndex.search`` for ``slop``.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    texts_df = select_id_and_bytes(benchmark_df, "item_id", "text")
    ngrams_df = map_batches(
        texts_df,
        lambda batches: _generate_windows(batches, window),
        schema_with_doc_id(texts_df, "terms array<binary>"),
    )
    ngrams_df = ngrams_df.withColumnRenamed("doc_id", "item_id").distinct()
    phrases_df = stored(
        ngrams_df.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches_df = stored(index.search(phrases_df, slop))
    return skew_aware_join(
        matches_df, phrases_df.select("phrase_id", "item_id"), ["phrase_id"]
    ).drop("phrase_id")


def measure_contamination(
    index: PhraseIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by any match from ``find_benchmark_matches``, and ``item_ids`` is the sorted
    list of matched items. Items with a null id count towards ``n_hit`` but are not listed. Null or empty documents
    have no words, and documents are never truncated. Duplicate rows and rows with null or duplicate ids are evaluated
    independently. Other columns are ignored. An empty corpus produces no rows, and an empty benchmark flags nothing.
    """
    positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    hits_df = (
        find_benchmark_matches(index, benchmark_df, window, slop)
        .groupBy("segment", "document")
        .agg(
            F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return index.documents.join(hits_df, ["segment", "document"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Drop the rows ``measure_contamination`` would flag, preserving all columns. Rows are matched by text, not id."""
    text_hash = F.unhex(F.sha2(to_utf8_bytes(text), 256))
    index = build_temporary_index(docs, text_hash, text)
    contaminated_df = index.documents.join(
        find_benchmark_matches(index, benchmark_df, window, slop),
        ["segment", "document"],
        "left_semi",
    )
    contaminated_df = stored(
        contaminated_df.select(F.col("doc_id").alias("text_key")).distinct()
    )
    keyed_df = docs.select(row_struct(), evaluate_once(text_hash).alias("text_key"))
    row_keys = index.documents.withColumnRenamed("doc_id", "text_key")
    return skew_aware_join(
        keyed_df, contaminated_df, ["text_key"], "left_anti", row_keys=row_keys
    ).select("row.*")


def _generate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Sequence]:
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"], ALPHANUMERIC_RULE)
        vocabulary, term_ids = words.vocabulary()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        row_indices = sizes_to_parent_indices(ngram_counts)
        lengths = np.minimum(words.counts, window)[row_indices]
        terms = vocabulary.take(
            term_ids[
                concat_ranges(concat_ranges(words.offsets[:-1], ngram_counts), lengths)
            ]
        )
        yield batch["doc_id"].take(row_indices), pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), terms
        )
