"""Exact substring deduplication: remove every repeated passage from a corpus using a suffix array.

A *window* is a suffix truncated to the minimum match length. A window is a duplicate if and only if it equals an
adjacent entry in the suffix array. The array is built per bucket, so no task needs the whole corpus:

1. Windows are bucketed by *anchor* (minimizer): the minimum hash of their byte n-grams. Equal windows share an anchor.
   So do runs of consecutive windows, which are shuffled together as one *span* (the ``stretches`` column).
2. A bucket whose anchor occurs at only one position cannot contain duplicates, so it is not sorted.
3. The remaining buckets are sorted with deep-shallow suffix sorting. Identical spans are deduplicated and counted
   first, and oversized buckets are split by window hash.

Texts with the same SHA-256 are processed once, and all of their windows are marked as duplicates.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName
from cohortmill.llm.batches import (
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack,
    concat_ranges,
    run_start_mask,
    slice_batches,
    unpack,
    schema_with_doc_id,
)
from cohortmill.llm.corpus import select_id_and_bytes, stored
from cohortmill.llm.deep_shallow import compute_suffix_ranks
from cohortmill.llm.words import GOLDEN_RATIO_64, mix64
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import get_shuffle_partitions

WINDOWS_PER_BUCKET = 2**18
WINDOWS_PER_SORT = 2**17
WINDOWS_PER_STRETCH = 2**10

_ROW = ["text_key", "row_key"]
_SCAN_BYTES = 2**16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, removed, kept`` for each input row.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs at another position in any text,
    including an overlapping position in the same text. All occurrences are removed. The ``removed`` byte ranges are
    maximal, sorted and half-open. They may split a multi-byte character, so the remaining text, ``kept``, is binary.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are never truncated.
    Duplicate rows match each other; ids do not affect matching and may be null or non-unique. Other columns are
    ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_id_and_bytes(docs, doc_id, text)
    spans, exact_duplicates = _extract_spans(texts, min_bytes)
    candidates = stored(_filter_shared_buckets(spans))
    unique_runs = _unique_windows(
        _with_span_bytes(texts, candidates, min_bytes), min_bytes
    )
    duplicates = _duplicate_run_boundaries(candidates, unique_runs).join(
        exact_duplicates, _ROW, "full"
    )
    annotated = _join_to_texts(
        texts,
        duplicates.select(*_ROW, F.coalesce("whole", "edges").alias("edges")),
        "left",
    )
    schema = schema_with_doc_id(
        texts,
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )
    return map_batches(
        annotated, lambda batches: _remove_spans(batches, min_bytes), schema
    )


def _extract_spans(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the spans of one row per distinct text, and the full window range of each exact-duplicate row."""
    schema = (
        "text_key binary, row_key bigint, n_windows bigint, "
        "stretches array<struct<anchor: bigint, first: int, windows: int, recurs: boolean>>"
    )
    rows = texts.select(F.xxhash64("doc_id").alias("row_key"), "text")
    scanned = stored(
        map_batches(rows, lambda batches: _scan_anchors(batches, width), schema)
    )
    by_text = scanned.where("n_windows > 0").groupBy("text_key")
    duplicates = stored(
        by_text.agg(
            F.count("*").alias("copies"), F.min("row_key").alias("chosen")
        ).where("copies > 1")
    )
    scanned = skew_aware_join(scanned, duplicates, ["text_key"], "left")
    full_range = F.array(F.lit(0), F.col("n_windows").cast("int")).alias("whole")
    return (
        scanned.where("chosen IS NULL OR chosen = row_key").select(
            *_ROW, F.inline("stretches")
        ),
        scanned.where("chosen IS NOT NULL").select(*_ROW, full_range).distinct(),
    )


def _join_to_texts(texts: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join row annotations to texts. The id in the join key limits skew from duplicates; calls share one shuffle."""
    keyed = texts.withColumn(
        "digest", F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    )
    join_condition = (F.col("digest") == F.col("text_key")) & (
        F.xxhash64("doc_id") == F.col("row_key")
    )
    return keyed.join(annotations.hint("shuffle_hash"), join_condition, how).drop(
        "digest", "row_key"
    )


def _filter_shared_buckets(spans: DataFrame) -> DataFrame:
    """Keep spans whose anchor occurs at multiple positions, and add each bucket's sub-bucket count as ``parts``."""
    buckets = spans.groupBy("anchor").agg(
        F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("places"),
        F.ceil(F.sum("windows") / WINDOWS_PER_BUCKET).alias("parts"),
    )
    return skew_aware_join(
        spans, stored(buckets.where("places > 1").drop("places")), ["anchor"]
    ).drop("recurs")


def _with_span_bytes(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return each distinct span with its ``bytes``, occurrence count (``copies``) and one source location."""
    span = F.struct("anchor", "parts", "first", "windows")
    joined = _join_to_texts(
        texts,
        candidates.groupBy(_ROW).agg(F.collect_set(span).alias("stretches")),
        "inner",
    )
    schema = "text_key binary, anchor bigint, parts bigint, first int, windows int, bytes binary"
    return (
        map_batches(joined, lambda batches: _extract_span_bytes(batches, width), schema)
        .groupBy("anchor", "parts", "windows", "bytes")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("text_key", "first")).alias("origin"),
        )
        .select("anchor", "parts", "windows", "bytes", "copies", "origin.*")
    )


def _unique_windows(spans: DataFrame, width: int) -> DataFrame:
    """Return ``text_key, first, windows`` for each run of windows that occur only once."""

    def get_sub_bucket(offset: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.substring("bytes", offset + 1, width)), F.col("parts")
        )

    is_split = F.col("parts") > 1
    offsets = F.sequence(F.lit(0), F.col("windows") - 1)
    partitioned = (
        spans.withColumn(
            "window_parts", F.when(is_split, F.transform(offsets, get_sub_bucket))
        )
        .withColumn("part", F.explode_outer(F.array_distinct("window_parts")))
        .withColumn(
            "chosen",
            F.when(
                is_split,
                F.filter(offsets, lambda i: F.get("window_parts", i) == F.col("part")),
            ),
        )
        .select(
            F.xxhash64("anchor", "part").alias("bucket"),
            "bytes",
            "chosen",
            "copies",
            "text_key",
            "first",
        )
        .repartition(get_shuffle_partitions(spans.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .withColumn(
            "chosen",
            F.coalesce("chosen", F.sequence(F.lit(0), F.octet_length("bytes") - width)),
        )
    )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            _find_unique_runs(batch, width) for batch in _rebatch_by_bucket(batches)
        )

    return map_batches(
        partitioned, sort_buckets, "text_key binary, first int, windows int"
    )


def _duplicate_run_boundaries(
    candidates: DataFrame, unique_runs: DataFrame
) -> DataFrame:
    """Return ``edges`` per row: alternating start and end offsets of the runs of non-unique candidate windows.

    Uses a difference array: each run adds a delta at its start and the opposite at its end, so shared bounds cancel.
    """
    runs = (
        candidates.select(*_ROW, "first", "windows")
        .distinct()
        .withColumn("step", F.lit(1))
    )
    runs = runs.unionByName(
        unique_runs.withColumn("step", F.lit(-1)), allowMissingColumns=True
    )
    return (
        runs.selectExpr(
            *_ROW, "stack(2, first, step, first + windows, -step) AS (place, step)"
        )
        .groupBy("text_key", "place")
        .agg(
            F.max("row_key").alias("row_key"),
            F.when(F.sum("step") != 0, F.col("place")).alias("edge"),
        )
        .groupBy("text_key")
        .agg(
            F.max("row_key").alias("row_key"),
            F.sort_array(F.collect_list("edge")).alias("edges"),
        )
    )


@dataclass(frozen=True)
class _Anchoring:
    """Computes anchors for ``width``-byte windows. The n-gram size is the largest power of two <= 3/4 of ``width``."""

    width: int

    @property
    def gram(self) -> int:
        return 1 << max(3 * self.width // 4, 1).bit_length() - 1

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the spans of each text. ``recurs`` is true if the anchor may occur more than once in the span."""
        run_starts, anchors, selected = map(np.concatenate, zip(*self._runs(data)))
        run_starts = run_starts[run_start_mask(anchors)]
        anchors = anchors[run_start_mask(anchors)]
        selected = np.sort(selected)
        window_ends = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        bounds = np.union1d(run_starts, np.concatenate([offsets, window_ends]))
        n_spans = -(-np.diff(bounds) // WINDOWS_PER_STRETCH)
        starts = np.repeat(bounds[:-1], n_spans) + WINDOWS_PER_STRETCH * concat_ranges(
            np.zeros_like(n_spans), n_spans
        )
        sizes = np.diff(starts, append=len(data))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[text_idx]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        text_idx = text_idx[in_bounds]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        recurs = (
            np.searchsorted(selected, anchors, "right")
            - np.searchsorted(selected, anchors)
            > 1
        )
        fields = [
            anchors.view(np.int64),
            (starts - offsets[text_idx]).astype(np.int32),
            sizes.astype(np.int32),
            recurs,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["anchor", "first", "windows", "recurs"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)

    def _runs(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per block, the run start offsets, their anchors, and the hash at each position chosen as an anchor."""
        padded = np.pad(data, (0, self.width))
        n_grams = self.width - self.gram + 1
        for start in range(0, len(data) + 1, _SCAN_BYTES):
            hashes = self._gram_hashes(
                padded[start : start + _SCAN_BYTES + self.width - 1]
            )
            anchors = _sliding_extremum(np.minimum, hashes, n_grams)
            run_starts = np.flatnonzero(run_start_mask(anchors))
            is_anchor = hashes == _sliding_extremum(
                np.maximum, np.pad(anchors, n_grams - 1), n_grams
            )
            yield start + run_starts, anchors[run_starts], hashes[is_anchor]

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        hashes, gram_size = _BYTE_HASHES[data], 1
        while gram_size < self.gram:
            combined = hashes[:-gram_size] >> 29
            combined ^= hashes[:-gram_size]
            combined *= GOLDEN_RATIO_64
            combined += hashes[gram_size:]
            hashes, gram_size = combined, 2 * gram_size
        return hashes


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _scan_anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Sequence]:
    anchoring = _Anchoring(width)
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        text_keys = pa.array([hashlib.sha256(text).digest() for text in texts])
        n_windows = pa.array([max(len(text) - width + 1, 0) for text in texts])
        yield text_keys, batch["row_key"], n_windows, anchoring.stretches(
            *unpack(batch["text"], np.uint8)
        )


def _extract_span_bytes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Sequence]:
    for batch in slice_batches(batches, "text"):
        texts, spans = batch["text"].to_pylist(), batch["stretches"].flatten()
        text_idx = sizes_to_parent_indices(
            batch["stretches"].value_lengths().to_numpy()
        )
        locations = zip(
            text_idx,
            spans.field("first").to_pylist(),
            spans.field("windows").to_pylist(),
        )
        span_bytes = [
            texts[i][start : start + n_windows + width - 1]
            for i, start, n_windows in locations
        ]
        yield batch["text_key"].take(text_idx), *spans.flatten(), pa.array(
            span_bytes, pa.binary()
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted rows into batches of about ``WINDOWS_PER_SORT`` windows without splitting a bucket."""
    buffer, n_windows = [], 0
    for batch in slice_batches(batches, "bytes", WINDOWS_PER_SORT):
        buckets = batch["bucket"].to_numpy()
        if n_windows >= WINDOWS_PER_SORT and buckets[-1] != (
            current_bucket := buffer[-1]["bucket"][-1].as_py()
        ):
            bucket_end = np.searchsorted(buckets, current_bucket, "right")
            yield pa.concat_batches([*buffer, batch[:bucket_end]])
            buffer = []
            n_windows = 0
            batch = batch[bucket_end:]
        buffer.append(batch)
        n_windows += len(batch["chosen"].flatten())
    if buffer:
        yield pa.concat_batches(buffer)


def _find_unique_runs(spans: pa.RecordBatch, width: int) -> Sequence:
    data, offsets = unpack(spans["bytes"], np.uint8)
    positions = spans["chosen"].flatten().to_numpy()
    span_idx = sizes_to_parent_indices(spans["chosen"].value_lengths().to_numpy())
    ranks = compute_suffix_ranks(
        data, offsets[span_idx] + positions, spans["bucket"].to_numpy()[span_idx], width
    )
    is_unique = np.bincount(ranks, spans["copies"].to_numpy()[span_idx])[ranks] == 1
    span_idx = span_idx[is_unique]
    positions = positions[is_unique]
    run_starts = np.flatnonzero(
        run_start_mask(span_idx) | run_start_mask(positions - np.arange(len(positions)))
    )
    text_offsets = (
        spans["first"].to_numpy()[span_idx[run_starts]] + positions[run_starts]
    )
    return (
        spans["text_key"].take(span_idx[run_starts]),
        text_offsets,
        np.diff(run_starts, append=len(positions)).astype(np.int32),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Sequence]:
    """Expand each text's runs of duplicate windows (``edges``) to merged byte ranges and remove them."""
    for batch in slice_batches(batches, "text"):
        data, offsets = unpack(batch["text"], np.uint8)
        text_idx = sizes_to_parent_indices(
            batch["edges"].value_lengths().fill_null(0).to_numpy() // 2
        )
        starts, ends = (
            batch["edges"].flatten().to_numpy().astype(np.int64).reshape(-1, 2).T
        )
        ends = ends + width - 1
        is_range_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
        text_idx = text_idx[is_range_start]
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]

        range_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        bounds = np.column_stack([starts, ends]) + offsets[text_idx, None]
        lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed = pa.ListArray.from_arrays(
            range_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        kept_bytes = pack(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[range_offsets]
        )
        yield batch["doc_id"], np.diff(offsets), removed, kept_bytes
