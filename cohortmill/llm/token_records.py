"""Read and write token sequences as length-delimited binary records, with an index for random access.

A store is a directory with three parts:

- ``records/part-NNNNNN.rec``: the records, sorted by ascending document id within and across files.
- ``index/``: Parquet, one row per record, with its file, byte offset and length.
- ``files/``: Parquet, one row per file, with the token count of all preceding files. It is written last, so it also
  serves as the completion marker.

Record layout (little-endian)::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
    payload = uint8 bytes per id (2 or 4) | uint8 has document id | int64 document id | token ids

Tasks write and read the record files through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.llm.batches import (
    SLICE_BYTES,
    map_batches,
    sizes_to_offsets,
    pack,
    chunk_by_size,
    run_start_mask,
    slice_batches,
    unpack,
)
from cohortmill.llm.corpus import select_id_and_bytes
from cohortmill.llm.plain_words import PlainWordEncoder, has_plain_words
from cohortmill.llm.token_ids import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    MemoisedEncoder,
    ignores_whitespace,
    load_tokenizer,
    pack_ids,
    broadcast_tokenizer,
)
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import get_shuffle_partitions
from cohortmill.sources.storage import exists, qualify_path, join_path, make_folder

_RUN_SEPARATOR = b" \0 "
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<B?q")
# Standard CRC masking constant. Masking keeps a checksum effective on data that itself contains checksums.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id bigint, file int, offset bigint, length bigint, n_tokens bigint, start_in_file bigint"
_FILES_SCHEMA = "file int, file_start bigint"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> None:
    """Encode each full text with the tokenizers library, append ``eos_id`` and write a new store at ``path``.

    Every row becomes one record, including duplicates. A null or empty text produces only ``eos_id``. Null ids sort
    last, and ties are broken by the MD5 of the text. Other columns are ignored; empty input produces an empty store.
    Each task attempt writes to its own temporary file and renames it on completion, so retries are safe.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    records_dir = qualify_path(spark, make_folder(spark, join_path(path, "records")))
    definition = broadcast_tokenizer(spark, tokenizer_path)
    sort_keys = [F.asc_nulls_last("doc_id"), F.md5("text")]
    # Sort before encoding: text is smaller than its token ids, and this way it is encoded only once.
    texts = select_id_and_bytes(docs, as_column(doc_id).cast("long"), text)
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index = map_batches(
        texts,
        lambda batches: _write_file(batches, records_dir, definition.value, eos_id),
        _INDEX_SCHEMA,
    )
    index.write.parquet(join_path(path, "index"))

    # There is at most one file per shuffle partition, so a single task can compute the running total.
    files = (
        _read_part(spark, path, "index", _INDEX_SCHEMA)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    file_start = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    files.select("file", file_start.alias("file_start")).write.parquet(
        join_path(path, "files")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, file, offset, length, n_tokens`` and the global token offset ``start`` for each record."""
    index = _read_part(spark, path, "index", _INDEX_SCHEMA)
    files = _read_part(spark, path, "files", _FILES_SCHEMA)
    start = F.col("file_start") + F.col("start_in_file")
    return (
        skew_aware_join(index, files, ["file"])
        .withColumn("start", start)
        .drop("file_start", "start_in_file")
    )


def read_records(
    spark: SparkSession,
    path: str,
    index: DataFrame | None = None,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Read ``doc_id, start, token_ids`` from the record files, verifying every checksum.

    To read a subset, pass rows from ``read_index`` as ``index``. Records are returned in stored order, or in a
    deterministic random order if ``shuffle_seed`` is set. Either way only the index is shuffled, never the tokens.
    """
    index = read_index(spark, path) if index is None else index
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    locations = index.select("file", "offset", "length", "start")
    locations = locations.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    records_dir = qualify_path(spark, join_path(path, "records"))
    return map_batches(
        locations,
        lambda batches: _fetch_records(batches, records_dir),
        "doc_id bigint, start bigint, token_ids binary",
    )


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids as one record."""
    id_width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        _PAYLOAD_HEADER.pack(id_width, doc_id is not None, doc_id or 0)
        + ids.astype(f"<u{id_width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize one record into its document id and token ids."""
    header_size = _LENGTH.size + _CHECKSUM.size
    payload = record[header_size : -_CHECKSUM.size]
    length = _LENGTH.pack(len(payload))
    if record[:header_size] != length + _masked_checksum(length):
        raise CorruptRecordError(
            "the length of a record is damaged, or the record is cut short"
        )
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise CorruptRecordError("the payload of a record is damaged")
    id_width, has_id, doc_id = _PAYLOAD_HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_width}", offset=_PAYLOAD_HEADER.size
    )


def _masked_checksum(content: bytes) -> bytes:
    checksum = zlib.crc32(content)
    return _CHECKSUM.pack(((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32)


def _read_part(spark: SparkSession, path: str, subdir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(path, subdir))


def _resolve_file_path(records_dir: str, file_id: int) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = join_path(records_dir, f"part-{file_id:06d}.rec").partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@lru_cache(maxsize=1)
def _build_library_encoder(definition: str) -> MemoisedEncoder:
    """Build an encoder that batches runs with a separator where possible, as each call costs as much as a word."""
    tokenizer = load_tokenizer(definition)

    def encode_text(text: bytes) -> list[int]:
        return tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def encode_runs(runs: list[bytes]) -> pa.Array:
        ids = np.array(encode_text(_RUN_SEPARATOR.join([*runs, b""])), ID_TYPE)
        separator_idx = np.flatnonzero(ids == separator_ids[0])
        if len(separator_idx) != len(runs):
            return pack_ids(map(encode_text, runs))
        return pack(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    if len(separator_ids := encode_text(_RUN_SEPARATOR)) == 1 and ignores_whitespace(
        tokenizer
    ):
        run_encoder = (
            PlainWordEncoder(tokenizer, encode_runs)
            if has_plain_words(definition)
            else None
        )
        return MemoisedEncoder(tokenizer, encode_runs, run_encoder)
    return MemoisedEncoder(tokenizer, lambda texts: pack_ids(map(encode_text, texts)))


def _write_file(
    batches: Iterator[pa.RecordBatch], records_dir: str, definition: str, eos_id: int
) -> Iterator[Sequence]:
    """Write a partition's record file and yield its index rows."""
    slices = slice_batches(batches, "text", ENCODE_SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    task = TaskContext.get()
    encode = _build_library_encoder(definition)
    file_system, target_path = _resolve_file_path(records_dir, task.partitionId())
    temp_path = f"{target_path}.attempt-{task.taskAttemptId()}"
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(temp_path, compression=None) as output:
        for batch in chain([first_slice], slices):
            ids, offsets = unpack(encode(batch["text"]), ID_TYPE)
            ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            records = list(
                map(frame, batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
            )
            output.write(b"".join(records))
            byte_offsets = bytes_written + sizes_to_offsets(
                np.fromiter(map(len, records), np.int64)
            )
            file_ids = np.full(len(records), task.partitionId(), np.int32)
            yield batch["doc_id"], file_ids, byte_offsets[:-1], np.diff(
                byte_offsets
            ), np.diff(offsets), tokens_written + offsets[:-1]
            bytes_written, tokens_written = (
                byte_offsets[-1],
                tokens_written + offsets[-1],
            )
    file_system.move(temp_path, target_path)


def _fetch_records(
    batches: Iterator[pa.RecordBatch], records_dir: str
) -> Iterator[Sequence]:
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            doc_ids, sequences = zip(
                *map(unframe, _read_raw_records(batch[chunk], records_dir))
            )
            token_ids = pa.array(
                [ids.astype(ID_TYPE).tobytes() for ids in sequences], pa.binary()
            )
            yield pa.array(doc_ids, pa.int64()), batch["start"][chunk], token_ids


def _read_raw_records(locations: pa.RecordBatch, records_dir: str) -> Iterator[bytes]:
    """Yield the raw bytes of each requested record, coalescing contiguous records into a single read."""
    file_ids, offsets, lengths = (
        locations[name].to_numpy() for name in ("file", "offset", "length")
    )
    packed_offsets = sizes_to_offsets(lengths)
    read_starts = np.flatnonzero(
        run_start_mask(file_ids) | run_start_mask(offsets - packed_offsets[:-1])
    )
    for first, end in pairwise([*read_starts, len(file_ids)]):
        file_system, path = _resolve_file_path(records_dir, file_ids[first])
        with file_system.open_input_file(path) as source:
            content = source.read_at(
                packed_offsets[end] - packed_offsets[first], offsets[first]
            )
        yield from (
            content[start:stop]
            for start, stop in pairwise(
                packed_offsets[first : end + 1] - packed_offsets[first]
            )
        )
