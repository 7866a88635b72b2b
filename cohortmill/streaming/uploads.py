"""Streaming ingestion of uploaded CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortmill.operators.changes import filter_newer_records, get_latest_records
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import materialized
from cohortmill.sources.datasets import SCHEMAS
from cohortmill.sources.keyed_tables import KeyedTable, hash_partition_expr
from cohortmill.sources.storage import join_path
from cohortmill.streaming.runtime import (
    StreamRunner,
    read_batch,
    read_batches,
    write_batch,
)
from cohortmill.uploads.reader import LINE_SCHEMA, UPLOAD_VERSION, parse_typed_lines
from cohortmill.uploads.screening import PASSED, validate_upload_lines

_UPLOAD_KEY_COLUMNS = ["object_key", *UPLOAD_VERSION]
_STORED_LINE_SCHEMA = f"object_key string, uploaded_at timestamp_ntz, upload_id bigint, line_no int, {LINE_SCHEMA}"


@dataclass(frozen=True)
class UploadStore:
    """A catalog ``table`` of accepted lines, stored under ``root`` with quarantined uploads and all validation results.

    Each upload is accepted or rejected as a whole. Uploads may arrive out of order: a file's lines are replaced only
    by a newer version that passed validation. ``partitions`` and ``buckets`` set the table's layout at creation.
    """

    table: str
    root: str
    partitions: int = 64
    buckets: int | None = None

    def ingest(self, runner: StreamRunner, uploads: DataFrame) -> list[StreamingQuery]:
        spark = uploads.sparkSession
        partition_expr = hash_partition_expr("object_key", self.partitions)
        schema = StructType.fromDDL(_STORED_LINE_SCHEMA)
        location = join_path(self.root, "lines")
        KeyedTable.ensure(
            spark,
            self.table,
            schema,
            location,
            "object_key",
            partition_expr,
            self.buckets,
        )
        return [runner.into_table("uploads", uploads, self.table, self._ingest_batch)]

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return the data lines of the latest accepted version of each file."""
        return KeyedTable.find(spark, self.table).rows()

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Return the rejected uploads as received, each with its validation result in the ``reason`` column."""
        return read_batches(
            spark,
            join_path(self.root, "quarantine"),
            f"{SCHEMAS['csv_uploads']}, reason string",
        )

    def _ingest_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            parse_typed_lines(batch_df, keep=_UPLOAD_KEY_COLUMNS)
        ) as lines:
            validation_df = validate_upload_lines(lines, _UPLOAD_KEY_COLUMNS)
            verdict_root = join_path(self.root, "verdicts")
            write_batch(validation_df, verdict_root, batch_id)
            verdicts_df = read_batch(
                batch_df.sparkSession, verdict_root, batch_id, validation_df.schema
            )
            rejected_uploads = verdicts_df.where(F.col("verdict") != PASSED).selectExpr(
                "upload_id", "verdict AS reason"
            )
            write_batch(
                skew_aware_join(batch_df, rejected_uploads, ["upload_id"]),
                join_path(self.root, "quarantine"),
                batch_id,
            )
            self._replace_files(
                lines,
                verdicts_df.where(F.col("verdict") == PASSED).select(
                    _UPLOAD_KEY_COLUMNS
                ),
            )

    def _replace_files(self, lines: DataFrame, accepted_uploads: DataFrame) -> None:
        table = KeyedTable.find(lines.sparkSession, self.table)
        existing_lines = table.rows(near=accepted_uploads)
        latest_uploads = get_latest_records(
            accepted_uploads, ["object_key"], UPLOAD_VERSION
        )
        with materialized(
            filter_newer_records(
                latest_uploads,
                existing_lines.where("line_no = 1"),
                "object_key",
                UPLOAD_VERSION,
            )
        ) as newer_uploads:
            new_lines = skew_aware_join(
                lines.where("line_no > 0"),
                newer_uploads.select("upload_id"),
                ["upload_id"],
                "left_semi",
            )
            table.merge(newer_uploads, new_lines.select(existing_lines.columns))
