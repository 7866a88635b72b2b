"""Loading, retention and compaction for the archive catalog table, which is partitioned by test date.

The catalog switches each partition to its new files atomically. Readers therefore never see duplicate or missing
rows, even if a job is interrupted, and rerunning the job completes the work.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.dates import PARTITION_KEYS, parse_run_date, partition_keys
from cohortmill.operators.sizing import even_files, spread
from cohortmill.session import session_settings
from cohortmill.sources.file_tables import FileTable
from cohortmill.sources.storage import create_small_df
from cohortmill.sources.tables import ensure_table, overwrite_table

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
REPORT_SCHEMA = "folder string, status string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint"


@dataclass(frozen=True)
class MaintenanceReport:
    """One ``REPORT_SCHEMA`` row per partition, and the orphaned paths that the storage owner must delete."""

    report: DataFrame
    leftovers: list[str]


class _PartitionStats(NamedTuple):
    rows: int = 0
    files: int = 0
    expired: bool = False


def load_archive_table(
    results: DataFrame, table: str, location: str, by_delivery: bool = False
) -> None:
    """Overwrite the table, partitioned by the date of ``taken_at``. Rows with a null date share one partition.

    With ``by_delivery``, each file holds a single ``received_at`` date, as if each date had been loaded separately.
    """
    df = results.withColumns(partition_keys(F.col("taken_at").cast("date")))
    partition_clause = f"PARTITIONED BY ({', '.join(PARTITION_KEYS)})"
    ensure_table(
        results.sparkSession, table, df.schema, location, layout=partition_clause
    )
    overwrite_table(
        (
            _repartition_by_delivery(df)
            if by_delivery
            else even_files(df, *PARTITION_KEYS)
        ),
        table,
    )


def maintain_archive(
    spark: SparkSession,
    table: str,
    today: str | date,
    retention_days: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> MaintenanceReport:
    """Expire partitions dated more than ``retention_days`` before ``today``, and compact the rest.

    Each retained partition ends up with at most ``ceil(rows / rows_per_file)`` files; those already within the limit
    are skipped. Future dates and undated rows never expire. Old files are replaced only after the new row counts are
    verified. Old files written by this application are deleted, and any others are reported as ``leftovers``.
    """
    if retention_days < 0 or rows_per_file < 1:
        raise ValueError(
            "retention_days must be at least 0 and rows_per_file at least 1"
        )
    archive = FileTable.require(spark, table)
    cutoff_date = parse_run_date(today) - timedelta(retention_days)
    if tuple(archive.partition_by) != PARTITION_KEYS:
        raise ValueError(f"{table} is not partitioned by {PARTITION_KEYS}")
    before = after = _collect_partition_stats(archive, cutoff_date)
    max_files = {
        path: math.ceil(stats.rows / rows_per_file)
        for path, stats in before.items()
        if not stats.expired
    }
    to_compact = {
        path: limit for path, limit in max_files.items() if before[path].files > limit
    }
    row_counts = {path: before[path].rows for path in to_compact} | dict.fromkeys(
        before.keys() - max_files.keys(), 0
    )
    if row_counts:
        with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "0"}):
            archive.rewrite(_merged(archive, to_compact), row_counts)
        after = _collect_partition_stats(archive, cutoff_date)
    if orphaned_paths := archive.sweep():
        logger.warning(
            "%s no longer uses these paths, which are yours to remove: %s",
            table,
            orphaned_paths,
        )
    report = [
        _report_row(path, stats, after.get(path, _PartitionStats()))
        for path, stats in sorted(before.items())
    ]
    return MaintenanceReport(
        create_small_df(spark, report, REPORT_SCHEMA), orphaned_paths
    )


def _report_row(path: str, before: _PartitionStats, after: _PartitionStats) -> tuple:
    return (
        path,
        "expired" if before.expired else "kept",
        before.rows,
        after.rows,
        before.files,
        after.files,
    )


def _collect_partition_stats(
    archive: FileTable, cutoff_date: date
) -> dict[str, _PartitionStats]:
    """Collect stats for each non-empty partition without reading any data columns."""
    test_day = F.concat_ws("-", *PARTITION_KEYS).try_cast("date")
    expired = F.coalesce(test_day < F.lit(cutoff_date), F.lit(False))
    stats = (
        archive.rows()
        .groupBy(archive.folder, expired)
        .agg(F.count("*"), F.count_distinct("_metadata.file_path"))
    )
    return {
        path: _PartitionStats(rows, files, is_expired)
        for path, is_expired, rows, files in stats.collect()
    }


def _merged(archive: FileTable, max_files: dict[str, int]) -> DataFrame:
    """Repartition the given table partitions for compaction, using no more tasks for each than its file limit.

    Rows are hashed by file path and row index, which spreads exact duplicates and is deterministic across task retries.
    """
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    df = archive.rows(max_files).withColumns(
        {"_place": position_hash, "_folder": archive.folder}
    )
    lookup = _broadcast_daily_lookup(
        archive.spark, list(max_files.items()), "_folder string, _files int"
    )
    salted = df.join(lookup, "_folder").withColumn("_place", F.pmod("_place", "_files"))
    return spread(salted.drop("_folder", "_files"), *PARTITION_KEYS, "_place").drop(
        "_place"
    )


def _repartition_by_delivery(df: DataFrame) -> DataFrame:
    """Assign each delivery date its own range of Spark partitions, one per ``ROWS_PER_FILE`` rows."""
    df = df.withColumn(
        "_delivery",
        F.coalesce(F.col("received_at").cast("date").cast("string"), F.lit("")),
    )
    partition_ranges, total_partitions = [], 0
    for delivery_date, row_count in sorted(df.groupBy("_delivery").count().collect()):
        num_partitions = math.ceil(row_count / ROWS_PER_FILE)
        partition_ranges.append((delivery_date, total_partitions, num_partitions))
        total_partitions += num_partitions
    lookup = _broadcast_daily_lookup(
        df.sparkSession, partition_ranges, "_delivery string, _first int, _share int"
    )
    joined = df.withColumn("_split", F.spark_partition_id()).join(lookup, "_delivery")
    partition_id = F.col("_first") + F.col("_split") % F.col("_share")
    return joined.repartitionById(max(total_partitions, 1), partition_id).drop(
        "_split", *lookup.columns
    )


def _broadcast_daily_lookup(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Build a broadcast lookup table. With one row per date, it is always small enough to broadcast."""
    return F.broadcast(create_small_df(spark, rows, schema))
