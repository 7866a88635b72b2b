"""Date-partitioned Parquet snapshots, stored as ``year=YYYY/month=MM/day=DD`` directories under a root path.

Concurrent writes to the same date are not supported.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.errors import EmptySnapshotError, SchemaChangeError
from cohortmill.functions.dates import PARTITION_KEYS, parse_run_date, partition_keys
from cohortmill.sources.storage import (
    join_path,
    list_folder,
    create_empty_df,
    read_parquet_folder,
    overwrite_partitions,
)


def snapshot_path(root: str, run_date: str | date) -> str:
    snapshot_date = parse_run_date(run_date)
    return join_path(
        root,
        f"year={snapshot_date.year:04d}/month={snapshot_date.month:02d}/day={snapshot_date.day:02d}",
    )


def write_snapshots(
    df: DataFrame,
    root: str,
    date_column: str,
    outer: Sequence[str] = (),
    inner: Sequence[str] = (),
) -> None:
    """Overwrite the snapshot of every date in ``date_column`` in a single pass, leaving other dates unchanged.

    The date is stored only in the partition path. ``outer`` and ``inner`` are additional partition columns
    placed before and after the date partitions.
    """
    conflicting_cols = [name for name in df.columns if name.lower() in PARTITION_KEYS]
    if conflicting_cols:
        raise SchemaChangeError(
            f"columns {conflicting_cols} would be lost to the folder names of a snapshot"
        )
    snapshot_df = df.withColumns(partition_keys(date_column)).drop(date_column)
    overwrite_partitions(snapshot_df, root, *outer, *PARTITION_KEYS, *inner)


def write_snapshot(
    df: DataFrame, root: str, run_date: str | date, even_if_empty: bool = False
) -> str:
    """Overwrite one date's snapshot and return its path. Empty input is a no-op unless ``even_if_empty`` is set."""
    snapshot_date = parse_run_date(run_date)
    if even_if_empty and df.isEmpty():
        create_empty_df(df.sparkSession, df.schema).write.mode("overwrite").parquet(
            snapshot_path(root, snapshot_date)
        )
    else:
        write_snapshots(
            df.withColumn("_run_date", F.lit(snapshot_date)), root, "_run_date"
        )
    return snapshot_path(root, snapshot_date)


def has_snapshot(spark: SparkSession, root: str, run_date: str | date) -> bool:
    return any(
        not name.startswith(("_", "."))
        for name in list_folder(spark, snapshot_path(root, run_date))
    )


def read_snapshot(spark: SparkSession, root: str, run_date: str | date) -> DataFrame:
    """Read one date's snapshot in the schema it was written with, excluding the date partition columns."""
    path = snapshot_path(root, run_date)
    if not has_snapshot(spark, root, run_date):
        raise EmptySnapshotError(f"there is no snapshot at {path}")
    return spark.read.parquet(path)


def read_snapshots(
    spark: SparkSession, root: str, schema: StructType | str
) -> DataFrame:
    """Read all snapshots with a common schema, prepending a ``run_date`` column derived from the partition path."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    snapshots_df = read_parquet_folder(
        spark, root, f"{schema.toNullable().toDDL()}, year int, month int, day int"
    )
    return snapshots_df.select(
        F.make_date(*PARTITION_KEYS).alias("run_date"), "*"
    ).drop(*PARTITION_KEYS)
