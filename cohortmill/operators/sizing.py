"""DataFrame size estimation, size-based partitioning, materialization and caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources.storage import join_path, create_scratch_folder, scratch_scope

SMALL_BYTES_SETTING = "spark.cohortmill.smallBytes"
DEFAULT_SMALL_BYTES = 10 * 2**20
MAX_INLINE_ROWS = 10_000


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def get_small_bytes_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes to broadcast or process in a single task."""
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source files and other stored inputs."""
    leaf_nodes = _get_optimized_plan(rows).collectLeaves()
    return sum(_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size()))


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``get_small_bytes_threshold``.

    The estimate is based on file sizes and does not trigger a job.
    """
    return _bytes(_get_optimized_plan(rows)) <= get_small_bytes_threshold(
        rows.sparkSession
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size is small, even if joins inflate Spark's estimate of the output."""
    return input_bytes(rows) <= get_small_bytes_threshold(rows.sparkSession)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates lineage and gives a result that has a known size and survives executor loss.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_folder(spark, "step"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Run ``materialize`` within a ``scratch_scope``, so that long-running jobs clean up their temporary files."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a typically small summary, inlining it in the plan if it has at most ``MAX_INLINE_ROWS`` rows.

    A summary of a large input is written to storage before its row count is checked, so it is computed only once.
    """
    is_input_small = has_small_input(summary_df)
    summary_df = summary_df if is_input_small else materialize(summary_df)
    head = summary_df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if head.num_rows > MAX_INLINE_ROWS:
        return materialize(summary_df) if is_input_small else summary_df
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors for the duration of a ``with`` block. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of work that is compute-intensive relative to the data size.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by size.
    """
    spark = rows.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if has_small_input(rows)
        else get_shuffle_partitions(spark)
    )
    return rows.repartition(num_partitions, *keys)


def even_files(rows: DataFrame, *folder_keys: str) -> DataFrame:
    """Rebalance so that output files match the advisory partition size, avoiding one small file per input split.

    Rows for the same partition directory are colocated, and a directory too large for one task is split.
    """
    if folder_keys and has_small_input(rows):
        # Rebalancing would leave a single task to create all partition directories sequentially.
        return spread(rows, *folder_keys)
    return rows.hint("rebalance", *folder_keys)


def coalesce_if_small(summary_df: DataFrame) -> DataFrame:
    """Coalesce a small materialized summary to one partition, so that repeated passes over it need no shuffles."""
    return summary_df.coalesce(1) if is_small(summary_df) else summary_df
