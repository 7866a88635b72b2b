"""Skew-aware joins between a large left side and a right side of any size that has few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import all_of, as_column
from cohortmill.operators.sizing import is_small, get_shuffle_partitions
from cohortmill.sources.storage import create_small_df

BUCKETS_PER_PARTITION = 16
STREAM_SALT_BUCKETS = 16


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join with an optional ``where`` condition. Key columns appear once.

    A small right side is broadcast. Otherwise both sides are shuffled, after a pass over the keys detects hot keys
    that would overload a partition. Their left rows are salted across several partitions, and only their right rows
    are replicated to each. Size estimates are reliable for stored data, so pass a derived right side through
    ``materialize_summary`` or ``materialize`` first. If the join keys are expensive to compute and already stored,
    pass them as ``row_keys`` so that ``left_df`` is read only once.
    """
    key_aliases = {key: f"_side_{key}" for key in join_keys}
    right_df = right_df.withColumnsRenamed(key_aliases)
    if is_small(right_df):
        right_df = F.broadcast(right_df)
    else:
        row_keys = left_df if row_keys is None else row_keys
        left_df, right_df = (
            _salt_all_keys(left_df, right_df)
            if left_df.isStreaming
            else _salt_hot_keys(left_df, row_keys, right_df, key_aliases)
        )
        key_aliases["_salt"] = "_side_salt"
    join_condition = all_of(
        as_column(key) == as_column(alias) for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df, join_condition if where is None else join_condition & where, how
    ).drop("_salt", *key_aliases.values())


def count_rows_per_bucket(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the row count of each hash bucket. The number of buckets must be fixed."""
    buckets, counts = df.groupBy(bucket).count().toArrow().columns
    return dict(zip(buckets.to_pylist(), counts.to_pylist()))


def _salt_all_keys(
    stream_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt every key across a few partitions, since a stream's keys cannot be counted in advance."""
    return (
        stream_df.withColumn("_salt", F.spark_partition_id() % STREAM_SALT_BUCKETS),
        right_df.withColumn(
            "_side_salt",
            F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1))),
        ),
    )


def _salt_hot_keys(
    left_df: DataFrame,
    row_keys: DataFrame,
    right_df: DataFrame,
    key_aliases: dict[str, str],
) -> tuple[DataFrame, DataFrame]:
    num_partitions = get_shuffle_partitions(left_df.sparkSession)

    def hash_to_bucket(columns: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*columns), BUCKETS_PER_PARTITION * num_partitions)

    left_bucket = hash_to_bucket([as_column(key) for key in key_aliases])
    left_schema = left_df.schema.toNullable()
    right_bucket = hash_to_bucket(
        [
            as_column(alias).try_cast(left_schema[key].dataType)
            for key, alias in key_aliases.items()
        ]
    )
    bucket_sizes = count_rows_per_bucket(row_keys, left_bucket)
    half_partition_size = max(sum(bucket_sizes.values()) // (2 * num_partitions), 1)
    # A hot bucket holds at least a partition's worth of rows, so the list is bounded by the number of partitions.
    hot_buckets = [
        (bucket, size // half_partition_size)
        for bucket, size in bucket_sizes.items()
        if size >= 2 * half_partition_size
    ]
    salt_counts_df = F.broadcast(
        create_small_df(left_df.sparkSession, hot_buckets, "_bucket bigint, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(
        df: DataFrame, bucket: Column, salt_col: str, salt: Column
    ) -> DataFrame:
        return (
            df.join(salt_counts_df, bucket == F.col("_bucket"), "left")
            .withColumn(salt_col, salt)
            .drop("_bucket", "_salts")
        )

    # Salt by partition ID: unlike a row hash, it separates exact duplicates, and unlike a random number, it is
    # stable across task retries.
    return (
        add_salt(left_df, left_bucket, "_salt", F.spark_partition_id() % num_salts),
        add_salt(
            right_df,
            right_bucket,
            "_side_salt",
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        ),
    )
