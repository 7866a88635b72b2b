"""Catalog tables that support upserts and deletes by key.

A keyed table is a regular Parquet table, partitioned by an expression over its key and bucketed by the key itself. A
merge reads and rewrites only the affected partitions. Bucketing means that only the merge keys and the new rows are
shuffled, never the existing rows. Each partition has one file per bucket, so the two counts are chosen together.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.functions.columns import as_column, quote_name
from cohortmill.operators.sizing import input_bytes, is_small, get_shuffle_partitions
from cohortmill.sources.file_tables import FileTable
from cohortmill.sources.tables import (
    TABLE_PROPERTIES,
    align_to_schema,
    ensure_table,
    read_table,
)

PARTITION = "key_partition"
BYTES_PER_FILE = 2**22
FILES_PER_BUCKET = 8
MAX_PARTITIONS = 256

_PARTITION_RULE = "cohortmill.partition.rule"


def range_partition_expr(
    key: str, width: int = 2**20, num_partitions: int = MAX_PARTITIONS
) -> str:
    """Return SQL that range-partitions an integer key, so changes to recent keys affect few partitions.

    Null keys go to a separate partition.
    """
    return f"coalesce(pmod({quote_name(key)} div {width}, {num_partitions}), -1)"


def fit_range_partition_expr(df: DataFrame, key: str, num_partitions: int) -> str:
    """Return a ``range_partition_expr`` that splits the keys of ``df`` into about one range per partition.

    The width is derived from the interquartile range, which makes it robust to outliers.
    """
    quartiles = (
        df.agg(F.percentile_approx(as_column(key), [0.25, 0.75], 100)).first()[0]
        if num_partitions > 1
        else None
    )
    q1, q3 = map(int, quartiles or (0, 0))
    return range_partition_expr(
        key, min(1 + 2 * (q3 - q1) // num_partitions, 2**62), num_partitions
    )


def hash_partition_expr(key: str, num_partitions: int) -> str:
    return f"pmod(xxhash64({quote_name(key)}), {num_partitions})"


def estimate_table_layout(df: DataFrame) -> tuple[int, int]:
    """Estimate partition and bucket counts for a table derived from ``df``, targeting ``BYTES_PER_FILE`` per file.

    A merge runs one task per bucket, so buckets are added first until all cores are used. Partitions are added next,
    up to ``FILES_PER_BUCKET``, and then more buckets, capped at the number of shuffle partitions.
    """
    spark = df.sparkSession
    num_files = 1 + input_bytes(df) // BYTES_PER_FILE
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = min(
        num_files,
        get_shuffle_partitions(spark),
        num_cores * math.ceil(num_files / (num_cores * FILES_PER_BUCKET)),
    )
    return min(math.ceil(num_files / num_buckets), MAX_PARTITIONS), num_buckets


@dataclass(frozen=True)
class KeyedTable:
    """A table created by ``ensure``. Querying it by name returns the current rows with ``key_partition`` appended."""

    files: FileTable

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        table: str,
        schema: StructType,
        location: str,
        key: str,
        partition_rule: str | None = None,
        num_buckets: int | None = None,
    ) -> "KeyedTable":
        """Create an empty table if it does not exist.

        ``partition_rule`` is a SQL expression that references only the key. It defaults to ``range_partition_expr``.
        """
        num_buckets = num_buckets or get_shuffle_partitions(spark)
        layout = f"PARTITIONED BY ({PARTITION} INT) CLUSTERED BY ({quote_name(key)}) INTO {num_buckets} BUCKETS"
        properties = {
            **TABLE_PROPERTIES,
            _PARTITION_RULE: partition_rule or range_partition_expr(key),
        }
        ensure_table(
            spark, table, schema, location, properties=properties, layout=layout
        )
        if not (keyed_table := cls.find(spark, table)):
            raise ValueError(f"{table} exists already and is not laid out by key")
        return keyed_table

    @classmethod
    def find(cls, spark: SparkSession, table: str) -> "KeyedTable | None":
        file_table = FileTable.find(spark, table)
        return (
            cls(file_table)
            if file_table
            and _PARTITION_RULE in file_table.details.get("table_properties", {})
            else None
        )

    @property
    def name(self) -> str:
        return self.files.name

    @property
    def key(self) -> str:
        return self.files.details["bucket_columns"][0]

    @property
    def buckets(self) -> int:
        return self.files.details["num_buckets"]

    @property
    def partition_rule(self) -> str:
        return self.files.details["table_properties"][_PARTITION_RULE]

    def rows(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the keys in ``near`` map to."""
        return self._rows_where(
            F.lit(True)
            if near is None
            else F.col(PARTITION).isin(self._partitions_of(near))
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.files.switch_to(self.files.stage(self._arranged(df)))

    def merge(self, keys_df: DataFrame, upserts_df: DataFrame) -> None:
        """Delete all rows that match ``keys_df`` and insert ``upserts_df``, whose keys must all be in ``keys_df``.

        The merge is idempotent, and a failure while writing leaves the table unchanged. ``keys_df`` is read twice, so
        it should be materialized.
        """
        if affected_partitions := self._partitions_of(keys_df):
            self.files.expire_own_loads()
            unchanged_df = self.without(keys_df, affected_partitions).withColumn(
                PARTITION, self._partition
            )
            load = self.files.stage(
                unchanged_df.unionByName(self._arranged(upserts_df))
            )
            self.files.switch_to(
                load,
                [f"{PARTITION}={partition_id}" for partition_id in affected_partitions],
            )

    def without(self, keys_df: DataFrame, partitions: list[int]) -> DataFrame:
        """Return the rows in ``partitions`` whose key is not in ``keys_df``, using an anti join."""
        keys_df = keys_df.select(as_column(self.key))
        join_strategy = "broadcast" if is_small(keys_df) else "merge"
        return self._rows_where(F.col(PARTITION).isin(partitions)).join(
            keys_df.hint(join_strategy), self.key, "left_anti"
        )

    @property
    def _partition(self) -> Column:
        return F.expr(self.partition_rule).cast("int")

    def _rows_where(self, condition: Column) -> DataFrame:
        return read_table(self.files.spark, self.name).where(condition).drop(PARTITION)

    def _partitions_of(self, keys_df: DataFrame) -> list[int]:
        return [
            partition_id
            for (partition_id,) in keys_df.select(self._partition).distinct().collect()
        ]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema and rebalance it by partition and bucket."""
        aligned_df, _ = align_to_schema(df, self.rows().schema, evolve=False)
        layout_cols = {
            PARTITION: self._partition,
            "_bucket": F.pmod(F.hash(as_column(self.key)), self.buckets),
        }
        return (
            aligned_df.withColumns(layout_cols)
            .hint("rebalance", *layout_cols)
            .drop("_bucket")
        )
