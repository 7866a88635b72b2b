"""Tests that keyed merges minimise rewrites and shuffles, and leave the table unchanged on failure."""

import pytest
from pyspark.sql import functions as F

from cohortmill.operators.sizing import input_bytes
from cohortmill.plans.sandbox import Sandbox
from cohortmill.sources.keyed_tables import (
    KeyedTable,
    fit_range_partition_expr,
    range_partition_expr,
)
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows

SCHEMA = "key bigint, label string"
INITIAL_ROWS = [(key, "old") for key in [None, 5, *range(30)]]


@pytest.fixture
def table(spark):
    sandbox = Sandbox(spark)
    df = create_small_df(spark, INITIAL_ROWS, SCHEMA)
    keyed_table = KeyedTable.ensure(
        spark,
        sandbox.table,
        df.schema,
        sandbox.location,
        "key",
        range_partition_expr("key", 10),
        3,
    )
    keyed_table.load(df)
    return keyed_table


def keys(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "key bigint")


def test_merge_rewrites_only_affected_partitions(spark, table, either_size):
    def get_unaffected_files():
        return set(
            spark.table(table.name)
            .where("key IS NULL OR key div 10 = 2")
            .select(F.input_file_name())
            .collect()
        )

    files_before = get_unaffected_files()
    new_rows = [(5, "new"), (77, "new")]
    for _ in range(5):
        table.merge(
            keys(spark, 5, 77, 99, *range(10, 20)),
            create_small_df(spark, new_rows, SCHEMA),
        )
    unchanged_rows = [row for row in INITIAL_ROWS if row[0] not in (5, *range(10, 20))]
    assert_same_rows(
        spark.table(table.name).select("key", "label").collect(),
        unchanged_rows + new_rows,
    )
    assert get_unaffected_files() == files_before
    assert table.files.superseded_loads() == []


def test_merge_write_failure_leaves_table_unchanged(spark, table):
    failing_df = spark.range(5, 6).select(
        F.col("id").alias("key"), F.raise_error("stopped on purpose").alias("label")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(
            keys(spark, 5, 15),
            failing_df.withColumn("label", F.col("label").cast("string")),
        )
    spark.catalog.refreshTable(table.name)
    assert_same_rows(table.rows().collect(), INITIAL_ROWS)


def test_target_table_is_not_shuffled_when_keys_exceed_broadcast_threshold(
    spark, table, nothing_is_small, capsys
):
    table.without(keys(spark, 5), [0]).explain()
    target_plan, _, keys_plan = capsys.readouterr().out.partition("FileScan")
    assert (
        "SortMergeJoin" in target_plan
        and "Exchange" not in target_plan
        and keys_plan.count("Exchange") == 1
    )


def test_file_count_is_bounded_by_data_size_for_sparse_keys(spark):
    df = spark.range(0, 2**26, 2**6).toDF("key")
    stored_df = Sandbox(spark).load_keyed_table(df, "key").rows()
    assert stored_df.count() == 2**20
    assert (
        stored_df.select(F.input_file_name()).distinct().count()
        <= input_bytes(df) // 2**20
    )


def test_fitted_range_partitions_are_balanced_and_preserve_key_locality_despite_outliers(
    spark,
):
    df = keys(spark, None, -(2**63), 2**63 - 1, *range(0, 8_000_000, 1000))
    partitioned_df = df.withColumn(
        "partition", F.expr(fit_range_partition_expr(df, "key", 8))
    )
    partition_sizes = dict(partitioned_df.groupBy("partition").count().collect())
    assert partition_sizes.pop(-1) == 1 and list(
        partition_sizes.values()
    ) == pytest.approx([1000] * 8, rel=0.4)
    assert (
        partitioned_df.where("key BETWEEN 3000000 AND 3900000")
        .select("partition")
        .distinct()
        .count()
        <= 2
    )


@pytest.mark.parametrize("values", [[], [None], [7, 7], [-(2**63), 2**63 - 1]])
def test_fit_range_partition_expr_handles_edge_case_keys(spark, values):
    partition_expr = fit_range_partition_expr(keys(spark, *values), "key", 2)
    assert {
        partition
        for (partition,) in keys(spark, 5, *values).selectExpr(partition_expr).collect()
    } <= {-1, 0, 1}
