"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.ordered import build_ordered_groups
from cohortmill.registry import named_queries
from cohortmill.session import session_settings
from tests.comparing import assert_same_rows


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"- Exchange ", plan_text))


def test_segment_query_pushes_down_filters_and_prunes_columns(plan):
    plan_text = plan("default_segment_summary")
    for predicate in (
        "EqualTo(gender,f)",
        "GreaterThan(age,30.0)",
        "EqualTo(country,US)",
        "GreaterThan(raw_score,300.0)",
    ):
        assert predicate in plan_text
    assert "remarks" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["label_and_enrich", "multi_segment", "score_percentile_ranks", "outlier_clipping"],
)
def test_enrichment_queries_do_not_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 0


@pytest.mark.parametrize(
    "name",
    ["check_not_null", "segment_funnel", "deduplicate_results", "request_resolution"],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), count_shuffles(plan_text)) == (1, 1)
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_json_payloads_are_parsed_once_when_used_in_filters(plan):
    assert plan("snapshot_overwrites").count("from_json") == 1


def test_top_scorers_applies_group_limit_before_final_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("segment_top_scorers"))


def test_cube_does_not_shuffle_by_user_after_explode(plan):
    post_explode_plan = plan("demographic_cube").partition("Generate")[0]
    assert (
        "hashpartitioning(user_id" not in post_explode_plan
        and count_shuffles(post_explode_plan) == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_salts_hot_and_null_keys_when_too_large_to_broadcast(
    spark, nothing_is_small, how
):
    join_key = F.when(F.col("id") % 3 == 0, 10).when(F.col("id") % 3 == 1, F.col("id"))
    left_df = spark.range(30_000, numPartitions=16).select(join_key.alias("key"))
    right_df = spark.range(0, 30_000, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("label")
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_rows = (
            skew_aware_join(left_df, right_df, ["key"], how)
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in joined_rows], left_df.join(right_df, "key", how).collect()
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 30_000 / 8


def test_ordered_groups_are_materialized_only_when_skewed(spark, nothing_is_small):
    uniform_df = spark.range(30_000).withColumn("key", F.col("id") % 5000)
    skewed_df = uniform_df.withColumn("key", F.least("key", F.lit(3000)))
    assert not build_ordered_groups(uniform_df, ["key"], ["id"]).rows.inputFiles()
    assert build_ordered_groups(skewed_df, ["key"], ["id"]).has_blocks


def test_rows_are_compared_by_digest(plan):
    assert "hashpartitioning(digest" in plan("load_reconciliation")
    assert len(re.findall(r"partial_m..\(struct", plan("deduplicate_results"))) == 1
