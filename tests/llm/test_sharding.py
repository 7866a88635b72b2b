"""Tests that k-d tree shards have disjoint bounding boxes and stay balanced even with tied values."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortmill.llm.sharding import ShardLayout, fit_tree, assign_slots, write_shards
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows

SCHEMA = "doc_id bigint, x double, y double, source string, size bigint, copy_of bigint"


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


def assert_balanced(rows, num_shards):
    sizes = [
        sum(row.size or 0 for row in group_by_shard(rows)[shard])
        for shard in range(num_shards)
    ]
    assert sizes == pytest.approx(
        [sum(row.size or 0 for row in rows) / num_shards] * num_shards, rel=0.03
    )


def test_shards_match_target_size_and_have_disjoint_bounding_boxes(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, rng.random(), rng.paretovariate(0.5), "web", rng.randint(1, 40), n)
        for n in range(3000)
    ]
    df = create_small_df(spark, rows, SCHEMA)
    total_bytes = sum(row[4] for row in rows)
    tree = fit_tree(
        df, ShardLayout(["x", "y"], "size"), target_bytes=total_bytes // 5 + 1
    )
    write_shards(tree.assign(df), str(tmp_path / "shards"))
    assignments = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert_balanced(assignments, 5)
    assert {split.axis for level in tree.levels for split in level} == {0, 1}
    boxes = [
        [sorted(row[axis] for row in shard) for axis in "xy"]
        for shard in group_by_shard(assignments).values()
    ]
    for left_box, right_box in combinations(boxes, 2):
        assert any(
            left[-1] < right[0] or right[-1] < left[0]
            for left, right in zip(left_box, right_box)
        )


def test_splits_hot_group_and_colocates_small_groups(spark, nothing_is_small):
    hot_group = [(n, 1.0, 1.0, "hot", 10, -1) for n in range(1000)]
    values = [None, math.nan, math.inf, -math.inf, 1.0, 2.0]
    small_groups = [
        (1000 + n, values[n // 3 % 6], None, [None, "hot"][n // 3 % 2], 10, n // 3)
        for n in range(2100)
    ]
    edge_cases = [
        (None, None, None, None, None, None),
        (None, 0.0, None, "", 0, 5000),
        small_groups[0],
    ]
    df = create_small_df(
        spark, hot_group + small_groups + edge_cases, SCHEMA
    ).withColumns({"shard": F.lit("old"), "point": F.lit(1)})
    tree = fit_tree(
        df, ShardLayout(["x", "y", "source"], "size", group="copy_of"), shards=4
    )
    assignments = assign_slots(tree.assign(df)).collect()

    assert_same_rows(
        [row[:6] for row in assignments], hot_group + small_groups + edge_cases
    )
    assert_balanced(assignments, 4)
    shards_per_group = Counter(
        group for group, _ in {(row.copy_of, row.shard) for row in assignments}
    )
    assert shards_per_group.pop(-1) > 1 and set(shards_per_group.values()) == {1}
    for shard in group_by_shard(assignments).values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, 5, 1)]], ids=["no rows", "one row"]
)
def test_fewer_rows_than_shards(spark, rows):
    df = create_small_df(spark, rows, SCHEMA)
    assignments = assign_slots(
        fit_tree(df, ShardLayout(["x", "source"], "size"), shards=3).assign(df)
    ).collect()
    assert [(row.shard in range(3), row.slot) for row in assignments] == [
        (True, 0)
    ] * len(rows)
