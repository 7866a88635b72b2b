"""Tests for the generic operators, covering edge cases and comparisons with brute-force implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmill.assessments import DEFAULT_SEGMENT, describe
from cohortmill.errors import DataQualityError, EmptySegmentError
from cohortmill.operators import sizing
from cohortmill.operators.checks import enforce_checks, min_above, build_quality_report
from cohortmill.operators.compare import reconcile
from cohortmill.operators.dominance import count_above
from cohortmill.operators.enrich import enrich
from cohortmill.operators.ordered import (
    lead,
    group_sum,
    max_before,
    build_ordered_groups,
    row_number,
    lag,
    sum_before,
)
from cohortmill.operators.quantiles import compute_distribution, percentile_of
from cohortmill.operators.segments import Above, Equals, Segment, select_segment
from cohortmill.sources.storage import create_small_df
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import INFINITY, NAN


def test_default_segment_filters_with_exclusive_bounds(spark):
    included = [
        {},
        {"education_level": 6.9},
        {"education_level": 8.0},
        {"education_level": 10.0},
    ]
    excluded = [
        {"age": 30.0},
        {"education_level": 6.0},
        {"raw_score": 300.0},
        {"gender": "F"},
        {"country": "US "},
    ]
    excluded += [{name: None} for name in DEFAULT_SEGMENT.columns] + [
        {"age": NAN},
        {"education_level": NAN},
    ]
    segment_df = select_segment(
        made_up.results(spark, *included, *excluded), DEFAULT_SEGMENT
    )
    assert_same_rows(
        describe(segment_df, made_up.make_degrees_df(spark), "f")
        .select("gender", "education_level", "description")
        .collect(),
        [
            ("Female", 7.0, "seven"),
            ("Female", 6.9, "six"),
            ("Female", 8.0, "eight"),
            ("Female", 8.0, 'eight, "again"'),
            ("Female", 10.0, None),
        ],
    )


def test_operators_work_on_any_schema(spark):
    schema = "`shop.kind` string, `net price` int, tags map<string,int>"
    df = create_small_df(
        spark, [("web", 5, [("a", 1)]), ("web", 1, []), ("store", 5, [])], schema
    )
    segment = Segment((Equals("shop.kind", "web"), Above("net price", 2)))
    lookup_df = create_small_df(
        spark,
        [("5.0", "five"), ("5.5", "fraction"), ("n/a", "text")],
        "price string, name string",
    )
    segment_df = select_segment(df, segment)
    assert enforce_checks(segment_df, segment.gate()) == 1
    assert enrich(segment_df, lookup_df, "net price", "price").collect() == [
        ("web", 5, {"a": 1}, "five")
    ]


@pytest.mark.parametrize(
    "flaw, message",
    [
        ({"gender": None}, "not_null on gender failed on 2 rows"),
        ({"raw_score": NAN, "gender": "m"}, "not_null on raw_score failed on 2 rows"),
        ({"gender": "m", "age": 1.0}, "constant on gender failed on 2 rows"),
        (
            {"age": 30.0, "country": "CA"},
            "floor on age failed on 2 rows: the minimum 30.0",
        ),
        ({"country": "CA"}, "constant on country"),
        ({"education_level": 6.0}, "floor on education_level"),
        ({"raw_score": 300.0}, "floor on raw_score"),
    ],
)
def test_quality_gate_reports_first_failed_check(spark, flaw, message):
    with pytest.raises(DataQualityError, match=message):
        enforce_checks(made_up.results(spark, {}, flaw, flaw), DEFAULT_SEGMENT.gate())


def test_quality_gate_fails_on_empty_input(spark):
    empty_df = made_up.results(spark)
    with pytest.raises(EmptySegmentError):
        enforce_checks(empty_df, DEFAULT_SEGMENT.gate())
    failed_checks = (
        build_quality_report(empty_df, DEFAULT_SEGMENT.gate())
        .where("NOT passed")
        .collect()
    )
    assert [
        (row.check_order, row.observed, row.first_failure) for row in failed_checks
    ] == [
        (1, 0, True),
        (8, None, False),
        (10, None, False),
        (11, None, False),
    ]


def test_quality_report_supports_per_group_thresholds(spark):
    df = create_small_df(
        spark, [(1, 5), (1, 2), (2, 5), (2, 2)], "bound int, value int"
    )
    report_df = build_quality_report(
        df, [min_above("value", F.col("bound"))], by=["bound"]
    )
    assert_same_rows(
        report_df.select("bound", "passed").collect(), [(1, True), (2, False)]
    )


def test_reconcile_compares_rows_as_multisets(spark):
    def make_df(*values):
        return create_small_df(spark, [(value,) for value in values], "value double")

    sources = {
        "same": make_df(NAN, 1.0, None, 1.0),
        "swapped": make_df(1.0, None, None, NAN),
        "none": make_df(),
    }
    assert_same_rows(
        reconcile(make_df(1.0, 1.0, None, NAN), sources).collect(),
        [
            ("same", 4, 4, 0, 0, True),
            ("swapped", 4, 4, 1, 1, False),
            ("none", 0, 4, 0, 4, False),
        ],
    )


@pytest.fixture(scope="module")
def skewed_rows():
    """Return skewed rows: keys 0 and null each cover about a third, and about half share one time value."""
    rng = random.Random(0)
    return [
        (
            rng.choice([None, 0, rng.randrange(200)]),
            rng.choice([5, rng.randrange(50)]),
            n,
            rng.choice([None, n % 17]),
        )
        for n in range(3000)
    ]


def test_ordered_scans_match_brute_force(spark, skewed_rows, either_size):
    expected = []
    for _, group in groupby(
        sorted(skewed_rows, key=lambda row: (str(row[0]), row[1:3])),
        key=lambda row: row[0],
    ):
        group = list(group)
        values = [row[3] for row in group]
        total = sum(filter(None, values)) if set(values) != {None} else None
        for index, row in enumerate(group):
            preceding = [value for value in values[:index] if value is not None]
            lag_and_lead = [None, *values, None][index : index + 3 : 2]
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(preceding),
                    total,
                    max(preceding, default=None),
                    *lag_and_lead,
                )
            )

    df = create_small_df(spark, skewed_rows, "key int, time int, tie int, value int")
    scanned = build_ordered_groups(df, ["key"], ["time", "tie"]).scan(
        place=row_number(),
        running=sum_before("value"),
        total=group_sum("value"),
        best=max_before("value"),
        before=lag("value"),
        after=lead("value"),
    )
    assert_same_rows(scanned.rows.collect(), expected)


def test_skewed_groups_split_into_small_blocks_despite_tied_times(
    spark, skewed_rows, nothing_is_small
):
    df = create_small_df(spark, skewed_rows, "key int, time int, tie int, value int")
    block_sizes = Counter(
        build_ordered_groups(df, ["key"], ["time", "tie"])
        .blocked.select("key", "_block")
        .collect()
    )
    assert max(block_sizes.values()) < len(skewed_rows) / 15


def test_percentiles_match_numpy(spark, either_size):
    rng = random.Random(0)
    groups = {
        0: [1.5],
        1: [1.0, 2.0],
        2: [3.0] * 7,
        3: [round(rng.gauss(0, 9), 1) for _ in range(900)],
    }
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    quantiles = [0, 0.1, 0.5, 0.9, 1]
    actual_df = (
        compute_distribution(df, ["key"], "x")
        .groupBy("key")
        .agg(*(percentile_of("x", q) for q in quantiles))
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (key, *np.quantile(values, quantiles).tolist())
            for key, values in groups.items()
        ],
    )


def test_count_above_matches_brute_force(spark, either_size):
    rng = random.Random(0)

    def generate_rows(count, *special_values):
        return [
            (
                rng.choice("aab"),
                *(
                    rng.choice([rng.randint(-9, 30) / 2] * 20 + [-0.0, *special_values])
                    for _ in range(3)
                ),
            )
            for _ in range(count)
        ]

    points = generate_rows(600, None, NAN, INFINITY)
    bounds = generate_rows(200) + [("c", 0.0, 0.0, 0.0)]
    expected = Counter(
        bound
        for bound in set(bounds)
        for point in points
        if point[0] == bound[0]
        and None not in point
        and all(x > lower for x, lower in zip(point[1:], bound[1:]))
    )
    schema = "key string, x double, y double, z double"
    counts_df = count_above(
        create_small_df(spark, points, schema),
        create_small_df(spark, bounds, schema),
        ["key"],
        "xyz",
    )
    assert_same_rows(
        counts_df.collect(), [(*bound, count) for bound, count in expected.items()]
    )


def test_materialize_summary_writes_all_rows_to_files_above_inline_limit(spark):
    assert not sizing.materialize_summary(spark.range(10)).inputFiles()
    large_df = sizing.materialize_summary(spark.range(sizing.MAX_INLINE_ROWS + 5))
    assert large_df.inputFiles() and large_df.count() == sizing.MAX_INLINE_ROWS + 5
