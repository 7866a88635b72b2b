"""Check that every query with a reference SQL implementation returns the same result as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortmill.registry import named_queries
from cohortmill.session import session_settings
from tests.comparing import LARGE_DATA_CONF, assert_matches_sql

# These queries have no exact SQL equivalent, so their properties are tested elsewhere.
WITHOUT_SQL = {
    "approx_score_quantiles",
    "approx_segment_reach",
    "education_imputation",
    "regression_norms",
    "score_profile_clusters",
    "segment_discovery",
    "stratified_audit_sample",
    "subtest_factors",
}
QUERIES = {
    name: query for name, query in named_queries().items() if name not in WITHOUT_SQL
}

# Spark session settings for each dataset directory fixture.
SETTINGS = {
    "small_dir": {},
    "awkward_dir": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_dir": {},
}


def compare(spark, query, data_dir, settings):
    reference_sql = getattr(
        importlib.import_module(query.__module__.replace(".queries", ".sql")),
        query.__name__.upper(),
    )
    session = spark.newSession()
    with session_settings(session, settings):
        assert_matches_sql(query(session, data_dir), reference_sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, because a single query on tiny data leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare,
            spark,
            QUERIES[case["name"]],
            request.getfixturevalue(case["data"]),
            SETTINGS[case["data"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
