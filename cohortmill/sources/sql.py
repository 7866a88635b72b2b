"""DuckDB reference SQL that the tests use to verify the queries in this package."""

from cohortmill.operators.sql import SUMMARY_AGGREGATES

CSV_INFERRED_SUMMARY = f"""
SELECT nullif(gender, '') AS gender, nullif(country, '') AS country, {SUMMARY_AGGREGATES} FROM assessments GROUP BY 1, 2
"""

SNAPSHOT_WRITE = """
WITH changed AS (SELECT * EXCLUDE (change_id, change_type, changed_at) FROM assessment_changes)
SELECT DATE '2026-01-15' AS run_date, * FROM assessments
UNION ALL SELECT DATE '2026-01-15', * FROM changed WHERE NOT EXISTS (FROM assessments)
UNION ALL SELECT DATE '2026-01-16', * FROM changed
"""

SNAPSHOT_READ = "SELECT * FROM assessments"

SQL_OVER_VIEW = (
    "SELECT subtest_id, count(*) AS records FROM assessments GROUP BY subtest_id"
)

TABLE_CREATE = "SELECT * FROM assessments"

TABLE_FULL_REFRESH = "SELECT * FROM assessments"

TABLE_SCAN = "SELECT * FROM assessments"

TABLE_PROPERTIES = """
SELECT * FROM (VALUES ('format-version', '2'), ('write.format.default', 'parquet')) t(property_key, property_value)
"""
