"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from cohortmill.operators.sql import curated, in_segment, number


def _upsert_sql(predicate: str = "true") -> str:
    return f"""
        WITH last_changes AS (
            SELECT * FROM assessment_changes WHERE {predicate}
            QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY changed_at DESC, change_id DESC) = 1
        )
        SELECT * FROM assessments ANTI JOIN last_changes USING (result_id) WHERE {predicate}
        UNION ALL SELECT * EXCLUDE (change_id, change_type, changed_at) FROM last_changes WHERE change_type <> 'delete'
    """


def _segment_as_of_sql(run_date: str) -> str:
    snapshot_sql = _upsert_sql(f"received_at < TIMESTAMP '{run_date}'")
    return f"SELECT DATE '{run_date}' AS run_date, * FROM ({snapshot_sql}) WHERE {in_segment()}"


TABLE_UPSERT = _upsert_sql()

SEGMENT_INCREMENTAL_REFRESH = curated(in_segment(), source=f"({TABLE_UPSERT})")

SNAPSHOT_DIFF = f"""
SELECT result_id, user_id, subtest_id, age, education_level, raw_score,
       count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
FROM (SELECT true AS is_old, * FROM assessments UNION ALL SELECT false, * FROM ({TABLE_UPSERT}))
WHERE {in_segment()}
GROUP BY ALL
HAVING old_copies <> new_copies
"""

POINT_IN_TIME_BACKFILL = " UNION ALL ".join(
    map(_segment_as_of_sql, ["2025-12-01", "2026-01-01", "2026-02-01", "2026-03-01"])
)

DATED_HISTORY_LOAD = """
SELECT strftime(taken_at, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS row_count,
       count(*) FILTER (received_at IS NULL OR received_at >= TIMESTAMP '2026-02-01') AS second_load_rows
FROM assessments
WHERE taken_at IS NOT NULL
GROUP BY folder
"""

# The expected file counts assume at most one million rows per delivery and per daily partition.
ARCHIVE_MAINTENANCE = """
SELECT strftime(taken_at, 'year=%Y/month=%m/day=%d') AS folder,
       if(min(taken_at) < TIMESTAMP '2025-12-01', 'expired', 'kept') AS status,
       count(*) AS rows_before, if(status = 'kept', rows_before, 0) AS rows_after,
       count(DISTINCT coalesce(received_at::DATE::VARCHAR, '')) AS files_before,
       (status = 'kept')::BIGINT AS files_after
FROM assessments
WHERE taken_at IS NOT NULL
GROUP BY folder
"""

RESPONDENT_ERASURE = f"""
WITH withdrawn AS (
    SELECT result_id FROM assessment_changes
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
),
accounts AS (SELECT user_id FROM assessments SEMI JOIN withdrawn USING (result_id)),
remaining AS (SELECT * FROM assessments ANTI JOIN withdrawn USING (result_id) ANTI JOIN accounts USING (user_id))
SELECT 'archive' AS store, * FROM remaining
UNION ALL SELECT 'table', * FROM remaining WHERE {in_segment()}
"""

RESPONDENT_HISTORY = f"""
WITH instants AS (
    SELECT user_id, taken_at, gender, country, {number("education_level")} AS education
    FROM assessments
    WHERE user_id IS NOT NULL AND taken_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, taken_at ORDER BY gender DESC NULLS LAST, country DESC NULLS LAST,
        education DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM instants
    WINDOW account AS (PARTITION BY user_id ORDER BY taken_at)
    QUALIFY row_number() OVER account = 1 OR gender IS DISTINCT FROM lag(gender) OVER account
         OR country IS DISTINCT FROM lag(country) OVER account OR education IS DISTINCT FROM lag(education) OVER account
)
SELECT user_id, row_number() OVER account AS version_no, gender, country, education AS education_level,
       taken_at AS valid_from, lead(taken_at) OVER account AS valid_to
FROM starts
WINDOW account AS (PARTITION BY user_id ORDER BY taken_at)
"""
