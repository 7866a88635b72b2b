"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from cohortmill.operators.sql import SUMMARY_AGGREGATES, curated, in_segment, number


def parameter(key: str, default: str) -> str:
    return f"CASE WHEN body IS NOT NULL THEN coalesce(json_extract_string(body, '$.{key}'), {default}) END"


def _bound_sql(key: str, default: int) -> str:
    text = parameter(key, f"'{default}'")
    return f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def with_filters(table: str) -> str:
    """Build SQL that selects a table's distinct rows with their JSON ``body``, five filters and a ``valid`` flag."""
    return f"""
        SELECT *, age_min + education_min + score_min IS NOT NULL AS valid
        FROM (
            SELECT *, {parameter("filterGender", "'f'")} AS wanted_gender,
                   {parameter("filterCountry", "'US'")} AS wanted_country,
                   {_bound_sql("filterAgeMin", 30)} AS age_min,
                   {_bound_sql("filterEducationMin", 6)} AS education_min,
                   {_bound_sql("filterRawScoreMin", 300)} AS score_min
            FROM (
                SELECT DISTINCT *, if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), payload, NULL)
                       AS body
                FROM {table}
            )
        )
    """


MATCHES_FILTERS = f"""
gender = wanted_gender AND country = wanted_country AND {number("age")} > age_min
AND {number("education_level")} > education_min AND {number("raw_score")} > score_min
"""

TAGGED_RESULTS = f"""
SELECT segment_id, r.* FROM assessments r JOIN ({with_filters("saved_segments")}) ON {MATCHES_FILTERS}
"""

DATED_REQUESTS = f"""
SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
               THEN TRY_CAST(date_text AS DATE) END AS run_date
FROM (
    SELECT *, {parameter("executionDate", "strftime(requested_at, '%Y-%m-%d')")} AS date_text
    FROM ({with_filters("run_requests")})
)
"""

CURATED_DEFAULT = curated(in_segment())

# CSV does not distinguish empty strings from nulls.
_CSV_ROUND_TRIP_SELECT = "SELECT * REPLACE (nullif(remarks, '') AS remarks, nullif(description, '') AS description)"

CURATE_SEGMENT = f"{_CSV_ROUND_TRIP_SELECT} FROM ({CURATED_DEFAULT})"

PUBLISH_SNAPSHOT = f"""
WITH first_day AS ({CURATED_DEFAULT}), second_day AS ({curated(in_segment("m"))})
SELECT * FROM second_day UNION ALL SELECT * FROM first_day WHERE NOT EXISTS (FROM second_day)
"""

DAILY_RUN = f"SELECT gender, country, {SUMMARY_AGGREGATES} FROM ({CURATED_DEFAULT}) GROUP BY ALL"

DEFAULT_SEGMENT_SUMMARY = DAILY_RUN

OVERRIDE_RUN = f"{_CSV_ROUND_TRIP_SELECT} FROM ({curated(in_segment('m', age=25, education=4, score=200))})"

DAILY_RERUN = f"""
SELECT DATE '2026-01-15' AS run_date, * FROM ({PUBLISH_SNAPSHOT})
UNION ALL SELECT DATE '2026-01-16', * FROM ({CURATED_DEFAULT})
"""

BACKFILL_RUN = f"""
WITH runs(run_no, store, bound) AS (
    VALUES (1, '2026-01-02', 300), (2, '2025-12-30', 350), (3, '2026-01-01', 250), (4, '2025-12-31', 200)
),
stored AS (
    SELECT run_no, store, count(*) AS row_count, min(raw_score) AS min_raw_score
    FROM runs JOIN ({curated(in_segment(score=200))}) ON raw_score > bound
    GROUP BY ALL
)
SELECT store, row_count, min_raw_score FROM stored
UNION ALL SELECT 'table', row_count, min_raw_score FROM stored WHERE run_no = (SELECT max(run_no) FROM stored)
"""

ABORTED_RUN = f"""
WITH first_run AS ({CURATED_DEFAULT}), last_run AS ({curated(in_segment(score=200))}),
runs(run_no, status, new_rows) AS (
    SELECT 1, if(count(*) = 0, 'empty_segment', 'succeeded'), count(*) FROM first_run
    UNION ALL VALUES (2, 'invalid_request', 0), (3, 'invalid_request', 0), (4, 'empty_segment', 0)
    UNION ALL
    SELECT 5, CASE WHEN count(*) = 0 THEN 'empty_segment' WHEN count(description) < count(*) THEN 'quality_failure'
                   ELSE 'succeeded' END, count(*)
    FROM last_run
)
SELECT run_no, status, stored AS snapshot_rows, stored AS table_rows
FROM (SELECT *, if(status = 'succeeded', new_rows, (SELECT count(*) FROM first_run)) AS stored FROM runs)
"""

STAGE_COUNTS = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM assessments
UNION ALL SELECT 'filtered', count(*) FROM assessments WHERE {in_segment()}
UNION ALL SELECT unnest(['joined', 'snapshot', 'published']), count(*) FROM ({CURATED_DEFAULT})
"""


def _reconciliation_sql(run_date: str, condition: str) -> str:
    snapshot = f"FROM assessments WHERE {condition}"
    table = f"FROM assessments WHERE {in_segment()}"
    return f"""
        SELECT DATE '{run_date}' AS run_date, (SELECT count(*) {snapshot}) AS snapshot_rows,
               (SELECT count(*) {table}) AS table_rows,
               (SELECT count(*) FROM ({snapshot} EXCEPT ALL {table})) AS missing_rows,
               (SELECT count(*) FROM ({table} EXCEPT ALL {snapshot})) AS extra_rows
    """


LOAD_RECONCILIATION = f"""
SELECT *, missing_rows + extra_rows = 0 AS reconciled
FROM (
    {_reconciliation_sql("2026-01-14", in_segment("m"))}
    UNION ALL {_reconciliation_sql("2026-01-15", in_segment())}
    UNION ALL {_reconciliation_sql("2026-01-16", in_segment(score=250))}
)
"""

REQUEST_RESOLUTION = f"""
SELECT run_id, body IS NOT NULL AS readable, if(body IS NOT NULL, 'data-bucket', NULL) AS raw_bucket,
       {parameter("rawKey", "'raw/battery14_df.csv'")} AS raw_key,
       {parameter("degreesKey", "'raw/degrees.csv'")} AS degrees_key,
       {parameter("curatedPrefix", "'curated'")} AS curated_prefix,
       {parameter("icebergPrefix", "'iceberg'")} AS iceberg_prefix,
       {parameter("databaseName", "'assessment_db'")} AS database_name,
       {parameter("tableName", "'battery_filtered'")} AS table_name,
       {parameter("filterGender", "'f'")} AS filter_gender,
       {parameter("filterAgeMin", "'30'")} AS filter_age_min,
       {parameter("filterCountry", "'US'")} AS filter_country,
       {parameter("filterEducationMin", "'6'")} AS filter_education_min,
       {parameter("filterRawScoreMin", "'300'")} AS filter_raw_score_min,
       date_text AS execution_date
FROM ({DATED_REQUESTS})
"""

DATE_PARTITION_KEYS = f"""
SELECT run_id, run_date IS NOT NULL AS date_valid, run_date, strftime(run_date, '%Y') AS year_key,
       strftime(run_date, '%m') AS month_key, strftime(run_date, '%d') AS day_key,
       {parameter("curatedPrefix", "'curated'")} || strftime(run_date, '/year=%Y/month=%m/day=%d/') AS snapshot_path
FROM ({DATED_REQUESTS})
WHERE body IS NOT NULL
"""

_BROAD_SEGMENT = in_segment(age=17, education=0, score=0)

RUN_REPORT = f"""
WITH entries(section, names, texts) AS (
    VALUES
    ('parameter', ['rawKey', 'filterAgeMin', 'filterEducationMin', 'filterRawScoreMin', 'filterCountry'],
                  ['raw/results.csv', '17', '0', '0', 'US']),
    ('parameter', ['filterGender', 'executionDate', 'rawBucket', 'degreesKey'],
                  ['f', '2026-01-15', 'data-bucket', 'raw/degrees.csv']),
    ('parameter', ['curatedPrefix', 'icebergPrefix', 'databaseName', 'tableName'],
                  ['curated', 'iceberg', 'assessment_db', 'battery_filtered']),
    ('override', ['rawKey', 'filterAgeMin', 'filterEducationMin', 'filterRawScoreMin', 'filterCountry'],
                 ['raw/battery14_df.csv', '30', '6', '300', 'US']),
    ('ignored', ['filtergender', 'rawBucket'], ['m', 'elsewhere']),
    ('schema', ['result_id', 'user_id', 'sitting_id', 'subtest_id'], ['bigint', 'bigint', 'bigint', 'bigint']),
    ('schema', ['gender', 'country', 'remarks', 'description'], ['string', 'string', 'string', 'string']),
    ('schema', ['age', 'education_level', 'raw_score'], ['double', 'double', 'double']),
    ('schema', ['taken_at', 'received_at'], ['timestamp_ntz', 'timestamp_ntz'])
),
filtered AS (FROM assessments WHERE {_BROAD_SEGMENT})
SELECT section, unnest(names) AS name, unnest(texts) AS value
FROM entries WHERE section <> 'schema' OR EXISTS (FROM filtered)
UNION ALL SELECT 'count', 'raw', count(*)::VARCHAR FROM assessments
UNION ALL SELECT 'count', 'filtered', count(*)::VARCHAR FROM filtered
UNION ALL SELECT 'count', 'published', count(*)::VARCHAR FROM ({curated(_BROAD_SEGMENT)})
"""
