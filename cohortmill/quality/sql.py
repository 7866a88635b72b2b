"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from cohortmill.operators.sql import EDUCATION_CODE, in_segment, number

_STRING_COLUMNS = ("gender", "country", "remarks")
_DOUBLE_COLUMNS = ("age", "education_level", "raw_score")
_OTHER_COLUMNS = (
    "result_id",
    "user_id",
    "sitting_id",
    "subtest_id",
    "taken_at",
    "received_at",
)
_CONTENT_COLUMNS = "raw_score, user_id, sitting_id, subtest_id, gender, age, country, education_level, taken_at, remarks"


def _column_profile_sql(column: str) -> str:
    value_expr = number(column) if column in _DOUBLE_COLUMNS else column
    numeric_expr = value_expr if column in _DOUBLE_COLUMNS else "NULL"
    string_expr = column if column in _STRING_COLUMNS else "NULL::VARCHAR"
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
               count({column}) - count({value_expr}) AS nan_count, count(DISTINCT {value_expr}) AS distinct_count,
               min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value,
               max(length({string_expr}))::INT AS max_length
        FROM assessments
    """


COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, _STRING_COLUMNS + _DOUBLE_COLUMNS + _OTHER_COLUMNS)
)

DAILY_QUALITY_TREND = f"""
WITH days AS (
    SELECT unnest(generate_series(min(received_at::DATE), max(received_at::DATE), INTERVAL 1 DAY))::DATE
           AS received_date
    FROM assessments
),
counted AS (
    SELECT received_date, count(received_at) AS row_count,
           count(received_at) FILTER (
               gender IS NULL OR country IS NULL OR {number("age")} IS NULL OR {number("education_level")} IS NULL
               OR {number("raw_score")} IS NULL
           ) AS incomplete_rows,
           count(*) FILTER (received_at > taken_at + INTERVAL 24 HOUR) AS late_rows,
           count(*) FILTER {in_segment()} AS segment_rows
    FROM days LEFT JOIN assessments ON received_at::DATE = received_date
    GROUP BY received_date
)
SELECT *, coalesce(sum(row_count) OVER (ORDER BY received_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT
              AS previous_week_rows
FROM counted
"""

DEDUPLICATE_RESULTS = f"""
SELECT *, count(*) OVER result AS deliveries, count(DISTINCT ({_CONTENT_COLUMNS})) OVER result > 1 AS conflicting
FROM assessments
WHERE result_id IS NOT NULL
WINDOW result AS (PARTITION BY result_id)
QUALIFY row_number() OVER (
    result ORDER BY received_at DESC NULLS LAST, {_CONTENT_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST
) = 1
"""

QUARANTINE_LOAD = f"""
WITH screened AS (
    SELECT *, nullif(concat_ws(',',
        if(gender IS NULL, 'gender', NULL), if({number("age")} IS NULL, 'age', NULL),
        if(country IS NULL, 'country', NULL),
        if({number("education_level")} IS NULL, 'education_level', NULL),
        if({number("raw_score")} IS NULL, 'raw_score', NULL),
        if(EXISTS (FROM degree_codes d(code, text) WHERE code = {EDUCATION_CODE} AND text IS NOT NULL), NULL,
            'description')
    ), '') AS reasons
    FROM assessments
)
SELECT * EXCLUDE (reasons), if(reasons IS NULL, 'accepted', 'quarantine') AS destination, reasons FROM screened
"""

APPROX_HEAVY_ACCOUNTS = """
SELECT user_id, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM assessments
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY estimated_rows * 1000 >= total_rows
"""

OUTLIER_CLIPPING = """
WITH RECURSIVE clipping AS (
    SELECT result_id, subtest_id, raw_score, 0 AS round_no, false AS removed
    FROM assessments WHERE subtest_id IS NOT NULL AND isfinite(raw_score)
    UNION ALL
    SELECT * FROM (
        SELECT result_id, subtest_id, raw_score, round_no + 1,
               min(raw_score) OVER kept < max(raw_score) OVER kept
               AND abs(raw_score - avg(raw_score) OVER kept) > 3 * stddev_pop(raw_score) OVER kept AS goes
        FROM clipping WHERE NOT removed
        WINDOW kept AS (PARTITION BY subtest_id)
    )
    QUALIFY bool_or(goes) OVER (PARTITION BY subtest_id)
)
SELECT * EXCLUDE (removed) FROM clipping WHERE removed
"""
