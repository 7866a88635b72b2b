"""DuckDB reference SQL for this package's queries, written against views named after the datasets.

The tests compare each query with the constant of the same name. The fragments at the top are shared with the
reference SQL of the other packages.
"""


def number(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def in_segment(
    gender: str = "f", age: float = 30, education: float = 6, score: float | str = 300
) -> str:
    return (
        f"(gender = '{gender}' AND country = 'US' AND {number('age')} > {age} "
        f"AND {number('education_level')} > {education} AND {number('raw_score')} > {score})"
    )


def curated(condition: str, source: str = "assessments") -> str:
    return f"""
        SELECT r.* REPLACE ({GENDER_LABEL} AS gender), description
        FROM {source} r LEFT JOIN degree_codes d(code, description) ON code = {EDUCATION_CODE}
        WHERE {condition}
    """


EDUCATION_CODE = "TRY_CAST(trunc(education_level) AS INTEGER)"
GENDER_LABEL = "CASE gender WHEN 'f' THEN 'Female' WHEN 'm' THEN 'Male' ELSE upper(gender[1]) || lower(gender[2:]) END"
HAS_VALID_SCORE = "subtest_id IS NOT NULL AND raw_score BETWEEN 0 AND 1000"
AGE_BAND = (
    "CASE WHEN age BETWEEN 18 AND 110 THEN CAST(floor(age / 10) * 10 AS INTEGER) END"
)


def _quality_gate_sql(condition: str, check_name: str = "%") -> str:
    metrics = [("non_empty", "NULL", "count(*)", 0)]
    for column in ("gender", "age", "country", "education_level", "raw_score"):
        value = column if column in ("gender", "country") else number(column)
        metrics.append(("not_null", f"'{column}'", f"count(*) - count({value})", 0))
    metrics += [
        ("constant", "'gender'", "count(*) FILTER (gender <> 'f')", 0),
        ("floor", "'age'", f"min({number('age')})", 30),
        ("constant", "'country'", "count(*) FILTER (country <> 'US')", 0),
        ("floor", "'education_level'", f"min({number('education_level')})", 6),
        ("floor", "'raw_score'", f"min({number('raw_score')})", 300),
    ]
    metrics_sql = " UNION ALL ".join(
        f"SELECT {index}, '{name}', {column}::VARCHAR, ({metric_expr})::DOUBLE, {threshold}::DOUBLE FROM scoped"
        for index, (name, column, metric_expr, threshold) in enumerate(metrics)
    )
    return f"""
        WITH scoped AS (SELECT * FROM assessments WHERE {condition}),
        measured(place, check_name, column_name, observed, threshold) AS ({metrics_sql}),
        judged AS (
            SELECT CAST(row_number() OVER (ORDER BY place) AS INTEGER) AS check_order, * EXCLUDE (place),
                   coalesce(if(check_name IN ('non_empty', 'floor'), observed > threshold, observed = 0), false)
                       AS passed
            FROM measured WHERE check_name LIKE '{check_name}'
        )
        SELECT *, check_order IS NOT DISTINCT FROM min(check_order) FILTER (NOT passed) OVER () AS first_failure
        FROM judged
    """


FILTER_EQUALS = "SELECT * FROM assessments WHERE gender = 'f' AND country = 'US'"

FILTER_ABOVE = f"""
SELECT * FROM assessments
WHERE {number("age")} > 30 AND {number("education_level")} > 6 AND {number("raw_score")} > 300
"""

SEGMENT_FILTER = f"SELECT * FROM assessments WHERE {in_segment()}"

COLUMN_REWRITE = f"""
SELECT result_id, user_id, sitting_id, subtest_id, if(gender = 'f', 'Female', gender) AS gender, age, country,
       education_level, raw_score AS score, taken_at, {EDUCATION_CODE} AS education_code
FROM assessments
"""

CODE_TO_LABEL = f"SELECT result_id, gender, {GENDER_LABEL} AS label FROM assessments"

CODE_TO_INT = f"SELECT result_id, education_level, {EDUCATION_CODE} AS education_code FROM assessments"

LOOKUP_LEFT_JOIN = f"""
SELECT r.*, description FROM assessments r LEFT JOIN degree_codes d(code, description) ON code = {EDUCATION_CODE}
"""

LABEL_AND_ENRICH = f"""
SELECT result_id, user_id, sitting_id, subtest_id, gender, age, country, education_level, raw_score AS score,
       taken_at, {EDUCATION_CODE} AS education_code, description
FROM ({curated("true")})
"""

LOOKUP_AS_OF = f"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, *, {EDUCATION_CODE} AS code FROM assessments)
SELECT result_id, r.education_level, taken_at, revision_id, description
FROM numbered r LEFT JOIN degree_revisions d ON d.education_level = code AND valid_from <= taken_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY valid_from DESC, revision_id DESC) = 1
"""

ROW_COUNT = "SELECT count(*) AS total FROM assessments"

CONDITIONAL_COUNT = f"""
SELECT count(*) - count(gender) AS missing_gender,
       count(*) - count({number("age")}) AS missing_age,
       count(*) - count(country) AS missing_country,
       count(*) - count({number("education_level")}) AS missing_education_level,
       count(*) - count({number("raw_score")}) AS missing_raw_score,
       count(*) FILTER (gender <> 'f') AS other_gender,
       count(*) FILTER (country <> 'US') AS other_country
FROM assessments
"""

COLUMN_MIN = f"""
SELECT min({number("age")}) AS min_age, min({number("education_level")}) AS min_education_level,
       min({number("raw_score")}) AS min_raw_score
FROM assessments
"""

SUMMARY_AGGREGATES = f"""
count(*) AS records, min({number("age")}) AS min_age, min({number("raw_score")}) AS min_raw_score,
min({EDUCATION_CODE}) AS min_education
"""

SEGMENT_SUMMARY = (
    f"SELECT gender, country, {SUMMARY_AGGREGATES} FROM assessments GROUP BY ALL"
)

CHECK_NON_EMPTY = _quality_gate_sql("true", "non_empty")

CHECK_NOT_NULL = _quality_gate_sql("true", "not_null")

CHECK_CONSTANT = _quality_gate_sql("true", "constant")

CHECK_FLOOR = _quality_gate_sql("true", "floor")

QUALITY_GATE = f"""
SELECT 'raw' AS scope, * FROM ({_quality_gate_sql("true")}) UNION ALL SELECT 'segment', * FROM ({_quality_gate_sql(in_segment())})
"""

CHECK_LOOKUP_COVERAGE = f"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, {EDUCATION_CODE} AS education_code, {in_segment()} AS inside
    FROM assessments
)
SELECT education_code, count(DISTINCT row_no) AS row_count, count(DISTINCT row_no) FILTER (inside) AS segment_rows,
       count(code) // count(DISTINCT row_no) AS lookup_rows, count(*) AS joined_rows,
       count(*) - count(description) AS undescribed_rows, count(*) = count(description) AS passed
FROM numbered LEFT JOIN degree_codes d(code, description) ON code = education_code
GROUP BY education_code
"""
