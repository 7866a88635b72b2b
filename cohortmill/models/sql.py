"""DuckDB reference SQL that the tests use to verify this package's queries."""

from cohortmill.operators.sql import AGE_BAND
from cohortmill.scores.sql import SITTING_SCORES

_RAKING_STEP_CTES = ",".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (
            weight * sum(row_count) OVER (PARTITION BY country) * sum(row_count) OVER (PARTITION BY {margin})
            / sum(row_count) OVER () / sum(weight * row_count) OVER (PARTITION BY country, {margin}) AS weight
        )
        FROM step_{step}
    )""" for step, margin in enumerate(["gender", "age_band", "education_code"] * 10))

RAKING_WEIGHTS = f"""
WITH step_0 AS (
    SELECT country, gender, {AGE_BAND} AS age_band, education_level::INT AS education_code, count(*) AS row_count,
           1::DOUBLE AS weight
    FROM assessments
    WHERE country IS NOT NULL AND gender IN ('f', 'm') AND age BETWEEN 18 AND 110
      AND education_level IN (1, 2, 3, 4, 5, 6, 7, 8)
    GROUP BY ALL
), {_RAKING_STEP_CTES}
SELECT * FROM step_30
"""

_ALTERNATING_FIT_CTES = ",".join(f"""
    fit_{iteration + 1} AS MATERIALIZED (
        SELECT *, avg(y - level) OVER (PARTITION BY sitting_id) AS ability
        FROM (SELECT sitting_id, subtest_id, y, avg(y - ability) OVER (PARTITION BY subtest_id) AS level
            FROM fit_{iteration})
    )""" for iteration in range(10))

ABILITY_DIFFICULTY_FIT = f"""
WITH fit_0 AS (SELECT *, ln(1 + score) AS y, 0 AS ability FROM ({SITTING_SCORES})), {_ALTERNATING_FIT_CTES}
SELECT 'subtest' AS kind, subtest_id AS entity_id, count(*) AS scores, exp(max(level)) AS factor
FROM fit_10 GROUP BY ALL
UNION ALL SELECT 'sitting', sitting_id, count(*), exp(max(ability)) FROM fit_10 GROUP BY ALL
"""
