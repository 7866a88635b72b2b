"""DuckDB reference SQL that the tests use to verify the queries in this package."""

from cohortmill.operators.sql import EDUCATION_CODE, GENDER_LABEL, in_segment, number
from cohortmill.plans.sql import MATCHES_FILTERS, TAGGED_RESULTS, with_filters

MULTI_SEGMENT = f"""
SELECT segment_id, result_id, user_id, subtest_id, gender, age, country, education_level, raw_score
FROM ({TAGGED_RESULTS})
"""

MULTI_SEGMENT_SNAPSHOTS = f"""
WITH stored AS (
    SELECT segment_id, count(*) AS stored_rows, min({GENDER_LABEL}) AS gender_label
    FROM ({TAGGED_RESULTS}) LEFT JOIN degree_codes d(code, description) ON code = {EDUCATION_CODE}
    GROUP BY segment_id
)
SELECT segment_id, CASE WHEN NOT valid THEN 'invalid' WHEN stored_rows > 0 THEN 'written' ELSE 'empty' END AS status,
       coalesce(stored_rows, 0) AS row_count, gender_label
FROM ({with_filters("saved_segments")}) LEFT JOIN stored USING (segment_id)
"""

SEGMENT_SPOT_CHECK = f"""
SELECT segment_id, gender, country, min(age) AS min_age, min(raw_score) AS min_score
FROM ({TAGGED_RESULTS}) GROUP BY ALL
"""

SEGMENT_TOP_SCORERS = f"""
SELECT segment_id, subtest_id,
       CAST(row_number() OVER (PARTITION BY segment_id, subtest_id ORDER BY max(raw_score) DESC, user_id) AS INT)
           AS place,
       user_id, max(raw_score) AS best_score
FROM ({TAGGED_RESULTS})
WHERE user_id IS NOT NULL AND subtest_id IS NOT NULL
GROUP BY segment_id, subtest_id, user_id
QUALIFY place <= 10
"""

SEGMENT_OVERLAP = f"""
WITH members AS (
    SELECT segment_id, user_id, count(*) OVER (PARTITION BY segment_id) AS size
    FROM ({TAGGED_RESULTS}) WHERE user_id IS NOT NULL GROUP BY segment_id, user_id
)
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, a.size AS respondents_a, b.size AS respondents_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.segment_id < b.segment_id
GROUP BY 1, 2, 3, 4
"""

SEGMENT_FUNNEL = f"""
WITH tested AS (
    SELECT [gender = 'f', {number("age")} > 30, country = 'US', {number("education_level")} > 6,
            {number("raw_score")} > 300] AS outcomes
    FROM assessments
),
failed AS (SELECT outcomes, [n FOR n IN [1, 2, 3, 4, 5] IF outcomes[n] IS NOT TRUE] AS failures FROM tested)
SELECT step_no, column_name,
       (SELECT count(*) FROM failed WHERE outcomes[step_no]) AS passing_alone,
       (SELECT count(*) FROM failed WHERE coalesce(failures[1], 6) > step_no) AS remaining,
       (SELECT count(*) FROM failed WHERE outcomes[step_no] IS NULL) AS missing,
       (SELECT count(*) FROM failed WHERE failures = [step_no]) AS lost_only_here
FROM (VALUES (1, 'gender'), (2, 'age'), (3, 'country'), (4, 'education_level'), (5, 'raw_score')) t(step_no,
    column_name)
"""

REQUEST_DRY_RUN = f"""
SELECT run_id, CASE WHEN NOT valid THEN 'invalid' WHEN size = 0 THEN 'empty' ELSE 'ok' END AS status,
       if(valid, size, NULL) AS matching_rows
FROM (SELECT *, (SELECT count(*) FROM assessments WHERE {MATCHES_FILTERS}) AS size
    FROM ({with_filters("run_requests")}))
"""

THRESHOLD_SWEEP = f"""
SELECT gender, country, age_min::INT AS age_min, education_min::INT AS education_min, score_min::INT AS score_min,
       count(*) AS matching_rows, count(DISTINCT user_id) AS respondents
FROM assessments
JOIN range(20, 61, 10) a(age_min) ON {number("age")} > age_min
JOIN range(0, 9, 2) e(education_min) ON {number("education_level")} > education_min
JOIN range(100, 501, 50) s(score_min) ON {number("raw_score")} > score_min
WHERE gender IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
"""

SEGMENT_CHURN = f"""
WITH members AS (
    SELECT DISTINCT user_id, date_trunc('week', taken_at)::DATE AS week
    FROM assessments WHERE user_id IS NOT NULL AND taken_at IS NOT NULL AND {in_segment()}
),
flagged AS (
    SELECT *, week = min(week) OVER (PARTITION BY user_id) AS is_first,
           EXISTS (FROM members o WHERE o.user_id = m.user_id AND o.week = m.week - 7) AS was_there,
           EXISTS (FROM members o WHERE o.user_id = m.user_id AND o.week = m.week + 7) AS stays_on
    FROM members m
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM members)
SELECT week_start, count(user_id) AS members, count(*) FILTER (is_first) AS first_time,
       count(*) FILTER (was_there) AS stayed, count(*) FILTER (NOT is_first AND NOT was_there) AS came_back,
       (SELECT count(*) FROM flagged WHERE week = week_start - 7 AND NOT stays_on) AS dropped_out
FROM weeks LEFT JOIN flagged ON week = week_start
GROUP BY week_start
"""
