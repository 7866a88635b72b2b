"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from cohortmill.operators.sql import (
    AGE_BAND,
    EDUCATION_CODE,
    HAS_VALID_SCORE,
    in_segment,
)

SITTING_SCORES = f"""
SELECT sitting_id, subtest_id, max(raw_score) AS score, min(user_id) AS user_id
FROM assessments WHERE sitting_id IS NOT NULL AND {HAS_VALID_SCORE} GROUP BY ALL
"""

DEMOGRAPHIC_CUBE = f"""
SELECT CAST(grouping(gender, country, age_band, education_code) AS INT) AS rolled_up,
       gender, country, age_band, education_code, count(*) AS records, count(DISTINCT user_id) AS respondents,
       min(score) AS min_score, avg(score) AS mean_score
FROM (
    SELECT *, {AGE_BAND} AS age_band, {EDUCATION_CODE} AS education_code,
           if(raw_score BETWEEN 0 AND 1000, raw_score, NULL) AS score
    FROM assessments
)
GROUP BY CUBE (gender, country, age_band, education_code)
HAVING count(*) > 0
"""

SCORE_NORMS = f"""
SELECT subtest_id, gender, {AGE_BAND} AS age_band, count(*) AS row_count, avg(raw_score) AS mean_score,
       stddev_samp(raw_score) AS sd_score, quantile_cont(raw_score, 0.1) AS p10, quantile_cont(raw_score, 0.5) AS p50,
       quantile_cont(raw_score, 0.9) AS p90
FROM assessments
WHERE {HAS_VALID_SCORE} AND age BETWEEN 18 AND 110
GROUP BY ALL
"""

SCORE_PERCENTILE_RANKS = f"""
SELECT *, 100 * (rank() OVER (peers ORDER BY raw_score) - 1
                 + count(*) OVER (PARTITION BY subtest_id, age_band, raw_score) / 2) / count(*) OVER peers
                     AS percentile_rank
FROM (SELECT result_id, subtest_id, {AGE_BAND} AS age_band, raw_score FROM assessments WHERE {HAS_VALID_SCORE})
WHERE age_band IS NOT NULL
WINDOW peers AS (PARTITION BY subtest_id, age_band)
"""

SEGMENT_COMPARISON = f"""
WITH sides AS (
    SELECT subtest_id, count(*) FILTER (inside) AS segment_rows, count(*) FILTER (NOT inside) AS rest_rows,
           avg(raw_score) FILTER (inside) AS segment_mean, avg(raw_score) FILTER (NOT inside) AS rest_mean,
           var_samp(raw_score) FILTER (inside) AS v1, var_samp(raw_score) FILTER (NOT inside) AS v2
    FROM (SELECT *, {in_segment(score=-1)} IS TRUE AS inside FROM assessments WHERE {HAS_VALID_SCORE})
    GROUP BY subtest_id
)
SELECT * EXCLUDE (v1, v2),
       (segment_mean - rest_mean)
           / nullif(sqrt(((segment_rows - 1) * v1 + (rest_rows - 1) * v2) / (segment_rows + rest_rows - 2)), 0)
               AS cohens_d,
       (segment_mean - rest_mean) / nullif(sqrt(v1 / segment_rows + v2 / rest_rows), 0) AS welch_t
FROM sides
"""

SCORE_DRIFT = f"""
WITH used AS (
    SELECT subtest_id, date_trunc('month', taken_at)::DATE AS month, raw_score
    FROM assessments WHERE {HAS_VALID_SCORE} AND taken_at IS NOT NULL
),
months AS (
    SELECT subtest_id, month AS month_start, count(*) AS row_count, avg(raw_score) AS mean_score,
           avg((raw_score > 300)::INT) AS share_above, lag(month) OVER earlier AS last_month,
           lag(count(*)) OVER earlier AS last_count
    FROM used GROUP BY subtest_id, month
    WINDOW earlier AS (PARTITION BY subtest_id ORDER BY month)
),
gaps AS (
    SELECT m.*, abs(count(*) FILTER (month = month_start) OVER so_far / row_count
                    - count(*) FILTER (month = last_month) OVER so_far / last_count) AS gap
    FROM months m JOIN used u ON u.subtest_id = m.subtest_id AND month IN (month_start, last_month)
    WINDOW so_far AS (PARTITION BY m.subtest_id, month_start ORDER BY raw_score)
)
SELECT subtest_id, month_start, row_count, mean_score, share_above, max(gap) AS distance FROM gaps GROUP BY ALL
"""

SITTING_COMPOSITE = f"""
WITH standard AS (
    SELECT *, coalesce((score - avg(score) OVER subtest) / nullif(stddev_pop(score) OVER subtest, 0), 0) AS z
    FROM ({SITTING_SCORES})
    WINDOW subtest AS (PARTITION BY subtest_id)
)
SELECT sitting_id, min(user_id) AS user_id, count(*)::INT AS subtests, 100 + 15 * avg(z) AS composite
FROM standard GROUP BY sitting_id
"""

RETEST_CHANGE = f"""
WITH attempts AS (
    SELECT user_id, subtest_id, sitting_id, max(raw_score) AS score, epoch_us(min(taken_at)) AS micros
    FROM assessments
    WHERE {HAS_VALID_SCORE} AND user_id IS NOT NULL AND sitting_id IS NOT NULL AND taken_at IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, subtest_id, sitting_id, row_number() OVER series AS attempt_no, score,
       score - lag(score) OVER series AS score_change, (micros - lag(micros) OVER series) / 86400e6 AS gap_days,
       score > max(score) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS personal_best
FROM attempts
WINDOW series AS (PARTITION BY user_id, subtest_id ORDER BY micros, sitting_id)
QUALIFY attempt_no > 1
"""

SUBTEST_CORRELATIONS = f"""
WITH best AS ({SITTING_SCORES})
SELECT a.subtest_id AS subtest_a, b.subtest_id AS subtest_b, count(*) AS sittings,
       if(min(a.score) < max(a.score) AND min(b.score) < max(b.score), corr(a.score, b.score), NULL) AS correlation
FROM best a JOIN best b ON a.sitting_id = b.sitting_id AND a.subtest_id < b.subtest_id
GROUP BY ALL
"""
