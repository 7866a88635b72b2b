"""DuckDB reference SQL that the tests use to verify this package's queries."""

from cohortmill.plans.sql import DATED_REQUESTS, parameter

IS_TERMINAL_EVENT = "event_type IN ('RUN_SUCCEEDED', 'RUN_FAILED', 'RUN_ABORTED')"


def failure_windows_sql(events_table: str) -> str:
    return f"""
        SELECT workflow, time_bucket(INTERVAL 5 MINUTE, event_at) AS window_start,
               count(DISTINCT event_id) AS finished_runs,
               count(DISTINCT event_id) FILTER (event_type = 'RUN_FAILED') AS failed_runs, failed_runs >= 1 AS breaching
        FROM {events_table} WHERE {IS_TERMINAL_EVENT} GROUP BY workflow, window_start
    """


def alarm_transitions_sql(events_table: str) -> str:
    return f"""
        WITH breaches AS (SELECT *, window_start + INTERVAL 5 MINUTE AS window_end FROM ({failure_windows_sql(events_table)})
            WHERE breaching),
        starts AS (SELECT workflow, window_start AS changed_at FROM breaches),
        ends AS (SELECT workflow, window_end FROM breaches)
        SELECT *, 'ALARM' AS new_state FROM (FROM starts EXCEPT FROM ends)
        UNION ALL SELECT *, 'OK' FROM (FROM ends EXCEPT FROM starts)
    """


def _last_success_sql(step_name: str, output_col: str) -> str:
    return f"""
        SELECT run_id, max(event_at) AS {output_col} FROM run_events
        WHERE event_type = 'STEP_SUCCEEDED' AND step_name = '{step_name}' GROUP BY run_id
    """


_ATTEMPTS = """
SELECT workflow, run_id, step_name, attempt, min(event_at) FILTER (event_type = 'STEP_STARTED') AS started_at,
       max(event_at) FILTER (event_type IN ('STEP_SUCCEEDED', 'STEP_FAILED')) AS ended_at,
       max(event_type) FILTER (event_type IN ('STEP_SUCCEEDED', 'STEP_FAILED')) AS outcome
FROM run_events WHERE step_name IS NOT NULL AND attempt IS NOT NULL GROUP BY ALL
"""

FAILURE_WINDOWS = failure_windows_sql("run_events")

ALARM_TRANSITIONS = f"""
WITH spans AS (
    SELECT *, if(new_state = 'OK', lag(changed_at) OVER turn, changed_at) AS since,
           if(new_state = 'OK', changed_at, lead(changed_at) OVER turn) AS until
    FROM ({alarm_transitions_sql("run_events")})
    WINDOW turn AS (PARTITION BY workflow ORDER BY changed_at)
)
SELECT workflow, changed_at, new_state, sum(failed_runs)::BIGINT AS failed_runs
FROM spans JOIN ({FAILURE_WINDOWS}) USING (workflow)
WHERE window_start >= since AND window_start < until
GROUP BY ALL
"""

RUN_OUTCOMES = f"""
WITH runs AS (
    SELECT workflow, run_id,
           coalesce(last(event_type[5:] ORDER BY event_at, event_id) FILTER ({IS_TERMINAL_EVENT}), 'OPEN') AS status,
           min(event_at) FILTER (event_type = 'RUN_STARTED') AS started_at,
           max(event_at) FILTER ({IS_TERMINAL_EVENT}) AS ended_at,
           CAST(count(DISTINCT step_name) FILTER (attempt > 1) AS INT) AS retried_steps,
           last([step_name, error_name] ORDER BY event_at, event_id) FILTER (event_type = 'STEP_FAILED') AS fault
    FROM run_events GROUP BY workflow, run_id
)
SELECT workflow, run_id, status, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       retried_steps, if(status = 'FAILED', fault[1], NULL) AS failed_step,
       if(status = 'FAILED', fault[2], NULL) AS error_name
FROM runs
"""

STEP_RELIABILITY = f"""
WITH attempts AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           max(attempt) FILTER (outcome = 'STEP_SUCCEEDED') OVER (PARTITION BY workflow, run_id, step_name)
               AS last_success
    FROM ({_ATTEMPTS})
)
SELECT workflow, step_name, count(*) AS attempts, count(*) FILTER (outcome = 'STEP_FAILED') AS failed_attempts,
       count(*) FILTER (attempt = 1 AND outcome = 'STEP_FAILED' AND last_success > 1) AS saved_by_retry,
       sum(seconds) AS total_seconds, median(seconds) AS median_seconds
FROM attempts GROUP BY workflow, step_name
"""

FAILURE_CAUSES = """
SELECT step_name, error_name, regexp_replace(string_split(cause, chr(10))[1], '[0-9]+', '#', 'g') AS signature,
       count(DISTINCT event_id) AS failures, count(DISTINCT run_id) AS runs, count(DISTINCT workflow) AS workflows,
       min(event_at) AS first_seen, max(event_at) AS last_seen
FROM run_events WHERE event_type = 'STEP_FAILED' GROUP BY ALL
"""

OVERLAPPING_RUNS = f"""
WITH attempts AS (FROM ({_ATTEMPTS}) WHERE started_at < ended_at)
SELECT workflow, a.run_id, step_name, a.attempt, a.started_at, count(*) - 1 AS others_running
FROM attempts a JOIN attempts b USING (workflow, step_name)
WHERE b.started_at <= a.started_at AND a.started_at < b.ended_at
GROUP BY ALL
HAVING others_running >= 1
"""

BACKFILL_PLAN = f"""
WITH due AS (
    SELECT workflow, unnest(generate_series(min(requested_at::DATE), max(requested_at::DATE), INTERVAL 1 DAY))::DATE
           AS run_date
    FROM run_requests GROUP BY workflow
),
tried AS (
    SELECT workflow, run_date, run_id IN (SELECT run_id FROM run_events WHERE event_type = 'RUN_SUCCEEDED') AS succeeded
    FROM ({DATED_REQUESTS})
)
SELECT workflow, run_date, count(succeeded) AS requests, if(requests = 0, 'never_requested', 'no_success') AS reason
FROM due LEFT JOIN tried USING (workflow, run_date)
GROUP BY workflow, run_date
HAVING bool_or(succeeded) IS NOT TRUE
"""

SNAPSHOT_OVERWRITES = f"""
WITH writes AS (
    SELECT run_id, workflow, {parameter("curatedPrefix", "'curated'")} AS curated_prefix, run_date, written_at,
           (wanted_gender, wanted_country, age_min, education_min, score_min) AS filters
    FROM ({DATED_REQUESTS}) JOIN ({_last_success_sql("transform", "written_at")}) USING (run_id)
    WHERE valid AND run_date IS NOT NULL
)
SELECT * EXCLUDE (filters), lag(run_id) OVER folder AS replaced_run_id
FROM writes
WINDOW folder AS (PARTITION BY workflow, curated_prefix, run_date ORDER BY written_at, run_id)
QUALIFY filters <> lag(filters) OVER folder
"""

PUBLISHED_TABLE_LINEAGE = f"""
WITH loads AS (
    SELECT run_id, workflow, {parameter("databaseName", "'assessment_db'")} AS database_name,
           {parameter("tableName", "'battery_filtered'")} AS table_name, run_date, published_at
    FROM ({DATED_REQUESTS}) JOIN ({_last_success_sql("publish", "published_at")}) USING (run_id)
    WHERE run_date IS NOT NULL
)
SELECT *, lead(published_at) OVER turn AS replaced_at, max(run_date) OVER turn > run_date AS stale
FROM loads
WINDOW turn AS (PARTITION BY workflow, database_name, table_name ORDER BY published_at, run_id)
"""
