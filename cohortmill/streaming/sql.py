"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from cohortmill.history.sql import TABLE_UPSERT
from cohortmill.monitoring.sql import (
    IS_TERMINAL_EVENT,
    alarm_transitions_sql,
    failure_windows_sql,
)
from cohortmill.operators.sql import SUMMARY_AGGREGATES
from cohortmill.plans.sql import CURATED_DEFAULT, TAGGED_RESULTS
from cohortmill.uploads.sql import CSV_SCAN, UPLOAD_QUALITY_GATE

_ON_TIME_CLOSING_EVENTS_CTE = f"""
used AS (FROM run_events WHERE {IS_TERMINAL_EVENT} AND received_at BETWEEN event_at AND event_at + INTERVAL 10 MINUTE)
"""
_LAST_CLOSED_START = "(SELECT max(event_at) - INTERVAL 15 MINUTE FROM used)"

CURATE_STREAM = f"SELECT *, received_at::DATE AS arrival_date FROM ({CURATED_DEFAULT})"

DEDUP_STREAM = "SELECT DISTINCT * EXCLUDE (received_at) FROM assessments"

UPSERT_STREAM = TABLE_UPSERT

SEGMENT_SUMMARY_STREAM = f"SELECT segment_id, {SUMMARY_AGGREGATES} FROM ({TAGGED_RESULTS}) GROUP BY segment_id"

UPLOAD_INGEST_STREAM = f"""
WITH stored AS (
    SELECT object_key, upload_id FROM csv_uploads JOIN ({UPLOAD_QUALITY_GATE}) USING (upload_id)
    WHERE verdict = 'passed'
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT object_key, line_no, upload_id, result_id, gender, age, country, education_level, raw_score
FROM stored JOIN ({CSV_SCAN}) USING (upload_id)
"""

FAILURE_WINDOWS_STREAM = f"WITH {_ON_TIME_CLOSING_EVENTS_CTE} FROM ({failure_windows_sql('used')}) WHERE window_start <= {_LAST_CLOSED_START}"

ALARM_TRANSITIONS_STREAM = f"WITH {_ON_TIME_CLOSING_EVENTS_CTE} FROM ({alarm_transitions_sql('used')}) WHERE changed_at <= {_LAST_CLOSED_START}"

OVERDUE_RUNS_STREAM = f"""
WITH {_ON_TIME_CLOSING_EVENTS_CTE},
due AS (SELECT DISTINCT run_id, workflow, requested_at, requested_at + INTERVAL 15 MINUTE AS deadline FROM run_requests)
SELECT * FROM due
WHERE requested_at + INTERVAL 30 MINUTE < (SELECT max(requested_at) FROM due)
  AND requested_at + INTERVAL 30 MINUTE < (SELECT max(event_at) FROM used)
  AND NOT EXISTS (FROM used WHERE used.run_id = due.run_id AND event_at BETWEEN requested_at AND deadline)
"""
