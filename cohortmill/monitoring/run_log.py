"""Run event logging, in the format that the monitoring jobs and alarms read."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.sources.datasets import SCHEMAS
from cohortmill.sources.storage import join_path, move, read_parquet_folder, write_bytes

LOG_SCHEMA = f"{SCHEMAS['run_events']}, row_count bigint"


class SystemClock:
    """Clock backed by the system time."""

    def now(self) -> datetime:
        return datetime.now(UTC)

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass
class SimulatedClock(SystemClock):
    """Clock for simulated runs. Only ``sleep`` advances it, without blocking. Naive datetimes are treated as UTC."""

    moment: datetime

    def now(self) -> datetime:
        return self.moment if self.moment.tzinfo else self.moment.replace(tzinfo=UTC)

    def sleep(self, seconds: float) -> None:
        self.moment += timedelta(seconds=seconds)


def _random_id() -> int:
    return uuid.uuid4().int % 2**62


@dataclass(frozen=True)
class RunLog:
    """Appends one run's events to the Parquet directory ``path``. Logging is disabled if ``path`` is None.

    Each event is written immediately to its own file, without a Spark job. A run that hangs or loses its
    executors therefore still appears in the log, and any number of runs can share a directory.
    """

    spark: SparkSession | None = None
    path: str | None = None
    workflow: str = "daily"
    run_id: int = field(default_factory=_random_id)
    clock: SystemClock = field(default_factory=SystemClock)

    @contextmanager
    def run(self) -> Iterator[None]:
        with self._phase("RUN"):
            yield

    def attempt(self, step_name: str, attempt: int):
        """Log the start and outcome of a ``with`` block. The block may set ``row_count`` in the yielded dict."""
        return self._phase("STEP", step_name=step_name, attempt=attempt)

    @contextmanager
    def _phase(self, event_prefix: str, **details) -> Iterator[dict]:
        self._record(f"{event_prefix}_STARTED", **details)
        metrics = {}
        try:
            yield metrics
        except Exception as error:
            self._record(
                f"{event_prefix}_FAILED",
                **details,
                error_name=type(error).__name__,
                cause=str(error),
            )
            raise
        self._record(f"{event_prefix}_SUCCEEDED", **details, **metrics)

    def _record(self, event_type: str, **details) -> None:
        if self.path is None:
            return
        event_id = _random_id()
        timestamp = self.clock.now().astimezone(UTC).replace(tzinfo=None)
        event = {
            "event_id": event_id,
            "run_id": self.run_id,
            "workflow": self.workflow,
            "event_type": event_type,
        }
        event |= {"event_at": timestamp, "received_at": timestamp, **details}
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(
                [event], to_arrow_schema(StructType.fromDDL(LOG_SCHEMA))
            ),
            buffer,
        )
        # Readers skip underscore-prefixed names, so they never see a partially written file.
        temp_path = join_path(self.path, f"_event-{event_id}")
        file_name = f"event-{event_id}.parquet"
        write_bytes(self.spark, temp_path, buffer.getvalue().to_pybytes())
        move(self.spark, temp_path, join_path(self.path, file_name))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the logged events, with the ``run_events`` columns plus ``row_count`` for successful steps."""
    return read_parquet_folder(spark, path, LOG_SCHEMA)
