"""Streaming query runner and idempotent micro-batch sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortmill.functions.columns import quote_table_name
from cohortmill.session import session_settings
from cohortmill.sources.storage import (
    join_path,
    read_parquet_folder,
    overwrite_partitions,
)

BATCH_ID = "batch_id"

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a job's streaming queries. A job restarted with the same ``checkpoint`` resumes where it stopped.

    ``checkpoint`` must be on shared storage. The default ``trigger`` processes all available data and stops;
    ``{"processingTime": "1 minute"}`` runs indefinitely. ``state_partitions`` defaults to the session's shuffle
    partition count. ``state_on_disk`` selects the RocksDB state store, which lets state exceed executor memory.
    Both state settings are fixed when a query first starts.
    """

    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None
    state_on_disk: bool = True

    def append(self, name: str, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet folder with exactly-once semantics."""
        return self._start(
            name,
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", path),
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. A batch is retried if the job stops before committing it."""
        return self._start(
            name,
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def into_table(
        self,
        name: str,
        stream_df: DataFrame,
        table: str,
        load_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``load_batch`` via ``for_each_batch``, refreshing ``table`` so the caller sees new rows immediately."""

        def load_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
            load_batch(batch_df, batch_id)
            # The batch runs in the query's cloned session, so the caller's cached file listing must be invalidated too.
            stream_df.sparkSession.catalog.refreshTable(quote_table_name(table))

        return self.for_each_batch(name, stream_df, load_and_refresh, mode=mode)

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        settings = dict(_ROCKSDB_STATE_STORE_CONF) if self.state_on_disk else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session's configuration when it starts.
        with session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", join_path(self.checkpoint, name))
                .trigger(**self.trigger)
                .start()
            )


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Write a batch partitioned by its ID, so that a retry overwrites it instead of adding duplicates."""
    overwrite_partitions(
        df.withColumn(BATCH_ID, F.lit(batch_id)), root, *partition_by, BATCH_ID
    )


def batch_folder(root: str, batch_id: int) -> str:
    return join_path(root, f"{BATCH_ID}={batch_id}")


def read_batch(
    spark: SparkSession, root: str, batch_id: int, schema: StructType | str
) -> DataFrame:
    """Read one batch written by ``write_batch`` without additional partition columns."""
    return read_parquet_folder(spark, batch_folder(root, batch_id), schema)


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Read all batches written by ``write_batch`` under ``root``."""
    return read_parquet_folder(spark, root, schema).drop(BATCH_ID)
