"""Replay stored datasets through a streaming job in arrival order to backfill its output."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.functions.columns import sum_of
from cohortmill.functions.predicates import is_true
from cohortmill.operators.sizing import (
    input_bytes,
    get_shuffle_partitions,
    get_small_bytes_threshold,
)
from cohortmill.sources.datasets import SCHEMAS, dataset_path, read_dataset
from cohortmill.sources.storage import (
    count_files,
    exists,
    join_path,
    make_folder,
    move,
    create_scratch_folder,
)
from cohortmill.streaming.runtime import StreamRunner

BYTES_PER_STATE_PARTITION = 1 << 20
MIN_FILES_PER_BATCH = 4

_SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"


class StreamReplay:
    """Splits datasets into ``deliveries`` chunks and moves them one at a time into a job's input folders.

    The job is restarted before it has consumed all input, so it resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, deliveries: int = 3):
        self.spark = spark
        self.deliveries = deliveries
        self._folder = create_scratch_folder(spark, "replay")
        self._feeds: list[str] = []
        self._bytes = 0
        self._reads_in_place = False

    def stream(self, df: DataFrame, arrival_col: str) -> DataFrame:
        """Return a stream that replays ``df`` in order of the time column ``arrival_col``, nulls last."""
        feed_path = join_path(self._folder, f"feed-{len(self._feeds)}")
        percentiles = [
            index / self.deliveries for index in range(1, self.deliveries + 1)
        ]
        upper_bounds = (
            df.agg(
                F.percentile_approx(arrival_col, percentiles, 100).cast("array<string>")
            ).first()[0]
            or []
        )
        arrival_type = df.schema[arrival_col].dataType
        chunk_index = sum_of(
            (~is_true(F.col(arrival_col) <= F.lit(bound).cast(arrival_type))).cast(
                "int"
            )
            for bound in upper_bounds[:-1]
        )
        df.withColumn("delivery", chunk_index).write.partitionBy("delivery").parquet(
            join_path(feed_path, "waiting")
        )

        self._feeds.append(feed_path)
        self._bytes += input_bytes(df)
        input_path = make_folder(self.spark, join_path(feed_path, "inbox"))
        return (
            self.spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(input_path)
        )

    def stream_unordered(
        self,
        data_dir: str,
        name: str,
        arrival_col: str,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Return a dataset as a stream, for jobs that do not depend on input order.

        The dataset is read in place if it has enough files to fill the batches, and copied otherwise.
        """
        path = dataset_path(data_dir, name)
        df = read_dataset(self.spark, data_dir, name).select(*columns)
        files_per_batch = math.ceil(count_files(self.spark, path) / self.deliveries)
        if files_per_batch < MIN_FILES_PER_BATCH:
            return self.stream(df, arrival_col)
        self._bytes, self._reads_in_place = self._bytes + input_bytes(df), True
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path).select(*columns)

    def run(
        self, start_job: Callable[[StreamRunner], Sequence[StreamingQuery]]
    ) -> None:
        """Replay all input through the streaming queries started by ``start_job``."""
        runner = StreamRunner(
            join_path(self._folder, "checkpoint"),
            state_partitions=estimate_state_partitions(self.spark, self._bytes),
            state_on_disk=self._bytes > get_small_bytes_threshold(self.spark),
        )

        self._deliver(0)
        # Files read in place are all available up front, so only the trigger can defer some until after the restart.
        interval = (
            _SINGLE_BATCH_TRIGGER_INTERVAL if self._reads_in_place else "0 seconds"
        )
        with _stop_on_exit(
            start_job(replace(runner, trigger={"processingTime": interval}))
        ) as queries:
            if self._reads_in_place:
                _await_first_batch(queries)
            else:
                self._feed_all_but_last(queries)
        for chunk_index in range(self.deliveries):
            self._deliver(chunk_index)
        with _stop_on_exit(start_job(runner)) as queries:
            for query in queries:
                query.awaitTermination()

    def _feed_all_but_last(self, streams: Sequence[StreamingQuery]) -> None:
        for chunk_index in range(self.deliveries - 1):
            self._deliver(chunk_index)
            for query in streams:
                query.processAllAvailable()

    def _deliver(self, chunk_index: int) -> None:
        """Move one chunk of each feed into its input folder, skipping chunks that are empty or already moved."""
        for feed_path in self._feeds:
            staged_path = join_path(feed_path, "waiting", f"delivery={chunk_index}")
            if exists(self.spark, staged_path):
                move(
                    self.spark,
                    staged_path,
                    join_path(feed_path, "inbox", f"delivery-{chunk_index}"),
                )


def estimate_state_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the state partition count for ``size_bytes`` of input, capped at the shuffle partition count.

    The data each stateful task reports to the driver grows with the partition count, so the total per batch grows
    quadratically. Once all cores are in use, the count therefore scales with the square root of the input size,
    in multiples of the core count.
    """
    partitions_by_size = 1 + size_bytes // BYTES_PER_STATE_PARTITION
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        partitions_by_size,
        get_shuffle_partitions(spark),
        num_cores * max(math.isqrt(partitions_by_size) // num_cores, 1),
    )


def _await_first_batch(streams: Sequence[StreamingQuery]) -> None:
    for query in streams:
        while not query.status["message"].startswith(
            "Waiting"
        ) and not query.awaitTermination(0.05):
            pass


@contextmanager
def _stop_on_exit(
    streams: Sequence[StreamingQuery],
) -> Iterator[Sequence[StreamingQuery]]:
    try:
        yield streams
    finally:
        for query in streams:
            query.stop()
