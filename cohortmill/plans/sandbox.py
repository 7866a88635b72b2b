"""A temporary deployment for running write jobs against a dataset directory without side effects."""

import atexit
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.errors import DataQualityError, EmptySegmentError, EmptySnapshotError
from cohortmill.plans.publish import publish
from cohortmill.plans.requests import REQUEST_DEFAULTS, Deployment
from cohortmill.sources.csv_files import write_csv
from cohortmill.sources.keyed_tables import (
    KeyedTable,
    fit_range_partition_expr,
    estimate_table_layout,
)
from cohortmill.sources.snapshots import has_snapshot, read_snapshot
from cohortmill.sources.storage import join_path, create_empty_df, create_scratch_folder
from cohortmill.sources.tables import (
    ensure_database,
    ensure_table,
    table_exists,
    read_table,
    overwrite_table,
)

logger = logging.getLogger(__name__)

BUCKET_NAME = "data-bucket"


class Sandbox:
    """A bucket in the shared scratch directory and an isolated database, both removed when the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.storage = create_scratch_folder(spark, "sandbox")
        self.bucket = join_path(self.storage, BUCKET_NAME)
        self.root = self.path(REQUEST_DEFAULTS["curatedPrefix"])
        self.location = self.path(
            REQUEST_DEFAULTS["icebergPrefix"], REQUEST_DEFAULTS["tableName"]
        )

    def path(self, *parts: str) -> str:
        return join_path(self.bucket, *parts)

    @cached_property
    def database(self) -> str:
        name = f"{REQUEST_DEFAULTS['databaseName']}_{uuid.uuid4().hex}"
        ensure_database(self.spark, name, self.path("database"))
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_database, name)
        return name

    @property
    def _suffix(self) -> str:
        return self.database.removeprefix(REQUEST_DEFAULTS["databaseName"])

    @property
    def table(self) -> str:
        return f"{self.database}.{REQUEST_DEFAULTS['tableName']}"

    @property
    def deployment(self) -> Deployment:
        return Deployment(
            BUCKET_NAME,
            storage=self.storage,
            database_suffix=self._suffix,
            retry_wait_seconds=0,
        )

    def land(
        self,
        results: DataFrame,
        degrees: DataFrame,
        raw_key: str = REQUEST_DEFAULTS["rawKey"],
    ) -> Deployment:
        """Write both inputs to the raw zone as CSV files and return a deployment configured to read them."""
        options = write_csv(results, self.path(raw_key))
        options |= write_csv(degrees, self.path(REQUEST_DEFAULTS["degreesKey"]))
        return replace(
            self.deployment,
            results_schema=results.schema.toDDL(),
            degrees_schema=degrees.schema.toDDL(),
            csv_options=options,
        )

    def load_table(self, df: DataFrame) -> str:
        """Overwrite the default table with ``df``, even if it is empty, and return the table name."""
        ensure_table(self.spark, self.table, df.schema, self.location)
        overwrite_table(df, self.table)
        return self.table

    def load_keyed_table(self, df: DataFrame, merge_key: str) -> KeyedTable:
        """Load ``df`` into the default table and return it as a ``KeyedTable`` for merges on ``merge_key``."""
        partitions, buckets = estimate_table_layout(df)
        partition_expr = fit_range_partition_expr(df, merge_key, partitions)
        table = KeyedTable.ensure(
            self.spark,
            self.table,
            df.schema,
            self.location,
            merge_key,
            partition_expr,
            buckets,
        )
        table.load(df)
        return table

    def publish(self, run_date: str) -> None:
        """Publish the snapshot for ``run_date`` to the default table, if the snapshot exists."""
        with aborts_logged():
            publish(self.spark, self.root, run_date, self.table, self.location)

    def snapshot_rows(self, run_date: str, schema: StructType | str) -> DataFrame:
        """Read a snapshot, or return an empty DataFrame with ``schema`` if none was written."""
        if not has_snapshot(self.spark, self.root, run_date):
            return create_empty_df(self.spark, schema)
        return read_snapshot(self.spark, self.root, run_date)

    def table_rows(
        self, schema: StructType | str, name: str | None = None
    ) -> DataFrame:
        """Read the named or default table, or return an empty DataFrame with ``schema`` if it does not exist."""
        table = f"{self.database}.{name}" if name else self.table
        return (
            read_table(self.spark, table)
            if table_exists(self.spark, table)
            else create_empty_df(self.spark, schema)
        )


def _drop_database(name: str) -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@contextmanager
def aborts_logged() -> Iterator[None]:
    """Log and suppress errors from a job that aborts before writing due to empty data or a failed quality check."""
    try:
        yield
    except (EmptySegmentError, EmptySnapshotError, DataQualityError) as error:
        logger.warning("nothing was written: %s", error)
