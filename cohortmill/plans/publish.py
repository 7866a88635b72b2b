"""Daily publish job: overwrite the catalog table with the snapshot for one run date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmill.errors import EmptySnapshotError
from cohortmill.sources.snapshots import read_snapshot
from cohortmill.sources.tables import ensure_table, overwrite_table

logger = logging.getLogger(__name__)


def publish(
    spark: SparkSession,
    snapshot_root: str,
    run_date: str | date,
    table: str,
    location: str,
    provider: str = "parquet",
    evolve: bool = False,
) -> int:
    """Publish the snapshot for ``run_date``, even if it is not the latest, and return its row count."""
    return publish_rows(
        read_snapshot(spark, snapshot_root, run_date), table, location, provider, evolve
    )


def publish_rows(
    snapshot: DataFrame,
    table: str,
    location: str,
    provider: str = "parquet",
    evolve: bool = False,
) -> int:
    """Overwrite the table, first creating it at ``location`` with the snapshot's schema if it does not exist.

    Raises ``EmptySnapshotError`` for an empty snapshot. The table's row count is reconciled against the snapshot's.
    """
    row_count = snapshot.count()
    if not row_count:
        raise EmptySnapshotError(f"the snapshot for {table} has no rows")
    ensure_table(snapshot.sparkSession, table, snapshot.schema, location, provider)
    overwrite_table(snapshot, table, evolve, expected_rows=row_count)
    logger.info("%s: snapshot and table both hold %d rows", table, row_count)
    return row_count
