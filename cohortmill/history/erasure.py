"""Erase withdrawn respondents from stored tables, rewriting only the affected partitions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import RESULT_CHANGES
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import even_files, is_small, materialize
from cohortmill.sources.file_tables import FileTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Withdrawals:
    """Distinct withdrawn ``result_id`` and ``user_id`` values. Materialize both, as they are read several times."""

    results: DataFrame
    accounts: DataFrame

    @classmethod
    def find(cls, changes: DataFrame, results: DataFrame) -> "Withdrawals":
        """Find the results whose latest change is a delete, and look up their accounts in ``results``.

        ``results`` must not be a table being erased: after an interrupted run, some of those accounts would be missing.
        """
        feed = RESULT_CHANGES
        latest = feed.latest(changes.select(feed.key, feed.kind, *feed.version))
        deleted = materialize(latest.where(~feed.keeps_row()).select(feed.key))
        ids = results.select(feed.key, "user_id").dropna()
        return cls(
            deleted,
            materialize(
                skew_aware_join(ids, deleted, [feed.key], "semi")
                .select("user_id")
                .distinct()
            ),
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``_withdrawn`` column. Null IDs never match."""
        flagged = skew_aware_join(
            df,
            self.accounts.withColumn("_by_account", F.lit(True)),
            ["user_id"],
            "left",
        )
        result_flags = self.results.withColumn("_by_result", F.lit(True))
        flagged = skew_aware_join(
            flagged, result_flags, ["result_id"], "left", row_keys=df
        )
        withdrawn = F.coalesce("_by_account", "_by_result", F.lit(False))
        return flagged.withColumn("_withdrawn", withdrawn).drop(
            "_by_account", "_by_result"
        )


@dataclass(frozen=True)
class ErasureReport:
    """Erased row counts per partition, and orphaned paths under the table that may still contain those rows."""

    erased_rows: dict[str, int]
    leftovers: list[str]

    @property
    def is_complete(self) -> bool:
        return not self.leftovers


def erase(table: str, withdrawals: Withdrawals) -> ErasureReport:
    """Delete all rows for withdrawn results or accounts from a plain file table, even if that leaves it empty.

    A scan of the two ID columns finds the affected partitions. Each is switched to its new files only after their row
    count is verified, so an interrupted run loses no other rows and a rerun completes the erasure. Superseded files
    written by this application are deleted immediately. Any others are reported and must be deleted manually before
    the erasure is complete.
    """
    target = FileTable.require(withdrawals.results.sparkSession, table)
    ids = withdrawals.flag(
        target.rows().select(target.folder.alias("folder"), "result_id", "user_id")
    )
    withdrawn = F.col("_withdrawn")
    counts = ids.groupBy("folder").agg(
        F.count_if(withdrawn).alias("erased"), F.count_if(~withdrawn).alias("kept")
    )
    affected_partitions = sorted(counts.where("erased > 0").collect())
    if expected_counts := {row.folder: row.kept for row in affected_partitions}:
        retained = (
            withdrawals.flag(target.rows(expected_counts))
            .where(~withdrawn)
            .drop("_withdrawn")
        )
        if not (is_small(withdrawals.results) and is_small(withdrawals.accounts)):
            # Repartition, because a shuffle join spreads each table partition across all tasks.
            retained = even_files(retained, *target.partition_by)
        target.rewrite(retained, expected_counts)
    report = ErasureReport(
        {row.folder: row.erased for row in affected_partitions}, target.sweep()
    )
    for path, erased_count in report.erased_rows.items():
        logger.info(
            "%s: erased %d rows from %s", table, erased_count, path or "the table"
        )
    if not report.is_complete:
        logger.warning(
            "%s: erased rows may remain until you remove these paths: %s",
            table,
            report.leftovers,
        )
    return report
