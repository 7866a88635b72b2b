"""Change data capture (CDC): deduplicate to the latest version per key and apply a change feed to stored rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import skew_aware_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``.

    Uses an aggregation rather than a window, so each task shuffles one row per key however many versions it reads.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def filter_newer_records(
    df: DataFrame, existing_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return records newer than all versions of their key in ``existing_df``. Assumes few rows per key in both."""
    versions_df = existing_df.select(
        F.col(key).alias("_known_key"), F.struct(*version_cols).alias("_known_version")
    )
    is_stale = (F.col(key) == F.col("_known_key")) & (
        F.struct(*version_cols) <= F.col("_known_version")
    )
    return df.join(versions_df, is_stale, "left_anti")


@dataclass(frozen=True)
class ChangeFeed:
    """Describes a CDC feed in which each change is a full-row upsert or a delete of all rows with its key."""

    key: str
    version: tuple[str, ...]
    kind: str = "change_type"
    delete: str = "delete"

    def keeps_row(self) -> Column:
        return F.col(self.kind) != self.delete

    def within(
        self, changes_df: DataFrame, condition: Column, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Adapt the feed to a table filtered by ``condition``, converting non-matching changes to deletes.

        For those changes, all values except the key, version and ``keep`` are nulled to avoid shuffling them.
        """
        retained_cols = (self.key, *self.version, *keep)
        masked_cols = {
            name: F.when(condition, F.col(name))
            for name in changes_df.columns
            if name not in retained_cols
        }
        return changes_df.withColumns(
            {**masked_cols, self.kind: masked_cols[self.kind].otherwise(self.delete)}
        )

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, regardless of duplicates or arrival order."""
        return get_latest_records(changes_df, [self.key], self.version)

    def untouched(self, target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Return the target rows with no matching change, preserving duplicates and null keys."""
        return skew_aware_join(
            target_df, latest_df.select(self.key), [self.key], "left_anti"
        )

    def new_rows(self, latest_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return latest_df.where(self.keeps_row()).select(*columns)

    def apply(self, target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Apply upserts and deletes to ``target_df``. ``latest_df`` is read twice, so it should be materialized."""
        return self.untouched(target_df, latest_df).unionByName(
            self.new_rows(latest_df, target_df.columns)
        )
