"""Data quality checks. The metrics for all checks are computed in a single aggregation."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.errors import DataQualityError, EmptySegmentError
from cohortmill.functions.columns import as_column
from cohortmill.functions.predicates import greater_than, as_number, is_missing, is_true
from cohortmill.operators.changes import get_latest_records

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A check on one metric, which must exceed ``floor`` or, if that is unset, be a violation count of zero."""

    name: str
    column: str | None
    measure: Callable[[DataFrame], Column]
    floor: float | Column | None = None

    def accepts(self, observed: float | Column) -> bool | Column:
        return observed == 0 if self.floor is None else observed > self.floor


def non_empty() -> Check:
    return Check("non_empty", None, lambda _: F.count("*"), floor=0)


def not_null(column: str) -> Check:
    """Check that the column contains no null or NaN values."""
    return Check("not_null", column, lambda df: F.count_if(is_missing(df, column)))


def constant(column: str, value: object) -> Check:
    """Check that every non-null value in the column equals ``value``. Use ``not_null`` to check for nulls."""
    return Check("constant", column, lambda _: F.count_if(as_column(column) != value))


def min_above(column: str, threshold: float | Column) -> Check:
    """Check that the column's minimum is strictly above ``threshold``. Fails if there are no numeric values."""
    return Check("floor", column, lambda _: F.min(as_number(column)), floor=threshold)


def build_quality_report(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check, or per ``by`` group and check, with the observed value and whether it passed.

    Expected values and thresholds may reference columns in ``by``, so each group can have its own rules.
    """
    return _evaluate_checks(_compute_check_metrics(df, checks, by), checks, by)


def build_scoped_report(
    df: DataFrame, checks: Sequence[Check], scopes: Mapping[str, Column]
) -> DataFrame:
    """Build a quality report for each ``scope`` (a named row filter) in one scan. Empty scopes are included."""
    scope_names = F.array(
        *(F.when(condition, name) for name, condition in scopes.items())
    )
    metrics_df = _compute_check_metrics(
        df.withColumn("scope", F.explode(scope_names)).dropna(subset="scope"),
        checks,
        ["scope"],
    )
    defaults_df = _compute_check_metrics(df.limit(0), checks).withColumn(
        "scope", F.explode(F.lit(list(scopes)))
    )
    combined_df = metrics_df.withColumn("_seen", F.lit(True)).unionByName(
        defaults_df.withColumn("_seen", F.lit(False))
    )
    return _evaluate_checks(
        get_latest_records(combined_df, ["scope"], ["_seen"]), checks, ["scope"]
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> int:
    """Raise on the first failed check; otherwise return the row count.

    A failed ``non_empty`` raises ``EmptySegmentError``; any other failed check raises ``DataQualityError``.
    """
    row_count, *metrics = _compute_check_metrics(df, [non_empty(), *checks]).first()
    for check, observed in zip(checks, metrics):
        if observed is not None and check.accepts(observed):
            logger.info(
                "check %s on %s passed, observing %s",
                check.name,
                check.column or "the rows",
                observed,
            )
            continue
        if check.column is None:
            raise EmptySegmentError(f"check {check.name} failed: 0 rows")
        message = f"check {check.name} on {check.column} failed"
        if check.floor is None:
            raise DataQualityError(f"{message} on {observed:.0f} rows")
        invalid_count = df.where(
            ~is_true(greater_than(check.column, check.floor))
        ).count()
        raise DataQualityError(
            f"{message} on {invalid_count} rows: the minimum {observed} is not above {check.floor}"
        )
    return row_count


def _compute_check_metrics(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*by).agg(
        *(
            check.measure(df).alias(f"_check_{check_order}")
            for check_order, check in enumerate(checks, 1)
        )
    )


def _evaluate_checks(
    metrics_df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    results = F.array(
        *(
            _check_result_struct(check_order, check)
            for check_order, check in enumerate(checks, 1)
        )
    )
    return (
        metrics_df.select(*by, results.alias("_outcomes"))
        .select(
            *by,
            F.array_position("_outcomes.passed", False).alias("_first_failed"),
            F.inline_outer("_outcomes"),
        )
        .withColumn("first_failure", F.col("check_order") == F.col("_first_failed"))
        .drop("_first_failed")
    )


def _check_result_struct(check_order: int, check: Check) -> Column:
    observed = F.col(f"_check_{check_order}").cast("double")
    return F.struct(
        F.lit(check_order).alias("check_order"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).cast("string").alias("column_name"),
        observed.alias("observed"),
        F.lit(0 if check.floor is None else check.floor)
        .cast("double")
        .alias("threshold"),
        is_true(check.accepts(observed)).alias("passed"),
    )
