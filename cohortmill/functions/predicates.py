"""Row predicates. NaN is treated as missing throughout, although Spark orders it above every number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortmill.functions.columns import ColumnOrName, as_column


def as_number(column: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN and non-numeric strings."""
    return F.nanvl(as_column(column).try_cast("double"), F.lit(None).cast("double"))


def equals(column: ColumnOrName, value: object) -> Column:
    """Check for an exact match, without trimming or case folding. Null never matches."""
    return as_column(column) == value


def greater_than(column: ColumnOrName, threshold: float | Column) -> Column:
    """Check that the value is strictly above the threshold. Null, NaN and non-numeric strings never match."""
    number = as_column(column).try_cast("double")
    return (number > threshold) & ~F.isnan(number)


def is_finite(column: ColumnOrName) -> Column:
    return F.abs(as_column(column)) < float("inf")


def is_missing(df: DataFrame, column_name: str) -> Column:
    """Check for null, or NaN in a floating-point column. Empty strings and the string 'NaN' are not missing."""
    column = as_column(column_name)
    if isinstance(df.schema[column_name].dataType, (DoubleType, FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))
