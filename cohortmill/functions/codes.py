"""Convert categorical codes to labels and join keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column


def capitalize(column: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalises every word."""
    text = as_column(column)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def label(
    column: ColumnOrName, labels: Mapping[str, str], only: str | None = None
) -> Column:
    """Map codes to labels, capitalising any unmapped codes.

    If ``only`` is set, replace just that code and leave all other values unchanged.
    """
    code = as_column(column)
    if only is not None:
        return F.when(
            code == only, labels.get(only, only[:1].upper() + only[1:].lower())
        ).otherwise(code)
    return F.coalesce(
        *(F.when(code == key, value) for key, value in labels.items()), capitalize(code)
    )


def to_int_code(column: ColumnOrName) -> Column:
    """Cast a code to int, truncating toward zero. Return null if it is missing, NaN or overflows 32 bits."""
    return as_column(column).try_cast("double").try_cast("int")
