"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(table: str) -> str:
    """Quote each part of a qualified table name for use in SQL."""
    return ".".join(quote_name(part) for part in table.split("."))


def quote_sql_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and spaces literally. A Column is returned unchanged."""
    return F.col(quote_name(column)) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, F.lit(0))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that, when selected, it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. Spark does not inline
    through a generator, so a single-element ``explode`` acts as an optimizer barrier.
    """
    return F.explode(F.array(expr))


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return a 32-byte SHA-256 hash of the fields, with GROUP BY equality: null = null, NaN = NaN and 0 = -0."""

    def normalize(field: StructField) -> Column:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return (
            as_column(field.name) + 0.0 if is_float else as_column(field.name)
        ).alias(field.name)

    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
        "timeZone": "UTC",
    }
    return F.unhex(
        F.sha2(F.to_json(F.struct(*map(normalize, fields)), json_options), 256)
    )
