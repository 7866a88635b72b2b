"""Parse CSV stored in a string column.

Fields are comma-separated and may be double-quoted, with embedded quotes doubled. Whitespace is preserved,
backslashes are literal and multiline fields are not supported. ``from_csv`` is unsuitable here: it requires a
single schema for all rows, and it repairs malformed quoting instead of reporting it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.functions.payloads import NUMBER_PATTERN

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+))'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_lines(text: ColumnOrName) -> Column:
    """Strip the byte-order mark and split file contents into non-empty lines."""
    without_bom = F.regexp_replace(as_column(text), r"\A\x{FEFF}", "")
    return F.array_remove(F.split(without_bom, r"\r?\n"), "")


def first_line(text: ColumnOrName) -> Column:
    """Return the first line that ``split_lines`` would produce, or null if none, without splitting the whole text."""
    return non_empty_text(
        F.regexp_extract(
            as_column(text), r"\A\x{FEFF}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1
        )
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Return null if its quoting is malformed."""
    line = as_column(line)
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE), F.split(unquoted, "\n")
    )


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null for any other input."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double. 'NaN', '1e3' and '41,5' become null."""
    return F.when(text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), text.try_cast("double"))


def non_empty_text(text: Column) -> Column:
    return F.when(text != "", text)


def infer_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the value, or null for an empty field."""
    integer_value = whole_number(text)
    return (
        F.when(text == "", None)
        .when(integer_value.try_cast("int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(integer_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(
            text.rlike(rf"\A(?:NaN|{NUMBER_PATTERN})\z"), INFERRED_TYPES.index("double")
        )
        .otherwise(INFERRED_TYPES.index("string"))
    )
