"""Strict parsing of JSON request payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.functions.predicates import is_finite

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Group 1 captures everything before the next numeric member value; group 2 captures the number.
_NEXT_NUMBER = rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+[-0-9]))*+:\s*+)({_JSON_NUMBER})'
_SENTINEL_KEY = "_seal"


def parse_json_object(payload: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract top-level ``keys`` into a struct of strings. Return null if the payload is not a valid JSON object.

    ``from_json`` alone is too lenient. It normalises numbers (30.50 becomes 30.5), so they are quoted first.
    It also continues past errors in nested values, which ``json_object_keys`` catches. Both ignore trailing
    content, so the payload is wrapped in an array, followed by a sentinel object holding its checksum, and is
    accepted only if the parsed checksum matches.
    """
    payload = as_column(payload)
    checksum = F.xxhash64(payload).cast("string")
    quoted = F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')
    wrapped = F.concat(
        F.lit("["), quoted, F.lit(f',{{"{_SENTINEL_KEY}":"'), checksum, F.lit('"}]')
    )
    element_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)[_SENTINEL_KEY] == checksum,
            F.get(pair, 0).dropFields(_SENTINEL_KEY),
        )

    # Transform a single-element array so the JSON is parsed once, even though the pair is referenced twice.
    values = F.transform(
        F.array(F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)),
        unwrap,
    )[0]
    return F.when(F.json_object_keys(payload).isNotNull(), values)


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a string as a double. Return null unless it is a finite decimal number."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*+{NUMBER_PATTERN}\s*+\z") & is_finite(number), number
    )
