"""Read and write CSV files with a header row. Quotes inside a quoted field are escaped by doubling."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.functions.columns import any_of, as_column

_DIALECT_OPTIONS = {"header": "true", "escape": '"'}
# By default the writer trims whitespace and drops microseconds.
_LOSSLESS_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str
) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Empty fields are read as null.

    If ``schema`` is omitted, it is inferred, which takes a second pass over the data. Otherwise, a file
    whose header does not match the schema is rejected rather than read by position. ``options`` are passed
    to Spark's reader, for example ``nullValue="NA"``.
    """
    reader = (
        spark.read.option("inferSchema", "true")
        if schema is None
        else spark.read.schema(schema)
    )
    return reader.options(
        **{**_DIALECT_OPTIONS, "enforceSchema": "false", **options}
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> dict[str, str]:
    """Write ``df`` to a new directory and return the ``read_csv`` options needed for a lossless round trip.

    Files read in ``multiLine`` mode are not splittable, so that option is returned only if a written field
    contains a line break.
    """
    has_line_break = any_of(
        as_column(name).contains(char)
        for name, dtype in df.dtypes
        if dtype == "string"
        for char in "\r\n"
    )
    observation = Observation()
    df.observe(
        observation, F.count_if(has_line_break).alias("broken_lines")
    ).write.options(**_DIALECT_OPTIONS, **_LOSSLESS_OPTIONS).csv(path)
    return (
        {"multiLine": "true", "lineSep": "\n"}
        if observation.get["broken_lines"]
        else {}
    )
