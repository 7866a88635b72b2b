"""Parse uploaded CSV files into a single typed DataFrame, resolving columns from each file's header.

An upload is usually one row. A very large upload may span several rows, each holding the header and a chunk of data
lines, with ``lines_before`` giving the number of data lines that precede the chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import KEY_COLUMNS
from cohortmill.functions.columns import all_of, evaluate_once
from cohortmill.functions.csv_text import (
    non_empty_text,
    plain_decimal,
    split_fields,
    split_lines,
    whole_number,
)
from cohortmill.functions.predicates import is_true
from cohortmill.operators.changes import get_latest_records
from cohortmill.operators.sizing import has_small_input, spread

# Maps each upload column to its parser.
UPLOAD_COLUMNS = {
    "result_id": whole_number,
    "user_id": whole_number,
    "subtest_id": whole_number,
    "gender": non_empty_text,
    "age": plain_decimal,
    "country": non_empty_text,
    "education_level": plain_decimal,
    "raw_score": plain_decimal,
    "remarks": non_empty_text,
}
LINE_SCHEMA = (
    "result_id bigint, user_id bigint, subtest_id bigint, gender string, age double, country string, "
    "education_level double, raw_score double, remarks string"
)
UPLOAD_VERSION = ("uploaded_at", "upload_id")

LARGE_FILE_BYTES = 2**20
LINES_PER_CHUNK = 5000


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of each file's latest version. Accepts uploads or their lines and reads no CSV text."""
    return get_latest_records(
        df.select("object_key", *UPLOAD_VERSION), ["object_key"], UPLOAD_VERSION
    ).select("upload_id")


def split_upload_lines(
    uploads: DataFrame, keep: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Explode uploads into one row per line, with the ``keep`` columns, ``line_no``, ``header`` and ``fields``.

    Line 0 is the header and is emitted even for an empty file. ``fields`` is null for malformed lines: those with
    invalid quoting or a field count that differs from the header's. ``places`` holds the header index of each known
    column and is computed per file rather than per line.
    """
    if "lines_before" not in uploads.columns:
        uploads = uploads.withColumn("lines_before", F.lit(0))
    passthrough_cols = [*keep, "header", "places"]
    local_line_no = F.col("piece_no") * LINES_PER_CHUNK + F.coalesce(
        "line_in_piece", F.lit(0)
    )
    line_no = local_line_no + F.col("lines_before")
    return (
        _distribute_chunks(uploads, [*keep, "lines_before"])
        .select(
            *passthrough_cols,
            "lines_before",
            "piece_no",
            F.posexplode_outer("piece").alias("line_in_piece", "line"),
        )
        .where((local_line_no > 0) | (line_no == 0))
        .select(
            *passthrough_cols,
            line_no.alias("line_no"),
            evaluate_once(split_fields("line")).alias("fields"),
        )
        .withColumn(
            "fields",
            F.when(F.array_size("fields") == F.array_size("header"), F.col("fields")),
        )
    )


def _distribute_chunks(uploads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split files into chunks of ``LINES_PER_CHUNK`` lines and repartition so no single task parses a huge file.

    Each chunk carries its file's header. For large inputs, only large files are shuffled; the rest are parsed in
    their input partitions.
    """
    column_indexes = F.struct(
        *(
            F.expr(f"int(array_position(header, '{name}')) - 1 AS {name}")
            for name in UPLOAD_COLUMNS
        )
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("lines"), F.lit(1)), F.lit(LINES_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )

    def explode_chunks(files: DataFrame) -> DataFrame:
        return (
            files.select(*keep, split_lines("csv_text").alias("lines"))
            .withColumn("header", split_fields(F.get("lines", 0)))
            .withColumn("places", column_indexes)
            .select(
                *keep,
                "header",
                "places",
                F.posexplode_outer(chunks).alias("piece_no", "piece"),
            )
        )

    if has_small_input(uploads):
        return spread(explode_chunks(uploads), *keep, "piece_no")
    is_large = is_true(F.octet_length("csv_text") > LARGE_FILE_BYTES)
    return explode_chunks(uploads.where(~is_large)).unionByName(
        spread(explode_chunks(uploads.where(is_large)), *keep, "piece_no")
    )


def has_column(name: str) -> Column:
    """Return whether the header of a ``split_upload_lines`` row contains the column."""
    return F.coalesce(F.col("places")[name], F.lit(-1)) >= 0


def value_of(name: str) -> Column:
    """Return a column's typed value from a ``split_upload_lines`` row, or null if missing, empty or unparseable."""
    return UPLOAD_COLUMNS[name](F.get("fields", F.col("places")[name]))


def parse_typed_lines(
    uploads: DataFrame, keep: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Parse uploads like ``read_uploads``, but include each header as line 0.

    The extra ``has_columns`` flag indicates whether the file has all the segment filter columns.
    """
    return split_upload_lines(uploads, keep).select(
        *keep,
        "line_no",
        F.col("fields").isNull().alias("malformed"),
        *(value_of(name).alias(name) for name in UPLOAD_COLUMNS),
        all_of(map(has_column, KEY_COLUMNS)).alias("has_columns"),
    )


def read_uploads(uploads: DataFrame, keep: Sequence[str] = ("upload_id",)) -> DataFrame:
    """Parse uploads into one typed row per data line. All ``UPLOAD_COLUMNS`` are null for ``malformed`` lines."""
    return parse_typed_lines(uploads, keep).where("line_no > 0").drop("has_columns")
