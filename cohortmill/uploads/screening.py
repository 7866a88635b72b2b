"""Data quality and schema checks that run on uploads before they are ingested into the raw data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import KEY_COLUMNS
from cohortmill.functions.columns import any_of, evaluate_once
from cohortmill.functions.csv_text import (
    INFERRED_TYPES,
    first_line,
    infer_type_index,
    split_fields,
)
from cohortmill.operators.ordered import build_ordered_groups, lag
from cohortmill.uploads.reader import (
    UPLOAD_VERSION,
    parse_typed_lines,
    split_upload_lines,
)

PASSED = "passed"


def verdicts(uploads: DataFrame) -> DataFrame:
    """Validate uploads, returning one row per upload with its line counts and verdict.

    In order of precedence, the verdicts are 'empty', 'missing_column', 'malformed', 'incomplete' and 'passed'.
    A well-formed line is incomplete if any of the five segment filter columns is null after parsing.
    """
    return validate_upload_lines(parse_typed_lines(uploads), ["upload_id"])


def validate_upload_lines(lines: DataFrame, upload_keys: Sequence[str]) -> DataFrame:
    """Compute ``verdicts`` from ``parse_typed_lines`` output, identifying each upload by ``upload_keys``."""
    is_data = F.col("line_no") > 0
    has_missing_value = any_of(F.col(name).isNull() for name in KEY_COLUMNS)
    line_counts = lines.groupBy(*upload_keys).agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("malformed")).alias("malformed_lines"),
        F.count_if(is_data & ~F.col("malformed") & has_missing_value).alias(
            "incomplete_lines"
        ),
        F.bool_and("has_columns").alias("has_columns"),
    )
    verdict = (
        F.when(F.col("data_lines") == 0, "empty")
        .when(~F.col("has_columns"), "missing_column")
        .when(F.col("malformed_lines") > 0, "malformed")
        .when(F.col("incomplete_lines") > 0, "incomplete")
        .otherwise(PASSED)
    )
    return line_counts.withColumn("verdict", verdict).drop("has_columns")


def infer_types(uploads: DataFrame) -> DataFrame:
    """Infer, per upload and column, the narrowest type that fits all values on well-formed lines.

    Empty columns are inferred as string, as are numeric columns with even one non-numeric value.
    """
    is_header = F.col("line_no") == 0
    cells = (
        split_upload_lines(uploads)
        .select(
            "upload_id",
            "header",
            "line_no",
            F.posexplode("fields").alias("place", "text"),
        )
        .select(
            "upload_id",
            (F.col("place") + 1).alias("column_no"),
            F.get("header", "place").alias("column_name"),
            F.when(~is_header, infer_type_index(F.col("text"))).alias("type_no"),
        )
    )
    widest_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max("type_no")), F.lit("string")
    )
    return cells.groupBy("upload_id", "column_no", "column_name").agg(
        F.count("type_no").alias("value_count"), widest_type.alias("inferred_type")
    )


def detect_header_changes(uploads: DataFrame) -> DataFrame:
    """Detect schema drift: report uploads that add, drop or reorder columns relative to the site's previous upload."""
    headers = uploads.select(
        "site", *UPLOAD_VERSION, evaluate_once(first_line("csv_text")).alias("line")
    )
    headers = (
        headers.withColumn("header", split_fields("line"))
        .drop("line")
        .where("header IS NOT NULL")
    )
    with_previous = (
        build_ordered_groups(headers, ["site"], UPLOAD_VERSION)
        .scan(before=lag(F.struct("upload_id", "header")))
        .rows
    )
    new_header = F.col("header")
    old_header = F.col("before.header")

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return with_previous.where(new_header != old_header).select(
        "upload_id",
        "site",
        F.col("before.upload_id").alias("previous_upload_id"),
        format_difference(new_header, old_header).alias("added"),
        format_difference(old_header, new_header).alias("dropped"),
        (
            F.array_intersect(new_header, old_header)
            != F.array_intersect(old_header, new_header)
        ).alias("reordered"),
    )
