"""Curation job for raw-zone uploads. Handles superseded files, schema drift and malformed lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.dates import timestamp_to_ntz
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.ordered import build_ordered_groups, sum_before
from cohortmill.operators.segments import Segment
from cohortmill.operators.sizing import cached, even_files, is_small, materialize
from cohortmill.plans.curate import CurationResult, curate
from cohortmill.sources.snapshots import write_snapshot
from cohortmill.uploads.reader import LINES_PER_CHUNK, get_latest_versions, read_uploads


def read_upload_folder(
    spark: SparkSession, path: str, whole_bytes: int = 16 * 2**20
) -> DataFrame:
    """The ``.csv`` files anywhere below a folder, as uploads. A file's site is the folder that holds it.

    A file of more than ``whole_bytes`` is read by several tasks and comes as several rows, so it may be of any size.
    """
    file_path, modified_at, file_size = (
        F.col(f"_metadata.file_{name}")
        for name in ("path", "modification_time", "size")
    )
    upload_cols = {
        "upload_id": F.xxhash64(file_path, modified_at),
        "site": F.element_at(F.split(file_path, "/"), -2),
        "object_key": file_path,
        "uploaded_at": timestamp_to_ntz(modified_at),
    }

    def read_text(**options) -> DataFrame:
        return spark.read.text(
            path, pathGlobFilter="*.csv", recursiveFileLookup=True, **options
        )

    small_files = (
        read_text(wholetext=True)
        .where(file_size <= whole_bytes)
        .withColumns(upload_cols)
    )
    small_files = small_files.select(
        *upload_cols, F.col("value").alias("csv_text"), F.lit(0).alias("lines_before")
    )
    lines = read_text(lineSep="\n").where(
        (file_size > whole_bytes) & ~F.col("value").isin("", "\r")
    )
    if lines.isEmpty():
        return small_files
    position_cols = {
        "split_start": F.col("_metadata.file_block_start"),
        "read_no": F.monotonically_increasing_id(),
    }
    return small_files.unionByName(
        _group_lines_into_chunks(
            materialize(lines.withColumns(upload_cols | position_cols)),
            list(upload_cols),
        )
    )


def _group_lines_into_chunks(lines: DataFrame, upload_cols: list[str]) -> DataFrame:
    """Reassemble large files into chunks of up to ``LINES_PER_CHUNK`` data lines, each prefixed with the header."""
    order_cols = ["split_start", "read_no"]
    headers = materialize(
        lines.groupBy("upload_id").agg(
            F.min_by("value", F.struct(*order_cols)).alias("header")
        )
    )
    numbered_lines = (
        build_ordered_groups(lines, ["upload_id"], order_cols)
        .scan(line_no=sum_before(F.lit(1)))
        .rows
    )
    lines_before = F.expr(
        f"int(greatest(line_no - 1, 0) div {LINES_PER_CHUNK} * {LINES_PER_CHUNK})"
    ).alias("lines_before")
    data_lines = F.sort_array(
        F.collect_list(F.when(F.col("line_no") > 0, F.struct("line_no", "value")))
    )["value"]
    chunks = materialize(
        numbered_lines.groupBy(*upload_cols, lines_before).agg(data_lines.alias("data"))
    )
    chunks = skew_aware_join(chunks, headers, ["upload_id"])
    return chunks.select(
        *upload_cols,
        F.concat_ws("\n", "header", "data", F.lit("")).alias("csv_text"),
        "lines_before",
    )


def curate_raw_zone(
    uploads: DataFrame,
    degrees: DataFrame,
    segment: Segment,
    root: str,
    malformed_root: str,
    run_date: str | date,
) -> CurationResult:
    """Curate the well-formed lines from the latest version of each file.

    The upload ID and line number of every malformed line are written under ``malformed_root`` for the same run date,
    so the site can be asked to resubmit them. This report is written first, even when empty, so it reflects the latest
    run even if the segment is then rejected. Files are parsed once for both outputs.
    """
    latest_versions = materialize(get_latest_versions(uploads))
    # Filter out superseded files before parsing if the version list can be broadcast. Otherwise, parsing them is
    # cheaper than shuffling all file contents, so their few relevant lines are dropped afterwards.
    if is_small(latest_versions):
        uploads = skew_aware_join(uploads, latest_versions, ["upload_id"], "left_semi")
    with cached(
        read_uploads(uploads).where(F.col("malformed") | segment.matches())
    ) as relevant_lines:
        lines = skew_aware_join(
            relevant_lines, latest_versions, ["upload_id"], "left_semi"
        )
        malformed_lines = even_files(
            lines.where("malformed").select("upload_id", "line_no")
        )
        write_snapshot(malformed_lines, malformed_root, run_date, even_if_empty=True)
        return curate(
            lines.where("NOT malformed").drop("line_no", "malformed"),
            degrees,
            segment,
            root,
            run_date,
        )
