"""Tests for curating on-disk CSV files with different layouts. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from cohortmill.assessments import DEFAULT_SEGMENT
from cohortmill.errors import EmptySegmentError
from cohortmill.session import session_settings
from cohortmill.sources.snapshots import read_snapshot
from cohortmill.uploads.raw_zone import curate_raw_zone, read_upload_folder
from cohortmill.uploads.reader import LARGE_FILE_BYTES, LINES_PER_CHUNK, read_uploads
from cohortmill.uploads.screening import verdicts
from tests import made_up
from tests.comparing import assert_same_rows

FILES = {
    "north": "gender,age,country,education_level,raw_score\nf,40,US,7,400\nf,40,US\n",
    "south": '\ufeffraw_score,device,"country",education_level,age,gender\r\n500,"a, b",US,7.0,50,f\r\n',
}


def test_parses_each_file_by_its_header_and_quarantines_malformed_lines(
    spark, tmp_path
):
    for site, text in FILES.items():
        (tmp_path / "raw" / site).mkdir(parents=True)
        (tmp_path / "raw" / site / "export.csv").write_bytes(text.encode())
    uploads_df = read_upload_folder(spark, str(tmp_path / "raw"))
    curated_root = str(tmp_path / "curated")
    malformed_root = str(tmp_path / "malformed")

    curate_raw_zone(
        uploads_df,
        made_up.make_degrees_df(spark),
        DEFAULT_SEGMENT,
        curated_root,
        malformed_root,
        "2026-03-01",
    )

    curated_df = read_snapshot(spark, curated_root, "2026-03-01").join(
        uploads_df, "upload_id"
    )
    expected = [("north", 40.0, 400.0), ("south", 50.0, 500.0)]
    assert_same_rows(curated_df.select("site", "age", "raw_score").collect(), expected)
    malformed_df = read_snapshot(spark, malformed_root, "2026-03-01").join(
        uploads_df, "upload_id"
    )
    assert malformed_df.select("site", "line_no").collect() == [("north", 2)]


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(
    spark, either_size
):
    line_count = LARGE_FILE_BYTES // 20
    texts = [
        "result_id\n" + "\n".join(f"{line_no:020d}" for line_no in range(1, size + 1))
        for size in (line_count, 2)
    ]
    uploads_df = made_up.make_df(
        spark,
        "csv_uploads",
        [{"upload_id": n, "csv_text": text} for n, text in enumerate(texts)],
    )
    lines_df = read_uploads(uploads_df).withColumn("task", F.spark_partition_id())
    rows_per_task = [
        row["count"]
        for row in lines_df.where("result_id = line_no")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == line_count + 2 and max(rows_per_task) < line_count / 2


def test_every_run_overwrites_malformed_lines_snapshot(spark, tmp_path):
    def run_curation(*lines):
        text = "\n".join(["gender,age,country,education_level,raw_score", *lines])
        upload = {
            "upload_id": 1,
            "object_key": "a.csv",
            "uploaded_at": made_up.NOON,
            "csv_text": text,
        }
        uploads_df = made_up.make_df(spark, "csv_uploads", [upload])
        root = str(tmp_path / "curated")
        curate_raw_zone(
            uploads_df,
            made_up.make_degrees_df(spark),
            DEFAULT_SEGMENT,
            root,
            str(tmp_path / "bad"),
            "2026-03-01",
        )

    with pytest.raises(EmptySegmentError):
        run_curation("m,40,US,7,400", "f,40")
    assert read_snapshot(spark, str(tmp_path / "bad"), "2026-03-01").collect() == [
        (1, 2)
    ]
    run_curation("f,40,US,7,400")
    assert read_snapshot(spark, str(tmp_path / "bad"), "2026-03-01").collect() == []


def test_oversized_file_is_chunked_across_rows(spark, tmp_path, either_size):
    line_count = 2 * LINES_PER_CHUNK + 7
    text = "\ufeff\r\nresult_id\r\n" + "\r\n\r\n".join(
        map(str, range(1, line_count + 1))
    )
    for name, content in {
        "huge": text,
        "small": "result_id\n1",
        "header_only": "x" * 2000,
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        uploads_df = read_upload_folder(spark, str(tmp_path), whole_bytes=1000)
    assert uploads_df.agg(F.max(F.length("csv_text"))).first()[0] < 0.6 * len(text)
    assert sorted(
        read_uploads(uploads_df).select("line_no", "result_id").collect()
    ) == [(line_no, line_no) for line_no in [1, *range(1, line_count + 1)]]
    assert sorted(row.data_lines for row in verdicts(uploads_df).collect()) == [
        0,
        1,
        line_count,
    ]
