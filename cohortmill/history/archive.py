"""An incrementally loaded archive of results, partitioned by test date.

Each load writes its own subpartition within a date. Late-arriving rows are therefore added without rewriting
existing data, and replaying a load overwrites only that load's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators.sizing import even_files
from cohortmill.sources.datasets import RESULT_SCHEMA
from cohortmill.sources.snapshots import read_snapshots, write_snapshots
from cohortmill.sources.storage import join_path

_SCHEMA = f"{RESULT_SCHEMA}, load_id bigint"


def archive_delivery(batch: DataFrame, load_id: int, root: str) -> None:
    """Archive a batch, partitioned by the date of ``taken_at``. Rows with a null date go to a separate partition."""
    test_day = F.col("taken_at").cast("date")
    date_status = F.when(test_day.isNull(), "undated").otherwise("dated")
    df = batch.withColumns(
        {"shelf": date_status, "test_day": test_day, "load_id": F.lit(load_id)}
    )
    write_snapshots(
        even_files(df, "test_day"), root, "test_day", outer=["shelf"], inner=["load_id"]
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all dated results, including their ``test_day`` and ``load_id``."""
    return read_snapshots(
        spark, join_path(root, "shelf=dated"), _SCHEMA
    ).withColumnRenamed("run_date", "test_day")


def read_undated(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived results that have no test date, including their ``load_id``."""
    return read_snapshots(spark, join_path(root, "shelf=undated"), _SCHEMA).drop(
        "run_date"
    )
