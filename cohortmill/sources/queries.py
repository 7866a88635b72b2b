"""Queries that round-trip the input datasets through CSV files, snapshots and catalog tables in a sandbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.assessments import SUMMARY_QUERY
from cohortmill.plans.sandbox import Sandbox
from cohortmill.sources import tables
from cohortmill.sources.csv_files import read_csv, write_csv
from cohortmill.sources.datasets import RESULT_SCHEMA, read_changes, read_results
from cohortmill.sources.snapshots import read_snapshots, write_snapshot


def csv_inferred_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all results to CSV, read them back with schema inference, and run the verification query."""
    path = Sandbox(spark).path("results.csv")
    options = write_csv(read_results(spark, data_dir), path)
    return tables.query(spark, SUMMARY_QUERY, results=read_csv(spark, path, **options))


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed to two snapshot dates, overwrite the first with all results, and read both back."""
    root, (results_df, changes_df) = Sandbox(spark).root, _read_results_and_changes(
        spark, data_dir
    )
    for run_date, df in [
        ("2026-01-15", changes_df),
        ("2026-01-16", changes_df),
        ("2026-1-15", results_df),
    ]:
        write_snapshot(df, root, run_date)
    return read_snapshots(spark, root, RESULT_SCHEMA)


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results and the change feed to consecutive snapshot dates, and read back only the first."""
    sandbox = Sandbox(spark)
    for run_date, df in zip(
        ["2026-01-15", "2026-01-16"], _read_results_and_changes(spark, data_dir)
    ):
        write_snapshot(df, sandbox.root, run_date)
    return sandbox.snapshot_rows("2026-01-15", RESULT_SCHEMA)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results per subtest with a SQL query."""
    sql = "SELECT subtest_id, count(*) AS records FROM {results} GROUP BY subtest_id"
    return tables.query(spark, sql, results=read_results(spark, data_dir))


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all results into a new table, then call ``ensure_table`` with a different schema, which is a no-op."""
    sandbox = Sandbox(spark)
    results_df = read_results(spark, data_dir)
    table = sandbox.load_table(results_df)
    tables.ensure_table(
        spark, table, results_df.select("result_id").schema, sandbox.location
    )
    return tables.read_table(spark, table)


def table_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed into a table, then overwrite the whole table with the results."""
    results_df, changes_df = _read_results_and_changes(spark, data_dir)
    table = Sandbox(spark).load_table(changes_df)
    tables.overwrite_table(results_df, table)
    return tables.read_table(spark, table)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all results into a table and read it back by its qualified name."""
    return tables.read_table(
        spark, Sandbox(spark).load_table(read_results(spark, data_dir))
    )


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table's storage properties, which are unchanged by a load or a conflicting ``ensure_table`` call."""
    sandbox = Sandbox(spark)
    results_df = read_results(spark, data_dir)
    table = sandbox.load_table(results_df)
    tables.ensure_table(
        spark,
        table,
        results_df.schema,
        sandbox.location,
        properties={"format-version": "1"},
    )
    return tables.table_properties(spark, table).where(
        F.col("property_key").isin(*tables.TABLE_PROPERTIES)
    )


def _read_results_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the full results and change feed datasets, projected to the same columns."""
    results_df = read_results(spark, data_dir)
    return results_df, read_changes(spark, data_dir).select(results_df.columns)
