"""Deduplicate records and quarantine invalid rows instead of aborting a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.errors import ReconciliationError
from cohortmill.functions.columns import row_digest
from cohortmill.functions.predicates import is_missing
from cohortmill.operators.enrich import enrich
from cohortmill.sources.storage import read_parquet_folder


def deduplicate(results: DataFrame) -> DataFrame:
    """Return the latest record per ``result_id``, with its record count (``deliveries``) and a ``conflicting`` flag.

    Ties on ``received_at`` are broken by the highest score, then the greatest remaining values, so the result is
    independent of input order. Duplicates are ``conflicting`` if they differ in any column other than ``received_at``.
    Rows with a null ID cannot be deduplicated and are excluded; ``unidentified`` returns them.
    """
    content_cols = [
        name for name in results.columns if name not in ("result_id", "received_at")
    ]
    order_cols = [
        "received_at",
        "raw_score",
        *(name for name in content_cols if name != "raw_score"),
    ]
    return (
        results.where(F.col("result_id").isNotNull())
        .withColumn("_content", row_digest(results.select(content_cols).schema))
        .groupBy("result_id")
        .agg(
            F.max(F.struct(*order_cols)).alias("current"),
            F.count("*").alias("deliveries"),
            (F.min("_content") != F.max("_content")).alias("conflicting"),
        )
        .select("result_id", "current.*", "deliveries", "conflicting")
        .select(*results.columns, "deliveries", "conflicting")
    )


def unidentified(results: DataFrame) -> DataFrame:
    return results.where(F.col("result_id").isNull())


def flag_quarantine_rows(
    results: DataFrame, degrees: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Add a ``destination`` column ('accepted' or 'quarantine') and the ``reasons`` a row is quarantined.

    ``reasons`` lists the required columns with missing values, plus 'description' if the lookup has none for the row.
    """
    lookup = degrees.where(F.col("description").isNotNull()).select(
        "education_level", F.lit(True).alias("_known")
    )
    violations = [F.when(is_missing(results, name), name) for name in required_cols]
    reasons = F.nullif(
        F.concat_ws(",", *violations, F.when(F.col("_known").isNull(), "description")),
        F.lit(""),
    )
    destination = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantine")
    flagged = enrich(results, lookup.distinct(), "education_level").withColumn(
        "reasons", reasons
    )
    return flagged.select(*results.columns, destination.alias("destination"), "reasons")


def load_with_quarantine(
    results: DataFrame, degrees: DataFrame, required_cols: Sequence[str], path: str
) -> DataFrame:
    """Write both ``destination`` partitions to a new path in one pass, reconcile row counts, and return the output."""
    flagged = flag_quarantine_rows(results, degrees, required_cols)
    flagged.write.partitionBy("destination").parquet(path)
    output_df = read_parquet_folder(results.sparkSession, path, flagged.schema).select(
        *flagged.columns
    )
    output_count = output_df.count()
    input_count = results.count()
    if output_count != input_count:
        raise ReconciliationError(
            f"{output_count} rows were accepted or quarantined, out of {input_count}"
        )
    return output_df
