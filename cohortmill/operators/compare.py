"""Row-level dataset comparison. Duplicates are counted individually, null equals null and NaN equals NaN."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import as_column, row_digest
from cohortmill.operators.summaries import union_all


def count_occurrences(
    sources: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count each distinct combination of ``columns`` per source, with one count column named after each source."""
    keys = [as_column(name) for name in columns]
    tagged_df = union_all(
        df.select(*keys, F.lit(index).alias("_source"))
        for index, df in enumerate(sources.values())
    )
    return tagged_df.groupBy(*keys).agg(
        *(
            F.count_if(F.col("_source") == index).alias(name)
            for index, name in enumerate(sources)
        )
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the combinations of ``columns`` whose ``old_copies`` and ``new_copies`` counts differ."""
    return count_occurrences(
        {"old_copies": old_df, "new_copies": new_df}, columns
    ).where("old_copies != new_copies")


def reconcile(target_df: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compare a target table, on all its columns, with each source it may have been loaded from.

    Returns one row per ``source`` with both row counts and the number of missing and extra rows in the target.
    All sources share one shuffle, so the target is read once, and only row hashes are shuffled.
    """
    aliases = {label: f"_source_{index}" for index, label in enumerate(sources)}
    inputs = {
        "_table": target_df,
        **{aliases[label]: df for label, df in sources.items()},
    }
    schema = union_all(
        df.select(*map(as_column, target_df.columns)) for df in inputs.values()
    ).schema
    digests = {
        name: df.to(schema).select(row_digest(schema).alias("digest"))
        for name, df in inputs.items()
    }
    counts_df = count_occurrences(digests, ["digest"])

    def sum_positive(column):
        return F.coalesce(F.sum(F.greatest(column, F.lit(0))), F.lit(0))

    target_count = F.col("_table")
    source_summaries = [
        F.struct(
            F.lit(label).alias("source"),
            sum_positive(F.col(name)).alias("source_rows"),
            sum_positive(target_count).alias("table_rows"),
            sum_positive(F.col(name) - target_count).alias("missing_rows"),
            sum_positive(target_count - F.col(name)).alias("extra_rows"),
        )
        for label, name in aliases.items()
    ]
    return (
        counts_df.agg(F.array(*source_summaries).alias("verdicts"))
        .select(F.inline_outer("verdicts"))
        .withColumn(
            "reconciled", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
        )
    )
