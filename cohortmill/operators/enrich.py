"""Column transformations and lookup table enrichment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.codes import to_int_code
from cohortmill.functions.columns import as_column
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.ordered import count_smaller, max_before, build_ordered_groups
from cohortmill.operators.sizing import is_small, materialize


def reshape(
    df: DataFrame,
    derive: Mapping[str, Column] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add or replace columns, then rename, then drop. Other columns keep their values and order."""
    return (
        df.withColumns(dict(derive or {}))
        .withColumnsRenamed(dict(rename or {}))
        .drop(*drop)
    )


def enrich(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Left join the lookup table on ``key`` truncated to an integer code, appending its non-key columns.

    The ``key`` column is unchanged. A row appears once per matching lookup row, or once with nulls if none matches.
    """
    # Compare as doubles so that fractional or unparseable lookup keys never match.
    keyed_lookup_df = lookup_df.withColumn(
        "_code", as_column(lookup_key or key).try_cast("double")
    ).drop(lookup_key or key)
    return skew_aware_join(
        df.withColumn("_code", to_int_code(key).cast("double")),
        keyed_lookup_df,
        ["_code"],
        "left",
    ).drop("_code")


def compute_lookup_coverage(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the row counts ``enrich`` would produce per integer ``code``, without running the row-level join.

    ``undescribed_rows`` counts the output rows whose lookup ``value`` would be null. ``counts`` maps additional
    output column names to conditions to count per code.
    """
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in (counts or {}).items()
    ]
    source_counts_df = df.groupBy(to_int_code(key).alias("code")).agg(
        F.count("*").alias("row_count"), *count_exprs
    )
    lookup_counts_df = lookup_df.groupBy(as_column(key).alias("code")).agg(
        F.count("*").alias("lookup_rows"), F.count(as_column(value)).alias("_described")
    )
    fanout = F.greatest("lookup_rows", F.lit(1))
    return (
        source_counts_df.join(lookup_counts_df, "code", "left")
        .fillna(0, ["lookup_rows", "_described"])
        .withColumn("joined_rows", F.col("row_count") * fanout)
        .withColumn(
            "undescribed_rows", F.col("row_count") * (fanout - F.col("_described"))
        )
        .withColumn("passed", F.col("undescribed_rows") == 0)
        .drop("_described")
    )


def enrich_as_of(
    df: DataFrame,
    revisions_df: DataFrame,
    key: str,
    at: str,
    valid_from: str,
    values: Sequence[str],
) -> DataFrame:
    """As-of join on the integer code, appending ``values`` from the revision effective at timestamp ``at``.

    Ties on ``valid_from`` are broken by the greatest ``values``. No row is dropped or duplicated; rows with no
    effective revision get nulls.
    """
    history_df = (
        revisions_df.where(
            as_column(key).isNotNull() & as_column(valid_from).isNotNull()
        )
        .groupBy(as_column(key).alias("_code"), as_column(valid_from).alias("_at"))
        .agg(F.max(F.struct(valid_from, *values)).alias("_revision"))
    )
    keyed_df = df.withColumns({"_code": to_int_code(key), "_at": as_column(at)})
    enriched_df = (
        _as_of_join_broadcast(keyed_df, history_df)
        if is_small(history_df)
        else _as_of_join_sort_merge(keyed_df, history_df)
    )
    return enriched_df.select(
        *map(as_column, df.columns),
        *(F.col("_revision")[name].alias(name) for name in values)
    )


def _as_of_join_broadcast(keyed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Broadcast each code's revision timeline and binary search it, to avoid shuffling ``keyed_df``."""
    timelines_df = (
        history_df.groupBy("_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("_at", "_revision"))).alias(
                "_timeline"
            )
        )
        .select(
            "_code",
            F.col("_timeline._at").alias("_starts"),
            F.col("_timeline._revision").alias("_revisions"),
        )
    )
    exclusive_upper_bound = F.col("_at") + F.expr("INTERVAL 1 MICROSECOND")
    joined_df = keyed_df.join(F.broadcast(timelines_df), "_code", "left").withColumn(
        "_just_after", exclusive_upper_bound
    )
    indexed_df = count_smaller(
        joined_df, "_begun", "_starts", "_just_after", longest=history_df.count()
    )
    return indexed_df.withColumn("_revision", F.get("_revisions", F.col("_begun") - 1))


def _as_of_join_sort_merge(keyed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Union the distinct lookup timestamps with the revisions, sort, and forward-fill the latest revision."""
    lookup_times_df = (
        keyed_df.select("_code", "_at")
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    merged_df = history_df.withColumn("_asked", F.lit(False)).unionByName(
        lookup_times_df, allowMissingColumns=True
    )
    filled_df = (
        build_ordered_groups(merged_df, ["_code"], ["_at", "_asked"])
        .scan(_in_force=max_before("_revision"))
        .rows
    )
    effective_revisions_df = filled_df.where("_asked").select(
        "_code", "_at", F.col("_in_force").alias("_revision")
    )
    return skew_aware_join(
        keyed_df, materialize(effective_revisions_df), ["_code", "_at"], "left"
    )
