"""Audit helpers: heavy-hitter detection and stratified sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import count_rows_per_bucket, skew_aware_join
from cohortmill.operators.ordered import build_ordered_groups, row_number
from cohortmill.operators.sizing import materialize_summary

BUCKETS_PER_HEAVY_HITTER = 16


def find_heavy_hitters(df: DataFrame, key: str, one_in_n: int = 1000) -> DataFrame:
    """Return keys with at least ``1 / one_in_n`` of the non-null-key rows, along with ``key_rows`` and ``total_rows``.

    Counting every key would shuffle them all, so a first pass counts a fixed number of hash buckets instead. A heavy
    hitter's bucket must also meet the threshold, so the second pass counts only keys in those buckets. The result
    is exact.
    """
    keys_df = df.select(key).dropna()
    bucket = F.pmod(F.xxhash64(key), BUCKETS_PER_HEAVY_HITTER * one_in_n)
    bucket_sizes = count_rows_per_bucket(keys_df, bucket)
    total = sum(bucket_sizes.values())
    return (
        keys_df.where(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, size in bucket_sizes.items()
                    if size * one_in_n >= total
                ]
            )
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("key_rows"),
            F.lit(total).cast("long").alias("total_rows"),
        )
        .where(F.col("key_rows") * one_in_n >= total)
    )


def stratified_sample(
    df: DataFrame, by: Sequence[str], id_col: str, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each stratum's distinct IDs, rounded up, and add their sampling ``weight``.

    Each ID is hashed to a value between 0 and 1 (``ticket``) and the lowest values are selected, so the sample is
    deterministic. Only values below twice the sampling rate are ranked, unless a stratum has too few of those.
    """
    ids = df.select(*by, id_col).dropna(subset=id_col)
    ids = ids.withColumn("ticket", F.xxhash64(F.lit(seed), *by, id_col) / 2.0**64 + 0.5)
    below_threshold = F.col("ticket") < 2 / one_in_n
    strata = materialize_summary(
        ids.distinct()
        .groupBy(*by)
        .agg(
            F.count("*").alias("stratum_size"),
            F.count_if(below_threshold).alias("promising"),
        )
        .withColumn("quota", F.ceil(F.col("stratum_size") / one_in_n))
    )
    # Use a struct as a null-safe join key: nulls inside a struct compare equal.
    join_key = F.struct(*by).alias("_stratum")
    joined = skew_aware_join(
        ids.select("*", join_key), strata.select("*", join_key).drop(*by), ["_stratum"]
    )
    candidates = joined.where(below_threshold | F.expr("promising < quota")).drop(
        "_stratum"
    )
    ranked = (
        build_ordered_groups(candidates.distinct(), by, ["ticket", id_col])
        .scan(place=row_number())
        .rows
    )
    return ranked.where("place <= quota").select(
        *by, id_col, "stratum_size", F.expr("stratum_size / quota AS weight")
    )
