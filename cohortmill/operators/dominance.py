"""Dominance counting: count the rows above each of many combinations of lower bounds, without a non-equi join.

Values and bounds are first replaced by their rank among the distinct bounds, so rows can be aggregated into
per-cell counts. A value exceeds a bound if and only if its rank is greater, which is decided by the most
significant bit in which the ranks differ. Exploding cells and bounds into the bit prefixes where that can happen
turns the inequality into an equality, as in a range tree (Bentley, "Multidimensional divide-and-conquer", 1980).
The last dimension needs only a running total in descending order. The cost is proportional to the number of cells
plus bounds, times a logarithmic factor for each of the other dimensions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import quote_name
from cohortmill.functions.predicates import as_number
from cohortmill.operators.ordered import count_smaller, build_ordered_groups, sum_before
from cohortmill.operators.sizing import (
    coalesce_if_small,
    is_small,
    materialize,
    materialize_summary,
    spread,
)


def count_above(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each distinct row of ``bounds``, count the rows with equal ``keys`` that exceed it in all ``values``.

    Both inputs use the same column names. The result has these columns and ``matching_rows``; bounds that no row
    exceeds are omitted. Null and NaN never match.
    """
    points = df.select(
        *keys, *(as_number(name).alias(name) for name in values)
    ).dropna()
    bounds = materialize_summary(bounds.select(*keys, *values).dropna().distinct())
    rank_fn = _rank_by_broadcast_search if is_small(bounds) else _rank_by_sort_merge
    cells_df, bound_ranks_df, max_ranks = rank_fn(points, bounds, keys, values)
    cells_df = spread(cells_df, *keys, *map(_rank_column_name, values))

    *prefix_cols, sweep_col = map(_rank_column_name, values)
    for column, max_rank in zip(prefix_cols, max_ranks):
        cells_df = cells_df.withColumn(
            column, F.explode(_binary_prefixes(column, max_rank, last_bit=1))
        )
        bound_ranks_df = bound_ranks_df.withColumn(
            column, F.explode(_binary_prefixes(column, max_rank, last_bit=0))
        )
    node_keys = [*keys, *prefix_cols]
    entries_df = (
        cells_df.groupBy(*node_keys, sweep_col)
        .agg(F.sum("_rows").alias("_rows"))
        .unionByName(
            bound_ranks_df.select(
                *node_keys, sweep_col, *values, F.lit(0).alias("_rows")
            ),
            allowMissingColumns=True,
        )
        .withColumn(sweep_col, -F.col(sweep_col))
    )
    cumulative_df = (
        build_ordered_groups(entries_df, node_keys, [sweep_col, "_rows", *values])
        .scan(_above=sum_before("_rows"))
        .rows
    )
    return (
        cumulative_df.where("_rows = 0 AND _above > 0")
        .groupBy(*keys, *values)
        .agg(F.sum("_above").alias("matching_rows"))
    )


def _rank_column_name(name: str) -> str:
    return f"_rank_{name}"


def _binary_prefixes(rank_col: str, max_rank: int, last_bit: int) -> Column:
    """Return the rank's binary prefixes that end in ``last_bit``, each with that bit set and lower bits cleared."""
    rank_col = quote_name(rank_col)
    highest_bit = max(max_rank, 1).bit_length() - 1
    bit_positions = f"filter(sequence(0, {highest_bit}), bit -> bit_get({rank_col}, bit) = {last_bit})"
    return F.expr(
        f"transform({bit_positions}, bit -> shiftleft(shiftright({rank_col}, bit) | 1, bit))"
    )


def _rank_by_broadcast_search(
    points: DataFrame, bounds: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Rank against a small set of bounds, broadcast as sorted arrays so rows are aggregated before any shuffle."""
    bounds = coalesce_if_small(bounds)
    lookup_df = bounds.groupBy(*keys).agg(
        *(F.sort_array(F.collect_set(v)).alias(f"_steps_{v}") for v in values)
    )
    max_ranks = [
        size or 0
        for size in lookup_df.agg(
            *(F.max(F.size(f"_steps_{v}")) for v in values)
        ).first()
    ]

    def add_ranks(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(lookup_df), list(keys))
        for name, max_rank in zip(values, max_ranks):
            df = count_smaller(
                df, _rank_column_name(name), f"_steps_{name}", name, max_rank
            )
        return df

    cells_df = (
        add_ranks(points)
        .groupBy(*keys, *map(_rank_column_name, values))
        .agg(F.count("*").alias("_rows"))
    )
    return cells_df, add_ranks(bounds), max_ranks


def _rank_by_sort_merge(
    points: DataFrame, bounds: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Rank against a large set of bounds: add a marker row per distinct bound, sort, and count preceding markers."""
    point_counts_df = points.groupBy(*keys, *values).agg(F.count("*").alias("_rows"))
    combined_df = point_counts_df.unionByName(bounds.withColumn("_rows", F.lit(0)))
    for name in values:
        markers_df = bounds.select(*keys, name).distinct().withColumn("_step", F.lit(1))
        merged_df = combined_df.withColumn("_step", F.lit(0)).unionByName(
            markers_df, allowMissingColumns=True
        )
        order_cols = [
            name,
            "_step",
            *(other for other in values if other != name),
            "_rows",
        ]
        combined_df = (
            build_ordered_groups(merged_df, keys, order_cols)
            .scan(**{_rank_column_name(name): sum_before("_step")})
            .rows.where("_step = 0")
        )
    combined_df = materialize(combined_df.drop("_step"))
    max_ranks = list(bounds.agg(*map(F.count_distinct, values)).first())
    return (
        combined_df.where("_rows > 0"),
        combined_df.where("_rows = 0").drop("_rows"),
        max_ranks,
    )
