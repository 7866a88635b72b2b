"""Skew-aware window functions: running totals, lag, lead and row numbers over ordered groups of any size.

A standard window sorts each group in one task, which fails when one account, site or workflow holds a large share
of the data. This module splits such a group into blocks of consecutive rows and runs the window per block. One
summary row per block then propagates state between blocks. Split points are sampled, but they only affect how
work is distributed: results are always exact.

    build_ordered_groups(df, by=["user_id"], order=["taken_at"]).scan(visit_no=row_number(), last_score=lag("score")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, all_of, as_column, quote_name
from cohortmill.operators.joins import count_rows_per_bucket
from cohortmill.operators.sizing import (
    has_small_input,
    materialize,
    materialize_summary,
    get_shuffle_partitions,
)

BLOCKS_PER_PARTITION = 4
BUCKETS_PER_BLOCK = 8
SAMPLES_PER_BLOCK = 32

_BLOCK = "_block"
_SPLIT = "_split"


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated block by block over an ordered group.

    ``over`` is applied twice: to ``value`` across the rows of a block, and to each block's ``summary`` across
    the blocks of a group. ``combine`` merges the two results; the second is null if the group was not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(column: ColumnOrName, start: int = 0) -> Scan:
    """Compute ``start`` plus the sum over all preceding rows."""
    return Scan(
        as_column(column),
        over=lambda value, window: F.sum(value).over(_preceding_rows(window)),
        summary=lambda value, _: F.sum(value),
        combine=lambda in_block, cross_block: F.coalesce(in_block, F.lit(0))
        + F.coalesce(cross_block, F.lit(0))
        + start,
    )


def row_number() -> Scan:
    """Compute the 1-based row number within the group, as a 64-bit integer."""
    return sum_before(F.lit(1), start=1)


def group_sum(column: ColumnOrName) -> Scan:
    """Compute the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        as_column(column),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda value, _: F.sum(value),
        combine=lambda in_block, cross_block: F.coalesce(cross_block, in_block),
    )


def max_before(column: ColumnOrName) -> Scan:
    """Compute the maximum over all preceding rows, or null if they have no non-null value."""
    return Scan(
        as_column(column),
        over=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summary=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def lag(column: ColumnOrName) -> Scan:
    """Get the previous row's value, or null for the first row."""
    return _offset_scan(column, F.lag, F.max_by)


def lead(column: ColumnOrName) -> Scan:
    """Get the next row's value, or null for the last row."""
    return _offset_scan(column, F.lead, F.min_by)


def _offset_scan(
    column: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing adjacent row.
    return Scan(
        F.struct(as_column(column).alias("value")),
        over=lambda value, window: offset_fn(value).over(window),
        summary=boundary_agg,
        combine=lambda in_block, cross_block: F.coalesce(in_block, cross_block)[
            "value"
        ],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame prepared by ``build_ordered_groups``. Chained scans and filters reuse the same blocks."""

    blocked: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    has_blocks: bool

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK, _SPLIT)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, blocked=self.blocked.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        df, partition_keys = self.blocked, self.by
        cross_block_exprs = dict.fromkeys(scans, F.lit(None))
        if self.has_blocks:
            df = _broadcast_join_metadata(df, self._carry(scans), (*self.by, _BLOCK))
            cross_block_exprs = {name: F.col(f"_carried_{name}") for name in scans}
            # Partitioning by the split flag allows filter pushdown, so a later scan's summaries read only split groups.
            partition_keys = (*self.by, _BLOCK, _SPLIT)
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        scan_exprs = [
            scan.combine(scan.over(scan.value, window), cross_block_exprs[name]).alias(
                name
            )
            for name, scan in scans.items()
        ]
        return replace(
            self, blocked=df.select(*map(as_column, self.blocked.columns), *scan_exprs)
        )

    def _carry(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        block_summaries_df = (
            self.blocked.where(_SPLIT)
            .groupBy(_BLOCK, *self.by)
            .agg(
                *(
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        cross_block_window = Window.partitionBy(*self.by).orderBy(_BLOCK)
        cross_block_exprs = [
            scan.over(F.col(name), cross_block_window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ]
        return block_summaries_df.select(*self.by, _BLOCK, *cross_block_exprs)


def build_ordered_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for scans, grouped on ``by`` and sorted ascending on ``order``. Tie order is undefined.

    A first pass reads only the keys to detect large groups. The data is materialized and sampled only if any exist.
    """
    by, order = tuple(by), tuple(order)
    if has_small_input(df):
        return OrderedGroups(df, by, order, has_blocks=False)
    num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket_sizes = count_rows_per_bucket(
        df, F.pmod(F.xxhash64(F.lit(0), *by), BUCKETS_PER_BLOCK * num_blocks)
    ).values()
    rows_per_block = max(sum(bucket_sizes) / num_blocks, 2)
    if max(bucket_sizes, default=0) <= rows_per_block:
        return OrderedGroups(df, by, order, has_blocks=False)

    df = materialize(df)
    split_points_df = materialize_summary(
        _compute_split_points(df, by, order, rows_per_block)
    )
    max_split_points = split_points_df.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_split_points:
        return OrderedGroups(df, by, order, has_blocks=False)
    flagged_df = _broadcast_join_metadata(df, split_points_df, by).withColumns(
        {_SPLIT: F.col("_cuts").isNotNull(), "_sort_key": F.struct(*order)}
    )
    blocked_df = count_smaller(
        flagged_df, _BLOCK, "_cuts", "_sort_key", max_split_points
    ).drop("_cuts", "_sort_key")
    return OrderedGroups(blocked_df, by, order, has_blocks=True)


def _broadcast_join_metadata(
    df: DataFrame, metadata_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Attach split point or block metadata with a null-safe broadcast join.

    There are about ``BLOCKS_PER_PARTITION`` split points or blocks per shuffle partition, regardless of row count.
    """
    key_aliases = {key: f"_group_{key}" for key in join_keys}
    join_condition = all_of(
        as_column(key).eqNullSafe(as_column(alias))
        for key, alias in key_aliases.items()
    )
    return df.join(
        F.broadcast(metadata_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


def _compute_split_points(
    df: DataFrame, by: Sequence[str], order: Sequence[str], rows_per_block: float
) -> DataFrame:
    """Sample the sort keys at which to split each group larger than a block, and return them in ``_cuts``."""
    samples_per_block = min(SAMPLES_PER_BLOCK, int(rows_per_block))
    return (
        df.select(*by, *order)
        .sample(samples_per_block / rows_per_block, seed=0)
        .withColumn(
            "_sample_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        .where(F.col("_sample_no") % samples_per_block == 0)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
    )


def count_smaller(
    df: DataFrame, output_col: str, array_col: str, value_col: str, longest: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in ``array_col`` strictly less than ``value_col``.

    The array must be sorted ascending and have at most ``longest`` elements. The binary search uses one
    projection per step so that it stays in generated code.
    """
    count_col, array_col, value_col = map(
        quote_name, (output_col, array_col, value_col)
    )
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(longest.bit_length()))):
        is_smaller = f"get({array_col}, {count_col} + {step - 1}) < {value_col}"
        df = df.withColumn(
            output_col, F.expr(f"{count_col} + if({is_smaller}, {step}, 0)")
        )
    return df
