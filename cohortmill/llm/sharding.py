"""K-d tree sharding: partition the document metadata space into boxes of roughly equal size in bytes.

Each node is split along its widest dimension at the byte-weighted median, until every leaf is one shard. All medians
of a level are computed together by iteratively refining distributed histograms, so the data is never sorted and only
one row per node is collected. Ties at the median are broken by a hash of the group and then of the id: a hot key is
spread over several shards, and a group stays co-located unless that would unbalance the shards.

A null or NaN coordinate is treated as the minimum of its dimension, and a null or negative size as 0. Rows with the
same coordinates, group and id share a shard, and rows are never split, so a few very large rows may leave shards
skewed or empty.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortmill.functions.columns import all_of, as_column, evaluate_once
from cohortmill.llm.corpus import stored, row_struct
from cohortmill.operators.ordered import build_ordered_groups, row_number
from cohortmill.operators.sizing import even_files
from cohortmill.sources.storage import create_small_df

HISTOGRAM_BINS = 1024

_MAX_COORDINATE = 1e300
# Sort keys within a node: the coordinate on its split axis, the group hash, and the id hash.
_KEYS = ("along", "group_hash", "id_hash")


@dataclass(frozen=True)
class ShardLayout:
    """Input columns for sharding. Numeric dimensions keep their order; other dimensions are hashed."""

    dimensions: Sequence[str]
    size: str
    doc_id: str = "doc_id"
    group: str | None = None


@dataclass(frozen=True)
class Split:
    """A split of the node starting at ``shard``. Rows with keys >= ``cut`` go to the child starting at ``right``."""

    shard: int
    right: int
    axis: int
    cut: Sequence[float]


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree. It has fewer splits than shards, regardless of the row count."""

    layout: ShardLayout
    shards: int
    floors: Sequence[float]
    levels: Sequence[Sequence[Split]] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column without a shuffle."""
        routed = self._route(_to_points(df, self.layout, row_struct()))
        return routed.select(
            F.col("row").withField("shard", F.col("shard")).alias("row")
        ).select("row.*")

    def _route(self, points: DataFrame) -> DataFrame:
        filled = [
            F.coalesce(F.col("point")[axis], F.lit(min_value))
            for axis, min_value in enumerate(self.floors)
        ]
        points = points.withColumn("point", F.array(*filled))
        for level in self.levels:
            splits = [
                (split.shard, split.right, split.axis, split.cut) for split in level
            ]
            joined = _join_node_attributes(
                points, splits, "right int, axis int, cut array<double>", "left"
            )
            shard = F.when(F.array(*_KEYS) >= F.col("cut"), F.col("right")).otherwise(
                F.col("shard")
            )
            points = joined.withColumn("shard", shard).select(*points.columns)
        return points


def fit_tree(
    df: DataFrame,
    layout: ShardLayout,
    target_bytes: int | None = None,
    shards: int | None = None,
    tolerance: float = 0.01,
) -> KdTree:
    """Fit a k-d tree with either about ``target_bytes`` per leaf or the given number of ``shards``.

    A split may deviate from its median by ``tolerance`` times the shard size. A node with an odd number of shards is
    split in proportion to its children's shard counts. Empty input produces a tree with no splits.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not layout.dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive target_bytes or a positive shards"
        )
    points = stored(_to_points(df, layout))
    boxes = _collect_bounding_boxes(points, len(layout.dimensions))
    if not boxes:
        return KdTree(layout, shards or 1, [0.0] * len(layout.dimensions))
    root = boxes[0]
    tree = KdTree(
        layout,
        shards or max(math.ceil(root.weight / target_bytes), 1),
        [low or 0.0 for low in root.lows],
    )
    n_leaves = {0: tree.shards}
    while searches := [
        _Search.of(box, root, n_leaves[box.shard])
        for box in boxes
        if n_leaves[box.shard] > 1
    ]:
        level = _weighted_medians(
            tree._route(points), searches, tolerance * root.weight / tree.shards
        )
        tree = replace(tree, levels=(*tree.levels, level))
        for split in level:
            n_left = split.right - split.shard
            n_leaves |= {
                split.shard: n_left,
                split.right: n_leaves[split.shard] - n_left,
            }
        boxes = (
            _collect_bounding_boxes(tree._route(points), len(layout.dimensions))
            if max(n_leaves.values()) > 1
            else []
        )
    return tree


def assign_slots(sharded_df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add or replace ``slot``, the 0-based row number by id within a shard. Nulls sort first; ties are unordered."""
    rows = sharded_df.select(row_struct(), "shard", as_column(doc_id).alias("doc_id"))
    numbered = (
        build_ordered_groups(rows, by=["shard"], order=["doc_id"])
        .scan(place=row_number())
        .rows
    )
    return numbered.select(
        F.col("row").withField("slot", F.col("place") - 1).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are written by multiple tasks."""
    even_files(sharded_df, "shard").write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _Search:
    """State of a node's median search. The median is ``goal`` bytes into the key range from ``lows`` to ``highs``."""

    shard: int
    right: int
    axis: int
    goal: float
    lows: Sequence[float]
    highs: Sequence[float]

    @classmethod
    def of(cls, box: Row, root: Row, n_leaves: int) -> "_Search":
        """Start a search on the widest axis. Widths are normalised by the corpus-wide range to be unit-independent."""
        extents = zip(box.lows, box.highs, root.lows, root.highs)
        widths = [
            (high - low) / (root_max - root_min) if high != low else 0
            for low, high, root_min, root_max in extents
        ]
        axis = widths.index(max(widths))
        n_left = n_leaves // 2
        lows = [box.lows[axis] or 0.0, 0.0, 0.0]
        highs = [box.highs[axis] or 0.0, 1.0, 1.0]
        return cls(
            box.shard,
            box.shard + n_left,
            axis,
            box.weight * n_left / n_leaves,
            lows,
            highs,
        )

    @property
    def key(self) -> int:
        """The index of the first sort key on which the remaining rows differ."""
        return next(
            i for i, (low, high) in enumerate(zip(self.lows, self.highs)) if low < high
        )

    def narrow(self, median_bin: Row, tolerance_bytes: float) -> "_Search | Split":
        """Split at the median bin's nearer edge if within tolerance or the bin is indivisible; else search the bin."""
        undershoot = self.goal - median_bin.before
        overshoot = median_bin.before + median_bin.weight - self.goal
        if (
            min(undershoot, overshoot) > tolerance_bytes
            and median_bin.lows != median_bin.highs
        ):
            return replace(
                self, goal=undershoot, lows=median_bin.lows, highs=median_bin.highs
            )
        cut = (
            median_bin.lows[: self.key + 1]
            if undershoot <= overshoot
            else [*median_bin.highs[: self.key + 1], math.inf]
        )
        return Split(self.shard, self.right, self.axis, cut)


def _weighted_medians(
    points: DataFrame, searches: list[_Search], tolerance_bytes: float
) -> list[Split]:
    splits = []
    while searches:
        median_bins = _find_median_bins(points, searches)
        results = [
            search.narrow(median_bins[search.shard], tolerance_bytes)
            for search in searches
        ]
        splits += [result for result in results if isinstance(result, Split)]
        searches = [result for result in results if isinstance(result, _Search)]
    return splits


def _find_median_bins(points: DataFrame, searches: list[_Search]) -> dict[int, Row]:
    """Build a histogram for each search and return the first bin whose cumulative weight reaches ``goal``."""
    node_rows = [(s.shard, s.axis, s.key, s.goal, s.lows, s.highs) for s in searches]
    schema = (
        "axis int, key int, goal double, from_keys array<double>, to_keys array<double>"
    )
    in_range = all_of(
        F.col(key).between(F.col("from_keys")[i], F.col("to_keys")[i])
        for i, key in enumerate(_KEYS)
    )
    value, low, high = (
        F.get(keys, F.col("key")) for keys in (F.array(*_KEYS), "from_keys", "to_keys")
    )
    cumulative_weight = F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))
    median_bins = (
        _join_node_attributes(points, node_rows, schema, "inner")
        .where(in_range)
        .groupBy(
            "shard",
            "goal",
            F.floor((value - low) / (high - low) * HISTOGRAM_BINS).alias("bin"),
        )
        .agg(*_extent_aggregates([F.col(key) for key in _KEYS]))
        .withColumns(
            {
                "before": cumulative_weight - F.col("weight"),
                "reached": cumulative_weight,
            }
        )
        .where("reached >= goal")
        .groupBy("shard")
        .agg(F.min_by(F.struct("before", "weight", "lows", "highs"), "bin"))
    )
    return dict(median_bins.collect())


def _to_points(
    df: DataFrame, layout: ShardLayout, *passthrough_cols: Column
) -> DataFrame:
    def hash_to_unit_interval(name: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(as_column(name)), 11) / 2.0**53

    def to_coordinate(name: str) -> Column:
        value = as_column(name)
        if not isinstance(df.schema[name].dataType, NumericType):
            return F.when(value.isNotNull(), hash_to_unit_interval(name))
        value = value.cast("double")
        return F.when(
            value.isNotNull() & ~F.isnan(value),
            F.greatest(F.least(value, F.lit(_MAX_COORDINATE)), F.lit(-_MAX_COORDINATE)),
        )

    return df.select(
        *passthrough_cols,
        # Spark would constant-fold a plain literal into the first level's join, leaving it without a join key.
        evaluate_once(F.lit(0)).alias("shard"),
        F.array(*map(to_coordinate, layout.dimensions)).alias("point"),
        hash_to_unit_interval(layout.group or layout.doc_id).alias("group_hash"),
        hash_to_unit_interval(layout.doc_id).alias("id_hash"),
        F.greatest(as_column(layout.size).cast("long"), F.lit(0)).alias("weight"),
    )


def _extent_aggregates(columns: Sequence[Column]) -> list[Column]:
    lows = F.array(*map(F.min, columns))
    highs = F.array(*map(F.max, columns))
    return [F.sum("weight").alias("weight"), lows.alias("lows"), highs.alias("highs")]


def _collect_bounding_boxes(points: DataFrame, n_dims: int) -> list[Row]:
    return (
        points.groupBy("shard")
        .agg(*_extent_aggregates([F.col("point")[axis] for axis in range(n_dims)]))
        .collect()
    )


def _join_node_attributes(
    points: DataFrame, node_rows: Sequence[Sequence], schema: str, how: str
) -> DataFrame:
    """Broadcast join one row per node of a level, and add each point's coordinate on that node's ``axis``."""
    nodes = F.broadcast(
        create_small_df(points.sparkSession, node_rows, f"node int, {schema}")
    )
    joined = points.join(nodes, F.col("shard") == F.col("node"), how)
    return joined.withColumn("along", F.get("point", F.col("axis")))
