"""Exact deduplication with built-in Spark functions only.

Rows are first counted by a 128-bit content hash. Only rows that share a hash are then compared byte by byte, so a
hash collision cannot merge different texts. To avoid skew from large duplicate groups, the row to keep is selected
with aggregates that support partial aggregation before the shuffle, and the joins back to the input are salted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column, evaluate_once
from cohortmill.llm.corpus import (
    ASCII_SPACES,
    nulls_last,
    text_or_empty,
    stored,
    row_struct,
)
from cohortmill.operators.joins import skew_aware_join


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, space: F.replace(acc, F.lit(space)), ASCII_SPACES, text)


def longest_first(text: Column) -> Column:
    return -F.length(text)


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


@dataclass(frozen=True)
class DedupRule:
    """Defines which texts count as duplicates and which row to keep.

    Texts are compared after applying ``normalise``. The row with the smallest ``prefer`` value, computed on the
    original text, is kept. Ties are broken by the smallest id.
    """

    normalise: Callable[[Column], Column] | None = None
    prefer: Callable[[Column], Column] | None = None
    content_hash: Callable[[Column], Column] = md5_bytes


EXACT_MATCH = DedupRule()
IGNORE_WHITESPACE = DedupRule(normalise=without_spaces, prefer=longest_first)


def find_exact_duplicates(
    docs: DataFrame,
    rule: DedupRule = EXACT_MATCH,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Group exact duplicates and identify the row to keep in each group.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256`` (of the normalised text).

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort last.
    Identical rows each count towards ``group_size`` and get the same result; ``drop_exact_duplicates`` keeps one of
    them. Other columns are ignored, and empty input produces empty output.
    """
    flagged = _flag_duplicate_hashes(docs, rule, doc_id, text)
    candidate_content = F.when(F.col("shared"), F.col("content")).alias("content")
    flagged = stored(
        flagged.select(
            "rank",
            "hash",
            F.sha2("content", 256).alias("text_sha256"),
            candidate_content,
        )
    )
    groups = (
        flagged.where(F.col("content").isNotNull())
        .groupBy("hash", "content")
        .agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    )
    # The join only needs a group's content when there is a hash collision. Otherwise the hash identifies the group.
    has_collision = F.count("*").over(Window.partitionBy("hash")) > 1
    groups = stored(
        groups.withColumn("collided", F.when(has_collision, F.col("content"))).drop(
            "content"
        )
    )
    content_matches = F.col("collided").isNull() | (
        F.col("collided") == F.col("content")
    )
    best_rank = F.coalesce("best", "rank")
    return skew_aware_join(flagged, groups, ["hash"], "left", content_matches).select(
        F.col("rank.id.value").alias("doc_id"),
        best_rank["id"]["value"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_rank == F.col("rank")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    rule: DedupRule = EXACT_MATCH,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with all its columns. Ties are broken arbitrarily."""
    flagged = _flag_duplicate_hashes(docs, rule, doc_id, text)
    deduplicated = (
        flagged.where("shared")
        .groupBy("hash", "content")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return (
        flagged.where(F.col("shared").isNull())
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _flag_duplicate_hashes(
    docs: DataFrame, rule: DedupRule, doc_id: ColumnOrName, text: ColumnOrName
) -> DataFrame:
    """Return ``row, rank, content, hash`` and a ``shared`` flag: true if another row has the same hash, else null."""
    text = text_or_empty(text)
    preference = rule.prefer(text) if rule.prefer else F.lit(0)
    rank = F.struct(
        preference.alias("preference"), nulls_last(as_column(doc_id)).alias("id")
    )
    content = (rule.normalise(text) if rule.normalise else text).cast("binary")
    keyed = docs.select(
        row_struct(), rank.alias("rank"), evaluate_once(content).alias("content")
    )
    keyed = keyed.select(
        "*", evaluate_once(rule.content_hash(F.col("content"))).alias("hash")
    )
    hashes = stored(keyed.select("hash"))
    duplicate_hashes = stored(
        hashes.groupBy("hash").agg((F.count("*") > 1).alias("shared")).where("shared")
    )
    return skew_aware_join(keyed, duplicate_hashes, ["hash"], "left", row_keys=hashes)
