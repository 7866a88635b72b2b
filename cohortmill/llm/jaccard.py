"""Near-duplicate detection using an exact Jaccard similarity self-join on word n-grams.

Uses prefix filtering with the length, positional and suffix filters of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008). Two similar sets must share one of their rarest shingles, so only those are
used as join keys. Document pairs are never materialised, regardless of group size:

- Documents with identical shingle sets are collapsed into one set.
- Sets in the same family are packed into blocks of bounded size, and the join on prefix shingles yields block pairs.
- Each task filters and verifies the set pairs of two blocks, once per pair, and returns at most one edge per set.

Counting the links in a group of distinct near duplicates takes time proportional to the number of links. Finding the
group only requires connectivity, so ``drop_near_duplicates`` connects a very large family through one of its blocks
and skips comparisons between the sets that this already connects.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.llm.block_join import link_blocks
from cohortmill.llm.components import find_component_roots
from cohortmill.llm.corpus import (
    select_id_and_bytes,
    nulls_last,
    stored,
    to_utf8_bytes,
    row_struct,
)
from cohortmill.llm.shingles import JaccardThreshold, ordered_shingle_sets
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import spread

SHINGLES_PER_BLOCK = 2**17
SETS_PER_BLOCK = 512
HUGE_FAMILY_BLOCKS = 8

# ``circle`` identifies a cluster of blocks whose sets are known to be connected. This sentinel marks all other blocks.
_NO_CIRCLE = 0


def find_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id, n_shingles, component_id, n_links``.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its distinct word
    n-grams as 64-bit hashes; a text with fewer than ``n`` words forms a single shingle. Two rows are linked if the
    Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of other rows directly linked to the row.

    A text that is null or has no words has an empty set and no links. Texts are compared in full regardless of
    length. Identical rows are linked to each other. A row with a null id is linked as usual but never supplies the
    component id. Other columns are ignored, and empty input produces empty output.
    """
    return _group_by_similarity(
        select_id_and_bytes(docs, doc_id, text), n, threshold, _find_all_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Ties are broken by text hash, then arbitrarily among identical rows. Rows with no words are always kept.
    """
    row_key = F.struct(
        nulls_last(as_column(doc_id)).alias("id"),
        F.xxhash64(to_utf8_bytes(text)).alias("text_hash"),
    )
    linked = _group_by_similarity(
        select_id_and_bytes(docs, row_key, text), n, threshold, _find_spanning_links
    ).where("n_links > 0")
    key_counts = linked.groupBy(
        F.col("doc_id").alias("identity"), F.expr("doc_id = component_id").alias("wins")
    ).count()
    duplicate_keys = stored(key_counts.where("NOT wins OR count > 1").drop("count"))
    rows = docs.select(row_struct(), row_key.alias("identity"))
    deduplicated = skew_aware_join(
        rows, duplicate_keys.select("identity"), ["identity"], "left_anti"
    )
    if not (tied_keys := duplicate_keys.where("wins").select("identity")).isEmpty():
        tied_rows = skew_aware_join(rows, tied_keys, ["identity"], "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def _group_by_similarity(
    texts: DataFrame,
    n: int,
    threshold: float,
    find_links: Callable[[DataFrame, JaccardThreshold], DataFrame],
) -> DataFrame:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive and the threshold within (0, 1]")
    similarity = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    doc_sets = stored(ordered_shingle_sets(texts, n, similarity))
    sets = stored(_candidate_sets(doc_sets)).withColumn(
        "circle", F.lit(_NO_CIRCLE).cast("long")
    )
    components = stored(_label_components(sets, find_links(sets, similarity)))
    return skew_aware_join(
        doc_sets.select("doc_id", "n_shingles", "set_key"),
        components,
        ["set_key"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _candidate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return the distinct sets whose prefix contains a shared shingle.

    ``copies`` is the number of documents with that set, and ``first_id`` is their smallest id.
    """
    set_data = F.when(
        F.col("family").isNotNull(),
        F.struct("n_shingles", "shingles", "frequencies", "prefix", "family"),
    )
    return (
        doc_sets.groupBy("set_key")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.first(set_data, True).alias("members"),
        )
        .where(F.col("members").isNotNull())
        .select("set_key", "copies", "first_id", "members.*")
    )


def _find_all_links(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    blocked = _assign_blocks(sets)
    return _link_block_pairs(
        blocked, _candidate_block_pairs(blocked, similarity), similarity
    )


def _find_spanning_links(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return enough links to connect every component.

    Sets connected through the first block of a very large family form a cluster (``circle``), within which further
    comparisons are skipped.
    """
    blocked = _assign_blocks(sets)
    huge_families = blocked.where(F.col("shares") > HUGE_FAMILY_BLOCKS)
    if huge_families.isEmpty():
        return _link_block_pairs(
            blocked, _candidate_block_pairs(blocked, similarity), similarity
        )
    first_block = F.min("block").over(Window.partitionBy("family"))
    seed_pairs = (
        huge_families.select("family", "block")
        .distinct()
        .select(first_block, "block")
        .toDF("left", "right")
    )
    seed_links = _link_block_pairs(huge_families, seed_pairs, similarity)
    roots = find_component_roots(seed_links, "set_key", "neighbour")
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "set_key", "root"
    )
    cluster_id = F.when(F.col("root").isNotNull(), F.xxhash64("root"))
    updated_columns = {
        name: F.coalesce(cluster_id, name) for name in ("circle", "family")
    }
    return seed_links.union(
        _find_all_links(
            stored(sets.join(members, "set_key", "left").withColumns(updated_columns)),
            similarity,
        )
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Add a ``block`` id per family, hash-partitioning families too large for one block into ``shares`` blocks."""
    blocks_needed = F.greatest(
        F.sum("n_shingles") / SHINGLES_PER_BLOCK, F.count("*") / SETS_PER_BLOCK
    )
    large_families = stored(
        sets.groupBy("family")
        .agg(F.ceil(blocks_needed).alias("shares"))
        .where("shares > 1")
    )
    bucket = F.pmod(F.xxhash64("set_key"), F.col("shares"))
    return skew_aware_join(sets, large_families, ["family"], "left").withColumn(
        "block", F.xxhash64("family", bucket)
    )


def _build_postings(blocked: DataFrame) -> DataFrame:
    """Build an inverted index with one posting per prefix shingle and block.

    Each posting holds the number of sets with that shingle (``sets``), their minimum size (``smallest``), and the
    maximum number of shingles from that position onwards (``rest``).
    """
    prefixes = blocked.withColumn("n_shared", F.expr("octet_length(shingles) div 8"))
    prefixes = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    agg_exprs = (
        "count(*) AS sets",
        "min(n_shingles) AS smallest",
        "max(n_shared - place) AS rest",
    )
    return stored(
        prefixes.groupBy("shingle", "circle", "block").agg(*map(F.expr, agg_exprs))
    )


def _candidate_block_pairs(
    blocked: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return block pairs (``left <= right``) where two sets share a prefix shingle and may pass the positional filter.

    Each posting is joined to unclustered postings and to those in other clusters, never to those in its own cluster.
    """
    postings = _build_postings(blocked)
    clustered = postings.where(F.col("circle") != _NO_CIRCLE)
    targets = clustered.select("shingle", F.col("circle").alias("target")).distinct()
    cross_cluster_probes = clustered.join(targets, "shingle").where("circle < target")
    probes = (
        postings.withColumn("target", F.lit(_NO_CIRCLE))
        .unionByName(cross_cluster_probes)
        .alias("one")
    )
    min_overlap_ratio = similarity.threshold / (1 + similarity.threshold)
    max_overlap = F.expr("least(one.rest, other.rest)")
    min_total_size = F.expr("one.smallest + other.smallest")
    cross_block_pairs = (
        probes.join(
            postings.alias("other"),
            F.expr("one.shingle = other.shingle AND target = other.circle"),
        )
        .where("one.circle != other.circle OR one.block < other.block")
        .where(
            max_overlap * min_overlap_ratio.denominator
            >= min_total_size * min_overlap_ratio.numerator
        )
        .selectExpr("least(one.block, other.block)", "greatest(one.block, other.block)")
    )
    same_block_pairs = postings.where(
        (F.col("sets") > 1) & (F.col("circle") == _NO_CIRCLE)
    ).select("block", "block")
    return cross_block_pairs.union(same_block_pairs).distinct().toDF("left", "right")


def _link_block_pairs(
    blocked: DataFrame, pairs: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``set_key``, a connected ``neighbour`` and ``n_links`` for each linked set in each block pair."""
    pairs_by_block = stored(
        pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    )
    members = blocked.select(
        "block", "set_key", "copies", "n_shingles", "shingles", "frequencies"
    )
    return stored(
        spread(skew_aware_join(members, pairs_by_block, ["block"]), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(
            lambda table: link_blocks(table, similarity),
            "set_key binary, neighbour binary, n_links bigint",
        )
    )


def _label_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each set with its connected component, returning ``set_key, component_id, n_links``."""
    roots = find_component_roots(links, "set_key", "neighbour").withColumnRenamed(
        "node", "set_key"
    )
    degrees = links.groupBy("set_key").agg(F.sum("n_links").alias("to_others"))
    members = sets.join(roots, "set_key", "left").join(degrees, "set_key", "left")
    n_links = F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))
    root = F.coalesce("root", "set_key")
    members = stored(
        members.select(
            "set_key", "first_id", root.alias("root"), n_links.alias("n_links")
        )
    )
    component_ids = stored(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return skew_aware_join(members, component_ids, ["root"]).select(
        "set_key", "component_id", "n_links"
    )
