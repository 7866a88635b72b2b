"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random

import pytest

from cohortmill.llm import jaccard, shingles
from cohortmill.llm.components import find_component_roots
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, documents, add_conflicting_columns


def make_overlapping_rows():
    rng = random.Random(0)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for doc_id in range(300)
    ]


def test_matches_brute_force_on_edge_cases(odd_docs):
    result = jaccard.find_near_duplicates(odd_docs, n=3, threshold=0.9)
    assert_same_rows(
        result.collect(), brute_force.jaccard_groups(EDGE_CASE_ROWS, 3, "0.9")
    )


def test_edges_are_counted_exactly_once_across_slices_and_blocks(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_SLICE", 5000)
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 20)
    rows = make_overlapping_rows()
    expected = brute_force.jaccard_groups(rows, 1, "0.6")
    assert (
        len({component for _, _, component, _ in expected})
        > 10
        < max(degree for *_, degree in expected)
    )
    assert_same_rows(
        jaccard.find_near_duplicates(
            documents(spark, rows), n=1, threshold=0.6
        ).collect(),
        expected,
    )


def test_dedup_keeps_smallest_id_row_per_component_unchanged(odd_docs):
    components, _ = brute_force.jaccard_components(EDGE_CASE_ROWS, 5, "0.8")
    expected_indexes = {
        min(members, key=lambda i: (brute_force.id_order(EDGE_CASE_ROWS[i][0]), i))
        for members in components
    }
    deduplicated = jaccard.drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(
        deduplicated.collect(),
        add_conflicting_columns(EDGE_CASE_ROWS[i] for i in expected_indexes),
    )


def test_large_cluster_optimization_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 8)
    rows = make_overlapping_rows()
    components, _ = brute_force.jaccard_components(rows, 1, "0.7")
    deduplicated = jaccard.drop_near_duplicates(
        documents(spark, rows), n=1, threshold=0.7
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {min(members) for members in components}
    )


def test_finds_component_roots_in_long_chains(spark):
    nodes = random.Random(0).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (99, 99),
        (None, 3),
    ]
    roots = find_component_roots(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        roots.collect(),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_empty_input(no_docs):
    assert jaccard.find_near_duplicates(no_docs).isEmpty()


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicates(no_docs, threshold=0)
