"""Tests for exact deduplication, using a pure-Python group-by as the reference."""

import hashlib
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from cohortmill.llm.exact_dedup import (
    IGNORE_WHITESPACE,
    DedupRule,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import id_order
from tests.llm.made_up import EDGE_CASE_ROWS, add_conflicting_columns


def colliding_hash(content):
    return F.octet_length(content) % 3


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    return [
        (
            member[2],
            min(group)[2],
            len(group),
            member == min(group),
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for member in group
    ]


def test_prefers_longest_text_then_smallest_id(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs, IGNORE_WHITESPACE).collect(), expected_groups()
    )


def test_hash_collisions_do_not_merge_distinct_texts(odd_docs, nothing_is_small):
    rule = replace(IGNORE_WHITESPACE, content_hash=colliding_hash)
    assert_same_rows(find_exact_duplicates(odd_docs, rule).collect(), expected_groups())


def test_dedup_keeps_one_unchanged_row_per_text(odd_docs):
    rows_by_id_desc = sorted(
        EDGE_CASE_ROWS, key=lambda row: id_order(row[0]), reverse=True
    )
    expected = {text or "": (doc_id, text) for doc_id, text in rows_by_id_desc}.values()
    deduplicated = drop_exact_duplicates(
        odd_docs, DedupRule(content_hash=colliding_hash)
    )
    assert deduplicated.columns == odd_docs.columns
    assert_same_rows(deduplicated.collect(), add_conflicting_columns(expected))


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
