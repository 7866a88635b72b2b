"""Tests that check suffix sorting against ``sorted`` and substring deduplication against brute force."""

import random
from bisect import bisect_left

import numpy as np
import pytest

from cohortmill.llm import suffix_dedup
from cohortmill.llm.deep_shallow import compute_suffix_ranks
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize("depth", [1, 7, 16, 17, 50, 400])
@pytest.mark.parametrize("copies", [2, 9, 70])
def test_ranks_match_sorted_suffixes(depth, copies):
    rng = random.Random(depth * copies)
    data = bytearray(
        bytes(rng.choices(b"ab\x00\xff", k=61)) * copies + rng.randbytes(depth)
    )
    for offset in rng.sample(range(len(data)), copies // 2):
        data[offset] = rng.randrange(256)
    starts = np.arange(len(data) - depth + 1)
    buckets = (starts % 7 == 0).astype(np.int64)
    keys = [
        (bucket, bytes(data[start : start + depth]))
        for start, bucket in zip(starts, buckets)
    ]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(np.frombuffer(data, np.uint8), starts, buckets, depth)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        suffix_dedup.remove_repeats(odd_docs).collect(),
        brute_force.remove_repeats(EDGE_CASE_ROWS, 400),
    )


def test_split_buckets_and_periodic_texts_match_brute_force(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_BUCKET", 20)
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    rows += [(200, "z" * 14), (201, "w" * 15), (202, "uvt" * 6), (203, "q" * 70_000)]
    result_df = suffix_dedup.remove_repeats(documents(spark, rows), min_bytes=14)
    assert_same_rows(result_df.collect(), brute_force.remove_repeats(rows, 14))


def test_empty_input(no_docs):
    assert suffix_dedup.remove_repeats(no_docs).isEmpty()
