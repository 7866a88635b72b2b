"""Tests for the corpus queries on the sample datasets, checked against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortmill.llm import queries, sql
from cohortmill.llm.corpus import SCHEMAS
from cohortmill.sources.datasets import dataset_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import documents


def stored_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(dataset_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return sorted(stored_rows(small_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "name", ["near_copy_groups", "exact_copy_groups", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    result_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(dataset_path(small_dir, table)).create(table)
        expected = connection.sql(getattr(sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_token_digests_match_library(spark, small_dir, texts, word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    encoded = []
    stored = []
    offset = 0
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        encoded.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4")),
                sha256(tokenizer.decode(ids, False).encode()),
            )
        )
        stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.bpe_digests(spark, small_dir).collect(), encoded)
    assert_same_rows(queries.stored_token_digests(spark, small_dir).collect(), stored)


def test_repeated_passages_match_brute_force(spark, small_dir, texts):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.remove_repeats(texts, 400)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir).collect(), expected)


def test_passages_are_deduplicated_by_bytes_regardless_of_word_count(spark, tmp_path):
    # Synthetic passages: 80 words in 399 bytes, and 40 words in 400 bytes but only 280 characters.
    retained = " ".join(f"w{number:03}" for number in range(80))
    removed = "".join(f"éüé{number:03} " for number in range(40))
    contents = [
        f"({retained})",
        f"[{retained}]",
        f"({removed})",
        f"[{removed}]",
        f"({removed.upper()})",
    ]
    documents(spark, list(enumerate(contents))).write.parquet(
        dataset_path(str(tmp_path), "documents")
    )
    expected = [
        (0, 401, 0, 0, sha256(contents[0].encode())),
        (1, 401, 0, 0, sha256(contents[1].encode())),
        (2, 402, 400, 1, sha256(b"()")),
        (3, 402, 400, 1, sha256(b"[]")),
        (4, 402, 0, 0, sha256(contents[4].encode())),
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(tmp_path)).collect(), expected
    )


def test_license_findings_match_documents_with_a_notice(spark, small_dir, texts):
    actual_ids = {
        row.doc_id
        for row in queries.license_findings(spark, small_dir).collect()
        if row.license
    }
    assert (
        actual_ids
        == {
            doc_id
            for doc_id, text in texts
            if "icense" in text or "rights reserved" in text
        }
        != set()
    )


def test_shards_cover_all_documents_and_are_balanced_by_bytes(spark, medium_dir):
    assignments = queries.shard_placement(spark, medium_dir).collect()
    contents = [
        (doc_id, text.encode())
        for doc_id, text in stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(n, len(text) + 1, zlib.crc32(text)) for n, text in contents],
    )
    sizes = [
        sum(row.size for row in assignments if row.shard == shard) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.06)
    counts = Counter(row.shard for row in assignments)
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, n) for shard in counts for n in range(counts[shard])
    }


def test_toxicity_is_predicted_on_held_out_documents(spark, medium_dir):
    labels = dict(stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
        and confusion[1, 1]
    )
