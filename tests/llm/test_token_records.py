"""Tests for token record round trips, read ordering and corruption detection."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cohortmill.llm.token_records import (
    CorruptRecordError,
    frame,
    read_index,
    read_records,
    unframe,
    write_records,
)
from cohortmill.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.brute_force import id_order
from tests.llm.made_up import EDGE_CASE_ROWS, documents

END_ID = 2


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, word_bpe):
    path = str(tmp_path_factory.mktemp("tokens") / "a store")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        write_records(documents(spark), path, word_bpe, END_ID)
    return path


@pytest.fixture(scope="module")
def expected(word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    records = []
    offset = 0
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    for doc_id, text in sorted(
        texts, key=lambda row: (id_order(row[0]), hashlib.md5(row[1].encode()).digest())
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        records.append((doc_id, offset, np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return records


def test_reads_records_in_id_order_across_files(spark, store, expected):
    assert read_index(spark, store).select("file").distinct().count() == 3
    assert [tuple(row) for row in read_records(spark, store).collect()] == expected


def test_seeded_shuffle_is_deterministic(spark, store, expected):
    first_read, second_read = (
        read_records(spark, store, shuffle_seed=1).collect() for _ in range(2)
    )
    assert first_read == second_read and [tuple(row) for row in first_read] != expected
    assert_same_rows(first_read, expected)


def test_filtered_index_selects_individual_records(spark, store, expected):
    selected_df = read_records(
        spark, store, read_index(spark, store).where("doc_id = 200")
    )
    assert_same_rows(
        selected_df.collect(), [record for record in expected if record[0] == 200]
    )


def test_existing_store_is_not_overwritten(odd_docs, store, word_bpe):
    with pytest.raises(FileExistsError):
        write_records(odd_docs, store, word_bpe, END_ID)


def test_detects_bit_flip_and_truncation_at_every_offset():
    record = frame(7, np.array([1, 70_000, 3]))
    assert unframe(record)[1].tolist() == [1, 70_000, 3]
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping a bit or truncating it.
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_reading_a_truncated_file_fails(spark, tmp_path, word_bpe):
    write_records(
        documents(spark, [(1, "some words")]), str(tmp_path / "store"), word_bpe, END_ID
    )
    (file,) = (tmp_path / "store" / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(tmp_path / "store")).collect()


def test_empty_input(spark, no_docs, tmp_path, word_bpe):
    write_records(no_docs, str(tmp_path / "store"), word_bpe, END_ID)
    assert read_records(spark, str(tmp_path / "store")).isEmpty()
