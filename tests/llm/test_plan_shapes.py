"""Tests for the physical plan properties that the corpus operators rely on at scale."""

import pytest
from pyspark.sql import functions as F

from cohortmill.llm import bpe, chat, exact_dedup, licenses, suffix_dedup, toxicity
from cohortmill.llm.corpus import read_corpus


@pytest.fixture
def docs(spark, small_dir):
    return read_corpus(spark, small_dir)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_toxicity_license_and_bpe_plans_have_one_scan_and_no_shuffle(
    docs, plan, word_bpe
):
    non_toxic_df = toxicity.drop_toxic(docs, toxicity.ToxicityModel())
    for plan_text in map(
        plan,
        [
            non_toxic_df,
            licenses.scan_licenses(docs),
            bpe.encode_and_decode(docs, word_bpe),
        ],
    ):
        assert (
            plan_text.count("FileScan"),
            plan_text.count("Arrow"),
            plan_text.count("Exchange"),
        ) == (1, 1, 0)


def test_exact_dedup_and_chat_formatting_use_no_python_udfs(
    spark, small_dir, docs, plan
):
    conversations_df = chat.assemble_conversations(
        chat.format_turns(read_corpus(spark, small_dir, "conversations"))
    )
    for plan_text in map(
        plan, [exact_dedup.drop_exact_duplicates(docs), conversations_df]
    ):
        assert "Python" not in plan_text and "Arrow" not in plan_text


def test_suffix_dedup_joins_reuse_the_document_shuffle(docs, plan, nothing_is_small):
    sizes_df = suffix_dedup.remove_repeats(docs).select(F.octet_length("kept"))
    sizes_df.collect()
    assert plan(sizes_df).count("FileScan parquet [doc_id") == 1
