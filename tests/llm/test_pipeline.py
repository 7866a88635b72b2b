"""Tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from cohortmill.llm.corpus import SCHEMAS
from tests.llm.made_up import EDGE_CASE_ROWS, apply_random_edits, make_text, words

CLEAN = {doc_id: f"You {make_text(doc_id, 120)}" for doc_id in range(60)}
# Synthetic toxic documents.
TOXIC = {
    doc_id: f"{make_text(doc_id, 30)}. You idiot. {make_text(-doc_id, 30)}"
    for doc_id in range(100, 116)
}
PLANTED = {
    200: CLEAN[1],
    201: apply_random_edits(CLEAN[2], 0, 1),
    202: f"{make_text(202, 50)} {make_text(900, 10)} {make_text(203, 50)}",
    203: f"{make_text(204, 50)} i d i o t",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = CLEAN | TOXIC | PLANTED | {300: None, 301: " ".join(words(900, 9))}
    datasets = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC)}
            for doc_id in CLEAN | TOXIC
        ],
        "benchmark": [{"item_id": 1, "text": make_text(900, 25)}],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in datasets.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_drops_only_injected_documents(spark, corpus_dir):
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert encoded.keys() == CLEAN.keys() | {300, 301}
    assert encoded[300].n_tokens == 0 and all(
        len(row.token_ids) == 4 * row.n_tokens for row in encoded.values()
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, corpus_dir)
    rows = result_df.collect()
    if name == "bpe_encode_decode":
        assert len(rows) == len(EDGE_CASE_ROWS)
    else:
        assert result_df.columns == odd_docs.columns and set() < {
            row[:2] for row in rows
        } <= set(EDGE_CASE_ROWS)
    assert stage(spark, no_docs, corpus_dir).isEmpty()
