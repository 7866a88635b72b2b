"""Tests for the string kernel against its definition, and for the classifier on synthetic text with mild insults."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortmill.llm import string_kernel
from cohortmill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    word_pieces,
)
from cohortmill.llm.toxicity_training import (
    TrainingConfig,
    fit_toxicity,
    select_training_rows,
)
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    add_conflicting_columns,
)

INSULTS = ["idiot", "moron", "stupid", "worthless"]
LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    clean = [(make_text(seed, 12) + ".", 0) for seed in range(400)]
    toxic = [
        (f"{make_text(seed, 5)} {INSULTS[seed % 4]} {make_text(-seed, 5)}.", 1)
        for seed in range(1000, 1060)
    ]
    edge_cases = [
        (None, 1),
        ("", 1),
        (None, 0),
        ("idiot", None),
        toxic[0],
        ("studio", 0),
        ("more", 0),
        ("worth", 0),
    ]
    return fit_toxicity(
        create_small_df(spark, clean + toxic + edge_cases, LABELLED_SCHEMA).coalesce(2),
        TrainingConfig(landmarks=200),
    )


def scores(spark, model, texts):
    return [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
        )
    ]


def reference_kernel(left_word: bytes, right_word: bytes) -> float:
    def compute_ngram_weights(word):
        padded, weights = b" " + word + b" ", Counter()
        for order in string_kernel.NGRAM_ORDERS:
            for indices in combinations(range(len(padded)), order):
                if (
                    gap := indices[-1] - indices[0] + 1 - order
                ) <= string_kernel.MAX_GAP:
                    weights[bytes(padded[i] for i in indices)] += (
                        string_kernel.DECAY**gap
                    )
        return weights

    left = compute_ngram_weights(left_word)
    right = compute_ngram_weights(right_word)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def test_kernel_and_precomputed_expansion_match_reference():
    samples = [
        b"a",
        b"aaaaaa",
        b"idiot",
        b"idxiot",
        b"idiots",
        b"studio",
        b"banana",
        "größe".encode(),
    ]
    expected = np.array(
        [[reference_kernel(left, right) for right in samples] for left in samples]
    )
    assert string_kernel.kernel_matrix(
        pa.array(samples), pa.array(samples)
    ) == pytest.approx(expected, abs=1e-5)
    coefficients = np.array(
        [random.Random(seed).uniform(-1, 1) for seed in range(len(samples))]
    )
    expansion = string_kernel.positive_expansion(
        pa.array(samples),
        string_kernel.build_weight_table(pa.array(samples), coefficients),
    )
    assert expansion == pytest.approx(np.maximum(expected @ coefficients, 0), abs=1e-5)


def test_word_pieces_joins_spaced_letters_per_text_and_splits_long_words():
    words, indices, offsets = word_pieces(
        [b"Oh, n o", b"w a y", b"", b"abcdefghijklmnopqrstuvwxyz"]
    )
    expected_pieces = [
        b"oh",
        b"no",
        b"way",
        b"abcdefghijklmnopqrstuvwx",
        b"cdefghijklmnopqrstuvwxyz",
    ]
    assert (words.take(indices).to_pylist(), offsets.tolist()) == (
        expected_pieces,
        [0, 2, 3, 3, 5],
    )


def test_flags_obfuscated_insults_but_not_unseen_clean_text(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "stuupid",
        "idxiot",
        "morron",
        "worthhless",
        "idiots",
    ]
    toxic = [
        f"{make_text(seed, 8)} {insult} {make_text(seed + 1, 8)}"
        for seed, insult in enumerate(obfuscated, 5000)
    ]
    toxic.append(make_text(1, 100_000) + " moron")
    clean = [make_text(seed, 200) for seed in range(6000, 6050)] + [
        "a studio worth more"
    ]
    actual = scores(spark, model, toxic + clean)
    assert [score >= 0.5 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, model):
    (baseline_score,) = set(scores(spark, model, [None, "", " ?! "]))
    assert 0 < baseline_score < 0.1
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "you idiot"), (200, "you idiot")]
    )
    assert_same_rows(
        drop_toxic(docs_df, model).collect(), add_conflicting_columns(EDGE_CASE_ROWS)
    )


def test_training_excludes_held_out_and_unlabelled_rows(spark):
    docs_df = documents(
        spark, [(doc_id, str(doc_id)) for doc_id in range(31)] + [(None, "none")]
    )
    labels = [(doc_id, 0) for doc_id in range(30)] + [(1, 1), (30, None), (None, 1)]
    training_df = select_training_rows(
        docs_df, create_small_df(spark, labels, "doc_id bigint, toxic int")
    )
    expected = [
        (str(n), int(n == 1)) for n in range(30) if zlib.crc32(str(n).encode()) % 5
    ]
    assert_same_rows(training_df.collect(), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [("fine words", 0)], [("you idiot", 1)]],
    ids=["none", "clean", "toxic"],
)
def test_fit_returns_default_model_when_a_class_is_missing(spark, rows):
    assert (
        fit_toxicity(create_small_df(spark, rows, LABELLED_SCHEMA)) == ToxicityModel()
    )


def test_empty_input(no_docs):
    assert score_toxicity(no_docs, ToxicityModel()).isEmpty()
