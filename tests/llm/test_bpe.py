"""Tests for the streaming BPE transducer, using the tokenizers library as the reference."""

import random
import tracemalloc
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortmill.llm import bpe, bpe_transducer
from cohortmill.llm.bpe_transducer import Detokeniser, Transducer, compute_lookahead
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, words

EDGE_CASE_FRAGMENTS = [
    *"aeEls'!. \n\t  \x1ḉΣİ12中😀각",
    "'re",
    "<|endoftext|>",
    "x" * 30,
]


@pytest.fixture(scope="module")
def transducer(either_bpe):
    return Transducer(Path(either_bpe).read_text())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_tiny_transducer(merges):
    vocab = dict.fromkeys(
        [
            *pre_tokenizers.ByteLevel.alphabet(),
            *(left + right for left, right in merges),
        ]
    )
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return Transducer(tokenizer.to_str())


def test_encode_and_decode_match_reference_on_edge_cases(odd_docs, either_bpe):
    reference = Tokenizer.from_file(either_bpe)
    expected = [
        (
            doc_id,
            np.array(ids := reference_token_ids(reference, text), "<u4").tobytes(),
            reference.decode(ids, False),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        bpe.encode_and_decode(odd_docs.coalesce(1), either_bpe).collect(), expected
    )


def test_readable_decoding_restores_normalized_words(spark, word_bpe):
    docs = create_small_df(
        spark, [(1, "Grüße,  Welt 😀"), (2, None)], "doc_id bigint, text string"
    ).coalesce(1)
    null_tokens_df = create_small_df(
        spark, [(3, None)], "doc_id bigint, token_ids binary"
    )
    decoded = bpe.decode(
        bpe.encode(docs, word_bpe).union(null_tokens_df), word_bpe, readable=True
    )
    assert_same_rows(decoded.collect(), [(1, "grüße , welt 😀 "), (2, ""), (3, "")])


@settings(max_examples=300, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=60
    ),
    block=st.integers(1, 40),
)
def test_block_boundaries_do_not_affect_token_ids(transducer, pieces, block):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe_transducer, "BLOCK_CHARS", block)
        assert list(transducer.encode("".join(pieces))) == reference_token_ids(
            transducer.tokenizer, "".join(pieces)
        )


@pytest.mark.parametrize(
    "unit", ["".join(words(0, 2000)), "a" * 9001, "'!" * 4500 + "'s"], ids=len
)
def test_encodes_words_longer_than_window(transducer, unit):
    assert len(unit) > 3 * transducer.window
    assert list(transducer.encode(unit)) == reference_token_ids(
        transducer.tokenizer, unit
    )


def test_encodes_very_long_word_in_constant_memory(transducer):
    text = "".join(words(1, 100)) * 50_000
    tracemalloc.start()
    assert len(list(islice(transducer.encode(text), 3000))) == 3000
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text) / 50


def test_lookahead_covers_chain_of_dependent_merges():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_lookahead(chain) == 4
    assert compute_lookahead(chain[::-1]) == 1


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abcd")
    merges = []
    while len(merges) < 3 + seed // 3:
        left, right = rng.choices(
            tokens, weights=[3.0 ** -len(token) for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    tiny_transducer = make_tiny_transducer(merges)
    text = "".join(rng.choices("abcd", k=3000))
    assert list(tiny_transducer.encode(text)) == reference_token_ids(
        tiny_transducer.tokenizer, text
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        compute_lookahead([("ab", "c"), ("a", "b")])


def test_incremental_decoding_matches_reference(transducer, either_bpe):
    ids = [
        *transducer.encode("中文 😀 é"),
        *random.Random(0).choices(range(300), k=200),
        10**6,
    ]
    decoded_chunks = Detokeniser(Path(either_bpe).read_text()).decode(
        np.array([token_id]) for token_id in ids
    )
    assert "".join(decoded_chunks) == transducer.tokenizer.decode(ids, False)


def test_empty_input(no_docs, word_bpe):
    assert bpe.encode_and_decode(no_docs, word_bpe).isEmpty()
