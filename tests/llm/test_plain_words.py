"""Tests that the plain-word fast path produces the tokenizer library's token IDs with fewer merges."""

import json
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm.plain_words import PlainWordEncoder, has_plain_words
from cohortmill.llm.token_ids import EncodingCache, load_tokenizer, pack_ids
from cohortmill.llm.token_records import _build_library_encoder

# Synthetic fragments covering edge cases in casing, Unicode composition, contractions and added tokens.
TEXT_FRAGMENTS = [
    *"aJsS'.,!<| \n\0\xa0\u0301\u030cÉßİΣЖ1中",
    "'re",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition(word_bpe):
    return Path(word_bpe).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def assert_library_ids(definition):
    tokenizer = load_tokenizer(definition)
    encode = _build_library_encoder(definition)

    def assert_ids_match(texts):
        ids = (
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        )
        assert (
            encode(pa.array(texts, pa.binary())).to_pylist()
            == pack_ids(ids).to_pylist()
        )

    return assert_ids_match


def test_merges_each_word_once_regardless_of_case_and_punctuation(
    definition, monkeypatch
):
    merged, merge = [], PlainWordEncoder._merge
    monkeypatch.setattr(
        PlainWordEncoder,
        "_merge",
        lambda self, pieces: merged.extend(pieces) or merge(self, pieces),
    )
    encode = _build_library_encoder.__wrapped__(definition)
    for text in ("Été été, ÉTÉ.", "Été, été. été"):
        encode(pa.array([text.encode()]))
    assert sorted(merged) == [b",", b".", "été".encode()]


def test_letters_and_punctuation_match_library(assert_library_ids):
    patterns = ["{0}", "A{0}", "{0}{0}b.", "a.{0}s"]
    assert_library_ids(
        [
            pattern.format(chr(codepoint)).encode()
            for codepoint in range(0x600)
            for pattern in patterns
        ]
    )
    assert_library_ids(
        [
            f"Ab{first}{second}".encode()
            for first in string.punctuation
            for second in string.punctuation
        ]
    )


def test_empty_texts_and_invalid_utf8_match_library(assert_library_ids):
    assert_library_ids([b"", b" "])
    # Deliberately invalid UTF-8.
    assert_library_ids([b"Ab\xff. cd\xc3 \xa9ef"])


@settings(max_examples=300, deadline=None, database=None)
@given(
    pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30)
)
def test_mixed_texts_match_library(assert_library_ids, pieces):
    assert_library_ids(
        [
            "".join(pieces[start : start + size]).encode()
            for start in range(30)
            for size in (2, 3, 30)
        ]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": None},
        {"pre_tokenizer": None},
        {"added_tokens": [{"content": "A"}]},
    ],
)
def test_fast_path_is_disabled_for_unsupported_tokenizers(definition, change):
    assert has_plain_words(definition) and not has_plain_words(
        json.dumps(json.loads(definition) | change)
    )


def test_cache_eviction_does_not_change_token_ids():
    cache = EncodingCache(pack_ids, limit=200)
    for start in range(0, 200, 10):
        keys = [str(number).encode() for number in range(start + 30, start, -1)]
        assert cache(pa.array(keys)).to_pylist() == pack_ids(keys).to_pylist()
