"""A tokenization fast path for runs that consist of one plain word and optional trailing punctuation.

The tokenizers library spends more time on normalisation and pre-tokenization than on BPE merges. If a tokenizer only
lower-cases such a run and splits the letters from the punctuation, both pieces can be passed directly to its model.
This also lets "Word", "word," and "word." share one cache entry.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cohortmill.llm.batches import sizes_to_offsets, pack, unpack
from cohortmill.llm.token_ids import ID_TYPE, MEMO_BYTES, EncodingCache

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# ASCII punctuation without the apostrophe, which may begin a contraction, and "<", which may begin an added token.
_PUNCTUATION = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'
# Latin and Cyrillic letters that are unchanged by NFC and lower-case to a single letter.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
_PLAIN_RUN_PATTERN = "^[{}]+[{}]*$".format(
    _LETTERS, "".join("\\" + char for char in _PUNCTUATION)
)


def has_plain_words(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is configured exactly as ``PlainWordEncoder`` requires."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    word_suffix = config["model"].get("end_of_word_suffix")
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALISERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _SPLITTERS}
        and all(
            token["content"].startswith("<") for token in config.get("added_tokens", [])
        )
        and word_suffix == "</w>"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            symbol + word_suffix in model["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )


class PlainWordEncoder:
    """Encode a column of runs as token ids. Runs that are not plain words are passed to ``fallback_encoder``."""

    def __init__(
        self, tokenizer: Tokenizer, fallback_encoder: Callable[[list[bytes]], pa.Array]
    ):
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.CharDelimiterSplit(" "),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = self._merger.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith("</w>")
            ]
        ] = True
        self._pieces = EncodingCache(self._merge, MEMO_BYTES // 2)
        self._others = EncodingCache(fallback_encoder, MEMO_BYTES // 2)

    def __call__(self, runs: pa.Array) -> pa.Array:
        texts = runs.view(pa.string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_RUN_PATTERN)
        plain_runs = pc.utf8_lower(texts.filter(is_plain))
        fallback_runs = runs.filter(pc.invert(is_plain))
        ids = pa.concat_arrays(
            [self._plain_ids(plain_runs), self._others(fallback_runs)]
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_runs) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _plain_ids(self, runs: pa.Array) -> pa.Array:
        data, offsets = unpack(runs, np.uint8)
        word_ends = (
            offsets[:-1]
            + pc.binary_length(pc.ascii_rtrim(runs, _PUNCTUATION)).to_numpy()
        )
        has_punctuation = word_ends < offsets[1:]
        split_offsets = np.insert(
            offsets, np.flatnonzero(has_punctuation) + 1, word_ends[has_punctuation]
        )
        pieces = pack(data, split_offsets).dictionary_encode()
        ids, piece_offsets = unpack(
            self._pieces(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return pack(ids, piece_offsets[sizes_to_offsets(1 + has_punctuation)])

    def _merge(self, pieces: list[bytes]) -> pa.Array:
        (encoding,) = self._merger.encode_batch_fast(
            [b" ".join(pieces).decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return pack(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
