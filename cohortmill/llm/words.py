"""Vectorised word tokenization and hashing for a batch of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortmill.llm.batches import sizes_to_offsets, pack
from cohortmill.llm.corpus import ASCII_SPACES

# The 64-bit golden ratio and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_word_rule(separators: str, lower_case: bool = True) -> bytes:
    """Build a byte translation table that maps the ASCII ``separators`` to spaces and, by default, A-Z to a-z."""
    upper = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


WHITESPACE_RULE = build_word_rule(ASCII_SPACES)
ALPHANUMERIC_RULE = build_word_rule(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``i`` starts at ``data[origins[i]]`` and at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning a binary array of distinct words and each word's index into it."""
        encoded = pack(
            self.data[self.data != _SPACE], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = eight_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO_64
            ^ uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            chunks = (
                uint64_view[self.starts[remaining] + offset]
                & _BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(texts: pa.Array | pa.ChunkedArray, rule: bytes) -> Words:
    """Split texts into words on the bytes that ``rule`` maps to spaces. Non-ASCII bytes are never separators."""
    data = np.frombuffer(
        b" ".join([b"", *texts.to_pylist(), b" " * 8]).translate(rule), np.uint8
    )
    is_word_byte = data != _SPACE
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))


def eight_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view in which element ``i`` is the integer formed by bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
