"""Streaming, left-to-right byte-pair encoding and decoding.

Standard BPE must read a whole word before emitting its first token, because a merge at the end can affect a chain
of merges to its left. The merge list bounds the length of such chains (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so a token that ends far enough from the unread input is final and can be emitted.
"""

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortmill.llm.batches import unpack
from cohortmill.llm.token_ids import load_tokenizer

BLOCK_CHARS = 4096
# Exceeds the lookahead, in characters, that byte-level pre-tokenizer patterns need (e.g. for "'ll").
SPLITTER_LOOKAHEAD = 8

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_VISIBLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")]
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE} | {
    chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))
}


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can be changed by unread input.

    A change propagates left one token at a time, when a rule merges that token with an affected one. To propagate
    further, it needs a later rule whose right side starts with the token just merged. The lookahead is the longest
    such chain, computed by scanning the rules in reverse.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_token.get(token, -1) >= rank
        for rank, pair in enumerate(merges)
        for token in pair
    ):
        raise ValueError(
            "a merge uses a token that a later merge makes, so no lookahead is known to be enough"
        )
    chain_lengths: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + chain_lengths.get(left, 0)
        for size in range(1, len(right) + 1):
            chain_lengths[right[:size]] = max(
                chain_length, chain_lengths.get(right[:size], 0)
            )
    return max(chain_lengths.values(), default=0)


class Transducer:
    """Streaming BPE encoder that buffers one block of text and ``window`` symbols, regardless of word length.

    Each block goes through the tokenizer file's normaliser and pre-tokenizer; this class applies the merges.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = load_tokenizer(definition)
        self._normaliser, self._splitter = (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )
        self._check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._inner_ids = {symbol: vocabulary[symbol] for symbol in _BYTE_OF}
        self._last_ids = {
            symbol: vocabulary[symbol + word_suffix] for symbol in _BYTE_OF
        }
        self._widths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self.lookahead = compute_lookahead(merges)
        self.window = 2 * self.lookahead + max(self._widths.values())

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        is_byte_level = self._splitter and self._splitter.pre_tokenize_str("é") == [
            ("Ã©", (0, 1))
        ]
        if model.get("type", "BPE") != "BPE" or not is_byte_level:
            raise ValueError(
                "only byte-level BPE without an added prefix space is supported"
            )
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        token_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if self._normaliser else []),
        )
        unsupported += [
            name
            for name in token_flags
            if any(token[name] for token in config["added_tokens"])
        ]
        if unsupported:
            raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")

    def encode(self, text: str) -> Iterator[int]:
        """Yield each token id of ``text`` as soon as later input can no longer change it."""
        start = 0
        for match in self._added_pattern.finditer(text):
            yield from self._transduce(self._word_pieces(text, start, match.start()))
            yield self._added[match.group()]
            start = match.end()
        yield from self._transduce(self._word_pieces(text, start, len(text)))

    def _word_pieces(
        self, text: str, start: int, stop: int
    ) -> Iterator[tuple[str, bool]]:
        """Pre-tokenize the text into ``(symbols, ends_word)`` pairs, splitting long words into several pieces."""
        buffer = ""
        while start < stop:
            end = _block_end(text, start + BLOCK_CHARS, stop)
            buffer += (
                self._normaliser.normalize_str(text[start:end])
                if self._normaliser
                else text[start:end]
            )
            safe_end = (
                len(buffer) if end == stop else max(len(buffer) - SPLITTER_LOOKAHEAD, 0)
            )
            for symbols, (word_start, word_end) in self._splitter.pre_tokenize_str(
                buffer
            ):
                if word_end <= safe_end:
                    yield symbols, True
                    continue
                safe_end = (
                    safe_end - SPLITTER_LOOKAHEAD
                    if safe_end - word_start > 2 * SPLITTER_LOOKAHEAD
                    else word_start
                )
                yield symbols[: len(buffer[word_start:safe_end].encode())], False
                break
            buffer, start = buffer[safe_end:], end

    def _transduce(self, pieces: Iterable[tuple[str, bool]]) -> Iterator[int]:
        pending = ""
        for symbols, ends_word in pieces:
            pending += symbols
            while len(pending) > self.window:
                n_consumed = 0
                for token_id in self._merge(pending[: self.window], ends_word=False):
                    if (
                        n_consumed + self._widths[token_id]
                        > self.window - self.lookahead
                    ):
                        break
                    n_consumed += self._widths[token_id]
                    yield token_id
                pending = pending[n_consumed:]
            if ends_word:
                yield from self._merge(pending, ends_word=True)
                pending = ""

    def _merge(self, symbols: str, ends_word: bool) -> list[int]:
        """Apply BPE merges to a window, lowest rank first, breaking ties by leftmost position."""
        token_ids = list(map(self._inner_ids.__getitem__, symbols))
        get_rank = self._ranks.get
        if ends_word:
            token_ids[-1] = self._last_ids[symbols[-1]]
        size = len(token_ids)
        ranks = [*map(get_rank, pairwise(token_ids)), None]
        heap = sorted(
            [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        )
        # The tokens form a doubly linked list, with a single None acting as both head and tail sentinel.
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        token_ids.append(None)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if ranks[pos] != rank:
                continue
            removed, left = next_pos[pos], prev_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            merged_id = token_ids[pos] = self._merged[rank]
            prev_pos[right], token_ids[removed], ranks[removed] = pos, None, None
            ranks[left], ranks[pos] = get_rank((token_ids[left], merged_id)), get_rank(
                (merged_id, token_ids[right])
            )
            for changed_pos in (left, pos):
                if ranks[changed_pos] is not None:
                    heappush(heap, ranks[changed_pos] * size + changed_pos)
        return [token_id for token_id in token_ids if token_id is not None]


def _block_end(text: str, pos: int, stop: int) -> int:
    """Return the first normalisation boundary at or after ``pos``, skipping combining marks and conjoining jamo."""
    while pos < stop and (
        unicodedata.category(text[pos])[0] == "M" or "\u1160" <= text[pos] <= "\u11ff"
    ):
        pos += 1
    return min(pos, stop)


class Detokeniser:
    """Streaming BPE decoder that buffers only an incomplete UTF-8 sequence between chunks.

    If the tokenizer file has no decoder, the output is the raw token strings separated by spaces. With ``readable``,
    tokens are converted back to their bytes even without a decoder, and end-of-word suffixes become spaces.
    """

    def __init__(self, definition: str, readable: bool = False):
        config = json.loads(definition)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {config['decoder']['type']}")
        self._separator = b"" if readable or config["decoder"] else b" "
        self._word_end = config["model"].get("end_of_word_suffix") if readable else None
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._unknown = max(id_to_token) + 1
        self._bytes = pa.array(
            [
                self._bytes_of(id_to_token.get(token_id))
                for token_id in range(self._unknown + 1)
            ]
        )

    def _bytes_of(self, token: str | None) -> bytes:
        if token is None:
            return b""
        if self._word_end and token.endswith(self._word_end):
            return self._bytes_of(token.removesuffix(self._word_end)) + b" "
        if self._separator or not set(token) <= _BYTE_OF.keys():
            return self._separator + token.encode()
        return bytes(map(_BYTE_OF.get, token))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token ids incrementally. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        started = False
        for ids in chunks:
            chunk_bytes = unpack(
                self._bytes.take(np.minimum(ids, self._unknown)), np.uint8
            )[0].tobytes()
            yield utf8_decoder.decode(
                chunk_bytes if started else chunk_bytes.removeprefix(self._separator)
            )
            started = started or bool(chunk_bytes)
        yield utf8_decoder.decode(b"", final=True)
