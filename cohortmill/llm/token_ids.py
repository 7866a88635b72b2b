"""Tokenizer loading and token id columns, stored as one binary value per text with four little-endian bytes per id."""

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.llm.batches import sizes_to_offsets, pack, unpack
from cohortmill.llm.corpus import ASCII_SPACES
from cohortmill.llm.words import split_words, build_word_rule

ID_TYPE = np.dtype("<u4")
# Encoding uses larger slices than other operations because each slice requires a full scan of the cache.
ENCODE_SLICE_BYTES = 2**22
MEMO_BYTES = 2**26

_RUNS_PER_CALL = 250
_RUN_SPLIT_RULE = build_word_rule(ASCII_SPACES, lower_case=False)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the JSON of a local tokenizer file to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def token_count(token_ids: ColumnOrName) -> Column:
    return (F.octet_length(as_column(token_ids)) / ID_TYPE.itemsize).cast("long")


def pack_ids(sequences: Iterable[Iterable[int]]) -> pa.Array:
    ids = list(map(tuple, sequences))
    return pack(
        np.fromiter(chain.from_iterable(ids), ID_TYPE),
        sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
    )


class EncodingCache:
    """Maps an array of distinct non-whitespace runs to token ids, calling ``encode`` only on cache misses.

    When the cache exceeds ``limit`` bytes it evicts the newer half, because frequent runs tend to be seen first.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], pa.Array], limit: int = MEMO_BYTES
    ):
        self._encode = encode
        self._limit = limit
        self._memo = pa.schema({"run": pa.binary(), "ids": pa.binary()}).empty_table()

    def __call__(self, runs: pa.Array) -> pa.Array:
        while self._memo.nbytes > self._limit:
            self._memo = self._memo[: len(self._memo) // 2]
        # Build the hash table on the input runs rather than the cached ones, so that it fits in the CPU cache.
        run_idx = pc.index_in(self._memo["run"], runs)
        cached_ids = self._memo["ids"].filter(run_idx.is_valid())
        hit_idx = run_idx.drop_null().to_numpy()
        take_idx = np.full(len(runs), -1)
        take_idx[hit_idx] = np.arange(len(hit_idx))
        misses = runs.filter(take_idx < 0)
        take_idx[take_idx < 0] = np.arange(len(hit_idx), len(runs))

        texts = misses.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            texts[start : start + _RUNS_PER_CALL]
            for start in range(0, len(texts), _RUNS_PER_CALL)
        )
        new_ids = pa.concat_arrays([misses[:0], *map(self._encode, chunks)])
        if texts:
            self._memo = pa.concat_tables(
                [self._memo, pa.table({"run": misses, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_idx)


class MemoisedEncoder:
    """Encodes batches of texts with ``encode``, which maps a list of byte strings to an array of packed token ids.

    If the tokenizer ignores whitespace, each non-whitespace run is encoded independently. Most runs repeat, so they
    are deduplicated and passed to ``run_encoder``, which defaults to an ``EncodingCache`` around ``encode``.
    Otherwise, texts are encoded whole.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: Callable[[list[bytes]], pa.Array],
        run_encoder: Callable[[pa.Array], pa.Array] | None = None,
    ):
        self._encode = encode
        self._by_run = ignores_whitespace(tokenizer)
        self._recall = run_encoder or EncodingCache(encode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_run:
            return self._encode(texts.to_pylist())
        runs = split_words(texts, _RUN_SPLIT_RULE)
        distinct_runs, run_idx = runs.vocabulary()
        ids, run_offsets = unpack(self._recall(distinct_runs).take(run_idx), ID_TYPE)
        return pack(ids, run_offsets[runs.offsets])


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether ASCII whitespace only separates words and has no effect on their token ids."""
    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if set(added_text) & set(ASCII_SPACES):
        return False

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    runs = ["a", "b", "1", "2", "!", "?"]
    expected_ids = list(chain.from_iterable(map(encode_text, runs)))
    return all(
        encode_text(sep + sep.join(runs) + sep) == expected_ids
        for sep in [*ASCII_SPACES, ASCII_SPACES]
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, disabling truncation, padding and (by default) parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
