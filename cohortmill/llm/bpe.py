"""Encode text to BPE token ids and decode it with the streaming transducer, without a shuffle.

Each function returns one row per input row, including duplicates and rows with null ids, and ignores other columns.
Empty input produces empty output. Null text is treated as an empty string, which encodes to no tokens, and null token
ids decode to an empty string. Texts and words are never truncated.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.llm.batches import map_values, unpack
from cohortmill.llm.bpe_transducer import Detokeniser, Transducer
from cohortmill.llm.corpus import select_id_and_bytes
from cohortmill.llm.token_ids import (
    ENCODE_SLICE_BYTES,
    ID_TYPE,
    MemoisedEncoder,
    pack_ids,
    broadcast_tokenizer,
)

DECODE_CHUNK_IDS = 4096


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize each document without adding special tokens and return ``doc_id, token_ids``."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = select_id_and_bytes(docs, doc_id, text)
    return map_values(
        texts_df,
        lambda batch: [_build_encoder(definition.value)(batch)],
        "token_ids binary",
        ENCODE_SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str,
    readable: bool = False,
    doc_id: ColumnOrName = "doc_id",
    token_ids: ColumnOrName = "token_ids",
) -> DataFrame:
    """Decode token ids to text, including special tokens, and return ``doc_id, decoded``.

    See ``Detokeniser`` for ``readable``.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select(
        as_column(doc_id).alias("doc_id"),
        F.coalesce(as_column(token_ids), F.lit(b"")).alias("ids"),
    )
    return map_values(
        ids_df,
        lambda batch: [_decode_all(batch, definition.value, readable)],
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    readable: bool = False,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Encode and decode in one pass to show what a model will see. Return ``doc_id, token_ids, decoded``."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = _build_encoder(definition.value)(texts)
        return [token_ids, _decode_all(token_ids, definition.value, readable)]

    texts_df = select_id_and_bytes(docs, doc_id, text)
    return map_values(
        texts_df, round_trip, "token_ids binary, decoded string", ENCODE_SLICE_BYTES
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> MemoisedEncoder:
    transducer = Transducer(definition)

    def encode_batch(texts: list[bytes]) -> pa.Array:
        return pack_ids(
            transducer.encode(text.decode(errors="replace")) for text in texts
        )

    return MemoisedEncoder(transducer.tokenizer, encode_batch)


_get_detokeniser = lru_cache(maxsize=1)(Detokeniser)


def _decode_all(token_ids: pa.Array, definition: str, readable: bool) -> pa.Array:
    detokeniser = _get_detokeniser(definition, readable)
    ids, offsets = unpack(token_ids, ID_TYPE)

    def decode_row(start: int, end: int) -> str:
        chunks = (
            ids[pos : min(pos + DECODE_CHUNK_IDS, end)]
            for pos in range(start, end, DECODE_CHUNK_IDS)
        )
        return "".join(detokeniser.decode(chunks))

    return pa.array(map(decode_row, offsets[:-1], offsets[1:]), pa.string())
