"""Toxicity scoring with a string-kernel support vector machine (SVM). See ``toxicity_training`` to fit a model.

The SVM assigns each sentence its maximum word margin. A text's score is a logistic function of its maximum margin,
its number of distinct toxic words and its total word count; the training labels determine whether a single toxic word
is enough. Before the kernel is applied, words are normalized by stripping punctuation and joining spaced-out letters.
The kernel itself is robust to inserted letters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column, evaluate_once
from cohortmill.llm import string_kernel
from cohortmill.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    sizes_to_parent_indices,
    pack,
    chunk_by_size,
    prepare_workers,
    concat_ranges,
    unpack,
)
from cohortmill.llm.corpus import ASCII_SPACES, to_utf8_bytes

# Longer words are split into overlapping pieces of this many bytes.
PIECE_BYTES = 24
# A word with no similarity to any landmark lies on the non-toxic margin boundary.
BIAS = -1.0

_PUNCTUATION = bytes(
    code
    for code in range(128)
    if not chr(code).isalnum() and chr(code) not in ASCII_SPACES
)


@dataclass(frozen=True)
class ToxicityModel:
    """SVM parameters. A word's margin is ``BIAS`` plus the positive part of its kernel expansion over ``landmarks``.

    ``coefficients`` weights the landmarks, and ``calibration`` maps a text's ``evidence`` features to log-odds.
    """

    landmarks: Sequence[bytes] = ()
    coefficients: Sequence[float] = ()
    calibration: Sequence[float] = (0.0, 3.0, 0.0, 0.0)

    def table(self) -> np.ndarray:
        return string_kernel.build_weight_table(
            pa.array(self.landmarks, pa.binary()), np.array(self.coefficients)
        )


def compute_margins(words: pa.Array, weight_table: np.ndarray) -> np.ndarray:
    return BIAS + string_kernel.positive_expansion(words, weight_table)


def evidence(texts: pa.Array, weight_table: np.ndarray) -> np.ndarray:
    """Compute features per text: intercept, maximum margin, log distinct toxic words, and log words per toxic word.

    A word with a margin near 0 counts fractionally as toxic.
    """
    max_margin = np.full(len(texts), BIAS)
    n_toxic = np.zeros(len(texts))
    n_words = np.zeros(len(texts))
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), 2 * SLICE_BYTES):
        words, word_idx, offsets = word_pieces(texts[chunk].to_pylist())
        word_margins, n_words[chunk] = compute_margins(words, weight_table), np.diff(
            offsets
        )
        text_idx = sizes_to_parent_indices(np.diff(offsets))
        np.maximum.at(max_margin[chunk], text_idx, word_margins[word_idx])
        word_toxicity = np.clip(word_margins + 0.5, 0, 1)
        is_toxic = (word_toxicity > 0)[word_idx]
        text_idx, word_idx = np.divmod(
            np.unique(text_idx[is_toxic] << 32 | word_idx[is_toxic]), 2**32
        )
        np.add.at(n_toxic[chunk], text_idx, word_toxicity[word_idx])
    log_inverse_density = np.minimum(n_toxic, 1) * np.log1p(
        n_words / np.maximum(n_toxic, 1)
    )
    return np.column_stack(
        [np.ones(len(texts)), max_margin, np.log1p(n_toxic), log_inverse_density]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row. A score of 0.5 or more means toxic.

    The score depends only on the text, which is never truncated. Null or wordless texts score as having no toxic words.
    Duplicate rows and null ids are scored normally, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        as_column(doc_id).alias("doc_id"),
        evaluate_once(_score(docs, model, text)).alias("score"),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Keep rows that ``score_toxicity`` scores below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.where(_score(docs, model, text) < threshold)


def word_pieces(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the vocabulary, each word piece's vocabulary index, and each text's piece offset."""
    texts = [
        text.decode(errors="replace").lower().encode().translate(None, _PUNCTUATION)
        for text in texts
    ]
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    text_offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
    in_word = data > ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    is_single_byte = ends - starts == 1
    is_word_start = np.append(~(is_single_byte & np.roll(is_single_byte, 1)), True)
    is_word_start[first_word_idx := np.searchsorted(starts, text_offsets)] = True
    words = pack(data[in_word], sizes_to_offsets(ends - starts)[is_word_start])
    pieces, piece_offsets = _split_long_words(words)
    encoded = pieces.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        piece_offsets[sizes_to_offsets(is_word_start)[first_word_idx]],
    )


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = unpack(words, np.uint8)
    lengths = np.diff(offsets)
    stride = PIECE_BYTES // 2
    long_idx = np.flatnonzero(lengths > PIECE_BYTES)
    n_pieces = np.ones(len(words), np.int64)
    n_pieces[long_idx] = (lengths[long_idx] - 1) // stride
    word_idx = long_idx[sizes_to_parent_indices(n_pieces[long_idx])]
    starts = np.minimum(
        concat_ranges(np.zeros_like(long_idx), n_pieces[long_idx]) * stride,
        lengths[word_idx] - PIECE_BYTES,
    )
    sizes = np.full(len(word_idx), PIECE_BYTES)
    pieces = pack(
        data[concat_ranges(offsets[word_idx] + starts, sizes)], sizes_to_offsets(sizes)
    )
    take_idx = sizes_to_parent_indices(n_pieces)
    piece_offsets = sizes_to_offsets(n_pieces)
    take_idx[concat_ranges(piece_offsets[long_idx], n_pieces[long_idx])] = len(
        words
    ) + np.arange(len(pieces))
    return pa.concat_arrays([words, pieces]).take(take_idx), piece_offsets


def _score(docs: DataFrame, model: ToxicityModel, text: ColumnOrName) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_table = model.table()
        for texts in batches:
            yield pa.array(evidence(texts, weight_table) @ model.calibration)

    return 1 / (1 + F.exp(-log_odds(to_utf8_bytes(text))))
