"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text Classification using String Kernels", 2002).

Two words are similar if they share subsequences of three or four bytes. Each skipped byte multiplies an occurrence's
weight by ``DECAY``, so a word with an inserted letter stays close to the original. Occurrences that skip more than
``MAX_GAP`` bytes are dropped and subsequences are hashed, which makes the feature map explicit and small: a kernel
expansion reduces to one weight table, and the cost of scoring a word is independent of the number of landmarks.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortmill.llm.batches import (
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    unpack,
)

NGRAM_ORDERS = (3, 4)
MAX_GAP = 2
DECAY = 0.6
FEATURE_BITS = 20

_WORD_BATCH_SIZE = 512
_MATRIX_BATCH_ROWS = 64
_BOUNDARY_BYTE = ord(" ")
# The 32-bit golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_GAP_BITS = MAX_GAP.bit_length()
_GAP_WEIGHTS = DECAY ** np.arange(MAX_GAP + 1, dtype=np.float32)


class SparseFeatures(NamedTuple):
    """Sparse vectors in COO format: ``values[i]`` is the weight of feature ``codes[i]`` in word ``words[i]``."""

    words: np.ndarray
    codes: np.ndarray
    values: np.ndarray


def extract_features(words: pa.Array) -> SparseFeatures:
    """Return the L2-normalised feature vector of each word. Words must be short and non-empty."""
    parts = [SparseFeatures(np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0))]
    for rows, codes, gaps in _occurrences(words):
        summed = _sum_occurrences(codes, gaps)
        parts.append(
            SparseFeatures(
                rows[summed.words],
                summed.codes,
                summed.values / _l2_norms(summed)[summed.words],
            )
        )
    return SparseFeatures(*map(np.concatenate, zip(*parts)))


def kernel_matrix(left_words: pa.Array, right_words: pa.Array) -> np.ndarray:
    """Compute the normalised pairwise kernel matrix between ``left_words`` and ``right_words``."""
    right_features = extract_features(right_words)
    right_features = SparseFeatures(
        *(column[np.argsort(right_features.codes)] for column in right_features)
    )
    matrix = np.zeros((len(left_words), len(right_words)), np.float32)
    for batch_start in range(0, len(left_words), _MATRIX_BATCH_ROWS):
        rows = slice(batch_start, batch_start + _MATRIX_BATCH_ROWS)
        block = matrix[rows]
        left_features = extract_features(left_words[rows])
        starts = np.searchsorted(right_features.codes, left_features.codes)
        counts = (
            np.searchsorted(right_features.codes, left_features.codes, "right") - starts
        )
        left_idx = sizes_to_parent_indices(counts)
        right_idx = concat_ranges(starts, counts)
        flat_idx = (
            left_features.words[left_idx] * len(right_words)
            + right_features.words[right_idx]
        )
        block.flat = np.bincount(
            flat_idx,
            left_features.values[left_idx] * right_features.values[right_idx],
            block.size,
        )
    return matrix


def build_weight_table(landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    """Build the table ``positive_expansion`` uses to sum the landmark kernels, weighted by ``coefficients``."""
    features = extract_features(landmarks)
    return np.bincount(
        features.codes, features.values * coefficients[features.words], 2**FEATURE_BITS
    ).astype(np.float32)


def positive_expansion(words: pa.Array, weight_table: np.ndarray) -> np.ndarray:
    """Evaluate the kernel expansion for each word, clamped at 0. Clamping avoids computing the norm of most words."""
    scores = np.zeros(len(words))
    for rows, codes, gaps in _occurrences(words):
        sums = (weight_table.take(codes) * _GAP_WEIGHTS[gaps, None]).sum(
            axis=0, dtype=np.float64
        )
        is_positive = sums > 0
        scores[rows[is_positive]] = sums[is_positive] / _l2_norms(
            _sum_occurrences(codes[:, is_positive], gaps)
        )
    return scores


@cache
def _occurrence_layout(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the four positions and the gap of each occurrence in ``length`` bytes. Position ``length`` is padding."""
    subsequences = [
        (first, *rest)
        for order in NGRAM_ORDERS
        for first in range(length)
        for rest in combinations(
            range(first + 1, min(first + order + MAX_GAP, length)), order - 1
        )
    ]
    positions = np.array([(*indices, length)[:4] for indices in subsequences]).T
    return positions, np.array(
        [indices[-1] - indices[0] + 1 - len(indices) for indices in subsequences],
        np.uint32,
    )


def _occurrences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, per-occurrence feature hashes and gaps for each batch of equal-length words."""
    data, offsets = unpack(words, np.uint8)
    lengths = np.diff(offsets)
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        positions, gaps = _occurrence_layout(length + 2)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(_WORD_BATCH_SIZE, len(same_length_rows), _WORD_BATCH_SIZE),
        ):
            padded_bytes = np.full((length + 3, len(rows)), _BOUNDARY_BYTE, np.uint32)
            padded_bytes[1:-2], padded_bytes[-1] = (
                data[np.arange(length)[:, None] + offsets[rows]],
                0,
            )
            packed = sum(
                (padded_bytes << 8 * byte_idx)[position]
                for byte_idx, position in enumerate(positions)
            )
            yield rows, packed * _GOLDEN_RATIO_32 >> 32 - FEATURE_BITS, gaps


def _sum_occurrences(codes: np.ndarray, gaps: np.ndarray) -> SparseFeatures:
    """Sum the gap-weighted occurrences of each feature in each word."""
    packed = np.sort(np.ascontiguousarray(codes.T) << _GAP_BITS | gaps).ravel()
    is_run_start = run_start_mask(packed >> _GAP_BITS)
    is_run_start[:: len(gaps)] = True
    run_starts = np.flatnonzero(is_run_start)
    values = np.bincount(
        np.cumsum(is_run_start) - 1, _GAP_WEIGHTS[packed & 2**_GAP_BITS - 1]
    )
    return SparseFeatures(
        run_starts // len(gaps), packed[run_starts] >> _GAP_BITS, values
    )


def _l2_norms(vectors: SparseFeatures) -> np.ndarray:
    return np.sqrt(np.bincount(vectors.words, vectors.values**2))
