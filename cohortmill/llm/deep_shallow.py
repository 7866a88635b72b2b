"""Depth-limited deep-shallow suffix sorting.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Multikey
quicksort orders most suffixes within a few bytes. Blind tries resolve the remaining ties with one full comparison per
suffix, regardless of common prefix length. Each step is vectorised across all groups with numpy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortmill.llm.batches import sizes_to_parent_indices, run_start_mask
from cohortmill.llm.words import eight_byte_view

SHALLOW_DEPTH = 16
MAX_TRIE_LEAVES = 48
_COMPARISON_CHUNK_SIZE = 4096


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array: for each suffix in ``starts``, the number of those that sort before it.

    Suffixes are ordered by bucket and then by their first ``depth`` bytes, which must all lie within ``data``.
    Suffixes that tie on both get the same rank.
    """
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks = np.searchsorted(np.sort(buckets), buckets)
    _multikey_quicksort(data, starts, ranks, depth)
    group_sizes = np.bincount(ranks, minlength=len(ranks))[ranks]
    tied = np.flatnonzero((group_sizes > 1) & (group_sizes <= MAX_TRIE_LEAVES))
    if len(tied) and depth > SHALLOW_DEPTH:
        tied = tied[np.argsort(ranks[tied])]
        ranks[tied] += _BlindTries(
            data, starts[tied], run_start_mask(ranks[tied]), depth
        ).smaller_leaves()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine ``ranks`` in place by three-way partitioning each group of equal rank on eight-byte keys.

    The partition equal to the pivot advances to the next key. Sorting stops at ``SHALLOW_DEPTH`` unless the group is
    too large for a trie.
    """
    key_view = eight_byte_view(data, ">u8")
    pivots = np.zeros(len(starts), np.uint64)
    sorted_depths = np.zeros(len(starts), np.int64)
    # The last key written to ``pivots`` for a group becomes its pivot, so permuting randomises pivot selection.
    active = np.random.default_rng(0).permutation(
        np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    )
    while len(active):
        groups, offsets = ranks[active], sorted_depths[active]
        keys = key_view[starts[active] + offsets] >> (
            8 * np.maximum(offsets + 8 - depth, 0)
        ).astype(np.uint64)
        pivots[groups] = keys
        less, greater = keys < pivots[groups], keys > pivots[groups]
        equal = ~(less | greater)
        n_less, n_equal = (
            np.bincount(groups[mask], minlength=len(ranks))[groups]
            for mask in (less, equal)
        )
        ranks[active] = groups = groups + n_less * ~less + n_equal * greater
        sorted_depths[active] = offsets = offsets + 8 * equal
        group_sizes = np.bincount(groups)[groups]
        active = active[
            (offsets < depth)
            & (group_sizes > np.where(offsets < SHALLOW_DEPTH, 1, MAX_TRIE_LEAVES))
        ]


class _BlindTries:
    """One binary Patricia trie per group of suffixes. Each internal node stores only the index of the bit it tests.

    Suffix ``i`` is encoded as leaf ``~i``, and inserting it creates internal node ``i``. ``slots`` holds two child
    pointers per node, followed by one root pointer per group.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        depth: int,
    ):
        n_suffixes = len(starts)
        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=n_suffixes)
        self.data = data
        self.starts = starts
        self.prefixes = sliding_window_view(data, depth)
        self.all_bits = 8 * depth
        self.slots = np.concatenate([np.zeros(2 * n_suffixes, np.int64), ~group_starts])
        self.root_slots = 2 * n_suffixes + sizes_to_parent_indices(group_sizes)
        self.tested_bits = np.zeros(n_suffixes, np.int64)
        for offset in range(1, group_sizes.max()):
            self._insert(group_starts[group_sizes > offset] + offset)

    def smaller_leaves(self) -> np.ndarray:
        """Rank each suffix within its group by counting the suffixes that branch left where it branches right."""
        suffixes = np.arange(len(self.starts))
        n_smaller = np.zeros(len(suffixes), np.int64)
        for active, slots in self._walk(
            suffixes, np.full(len(suffixes), self.all_bits)
        ):
            slot_counts = np.bincount(slots, minlength=2 * len(suffixes))
            n_smaller[active] += slot_counts[slots & ~1] * (slots & 1)
        return n_smaller

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert each suffix: descend to a leaf, compare with that leaf only, and branch at the first differing bit."""
        leaves = ~self.slots[
            self._descend(suffixes, np.full(len(suffixes), self.all_bits))
        ]
        chunks = (
            slice(start, start + _COMPARISON_CHUNK_SIZE)
            for start in range(0, len(suffixes), _COMPARISON_CHUNK_SIZE)
        )
        bits = np.concatenate(
            [self._first_difference(suffixes[chunk], leaves[chunk]) for chunk in chunks]
        )
        suffixes, bits = suffixes[bits < self.all_bits], bits[bits < self.all_bits]
        parent_slots = self._descend(suffixes, bits)
        leaf_slots = 2 * suffixes + self._bit(suffixes, bits)
        self.tested_bits[suffixes] = bits
        self.slots[leaf_slots], self.slots[leaf_slots ^ 1] = (
            ~suffixes,
            self.slots[parent_slots],
        )
        self.slots[parent_slots] = suffixes

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        final_slots = self.root_slots[suffixes]
        for active, slots in self._walk(suffixes, stop_bits):
            final_slots[active] = slots
        return final_slots

    def _walk(self, suffixes: np.ndarray, stop_bits: np.ndarray):
        """Traverse the tries level by level, yielding the active indices into ``suffixes`` and their child slots.

        A suffix stops at a leaf, or at a node that tests its stop bit or a later one.
        """
        active = np.arange(len(suffixes))
        slots = self.root_slots[suffixes]
        while len(active):
            nodes = self.slots[slots]
            can_descend = (nodes >= 0) & (self.tested_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots = 2 * nodes + self._bit(suffixes[active], self.tested_bits[nodes])
            yield active, slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        xor_bytes = (
            self.prefixes[self.starts[suffixes]]
            ^ self.prefixes[self.starts[other_suffixes]]
        )
        byte_offsets = (xor_bytes != 0).argmax(axis=1)
        diff_masks = xor_bytes[np.arange(len(byte_offsets)), byte_offsets]
        return np.where(
            diff_masks,
            8 * byte_offsets + 8 - np.frexp(diff_masks.astype(float))[1],
            self.all_bits,
        )
