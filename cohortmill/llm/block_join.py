"""Task-local stage of the Jaccard similarity join: filter and verify candidate pairs from two blocks of sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortmill.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    unpack,
)
from cohortmill.llm.shingles import JaccardThreshold

SUFFIX_PARTS = 16


def link_blocks(block_pair: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Join two blocks, or self-join one, and map each matched set to the smallest key in its connected component."""
    block_pair = block_pair.sort_by("n_shingles")
    key_order = pc.sort_indices(block_pair["set_key"]).to_numpy()
    labels = np.argsort(key_order)
    copies = block_pair["copies"].to_numpy()
    n_links = np.zeros(len(block_pair), np.int64)
    for probe, matches in _BlockJoin(block_pair, threshold).links():
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
        labels_to_merge = np.append(labels[matches], labels[probe])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = pa.table(
        {
            "set_key": block_pair["set_key"],
            "neighbour": block_pair["set_key"].take(key_order[labels]),
            "n_links": n_links,
        }
    )
    return edges.filter(n_links > 0)


class _BlockJoin:
    """Candidate filtering and verification for sets in ascending size. Each set probes the prefixes of earlier sets.

    All shared shingles are stored in one flat array as ranks by ascending frequency. An *entry* is an index into it.
    """

    def __init__(self, block_pair: pa.Table, threshold: JaccardThreshold):
        shingles, self.offsets = unpack(block_pair["shingles"], np.uint64)
        order = np.lexsort((shingles, unpack(block_pair["frequencies"], np.float32)[0]))
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.cumsum(run_start_mask(shingles[order])) - 1
        self.owners = sizes_to_parent_indices(np.diff(self.offsets))
        self.by_owner = self.owners * len(order) + self.ranks
        self.sizes = block_pair["n_shingles"].to_numpy()
        self.similarity = threshold
        is_self_join = block_pair["left"][0] == block_pair["right"][0]
        self.sides = (
            np.arange(len(block_pair))
            if is_self_join
            else block_pair["block"].to_numpy()
        )
        # A set is only probed by sets at least as large, so indexing a shorter prefix is sufficient.
        prefix_lengths = np.maximum(
            np.diff(self.offsets)
            - threshold.needed_overlap(self.sizes, self.sizes)
            + 1,
            0,
        )
        entries = concat_ranges(self.offsets[:-1], prefix_lengths)
        self.index = entries[np.argsort(self.ranks[entries])]
        self.index_ranks = self.ranks[self.index]

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        for probe in range(1, len(self.sizes)):
            probe_ranks = self.ranks[self.offsets[probe] : self.offsets[probe + 1]]
            candidates, positions, entries = self._first_common_shingles(
                probe, probe_ranks
            )
            min_overlap = self.similarity.needed_overlap(
                self.sizes[probe], self.sizes[candidates]
            )
            length_mask = self.sizes[candidates] >= self.similarity.least_overlap(
                self.sizes[probe]
            )
            positional_mask = (
                np.minimum(
                    len(probe_ranks) - positions, self.offsets[candidates + 1] - entries
                )
                >= min_overlap
            )
            unpruned = np.flatnonzero(length_mask & positional_mask)
            if len(unpruned):
                bounds = self._suffix_bounds(
                    probe_ranks,
                    candidates[unpruned],
                    positions[unpruned],
                    entries[unpruned],
                )
                unpruned = unpruned[bounds >= min_overlap[unpruned]]
                yield probe, candidates[unpruned][
                    self._overlaps(probe_ranks, candidates[unpruned])
                    >= min_overlap[unpruned]
                ]

    def _first_common_shingles(
        self, probe: int, probe_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct candidate with the probe position and candidate entry of the first common shingle."""
        prefix = probe_ranks[
            : len(probe_ranks) - self.similarity.least_overlap(self.sizes[probe]) + 1
        ]
        starts = np.searchsorted(self.index_ranks, prefix)
        counts = np.searchsorted(self.index_ranks, prefix, "right") - starts
        entries = self.index[concat_ranges(starts, counts)]
        candidates, first_hits = np.unique(self.owners[entries], return_index=True)
        eligible = (candidates < probe) & (self.sides[candidates] != self.sides[probe])
        return (
            candidates[eligible],
            sizes_to_parent_indices(counts)[first_hits[eligible]],
            entries[first_hits[eligible]],
        )

    def _suffix_bounds(
        self,
        probe_ranks: np.ndarray,
        candidates: np.ndarray,
        positions: np.ndarray,
        entries: np.ndarray,
    ):
        """Upper-bound the overlap: split both suffixes at the same pivots and sum the smaller size of each pair."""
        probe_splits = np.arange(SUFFIX_PARTS + 1) * len(probe_ranks) // SUFFIX_PARTS
        pivots = np.append(probe_ranks[probe_splits[:-1]], len(self.ranks))
        candidate_splits = np.searchsorted(
            self.by_owner, candidates[:, None] * len(self.ranks) + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, positions[:, None]))
        candidate_part_sizes = np.diff(np.maximum(candidate_splits, entries[:, None]))
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _overlaps(self, probe_ranks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self.ranks), bool)
        in_probe[probe_ranks] = True
        counts = self.offsets[candidates + 1] - self.offsets[candidates]
        is_shared = in_probe[
            self.ranks[concat_ranges(self.offsets[candidates], counts)]
        ]
        return np.add.reduceat(is_shared, sizes_to_offsets(counts)[:-1], dtype=np.int64)
