"""Two skipping optimizations for set similarity joins (Wang, Qin, Lin, Zhang and Chang, VLDB 2017).

`generate_candidate_pairs` does index-level skipping: posting lists are split into blocks by set size and ordered
by position, so the first entry to fail the position filter prunes the rest of its block. `Bundle` does answer-level
skipping: a set's overlaps are derived from those of a highly similar set and the few elements in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from spintally.llm.arrays import is_run_start, expand_ranges, chunk_by_weight

_PAIRS_PER_CHUNK = 1 << 20
_CELLS_PER_CHUNK = 1 << 22


def min_overlap(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def min_prefix_overlap(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the required overlap between two prefixes, given the size of the smaller set.

    A standard prefix filter requires one shared element, which long documents often have by chance. Each
    additional required element extends the prefix by one.
    """
    return np.minimum(min_overlap(size, threshold), 3 + size // 100)


def prefix_length(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    return size - min_overlap(size, threshold) + min_prefix_overlap(size, threshold)


def generate_candidate_pairs(
    tokens: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (smaller, larger) index arrays for entry pairs that share a token and pass the size and position filters.

    `max_match_sizes` is the largest set size each entry can match under the position filter. Entries must be
    sorted by token and size ascending, then by `max_match_sizes` descending.
    """
    block_starts = np.flatnonzero(is_block_start := is_run_start(tokens, sizes))
    block_ids = np.cumsum(is_block_start) - 1
    list_ids = np.cumsum(is_run_start(tokens))
    scale = max(sizes.max(), max_match_sizes.max()) + 1
    size_keys = (list_ids * scale + sizes)[block_starts]
    position_keys = block_ids * scale - max_match_sizes
    end_blocks = np.maximum(
        size_keys.searchsorted(list_ids * scale + max_match_sizes, "right"), block_ids
    )
    max_candidates = (
        np.append(block_starts, len(tokens))[end_blocks] - block_starts[block_ids]
    )
    for chunk in chunk_by_weight(max_candidates, _PAIRS_PER_CHUNK):
        probes, probed_blocks = expand_ranges(
            block_ids[chunk], (end_blocks - block_ids)[chunk]
        )
        probes += chunk.start
        range_starts = np.maximum(block_starts[probed_blocks], probes + 1)
        range_ends = position_keys.searchsorted(
            probed_blocks * scale - sizes[probes], "right"
        )
        range_indices, candidates = expand_ranges(
            range_starts, np.maximum(range_ends - range_starts, 0)
        )
        yield probes[range_indices], candidates


@dataclass(frozen=True)
class Bundle:
    """A group of similar sets, delta-encoded against a pivot set of the elements found in a majority of them."""

    digests: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    delta_lengths: np.ndarray
    pivot: np.ndarray
    deltas: np.ndarray

    @classmethod
    def of(
        cls, digests: Sequence[bytes], copies: Sequence[int], sets: Sequence[np.ndarray]
    ) -> Bundle:
        elements, counts = np.unique(np.concatenate(sets), return_counts=True)
        pivot = elements[2 * counts > len(sets)]
        deltas = [np.setxor1d(members, pivot, assume_unique=True) for members in sets]
        sizes, delta_lengths = (
            np.array([len(array) for array in arrays]) for arrays in (sets, deltas)
        )
        digest_array = np.frombuffer(b"".join(digests), "V16")
        return cls(
            digest_array,
            np.array(copies),
            sizes,
            delta_lengths,
            pivot,
            np.concatenate(deltas),
        )

    def to_bytes(self) -> bytes:
        header = np.array([len(self.sizes), len(self.pivot)], np.int64)
        return b"".join(array.tobytes() for array in (header, *vars(self).values()))

    @classmethod
    def from_bytes(cls, data: bytes) -> Bundle:
        (n_sets, pivot_size), body = np.split(np.frombuffer(data, np.int64), [2])
        digests, *other_fields = np.split(
            body, np.cumsum([2 * n_sets, n_sets, n_sets, n_sets, pivot_size])
        )
        return cls(digests.view("V16"), *other_fields)

    def links(self, other: Bundle, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the pairs from `self` (rows) and `other` (columns) that meet the Jaccard threshold.

        When a bundle is compared with itself, each pair is reported once.
        """
        size_sums = self.sizes[:, None] + other.sizes
        distances = self._distances(other)
        is_similar = threshold.denominator * (
            size_sums - distances
        ) >= threshold.numerator * (size_sums + distances)
        return np.triu(is_similar, 1) if other is self else is_similar

    def _distances(self, other: Bundle) -> np.ndarray:
        """Compute pairwise symmetric difference sizes. Only the two pivots are compared in full.

        Each delta element adjusts the distance between the pivots by +1 or -1. If an element appears in
        both deltas of a pair, both adjustments are reversed.
        """
        pivot_diff = np.setxor1d(self.pivot, other.pivot, assume_unique=True)
        deltas = np.append(self.deltas, other.deltas)
        elements, element_ids, counts = np.unique(
            deltas, return_inverse=True, return_counts=True
        )
        signs = np.where(np.isin(elements, pivot_diff, assume_unique=True), -1, 1)
        left_ids, right_ids = np.split(element_ids, [len(self.deltas)])
        rows = expand_ranges(0, self.delta_lengths)[0]
        columns = expand_ranges(0, other.delta_lengths)[0]
        pivot_distances = len(pivot_diff) + np.bincount(
            columns, signs[right_ids], len(other.sizes)
        )
        distances = pivot_distances + np.bincount(
            rows, signs[left_ids], len(self.sizes)
        )[:, None].astype(float)
        shared_ids = (
            np.flatnonzero(counts > 2)
            if other is self
            else np.intersect1d(left_ids, right_ids)
        )
        for chunk in chunk_by_weight(
            np.full(len(shared_ids), max(distances.shape)), _CELLS_PER_CHUNK
        ):
            left_matrix = _build_incidence_matrix(
                rows, left_ids, shared_ids[chunk], len(self.sizes)
            ) * signs[shared_ids[chunk]].astype(np.float32)
            distances -= 2 * (
                left_matrix
                @ _build_incidence_matrix(
                    columns, right_ids, shared_ids[chunk], len(other.sizes)
                ).T
            )
        return distances.astype(np.int64)


def _build_incidence_matrix(
    set_indices: np.ndarray,
    element_ids: np.ndarray,
    selected_ids: np.ndarray,
    n_sets: int,
) -> np.ndarray:
    """Build a 0/1 matrix of sets (rows) by selected elements (columns) from (set index, element id) pairs."""
    matrix = np.zeros((n_sets, len(selected_ids)), np.float32)
    is_selected = np.isin(element_ids, selected_ids)
    matrix[
        set_indices[is_selected], selected_ids.searchsorted(element_ids[is_selected])
    ] = 1
    return matrix
