"""Array routines that the operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every integer in the given ranges, the number of its range and the integer itself."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts + lengths - np.cumsum(lengths))[owners],
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the keys."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return begins


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than the limit, apart from their last element."""
    firsts = np.flatnonzero(is_run_start((np.cumsum(weights) - weights) // limit))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(weights)])
    )


class HashIndex:
    """Values filed under 64-bit hashes. A bitmap turns most absent hashes away before the binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]
        self._occupied = np.zeros(8 << max(len(hashes).bit_length(), 13), bool)
        self._occupied[self._slots(hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every entry under one of the hashes, that hash's place among them and the entry's value."""
        places = np.flatnonzero(self._occupied[self._slots(hashes)])
        firsts, ends = (
            self._hashes.searchsorted(hashes[places], side)
            for side in ("left", "right")
        )
        owners, entries = expand_ranges(firsts, ends - firsts)
        return places[owners], self._values[entries]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)
