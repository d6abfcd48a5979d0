"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spintally.llm.arrays import expand_ranges, mix64

# Word delimiters, and a regular expression that matches one word.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of the texts, each with a newline appended, and their offsets. Nulls count as empty."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the non-whitespace bytes."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    lower = data | 0x20
    return (
        (lower >= ord("a")) & (lower <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
        | (data >= 0x80)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`, and text t contains words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> Words:
        """Tokenize texts into maximal runs of bytes that satisfy `is_word_byte`, which must reject newlines."""
        data, offsets = encode_texts(texts)
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        return cls(data, boundaries[0::2], boundaries[1::2], offsets)

    @cached_property
    def bounds(self) -> np.ndarray:
        return self.starts.searchsorted(self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        range_indices, chunk_indices = expand_ranges(1, (lengths[long_words] - 1) // 8)
        word_indices = long_words[range_indices]
        offsets = 8 * chunk_indices
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + chunk_indices.astype(np.uint64))
        )
        return hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer `values` for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds]
        )

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the bytes of the words at `indices`."""
        data = self.data.data
        return [
            bytes(data[start:end])
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of `width` consecutive words within a text."""
        text_indices, start_indices = expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, hash_windows(self.hashes, width)[start_indices]


def hash_windows(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of `width` words by repeatedly combining the hashes of two smaller windows."""
    hashes = word_hashes + np.uint64(seed << 32 | width)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_width = current_width + step
    return hashes
