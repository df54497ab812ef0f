"""Vectorized tokenization and word n-gram hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

# Lookup tables marking which byte values are part of a word. All bytes of non-ASCII characters are.
NON_WHITESPACE_LOOKUP = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_LOOKUP = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
LETTER_LOOKUP = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

# 2**64 divided by the golden ratio. It is odd, and therefore invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def lowercase_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase UTF-8 texts, including non-ASCII letters."""
    return [text.decode(errors="replace").lower().encode() for text in texts]


def prefix_sums(
    values: Sequence[int] | np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    if len(offsets) == 0:
        return pa.array([], pa.large_binary())
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TokenizedBatch:
    """The words of ``texts``, indexed consecutively across the batch.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]`` and begins at byte ``text_starts[i]`` of
    ``data``. Word ``j`` is ``data[starts[j]:ends[j]]`` and belongs to text ``owners[j]``.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_lookup: bytes = NON_WHITESPACE_LOOKUP
    ) -> None:
        # Trailing padding keeps an eight-byte read in bounds from any offset in a word.
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.text_starts = 1 + prefix_sums([len(text) + 1 for text in texts])
        word_mask = np.frombuffer(self.data.translate(word_byte_lookup), bool)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return split_at_offsets(self.data, self._edges).take(
            np.arange(0, len(self._edges), 2)
        )

    def phrase(self, word_index: int, length: int) -> bytes:
        """Return ``length`` words starting at ``word_index``, joined by single spaces."""
        offsets = self._edges[2 * word_index : 2 * (word_index + length)].tolist()
        return b" ".join(
            self.data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    @cached_property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return self.bounds[1:][self.owners] - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by mixing and summing its eight-byte lanes."""
        lane_counts = (self.ends - self.starts + 7) >> 3
        lane_bounds = prefix_sums(lane_counts)
        lane_offsets = np.repeat(
            self.starts - 8 * lane_bounds[:-1], lane_counts
        ) + 8 * np.arange(lane_bounds[-1])
        bytes_left = (np.repeat(self.ends, lane_counts) - lane_offsets).astype(
            np.uint64
        )
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            lane_offsets
        ]
        lanes <<= 64 - 8 * np.minimum(bytes_left, 8)
        return np.diff(
            prefix_sums(mix64(mix64(lanes) + bytes_left), np.uint64)[lane_bounds]
        )

    def window_hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of the ``length`` words starting at each word. Invalid where ``room < length``."""
        prefix_hashes, inverse_powers = self._polynomial
        hashes = np.zeros(len(self), np.uint64)
        n_windows = max(len(self) - length + 1, 0)
        hashes[:n_windows] = (
            prefix_hashes[length:] - prefix_hashes[:n_windows]
        ) * inverse_powers[:n_windows]
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        )
        return prefix_sums(self.hashes * powers, np.uint64), inverse_powers


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
