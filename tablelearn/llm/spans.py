"""Vectorized word splitting and hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelearn.llm.columns import WHITESPACE

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


def is_in_class(data: bytes, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(class_table), np.bool_)


NON_ASCII = bytes(range(0x80, 0x100))
WORD_BYTES = byte_class(set(range(256)) - set(WHITESPACE.encode()))


class RaggedArray(NamedTuple):
    """A variable-length list of values per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        return cls(
            list_array.flatten().to_numpy(),
            sizes_to_bounds(np.diff(list_array.offsets.to_numpy())),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.sizes[rows]
        return RaggedArray(
            self.values[np.repeat(self.bounds[rows], sizes) + ragged_arange(sizes)],
            sizes_to_bounds(sizes),
        )

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Sum each text's values along the last axis. A text with no values sums to 0."""
        totals = np.zeros((*self.values.shape[:-1], len(self.bounds) - 1), dtype)
        non_empty = np.flatnonzero(self.sizes)
        totals[..., non_empty] = np.add.reduceat(
            self.values, self.bounds[non_empty], axis=-1, dtype=dtype
        )
        return totals

    def distinct(self) -> RaggedArray:
        """Return each text's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in zip(
            self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True
        ):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, np.bool_)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first[:-1])

    def is_repeat(self) -> np.ndarray:
        """Return a duplicate mask that flags all but one occurrence of each hash within each text."""
        keys = mix64(self.values) + np.repeat(
            np.arange(len(self.sizes), dtype=np.uint64), self.sizes
        )
        order = np.argsort(keys)
        is_duplicate = np.zeros(len(keys), np.bool_)
        is_duplicate[order[1:]] = np.diff(keys[order]) == 0
        return is_duplicate

    def grams(self, offsets: tuple[int, ...]) -> RaggedArray:
        """Hash the n-gram at ``offsets`` from each position: (0, 1) for bigrams, (0, 2) for skip-grams."""
        n = max(len(self.values) - offsets[-1], 0)
        hashes = np.full(n, sum(2**offset for offset in offsets) % 2**64, np.uint64)
        for offset in offsets:
            hashes = mix64(hashes + self.values[offset : offset + n])
        text_ends = np.repeat(self.bounds[1:], self.sizes)[:n]
        return RaggedArray(hashes, self.bounds).where(
            np.arange(offsets[-1], offsets[-1] + n) < text_ends
        )


class Spans(NamedTuple):
    """Byte ranges in concatenated UTF-8 ``data``. ``offsets`` delimits each text's bytes and ``bounds`` its spans."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_spans = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra)
        offsets = 8 * (ragged_arange(n_extra) + 1)
        extra = (
            blocks[self.starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(extra) + offsets.view(np.uint64)), sizes_to_bounds(n_extra)[:-1]
        )
        return hashes + self.lengths.view(np.uint64) * _GOLDEN

    def strings(self, indices: np.ndarray) -> list[str]:
        starts = self.starts[indices]
        ends = self.starts[indices] + self.lengths[indices]
        return [
            self.data[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and their ``len(texts) + 1`` boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: bytes = WORD_BYTES) -> Spans:
    """Find the maximal runs of bytes in the ``word_bytes`` class within each text."""
    data, offsets = concat_text_bytes(texts)
    in_word = is_in_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Spans(
        data,
        offsets,
        starts,
        inclusive_ends + 1 - starts,
        np.searchsorted(starts, offsets),
    )


def hash_words(texts: pa.Array, word_bytes: bytes = WORD_BYTES) -> RaggedArray:
    spans = find_words(texts, word_bytes)
    return RaggedArray(spans.hashes(), spans.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size in ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
