"""Word shingle sets, bottom-k MinHash sketches, and Jaccard similarity checks."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, expr, greatest, least, lit

from tablelearn.llm.spans import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    ragged_arange,
    hash_words,
)

SKETCH_TYPE = "n_shingles long, fingerprint struct<low: long, high: long>, sketch array<long>, bitmap array<long>"

_BITMAP_WORDS = 4
_PADDING = -1
# Unions at least this many times the sketch size are treated as infinite.
_LARGE_UNION = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer words forms a single shingle.
    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketches reject a pair only if a pair exactly
    at the threshold would look that different with probability below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Parameters out of range: {self}")
        if self._tolerances[-1] >= self.sketch_size:
            raise ValueError(
                f"Sketches are too small to find pairs of so low a similarity: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct 63-bit hashes of each text's shingles, in ascending order."""
        words = hash_words(pc.ascii_lower(texts))
        shingles = words.grams(tuple(range(self.shingle_words)))

        is_short = (words.sizes > 0) & (words.sizes < self.shingle_words)
        short_texts = words.where(np.repeat(is_short, words.sizes))
        short_text_hashes = RaggedArray(
            mix64(
                mix64(short_texts.values)
                + ragged_arange(short_texts.sizes).view(np.uint64)
            ),
            short_texts.bounds,
        ).sums(np.uint64)
        values = np.insert(
            shingles.values, shingles.bounds[:-1][is_short], short_text_hashes[is_short]
        )
        return RaggedArray(
            values >> 1, sizes_to_bounds(shingles.sizes + is_short)
        ).distinct()

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit fingerprint of the full set, sketch and sketch bitmap."""
        sets = self.shingle_sets(texts)
        fingerprint_parts = [
            RaggedArray(hashes, sets.bounds).sums(np.uint64).view(np.int64)
            for hashes in (sets.values, mix64(sets.values))
        ]
        sketch = sets.where(ragged_arange(sets.sizes) < self.sketch_size)

        n_bits = 64 * _BITMAP_WORDS
        bit_indices = (
            np.repeat(np.arange(len(texts)) * n_bits, sketch.sizes)
            + sketch.values.view(np.int64) % n_bits
        )
        parities = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
        ).view(np.int64)
        bitmap = RaggedArray(parities, np.arange(len(texts) + 1) * _BITMAP_WORDS)

        fields = [
            sets.sizes,
            pa.StructArray.from_arrays(fingerprint_parts, ["low", "high"]),
            sketch.to_arrow(),
            bitmap.to_arrow(),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "sketch", "bitmap"]
        )

    def n_indexed(self, n_shingles: Column) -> Column:
        """Return the sketch prefix length needed to share a value with every match, under any global ordering."""
        return self._tolerance(100 * n_shingles / self.percent) + 1

    def may_match(self, a: Column, b: Column) -> Column:
        """Cheaply prefilter on ``n_shingles`` and ``bitmap``, never rejecting a pair that the later checks accept.

        A value found in only one sketch flips one bit, so the Hamming distance never exceeds the number of such values.
        """
        hamming_distance = sum(
            bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i]))
            for i in range(_BITMAP_WORDS)
        )
        sizes = a["n_shingles"], b["n_shingles"]
        has_similar_size = 100 * least(*sizes) >= self.percent * greatest(*sizes)
        return has_similar_size & (
            hamming_distance
            <= 2 * self._tolerance(100 * sum(sizes) / (100 + self.percent))
        )

    def sketch_rows(self, sets: RaggedArray) -> np.ndarray:
        """Return a matrix with one sketch per row, padded with a sentinel that is never a valid hash."""
        indices = sets.bounds[:-1, None] + np.arange(self.sketch_size)
        return np.where(
            indices < sets.bounds[1:, None],
            sets.values.take(indices, mode="clip"),
            _PADDING,
        )

    def sketches_match(
        self, probe_set: np.ndarray, sketches: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether ``probe_set`` may match each candidate, given the candidates' sketch rows and set sizes.

        The smallest values of two sketches form the sketch of the union, which is a uniform sample of it. The
        fraction of that sample found in both sketches estimates the Jaccard similarity.
        """
        k = self.sketch_size
        sketch = probe_set[: self.sketch_size]
        n_smaller = np.searchsorted(sketch, sketches)
        is_shared = sketch.take(n_smaller, mode="clip") == sketches
        in_sample = np.arange(1, k + 1) + n_smaller - is_shared.cumsum(axis=1) < k
        n_sampled = np.minimum(
            k, len(sketch) + np.minimum(sizes, k) - is_shared.sum(axis=1)
        )
        tolerances = self._tolerances.take(
            100 * (len(probe_set) + sizes) // (100 + self.percent), mode="clip"
        )
        return n_sampled - (is_shared & in_sample).sum(axis=1) <= tolerances

    def sets_match(self, probe_set: np.ndarray, candidates: RaggedArray) -> np.ndarray:
        """Check exact Jaccard similarity on full sets, using inclusion-exclusion for the union size."""
        is_shared = (
            probe_set.take(np.searchsorted(probe_set, candidates.values), mode="clip")
            == candidates.values
        )
        n_shared = RaggedArray(is_shared, candidates.bounds).sums(np.int64)
        return (100 + self.percent) * n_shared >= self.percent * (
            len(probe_set) + candidates.sizes
        )

    def _tolerance(self, max_union_size: Column) -> Column:
        lookup_table = expr(f"array({', '.join(map(str, self._tolerances))})")
        return lookup_table[
            least(max_union_size, lit(len(self._tolerances) - 1)).cast("int")
        ]

    @cached_property
    def _tolerances(self) -> np.ndarray:
        """Maximum plausible number of unshared values in the union sketch of two matching sets, by union size.

        The count is hypergeometric. The last entry uses the binomial limit and covers all larger unions.
        """

        def critical_value(frequencies: list[int]) -> int:
            tails = list(accumulate(reversed(frequencies)))
            return sum(tail / tails[-1] > self.miss_chance for tail in tails) - 1

        def hypergeometric_frequencies(union_size: int) -> list[int]:
            n_unshared = union_size * (100 - self.percent) // 100
            n_sampled = min(union_size, k)
            return [
                math.comb(n_unshared, n)
                * math.comb(union_size - n_unshared, n_sampled - n)
                for n in range(n_sampled + 1)
            ]

        k = self.sketch_size
        binomial_frequencies = [
            math.comb(k, n) * (100 - self.percent) ** n * self.percent ** (k - n)
            for n in range(k + 1)
        ]
        return np.maximum.accumulate(
            [
                *map(
                    critical_value,
                    [
                        *map(hypergeometric_frequencies, range(_LARGE_UNION * k)),
                        binomial_frequencies,
                    ],
                )
            ]
        )
