"""MinHash signatures of word shingles, in bands that are tuned for a chosen recall."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from martkit.llm.ragged import Ragged
from martkit.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """What makes two texts similar, and how they are found.

    A text is the set of its runs of `shingle_words` words, A to Z in lower case. With fewer words
    the whole sequence is one shingle; with none the set is empty. There are as many bands of
    `band_rows` hashes as it takes for a pair at the Jaccard `threshold` to share none of them with
    no more than `miss_probability`. More similar pairs are missed far more rarely.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must be in (0, 1] and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        per_band = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability) / per_band)

    @property
    def length(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_rows

    def reaches_threshold(self, shared, union):
        """Compare arrays or columns in integers, so that a pair exactly at the threshold counts."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= union * ratio.numerator

    def sketch(self, texts: pa.Array) -> dict:
        """Each text's `n_shingles`, the `fingerprint` of its set, its `bands` and `signature`.

        The signature keeps one byte of each hash, which can only overstate a similarity.
        """
        sets = self.hashed_sets(texts)
        multipliers = _generate_odd_multipliers(self.length)
        minima = _compute_signatures(sets, multipliers.astype(np.uint32))
        weighted = (minima * multipliers).reshape(len(sets), self.bands, self.band_rows)
        bands = weighted.sum(axis=2).view(np.int64)
        return {
            "n_shingles": sets.lengths,
            "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets],
            "bands": Ragged.from_lengths(bands.ravel(), np.full(len(sets), self.bands)),
            "signature": [row.tobytes() for row in minima.astype(np.uint8)],
        }

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """The shingle sets as 64-bit hashes, in ascending order."""
        hashes = self._padded(Words.folded(texts).hashes(), filler=1)
        return hashes.window_hashes(self.shingle_words).distinct()

    def exact_sets(self, texts: pa.Array) -> Ragged:
        """The shingle sets as numbers that hold within this batch. No hashing is involved."""
        words = Words.folded(texts)
        padded = self._padded(words.ids, filler=len(words.vocabulary))
        return padded.window_numbers(self.shingle_words).distinct()

    def _padded(self, words: Ragged, filler: int) -> Ragged:
        lacking = np.maximum(self.shingle_words - words.lengths, 0)
        return words.extended(np.where(words.lengths > 0, lacking, 0), filler)


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def _compute_signatures(sets: Ragged, multipliers: np.ndarray) -> np.ndarray:
    """Each set's least value under each permutation; an odd factor permutes 32-bit hashes."""
    values = (sets.values >> 32).astype(np.uint32)
    filled = np.flatnonzero(sets.lengths)
    starts = sets.offsets[filled]
    permuted = np.empty_like(values)
    minima = np.zeros((len(sets), len(multipliers)), np.uint32)
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        minima[filled, column] = np.minimum.reduceat(permuted, starts)
    return minima
