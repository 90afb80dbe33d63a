"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clustercost.llm.batches import sizes_to_offsets, run_start_mask, slices
from clustercost.llm.words import TokenizedTexts, combine_hashes, rolling_hashes


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``. With
    the defaults, banding misses about one in a million pairs exactly at the threshold, and the
    sketch filter misses even fewer. Both false negative rates drop sharply as similarity rises.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 52
    band_samples: int = 5
    sketch_words: int = 8
    sketch_sigmas: float = 5.0

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        """The length of an odd sketch in bits."""
        return 64 * self.sketch_words

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        return [
            shingles
            for chunk in slices(texts)
            for shingles in self._shingle_sets(texts[chunk])
        ]

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                text_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(text_shingles[run_start_mask(text_shingles)])
            else:
                text_hash = rolling_hashes(hashes[start:end], end - start)
                sets.append(combine_hashes(text_hash, np.uint64(end - start)))
        return sets

    def sample(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature row per non-empty set: its minimum under each permutation."""
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(np.array([len(shingles) for shingles in sets]))[:-1]
        seeds = combine_hashes(np.arange(self.samples, dtype=np.uint64), np.uint64(1))
        minima = np.empty((self.samples, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for row, (factor, shift) in zip(minima, seeds.view(np.uint32).reshape(-1, 2)):
            np.multiply(values, factor | 1, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, starts, out=row)
        return combine_hashes(minima.T.astype(np.uint64, order="C"), seeds)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Compute each row's LSH band keys. Rows share a key if all samples in that band match."""
        return samples.reshape(len(samples), self.bands, -1).sum(axis=2).view(np.int64)

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build a bitmap per row. Each sample flips one bit, so shared samples cancel under XOR."""
        bits = (samples % np.uint64(self.sketch_bits)).view(np.int64)
        bits += np.arange(len(samples))[:, None] * self.sketch_bits
        parities = (
            np.bincount(bits.ravel(), minlength=len(samples) * self.sketch_bits) & 1
        )
        return np.packbits(parities).view(np.int64).reshape(len(samples), -1)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from the popcount of the sketches' XOR."""
        return self._similarity(
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
        )

    def least_plausible_estimate(self) -> float:
        """Return the estimate ``sketch_sigmas`` standard deviations below the threshold."""
        num_bits = self.sketch_bits
        jaccard_distance = 1 - self.percent / 100
        expected_flips = 2 * self.samples * jaccard_distance
        parity_bias = math.exp(-2 * expected_flips / num_bits)
        sampling_variance = 2 * expected_flips * (1 - jaccard_distance) * parity_bias**2
        collision_variance = (
            num_bits / 4 * (1 - parity_bias**2 * (1 + 4 * expected_flips / num_bits))
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return float(
            self._similarity(
                num_bits / 2 * (1 - parity_bias) + self.sketch_sigmas * stddev
            )
        )

    def _similarity(self, hamming_distance: np.ndarray | float) -> np.ndarray:
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )
