"""Shingling, MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012). This variant prunes by the posterior, then computes exact similarity for the remaining pairs.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import (
    chain,
    find_words,
    hash_words,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

ROWS_PER_BAND = 5
BANDS_PER_BATCH = 6
BAND_BYTES = 2 * ROWS_PER_BAND

_HASHES_PER_BATCH = ROWS_PER_BAND * BANDS_PER_BATCH
_PAIRS_PER_BATCH = 1 << 15


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = find_words(texts)
    n_words = np.diff(words.bounds)
    padded = np.insert(hash_words(words), np.repeat(words.bounds[1:], width), 0)
    hashes = padded
    for step in range(1, width):
        hashes = chain(hashes[:-1], padded[step:])
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    hashes = hashes[
        concat_ranges(words.bounds[:-1] + width * np.arange(len(counts)), counts)
    ]

    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def similarity_tail_probability(
    similarity: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the true similarity is at least ``similarity``.

    With a uniform prior the posterior is a beta distribution, whose upper tail is this binomial sum.
    """
    n = n_compared + 1
    log_hit = math.log(similarity)
    log_miss = math.log1p(-similarity)
    hits = range(n_matches + 1)
    terms = (math.log(math.comb(n, k)) + k * log_hit + (n - k) * log_miss for k in hits)
    return math.fsum(map(math.exp, terms))


@dataclass(frozen=True)
class SequentialTest:
    """Prunes pairs with fewer than ``least_matches[i]`` matching hashes after batch ``i``."""

    least_matches: tuple[int, ...]

    @classmethod
    def design(cls, threshold: float, miss_probability: float) -> "SequentialTest":
        """Build a test, budgeting half of ``miss_probability`` for banding and half for pruning."""
        if not (0 < threshold < 1 and 0 < miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        n_bands = math.log(miss_probability / 2) / math.log1p(
            -(threshold**ROWS_PER_BAND)
        )
        n_batches = math.ceil(n_bands / BANDS_PER_BATCH)
        batch_miss_budget = miss_probability / 2 / n_batches
        min_matches, matches = [], 0
        for batch in range(1, n_batches + 1):
            while (
                similarity_tail_probability(
                    threshold, matches, batch * _HASHES_PER_BATCH
                )
                < batch_miss_budget
            ):
                matches += 1
            min_matches.append(matches)
        return cls(tuple(min_matches))

    @property
    def n_bands(self) -> int:
        return BANDS_PER_BATCH * len(self.least_matches)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's MinHash signature, truncating every hash to 16 bits."""
        n_hashes = self.n_bands * ROWS_PER_BAND
        multipliers = (
            splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, n_hashes), np.uint32)
        for column, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return min_hashes.astype(np.uint16)

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the row ``pairs`` that pass every batch and collide in no band before ``band``.

        A pair that collides in an earlier band is handled in that band's bucket.
        """
        passed = [pairs[:0]]
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            candidates = pairs[start : start + _PAIRS_PER_BATCH]
            matches = np.zeros(len(candidates), np.int64)
            for batch, min_matches in enumerate(self.least_matches):
                hashes = signatures[
                    :, batch * _HASHES_PER_BATCH : (batch + 1) * _HASHES_PER_BATCH
                ]
                is_match = hashes[candidates[:, 0]] == hashes[candidates[:, 1]]
                by_band = is_match.reshape(-1, BANDS_PER_BATCH, ROWS_PER_BAND)
                collided_earlier = (
                    by_band[:, : max(band - batch * BANDS_PER_BATCH, 0)].all(2).any(1)
                )
                matches += is_match.sum(1)
                keep_mask = (matches >= min_matches) & ~collided_earlier
                candidates = candidates[keep_mask]
                matches = matches[keep_mask]
                if not len(candidates):
                    break
            passed.append(candidates)
        return np.concatenate(passed)
