"""A log-frequency Bloom filter that stores approximate counts in a few bits per key.

A count is quantized to ``level = 1 + floor(log2(count))``, and the key is inserted once for each
level from 1 to ``level``. A lookup probes successive levels until the first miss. Errors are
one-sided, and overestimating by ``d`` levels requires ``d`` consecutive false positives.
See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

Each insertion sets bits in two words of the same cache line, so a probe costs one memory access.
See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math
from collections.abc import Iterator

import numpy as np

from tablewright.llm.batches import chain

_MAX_LEVEL = 63
_WORDS_PER_LINE = 8
_LINE_BYTES = 8 * _WORDS_PER_LINE
_N_PATTERNS = 1 << 13


class LogFrequencyBloom:
    """Builds and queries filters. Ten bits per insertion give a false positive rate of about 1%."""

    def __init__(self, bits_per_insertion: int = 10):
        self.bits_per_insertion = bits_per_insertion
        bits_per_word = min(max(round(bits_per_insertion * math.log(2) / 2), 1), 8)
        indices = np.arange(_N_PATTERNS, dtype=np.uint64)
        bit_idx = np.argsort(chain(indices[:, None], indices[:64]))[:, :bits_per_word]
        self._patterns = np.bitwise_or.reduce(
            np.uint64(1) << bit_idx.astype(np.uint64), axis=1
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the distinct 64-bit ``keys`` and return its bytes."""
        levels = np.frexp(counts)[1]
        n_lines = int(levels.sum()) * self.bits_per_insertion // (8 * _LINE_BYTES) + 1
        words = np.zeros(n_lines * _WORDS_PER_LINE, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            for word_idx, mask in self._places(
                keys[levels >= level], level, 0, n_lines
            ):
                np.bitwise_or.at(words, word_idx, mask)
        return words.view(np.uint8)

    def estimate(
        self,
        keys: np.ndarray,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        n_bytes: np.ndarray,
    ) -> np.ndarray:
        """Estimate each key's count from its own filter among those concatenated in ``data``.

        A level is decoded as the geometric mean of the minimum and maximum counts it covers.
        """
        words = data.view(np.uint64)
        line_offsets = byte_offsets // _LINE_BYTES
        n_lines = n_bytes // _LINE_BYTES
        counts = np.zeros(len(keys))
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            probes = self._places(
                keys[active], level, line_offsets[active], n_lines[active]
            )
            missing_bits_a, missing_bits_b = (
                mask & ~words[word_idx] for word_idx, mask in probes
            )
            active = active[np.flatnonzero(missing_bits_a | missing_bits_b == 0)]
            if not len(active):
                break
            counts[active] = math.sqrt(2 ** (level - 1) * (2**level - 1))
        return counts

    def _places(
        self,
        keys: np.ndarray,
        level: int,
        line_offsets: np.ndarray | int,
        n_lines: np.ndarray | int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and bit masks for each of the two words an insertion sets."""
        hashes = chain(keys, level)
        line_idx = line_offsets + ((hashes >> 32).view(np.int64) * n_lines >> 32)
        for hash_bits in (hashes.view(np.int64), hashes.view(np.int64) >> 16):
            word_idx = line_idx * _WORDS_PER_LINE + (hash_bits & (_WORDS_PER_LINE - 1))
            yield word_idx, self._patterns[
                hash_bits // _WORDS_PER_LINE & (_N_PATTERNS - 1)
            ]
