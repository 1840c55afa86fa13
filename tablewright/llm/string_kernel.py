"""A word-level SVM with a gap-weighted subsequence kernel and Nyström landmarks.

The kernel (Lodhi et al., "Text Classification using String Kernels", 2002) counts the subsequences
that two words share, discounted by their gaps, so a word with inserted or repeated letters stays
similar to the original. The Nyström method (Williams and Seeger, 2001) restricts the model to the
span of a few hundred landmark words, which makes training a small linear problem and lets scoring
collapse all landmarks into one lookup table of subsequence weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from tablewright.llm.batches import chain, repeat_indices, run_start_mask

# Pack the word index, subsequence hash and gap count into one integer so a single sort groups them.
_WORD_BITS, _GAP_BITS = 9, 4
_HASH_BITS = 64 - _WORD_BITS - _GAP_BITS
_NEWTON_STEPS = 50


class _SparseFeatures(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format: word index, subsequence hash and weight."""

    word: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A normalised kernel over subsequences of ``length`` characters, including word boundaries.

    Each skipped character multiplies a subsequence's weight by ``decay``. At most ``max_gaps`` may
    be skipped, which keeps the cost linear in the length of a word.
    """

    length: int = 3
    decay: float = 0.6
    max_gaps: int = 3

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_features = self._all_features(landmarks)
        key_order = np.argsort(landmark_features.keys)
        landmark_idx, keys, weights = (
            values[key_order] for values in landmark_features
        )
        kernel = np.zeros((len(words), len(landmarks)))
        for features in self._features(words):
            start, end = (
                np.searchsorted(keys, features.keys, side) for side in ("left", "right")
            )
            feature_idx, offset = repeat_indices(end - start)
            match_idx = start[feature_idx] + offset
            flat_idx = (
                features.word[feature_idx] * len(landmarks) + landmark_idx[match_idx]
            )
            np.add.at(
                kernel.ravel(),
                flat_idx,
                features.weights[feature_idx] * weights[match_idx],
            )
        return kernel

    def folded(self, landmarks: Sequence[str], coefficients: np.ndarray) -> pd.Series:
        """Collapse a weighted sum of landmarks into one weight per subsequence."""
        landmark_idx, keys, weights = self._all_features(landmarks)
        return pd.Series(weights * coefficients[landmark_idx]).groupby(keys).sum()

    def products(self, words: Sequence[str], weight_table: pd.Series) -> np.ndarray:
        """Compute the dot product of each word's features with a weight table from ``folded``."""
        products = np.zeros(len(words))
        padded_weights = np.append(weight_table, 0.0)
        for word_idx, keys, weights in self._features(words):
            np.add.at(
                products,
                word_idx,
                weights * padded_weights[weight_table.index.get_indexer(keys)],
            )
        return products

    def _all_features(self, words: Sequence[str]) -> _SparseFeatures:
        return _SparseFeatures(*map(np.concatenate, zip(*self._features(words))))

    def _features(self, words: Sequence[str]) -> Iterator[_SparseFeatures]:
        discounts = self.decay ** np.arange(self.max_gaps + 1)
        for batch_start in range(0, len(words), 2**_WORD_BITS):
            batch = words[batch_start : batch_start + 2**_WORD_BITS]
            occurrences = np.sort(np.concatenate(list(self._occurrences(batch))))
            run_starts = np.flatnonzero(run_start_mask(occurrences >> _GAP_BITS))
            gaps = occurrences.view(np.int64) & (2**_GAP_BITS - 1)
            weights = np.add.reduceat(discounts[gaps], run_starts)
            distinct = (occurrences[run_starts] >> _GAP_BITS).view(np.int64)
            word_idx = distinct >> _HASH_BITS
            keys = distinct & (2**_HASH_BITS - 1)
            weights /= np.sqrt(np.bincount(word_idx, weights * weights))[word_idx]
            yield _SparseFeatures(batch_start + word_idx, keys, weights)

    def _occurrences(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        delimited = "\x02" + "\x03\x02".join(words) + "\x03"
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = np.fromiter(map(len, words), int) + 2
        word_bits = np.repeat(np.arange(len(words), dtype=np.uint64), lengths) << (
            64 - _WORD_BITS
        )
        hashes = [
            chain(code_points, position) >> (64 - _HASH_BITS) << _GAP_BITS
            for position in range(self.length)
        ]
        for gaps in range(self.max_gaps + 1):
            span = self.length - 1 + gaps
            start = np.flatnonzero(word_bits[:-span] == word_bits[span:])
            endpoints = (
                word_bits[start]
                | hashes[0][start] ^ hashes[-1][start + span]
                | np.uint64(gaps)
            )
            for inner_offsets in combinations(range(1, span), self.length - 2):
                packed = endpoints
                for position, offset in enumerate(inner_offsets, start=1):
                    packed = packed ^ hashes[position][start + offset]
                yield packed


@dataclass(frozen=True)
class WordMachine:
    """A fitted SVM, with its kernel expansion over ``landmarks`` precomputed as ``weights``."""

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    weights: pd.Series
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> "WordMachine":
        """Minimise the squared hinge loss, given +1/-1 labels ``signs`` and sample weights ``costs``."""
        if not len(landmarks):
            return cls(kernel, [], pd.Series([], pd.Index([], np.int64), float), -1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        is_positive = eigenvalues > 1e-8
        whitening = eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
        features = np.column_stack(
            [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
        )
        *weights, bias = _solve_primal(features, signs, costs)
        return cls(
            kernel, list(landmarks), kernel.folded(landmarks, whitening @ weights), bias
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision value for each word; positive values predict class +1."""
        return self.kernel.products(words, self.weights) + self.bias


def _solve_primal(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM using Newton steps on margin violators and backtracking line search."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signs * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = signs * (features @ weights) < 1
        scale = np.sqrt(costs[violates_margin])
        scaled = features[violates_margin]
        scaled *= scale[:, None]
        hessian = scaled.T @ scaled + np.eye(len(weights))
        step = (
            np.linalg.solve(hessian, scaled.T @ (scale * signs[violates_margin]))
            - weights
        )
        while np.abs(step).max() > 1e-9 and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        weights += step
    return weights
