"""A gap-weighted subsequence kernel on words, and an SVM trained on its Nystroem approximation.

Word similarity is based on shared subsequences, contiguous or not, with a decay factor for each
skipped letter (Lodhi et al., "Text Classification using String Kernels", 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from tripflow.llm.words import HASH_MULTIPLIER, code_points, mix_hashes

WORD_BATCH_SIZE = 1024
GRAM_BATCH_ROWS = 64
# Word boundary markers, outside the Unicode code point range.
WORD_START, WORD_END = 0x110000, 0x110001
# The low bits of a subsequence hash store the number of skipped letters.
SKIP_BITS = np.uint64(7)
NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` with at most ``max_skips`` skips (up to 7).

    Word boundaries count as letters. The kernel is normalized, so a word's self-similarity is 1.
    """

    lengths: tuple[int, ...] = (4, 6)
    max_skips: int = 2
    decay: float = 0.5

    def _hashes(self, letters: np.ndarray) -> np.ndarray:
        """Return the sorted subsequence hashes for each row of ``letters``."""
        hash_blocks = [np.zeros((len(letters), 0), np.uint64)]
        width = letters.shape[1]
        for length in self.lengths:
            for offsets in combinations(
                range(1, min(length + self.max_skips, width)), length - 1
            ):
                count = width - offsets[-1]
                hashes = letters[:, :count]
                for offset in offsets:
                    hashes = (
                        hashes * HASH_MULTIPLIER + letters[:, offset : offset + count]
                    )
                hash_blocks.append(
                    mix_hashes(hashes) & ~SKIP_BITS
                    | np.uint64(offsets[-1] + 1 - length)
                )
        return np.sort(np.hstack(hash_blocks), axis=1)

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse unit feature vectors in batches of (word index, subsequence hash, value)."""
        characters, offsets = code_points(words)
        sizes = np.diff(offsets)
        for size in np.unique(sizes[sizes + 2 >= min(self.lengths)]):
            same_size = np.flatnonzero(sizes == size)
            for word_ids in np.split(
                same_size, range(WORD_BATCH_SIZE, len(same_size), WORD_BATCH_SIZE)
            ):
                letters = characters[offsets[word_ids, None] + np.arange(size)].astype(
                    np.uint64
                )
                markers = ((0, 0), (WORD_START, WORD_END))
                hashes = self._hashes(
                    np.pad(letters, ((0, 0), (1, 1)), constant_values=markers)
                )
                keys = hashes & ~SKIP_BITS
                is_first = np.ones(hashes.shape, bool)
                is_first[:, 1:] = keys[:, 1:] != keys[:, :-1]
                weights = (self.decay ** np.arange(8))[
                    (hashes & SKIP_BITS).view(np.int64).ravel()
                ]
                values = np.bincount(np.cumsum(is_first) - 1, weights)
                rows = np.repeat(np.arange(len(word_ids)), is_first.sum(axis=1))
                norms = np.sqrt(np.bincount(rows, values**2))
                yield word_ids[rows], keys[is_first], values / norms[rows]

    def table(self, words: pa.Array) -> pd.DataFrame:
        empty_batch = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))
        columns = map(np.concatenate, zip(empty_batch, *self.features(words)))
        return pd.DataFrame(dict(zip(("word", "key", "value"), columns)))

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``landmarks``."""
        landmark_features = self.table(landmarks)
        gram = np.zeros((len(words), len(landmarks)))
        for start in range(0, len(words), GRAM_BATCH_ROWS):
            pairs = self.table(words[start : start + GRAM_BATCH_ROWS]).merge(
                landmark_features, on="key"
            )
            flat_indices = (start + pairs.word_x.to_numpy()) * len(
                landmarks
            ) + pairs.word_y.to_numpy()
            np.add.at(
                gram.ravel(), flat_indices, (pairs.value_x * pairs.value_y).to_numpy()
            )
        return gram


@dataclass(frozen=True)
class KernelMachine:
    """Decision function: a weighted sum of kernel values against landmark words, plus a bias.

    Landmarks are aggregated into one weight per subsequence, so the cost of computing a margin
    does not depend on the number of landmarks.
    """

    kernel: SubsequenceKernel
    weights: pd.Series
    bias: float

    @classmethod
    def of(
        cls, kernel, landmarks: pa.Array, coefficients: np.ndarray, bias
    ) -> "KernelMachine":
        features = kernel.table(landmarks)
        weighted = features.value * coefficients[features.word]
        return cls(kernel, weighted.groupby(features.key).sum(), float(bias))

    def margins(self, words: pa.Array) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights.to_numpy(), 0)
        for word_ids, keys, values in self.kernel.features(words):
            np.add.at(
                margins,
                word_ids,
                values * weights[self.weights.index.get_indexer(keys)],
            )
        return margins


def _minimize_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize |w|^2 + sum(cost * max(0, 1 - row @ w)^2) using Newton's method.

    The last weight (the bias) is effectively unregularized.
    """
    penalty = np.append(np.ones(signed_features.shape[1] - 1), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(NEWTON_STEPS):
        weighted_active = signed_features.T * np.where(
            signed_features @ weights < 1, costs, 0
        )
        step = (
            np.linalg.solve(
                np.diag(penalty) + weighted_active @ signed_features,
                weighted_active.sum(axis=1),
            )
            - weights
        )
        while loss(weights + step) > loss(weights) + 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_svm(
    kernel: SubsequenceKernel,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> KernelMachine:
    """Fit an SVM on words labelled +1 or -1, in the feature space spanned by ``landmarks``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.column_stack(
        [kernel.gram(words, landmarks) @ whitening, np.ones(len(words))]
    )
    features *= labels[:, None]
    weights = _minimize_squared_hinge(features, costs)
    return KernelMachine.of(kernel, landmarks, whitening @ weights[:-1], weights[-1])
