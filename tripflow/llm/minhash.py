"""Word shingling, MinHash signatures and similarity clustering within a bounded batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.words import (
    Words,
    lengths_to_offsets,
    positions_in_segments,
    mix_hashes,
)

SHINGLE_BATCH_SIZE = 512
# Prune a pair by signature only if it is over this many standard deviations below the threshold.
SIGNATURE_TOLERANCE = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have Jaccard similarity >= ``threshold``.

    A pair with similarity s shares no band with probability (1 - s**band_width)**bands. With the
    defaults, this false negative rate is 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def reaches(self, numerator, denominator):
        """Return whether ``numerator / denominator >= threshold``, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, ignoring ASCII case.

        A text shorter than ``shingle_words`` forms one shingle. A text with no words has none.
        """
        words = Words.split(pc.ascii_lower(texts))
        is_start = (words.remaining() >= self.shingle_words) | (
            positions_in_segments(words.offsets) == 0
        )
        shingles = words.window_hashes(self.shingle_words)[is_start]
        shingle_sets = []
        for hashes in np.split(
            shingles, lengths_to_offsets(words.totals(is_start))[1:-1]
        ):
            hashes.sort()
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift universal hashing."""
        n_hashes = self.bands * self.band_width
        shift = np.uint64(32)
        multipliers, addends = np.random.PCG64(self.seed).random_raw((2, n_hashes, 1))
        min_hashes = np.full(
            (len(shingle_sets), n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                hashes = multipliers * (
                    shingles[start : start + SHINGLE_BATCH_SIZE] >> shift
                )
                hashes += addends
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return (min_hashes >> shift).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing each band's index and values."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_width)
        keys = mix_hashes(np.arange(self.bands, dtype=np.uint64))
        for position in range(self.band_width):
            keys = mix_hashes(keys + banded[:, :, position])
        return keys.view(np.int64)

    def connect(self, texts: pa.Array, n_probes: int) -> np.ndarray:
        """Label connected components, using pairs that include one of the first ``n_probes`` texts.

        Pairs already in the same component are skipped. The rest are filtered by signature, then
        verified by exact Jaccard similarity on their full shingle sets.
        """
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        shingle_sets = np.split(codes.astype(np.int32), lengths_to_offsets(sizes)[1:-1])
        expected_matches = signatures.shape[1] * self.threshold
        min_matches = expected_matches - SIGNATURE_TOLERANCE * math.sqrt(
            expected_matches * (1 - self.threshold)
        )

        labels = np.arange(len(shingle_sets))
        in_probe = np.zeros(len(unique_shingles), bool)
        for probe in np.flatnonzero(sizes[:n_probes]):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            min_sizes = np.minimum(sizes[candidates], sizes[probe])
            candidates = candidates[
                self.reaches(min_sizes, np.maximum(sizes[candidates], sizes[probe]))
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
            ]
            if not len(candidates):
                continue
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_probe[shingle_sets[probe]] = False
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self.reaches(n_shared, sizes[candidates] + sizes[probe] - n_shared)
            ]
            labels[np.isin(labels, labels[matches])] = labels[probe]
        return labels
