"""Flat-array representation of a batch of tokenized texts, so each distinct word is handled once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEMO_BYTES = 48 * 2**20
# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's byte offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's character offset."""
    utf32 = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit hashes so they do not cancel out when summed."""
    hashes = hashes * HASH_MULTIPLIER
    return (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        words = tokens.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def padded(
        self, vocab_values: np.ndarray, gap: int, fill_value=0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values with ``gap`` padding around each text, and the word positions."""
        positions = np.arange(len(self.codes)) + gap * (self.owners + 1)
        values = np.full(
            len(self.codes) + gap * len(self.offsets), fill_value, vocab_values.dtype
        )
        values[positions] = vocab_values[self.codes]
        return values, positions

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated where its text ends."""
        hashes, positions = self.padded(hash_strings(self.distinct), width - 1)
        num_windows = len(hashes) - width + 1
        windows = np.zeros(num_windows, np.uint64)
        for shift in range(width):
            windows *= HASH_MULTIPLIER
            windows += hashes[shift : shift + num_windows]
        return mix_hashes(windows[positions])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def concatenate(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Look up each word's list and concatenate the results into one list per text."""
        lists = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(lists.offsets.take(self.offsets), lists.values)


class WordCache:
    """Memoizes an expensive per-word function within a task. The cache is reset when full.

    Lookups binary-search the sorted hashes, then compare the words to rule out collisions.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.words = pa.nulls(0)
        self.values = pa.nulls(0)
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        hashes = hash_strings(words)
        order = np.argsort(hashes).astype(np.int32)
        if not len(self.words) or self.words.nbytes + self.values.nbytes > MEMO_BYTES:
            self.words, self.values = words, self.compute(words)
            self.hashes, self.places = hashes[order], order
            return self.values
        slots = np.searchsorted(self.hashes, hashes[order])
        indices = np.empty(len(words), np.int32)
        indices[order] = self.places.take(slots, mode="clip")
        is_miss = np.array(pc.not_equal(self.words.take(indices), words), bool)[order]
        if len(misses := order[is_miss]):
            indices[misses] = len(self.words) + np.arange(len(misses))
            self.hashes = np.insert(self.hashes, slots[is_miss], hashes[misses])
            self.places = np.insert(self.places, slots[is_miss], indices[misses])
            self.words = pa.concat_arrays([self.words, words.take(misses)])
            self.values = pa.concat_arrays(
                [self.values, self.compute(words.take(misses))]
            )
        return self.values.take(indices)
