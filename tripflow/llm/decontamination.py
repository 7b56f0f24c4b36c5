"""Find benchmark passages in documents with one Aho-Corasick automaton."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.automaton import Automaton
from tripflow.llm.batches import add_columns, whole_text
from tripflow.llm.groups import join_lookup
from tripflow.llm.words import (
    Words,
    lengths_to_offsets,
    positions_in_segments,
    utf8_bytes,
)
from tripflow.sources.storage import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
BYTE_NORMALIZATION_TABLE = bytes(
    n if WORD.match(chr(n)) else ord(" ") for n in range(256)
).lower()
# With ten-word windows, a worker needs about 20 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 16 * 2**20
HITS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hits {HITS_TYPE}"
)


def _split_normalized_words(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(texts)
    buffers = map(
        pa.py_buffer, (offsets, data.tobytes().translate(BYTE_NORMALIZATION_TABLE))
    )
    return Words.split(pa.LargeStringArray.from_buffers(len(texts), *buffers))


class BenchmarkMatcher(NamedTuple):
    """Matches the word n-grams (windows) of benchmark items. Shorter items must match in full.

    ``windows`` holds the sorted automaton states of the n-grams, with one entry per n-gram and
    item. ``holders`` holds the corresponding item's index in ``item_ids``.
    """

    automaton: Automaton
    vocabulary: pa.Array
    windows: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, window_words: int
    ) -> "BenchmarkMatcher":
        words = _split_normalized_words(texts)
        lengths = np.minimum(words.remaining(), window_words)
        starts = np.flatnonzero(
            (lengths == window_words) | (positions_in_segments(words.offsets) == 0)
        )
        automaton, states = Automaton.build(words.codes + 1, starts, lengths[starts])
        packed_pairs = np.unique(states.astype(np.int64) << 32 | words.owners[starts])
        return cls(
            automaton,
            words.distinct,
            packed_pairs >> 32,
            packed_pairs.astype(np.int32),
            item_ids,
        )

    def _items_with(self, states: np.ndarray) -> set[str]:
        starts, ends = (
            self.windows.searchsorted(states, side) for side in ("left", "right")
        )
        indices = np.repeat(starts, ends - starts) + positions_in_segments(
            lengths_to_offsets(ends - starts)
        )
        return set(
            self.item_ids.take(np.unique(self.holders[indices])).drop_null().to_pylist()
        )

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[list[int]], set[str]]]:
        """Yield the word count, matched word ranges and matched item ids for each text."""
        words = _split_normalized_words(texts)
        vocab_indices = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy()
        )
        matches = self.automaton.matches(words.padded(vocab_indices + 1, gap=1)[0])
        starts = words.offsets + np.arange(len(words.offsets)) + 1
        bounds = pairwise(matches[:, 0].searchsorted(starts))
        for n_words, start, (first, end) in zip(words.counts, starts, bounds):
            text_matches = matches[first:end]
            matched_ids = (
                self._items_with(np.unique(text_matches[:, 2]))
                if len(text_matches)
                else set()
            )
            yield n_words, (text_matches[:, :2] - start).tolist(), matched_ids


def _merge_hit_ranges(
    text: str, ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their offsets in the original text."""
    merged = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    spans = [word.span() for word in WORD.finditer(text)]
    return [(first, end, spans[first][0], spans[end - 1][1]) for first, end in merged]


def _broadcast_matcher(items: DataFrame, window_words: int) -> Broadcast:
    """Build a matcher and broadcast it as plain tuples of arrays.

    Each worker loads it once and can deserialize it without importing this package.
    """
    item_columns = (column.combine_chunks() for column in items.toArrow().columns)
    automaton, *tables = BenchmarkMatcher.of(*item_columns, window_words)
    return items.sparkSession.sparkContext.broadcast((tuple(automaton), *tables))


def _with_empty_matches(docs: DataFrame) -> DataFrame:
    null_col = F.lit(None)
    return docs.withColumns(
        {"hits": null_col.cast(HITS_TYPE), "item_ids": null_col.cast("array<string>")}
    )


def _scan_for_matches(docs: DataFrame, matcher_broadcast: Broadcast) -> DataFrame:
    """Scan the documents and merge new matches into their existing ``hits`` and ``item_ids``."""

    def scan_batch(batch: pa.StructArray) -> Iterator[tuple]:
        (automaton, *tables), (texts, *prior_columns) = (
            matcher_broadcast.value,
            batch.flatten(),
        )
        new_matches = BenchmarkMatcher(Automaton(*automaton), *tables).scan(texts)
        prior_matches = zip(*(column.to_pylist() for column in prior_columns))
        for text, (n_words, ranges, matched_ids), (hits, item_ids) in zip(
            texts, new_matches, prior_matches
        ):
            ranges += [[hit["first_word"], hit["end_word"]] for hit in hits or ()]
            hits = _merge_hit_ranges(text.as_py(), ranges) if ranges else []
            n_hit = sum(end - first for first, end, _, _ in hits)
            yield n_words, n_hit, sorted(matched_ids.union(item_ids or ())), hits

    input_col = F.struct(whole_text().alias("text"), "hits", "item_ids")
    return add_columns(
        docs, input_col, lambda batch: list(zip(*scan_batch(batch))), MATCHES_SCHEMA
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256))


def _materialize_matches(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Materialize one row of matches per distinct matching text, with its digest as ``key``."""
    matcher_broadcast = _broadcast_matcher(items, window_words)
    matched_docs = _scan_for_matches(
        _with_empty_matches(docs.select("text")), matcher_broadcast
    ).filter("n_hit > 0")
    matches = matched_docs.select(
        _text_digest().alias("key"), "hits", "item_ids"
    ).distinct()
    materialized = materialize(matches, "hits")
    matcher_broadcast.unpersist()
    return materialized


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its word n-gram overlap with the benchmark.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and its answer.
    An n-gram is ``window_words`` consecutive words from one column, or its whole text if shorter.
    Matching ignores ASCII case and all ASCII separators between words. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching n-gram;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``hits``: the matched spans, as end-exclusive word and code point offsets in the original.

    Null document and benchmark texts are treated as empty. An item with a null id produces hits
    but is omitted from ``item_ids``. Each row is scanned independently and in full, with no
    shuffle. The benchmark's size is checked before broadcasting: if it exceeds
    ``automaton_text_bytes``, it is split into shards of about that size, with the same result. Each
    extra shard rescans the texts and materializes only its hits, which are joined back before the
    final scan.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    texts = F.explode(F.array(*map(whole_text, text_columns)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    text_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(text_bytes / automaton_text_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *extra_shards, last_shard = (
        items.filter(shard_id == index) for index in range(n_shards)
    )

    if extra_shards:
        matches = reduce(
            DataFrame.union,
            (_materialize_matches(docs, shard, window_words) for shard in extra_shards),
        )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "item_ids")
        )
        docs = join_lookup(docs, _text_digest(), matches.groupBy("key").agg(*agg_exprs))
    else:
        docs = _with_empty_matches(docs)
    return _scan_for_matches(docs, _broadcast_matcher(last_shard, window_words))
