"""Deduplicate passages by hashing their paragraphs, lines or sentences."""

from collections.abc import Iterator
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_slices
from tripflow.llm.spans import TEXT_KEY, remove_text_spans, select_keyed_texts
from tripflow.llm.words import (
    Words,
    code_points,
    hash_strings,
    lengths_to_offsets,
    positions_in_segments,
    mix_hashes,
)

Unit = Literal["paragraph", "line", "sentence"]
MAX_SENTENCE_WORDS = 16
SENTENCE_END = r"[.!?…。！？][\p{Pe}\p{Pf}\"']*$"


def _word_layout(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start, end (including trailing whitespace) and trailing newline count."""
    characters, offsets = code_points(texts)
    is_space = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    text_indices = words.owners
    ends = np.minimum(np.append(starts[1:], len(characters)), offsets[text_indices + 1])
    line_ends = np.flatnonzero(characters == ord("\n"))
    newline_counts = np.searchsorted(line_ends, ends) - np.searchsorted(
        line_ends, starts
    )
    return starts - offsets[text_indices], ends - offsets[text_indices], newline_counts


def split_units(texts: pa.Array, unit: Unit) -> tuple[np.ndarray, ...]:
    """Split texts into units and return each one's text index, digest, start, end and word count."""
    words = Words.split(texts)
    if not len(words.codes):
        return (np.zeros(0, np.int64),) * 5
    starts, ends, newline_counts = _word_layout(texts, words)
    normalized = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"\pP+", "")
    normalized = pc.if_else(pc.equal(normalized, ""), words.distinct, normalized)
    hashes = hash_strings(normalized)[words.codes]

    is_unit_end = (words.remaining() == 1) | (
        newline_counts >= (2 if unit == "paragraph" else 1)
    )
    if unit == "sentence":
        is_unit_end |= np.array(pc.match_substring_regex(words.distinct, SENTENCE_END))[
            words.codes
        ]
        # Content-defined chunking: split a window with no sentence end after its minimum-hash word.
        # This is independent of the sentence start, so copies split the same way at any position.
        split_keys = np.pad(
            np.where(is_unit_end, np.uint64(0), hashes), (0, MAX_SENTENCE_WORDS - 1)
        )
        split_offsets = sliding_window_view(split_keys, MAX_SENTENCE_WORDS).argmin(
            axis=1
        )
        is_unit_end[np.arange(len(is_unit_end)) + split_offsets] = True

    bounds = np.concatenate([[0], np.flatnonzero(is_unit_end) + 1])
    first, last = bounds[:-1], bounds[1:] - 1
    digests = np.add.reduceat(
        mix_hashes(hashes + positions_in_segments(bounds).view(np.uint64)), first
    )
    return (
        words.owners[first],
        digests.view(np.int64),
        starts[first],
        ends[last],
        np.diff(bounds),
    )


def _find_first_occurrences(
    docs: DataFrame, unit: Unit, priority: Column | None
) -> DataFrame:
    """Find the top-ranked occurrence of each unit digest and collect the start offsets per text.

    This uses a plain aggregation, so each task shuffles even a very common unit only once.
    """

    def hash_units(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            text_indices, digests, starts, _, _ = split_units(batch["text"], unit)
            yield [
                *batch.drop_columns("text").take(text_indices).columns,
                starts,
                digests,
            ]

    texts = select_keyed_texts(docs)
    order_cols = [*TEXT_KEY, "start"]
    if priority is not None:
        rank = F.coalesce(priority.cast("double"), F.lit(np.inf))
        texts = select_keyed_texts(docs, rank.alias("priority"))
        order_cols = ["priority", *order_cols]
    schema = f"{texts.drop('text').schema.toDDL()}, start int, digest bigint"
    return (
        map_slices(texts, hash_units, schema)
        .groupBy("digest")
        .agg(F.min(F.struct(*order_cols)).alias("first"))
        .select("first.*")
        .repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list("start").alias("finding"))
    )


def _find_repeated_spans(
    texts: pa.Array, firsts: pa.ListArray, unit: Unit, min_words: int
) -> list[list[dict]]:
    """Return each text's spans of consecutive duplicate units with at least ``min_words`` words."""
    text_indices, _, starts, ends, word_counts = split_units(texts, unit)
    first_text_indices = np.repeat(
        np.arange(len(texts)), firsts.value_lengths().fill_null(0)
    )
    is_first = np.isin(
        text_indices << 32 | starts,
        first_text_indices << 32 | firsts.flatten().to_numpy(),
    )
    duplicates = np.flatnonzero(~is_first)
    bounds = np.flatnonzero(
        np.diff(duplicates + text_indices[duplicates], prepend=-2, append=-2) != 1
    )
    first = duplicates[bounds[:-1]]
    last = duplicates[bounds[1:] - 1]
    word_offsets = lengths_to_offsets(word_counts)
    meets_min_words = word_offsets[last + 1] - word_offsets[first] >= min_words
    spans = [[] for _ in range(len(texts))]
    for first_unit, last_unit in zip(first[meets_min_words], last[meets_min_words]):
        spans[text_indices[first_unit]].append(
            {"start": starts[first_unit], "end": ends[last_unit]}
        )
    return spans


def remove_repeated_units(
    docs: DataFrame,
    unit: Unit = "sentence",
    min_words: int = 20,
    priority: Column | None = None,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    A ``unit`` is a paragraph, line or sentence. Sentences are lines split at sentence boundaries
    and into chunks of at most ``MAX_SENTENCE_WORDS``. Only sentence mode detects a passage pasted
    into the middle of a line; one or two of its units may remain at either end. Units are compared
    by a 64-bit digest that ignores case, punctuation and whitespace type. Consecutive duplicates
    are removed only if they total at least ``min_words``, which preserves short phrases that
    recur by chance.

    Occurrences are ranked by the numeric ``priority`` if given (ascending, nulls last), then by
    ``doc_id``, text hash and position, so duplicates within a text are also removed. Returns every
    row with its deduplicated ``text``, the original offsets in ``removed``, and ``removed_chars``.
    Null texts, empty texts and rows without an id are unchanged. Rows with the same id and text
    are treated as one document.
    """
    if unit not in get_args(Unit):
        raise ValueError(f"The unit must be one of {get_args(Unit)}, not {unit!r}")
    first_occurrences = _find_first_occurrences(docs, unit, priority)
    return remove_text_spans(
        docs,
        first_occurrences,
        partial(_find_repeated_spans, unit=unit, min_words=min_words),
    )
