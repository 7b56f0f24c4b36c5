"""Evaluate document quality by divergence from per-language character and word distributions."""

import math
import sys
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, map_slices, whole_text
from tripflow.llm.groups import join_lookup
from tripflow.llm.words import Words, code_points, lengths_to_offsets
from tripflow.sources.storage import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SPACES, SYMBOLS, PUNCTUATION = " \t\n\v\f\r", "#*$%&|<>", ".,;:'\"()-–—‘’“”«»、。，"
LOWER, UPPER, CASELESS, DIGIT, SPACE, PROSE_MARK, SYMBOL, OTHER = CHARACTER_CLASSES = (
    range(8)
)
# Longer words are excluded from the common words to bound the size of a profile.
MAX_COMMON_WORD_BYTES = 32
# Sentinel key for a language's total in the word counts.
TOTAL_WORDS_KEY = " "

BASE_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean"
)
QUALITY_RESULT_SCHEMA = (
    "kept boolean, profile_lang string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum Jensen-Shannon distances and the minimum text lengths at which they apply."""

    character_distance: float = 0.25
    word_distance: float = 0.3
    min_characters: int = 100
    min_words: int = 40


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    by_category = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "Nd": DIGIT}
    by_category |= dict.fromkeys(("Lo", "Lm", "Mn", "Mc"), CASELESS)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (by_category.get(category, OTHER) for category in categories), np.uint8
    )
    for characters, char_class in (
        (SPACES, SPACE),
        (SYMBOLS, SYMBOL),
        (PUNCTUATION, PROSE_MARK),
    ):
        table[list(map(ord, characters))] = char_class
    return table


def _compute_histograms(
    bins: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    n_rows = len(offsets) - 1
    flat_indices = np.repeat(np.arange(n_rows) * n_bins, np.diff(offsets))
    flat_indices += bins
    return np.bincount(flat_indices, minlength=n_rows * n_bins).reshape(n_rows, n_bins)


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    characters, offsets = code_points(texts)
    return _compute_histograms(class_table[characters], offsets, len(CHARACTER_CLASSES))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    hashes = (words.window_hashes(REPEAT_WINDOW) + words.owners.view(np.uint64))[starts]
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    repeat_starts = starts[np.array(is_repeated)]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return words.totals(is_covered)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def _text_and_language() -> Column:
    return F.struct(
        whole_text().alias("text"), F.col("lang").cast("string").alias("lang")
    )


def _count_by_language(docs: DataFrame) -> DataFrame:
    """Count each character class, each word and total words (``TOTAL_WORDS_KEY``) per language."""
    class_table = _build_char_class_table()

    def count_usage(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            words = Words.split(batch["text"])
            class_counts = _count_char_classes(batch["text"], class_table)
            base_passed = ~_fails_base_rules(words.counts, _count_repeated_words(words))
            normalized = _normalize_words(words.distinct).dictionary_encode()
            languages = batch["lang"]
            codes = normalized.indices.to_numpy()[words.codes]
            lengths = pc.binary_length(normalized.dictionary).to_numpy()
            for language in languages.filter(base_passed).unique():
                row_mask = base_passed & np.array(pc.equal(languages, language))
                counts = np.bincount(
                    codes[np.repeat(row_mask, words.counts)], minlength=len(lengths)
                )
                word_mask = (
                    (counts > 0) & (lengths > 0) & (lengths <= MAX_COMMON_WORD_BYTES)
                )
                for class_keys, word_keys, values in (
                    (
                        CHARACTER_CLASSES,
                        pa.nulls(len(CHARACTER_CLASSES)),
                        class_counts[row_mask].sum(axis=0),
                    ),
                    (
                        pa.nulls(word_mask.sum()),
                        normalized.dictionary.filter(word_mask),
                        counts[word_mask],
                    ),
                    ([None], [TOTAL_WORDS_KEY], [counts.sum()]),
                ):
                    yield [
                        pa.repeat(language, len(values)),
                        class_keys,
                        word_keys,
                        values,
                    ]

    labelled_docs = docs.select(F.inline(F.array(_text_and_language()))).filter(
        "lang IS NOT NULL"
    )
    counts = map_slices(
        labelled_docs, count_usage, "lang string, kind int, word string, n bigint"
    )
    return counts.groupBy("lang", "kind", "word").agg(F.sum("n").alias("n"))


def language_profiles(
    docs: DataFrame, n_common_words: int = 40, min_words: int = 1000
) -> DataFrame:
    """Build a frequency profile for each ``lang`` from its documents that pass the base rules.

    Returns one row per language with at least ``min_words`` words: ``n_words``, ``class_counts``,
    the most frequent words as ``common_words``, and their ``word_counts``. Frequency ties are broken
    by code point order. The table can be saved as a baseline for evaluating later documents.
    """
    counts = materialize(_count_by_language(docs), "language-counts")
    is_class = F.isnull("word")
    is_word = F.col("word") != TOTAL_WORDS_KEY
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = (
        counts.filter(is_word)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
    )
    totals = counts.filter(is_class | ~is_word)
    aggregated = (
        totals.union(top_words.drop("rank"))
        .groupBy("lang")
        .agg(
            F.sum(F.when(~is_word, F.col("n"))).alias("n_words"),
            F.sort_array(F.collect_list(F.when(is_class, F.struct("kind", "n")))).alias(
                "kinds"
            ),
            F.sort_array(F.collect_list(F.when(is_word, F.struct("word", "n")))).alias(
                "words"
            ),
        )
    )
    array_exprs = (
        "kinds.n AS class_counts",
        "words.word AS common_words",
        "words.n AS word_counts",
    )
    profiles = aggregated.filter(F.col("n_words") >= min_words).selectExpr(
        "lang", "n_words", *array_exprs
    )
    return materialize(profiles, "profiles")


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the ``expected`` distribution.

    An all-zero row yields NaN.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        observed = counts / counts.sum(axis=1, keepdims=True)
        mixture = (observed + expected) / 2
        terms = (
            np.where(p == 0, 0, p * np.log2(p / mixture)) for p in (observed, expected)
        )
        return np.sqrt(np.clip(sum(terms).sum(axis=1) / 2, 0, 1))


def _adjust_threshold(
    threshold: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Raise the threshold by the divergence expected from sampling noise at each sample size."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_sizes, 1))
    )


def _group_rows_by_profile(
    languages: pa.Array,
    joined_profiles: pa.Array,
    has_words: np.ndarray,
    main_profiles: dict[str, dict],
) -> list[tuple[dict, np.ndarray]]:
    """Pair each profile needed by a slice with the indices of the rows to compare against it."""
    profiles, rows_by_lang = dict(main_profiles), {}
    for row, language in zip(
        np.flatnonzero(has_words), languages.filter(has_words).to_pylist()
    ):
        if language not in profiles and joined_profiles[row].is_valid:
            profiles[language] = joined_profiles[row].as_py()
        rows_by_lang.setdefault(language if language in profiles else None, []).append(
            row
        )
    if unmatched_rows := rows_by_lang.pop(None, None):
        rows_by_lang |= {
            language: rows_by_lang.get(language, []) + unmatched_rows
            for language in main_profiles
        }
    return [
        (profile, np.array(rows_by_lang[lang]))
        for lang, profile in profiles.items()
        if lang in rows_by_lang
    ]


def _compute_divergence(
    words: Words,
    class_counts: np.ndarray,
    comparisons: list[tuple[dict, np.ndarray]],
    thresholds: DivergenceThresholds,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each text with its nearest profile.

    Returns whether it exceeds a threshold, the profile's language, and the character and word
    distances.
    """
    normalized = _normalize_words(words.distinct).dictionary_encode()
    word_codes = pa.LargeListArray.from_arrays(
        words.offsets, normalized.indices.take(words.codes)
    )
    common_words = pa.array(
        [p["common_words"] for p, _ in comparisons],
        pa.list_(normalized.dictionary.type),
    )
    vocab_indices = (
        pc.index_in(common_words.flatten(), normalized.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    codes_by_profile = np.split(vocab_indices, common_words.offsets.to_numpy()[1:])

    profile_langs = np.full(len(class_counts), None)
    diverges = np.zeros(len(class_counts), bool)
    distances = np.full((2, len(class_counts)), np.inf)
    for (profile, rows), common_codes in zip(comparisons, codes_by_profile):
        # The last bin counts all other words. Common words absent from the slice map to index -1.
        bins = np.full(len(normalized.dictionary) + 1, len(common_codes), np.int32)
        row_codes = word_codes.take(rows)
        bins[common_codes], n_bins = np.arange(len(common_codes)), len(common_codes) + 1
        word_counts = _compute_histograms(
            bins[row_codes.flatten().to_numpy()], row_codes.offsets.to_numpy(), n_bins
        )
        ref_word_counts = np.diff(
            [*lengths_to_offsets(profile["word_counts"]), profile["n_words"]]
        )
        ref_class_counts = np.array(profile["class_counts"])
        char_distance = jensen_shannon_distance(
            class_counts[rows], ref_class_counts / ref_class_counts.sum()
        )
        word_distance = jensen_shannon_distance(
            word_counts, ref_word_counts / ref_word_counts.sum()
        )
        n_words = word_counts.sum(axis=1)
        n_chars = class_counts[rows].sum(axis=1)
        is_char_outlier = char_distance > _adjust_threshold(
            thresholds.character_distance, class_counts.shape[1], n_chars
        )
        is_word_outlier = word_distance > _adjust_threshold(
            thresholds.word_distance, n_bins, n_words
        )
        is_outlier = is_char_outlier & (n_chars >= thresholds.min_characters)
        is_outlier |= is_word_outlier & (n_words >= thresholds.min_words)
        is_closer = char_distance + word_distance < distances[:, rows].sum(axis=0)
        profile_langs[rows[is_closer]], diverges[rows[is_closer]] = (
            profile["lang"],
            is_outlier[is_closer],
        )
        distances[:, rows[is_closer]] = (
            char_distance[is_closer],
            word_distance[is_closer],
        )
    return diverges, profile_langs, distances


def _join_minor_language_profiles(
    docs: DataFrame, profiles: DataFrame, main_langs: list[str], profile_col: str
) -> DataFrame:
    """Add each document's language profile as ``profile_col``, left null for ``main_langs``."""
    language = F.col("lang").cast("string")
    is_minor = F.coalesce(~language.isin(main_langs), F.lit(False))
    minor_profiles = profiles.filter(is_minor).select(
        language.alias("key"), F.struct("*").alias(profile_col)
    )
    with_null_profile = docs.withColumn(profile_col, F.lit(None).cast(profiles.schema))
    if minor_profiles.isEmpty():
        return with_null_profile
    return with_null_profile.filter(~is_minor).union(
        join_lookup(docs.filter(is_minor), language, minor_profiles)
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: DivergenceThresholds = DivergenceThresholds(),
    main_languages: int = 500,
) -> DataFrame:
    """Add the ``BASE_METRICS_SCHEMA`` columns, the ``kept`` flag and the profile distances.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` of its words in repeated n-grams. Other texts are kept
    unless their character class or common word distribution is too far from the profile for their
    ``lang``; each check requires a minimum length. If there is no profile or the text has no words,
    the distances are null and only the base rules apply. Each row is evaluated independently on
    its full text.

    There may be any number of ``profiles``. The largest ``main_languages`` profiles are sent to
    every task, and the rest are joined to their documents. A document whose language is null or has
    no profile is compared with the nearest main language, which is reported in ``profile_lang``.
    """
    largest_profiles = profiles.orderBy(F.desc("n_words"), "lang").take(main_languages)
    main_profiles = {row.lang: row.asDict() for row in largest_profiles}
    class_table = _build_char_class_table()

    def evaluate_batch(batch: pa.StructArray) -> list:
        texts, languages, joined_profiles = batch.flatten()
        words = Words.split(texts)
        class_counts = _count_char_classes(texts, class_table)
        comparisons = _group_rows_by_profile(
            languages, joined_profiles, words.counts > 0, main_profiles
        )
        diverges, profile_langs, distances = _compute_divergence(
            words, class_counts, comparisons, thresholds
        )
        n_repeat_words = _count_repeated_words(words)
        base_failed = _fails_base_rules(words.counts, n_repeat_words)
        return [
            words.counts,
            class_counts.sum(axis=1) - class_counts[:, SPACE],
            class_counts[:, SYMBOL],
            list(map(_count_duplicate_lines, texts.to_pylist())),
            n_repeat_words,
            base_failed,
            ~base_failed & ~diverges,
            profile_langs,
            *(pa.array(values, mask=np.isinf(values)) for values in distances),
        ]

    profile_col = f"profile_{uuid.uuid4().hex}"
    docs = _join_minor_language_profiles(
        docs, profiles, list(main_profiles), profile_col
    )
    input_col = _text_and_language().withField("profile", F.col(profile_col))
    return add_columns(
        docs,
        input_col,
        evaluate_batch,
        f"{BASE_METRICS_SCHEMA}, {QUALITY_RESULT_SCHEMA}",
    ).drop(profile_col)
