import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_text,
)
from tests.support import collect_by_key
from tripflow.llm import queries, queries_sql
from tripflow.llm.divergence import (
    jensen_shannon_distance,
    evaluate_quality,
    language_profiles,
)
from tripflow.operators import lookups
from tripflow.operators.lookups import create_local_df

# Two synthetic languages: the second reverses each word of the first.
FORWARD_TEXTS = [generate_text(seed, 200) for seed in range(30)]
REVERSED_TEXTS = [
    " ".join(word[::-1] for word in text.split()) for text in FORWARD_TEXTS
]


def create_language_documents(spark, cases):
    rows = ((doc_id, *case) for doc_id, case in enumerate(cases))
    return create_local_df(spark, rows, "doc_id bigint, lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    cases = [("fw", text) for text in FORWARD_TEXTS] + [
        ("bw", text) for text in REVERSED_TEXTS
    ]
    ignored = [
        ("fw", "spam " * 9000),
        ("rare", generate_text(0, 50)),
        (None, generate_text(0, 2000)),
    ]
    return language_profiles(create_language_documents(spark, cases + ignored))


def test_base_counts_match_sql(spark, medium_dir, corpus_dir, assert_matches_sql):
    ngram = "a b c d e "
    boundary_texts = [
        " ".join(map(str, range(n_filler_words))) + " " + ngram * 2
        for n_filler_words in (39, 40)
    ]
    boundary_texts += [generate_text(0, 9), generate_text(0, 10)]
    repetitive_texts = ["a " * 5, "a " * 6, ngram, ngram, ngram + ngram.upper()]
    for data_dir in (
        medium_dir,
        corpus_dir(
            [*EDGE_CASE_TEXTS, *boundary_texts, *repetitive_texts, "x\n \n \nx\nx \nx"]
        ),
    ):
        result_df = queries.quality_verdicts(spark, data_dir)
        assert_matches_sql(result_df, data_dir, queries_sql.BASE_QUALITY_COUNTS)
        assert result_df.where("kept AND base_failed").isEmpty()


def test_jensen_shannon_distance_matches_known_values():
    actual = jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [2, 2], [0, 0]]), np.array([1.0, 0])
    )
    np.testing.assert_allclose(
        actual, [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), np.nan]
    )


def test_profile_contains_exact_counts_from_valid_documents(profiles):
    profiles_by_lang = collect_by_key(profiles, "lang")
    assert profiles_by_lang.keys() == {"fw", "bw"}
    counts = Counter(word.strip(".") for text in FORWARD_TEXTS for word in text.split())
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:40]
    profile_counts = dict(
        zip(
            profiles_by_lang["fw"]["common_words"],
            profiles_by_lang["fw"]["word_counts"],
            strict=True,
        )
    )
    assert profile_counts == {word: counts[word] for word in top_words}
    assert profiles_by_lang["fw"]["n_words"] == counts.total()
    assert sum(profiles_by_lang["fw"]["class_counts"]) == sum(map(len, FORWARD_TEXTS))


def test_rejects_documents_that_diverge_from_language_profile(spark, profiles):
    text = generate_text(99, 300)
    cases = {
        ("fw", text): True,
        ("bw", text): False,
        ("fw", text.upper()): False,
        ("fw", text.replace(" ", "### ")): False,
        (
            "fw",
            " ".join(f"{word}s" for word in text.split() if word not in COMMON_WORDS),
        ): False,
        ("fw", generate_text(99, 12).upper()): True,
        ("bw", generate_text(99, 39)): True,
    }
    quality_df = evaluate_quality(create_language_documents(spark, cases), profiles)
    assert collect_ordered_column(quality_df, "kept") == list(cases.values())


def test_unknown_language_falls_back_to_nearest_profile(spark, profiles):
    cases = [
        (None, REVERSED_TEXTS[0]),
        ("rare", FORWARD_TEXTS[0]),
        (None, FORWARD_TEXTS[0].upper()),
    ]
    docs = create_language_documents(spark, cases)
    quality_df = evaluate_quality(docs, profiles)
    assert collect_ordered_column(quality_df, "profile_lang") == ["bw", "fw", "fw"]
    assert collect_ordered_column(quality_df, "kept") == [True, True, False]
    assert (
        collect_ordered_column(evaluate_quality(docs, profiles.limit(0)), "kept")
        == [True] * 3
    )


@pytest.mark.parametrize("broadcast_rows", [1, lookups.MAX_BROADCAST_ROWS])
def test_uses_matching_profile_with_many_languages(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    cases = [(f"l{n % 600}", generate_text(n, 60 + n % 7)) for n in range(1200)]
    docs = create_language_documents(
        spark, [*cases, ("l0", None), ("unknown", ""), (None, None)]
    )
    docs = docs.withColumns(dict.fromkeys(("key", "row", "_salt"), F.lit("mine")))
    profiles = language_profiles(docs, min_words=50)
    quality_df = evaluate_quality(docs, profiles)
    assert (
        collect_ordered_column(quality_df, "profile_lang")
        == [lang for lang, _ in cases] + [None] * 3
    )
    all_broadcast_df = evaluate_quality(docs, profiles, main_languages=600)
    assert sorted(quality_df.collect()) == sorted(all_broadcast_df.collect())


def test_predictions_match_quality_labels(spark, medium_dir):
    labels = queries.read(spark, medium_dir, "labels")
    quality_df = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    retention_rates = (
        quality_df.join(labels, "doc_id").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
