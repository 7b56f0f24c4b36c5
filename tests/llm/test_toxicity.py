import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tripflow.llm import queries
from tripflow.llm.sentence_labels import derive_sentence_labels
from tripflow.llm.string_kernel import KernelMachine, SubsequenceKernel
from tripflow.llm.toxicity import score_toxicity, train_toxicity
from tripflow.operators.lookups import create_local_df

# These insults and the surrounding texts are synthetic test data.
INSULTS = ["dunderhead", "nincompoop", "blockhead", "halfwit"]
KERNEL = SubsequenceKernel()


def make_toxic_text(seed: int, insults: list[str], num_words: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_training_texts() -> list[str]:
    """Generate a training corpus in which every third text is toxic."""
    insult_counts = (0 if seed % 3 else 1 + seed % 2 for seed in range(240))
    sampled_insults = (
        random.Random(seed).sample(INSULTS, count)
        for seed, count in enumerate(insult_counts)
    )
    return [
        make_toxic_text(seed, insults, 20 + seed)
        for seed, insults in enumerate(sampled_insults)
    ]


LABELS = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_local_df(spark, LABELS, "doc_id bigint, toxic int")
    return train_toxicity(
        create_numbered_documents(spark, make_training_texts()), labels_df
    )


def compute_subsequence_features(word: str) -> Counter:
    symbols = ["start", *word, "end"]
    weights = Counter()
    for length in KERNEL.lengths:
        for indices in combinations(range(len(symbols)), length):
            if (skips := indices[-1] - indices[0] + 1 - length) <= KERNEL.max_skips:
                weights[tuple(symbols[i] for i in indices)] += KERNEL.decay**skips
    norm = math.hypot(*weights.values())
    return Counter({key: value / norm for key, value in weights.items()})


def test_kernel_matches_brute_force_subsequence_enumeration():
    words = [
        "halfwit",
        "halfxwit",
        "hlfwit",
        "aaaaaaa",
        "banana",
        "ananas",
        "öä",
        "a",
        "",
    ]
    vectors = [compute_subsequence_features(word) for word in words]
    expected = [
        [sum(left[key] * right[key] for key in left) for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(
        KERNEL.gram(pa.array(words), pa.array(words)), expected, atol=1e-12
    )
    coefficients = np.arange(len(words)) - 3.0
    machine = KernelMachine.of(KERNEL, pa.array(words), coefficients, 0.5)
    np.testing.assert_allclose(
        machine.margins(pa.array(words)), expected @ coefficients + 0.5
    )


def test_toxic_sentence_labels_identify_sentences_with_insults(spark):
    rows = [(text, toxic) for text, (_, toxic) in zip(make_training_texts(), LABELS)]
    sentences = derive_sentence_labels(
        create_local_df(spark, rows, "text string, toxic int")
    ).collect()
    confusion = Counter(
        (toxic, any(word in text for word in INSULTS)) for text, toxic in sentences
    )
    assert (
        confusion[1, True] >= 80
        and confusion[0, True] == 0
        and confusion[1, False] < confusion[1, True]
    )


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = ["NINCOMPOOP!", "dunderxhead", "blockheead", "nincmpoop"]
    obfuscated += ["h.a.l.f.w.i.t", "h a l f w i t"]
    toxic_texts = [
        make_toxic_text(500 + n, [insult]) for n, insult in enumerate(obfuscated)
    ]
    toxic_texts.append(f"{generate_text(0, 20_000)} halfwit blockhead")
    clean_texts = [generate_text(seed, 100) for seed in range(600, 700)]
    scored_df = score_toxicity(
        create_numbered_documents(spark, toxic_texts + clean_texts), model
    )
    assert collect_ordered_column(scored_df, "predicted") == [1] * len(toxic_texts) + [
        0
    ] * len(clean_texts)


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs_df = create_numbered_documents(spark, make_training_texts()[:20])
    model = train_toxicity(docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"))
    assert set(collect_ordered_column(score_toxicity(docs_df, model), "predicted")) == {
        0
    }


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir):
    data_dir = corpus_dir(make_training_texts(), labels=LABELS)
    baseline = sorted(queries.toxicity_scores(spark, data_dir).collect())
    flipped_labels = [
        (doc_id, toxic ^ baseline[doc_id].held_out) for doc_id, toxic in LABELS
    ]
    rescored_df = queries.toxicity_scores(
        spark, corpus_dir(make_training_texts(), labels=flipped_labels)
    )
    assert flipped_labels != LABELS and sorted(rescored_df.collect()) == baseline


def test_held_out_f1_score_exceeds_threshold(spark, medium_dir):
    labels_df = queries.read(spark, medium_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    actual = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.3)).all()
    )
    assert (
        2
        * (actual.predicted & actual.toxic).sum()
        / (actual.predicted + actual.toxic).sum()
        > 0.85
    )
