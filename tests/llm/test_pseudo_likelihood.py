import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents,
    collect_ordered_column,
    create_numbered_documents,
)
from tripflow.llm import queries
from tripflow.llm.pseudo_likelihood import (
    TrainingSettings,
    score_pseudo_likelihood,
    train_masked_model,
)
from tripflow.llm.window_network import NetworkShape, WindowNetwork
from tripflow.llm.words import Words

SHAPE = NetworkShape(embedding=8, hidden=16, classes=8, class_size=8)


def pairs(seed: int, count: int = 60) -> str:
    """Generate synthetic text in which each key is followed by its matching value."""
    return " ".join(
        f"key{n} value{n}" for n in random.Random(seed).choices(range(10), k=count)
    )


@pytest.fixture(scope="module")
def network() -> WindowNetwork:
    n_parameters = len(
        WindowNetwork.untrained(SHAPE, np.ones(SHAPE.tokens), 0).parameters
    )
    return WindowNetwork(SHAPE, np.random.default_rng(0).normal(0, 0.5, n_parameters))


@pytest.fixture(scope="module")
def model(spark):
    settings = TrainingSettings(
        SHAPE, passes=3, mask_rate=1.0, batch_tokens=64, learning_rate=0.2
    )
    return train_masked_model(
        create_numbered_documents(spark, map(pairs, range(150))).coalesce(3), settings
    )


def test_token_probabilities_sum_to_one(network):
    contexts = np.tile([3, SHAPE.tokens, 9, 1], (SHAPE.tokens, 1))
    log_probs = network.log_probabilities(contexts, np.arange(SHAPE.tokens))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(SHAPE.tokens + 1, size=(50, 4)), rng.integers(
        SHAPE.tokens, size=50
    )
    for layer in SHAPE.layers:
        step = np.zeros_like(network.parameters)
        SHAPE.split(step)[layer][:] = rng.normal(0, 1e-6, SHAPE.layers[layer])
        score_minus, score_plus = (
            WindowNetwork(SHAPE, network.parameters + sign * step)
            .log_probabilities(*batch)
            .sum()
            for sign in (-1, 1)
        )
        assert network.gradient(*batch) @ step == pytest.approx(
            (score_minus - score_plus) / 2, rel=1e-5
        )


@pytest.mark.parametrize("place", [2, 3], ids=["from the right", "from the left"])
def test_predicts_masked_word_from_left_or_right_context(model, place):
    tokens, positions = model.tokenize(
        Words.split(pa.array(["key1 value1 key7 value7 key2 value2"]))
    )
    (window,) = model.windows(tokens, positions[[place]], 1)
    assert tokens[positions[place]] not in window[0]
    assert np.exp(model.network.log_probabilities(*window)) > 0.8


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    words = pairs(1000).split()
    texts = [
        words,
        random.Random(0).sample(words, len(words)),
        [word[::-1] for word in words],
    ]
    scored_df = score_pseudo_likelihood(
        create_numbered_documents(spark, map(" ".join, texts)), model
    )
    original, shuffled, unknown = collect_ordered_column(scored_df, "pseudo_perplexity")
    assert original < 1.5 and 20 < shuffled < unknown


def test_log_likelihood_sums_masked_word_log_probabilities(spark, model):
    texts = [pairs(1, 5), "key3", "", "value2 strange key2"]
    expected = []
    for text in texts:
        tokens, positions = model.tokenize(Words.split(pa.array([text])))
        masked_windows = (
            ([np.delete(tokens[n - 2 : n + 3], 2)], tokens[[n]]) for n in positions
        )
        expected.append(
            sum(
                model.network.log_probabilities(*window)[0] for window in masked_windows
            )
        )
    scored_df = score_pseudo_likelihood(
        create_numbered_documents(spark, texts).coalesce(1), model
    )
    assert collect_ordered_column(scored_df, "log_likelihood") == pytest.approx(
        expected, abs=1e-4
    )


def test_shared_token_probability_is_split_by_word_frequency(spark):
    # The vocabulary and the out-of-vocabulary word are synthetic test data.
    counts = {f"common{n}": 9 for n in range(32)} | {
        f"rare{n}": 1 + n % 5 for n in range(200)
    }
    corpus = create_numbered_documents(
        spark, [f"{word} " * count for word, count in counts.items()]
    )
    model = train_masked_model(corpus, TrainingSettings(SHAPE, passes=1))
    words = [*counts, "xqzzv"]
    frequencies = np.array([*counts.values(), 0])
    tokens, positions = model.tokenize(Words.split(pa.array(words)))
    ((contexts, targets),) = model.windows(tokens, positions, len(words))
    conditional_probs = np.maximum(frequencies, 0.5) / (
        np.bincount(targets, frequencies)[targets] + 0.5
    )
    conditional_probs[:32] = 1
    expected = model.network.log_probabilities(contexts, targets) + np.log(
        conditional_probs
    )
    scored_df = score_pseudo_likelihood(
        create_documents(spark, [*enumerate(words)] * 2), model
    )
    actual = np.array(collect_ordered_column(scored_df, "word_log_likelihood"))
    assert actual == pytest.approx(expected.repeat(2), abs=1e-4)
    assert actual[-1] < actual[:-2:2][targets[:-1] == targets[-1]].min()


def test_report_scores_every_word_in_corpus(spark, small_dir, sample_texts):
    scored_df = queries.pseudo_likelihood_scores(spark, small_dir)
    assert collect_ordered_column(scored_df, "n_tokens") == [
        len(text.split()) for text in sample_texts
    ]
    assert (
        np.median(collect_ordered_column(scored_df, "pseudo_perplexity"))
        < NetworkShape().tokens / 2
    )
