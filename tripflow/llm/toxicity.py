"""Score toxicity with a string-kernel support vector machine trained on labelled sentences.

A sentence is scored by its most toxic word, so training is multiple-instance learning: all words in
a clean sentence are clean, and a toxic sentence is represented by its highest-margin word. Platt
scaling then converts a document's highest margins into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, whole_text
from tripflow.llm.sentence_labels import derive_sentence_labels
from tripflow.llm.string_kernel import KernelMachine, SubsequenceKernel, fit_svm
from tripflow.llm.words import WordCache, Words
from tripflow.sources.storage import materialize

THRESHOLD = 0.3
# Longer words are scored in overlapping chunks of this many letters.
MAX_WORD_LETTERS = 24
MIN_SPELLED_LETTERS = 4
# Features in ``evidence``: the margins of the top three distinct words, clipped to this range,
# log1p of the positive-margin and total word counts, and an intercept term.
WORST_WORDS, MARGIN_RANGE = 3, (-0.9, 1.0)
# Without calibration, the score depends only on the highest word margin.
DEFAULT_CALIBRATION = (3.0, 0.0, 0.0, 0.0, 0.0, 0.0)
CALIBRATION_STEPS = 200
# Number of hash buckets (a prime) used to count subsequences for the initial margin estimate.
INITIAL_MARGIN_BUCKETS = 4_194_301


@dataclass(frozen=True)
class FitSettings:
    """Training sample limits and SVM hyperparameters.

    At most ``max_documents`` labelled documents and ``max_toxic_sentences`` are sampled by hash.
    The ``max_clean_words`` most frequent words in clean sentences are used.

    Each of the ``refits`` iterations reselects the top word of each toxic sentence, adds the
    ``hard_words`` highest-margin clean words as hard negatives, and picks the Nystroem
    ``landmarks`` from both sets. The ``disguised_words`` most frequent toxic words are augmented
    with single-character insertions and deletions.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_documents: int = 8000
    max_toxic_sentences: int = 10_000
    max_clean_words: int = 150_000
    landmarks: int = 600
    hard_words: int = 600
    disguised_words: int = 40
    refits: int = 3
    toxic_cost: float = 2.0
    clean_cost: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION


def _normalize_to_letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return short words and overlapping chunks of long words, with their source word indices."""
    is_long = pc.utf8_length(words).to_numpy() > MAX_WORD_LETTERS
    word_ids = np.flatnonzero(~is_long).tolist()
    long_chunks = []
    stride = MAX_WORD_LETTERS // 2
    for word_id, word in zip(
        np.flatnonzero(is_long), words.filter(is_long).to_pylist()
    ):
        word_chunks = {
            word[n : n + MAX_WORD_LETTERS] for n in range(0, len(word) - stride, stride)
        }
        long_chunks += sorted(word_chunks)
        word_ids += [word_id] * len(word_chunks)
    chunks = pa.concat_arrays(
        [words.filter(~is_long), pa.array(long_chunks, words.type)]
    )
    return chunks, np.array(word_ids, np.int64)


def _collect_word_instances(
    sentences: DataFrame, settings: FitSettings
) -> tuple[pa.Array, pd.DataFrame, np.ndarray]:
    """Return the vocabulary, toxic (``sentence``, ``word``) pairs and per-word clean counts."""
    labelled = sentences.select(
        F.col("toxic").cast("int"), whole_text().alias("text")
    ).distinct()
    hash_ordered = labelled.where("toxic = 1").orderBy(F.xxhash64("text"))
    toxic = hash_ordered.limit(settings.max_toxic_sentences)
    normalized = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    tokens = F.regexp_extract_all(normalized, F.lit(rf"\S{{1,{MAX_WORD_LETTERS}}}"), 0)
    clean_words = labelled.where("toxic = 0").select(
        F.explode(F.array_distinct(tokens)).alias("word")
    )
    ranked = (
        clean_words.groupBy("word").count().orderBy(F.desc("count"), F.xxhash64("word"))
    )
    clean = ranked.limit(settings.max_clean_words).toArrow()

    words = Words.split(toxic.toArrow()["text"].combine_chunks())
    chunks, word_ids = _split_long_words(_normalize_to_letters(words.distinct))
    encoded = pa.concat_arrays(
        [chunks, clean["word"].combine_chunks()]
    ).dictionary_encode()
    toxic_vocab_ids, clean_vocab_ids = np.split(
        encoded.indices.to_numpy(), [len(chunks)]
    )
    vocab_lookup = pd.DataFrame({"code": word_ids, "word": toxic_vocab_ids})
    occurrences = pd.DataFrame({"sentence": words.owners, "code": words.codes}).merge(
        vocab_lookup, on="code"
    )
    clean_counts = np.bincount(
        clean_vocab_ids, clean["count"].to_numpy(), len(encoded.dictionary)
    )
    return (
        encoded.dictionary,
        occurrences[["sentence", "word"]].drop_duplicates(),
        clean_counts,
    )


def _estimate_initial_margins(
    kernel: SubsequenceKernel, words: pa.Array, toxic_counts, clean_counts
) -> np.ndarray:
    """Estimate initial margins from each subsequence's share of occurrences in toxic sentences."""
    toxic, clean = np.zeros((2, INITIAL_MARGIN_BUCKETS), np.float32)
    for word_ids, keys, _ in kernel.features(words):
        np.add.at(
            toxic,
            keys % INITIAL_MARGIN_BUCKETS,
            toxic_counts[word_ids].astype(np.float32),
        )
        np.add.at(
            clean,
            keys % INITIAL_MARGIN_BUCKETS,
            clean_counts[word_ids].astype(np.float32),
        )
    toxic_ratios = toxic / (toxic + clean + 2)
    margins = np.zeros(len(words))
    for word_ids, keys, values in kernel.features(words):
        np.add.at(
            margins, word_ids, values * toxic_ratios[keys % INITIAL_MARGIN_BUCKETS]
        )
    return margins


def _refit_svm(
    words: pa.Array, positives: pd.Series, negatives: pd.Series, settings: FitSettings
) -> KernelMachine:
    """Fit the SVM on toxic ``positives`` and clean ``negatives``, both counts indexed by word id."""
    top_toxic = words.take(
        positives[positives > 2].index[: settings.disguised_words].to_numpy()
    ).to_pylist()
    augmented = [
        f"{word[:n]}*{word[n:]}" for word in top_toxic for n in range(1, len(word))
    ]
    augmented += [
        word[:n] + word[n + 1 :] for word in top_toxic for n in range(3, len(word) - 3)
    ]
    toxic = pa.concat_arrays(
        [words.take(positives.index.to_numpy()), pa.array(augmented, words.type)]
    )
    toxic_costs = settings.toxic_cost * np.sqrt(
        np.append(positives, np.ones(len(augmented)))
    )
    landmarks = pd.unique(
        np.concatenate([positives.index[: settings.landmarks // 2], negatives.index])
    )
    return fit_svm(
        settings.kernel,
        pa.concat_arrays([toxic, words.take(negatives.index.to_numpy())]),
        np.repeat([1, -1], [len(toxic), len(negatives)]),
        np.concatenate([toxic_costs, settings.clean_cost * np.sqrt(negatives)]),
        words.take(landmarks[: settings.landmarks]),
    )


def fit_on_sentences(
    sentences: DataFrame, settings: FitSettings = FitSettings()
) -> KernelMachine:
    """Fit the SVM on ``sentences`` (``text``, ``toxic`` 0 or 1).

    If either class has no words, the model classifies every word as clean.
    """
    words, candidates, clean_counts = _collect_word_instances(sentences, settings)
    toxic_counts = np.bincount(candidates.word, minlength=len(words))
    svm = KernelMachine.of(settings.kernel, words[:0], np.zeros(0), -1)
    if not toxic_counts.any() or not clean_counts.any():
        return svm

    margins = _estimate_initial_margins(
        settings.kernel, words, toxic_counts, clean_counts
    )
    clean_ids = np.flatnonzero(clean_counts)
    negative_ids = clean_ids[:: len(clean_ids) // settings.hard_words + 1]
    for _ in range(settings.refits):
        ranked = candidates.iloc[np.argsort(-margins[candidates.word], kind="stable")]
        positives = ranked.drop_duplicates("sentence").word.value_counts()
        hard_negative_ids = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[: settings.hard_words]
        ]
        negative_ids = pd.unique(np.concatenate([hard_negative_ids, negative_ids]))
        svm = _refit_svm(
            words,
            positives,
            pd.Series(clean_counts[negative_ids], negative_ids),
            settings,
        )
        margins = svm.margins(words)
    return svm


def _join_spelled_out_words(
    words: Words, normalized: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Join runs of single letters, such as "f o o l", and return them with their text indices."""
    letter_positions = np.flatnonzero(
        (pc.utf8_length(normalized).to_numpy() == 1)[words.codes]
    )
    text_ids = np.searchsorted(words.offsets, letter_positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(letter_positions + text_ids, prepend=-2) > 1)
    bounds = np.append(run_starts, len(letter_positions))
    runs = pa.ListArray.from_arrays(
        bounds, normalized.take(words.codes[letter_positions]).cast(pa.string())
    )
    is_spelled = np.diff(bounds) >= MIN_SPELLED_LETTERS
    joined = pc.binary_join(runs.filter(is_spelled), "")
    return joined.cast(normalized.type), text_ids[run_starts[is_spelled]]


def _with_evidence(docs: DataFrame, svm: KernelMachine) -> DataFrame:
    def score_words(words: pa.Array) -> pa.Array:
        (chunks, word_ids), margins = _split_long_words(words), np.full(
            len(words), -np.inf
        )
        np.maximum.at(margins, word_ids, svm.margins(chunks))
        return pa.array(np.clip(margins, *MARGIN_RANGE))

    get_margins = WordCache(score_words)

    def extract_features(texts: pa.Array) -> list:
        words = Words.split(texts)
        normalized = _normalize_to_letters(words.distinct)
        spelled_words, spelled_text_ids = _join_spelled_out_words(words, normalized)
        encoded = pa.concat_arrays([normalized, spelled_words]).dictionary_encode()
        margins = get_margins(encoded.dictionary).to_numpy()
        vocab_ids = encoded.indices.to_numpy()
        vocab_ids = np.concatenate(
            [vocab_ids[words.codes], vocab_ids[len(normalized) :]]
        )
        above_min = margins[vocab_ids] > MARGIN_RANGE[0]
        vocab_ids = vocab_ids[above_min]
        text_ids = np.concatenate([words.owners, spelled_text_ids])[above_min]
        candidates = pd.DataFrame(
            {"owner": text_ids, "form": vocab_ids, "margin": margins[vocab_ids]}
        )

        ranked = candidates.drop_duplicates(["owner", "form"]).sort_values(
            "margin", ascending=False
        )
        ranked = ranked.groupby("owner").head(WORST_WORDS)
        top_margins = np.full((len(texts), WORST_WORDS), MARGIN_RANGE[0])
        top_margins[ranked.owner, ranked.groupby("owner").cumcount()] = ranked.margin
        toxic_counts = np.bincount(
            text_ids[candidates.margin > 0], minlength=len(texts)
        )
        features = np.column_stack(
            [top_margins, *np.log1p([toxic_counts, words.counts]), np.ones(len(texts))]
        )
        return [
            pa.FixedSizeListArray.from_arrays(
                features.ravel(), len(DEFAULT_CALIBRATION)
            )
        ]

    return add_columns(docs, whole_text(), extract_features, "evidence array<double>")


def _fit_calibration(labelled: DataFrame, svm: KernelMachine) -> tuple[float, ...]:
    """Fit a logistic regression on ``evidence``, regularized towards ``DEFAULT_CALIBRATION``."""
    sample = sorted(_with_evidence(labelled, svm).select("evidence", "toxic").collect())
    if len({row.toxic for row in sample}) < 2:
        return DEFAULT_CALIBRATION
    features, labels = map(np.array, zip(*sample))
    weights = np.zeros(len(DEFAULT_CALIBRATION))
    for _ in range(CALIBRATION_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = np.eye(len(weights)) + (features.T * probs * (1 - probs)) @ features
        gradient = features.T @ (probs - labels) + weights - DEFAULT_CALIBRATION
        weights -= np.linalg.solve(hessian, gradient) / 2
    return tuple(weights.tolist())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
) -> ToxicityModel:
    """Train a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Documents are sampled by a hash of their id, which also bounds the broadcast size. Null labels
    are ignored, and conflicting labels resolve to toxic. If either class has no examples, the
    model classifies every text as clean.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    labelled = materialize(
        texts.select(whole_text().alias("text"), "toxic"), "labelled"
    )
    svm = fit_on_sentences(derive_sentence_labels(labelled), settings)
    return ToxicityModel(svm, _fit_calibration(labelled, svm))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``evidence``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored independently, using only its full text. Case and non-letter characters are
    ignored, words spelled out with spaces are joined, and the kernel tolerates letter insertions
    and deletions. A text that is null or has no words scores 0.
    """
    logit = sum(
        F.get("evidence", n) * weight for n, weight in enumerate(model.calibration)
    )
    has_words = F.get("evidence", WORST_WORDS + 1) > 0
    score = F.when(has_words, (1 + F.tanh(logit / 2)) / 2).otherwise(0.0)
    prediction_cols = {"score": score, "predicted": (score >= threshold).cast("int")}
    return _with_evidence(docs, model.machine).withColumns(prediction_cols)
