"""Score documents by pseudo-log-likelihood under a masked language model."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, map_slices, whole_text
from tripflow.llm.window_network import NetworkShape, WindowNetwork
from tripflow.llm.words import Words, hash_strings, lengths_to_offsets
from tripflow.sources.storage import materialize

TOKEN_BATCH_SIZE = 16_384
# Tasks emit parameter updates in chunks of this size, which are averaged in parallel.
PARAMETER_CHUNK_SIZE = 1024
# Pseudocount given to a word not seen in training, within its hash bucket.
UNSEEN_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Each of the ``passes`` epochs reads every document and masks a new random ``mask_rate``
    fraction of its tokens.
    """

    shape: NetworkShape = NetworkShape()
    passes: int = 2
    mask_rate: float = 0.075
    batch_tokens: int = 1024
    learning_rate: float = 0.05
    seed: int = 1


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model with one token per frequent word and hash buckets for the rest.

    With a single unknown-word token, gibberish would score as the most predictable text. Words in
    a bucket split its probability in proportion to ``word_counts``, a distributed table of all
    words. ``unseen_log_shares`` is the log of each token's share assigned to an unseen word.
    """

    frequent_words: pd.Index
    network: WindowNetwork
    unseen_log_shares: np.ndarray
    word_counts: DataFrame | None

    def for_tasks(self) -> "MaskedModel":
        return replace(self, word_counts=None)

    def tokenize(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids with padding around each text, and the non-padding positions."""
        shape = self.network.shape
        hashes = hash_strings(words.distinct).view(np.int64)
        ranks = self.frequent_words.get_indexer(hashes)
        tokens = np.where(
            ranks >= 0, ranks, shape.tokens - 1 - hashes % _num_hashed_tokens(shape)
        )
        return words.padded(tokens.astype(np.int32), shape.reach, shape.tokens)

    def windows(
        self, tokens: np.ndarray, positions: np.ndarray, batch_size: int
    ) -> Iterator[tuple]:
        """Yield (contexts, targets) batches. Each context window excludes its target token."""
        radius = self.network.shape.reach
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)
        for start in range(0, len(positions), batch_size):
            masked = positions[start : start + batch_size]
            yield tokens[masked[:, None] + context_offsets], tokens[masked]


def _num_hashed_tokens(shape: NetworkShape) -> int:
    return shape.tokens // 2


def _initialize_model(texts: DataFrame, settings: TrainingSettings) -> MaskedModel:
    """Build the vocabulary and initialise the output biases from corpus word counts."""

    def count_words(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            words = Words.split(batch["text"])
            yield [
                hash_strings(words.distinct).view(np.int64),
                np.bincount(words.codes),
            ]

    shape = settings.shape
    num_buckets = _num_hashed_tokens(settings.shape)
    counts = map_slices(texts, count_words, "word bigint, n bigint")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    top_words = (
        counts.orderBy(F.desc("n"), "word").limit(shape.tokens - num_buckets).collect()
    )
    token_counts = np.zeros(shape.tokens)
    for bucket, n in (
        counts.groupBy(F.pmod("word", F.lit(num_buckets))).sum("n").collect()
    ):
        token_counts[-1 - bucket] = n
    for rank, (word, n) in enumerate(top_words):
        token_counts[rank] = n
        token_counts[-1 - word % num_buckets] -= n
    network = WindowNetwork.untrained(shape, token_counts, settings.seed)
    unseen_log_shares = np.log(UNSEEN_PSEUDOCOUNT / (token_counts + UNSEEN_PSEUDOCOUNT))
    unseen_log_shares[:-num_buckets] = 0
    frequent_words = pd.Index([word for word, _ in top_words], dtype=np.int64)
    return MaskedModel(frequent_words, network, unseen_log_shares, counts)


def _average_updates(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average the task updates for one parameter chunk, weighted by training token count."""
    weighted_sum, total_tokens = 0, 0
    for batch in batches:
        weights = batch["tokens"].to_numpy()
        weighted_sum += weights @ batch["change"].flatten().to_numpy().reshape(
            len(batch), -1
        )
        total_tokens += weights.sum()
    yield pa.record_batch(
        {"chunk": [key[0].as_py()], "change": [weighted_sum / total_tokens]}
    )


def _train_epoch(
    texts: DataFrame, model: MaskedModel, settings: TrainingSettings, epoch: int
) -> MaskedModel:
    """Train a copy of the network on each partition, then average the parameter updates."""

    def train_partition(batches: Iterator[pa.RecordBatch]):
        rng = np.random.default_rng(
            [settings.seed, epoch, TaskContext.get().partitionId()]
        )
        parameters = model.network.parameters.copy()
        network = WindowNetwork(settings.shape, parameters)
        grad_sq_sum = np.float32(1)
        num_masked = 0
        for batch in batches:
            tokens, positions = model.tokenize(Words.split(batch["text"]))
            masked = rng.permutation(
                positions[rng.random(len(positions)) < settings.mask_rate]
            )
            num_masked += len(masked)
            for contexts, targets in model.windows(
                tokens, masked, settings.batch_tokens
            ):
                # Use AdaGrad so that the weights of rare tokens can be learned from few examples.
                grad = network.gradient(contexts, targets)
                grad_sq_sum += grad * grad
                grad /= np.sqrt(grad_sq_sum)
                parameters -= settings.learning_rate * grad
        if num_masked:
            bounds = np.append(
                np.arange(0, len(parameters), PARAMETER_CHUNK_SIZE), len(parameters)
            )
            updates = pa.ListArray.from_arrays(
                bounds, parameters - model.network.parameters
            )
            yield [np.arange(len(updates)), np.full(len(updates), num_masked), updates]

    averaged = (
        map_slices(
            texts, train_partition, "chunk bigint, tokens bigint, change array<float>"
        )
        .groupBy("chunk")
        .applyInArrow(_average_updates, "chunk bigint, change array<double>")
        .toArrow()
    )
    if not averaged.num_rows:
        return model
    update = averaged.sort_by("chunk")["change"].combine_chunks().flatten().to_numpy()
    parameters = model.network.parameters + update.astype(np.float32)
    return replace(model, network=WindowNetwork(settings.shape, parameters))


def train_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Fit the vocabulary and network on all documents, collecting only parameters to the driver.

    Training is deterministic for the same input and partitioning, up to rounding. A corpus with
    no words yields a uniform distribution over tokens.
    """
    texts = docs.select(whole_text().alias("text"))
    model = _initialize_model(texts, settings)
    for epoch in range(settings.passes):
        trained = _train_epoch(texts, model.for_tasks(), settings, epoch)
        model = replace(model, network=trained.network)
    return model


def _compute_hashed_word_log_ratios(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute the mean log-likelihood ratio of hashed words to unseen words for each ``key``.

    The mean is used because, unlike a sum, it is unaffected by duplicate rows.
    """
    frequent_words = model.frequent_words

    def extract_hashed_words(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            words = Words.split(batch["text"])
            hashes = hash_strings(words.distinct).view(np.int64)
            is_hashed = (frequent_words.get_indexer(hashes) < 0)[words.codes]
            bounds = lengths_to_offsets(is_hashed)[words.offsets]
            yield [
                batch["key"],
                pa.ListArray.from_arrays(bounds, hashes[words.codes[is_hashed]]),
            ]

    return (
        map_slices(texts, extract_hashed_words, "key bigint, words array<bigint>")
        .select("key", F.explode("words").alias("word"))
        .join(model.word_counts, "word", "left")
        .groupBy("key")
        .agg(
            F.avg(F.coalesce(F.log(F.col("n") / UNSEEN_PSEUDOCOUNT), F.lit(0.0))).alias(
                "gain"
            )
        )
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` (lower for typical text).

    Each token is masked in turn and the resulting log-probabilities are summed per text.
    ``word_log_likelihood`` and ``word_perplexity`` are the word-level equivalents: a hashed word
    gets only its share of its bucket's probability, which distinguishes rare words from unseen
    ones. Null text or text with no words has 0 tokens, log-likelihoods of 0 and null perplexities.
    Rows are scored independently.
    """
    task_model = model.for_tasks()

    def score_batch(texts: pa.Array) -> list:
        words = Words.split(texts)
        tokens, positions = task_model.tokenize(words)
        windows = task_model.windows(tokens, positions, TOKEN_BATCH_SIZE)
        targets = tokens[positions]
        log_probs = np.concatenate(
            [[], *(task_model.network.log_probabilities(*w) for w in windows)]
        )
        log_likelihoods = (
            np.bincount(words.owners, values, len(texts)).astype(float)
            for values in (log_probs, log_probs + task_model.unseen_log_shares[targets])
        )
        return [
            words.counts,
            *log_likelihoods,
            words.totals(targets >= len(task_model.frequent_words)),
        ]

    prefixes = ("key", "if_unseen", "hashed", "gain")
    key_col, baseline_col, num_hashed_col, log_ratio_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in prefixes
    )
    keyed_docs = docs.withColumn(key_col, F.xxhash64("doc_id", whole_text()))
    texts = keyed_docs.select(F.col(key_col).alias("key"), whole_text().alias("text"))
    schema = f"n_tokens bigint, log_likelihood double, {baseline_col} double, {num_hashed_col} bigint"
    total_log_ratio = F.coalesce(
        F.col(num_hashed_col) * F.col(log_ratio_col), F.lit(0.0)
    )
    return (
        add_columns(keyed_docs, whole_text(), score_batch, schema)
        .join(
            _compute_hashed_word_log_ratios(texts, model).toDF(key_col, log_ratio_col),
            key_col,
            "left",
        )
        .withColumn(
            "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )
        .withColumn("word_log_likelihood", F.col(baseline_col) + total_log_ratio)
        .withColumn(
            "word_perplexity", F.exp(-F.try_divide("word_log_likelihood", "n_tokens"))
        )
        .drop(key_col, baseline_col, num_hashed_col, log_ratio_col)
    )
