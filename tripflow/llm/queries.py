"""Queries that apply each operator to the full ``documents`` table in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). ``TOKENIZER_DIR`` points to the directory of tokenizer files.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    divergence,
    pieces,
    pseudo_likelihood,
    sharding,
    token_files,
    toxicity,
)
from tripflow.llm.aligned_lines import remove_aligned_blocks
from tripflow.llm.batches import add_columns
from tripflow.llm.decontamination import find_benchmark_passages
from tripflow.llm.minhash import MinHash
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.repeated_units import remove_repeated_units
from tripflow.llm.words import lengths_to_offsets
from tripflow.sources.storage import materialize, new_scratch_path
from tripflow.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40
# Per-document overhead in a shard, in addition to the text.
RECORD_BYTES = 16


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that has fewer partitions than cores. Larger tables are not shuffled."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if docs.rdd.getNumPartitions() < cores
        else docs
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def tokenizer_file(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on labelled documents, excluding the held-out set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), labels)


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the same corpus."""
    docs = _read_documents(spark, data_dir)
    model = pseudo_likelihood.train_masked_model(docs)
    return pseudo_likelihood.score_pseudo_likelihood(docs, model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, divergence from its language profile and keep flag."""
    docs = _read_documents(spark, data_dir, "lang")
    return divergence.evaluate_quality(docs, divergence.language_profiles(docs)).drop(
        "text", "lang"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at a shingle Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(threshold=0.85)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    model = pieces.PieceModel(tokenizer_file(PIECE_MODEL))
    return pieces.encode_pieces(
        _read_documents(spark, data_dir), model, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _compute_checksums(lists: pa.ListArray) -> list:
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(lists.value_lengths())
    return [[zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]]


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset and checksum."""
    path = new_scratch_path(spark, "token-files")
    encoder = token_files.Encoder(tokenizer_file(WORD_TOKENIZER), END_ID, by_word=True)
    token_files.write_token_files(read(spark, data_dir, "documents"), path, encoder)
    stored_tokens = token_files.read_token_files(spark, path)
    with_checksums = add_columns(
        stored_tokens, F.col("ids"), _compute_checksums, "ids_crc32 bigint"
    )
    return with_checksums.select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = _read_documents(spark, data_dir)
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    content = F.coalesce("text", F.lit(""))
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + RECORD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    doc_metadata = materialize(doc_metadata, "sizes")
    edges = sharding.link_by_value(doc_metadata, F.col("digest"))
    return sharding.assign_shards(doc_metadata.drop("digest"), edges, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_units(_read_documents(spark, data_dir))


def without_aligned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document and report the removed spans."""
    return remove_aligned_blocks(_read_documents(spark, data_dir))
