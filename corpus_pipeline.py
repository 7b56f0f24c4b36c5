"""Filter toxic text, duplicates and benchmark contamination, then encode documents as token ids.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the
last preserve their input columns, regardless of name. They retain null texts, empty texts and rows
with a null id, and empty input produces empty output. Texts are evaluated without truncation.
Deduplication keeps the lowest ``doc_id``. Duplicate rows are processed identically until the third
stage deduplicates them.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import queries
from tripflow.llm.aligned_lines import remove_aligned_blocks
from tripflow.llm.batches import columns_except, named
from tripflow.llm.decontamination import find_benchmark_passages
from tripflow.llm.minhash import MinHash
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.pieces import PieceModel, encode_pieces
from tripflow.llm.toxicity import score_toxicity
from tripflow.session import build_session
from tripflow.sources.storage import materialize


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform, packing non-text columns into a struct so it cannot overwrite them."""
    passthrough_struct = F.struct(*columns_except(docs, ["text"])).alias("others")
    transformed_df = transform(
        queries.repartition_if_small(docs).select("doc_id", "text", passthrough_struct)
    )
    return transformed_df.select("text", "others.*").select(*map(named, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    model = queries.build_toxicity_model(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated from earlier documents and drop documents left blank as a result.

    Updates the ``n_chars`` column if present.
    """
    keep_condition = (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
    deduplicated_df = _apply_preserving_columns(
        docs, lambda df: remove_aligned_blocks(df).filter(keep_condition)
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group and deduplicate rows by id and text."""
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.to_json("others")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_df = drop_near_duplicates(df, MinHash(threshold=0.8))
        return deduplicated_df.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).filter("copy = 1")

    return _apply_preserving_columns(docs, deduplicate)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    benchmark = queries.read(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return find_benchmark_passages(df, benchmark).filter("n_hit = 0")

    return _apply_preserving_columns(docs, decontaminate)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and whether the text round-trips."""
    model = PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    texts_df = queries.repartition_if_small(docs.select("doc_id", "text"))
    return encode_pieces(texts_df, model, decode_again=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_copied_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new location for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
