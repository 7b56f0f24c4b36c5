"""Test every operator on empty input, nulls, duplicates, very long text and column collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import collect_records
from tripflow.llm import divergence, pieces, queries, sharding, token_files, toxicity
from tripflow.llm.aligned_lines import remove_aligned_blocks
from tripflow.llm.decontamination import find_benchmark_passages
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tripflow.llm.repeated_units import remove_repeated_units
from tripflow.sources.storage import new_scratch_path

DUPLICATE_TEXT = generate_text(1, 80, 20)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, DUPLICATE_TEXT)] * 2,
    *[(51, DUPLICATE_TEXT)] * 2,
    (51, generate_text(2, 30)),
    (None, DUPLICATE_TEXT),
    (None, None),
    (-(2**63), generate_text(3, 200_000, 25)),
    (2**63 - 1, "x" * 100_000),
]
CONFLICTING_COLUMNS = "score kept ids hits removed start size shard n_words lot row part digest _salt".split()


def quality(docs):
    return divergence.evaluate_quality(docs, divergence.language_profiles(docs))


def round_trip(docs):
    model = pieces.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    return pieces.decode_pieces(pieces.encode_pieces(docs, model), model)


def stored(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    encoder = token_files.Encoder(
        queries.tokenizer_file(queries.WORD_TOKENIZER), 2, by_word=True
    )
    token_files.write_token_files(docs, path, encoder, metadata=["ids", "part"])
    return token_files.read_token_files(docs.sparkSession, path)


def toxic(docs):
    labels = docs.select(
        "doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id") % 2).alias("toxic")
    )
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))


def leaks(docs):
    benchmark = docs.filter("doc_id IS NULL OR doc_id = 50").selectExpr(
        "doc_id AS item_id", "text"
    )
    return find_benchmark_passages(docs, benchmark)


def sharded(docs):
    edges_df = sharding.link_by_value(docs, F.md5("text"))
    return sharding.assign_shards(
        docs.withColumn("size", F.length("text")), edges_df, 3
    )


def scored(docs):
    return score_pseudo_likelihood(docs, train_masked_model(docs))


# Each entry is (operator, expected values for a null text, expected values for a null doc_id).
OPERATORS = [
    (
        scored,
        {"n_tokens": 0, "log_likelihood": 0, "pseudo_perplexity": None},
        {"n_tokens": 80},
    ),
    (quality, {"n_words": 0, "kept": False, "word_distance": None}, {"kept": True}),
    (
        near_duplicate_groups,
        {"n_shingles": 0, "kept": True},
        {"component_id": None, "kept": True},
    ),
    (round_trip, {"ids": [2], "decoded": ""}, {"decoded": DUPLICATE_TEXT}),
    (stored, {"ids": [2], "metadata": {"ids": "mine", "part": "mine"}}, {"start": 0}),
    (toxic, {"score": 0, "predicted": 0}, {"text": DUPLICATE_TEXT}),
    (leaks, {"n_words": 0, "n_hit": 0, "hits": []}, {"n_hit": 80, "item_ids": ["50"]}),
    (sharded, {"size": None}, {"text": DUPLICATE_TEXT}),
    (
        remove_repeated_units,
        {"text": None, "removed": []},
        {"text": DUPLICATE_TEXT, "removed_chars": 0},
    ),
    (
        remove_aligned_blocks,
        {"text": None, "removed": []},
        {"text": DUPLICATE_TEXT, "removed_chars": 0},
    ),
]
NAMES = [operator.__name__ for operator, _, _ in OPERATORS]


def with_extra_columns(docs):
    lang = F.when(F.col("doc_id") < 0, "xx")
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    return docs.withColumns({"lang": lang, "odd.`name": lang} | conflicting_columns)


@pytest.mark.parametrize("operator, for_null, without_id", OPERATORS, ids=NAMES)
def test_returns_one_result_per_edge_case_row(spark, operator, for_null, without_id):
    result_df = operator(with_extra_columns(create_documents(spark, ROWS)))
    assert len(set(result_df.columns)) == len(result_df.columns)
    records = collect_records(result_df)
    assert Counter(row["doc_id"] for row in records) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for doc_id, expected in ((0, for_null), (None, without_id)):
        assert any(row | expected == row for row in records if row["doc_id"] == doc_id)
    if "text" in result_df.columns:
        assert {row["digest"] for row in records} == {"mine"}


@pytest.mark.parametrize(
    "operator", [operator for operator, _, _ in OPERATORS], ids=NAMES
)
def test_empty_input_returns_empty_result(spark, operator):
    assert (
        collect_records(operator(with_extra_columns(create_documents(spark, [])))) == []
    )


@pytest.mark.parametrize("operator", [remove_repeated_units, remove_aligned_blocks])
def test_texts_with_same_id_are_deduplicated_independently(spark, operator):
    actual = (
        operator(create_documents(spark, ROWS[10:15]))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == [
        (50, DUPLICATE_TEXT),
        (50, DUPLICATE_TEXT),
        (51, ""),
        (51, ""),
        (51, generate_text(2, 30)),
    ]
