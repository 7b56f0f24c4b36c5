import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tests.support import collect_records
from tripflow.llm import queries
from tripflow.llm.decontamination import BenchmarkMatcher, find_benchmark_passages
from tripflow.llm.queries_sql import BENCHMARK_OVERLAP
from tripflow.operators import lookups
from tripflow.operators.lookups import create_local_df

# This question and answer are synthetic test data.
QUESTION = "Which river flows past the old mill of Ümlaut in the far north?"
ANSWER = "The slow green Brack"


def test_overlap_matches_sql_ngram_join(
    spark, medium_dir, corpus_dir, assert_matches_sql
):
    words = generate_text(0, 27).split()
    excerpts = [
        " ".join(words[n : n + size]) for n in range(19) for size in (9, 10, 11)
    ]
    items = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        " ".join(words[3:15]),
        "na " * 12,
        "two halves",
        "line",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpts,
        "x" + excerpts[1],
        "NA, " * 30,
        "na " * 9,
        "someone lines",
    ]
    for data_dir in (medium_dir, corpus_dir(texts, items)):
        assert_matches_sql(
            queries.benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP
        )


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7])
def test_finds_all_ngrams_for_each_width(width):
    rng = random.Random(width)
    items = [
        (str(n), " ".join(rng.choices("abc", k=rng.randint(3, 12)))) for n in range(9)
    ]
    words = rng.choices("abcd", k=2000)
    expected = set()
    for _, item in items:
        size = min(width, len(item.split()))
        starts = range(len(words) - size + 1)
        expected |= {
            (n, n + size) for n in starts if " ".join(words[n : n + size]) in item
        }
    matcher = BenchmarkMatcher.of(*map(pa.array, zip(*items)), width)
    ((_, ranges, _),) = matcher.scan(pa.array([" ".join(words)]))
    assert set(map(tuple, ranges)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=9), max_size=6),
    st.lists(st.text("abc", max_size=200), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_scan_matches_brute_force_search(items, texts, width):
    def to_spaced_array(strings):
        return pa.array(map(" ".join, strings), pa.string())

    ids = [str(index) for index in range(len(items))]
    ngrams = [
        (item_id, item[n : n + width])
        for item_id, item in zip(ids, items)
        for n in range(max(len(item) - width, 0) + bool(item))
    ]
    actual = BenchmarkMatcher.of(
        to_spaced_array(ids), to_spaced_array(items), width
    ).scan(to_spaced_array(texts))
    for text, (n_words, ranges, item_ids) in zip(texts, actual, strict=True):
        hits = [
            (n, *entry)
            for entry in ngrams
            for n in range(200)
            if text.startswith(entry[1], n)
        ]
        assert sorted(map(tuple, ranges)) == sorted(
            {(n, n + len(ngram)) for n, _, ngram in hits}
        )
        assert (n_words, item_ids) == (len(text), {item_id for _, item_id, _ in hits})


def test_hit_offsets_refer_to_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark = create_local_df(
        spark, [("q1", QUESTION, ANSWER), ("q2", None, "north pole")], schema
    )
    excerpt = "WHICH river -- flows\npast the old mill of Ümlaut, in the"
    text = f"🙂 é {excerpt} end? ({ANSWER.lower()})"
    result_df = find_benchmark_passages(
        create_numbered_documents(spark, [text]), benchmark, ["question", "answer"]
    )
    (row,) = collect_records(result_df)
    assert [text[hit["start"] : hit["end"]] for hit in row["hits"]] == [
        excerpt,
        ANSWER.lower(),
    ]
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (18, 15, ["q1"])


@pytest.mark.parametrize("broadcast_rows", [1, lookups.MAX_BROADCAST_ROWS])
def test_partitioned_benchmark_matches_unpartitioned_result(
    spark, small_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs, benchmark = (
        queries.read(spark, small_dir, name) for name in ("documents", "benchmark")
    )
    docs = docs.union(docs).withColumns(
        dict.fromkeys(("key", "row", "hits"), F.lit("mine"))
    )
    unpartitioned_df = find_benchmark_passages(docs, benchmark)
    partitioned_df = find_benchmark_passages(docs, benchmark, automaton_text_bytes=3000)
    assert sum(collect_ordered_column(unpartitioned_df, "n_hit")) > 0
    assert sorted(partitioned_df.collect()) == sorted(unpartitioned_df.collect())
