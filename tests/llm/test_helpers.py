import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_numbered_documents
from tripflow.llm import batches, words
from tripflow.llm.groups import with_group_aggregates
from tripflow.llm.words import WordCache, Words


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\t\n\v\x1c\xa0", max_size=12), min_size=2, max_size=6))
def test_word_split_on_sliced_array_matches_regex(texts):
    split_words = Words.split(pa.array(texts)[1:])
    actual = pa.ListArray.from_arrays(
        split_words.offsets, split_words.distinct.take(split_words.codes)
    )
    assert actual.to_pylist() == [re.findall(r"[^ \t-\r]+", text) for text in texts[1:]]


def test_slices_respect_size_limit_and_preserve_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (5, 500, 30, 30, 30, 30, 0, 90)]
    chunks = list(batches.slices([pa.array(texts), pa.array([], pa.string())]))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_cache_computes_each_word_once_until_full(monkeypatch):
    cache_misses = []
    cache = WordCache(
        lambda new_words: cache_misses.extend(new_words.to_pylist())
        or pc.utf8_upper(new_words)
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["A", "B"]
    assert cache(pa.array(["c", "a"])).to_pylist() == ["C", "A"]
    monkeypatch.setattr(words, "MEMO_BYTES", 1)
    assert cache(pa.array(["b"])).to_pylist() == ["B"]
    assert cache_misses == ["a", "b", "c", "b"]


def test_added_column_is_computed_once_when_used_in_filter(spark, capsys):
    docs = create_numbered_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"N": F.lit("old"), "a.`b": F.lit(1)}
    )
    result_df = batches.add_columns(
        docs, batches.whole_text(), lambda texts: [pc.utf8_length(texts)], "n int"
    )
    assert result_df.columns == ["doc_id", "text", "a.`b", "n"]
    assert result_df.filter("n = 0").count() == 2
    result_df.filter("n = 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, -1, id) AS key"
    )
    result_df = with_group_aggregates(skewed_df, "key", F.count("*").alias("size"))
    assert dict(result_df.groupBy("size").count().collect()) == {1: 6000, 3000: 3000}
    assert (
        max(n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect())
        < 1800
    )
