import random
import zlib
from itertools import combinations

import pandas as pd
from pyspark.sql import Row

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tripflow.llm import queries
from tripflow.llm.sharding import assign_shards, approve_moves_within_capacity
from tripflow.operators.lookups import create_local_df

MoveRequest = Row("shard", "target", "lot", "size", "gain")


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == [*range(len(slots))]
        for _, slots in assignments.groupby("shard").slot
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_dir):
    docs_df = queries.read(spark, medium_dir, "documents")
    assignments = (
        queries.balanced_shards(spark, medium_dir).join(docs_df, "doc_id").toPandas()
    )
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == [*range(40)] and sizes.max() < 1.03 * sizes.min()
    assert (
        len(assignments) == docs_df.count()
        and assignments.groupby("text").shard.nunique().max() == 1
    )


def test_oversized_group_fills_one_shard_and_overflows(spark, corpus_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed if seed % 3 else 0, 20) for seed in range(3000)),
    ]
    assignments = (
        queries.balanced_shards(spark, corpus_dir(texts))
        .toPandas()
        .sort_values("doc_id")
    )
    encoded = [(text or "").encode() for text in texts]
    assert list(assignments["size"]) == [len(content) + 16 for content in encoded]
    assert list(assignments.text_crc32) == list(map(zlib.crc32, encoded))
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.max() < 1.02 * sizes.mean()
    duplicates = assignments[
        assignments.text_crc32 == zlib.crc32(generate_text(0, 20).encode())
    ]
    assert duplicates.groupby("shard")["size"].sum().max() > 0.9 * sizes.mean()


def test_label_propagation_colocates_communities_when_shards_are_full(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(480), 480)
    pairs = (
        pair for n in range(0, 480, 12) for pair in combinations(nodes[n : n + 12], 2)
    )
    edges = [pair for pair in pairs if rng.random() < 0.6]
    edges_df = create_local_df(
        spark, [*edges, (0, 9999), (1, None)], "src bigint, dst bigint"
    )
    docs_df = spark.range(480).selectExpr("id AS doc_id", "1 AS size")
    assignments = (
        assign_shards(docs_df, edges_df, 4, slack=0.05).toPandas().set_index("doc_id")
    )
    assert assignments.shard.value_counts().max() <= 126
    # Random assignment would cut 75% of the edges.
    assert sum(
        assignments.shard[src] != assignments.shard[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_shard_assignment_is_independent_of_partitioning(spark):
    edges_df = spark.range(300).selectExpr("id AS src", "id DIV 5 * 5 AS dst")
    docs_df = spark.range(500).selectExpr("id AS doc_id", "id % 7 AS size")
    first_df, second_df = (
        assign_shards(docs_df.repartition(n), edges_df, 5, max_steps=2) for n in (1, 6)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_full_shards_allow_swaps_and_reject_other_moves():
    swap = [MoveRequest(0, 1, 0, 5, 9), MoveRequest(1, 0, 0, 5, 9)]
    loads = [10, 10, 10]
    approved = approve_moves_within_capacity(
        [*swap, MoveRequest(2, 0, 0, 3, 1), MoveRequest(1, 2, 0, 3, 9)], loads, 10
    )
    assert sorted(approved) == swap and loads == [10, 10, 10]
