import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tripflow.llm import near_duplicates, queries
from tripflow.llm.components import connected_components
from tripflow.llm.minhash import MinHash
from tripflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tripflow.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tripflow.operators.lookups import create_local_df


def make_shingle_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def make_near_duplicate_corpus() -> list[str]:
    """Build variants above and below the threshold, a duplicate chain and texts sharing a passage."""
    base_text = generate_text(0, 150)
    passage = generate_text(1, 100)
    variants = [
        replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(60)
    ]
    variants += [
        replace_random_words(variant, 1, 100 + seed)
        for seed, variant in enumerate(variants[::3])
    ]
    overlapping_texts = [
        f"{passage} {generate_text(seed, 2 + seed % 40)}" for seed in range(200, 260)
    ]
    texts = [
        *variants,
        *[base_text] * 9,
        *overlapping_texts,
        *(make_shingle_text(6 * step, 100) for step in range(25)),
    ]
    return random.Random(0).sample(texts, len(texts))


def test_components_match_all_pairs_sql(spark, medium_dir, assert_matches_sql):
    result_df = queries.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, NEAR_DUPLICATE_COMPONENTS)


@pytest.mark.parametrize("block_bytes", [15_000, near_duplicates.BLOCK_BYTES])
def test_preserves_connectivity_in_dense_clusters(
    spark, corpus_dir, assert_matches_sql, monkeypatch, block_bytes
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    data_dir = corpus_dir(
        [
            *EDGE_CASE_TEXTS,
            *make_near_duplicate_corpus(),
            *EDGE_CASE_TEXTS,
            "ONE",
            "one one",
            "É",
            "é",
        ]
    )
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result_df, data_dir, NEAR_DUPLICATE_COMPONENTS)


def test_similarity_threshold_is_inclusive(spark):
    docs = create_numbered_documents(
        spark,
        [
            make_shingle_text(0, 100),
            make_shingle_text(0, 85),
            make_shingle_text(500, 100),
            make_shingle_text(500, 84),
        ],
    )
    assert collect_ordered_column(
        near_duplicate_groups(docs, MinHash(0.85)), "component_id"
    ) == [0, 0, 2, 3]
    assert collect_ordered_column(drop_near_duplicates(docs), "text") == [
        make_shingle_text(0, 100),
        make_shingle_text(500, 100),
    ]


def test_signatures_estimate_the_jaccard_index():
    minhash = MinHash()
    texts = [
        make_shingle_text(5000 * pair + shift, 900)
        for pair in range(40)
        for shift in (0, 300)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert jaccard_estimates.std() < 1.5 * np.sqrt(0.25 / signatures.shape[1])


def test_finds_connected_components_of_paths_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1060), 60)
    edges = list(zip(path, path[1:]))
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    edges_df = create_local_df(
        spark, [*edges, *edges[:5], (7, None), (7, 7)], "src bigint, dst bigint"
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    )
    assert sorted(connected_components(edges_df).collect()) == expected
