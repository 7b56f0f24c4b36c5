"""Cluster near-duplicate documents with MinHash LSH, without enumerating each bucket's pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH buckets are merged into candidate groups around a central document, the leader. Any two
   documents that share a bucket share a group, and most belong to only one group.
3. Each group is split into blocks of bounded size, with the leader replicated to each. A task
   clusters the documents of a block and emits one edge per document. This fully resolves
   single-block groups, and any number of near-duplicates of the leader.
4. In multi-block groups, documents not connected to the leader are compared with all others, block
   by block. Those with too many unique shingles to match any other document are pruned.
5. Connected components are computed from the edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, map_slices, whole_text
from tripflow.llm.components import connected_components
from tripflow.llm.groups import with_group_aggregates
from tripflow.llm.minhash import MinHash
from tripflow.sources.storage import materialize

BLOCK_BYTES = 4 * 2**20
# Overhead added to each text's size to also limit the number of pairs in a block of short texts.
BYTES_PER_DOCUMENT = 2048


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = minhash.shingle_sets(batch)
        buckets = minhash.buckets(minhash.signatures(shingle_sets))
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            pa.FixedSizeListArray.from_arrays(buckets.ravel(), minhash.bands),
        ]

    weighted_texts = texts.withColumn(
        "weight", F.octet_length("text").cast("bigint") + BYTES_PER_DOCUMENT
    )
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return add_columns(weighted_texts, F.col("text"), sketch_batch, schema).drop("text")


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``weight`` for representatives that share an LSH bucket."""
    representatives = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "weight", "buckets")).alias("first"))
    )
    bucket_members = with_group_aggregates(
        representatives.select(
            "first.doc_id", "first.weight", F.explode("first.buckets").alias("bucket")
        ),
        "bucket",
        F.count("*").alias("members"),
        then=lambda buckets: buckets.filter("members > 1"),
    )
    # A document's centrality is the total size of its shared buckets. Each bucket first picks its
    # most central member as leader, then the most central leader of any of its members.
    doc_window = Window.partitionBy("doc_id")
    centrality_key = F.struct(
        (-F.sum("members").over(doc_window)).alias("remoteness"), "doc_id"
    )
    for leader_expr in (centrality_key, F.min("leader").over(doc_window)):
        leader_candidates = bucket_members.select(
            "bucket", "doc_id", "weight", leader_expr.alias("choice")
        )
        leader_candidates = materialize(leader_candidates, "buckets")
        bucket_members = with_group_aggregates(
            leader_candidates, "bucket", F.min("choice").alias("leader")
        )
    return bucket_members.select(
        F.col("leader.doc_id").alias("leader"), "doc_id", "weight"
    ).distinct()


def _block_count(weight: Column) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / BLOCK_BYTES)


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count))


def _all_block_ids(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)


def _link_within_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Cluster the documents in each tile, returning one row per document and tile.

    ``reached`` is the minimum id in the document's cluster, and ``led`` is whether that cluster
    contains the leader. Documents with ``turn`` 0 and 1 are compared with all others, in that
    order; those with ``turn`` 2 are not compared with each other.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("turn")
        doc_ids = tile["doc_id"].to_numpy()
        n_probes = np.count_nonzero(tile["turn"].to_numpy() < 2)
        labels = minhash.connect(tile["text"].combine_chunks(), n_probes)
        min_ids = np.full(len(doc_ids), doc_ids.max())
        np.minimum.at(min_ids, labels, doc_ids)
        in_leader_cluster = np.isin(
            labels, labels[doc_ids == tile["leader"].to_numpy()]
        )
        return pa.table(
            [tile["leader"], doc_ids, min_ids[labels], in_leader_cluster], output_cols
        )

    output_cols = ["leader", "doc_id", "reached", "led"]
    return (
        tiles.select("leader", "tile", "turn", "doc_id", "text")
        .groupBy("leader", "tile")
        .applyInArrow(
            cluster_tile, "leader bigint, doc_id bigint, reached bigint, led boolean"
        )
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    is_leader = F.col("doc_id") == F.col("leader")
    tile_ids = F.when(is_leader, _all_block_ids(F.col("blocks"))).otherwise(
        F.array(_block_id("blocks"))
    )
    return members.withColumn("tile", F.explode(tile_ids)).withColumn(
        "turn", (~is_leader).cast("int")
    )


def _prune_low_overlap_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop documents that share too few shingles with their whole group to match any member.

    This removes documents that only quote the same passage, at a cost linear in their number.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            postings = batch.select(["leader", "member"]).append_column(
                "size", pa.array(sizes)
            )
            postings = pa.table(postings).take(
                np.repeat(np.arange(len(shingle_sets)), sizes)
            )
            postings = postings.append_column(
                "shingle", [np.concatenate(shingle_sets).view(np.int64)]
            )
            aggregations = [("member", "min"), ("member", "max"), ("size", "max")]
            shingle_stats = postings.group_by(
                ["leader", "shingle"], use_threads=False
            ).aggregate(aggregations)
            yield [column.combine_chunks() for column in shingle_stats.columns]

    members = members.withColumn("member", F.xxhash64("doc_id", "text"))
    schema = "leader bigint, shingle bigint, low bigint, high bigint, size bigint"
    low_overlap_members = (
        map_slices(members.select("leader", "member", "text"), count_shingles, schema)
        .groupBy("leader", "shingle")
        .agg(
            F.min("low").alias("member"),
            F.max("high").alias("high"),
            F.max("size").alias("size"),
        )
        .filter("member = high")
        .groupBy("leader", "member", "size")
        .count()
        .filter(~minhash.reaches(F.col("size") - F.col("count"), F.col("size")))
    )
    return members.join(low_overlap_members, ["leader", "member"], "left_anti").drop(
        "member"
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair blocks into tiles where at least one block has documents not connected to the leader."""
    in_leader_cluster = F.col("led")
    weight = F.col("weight")
    with_block_counts = with_group_aggregates(
        members,
        "leader",
        _block_count(F.when(~in_leader_cluster, weight)).alias("stray_blocks"),
        _block_count(F.when(in_leader_cluster, weight)).alias("led_blocks"),
        then=lambda groups: groups.filter("stray_blocks > 0"),
    )
    n_unmatched_blocks = F.col("stray_blocks")
    n_blocks = F.col("stray_blocks") + F.col("led_blocks")
    block_id = F.when(
        in_leader_cluster, n_unmatched_blocks + _block_id("led_blocks")
    ).otherwise(_block_id("stray_blocks"))
    block_pairs = with_block_counts.withColumn("block", block_id).withColumn(
        "other",
        F.explode(
            _all_block_ids(
                F.when(in_leader_cluster, n_unmatched_blocks).otherwise(n_blocks)
            )
        ),
    )
    tile_id = F.least("block", "other") * n_blocks + F.greatest("block", "other")
    probe_order = F.when(F.col("block") <= F.col("other"), 1).otherwise(2)
    return block_pairs.withColumns({"tile": tile_id, "turn": probe_order})


def _find_similarity_links(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges (``src``, ``dst``) to connect all similar representative documents."""
    members = materialize(_find_candidate_groups(sketches), "neighbourhoods")
    members = with_group_aggregates(
        members, "leader", _block_count(F.col("weight")).alias("blocks")
    )
    members = materialize(members.join(texts, "doc_id").distinct(), "candidates")
    edges = materialize(
        _link_within_tiles(_build_leader_tiles(members), minhash), "links"
    )

    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        match_status = edges.groupBy("leader", "doc_id").agg(
            F.bool_and("led").alias("led")
        )
        candidates = _prune_low_overlap_candidates(multi_block_members, minhash).join(
            match_status, ["leader", "doc_id"]
        )
        tiles = _build_unmatched_tiles(materialize(candidates, "crowds"))
        edges = edges.union(_link_within_tiles(tiles, minhash))
    return edges.select(F.col("doc_id").alias("src"), F.col("reached").alias("dst"))


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id among transitively similar documents, and only that document
    is marked ``kept``. Texts are never truncated. Null texts and texts with no words match nothing.
    Rows that share an id are treated as one document with multiple texts. Rows with a null id are
    excluded from matching and kept, with a null ``component_id``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    exact_match_edges = with_group_aggregates(
        sketches.filter("n_shingles > 0").select("doc_id", "digest"),
        "digest",
        F.min("doc_id").alias("dst"),
        F.count("*").alias("copies"),
        then=lambda groups: groups.filter("copies > 1"),
    ).select(F.col("doc_id").alias("src"), "dst")
    components = connected_components(
        _find_similarity_links(texts, sketches, minhash).union(exact_match_edges)
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as ``kept``, unchanged."""
    duplicates = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
