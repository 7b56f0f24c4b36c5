"""Partition documents into evenly sized shards with few cut edges, using balanced label propagation.

Linked documents start out evenly distributed. In each step, each one requests a move to the shard
that holds most of its neighbours, and moves are approved subject to shard capacity. Unlinked
documents are then assigned to the least loaded shards.

Decisions are made per hash bucket (the ``lot`` column), and the number of buckets is fixed. The
data collected and broadcast therefore scales with the number of shards, not of documents.
"""

import heapq
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import columns_except
from tripflow.llm.components import symmetrize_edges
from tripflow.llm.groups import with_group_aggregates
from tripflow.operators.lookups import create_local_df
from tripflow.sources.storage import materialize

BUCKETS_PER_SHARD = 256
# Move requests are aggregated into about this many buckets, with at least one per shard pair.
REQUEST_BUCKETS = 100_000


def link_by_value(docs: DataFrame, value: Column) -> DataFrame:
    """Link each document (``src``) to the lowest id (``dst``) with the same non-null value."""
    linked = with_group_aggregates(
        docs.select("doc_id", value.alias("value")),
        "value",
        F.min("doc_id").alias("dst"),
        F.count("*").alias("copies"),
        then=lambda groups: groups.filter("copies > 1"),
    )
    return linked.select(F.col("doc_id").alias("src"), "dst").filter("src != dst")


def _hash_bucket(num_buckets: int, *salts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "size", *salts), F.lit(num_buckets)).cast("int")


def _assign_to_least_loaded(df: DataFrame, loads: list[int]) -> DataFrame:
    """Add ``shard`` by greedily assigning buckets, largest first, to the least loaded shard."""
    df = df.withColumn("lot", _hash_bucket(BUCKETS_PER_SHARD * len(loads)))
    bucket_sizes = df.groupBy("lot").sum("size").collect()
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    for bucket, size in sorted(bucket_sizes, key=lambda row: (-row[1], row[0])):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        assignments.append((bucket, shard))
    shard_lookup = create_local_df(df.sparkSession, assignments, "lot int, shard int")
    return df.join(F.broadcast(shard_lookup), "lot").drop("lot")


def _propose_moves(assignments: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add each document's preferred shard (``target``) and the reduction in cut edges (``gain``).

    Even steps move towards neighbours with lower ids and odd steps towards higher ids, which
    prevents two linked documents from swapping shards.
    """
    neighbour_shards = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = (
        with_group_aggregates(
            edges,
            "neighbour",
            then=lambda groups: groups.join(neighbour_shards, "neighbour"),
        )
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.min("neighbour").alias("first"))
    )
    is_eligible = (F.col("first") > F.col("doc_id")) == bool(step % 2)
    candidate = F.struct((-F.col("votes")).alias("cost"), "first", "target")
    scored = (
        assignments.join(votes, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.min(F.when(is_eligible, candidate)).alias("best"),
            F.expr("sum(if(target = shard, votes, 0))").alias("own"),
        )
        .withColumn("gain", -F.col("best.cost") - F.col("own"))
    )
    target = F.when(F.col("gain") > 0, F.col("best.target"))
    return scored.select("doc_id", "size", "shard", target.alias("target"), "gain")


def approve_moves_within_capacity(
    moves: list[Row], loads: list[int], capacity: int
) -> list[Row]:
    """Return the approved bucket moves and update ``loads`` in place.

    A shard can accept its free capacity plus the size of its outgoing moves. All moves are applied
    first; overloaded shards then roll back those with the lowest gain per byte, which may cascade
    to the source shards. No shard ends above the greater of ``capacity`` and its initial load.
    """
    incoming = defaultdict(list)
    for move in sorted(
        moves, key=lambda move: (-move.gain / max(move.size, 1), move.shard, move.lot)
    ):
        incoming[move.target].append(move)
        loads[move.shard] -= move.size
        loads[move.target] += move.size
    pending_shards = sorted(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > capacity and incoming[shard]:
            move = incoming[shard].pop()
            loads[shard] -= move.size
            loads[move.shard] += move.size
            pending_shards.append(move.shard)
    return [move for approved in incoming.values() for move in approved]


def _propagate_shard_labels(
    linked: DataFrame, edges: DataFrame, num_shards: int, capacity: int, max_steps: int
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return each linked document's ``shard`` and the shard loads."""
    assignments = materialize(
        _assign_to_least_loaded(linked, [0] * num_shards), "placed"
    )
    loads = [0] * num_shards
    for shard, load in assignments.groupBy("shard").sum("size").collect():
        loads[shard] = load
    move_keys = ["shard", "target", "lot"]
    buckets_per_pair = max(REQUEST_BUCKETS // num_shards**2, 1)
    idle_steps = 0
    for step in range(max_steps):
        requests = materialize(_propose_moves(assignments, edges, step), "requests")
        requests = requests.withColumn(
            "lot", _hash_bucket(buckets_per_pair, F.lit(step))
        )
        grouped = requests.filter("target IS NOT NULL").groupBy(*move_keys)
        proposed = grouped.agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        ).collect()
        approved = approve_moves_within_capacity(proposed, loads, capacity)
        moves = create_local_df(
            linked.sparkSession,
            ((move.shard, move.target, move.lot, move.target) for move in approved),
            "shard int, target int, lot int, moved int",
        )
        assignments = requests.join(F.broadcast(moves), move_keys, "left").select(
            "doc_id", "size", F.coalesce("moved", "shard").alias("shard")
        )
        idle_steps = 0 if approved else idle_steps + 1
        if idle_steps == 2:
            break
    return assignments, loads


def _with_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, partitioning by bucket so no task gets a whole shard."""
    df = df.withColumn("lot", _hash_bucket(BUCKETS_PER_SHARD, F.col("shard")))
    shard_window = Window.partitionBy("shard").orderBy("lot")
    bucket_offsets = (
        df.groupBy("shard", "lot")
        .count()
        .select(
            "shard",
            "lot",
            (F.sum("count").over(shard_window) - F.col("count")).alias("first"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lot").orderBy("doc_id", "size")
    )
    with_offsets = df.join(F.broadcast(bucket_offsets), ["shard", "lot"])
    return with_offsets.withColumn("slot", F.col("first") + row_number - 1)


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_steps: int = 8,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a contiguous, zero-based ``slot`` within each shard.

    ``docs`` must have ``doc_id`` and ``size``. Drop large columns first, as it is materialized and
    shuffled. ``links`` (``src``, ``dst``) lists documents to co-locate. No move fills a shard to
    more than ``slack`` above the mean size, so oversized groups are split. Propagation stops on
    convergence or after ``max_steps``. The result does not depend on the order or partitioning of
    the input.

    A null size counts as 0. Rows with a null id have no links, rows that share a linked id move
    together, and every row gets its own slot. Self-loops, duplicate links and links to unknown
    documents are ignored. With fewer documents than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.struct(*columns_except(docs, ["shard", "slot"])).alias("row"),
    )
    edges = materialize(
        symmetrize_edges(links.filter("src != dst"), "src", "dst").distinct(), "edges"
    )
    sizes = df.groupBy("doc_id").agg(F.sum("size").alias("size"))
    linked = sizes.join(edges.select("doc_id").distinct(), "doc_id")
    capacity = math.ceil(
        (df.agg(F.sum("size")).first()[0] or 0) / num_shards * (1 + slack)
    )
    assignments, loads = _propagate_shard_labels(
        linked, edges, num_shards, capacity, max_steps
    )

    df = materialize(df.join(assignments.drop("size"), "doc_id", "left"), "sharded")
    unlinked = _assign_to_least_loaded(df.filter("shard IS NULL").drop("shard"), loads)
    sharded = df.filter("shard IS NOT NULL").unionByName(unlinked)
    return _with_slots(sharded).select("row.*", "shard", "slot")
