"""Distributed decision tree training on Spark.

A node with more than ``cell_rows`` rows belongs to its tree's *trunk*: its split is chosen from the
sum of per-task histograms. A smaller node may become a *cell*: its rows are shuffled to one task,
which grows the whole subtree locally. See Panda et al., "PLANET: Massively Parallel Learning of
Tree Ensembles with MapReduce" (2009). Both strategies choose the same splits, so ``cell_rows`` does
not affect the result. The root always belongs to the trunk, so no cell holds all rows of a tree.

Boosting makes thousands of sequential passes over the data. The rows are therefore stored in a
cached RDD, where each pass is a single stage with no query planning and no code to serialize.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.models.training_set import Binning, TrainingSet
from tripflow.models.trees import (
    LABEL_SCALE,
    Tree,
    TreePlan,
    pick,
    predict_ensemble,
    to_bin_codes,
)
from tripflow.session import (
    target_parallelism,
    broadcast_function,
    pickle_module_by_value,
)
from tripflow.sources.storage import ensure_checkpoint_dir

pickle_module_by_value(__name__)

BUNDLE_ROWS = 50_000
BUNDLES_PER_BATCH = 12
# Target partition size: the minimum justifies the task overhead, and the maximum is a soft limit.
MIN_PARTITION_ROWS = 150_000
MAX_PARTITION_ROWS = 4_000_000
# A level of a single tree is narrow if it has at most MAX_NARROW_NODES nodes. Its histograms are
# collected to the driver, after a treeReduce if the total over all tasks exceeds the second limit.
MAX_NARROW_NODES = 512
MAX_FETCHED_HISTOGRAMS = 2048
# Just under glibc's maximum mmap threshold, the largest allocation it serves from retained memory.
REUSED_BLOCK_BYTES = 30 * 2**20
# Each row is a bundle of up to a few hundred thousand examples, serialized as flat arrays.
BUNDLE_SCHEMA = "codes binary, target binary, keys binary"
SUBTREE_SCHEMA = "tree int, cell int, nodes binary"


class Examples(NamedTuple):
    codes: np.ndarray
    target: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, bundles: Iterable[dict]) -> "Examples":
        types = {"codes": np.uint8, "target": float, "keys": np.uint64}
        parts = [
            [np.frombuffer(bundle[name], types[name]) for name in types]
            for bundle in bundles
        ]
        codes = np.hstack([codes.reshape(-1, len(keys)) for codes, _, keys in parts])
        return cls(
            codes, *(np.concatenate([part[n] for part in parts]) for n in (1, 2))
        )

    def bundle(self, indices: np.ndarray | None = None) -> dict[str, bytes]:
        selected = (
            self if indices is None else (pick(values, indices) for values in self)
        )
        return {name: values.tobytes() for name, values in zip(self._fields, selected)}

    def compact(self) -> tuple:
        """Bit-pack the rows for caching, since data transfer takes half the time of each pass.

        Each feature uses 1, 4 or 8 bits, depending on its highest bin index in these rows.
        """
        codes, target, keys = self
        width = np.digitize(codes.max(axis=1), (2, 16))
        half = len(keys) // 2
        nibbles = codes[width == 1, half:]
        nibbles[:, :half] |= codes[width == 1, :half] << 4
        target = target.astype(np.int32) if np.abs(target).max() < 2**31 else target
        keys = keys if keys.any() else keys[:1]
        return (
            width,
            np.packbits(codes[width == 0], 1),
            nibbles,
            codes[width == 2],
            target,
            keys,
        )

    @classmethod
    def expand(cls, packed: tuple) -> "Examples":
        width, bits, nibbles, byte_codes, target, keys = packed
        codes = np.empty((len(width), len(target)), np.uint8)
        half = len(target) // 2
        codes[width == 0], codes[width == 2] = (
            np.unpackbits(bits, 1, len(target)),
            byte_codes,
        )
        codes[width == 1, :half], codes[width == 1, half:] = (
            nibbles[:, :half] >> 4,
            nibbles & 15,
        )
        return cls(codes, target.astype(float), np.broadcast_to(keys, len(target)))


def reuse_freed_memory() -> None:
    """Make each bundle's arrays reuse the previous bundle's memory instead of mapping new pages.

    glibc returns freed memory to the OS once it exceeds twice the largest block freed so far.
    """
    np.empty(REUSED_BLOCK_BYTES, np.uint8)


def group_rows_by_node(node_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        node_ids.astype(np.min_scalar_type(node_ids.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(
        np.flatnonzero(np.diff(node_ids[order], prepend=-1, append=-1))
    ):
        yield int(node_ids[order[start]]), order[start:end]


def to_record_batch(rows: list[dict], *int_columns: str) -> pa.RecordBatch:
    """Build a record batch in which ``int_columns`` are int32 and all other columns are binary."""
    fields = [
        (name, pa.int32() if name in int_columns else pa.binary()) for name in rows[0]
    ]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_examples(
    bundles: RDD, func: Callable[[Examples], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_batch_rows(batches), BUNDLES_PER_BATCH):
            yield from func(Examples.of(chunk))

    bundles_df = bundles.map(lambda bundle: Examples.expand(bundle).bundle()).toDF(
        BUNDLE_SCHEMA
    )
    return bundles_df.mapInArrow(map_batches, schema)


def kept(bundles: RDD, checkpoint: bool) -> RDD:
    """Mark the bundles to be persisted, and optionally checkpointed, on the next action."""
    bundles.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        bundles.checkpoint()
    return bundles


def build_bundles(
    examples: DataFrame,
    binning: Binning,
    mean: float,
    scale: float,
    num_partitions: int | None = None,
    sampled: bool = True,
) -> RDD:
    """Build an RDD of packed ``Examples`` with targets of ``(label - mean) * scale``, rounded.

    If ``num_partitions`` is set, rows are repartitioned by key after binning, which makes the
    shuffle much smaller. Keys are retained only if the rows will be ``sampled``.
    """
    cuts = binning.cuts

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            target = np.rint((batch["label"].to_numpy() - mean) * scale)
            binned = Examples(
                to_bin_codes(batch["vector"], cuts), target, batch["key"].to_numpy()
            )
            groups = group_rows_by_node(binned.keys % (num_partitions or 1))
            binned = (
                binned if sampled else binned._replace(keys=np.zeros_like(binned.keys))
            )
            yield to_record_batch(
                [{"part": part, **binned.bundle(indices)} for part, indices in groups],
                "part",
            )

    def merge_bundles(parts: Iterator) -> Iterator[tuple]:
        buffer, num_rows = [], 0
        for part in parts:
            buffer.append(part)
            if (num_rows := num_rows + len(part["keys"]) // 8) >= BUNDLE_ROWS:
                yield Examples.of(buffer).compact()
                buffer, num_rows = [], 0
        if buffer:
            yield Examples.of(buffer).compact()

    parts = examples.mapInArrow(bin_batches, f"part int, {BUNDLE_SCHEMA}")
    partitioned = (
        parts.repartitionById(num_partitions, "part") if num_partitions else parts
    )
    return partitioned.rdd.mapPartitions(merge_bundles)


def partition_count(num_rows: int, cores: int) -> int:
    """Choose a partition count. Multiple task waves are kept full, as a pass waits for all tasks."""
    waves = math.ceil(num_rows / (cores * MAX_PARTITION_ROWS))
    if waves > 1:
        return waves * cores
    return max(
        2,
        min(cores, math.ceil(num_rows / MIN_PARTITION_ROWS)),
        num_rows // MAX_PARTITION_ROWS,
    )


@contextmanager
def bundled(
    training: TrainingSet,
    binning: Binning,
    scale: float = LABEL_SCALE,
    sampled: bool = True,
) -> Iterator[RDD]:
    """Yield the training rows as evenly partitioned, checkpointed bundles, cached until exit."""
    spark = training.rows.sparkSession
    labels = training.labels
    num_partitions = partition_count(labels.rows, spark.sparkContext.defaultParallelism)
    ensure_checkpoint_dir(spark)
    binned = build_bundles(
        training.examples(), binning, labels.mean, scale, num_partitions, sampled
    )
    bundles = kept(binned, checkpoint=True)
    try:
        bundles.count()
        yield bundles
    finally:
        bundles.unpersist()


def _compute_residuals(
    finished: list[np.ndarray], codes: np.ndarray, target: np.ndarray
) -> np.ndarray:
    return target - predict_ensemble(map(Tree, finished), codes) if finished else target


def _update_residuals(
    finished: list[np.ndarray], partition: Iterator[tuple]
) -> Iterator[tuple]:
    for codes, target, keys in map(Examples.expand, partition):
        yield Examples(
            codes, _compute_residuals(finished, codes, target), keys
        ).compact()


@dataclass(frozen=True)
class Residuals:
    """Lazy residuals: bundles, plus ``finished`` trees not yet subtracted from their targets."""

    bundles: RDD
    finished: list[np.ndarray] = field(default_factory=list)
    sent: dict[Callable, Callable] = field(default_factory=dict)

    def step(self, func: Callable, *args) -> Callable:
        """Broadcast ``func`` once and bind ``args``. No code is resent if they are plain data."""
        if func not in self.sent:
            self.sent[func] = broadcast_function(self.bundles.context, func)
        return partial(self.sent[func], *args)

    def each_partition(self, func: Callable, *args) -> RDD:
        return self.bundles.mapPartitions(self.step(func, *args, self.finished))

    def minus(self, *trees: Tree) -> "Residuals":
        return replace(self, finished=[*self.finished, *(tree.nodes for tree in trees)])

    def subtracted(self) -> RDD:
        return self.each_partition(_update_residuals) if self.finished else self.bundles

    def settled(self, checkpoint: bool) -> "Residuals":
        """Subtract the predictions of all finished trees and cache the result on the next pass."""
        return replace(self, bundles=kept(self.subtracted(), checkpoint), finished=[])


@dataclass
class Trunk:
    """The upper levels of a tree, their nodes still to be split, and the depth of each cell.

    ``histograms`` holds the previous level's histograms if that level was narrow. ``derived`` maps
    a node to its (parent, sibling), so its histogram is computed by subtraction instead of a scan.
    """

    plan: TreePlan
    tree: Tree
    open: list[int]
    cells: dict[int, int]
    histograms: dict[int, np.ndarray] = field(default_factory=dict)
    derived: dict[int, tuple[int, int]] = field(default_factory=dict)


class Split(NamedTuple):
    """A node's best split, if any. ``totals`` holds the node's totals, then its children's."""

    tree: int
    node: int
    feature: int | None
    cut: int | None
    totals: bytes


def _pack_histogram(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    non_empty = histogram.real > 0
    totals = histogram[non_empty]
    counts = totals.real.astype(np.min_scalar_type(int(totals.real.max(initial=0))))
    return np.packbits(non_empty), counts, totals.imag.copy()


def _sum_packed_histograms(partials: Iterable[tuple], size: int) -> np.ndarray:
    histogram = np.zeros(size, complex)
    for non_empty, counts, sums in partials:
        indices = np.flatnonzero(np.unpackbits(non_empty).view(bool))
        np.add.at(histogram.real, indices, counts.astype(float))
        np.add.at(histogram.imag, indices, sums.view(float))
    return histogram


def _compute_partition_histograms(
    settings: tuple, top: np.ndarray, nodes: list[int], finished, partition
) -> list[tuple]:
    reuse_freed_memory()
    plan = TreePlan(*settings)
    tree = Tree(top)
    node_mask = np.zeros(len(top), bool)
    node_mask[nodes] = True
    histograms = np.zeros((len(nodes), plan.bins.sum()), complex)
    slots = node_mask.cumsum() - 1
    for codes, target, keys in map(Examples.expand, partition):
        node_ids = tree.route(codes)
        if not node_mask.all():
            rows = np.flatnonzero(pick(node_mask, node_ids) & (plan.copies(keys) > 0))
            codes, target, keys, node_ids = (
                pick(a, rows) for a in (codes, target, keys, node_ids)
            )
        entries = plan.entries(keys, _compute_residuals(finished, codes, target))
        plan.count(codes, entries, pick(slots, node_ids), histograms)
    return [_pack_histogram(histograms.ravel())]


def _aggregate_histograms(
    residuals: Residuals, plan: TreePlan, tree: Tree, nodes: list[int]
) -> np.ndarray:
    """Compute the histograms of a few leaves in one pass. ``nodes`` must be in ascending order."""
    shape = len(nodes), plan.bins.sum()

    def merge_histograms(*partials: tuple) -> tuple:
        return _pack_histogram(_sum_packed_histograms(partials, math.prod(shape)))

    partials = residuals.each_partition(
        _compute_partition_histograms, astuple(plan), tree.nodes, nodes
    )
    fan_in = max(MAX_FETCHED_HISTOGRAMS // len(nodes), 2)
    num_tasks = partials.getNumPartitions()
    if num_tasks <= fan_in:
        collected = partials.collect()
    else:
        collected = [
            partials.treeReduce(
                merge_histograms, math.ceil(math.log(num_tasks, fan_in))
            )
        ]
    return _sum_packed_histograms(collected, math.prod(shape)).reshape(shape)


def _find_narrow_splits(
    residuals: Residuals, tree_id: int, trunk: Trunk
) -> list[Split]:
    plan = trunk.plan
    nodes = [node for node in trunk.open if node not in trunk.derived]
    by_node = dict(
        zip(nodes, _aggregate_histograms(residuals, plan, trunk.tree, nodes))
    )
    for node, (parent, sibling) in trunk.derived.items():
        by_node[node] = trunk.histograms[parent] - by_node[sibling]
    trunk.histograms, histograms = by_node, np.array(
        [by_node[node] for node in trunk.open]
    )
    node_totals = histograms[:, : plan.bins[plan.bins > 0][0]].sum(axis=1)
    splits = [
        Split(tree_id, n, None, None, t.tobytes())
        for n, t in zip(trunk.open, node_totals)
    ]
    splittable, features, cuts, child_totals = plan.best_splits(histograms)
    for index, feature, cut, pair in zip(
        splittable, features, cuts, child_totals.reshape(-1, 2)
    ):
        totals = splits[index].totals + pair.tobytes()
        splits[index] = Split(tree_id, trunk.open[index], feature, cut, totals)
    return splits


def _find_wide_splits(bundles: RDD, trunks: dict[int, Trunk]) -> list[Split]:
    """Find each node's split on the executors when there are too many histograms to collect."""

    def compute_histograms(examples: Examples) -> Iterator[pa.RecordBatch]:
        for tree_id, trunk in trunks.items():
            entries = trunk.plan.entries(examples.keys, examples.target)
            node_ids = trunk.tree.route(examples.codes)
            active = np.intersect1d(trunk.open, node_ids)
            for parents, histograms in trunk.plan.histograms(
                examples.codes, entries, node_ids, active
            ):
                rows = []
                for parent, histogram in zip(parents, histograms):
                    nonzero = np.flatnonzero(histogram)
                    sparse = {
                        "bins": nonzero.tobytes(),
                        "totals": histogram[nonzero].tobytes(),
                    }
                    rows.append({"tree": tree_id, "node": parent, **sparse})
                yield to_record_batch(rows, "tree", "node")

    def find_best_split(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id, node = (part.as_py() for part in key)
        plan = plans[tree_id]
        histogram = np.zeros(plan.bins.sum(), complex)
        for row in iter_batch_rows(batches):
            histogram[np.frombuffer(row["bins"], np.intp)] += np.frombuffer(
                row["totals"], complex
            )
        total = histogram[: plan.bins[plan.bins > 0][0]].sum()
        _, features, cuts, child_totals = plan.best_splits(histogram[None])
        split = {"feature": next(iter(features), None), "cut": next(iter(cuts), None)}
        result = {
            "tree": tree_id,
            "node": node,
            **split,
            "totals": np.append(total, child_totals).tobytes(),
        }
        yield to_record_batch([result], "tree", "node", *split)

    plans = {tree_id: trunk.plan for tree_id, trunk in trunks.items()}
    splits_df = (
        _map_examples(
            bundles,
            compute_histograms,
            "tree int, node int, bins binary, totals binary",
        )
        .groupBy("tree", "node")
        .applyInArrow(
            find_best_split, "tree int, node int, feature int, cut int, totals binary"
        )
    )
    return [Split(*row) for row in splits_df.collect()]


def _find_trunk_splits(residuals: Residuals, trunks: dict[int, Trunk]) -> list[Split]:
    """Compute the totals and best split, if any, of every open trunk node in one Spark job."""
    (tree_id, trunk), *others = trunks.items()
    if not others and len(trunk.open) <= MAX_NARROW_NODES:
        return _find_narrow_splits(residuals, tree_id, trunk)
    trunk.histograms = {}
    return _find_wide_splits(residuals.subtracted(), trunks)


def grow_trunks(
    residuals: Residuals, plans: dict[int, TreePlan], cell_rows: int
) -> dict[int, Trunk]:
    """Grow each tree level by level from the root until only cells and leaves remain.

    A node that is too large for a cell but cannot be split (e.g. when a third of all trips have
    identical features) becomes a leaf, so its rows are never shuffled to a single task.
    """
    trunks = {
        tree_id: Trunk(plan, Tree.constant(0), [0], {})
        for tree_id, plan in plans.items()
    }
    depth = 0
    while active := {tree_id: trunk for tree_id, trunk in trunks.items() if trunk.open}:
        splits = sorted(_find_trunk_splits(residuals, active))
        depth = depth + 1
        for tree_id, tree_splits in groupby(splits, lambda split: split.tree):
            _expand_trunk(trunks[tree_id], list(tree_splits), depth, cell_rows)
    return {tree_id: replace(trunk, histograms={}) for tree_id, trunk in trunks.items()}


def _is_histogram_pass_cheaper(
    row_counts: np.ndarray, levels_left: int, cell_rows: int
) -> bool:
    """Return whether small nodes are cheaper to keep in the histogram pass than to grow as cells.

    Shuffling rows to cells costs two stages, plus roughly one pass per full cell.
    """
    has_large_node = row_counts.max(initial=0) > cell_rows
    is_near_max_depth = levels_left <= 2 + row_counts.sum() // cell_rows
    return len(row_counts) <= MAX_NARROW_NODES and (has_large_node or is_near_max_depth)


def _expand_trunk(
    trunk: Trunk, splits: list[Split], depth: int, cell_rows: int
) -> None:
    plan = trunk.plan
    totals = [np.frombuffer(split.totals, complex) for split in splits]
    node_totals = np.array([split_totals[0] for split_totals in totals])
    child_totals = np.concatenate([split_totals[1:] for split_totals in totals])
    trunk.tree.nodes["value"][[split.node for split in splits]] = np.rint(
        plan.values(node_totals)
    )
    valid_splits = np.array(
        [split[1:4] for split in splits if split.feature is not None], np.intp
    )
    (parents, features, cuts), counts = valid_splits.reshape(-1, 3).T, child_totals.real
    children = trunk.tree.branch(parents, features, cuts, plan.values(child_totals))
    trunk.open, trunk.derived = [], {}
    if depth == plan.max_depth:
        return
    if trunk.histograms and _is_histogram_pass_cheaper(
        counts, plan.max_depth - depth, cell_rows
    ):
        right_is_larger = counts[1::2] > counts[::2]
        larger = children[::2] + right_is_larger
        smaller = children[1::2] - right_is_larger
        trunk.open = children.tolist()
        trunk.derived = dict(
            zip(larger.tolist(), zip(parents.tolist(), smaller.tolist()))
        )
    else:
        trunk.open = children[counts > cell_rows].tolist()
        trunk.cells |= dict.fromkeys(children[counts <= cell_rows].tolist(), depth)


def _partition_by_cell(trunk: Trunk, examples: Examples) -> Iterator[tuple[int, dict]]:
    """Yield each cell with a bundle of the tree's sampled rows that are routed to it."""
    sampled_rows = np.flatnonzero(trunk.plan.copies(examples.keys))
    for cell, indices in group_rows_by_node(
        trunk.tree.route(examples.codes)[sampled_rows]
    ):
        if cell in trunk.cells:
            yield cell, examples.bundle(sampled_rows[indices])


def _grow_subtree(trunk: Trunk, cell: int, bundles: Iterable[dict]) -> bytes:
    reuse_freed_memory()
    plan, (codes, target, keys) = trunk.plan, Examples.of(bundles)
    return plan.grow(
        codes, plan.entries(keys, target), trunk.cells[cell]
    ).nodes.tobytes()


def grow_subtrees(bundles: RDD, trunks: dict[int, Trunk]) -> DataFrame:
    """Grow each cell's subtree in one task from its sampled rows. Return ``SUBTREE_SCHEMA`` rows."""

    def assign_to_cells(examples: Examples) -> Iterator[pa.RecordBatch]:
        for tree_id, trunk in trunks.items():
            rows = [
                {"tree": tree_id, "cell": cell, **bundle}
                for cell, bundle in _partition_by_cell(trunk, examples)
            ]
            if rows:
                yield to_record_batch(rows, "tree", "cell")

    def grow_cell(key: tuple, group: pa.Table) -> pa.Table:
        tree_id, cell = (part.as_py() for part in key)
        nodes = _grow_subtree(trunks[tree_id], cell, group.to_pylist())
        return pa.table(
            to_record_batch(
                [{"tree": tree_id, "cell": cell, "nodes": nodes}], "tree", "cell"
            )
        )

    num_cells = sum(len(trunk.cells) for trunk in trunks.values())
    df = _map_examples(bundles, assign_to_cells, f"tree int, cell int, {BUNDLE_SCHEMA}")
    return (
        df.repartition(
            max(min(num_cells, target_parallelism(df.sparkSession)), 1), "tree", "cell"
        )
        .groupBy("tree", "cell")
        .applyInArrow(grow_cell, SUBTREE_SCHEMA)
    )


def _assign_rows_to_cells(
    settings: tuple, top: np.ndarray, cells: dict, finished, partition
) -> Iterator[tuple]:
    trunk = Trunk(TreePlan(*settings), Tree(top), [], cells)
    for codes, target, keys in map(Examples.expand, partition):
        yield from _partition_by_cell(
            trunk, Examples(codes, _compute_residuals(finished, codes, target), keys)
        )


def _grow_partition_subtrees(
    settings: tuple, top: np.ndarray, cells: dict, partition
) -> Iterator[tuple]:
    trunk = Trunk(TreePlan(*settings), Tree(top), [], cells)
    return ((cell, _grow_subtree(trunk, cell, bundles)) for cell, bundles in partition)


def grow_tree(residuals: Residuals, plan: TreePlan, cell_rows: int) -> Tree:
    """Grow a complete tree using at most one Spark job per level."""
    trunk = grow_trunks(residuals, {0: plan}, cell_rows)[0]
    if not trunk.cells:
        return trunk.tree
    task_args = astuple(plan), trunk.tree.nodes, trunk.cells
    subtrees = (
        residuals.each_partition(_assign_rows_to_cells, *task_args)
        .groupByKey(min(len(trunk.cells), residuals.bundles.getNumPartitions()))
        .mapPartitions(residuals.step(_grow_partition_subtrees, *task_args))
    )
    return trunk.tree.grafted(
        {cell: Tree.from_bytes(nodes) for cell, nodes in subtrees.collect()}
    )


def with_ensemble_prediction(
    df: DataFrame, binning: Binning, trees: list[Tree], scale: float = LABEL_SCALE
) -> DataFrame:
    """Add the summed predictions as ``_sum``. The trees must be small enough to ship to tasks."""
    cuts = binning.cuts

    @F.arrow_udf("double")
    def sum_predictions(vectors: pa.Array) -> pa.Array:
        return pa.array(predict_ensemble(trees, to_bin_codes(vectors, cuts)) / scale)

    vector_df = binning.preparation.with_vector(df, "_vector")
    return vector_df.withColumn("_sum", sum_predictions("_vector")).drop("_vector")
