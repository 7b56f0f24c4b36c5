"""Test the resource usage of tree models and check that optimizations preserve results."""

import gc
import pickle
import re
import resource
import subprocess
import sys
import tracemalloc
import uuid
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark import RDD, cloudpickle

from tripflow.config import DEFAULT_CONFIG
from tripflow.models import growth, penalized, trees
from tripflow.models.training_set import TrainingSet
from tripflow.plans import inputs
from tripflow.plans.inputs import filter_split
from tripflow.session import broadcast_function

DEEP_BOOSTING = replace(
    DEFAULT_CONFIG.models["regularized_boosting"], trees=4, max_depth=4, cell_rows=200
)


@pytest.fixture(scope="module")
def training(split_trips):
    return TrainingSet.learn(filter_split(split_trips, "train"), DEFAULT_CONFIG)


def count_stages(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def make_random_examples(
    num_rows: int,
) -> tuple[trees.TreePlan, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    bins = np.array([255, 2, 255, 1, 7, 255])
    codes = rng.integers(bins[:, None], size=(len(bins), num_rows)).astype(np.uint8)
    plan = trees.TreePlan(
        bins, np.array([0.3, 0.8]), np.uint64(1), max_depth=30, min_leaf_rows=3
    )
    target = 100.0 * codes[0] + 1000 * rng.integers(9, size=num_rows)
    return (
        plan,
        codes,
        plan.entries(rng.integers(2**64, size=num_rows, dtype=np.uint64), target),
    )


def test_large_and_small_batches_route_to_same_leaves():
    plan, codes, entries = make_random_examples(2 * trees.LARGE_ROW_THRESHOLD)
    tree = plan.grow(codes, entries)
    leaves_per_batch = [tree.route(batch.copy()) for batch in np.hsplit(codes, 4)]
    np.testing.assert_array_equal(tree.route(codes), np.concatenate(leaves_per_batch))


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"max_depth": 8, "l1": 1e-3, "l2": 1e-3},
        {"bins": np.array([0, 2, 255, 1, 7, 0])},
    ],
)
def test_small_nodes_get_the_same_splits_without_histograms(monkeypatch, changes):
    plan, codes, entries = make_random_examples(9000)
    plan = replace(plan, **changes)
    histogram_counts = []
    original_best_splits = trees.TreePlan.best_splits

    def spy_best_splits(self, histograms):
        histogram_counts.append(len(histograms))
        return original_best_splits(self, histograms)

    monkeypatch.setattr(trees.TreePlan, "best_splits", spy_best_splits)
    tree = plan.grow(codes, entries)
    assert sum(histogram_counts) < len(tree.leaves()) / 2
    monkeypatch.setattr(trees, "FEW_ROWS", 0)
    expected = plan.grow(codes, entries)
    assert len(tree.nodes) == len(expected.nodes)
    np.testing.assert_array_equal(tree.predict(codes), expected.predict(codes))


@pytest.mark.parametrize("nodes", [1, 5])
def test_low_cardinality_features_are_grouped_with_exact_histograms(nodes):
    rng = np.random.default_rng(2)
    bins = np.array([2, 255, 7, 0, 16, 2, 1, 16, 3, 2])
    codes = rng.integers(np.maximum(bins, 1)[:, None], size=(10, 9000)).astype(np.uint8)
    plan, _, entries = make_random_examples(9000)
    node_ids = rng.integers(nodes + 1, size=9000)
    ((_, histograms),) = replace(plan, bins=bins).histograms(
        codes, entries, node_ids, np.arange(nodes)
    )
    bin_masks = [
        feature_codes == code
        for feature_codes, num_bins in zip(codes, bins)
        for code in range(num_bins)
    ]
    expected = [
        [entries[mask & (node_ids == n)].sum() for mask in bin_masks]
        for n in range(nodes)
    ]
    np.testing.assert_array_equal(histograms, expected)
    assert len(trees._byte_groups(bins)) == 4


@pytest.mark.parametrize("cell_rows", [200, 10_000], ids=["levels", "cells"])
def test_boosting_task_closures_exclude_learner(training, monkeypatch, cell_rows):
    closure_sizes = []
    original_collect = RDD.collect
    binning = training.binning(DEEP_BOOSTING.max_bins)

    def spy_collect(self):
        closure_sizes.append(len(cloudpickle.dumps(self.func)))
        return original_collect(self)

    plans = penalized.build_tree_plans(DEEP_BOOSTING, binning.bins, training.seed)
    with growth.bundled(training, binning) as batches_rdd:
        monkeypatch.setattr(RDD, "collect", spy_collect)
        list(
            penalized.fit_boosted_trees(
                batches_rdd, training.labels.rows, plans, cell_rows
            )
        )
    assert 0 < max(closure_sizes) < 10_000


@pytest.mark.parametrize("rows", [1, 2, 999])
@pytest.mark.parametrize("bins", [[2], [16], [255], [255, 1, 16, 2, 17, 3]])
@pytest.mark.parametrize("largest", [2**31 - 1, 2**31])
def test_compact_encoding_round_trips(rows, bins, largest):
    rng = np.random.default_rng(3)
    codes = rng.integers(np.c_[bins], size=(len(bins), rows)).astype(np.uint8)
    target = np.rint(np.linspace(largest, -largest, rows))
    for keys in (
        rng.integers(2**64, size=rows, dtype=np.uint64),
        np.zeros(rows, np.uint64),
    ):
        examples = growth.Examples(codes, target, keys)
        for actual, expected in zip(
            growth.Examples.expand(examples.compact()), examples
        ):
            np.testing.assert_array_equal(actual, expected, strict=True)


def test_cache_uses_at_most_thirty_bytes_per_row(training):
    with growth.bundled(training, training.binning(255)) as batches_rdd:
        assert len(pickle.dumps(batches_rdd.collect())) <= 30 * training.labels.rows


@pytest.mark.parametrize("rows", [2_000_000, 49_000_000, 66_000_000, 10**10])
def test_partition_count_is_multiple_of_cores_and_respects_row_limit(rows):
    num_partitions = growth.partition_count(rows, cores=12)
    assert (
        num_partitions % 12 == 0 and rows / num_partitions <= growth.MAX_PARTITION_ROWS
    )


def measure_max_method_bytes(df, capsys) -> int:
    """Return the largest generated method's size. The JVM's JIT skips methods over 8,000 bytes."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.select("*").explain("codegen")
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_split_history_codegen_stays_within_jit_limit(
    spark, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(inputs, "materialize", lambda df, label: df)
    monkeypatch.setattr(inputs, "exact_split", lambda df: df)
    assert (
        measure_max_method_bytes(inputs.split_history(spark, small_dir), capsys) <= 8000
    )


def capture_input_rows(module, func_name: str, monkeypatch) -> list:
    captured_inputs = []
    original_func = getattr(module, func_name)

    def spy(df, *args):
        captured_inputs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_inputs


def test_workers_exclude_loaded_modules_from_gc_scans(spark):
    count_gc_objects = broadcast_function(
        spark.sparkContext, lambda _: len(gc.get_objects())
    )
    assert (
        max(spark.sparkContext.parallelize(range(4), 4).map(count_gc_objects).collect())
        < 16_000
    )


@pytest.mark.parametrize("levels", [0, 1, 8, 9, 30])
def test_large_batch_prediction_handles_any_tree_depth(levels):
    tree, last_node = trees.Tree.constant(0), 0
    for level in range(levels):
        _, last_node = tree.branch([last_node], 0, level, np.array([level, level + 1]))
    codes = (np.arange(trees.LARGE_ROW_THRESHOLD + 3) % 40).astype(np.uint8)[None]
    np.testing.assert_array_equal(tree.predict(codes), np.minimum(codes[0], levels))


def test_small_node_growth_has_bounded_peak_memory():
    plan, codes, entries = make_random_examples(trees.SORTED_ROWS_PER_BATCH)
    codes = codes[:, entries.real > 0]
    entries = entries[entries.real > 0]
    node_ids = np.arange(len(entries)) // 100
    depth = np.zeros(len(entries), int)
    tree = trees.Tree(trees._make_leaves(0, np.zeros(node_ids.max() + 1)))
    tracemalloc.start()
    try:
        plan._grow_small(tree, codes, entries, node_ids, depth)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(tree.nodes) > 1000 and peak_bytes < 80 * codes.size


def test_local_growth_builds_histogram_only_for_smaller_sibling(monkeypatch):
    plan, codes, entries = make_random_examples(40_000)
    plan = replace(plan, max_depth=5)
    row_counts = []
    original_count = trees.TreePlan.count

    def spy_count(self, codes, *args):
        row_counts.append(codes.shape[1])
        original_count(self, codes, *args)

    monkeypatch.setattr(trees.TreePlan, "count", spy_count)
    tree = plan.grow(codes, entries)
    assert len(row_counts) == 5 and max(row_counts[1:]) <= row_counts[0] / 2
    monkeypatch.setattr(trees, "HISTOGRAM_CELLS", 1)
    np.testing.assert_array_equal(tree.nodes, plan.grow(codes, entries).nodes)


def test_page_faults_do_not_grow_with_batch_count():
    plan, codes, entries = make_random_examples(growth.BUNDLE_ROWS)
    keys = np.arange(len(entries), dtype=np.uint64)
    batch = growth.Examples(np.tile(codes, (4, 1)), entries.imag, keys).compact()
    root_args = (
        astuple(replace(plan, bins=np.tile(plan.bins, 4))),
        trees.Tree.constant(0).nodes,
        [0],
        [],
    )

    def count_page_faults(num_batches: int) -> int:
        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        growth._compute_partition_histograms(
            *root_args, map(pickle.loads, [pickle.dumps(batch)] * num_batches)
        )
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before

    # Use a fresh process to mimic a worker: unlike this one, it has freed no large allocation yet.
    worker_cmd = (
        sys.executable,
        "-c",
        "import pickle, sys; print(*pickle.load(sys.stdin.buffer)())",
    )
    payload = cloudpickle.dumps(
        lambda: [count_page_faults(num_batches) for num_batches in (3, 20, 20, 20)]
    )
    first_faults, *later_faults = map(
        int, subprocess.check_output(worker_cmd, input=payload).split()
    )
    assert sum(later_faults) < first_faults
