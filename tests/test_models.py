from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import INF, NAN, collect_by_key, write_tables
from tripflow.config import DEFAULT_CONFIG, BoostingSettings, ForestSettings
from tripflow.models import trees
from tripflow.models.preparation import Preparation, level_report
from tripflow.models.training_set import TrainingSet
from tripflow.models.trees import LABEL_SCALE, MAX_BINS, to_bin_codes
from tripflow.operators.lookups import create_local_df
from tripflow.plans.inputs import filter_split
from tripflow.plans.preparation import model_matrix
from tripflow.schemas import NUMERIC_FEATURES
from tripflow.sources.storage import materialize
from tripflow.sources.tables import read_table

PLAIN_BOOSTING = BoostingSettings(
    trees=12, max_depth=3, learning_rate=0.2, row_share=0.8
)
PENALIZED_BOOSTING = replace(
    PLAIN_BOOSTING,
    trees=5,
    max_depth=4,
    feature_share=0.8,
    min_leaf_rows=5,
    l1=0.3,
    l2=1.0,
)
FOREST = ForestSettings(trees=6)
TREE_MODELS = [PLAIN_BOOSTING, PENALIZED_BOOSTING, replace(FOREST, cell_rows=400)]


@pytest.fixture(scope="module")
def training(split_trips):
    return TrainingSet.learn(filter_split(split_trips, "train"), DEFAULT_CONFIG)


def collect_predictions(model, trips_df) -> dict[str, float]:
    return dict(model.predict(trips_df).select("id", "predicted_log").collect())


def collect_binned_examples(
    training, binning
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    examples = training.examples().toArrow()
    codes = to_bin_codes(examples["vector"].combine_chunks(), binning.cuts)
    target = np.rint(
        (examples["label"].to_numpy() - training.labels.mean) * LABEL_SCALE
    )
    return codes, target, examples["key"].to_numpy().view(np.uint64)


def assert_optimal_tree(tree, params, codes, target, node=0, depth=0) -> None:
    """Assert that every leaf value is optimal and no valid split has lower loss than the chosen one."""

    def compute_leaf_value(subset: np.ndarray) -> float:
        thresholded_sum = np.sign(subset.sum()) * max(
            abs(subset.sum()) - params.l1 * LABEL_SCALE, 0
        )
        return thresholded_sum / (len(subset) + params.l2)

    def compute_loss(*subsets: np.ndarray) -> float:
        penalties = (
            params.l2 * v * v + 2 * params.l1 * LABEL_SCALE * abs(v)
            for v in map(compute_leaf_value, subsets)
        )
        return sum(
            ((subset - compute_leaf_value(subset)) ** 2).sum() for subset in subsets
        ) + sum(penalties)

    candidate_splits = (
        row > threshold
        for row in codes[params.bins > 0]
        for threshold in np.unique(row)
    )
    valid_splits = [
        mask
        for mask in candidate_splits
        if min(mask.sum(), (~mask).sum()) >= params.min_leaf_rows
    ]
    losses = [
        compute_loss(target[mask], target[~mask])
        for mask in valid_splits
        if depth < params.max_depth
    ]
    feature, threshold, left_child, node_value = tree.nodes[node]
    if threshold == MAX_BINS:
        assert node_value == pytest.approx(
            params.rate * compute_leaf_value(target), abs=0.501
        )
        assert compute_loss(target) <= min(losses, default=np.inf) * (1 + 1e-9)
        return
    right_mask = codes[feature] > threshold
    assert compute_loss(target[right_mask], target[~right_mask]) == pytest.approx(
        min(losses), rel=1e-9
    )
    for child, child_mask in ((left_child, ~right_mask), (left_child + 1, right_mask)):
        assert_optimal_tree(
            tree, params, codes[:, child_mask], target[child_mask], child, depth + 1
        )


def test_preparation_imputes_scales_and_ignores_unseen_categories(spark):
    schema = "x double, same double, never double, level string"
    values = zip(
        [1.0, 2.0, 4.0, 9.0, NAN, INF, None], ["b", "b", "a", "a", "", None, "B"]
    )
    train_df = create_local_df(
        spark, [(x, 5.0, None, category) for x, category in values], schema
    )
    preprocessor = Preparation.learn(train_df, ["x", "same", "never"], ["level"])
    imputed = np.array([1, 2, 4, 9, 3, 3, 3])
    test_df = create_local_df(
        spark, [(None, 7.0, 1.0, None), (9.0, 5.0, 1.0, "new")], schema
    )
    first, second = (
        row.inputs
        for row in preprocessor.with_vector(test_df, "inputs", True).collect()
    )
    assert first == [
        pytest.approx((3 - imputed.mean()) / imputed.std()),
        2,
        None,
        0,
        0,
        1,
        0,
    ]
    assert second == [
        pytest.approx((9 - imputed.mean()) / imputed.std()),
        0,
        None,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("count", [0, 1, 1500])
def test_one_hot_encoding_supports_any_cardinality(spark, count):
    preprocessor = Preparation.learn(spark.range(count), [], ["id"])
    actual = sorted(preprocessor.with_vector(spark.range(count + 1), "slots").collect())
    np.testing.assert_array_equal(
        [row.slots for row in actual], np.eye(count + 1, count)
    )


def test_validation_only_category_has_no_one_hot_index(spark):
    rows = [("train", category) for category in ("c", "b", None)]
    rows += [("validation", category) for category in (None, "a")]
    trips_df = create_local_df(spark, rows, "split string, flag string")
    categories = collect_by_key(level_report(trips_df, ["flag"]), "category")
    actual = {name: list(row.values())[2:] for name, row in categories.items()}
    assert actual == {
        "a": [None, False, 0, 1],
        "b": [0, True, 2, 1],
        "c": [1, False, 1, 0],
    }


def make_trips_with_flags(count: int, num_categories: int) -> list[tuple]:
    trips = made_up.trips(count)[:count]
    return [
        (*row[:9], f"flag {i % num_categories}", row[10]) for i, row in enumerate(trips)
    ]


def test_model_matrix_one_hot_encodes_high_cardinality_column(spark, tmp_path):
    matrix_df = model_matrix(
        spark, write_tables(tmp_path, raw_trips=make_trips_with_flags(16_000, 16_000))
    )
    flags = F.slice("features", len(NUMERIC_FEATURES) + 3, 16_000)
    actual = matrix_df.select(
        "split", F.size(flags), F.array_position(flags, 1.0)
    ).collect()
    positions = sorted(position for split, _, position in actual if split == "train")
    assert len(positions) > 12_000 and positions == list(range(1, len(positions) + 1))
    assert {
        (size, position) for split, size, position in actual if split != "train"
    } == {(len(positions), 0)}


def test_values_are_assigned_to_bins_by_edges():
    vectors = pa.array([[9.0, 9.0], [-1.0, 0.0], [1.5, 1.0], [7.0, 5.0]])[1:]
    assert to_bin_codes(vectors, [np.array([1.0, 2.0]), np.empty(0)]).tolist() == [
        [0, 1, 2],
        [0, 0, 0],
    ]


@pytest.mark.parametrize("max_bins", [8, 255])
def test_bins_are_balanced_and_separate_low_cardinality_values(training, max_bins):
    binning = training.binning(max_bins)
    codes = dict(
        zip(
            DEFAULT_CONFIG.numeric_features,
            collect_binned_examples(training, binning)[0],
        )
    )
    assert binning.bins.max() == max_bins
    bin_counts = np.bincount(codes["direction_bearing"])
    assert np.abs(bin_counts - training.labels.rows / max_bins).max() <= 5
    assert [
        len(set(codes[name])) for name in ("passenger_count", "pickup_dayofweek")
    ] == [1, 7]
