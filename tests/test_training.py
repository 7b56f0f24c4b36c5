"""Tests for the training job and model studies, using their production settings."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tripflow.config import DEFAULT_CONFIG, Config
from tripflow.plans.runs import export_job
from tripflow.schemas import TARGET


@pytest.fixture(scope="module")
def trips(split_trips) -> pd.DataFrame:
    return split_trips.toArrow().to_pandas()


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def numpy_fit(train_df: pd.DataFrame, features: list[str]):
    feature_means = train_df[features].mean()
    weights = np.linalg.lstsq(
        train_df[features] - feature_means, train_df[TARGET] - train_df[TARGET].mean()
    )[0]
    return lambda df: (df[features] - feature_means) @ weights + train_df[TARGET].mean()


def log_errors(predictions_df: pd.DataFrame, split: str) -> pd.Series:
    return (predictions_df.predicted_log - predictions_df[TARGET])[
        predictions_df.split == split
    ]


def test_example_config_matches_defaults():
    example_path = Path(__file__).parents[1] / "config.example.toml"
    assert Config.from_toml(example_path.read_text()) == DEFAULT_CONFIG


@pytest.mark.parametrize(
    "text, message",
    [
        (
            'numeric_features = ["hour_sin", "trip_duration"]',
            "must not be features: trip_duration",
        ),
        ("validation_share = 20", "validation_share must lie between"),
        (
            'models.deep = {kind = "forest", max_bins = 1000}',
            "max_bins must lie between",
        ),
        ("sead = 1", "sead"),
    ],
)
def test_invalid_config_is_rejected(text, message):
    with pytest.raises((ValueError, TypeError), match=message):
        Config.from_toml(text)
