"""Configuration and defaults shared by all jobs."""

import sys
import tomllib
from dataclasses import dataclass, field

from tripflow.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    TIME_COLUMNS,
)

SEED = 42
VALIDATION_FRACTION = 0.2
# A max_depth of this value is treated as unlimited.
UNLIMITED_DEPTH = 30

# Columns that identify a trip or leak the target.
LEAKAGE_COLUMNS = ("id", *TIME_COLUMNS, "trip_duration", TARGET)


def _check_range(settings: object, name: str, low: float, high: float) -> None:
    value = getattr(settings, name)
    if not low <= value <= high:
        raise ValueError(f"{name} must lie between {low} and {high}, not {value}")


def _check_tree_settings(settings: object) -> None:
    _check_range(settings, "trees", 1, 10_000)
    _check_range(settings, "max_depth", 1, UNLIMITED_DEPTH)
    _check_range(settings, "max_bins", 2, 255)
    for name in ("min_leaf_rows", "cell_rows"):
        _check_range(settings, name, 1, 2**31 - 1)


@dataclass(frozen=True)
class LinearSettings:
    """Settings for ordinary least squares on standardized and one-hot encoded features."""

    fit_intercept: bool = True


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``cell_rows`` is the maximum row count for building a subtree in a single task. It does not
    affect results.
    """

    trees: int = 200
    max_depth: int = UNLIMITED_DEPTH
    min_leaf_rows: int = 5
    max_bins: int = 255
    cell_rows: int = 65_536

    def __post_init__(self):
        _check_tree_settings(self)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared error loss.

    If ``holdout_share`` is set, that fraction of the training rows is held out for early stopping
    at the first tree that increases the holdout error. ``l1`` and ``l2`` regularize leaf values,
    and ``feature_share`` is the fraction of features sampled per tree. See ``ForestSettings`` for
    ``cell_rows``.
    """

    trees: int
    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 0.0
    max_bins: int = 255
    holdout_share: float = 0.0
    cell_rows: int = 262_144

    def __post_init__(self):
        _check_tree_settings(self)
        for name in ("l1", "l2"):
            _check_range(self, name, 0, sys.float_info.max)
        for name in ("learning_rate", "row_share", "feature_share"):
            _check_range(self, name, 1e-6, 1)
        _check_range(self, "holdout_share", 0, 1)
        if self.holdout_share and self.is_penalized:
            raise ValueError(
                "A booster with penalties or a feature_share cannot stop early"
            )

    @property
    def is_penalized(self) -> bool:
        """Whether L1/L2 regularization or per-tree feature subsampling is enabled."""
        return bool(self.l1 or self.l2 or self.feature_share < 1)


ModelSettings = LinearSettings | ForestSettings | BoostingSettings
MODEL_KINDS = {
    "linear": LinearSettings,
    "forest": ForestSettings,
    "boosting": BoostingSettings,
}

# The five candidate models of a training run. Ties on error go to the model listed first.
DEFAULT_MODELS: dict[str, ModelSettings] = {
    "linear_regression": LinearSettings(),
    "random_forest": ForestSettings(trees=200, min_leaf_rows=5),
    "gradient_boosting": BoostingSettings(
        trees=200, max_depth=3, learning_rate=0.1, row_share=0.8
    ),
    "hist_gradient_boosting": BoostingSettings(
        trees=300, max_depth=5, learning_rate=0.1, min_leaf_rows=20, holdout_share=0.1
    ),
    "regularized_boosting": BoostingSettings(
        trees=600,
        max_depth=8,
        learning_rate=0.05,
        row_share=0.8,
        feature_share=0.8,
        min_leaf_rows=5,
        l2=1.0,
    ),
}


@dataclass(frozen=True)
class MonitoringSettings:
    """The model to monitor and its alert thresholds."""

    champion: str = "champion"
    min_eta_minutes: float = 0.0
    max_eta_minutes: float = 300.0
    drift_bins: int = 10
    accepted_rmse_sec: float = 276.09

    @property
    def eta_minutes(self) -> tuple[float, float]:
        return float(self.min_eta_minutes), float(self.max_eta_minutes)


@dataclass(frozen=True)
class Config:
    """Top-level job configuration. ``experiment`` and ``git_commit`` label the tracked runs."""

    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    validation_share: float = VALIDATION_FRACTION
    seed: int = SEED
    experiment: str = "trip-duration"
    git_commit: str = ""
    models: dict[str, ModelSettings] = field(default_factory=DEFAULT_MODELS.copy)
    monitoring: MonitoringSettings = MonitoringSettings()

    def __post_init__(self):
        _check_range(self, "validation_share", 0, 1)
        leaky_features = [name for name in self.features if name in LEAKAGE_COLUMNS]
        if leaky_features:
            raise ValueError(
                f"These columns must not be features: {', '.join(leaky_features)}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric_features, *self.categorical_features)

    @classmethod
    def from_toml(cls, text: str) -> "Config":
        """Parse a TOML config. Missing keys use their defaults; unknown keys raise an error."""
        kwargs = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in tomllib.loads(text).items()
        }
        if "models" in kwargs:
            kwargs["models"] = {
                name: MODEL_KINDS[settings.pop("kind")](**settings)
                for name, settings in kwargs["models"].items()
            }
        if "monitoring" in kwargs:
            kwargs["monitoring"] = MonitoringSettings(**kwargs["monitoring"])
        return cls(**kwargs)


DEFAULT_CONFIG = Config()
