"""Linear models of log duration, stored as terms and scored as a single Column expression.

Weights of high-cardinality features stay in a DataFrame throughout and are joined for scoring.
"""

import math
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import LinearSettings
from tripflow.functions.numeric import finite_or_null, is_finite, balanced_sum
from tripflow.models.preparation import Levels
from tripflow.models.training_set import TrainingSet
from tripflow.operators.lookups import Lookup
from tripflow.operators.moments import group_moments
from tripflow.schemas import MODEL_FEATURES, TARGET
from tripflow.sources import storage

INTERCEPT = "intercept"
# Stored models with up to this many terms are inlined in the query plan; Spark aggregates the rest.
MAX_INLINE_TERMS = 256
# Standardized values this small are treated as floating-point error.
ZERO_TOLERANCE = 1e-9
# Models stored in a terms table have no fill values of their own; a missing flag defaults to N.
TERM_TABLE_FILL_VALUES = {"store_and_fwd_flag": "N"}


@dataclass(frozen=True)
class Term:
    """Adds ``weight * (x - center) / spread``; with a ``category``, x is that level's indicator."""

    feature: str
    category: str | None
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model. ``level_weights`` holds extra indicator terms (feature, category, weight)."""

    terms: list[Term]
    fill_values: dict = field(default_factory=dict)
    level_weights: DataFrame | None = None

    @cached_property
    def _lookups(self) -> dict[str, Lookup]:
        if (weights := self.level_weights) is None:
            return {}
        columns = F.col("category").alias("_level"), F.col("weight").alias("_weight")
        return {
            name: Lookup(
                weights.filter(F.col("feature") == name).select(*columns), ["_level"]
            )
            for (name,) in sorted(weights.select("feature").distinct().collect())
        }

    @property
    def features(self) -> list[str]:
        inline_features = (
            term.feature for term in self.terms if term.feature != INTERCEPT
        )
        return list(dict.fromkeys([*inline_features, *self._lookups]))

    @property
    def tree_count(self) -> int:
        return 0

    @property
    def is_computable(self) -> bool:
        params = (param for t in self.terms for param in (t.center, t.spread, t.weight))
        return all(map(math.isfinite, params)) and all(
            term.spread for term in self.terms
        )

    def _level(self, feature: str) -> Column:
        return F.coalesce(feature, F.lit(self.fill_values.get(feature))).cast("string")

    def _input(self, term: Term) -> Column:
        if term.feature == INTERCEPT:
            return F.lit(1.0)
        if term.category is not None:
            return self._level(term.feature).eqNullSafe(term.category).cast("double")
        value = F.col(term.feature).try_cast("double")
        fill = self.fill_values.get(term.feature)
        return (
            F.coalesce(finite_or_null(value), F.lit(fill))
            if isinstance(fill, float)
            else value
        )

    def predict(self, df: DataFrame, output_col: str = "predicted_log") -> DataFrame:
        """Add the predicted log duration, or null if any term has a zero ``spread``."""
        if not all(term.spread for term in self.terms):
            return df.withColumn(output_col, F.lit(None).cast("double"))
        contributions = [
            (self._input(t) - t.center) * (t.weight / t.spread) for t in self.terms
        ]
        df = df.withColumn(output_col, balanced_sum(contributions))
        for feature, lookup in self._lookups.items():
            joined = lookup.attach(
                df.withColumn("_level", self._level(feature)), "left"
            )
            scored = joined.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("_weight")
            )
            df = scored.drop("_level", "_weight")
        return df

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if self.level_weights is not None:
            self.level_weights.write.parquet(f"{model_dir}/level_weights")
        data = {"terms": list(map(asdict, self.terms)), "fill_values": self.fill_values}
        storage.write_json(spark, f"{model_dir}/terms.json", data)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        data = storage.read_json(spark, f"{model_dir}/terms.json")
        path = f"{model_dir}/level_weights"
        weights = spark.read.parquet(path) if storage.exists(spark, path) else None
        return cls(
            [Term(**term) for term in data["terms"]], data["fill_values"], weights
        )

    @classmethod
    def fit(cls, training: TrainingSet, settings: LinearSettings) -> "LinearModel":
        """Fit least squares from single-pass moments. Handles collinear and constant inputs.

        High-cardinality features are not one-hot encoded. Instead, all other columns are demeaned
        within each level, which gives the same fit (the Frisch-Waugh-Lovell theorem).
        """
        categorical = training.preparation.categorical
        high_card = {
            name: levels
            for name, levels in categorical.items()
            if levels.table is not None
        }
        low_card = {
            name: levels for name, levels in categorical.items() if levels.table is None
        }
        preparation = replace(training.preparation, categorical=low_card)
        # A high-cardinality feature's indicators sum to a constant, so they act as an intercept.
        offset = training.labels.mean if high_card else 0.0
        values = F.concat(
            F.transform("_values", F.zeroifnull), F.array(F.col(TARGET) - offset)
        )
        df = preparation.with_vector(training.rows, "_values", standardized=True)
        df = df.withColumn("_values", values)

        inputs = [
            (name, None, s.center, s.spread) for name, s in preparation.numeric.items()
        ]
        for name, levels in preparation.categorical.items():
            inputs += [
                (name, _level_to_string(level), 0.0, 1.0) for level in levels.listed
            ]
        df, means = _demean_by_level(df, high_card, len(inputs) + 1)
        moments = group_moments(df, F.col("_values"))[0]
        solution = (
            moments if settings.fit_intercept else moments.about_zero()
        ).least_squares()
        terms = [Term(INTERCEPT, None, 0.0, 1.0, solution.intercept + offset)]
        terms += [
            Term(*spec, w)
            for spec, w in zip(inputs, solution.weights.tolist())
            if spec[3]
        ]
        weights = _level_weights(means, solution.weights) if high_card else None
        return cls(terms, training.preparation.fill_values, weights)


def _subtract_mean(value: Column, mean: Column) -> Column:
    """Subtract the mean, zeroing rounding error so columns constant within levels drop out."""
    return F.when(F.abs(value - mean) > ZERO_TOLERANCE / 1000, value - mean).otherwise(
        0.0
    )


def _demean_by_level(
    df: DataFrame, features: dict[str, Levels], vector_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Subtract per-level means from ``_values``. Return the result and the subtracted means.

    A single feature needs one pass. Multiple features are demeaned in turn until convergence.
    """
    level_means = []
    max_abs_mean = math.inf if features else 0
    while max_abs_mean > ZERO_TOLERANCE:
        for name, levels in features.items():
            df = df.withColumn("category", levels.filled(name).cast("string"))
            mean = F.array(
                *(F.avg(F.get("_values", index)) for index in range(vector_size))
            )
            per_level = df.groupBy("category").agg(
                mean.alias("mean"), F.count("*").alias("rows")
            )
            means = Lookup(per_level, ["category"], "rows")
            demeaned = F.zip_with("_values", "mean", _subtract_mean).alias("_values")
            df = storage.materialize(
                means.attach(df).select(demeaned, *features), "centered"
            )
            level_means.append(means.figures.withColumn("feature", F.lit(name)))
        magnitudes = means.figures.select(
            F.array_max(F.transform("mean", F.abs)).alias("size")
        )
        max_abs_mean = (
            magnitudes.agg(F.max("size")).first()[0] if len(features) > 1 else 0
        )
    return df, level_means


def _level_weights(means: list[DataFrame], weights: np.ndarray) -> DataFrame:
    """Compute each level's weight as its mean label minus the weighted means of other inputs."""
    factors = enumerate([*(-weights).tolist(), 1.0])
    residual = F.sum(
        balanced_sum([F.get("mean", index) * factor for index, factor in factors])
    )
    df = (
        reduce(DataFrame.union, means)
        .groupBy("feature", "category")
        .agg(residual.alias("weight"))
    )
    return storage.materialize(df, "level-weights")


def _level_to_string(level: bool | int | str) -> str:
    """Format a level to match Spark's cast to string."""
    return str(level).lower() if isinstance(level, bool) else str(level)


def _build_linear_model(terms: DataFrame) -> LinearModel:
    """Aggregate a model's terms into an intercept, per-feature slopes and a level weights table."""
    feature = F.col("feature")
    slope = F.try_divide("weight", "spread")
    is_level = F.isnotnull("category") & (feature != INTERCEPT)
    is_valid = (
        is_finite(F.col("center")) & is_finite(F.col("spread")) & is_finite(slope)
    )
    per_feature = terms.groupBy("feature").agg(
        F.sum(F.when(~is_level, slope)).alias("slope"),
        F.sum(F.when(is_valid, -F.col("center") * slope).otherwise(math.nan)).alias(
            "constant"
        ),
        F.min("term_no").alias("first"),
    )
    feature_rows = per_feature.orderBy("first").collect()
    slopes = (row for row in feature_rows if row.slope is not None)
    inline_terms = [Term(row.feature, None, 0.0, 1.0, row.slope) for row in slopes]
    inline_terms.append(
        Term(INTERCEPT, None, 0.0, 1.0, sum(row.constant for row in feature_rows))
    )
    levels = (
        terms.filter(is_level)
        .groupBy("feature", "category")
        .agg(F.sum(slope).alias("weight"))
    )
    return LinearModel(
        inline_terms,
        TERM_TABLE_FILL_VALUES,
        storage.materialize(levels, "level-weights"),
    )


def models_from_terms(terms: DataFrame, names: list[str]) -> dict[str, LinearModel]:
    """Load the named models from a terms table. Raise ``LookupError`` if any has no terms."""
    name_col = F.col("model_name")
    sizes = dict(
        terms.filter(name_col.isin(names)).groupBy("model_name").count().collect()
    )
    for name in names:
        if name not in sizes:
            raise LookupError(f"Cannot load model {name}: it has no terms")
    inline_terms = terms.filter(
        name_col.isin([name for name in names if sizes[name] <= MAX_INLINE_TERMS])
    )
    columns = (
        "model_name",
        "term_no",
        "feature",
        "category",
        "center",
        "spread",
        "weight",
    )
    rows = sorted(inline_terms.select(*columns).collect(), key=lambda row: row[:2])
    models = {
        name: LinearModel(
            [Term(*row[2:]) for row in model_rows], TERM_TABLE_FILL_VALUES
        )
        for name, model_rows in groupby(rows, key=lambda row: row.model_name)
    }
    return {
        name: models.get(name) or _build_linear_model(terms.filter(name_col == name))
        for name in names
    }


def check_model_features(terms: DataFrame) -> DataFrame:
    """List each model's expected features in training order, and any that requests lack."""
    first_use = terms.groupBy("model_name", "feature").agg(
        F.min("term_no").alias("term_no")
    )
    feature_entry = F.when(
        F.col("feature") != INTERCEPT, F.struct("term_no", "feature")
    )
    expected = first_use.groupBy("model_name").agg(
        F.sort_array(F.collect_list(feature_entry))["feature"].alias(
            "expected_features"
        )
    )
    missing = F.array_except("expected_features", F.lit(list(MODEL_FEATURES)))
    return expected.withColumns(
        {
            "feature_count": F.size("expected_features"),
            "missing_features": missing,
            "servable": F.size(missing) == 0,
        }
    )
