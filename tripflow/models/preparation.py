"""Preprocessing fitted on the training data: imputation, scaling and one-hot encoding.

MLlib's stages differ in ways that matter here: its median is approximate, its scaler divides by
the sample standard deviation, and its imputer does not support string columns.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numeric import finite_or_null
from tripflow.operators.lookups import Lookup
from tripflow.operators.ordering import number_rows
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.operators.reshape import unpivot_categorical, unpivot_numeric
from tripflow.session import run_concurrently
from tripflow.sources import storage

# Maximum number of levels to inline in the query plan. Above this, a lookup table is joined.
MAX_INLINE_LEVELS = 64
_LEVEL_METADATA_FIELDS = ("fill_value", "count", "listed")


@dataclass(frozen=True)
class Scaling:
    """A numeric feature's median, mean, standard deviation and range; all None if always missing."""

    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class Levels:
    """A categorical feature's mode and its ``count`` distinct levels in ascending order.

    Levels are stored inline in ``listed``, or in a ``table`` mapping ``_level`` to a 1-based ``_slot``.
    """

    fill_value: int | str | None
    count: int
    listed: list | None = None
    table: DataFrame | None = None

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.table, ["_level"])

    def filled(self, feature: str) -> Column:
        return F.coalesce(feature, F.lit(self.fill_value))

    def with_indicators(
        self, df: DataFrame, feature: str, output_col: str
    ) -> DataFrame:
        """Add a one-hot encoded array column. Levels unseen in training encode as all zeros."""
        indexed_df = df.withColumn("_level", self.filled(feature))
        if self.table is None:
            level_index = F.array_position(F.lit(self.listed), F.col("_level"))
            indexed_df = indexed_df.withColumn("_slot", level_index)
        else:
            indexed_df = self._lookup.attach(indexed_df, "left")
        # Every encoding is a slice of the same constant array: a 1 padded with zeros on both sides.
        zeros = F.array_repeat(F.lit(0), self.count)
        start = (self.count + 2 - F.zeroifnull("_slot")).cast("int")
        one_hot = F.slice(F.concat(zeros, F.lit([1]), zeros), start, self.count)
        return indexed_df.withColumn(output_col, one_hot).drop("_level", "_slot")


def learn_scalings(train: DataFrame, features: Sequence[str]) -> dict[str, Scaling]:
    """Compute each feature's exact median, and its mean and population stddev after imputation."""
    value = F.col("value")
    stats_df = aggregate_with_quantiles(
        unpivot_numeric(train, features),
        ["feature_no"],
        value,
        {"fill_value": 0.5},
        (F.count(value) / F.count("*")).alias("present"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    # An imputed column is a mixture of the observed values and a point mass at the median.
    non_null_rate = F.col("present")
    median_offset = F.col("fill_value") - F.col("mean")
    center = F.col("mean") + (1 - non_null_rate) * median_offset
    stddev = F.sqrt(
        non_null_rate
        * (F.col("variance") + (1 - non_null_rate) * median_offset * median_offset)
    )
    scale = F.when((F.col("low") == F.col("high")) | (stddev == 0), 1.0).otherwise(
        stddev
    )
    rows = stats_df.select(
        "feature_no", "fill_value", center, scale, "low", "high"
    ).collect()
    scalings = {features[feature_idx]: Scaling(*stats) for feature_idx, *stats in rows}
    return {feature: scalings.get(feature, Scaling()) for feature in features}


def learn_levels(train: DataFrame, feature: str) -> Levels:
    """Find a feature's levels. The fill value is the mode, with ties going to the smallest level."""
    counts_df = train.filter(F.isnotnull(feature)).groupBy(feature).count()
    if (
        len(counts := dict(sorted(counts_df.take(MAX_INLINE_LEVELS + 1))))
        <= MAX_INLINE_LEVELS
    ):
        return Levels(
            max(counts, key=counts.get, default=None), len(counts), list(counts)
        )
    levels_df = number_rows(
        counts_df.toDF("_level", "rows"), [F.col("_level")], "_slot"
    )
    most_frequent = levels_df.orderBy(F.desc("rows"), "_level").first()["_level"]
    return Levels(most_frequent, levels_df.count(), table=levels_df.drop("rows"))


@dataclass(frozen=True)
class Preparation:
    numeric: dict[str, Scaling]
    categorical: dict[str, Levels]

    @classmethod
    def learn(
        cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "Preparation":
        level_jobs = [partial(learn_levels, train, feature) for feature in categorical]
        scalings, *levels = run_concurrently(
            train.sparkSession, [partial(learn_scalings, train, numeric), *level_jobs]
        )
        return cls(scalings, dict(zip(categorical, levels)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        level_metadata = {}
        for i, (name, levels) in enumerate(self.categorical.items()):
            level_metadata[name] = {
                field: getattr(levels, field) for field in _LEVEL_METADATA_FIELDS
            }
            if levels.table is not None:
                levels.table.write.parquet(f"{model_dir}/levels/{i}")
        scalings = {name: asdict(scaling) for name, scaling in self.numeric.items()}
        metadata = {"numeric": scalings, "categorical": level_metadata}
        storage.write_json(spark, f"{model_dir}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Preparation":
        metadata = storage.read_json(spark, f"{model_dir}/preparation.json")
        levels = {}
        for i, (name, params) in enumerate(metadata["categorical"].items()):
            is_inline = params["listed"] is not None
            levels_df = (
                None if is_inline else spark.read.parquet(f"{model_dir}/levels/{i}")
            )
            levels[name] = Levels(**params, table=levels_df)
        return cls(
            {name: Scaling(**params) for name, params in metadata["numeric"].items()},
            levels,
        )

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def fill_values(self) -> dict:
        return {
            name: stats.fill_value
            for name, stats in (self.numeric | self.categorical).items()
        }

    def filled(self, feature: str) -> Column:
        """Return a numeric feature with null, NaN and infinite values imputed."""
        value = finite_or_null(F.col(feature).cast("double"))
        return F.coalesce(value, F.lit(self.numeric[feature].fill_value))

    def standardized(self, feature: str) -> Column:
        scaling = self.numeric[feature]
        return (self.filled(feature) - F.lit(scaling.center)) / F.lit(scaling.spread)

    def with_vector(
        self, df: DataFrame, output_col: str, standardized: bool = False
    ) -> DataFrame:
        """Add the feature vector as an array column: numeric features, then one-hot encodings."""
        numeric_array = F.array(
            *map(self.standardized if standardized else self.filled, self.numeric)
        )
        one_hot_cols = [f"_indicators_{i}" for i in range(len(self.categorical))]
        for col_name, (feature, levels) in zip(one_hot_cols, self.categorical.items()):
            df = levels.with_indicators(df, feature, col_name)
        arrays = (
            array.cast("array<double>")
            for array in (numeric_array, *map(F.col, one_hot_cols))
        )
        return df.withColumn(output_col, F.concat(*arrays)).drop(*one_hot_cols)


def level_report(trips_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report each level's one-hot index and row count per ``split``, after imputing nulls."""
    splits = {
        f"{split}_rows": F.col("split") == split for split in ("train", "validation")
    }
    counts_df = (
        unpivot_categorical(trips_df, features, ["split"])
        .groupBy("feature", "category")
        .agg(*(F.count_if(in_split).alias(name) for name, in_split in splits.items()))
    )
    is_null = F.isnull("category")
    in_train = ~is_null & (F.col("train_rows") > 0)
    levels_df = number_rows(
        counts_df, [F.col("feature"), in_train, F.col("category")], "position"
    )
    mode_sort_key = F.struct((-F.col("train_rows")).alias("rarity"), "category")
    # One row per requested feature, so this is safe to broadcast.
    feature_stats_df = levels_df.groupBy("feature").agg(
        F.min(F.when(in_train, F.col("position"))).alias("first_position"),
        F.min(F.when(in_train, mode_sort_key))["category"].alias("fill"),
        *(
            F.sum(F.when(is_null, F.col(name)).otherwise(0)).alias(f"null_{name}")
            for name in splits
        ),
    )
    is_fill = F.col("category").eqNullSafe(F.col("fill"))
    return (
        levels_df.filter(~is_null)
        .join(F.broadcast(feature_stats_df), "feature")
        .select(
            "feature",
            "category",
            F.when(in_train, F.col("position") - F.col("first_position"))
            .cast("int")
            .alias("slot"),
            is_fill.alias("is_fill"),
            *(
                (F.col(c) + F.col(f"null_{c}") * is_fill.cast("int")).alias(c)
                for c in splits
            ),
        )
    )
