"""Distribution drift, measured by the population stability index (PSI).

The reference and current inputs are long-format DataFrames whose ``value`` is finite or null. Bin
edges are computed per ``keys``, such as a feature or a grid cell; ``by`` adds grouping columns for
the current data, such as the day. Bin counts are partially aggregated within each task, so only
histograms are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tripflow.functions.numeric import TOLERANCE
from tripflow.operators.lookups import Lookup, create_local_df
from tripflow.operators.ordering import trailing_sums
from tripflow.operators.quantiles import aggregate_with_quantiles, approx_quantiles
from tripflow.operators.reshape import unpivot_categorical, unpivot_numeric
from tripflow.session import built_once

BINS = 10
# Lower bound on a bin's share, and the PSI thresholds for moderate and high drift.
MIN_SHARE = 1e-6
MODERATE_PSI = 0.10
HIGH_PSI = 0.25

DRIFT_COLUMNS = ("reference_values", "current_values", "out_of_range", "psi", "drift")

_FEATURE_KEYS = ["feature_no"]
_FEATURE_NAMES_SCHEMA = "feature_no int, feature string"


def classify_drift(psi: Column) -> Column:
    return (
        F.when(psi.isNull(), "UNAVAILABLE")
        .when(psi < MODERATE_PSI, "LOW")
        .when(psi < HIGH_PSI, "MODERATE")
        .otherwise("HIGH")
    )


def needs_retraining() -> Column:
    """Return whether the unrounded PSI (``index``) is strictly above the high threshold."""
    return F.col("index") > HIGH_PSI


def _with_drift_status(df: DataFrame, psi: Column) -> DataFrame:
    is_comparable = (F.col("reference_values") > 0) & (F.col("current_values") > 0)
    return df.withColumn("index", F.when(is_comparable, psi)).withColumns(
        {"psi": F.round("index", 6), "drift": classify_drift(F.col("index"))}
    )


def _share(count: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(count, total), F.lit(0.0))


def _bin_psi(reference_share: Column, current_share: Column) -> Column:
    expected, actual = (
        F.greatest(s, F.lit(MIN_SHARE)) for s in (reference_share, current_share)
    )
    return (actual - expected) * F.log(actual / expected)


def shared_numeric_columns(reference: DataFrame, current: DataFrame) -> list[str]:
    """Return the columns that are numeric or boolean in both DataFrames."""
    reference_cols, current_cols = (
        [f.name for f in df.schema if isinstance(f.dataType, NumericType | BooleanType)]
        for df in (reference, current)
    )
    return [name for name in reference_cols if name in current_cols]


@built_once
def _bin_edges(bins: int) -> Column:
    """Deduplicate ``quantiles`` into edges; a constant gets equal-width bins over value +/- 0.5."""
    quantiles = F.col("quantiles")
    distinct = F.filter(
        quantiles, lambda q, i: (i == 0) | (q - F.get(quantiles, i - 1) > TOLERANCE)
    )
    steps = F.sequence(F.lit(0), F.lit(bins))
    uniform = F.transform(steps, lambda step: F.get(quantiles, 0) - 0.5 + step / bins)
    edges = F.when(F.size(distinct) > 1, distinct).when(
        F.get(quantiles, 0).isNotNull(), uniform
    )
    return edges.alias("edges")


def exact_edges(
    reference: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute bin ``edges`` per key from exact reference quantiles; null if a key has no values."""
    inner_probs = {f"_cut_{step}": step / bins for step in range(1, bins)}
    bounds = F.min("value").alias("_first"), F.max("value").alias("_last")
    df = aggregate_with_quantiles(reference, keys, F.col("value"), inner_probs, *bounds)
    df = df.withColumn("quantiles", F.array("_first", *inner_probs, "_last"))
    return df.select(*keys, _bin_edges(bins))


def sketched_edges(
    reference: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute edges like ``exact_edges``, but in a single pass with approximate inner edges."""
    df = reference.groupBy(*keys).agg(
        approx_quantiles(F.col("value"), bins).alias("quantiles")
    )
    return df.select(*keys, _bin_edges(bins))


def _bin_number(bins: int) -> Column:
    """Return the 1-based bin number of ``value``; 0 if below all ``edges``, null if above them."""
    bin_sql = " + ".join(
        f"if(get(edges, {i}) - value <= {TOLERANCE}, 1, 0)" for i in range(bins)
    )
    within_upper_bound = f"value - try_element_at(edges, -1) <= {TOLERANCE}"
    return F.expr(f"if({within_upper_bound}, least({bin_sql}, size(edges) - 1), NULL)")


def histograms(
    values: DataFrame, edges: Lookup, by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compute the number of finite ``values`` and the bin ``counts`` per key and ``by`` group.

    Each bin includes its lower edge; the last also includes its upper edge. Out-of-range values
    are not binned. ``counts`` is zero-padded to ``bins`` entries. Supports streaming DataFrames.
    """
    counts = F.array(*(F.expr(f"count_if(_bin = {i + 1})") for i in range(bins)))
    return (
        edges.attach(values, "left")
        .withColumn("_bin", _bin_number(bins))
        .groupBy(*by, *edges.keys)
        .agg(F.count("value").alias("values"), counts.alias("counts"))
    )


def _join_histograms(
    reference: DataFrame, current: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join reference and current histograms, adding each side's ``total`` of in-range values."""

    def add_total_and_prefix(df: DataFrame, prefix: str) -> DataFrame:
        total = F.expr("aggregate(counts, 0L, (total, n) -> total + n)")
        renames = {name: f"{prefix}_{name}" for name in ("values", "counts", "total")}
        return df.withColumn("total", total).withColumnsRenamed(renames)

    joined = add_total_and_prefix(reference, "reference").join(
        add_total_and_prefix(current, "current"), list(keys), how
    )
    count_cols = [
        "reference_values",
        "reference_total",
        "current_values",
        "current_total",
    ]
    return joined.fillna(0, count_cols)


@built_once
def _histogram_psi() -> Column:
    psi_terms = F.zip_with(
        "reference_counts",
        "current_counts",
        lambda ref_count, cur_count: _bin_psi(
            _share(ref_count, F.col("reference_total")),
            _share(cur_count, F.col("current_total")),
        ),
    )
    return F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x)


def score_histograms(
    reference: DataFrame, current: DataFrame, keys: Sequence[str], how: str = "right"
) -> DataFrame:
    """Add ``DRIFT_COLUMNS`` and the unrounded PSI (``index``) to each current histogram.

    With ``how="full"``, keys present only in the reference are also reported.
    """
    out_of_range = F.expr("if(reference_values > 0, current_values - current_total, 0)")
    joined = _join_histograms(reference, current, keys, how).withColumn(
        "out_of_range", out_of_range
    )
    return _with_drift_status(joined, _histogram_psi())


def compute_drift(
    reference: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    how: str = "right",
    bins: int = BINS,
) -> DataFrame:
    """Compute the PSI of each current group against the reference values for the same key."""
    edges = Lookup(exact_edges(reference, keys, bins), keys)
    ref_hist = histograms(reference, edges, (), bins)
    cur_hist = histograms(current, edges, by, bins)
    return score_histograms(ref_hist, cur_hist, keys, how)


@dataclass(frozen=True)
class Baseline:
    """Reference histograms, with one ``profile`` row of bin edges and counts per feature."""

    edges: Lookup
    profile: DataFrame
    features: Sequence[str]
    bins: int

    @classmethod
    def learn(
        cls,
        reference: DataFrame,
        features: Sequence[str],
        bins: int = BINS,
        exact: bool = True,
    ) -> "Baseline":
        values = unpivot_numeric(reference, features)
        edges = Lookup(
            (exact_edges if exact else sketched_edges)(values, _FEATURE_KEYS, bins),
            _FEATURE_KEYS,
        )
        profile = (
            create_local_df(
                reference.sparkSession, enumerate(features), _FEATURE_NAMES_SCHEMA
            )
            .transform(edges.attach, "left")
            .join(histograms(values, edges, (), bins), _FEATURE_KEYS, "left")
        )
        return cls(edges, profile, features, bins)

    def save(self, path: str) -> dict:
        """Write the profile to Parquet and return the metadata required by ``load``."""
        self.profile.write.parquet(path)
        return {"path": path, "features": list(self.features), "bins": self.bins}

    @classmethod
    def load(cls, spark: SparkSession, metadata: dict) -> "Baseline":
        schema = f"{_FEATURE_NAMES_SCHEMA}, edges array<double>, values bigint, counts array<bigint>"
        profile = spark.read.schema(schema).parquet(metadata["path"])
        edges = Lookup(profile.select(*_FEATURE_KEYS, "edges"), _FEATURE_KEYS)
        return cls(edges, profile, metadata["features"], metadata["bins"])

    def count(self, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute histograms of the current data using the baseline's bin edges."""
        return histograms(
            unpivot_numeric(current, self.features, by), self.edges, by, self.bins
        )

    def score(self, current_histograms: DataFrame) -> DataFrame:
        return score_histograms(self.profile, current_histograms, _FEATURE_KEYS)

    def drift(self, current: DataFrame) -> DataFrame:
        """Return one row of drift metrics per feature, even if ``current`` is empty."""
        return score_histograms(
            self.profile, self.count(current), _FEATURE_KEYS, "left"
        )

    def rolling_drift(self, current: DataFrame, date_col: str, days: int) -> DataFrame:
        """Compute drift over the trailing ``days`` of each date by summing daily histograms."""
        bin_counts = {f"bin_{i}": F.get("counts", i) for i in range(self.bins)}
        daily = self.count(current, [date_col]).withColumns(bin_counts).drop("counts")
        rolling_histograms = trailing_sums(daily, "feature_no", date_col, days).select(
            date_col,
            "feature_no",
            F.col("window_values").alias("values"),
            F.array(*(f"window_{name}" for name in bin_counts)).alias("counts"),
        )
        return self.score(rolling_histograms)

    def bin_table(self, current: DataFrame) -> DataFrame:
        """Return one row per feature and bin with the reference and current counts and shares."""
        joined = _join_histograms(
            self.profile, self.count(current), _FEATURE_KEYS, "left"
        )
        lower_edges = F.slice("edges", 1, F.size("edges") - 1)
        sides = ("reference", "current")
        position = F.col("position")
        counts = {
            s: F.coalesce(F.get(f"{s}_counts", position), F.lit(0)) for s in sides
        }
        return joined.select(
            "*", F.posexplode(lower_edges).alias("position", "lower_edge")
        ).select(
            "feature",
            (position + 1).alias("bin_no"),
            "lower_edge",
            F.get("edges", position + 1).alias("upper_edge"),
            *(counts[s].alias(f"{s}_count") for s in sides),
            *(
                _share(counts[s], F.col(f"{s}_total")).alias(f"{s}_share")
                for s in sides
            ),
        )


def compute_numeric_drift(
    reference: DataFrame, current: DataFrame, bins: int = BINS
) -> DataFrame:
    """Compute drift for every column that is numeric or boolean in both DataFrames."""
    baseline = Baseline.learn(
        reference, shared_numeric_columns(reference, current), bins
    )
    return baseline.drift(current).select("feature", *DRIFT_COLUMNS)


def compute_categorical_drift(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute drift for categorical features of any cardinality, using one bin per category."""
    reference_long, current_long = (
        unpivot_categorical(df, features).withColumn("is_current", F.lit(is_current))
        for df, is_current in ((reference, False), (current, True))
    )
    category_counts = (
        reference_long.unionByName(current_long)
        .filter(F.isnotnull("category"))
        .groupBy("feature", "category")
        .agg(
            F.expr("count_if(NOT is_current) AS before"),
            F.count_if("is_current").alias("now"),
        )
    )
    # The totals have one row per requested feature, so they are safe to broadcast.
    totals = category_counts.groupBy("feature").agg(
        F.sum("before").alias("reference_values"), F.sum("now").alias("current_values")
    )
    psi_term = _bin_psi(
        _share(F.col("before"), F.col("reference_values")),
        _share(F.col("now"), F.col("current_values")),
    )
    unseen_count = F.when(F.col("before") == 0, F.col("now"))
    scores = (
        category_counts.join(F.broadcast(totals), "feature")
        .groupBy(*totals.columns)
        .agg(F.sum(unseen_count).alias("unseen_values"), F.sum(psi_term).alias("index"))
    )
    all_features = create_local_df(
        reference.sparkSession, zip(features), "feature string"
    )
    all_scores = all_features.join(scores, "feature", "left").fillna(0)
    return _with_drift_status(all_scores, F.col("index")).drop("index")
