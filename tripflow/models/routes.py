"""Baseline model that predicts trip duration from the historical average for the route."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell, trip_endpoint
from tripflow.operators.lookups import Lookup
from tripflow.schemas import TARGET
from tripflow.sources.storage import materialize

MIN_TRIPS = 5
BANDS_PER_MILE = 4
# Grouping keys for each fallback level, from most to least specific.
GROUPING_KEYS = {
    "route_and_period": ("route", "is_rush_hour"),
    "route": ("route",),
    "distance_and_period": ("distance_band", "is_rush_hour"),
}


def _with_route(trips_df: DataFrame) -> DataFrame:
    cell_coords = (
        coord
        for endpoint in ("pickup", "dropoff")
        for coord in grid_cell(trip_endpoint(endpoint))
    )
    band = F.floor(F.col("haversine_dist") * BANDS_PER_MILE)
    return trips_df.withColumns(
        {"route": F.concat_ws(" ", *cell_coords), "distance_band": band}
    )


@dataclass(frozen=True)
class RouteTable:
    """Mean log duration for each level in ``GROUPING_KEYS``, and overall (None without trips)."""

    means: dict[str, Lookup]
    overall: float | None

    @classmethod
    def fit(cls, train_df: DataFrame, min_trips: int = MIN_TRIPS) -> "RouteTable":
        """Aggregate at the finest grain in a single pass, then roll up to each fallback level."""
        grouped = _with_route(train_df).groupBy(
            "route", "distance_band", "is_rush_hour"
        )
        agg_exprs = F.count(TARGET).alias("trips"), F.sum(TARGET).alias("total")
        totals_df = materialize(grouped.agg(*agg_exprs), "routes")
        means = {}
        mean = F.try_divide(F.sum("total"), F.sum("trips"))
        for basis, keys in GROUPING_KEYS.items():
            rollup_df = totals_df.groupBy(*keys).agg(
                F.sum("trips").alias("_n"), mean.alias(f"_{basis}")
            )
            means[basis] = Lookup(
                rollup_df.filter(F.col("_n") >= min_trips), keys, "_n"
            )
        return cls(means, totals_df.agg(mean).first()[0])

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and its ``basis``, the most specific grouping with enough trips."""
        df = _with_route(trips_df)
        for lookup in self.means.values():
            df = lookup.attach(df, "left").drop("_n")
        candidates = {basis: F.col(f"_{basis}") for basis in self.means}
        candidates["overall"] = F.lit(self.overall).cast("double")
        basis = F.coalesce(
            *(F.when(mean.isNotNull(), name) for name, mean in candidates.items())
        )
        return df.select(
            *trips_df.columns,
            basis.alias("basis"),
            F.coalesce(*candidates.values()).alias("predicted_log"),
        )
