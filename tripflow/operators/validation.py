"""Validate raw trips for training and report rejection reasons.

A trip passes five stages in order: both ``times`` can be parsed, its ``id`` is present and unique,
its values are within their ``ranges``, and its ``distance`` and ``speed`` are physically plausible.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_miles, speed_mph, trip_endpoint
from tripflow.functions.numeric import in_range, parse_double, parse_whole
from tripflow.functions.temporal import parse_meter_time
from tripflow.operators.lookups import Lookup
from tripflow.operators.reshape import quoted, with_columns_no_pushdown
from tripflow.schemas import (
    COORDINATES,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    TRIP_TYPES,
    require_columns,
)
from tripflow.session import built_once
from tripflow.sources.storage import materialize

# Validation thresholds. All bounds are inclusive.
VALID_VENDOR_IDS = (1, 2)
PASSENGER_RANGE = (1, 8)
LATITUDE_RANGE = (40.50, 40.92)
LONGITUDE_RANGE = (-74.25, -73.70)
DURATION_RANGE_SECONDS = (11, 7200)
DISTANCE_RANGE_MILES = (0.05, 50.0)
SPEED_RANGE_MPH = (0.5, 80.0)

STAGES = ("times", "id", "ranges", "distance", "speed")
RULES = (
    *(name for name in TRIP_COLUMNS if name != "store_and_fwd_flag"),
    "distance",
    "speed",
)
ROW_COUNTS = ("initial_rows", "retained_rows", "removed_rows")


def coerce_trips(raw_df: DataFrame) -> DataFrame:
    """Check that the required columns exist and cast them to the trip schema.

    A value that cannot be cast, such as 1.5 passengers, becomes null and later fails its
    rule. Columns outside the schema pass through unchanged.
    """
    require_columns(raw_df, TRIP_COLUMNS, "trip columns")
    parsers = {"bigint": parse_whole, "double": parse_double}
    actual_types = dict(raw_df.dtypes)
    coerced = {}
    for name, dtype in TRIP_TYPES.items():
        if actual_types[name] != dtype:
            text = F.col(name).cast("string")
            if actual_types[name].startswith("timestamp"):
                text = F.substring_index(text, ".", 1)
            coerced[name] = parsers[dtype](F.trim(text)) if dtype in parsers else text
    return raw_df.withColumns(coerced) if coerced else raw_df


def _all_rules_pass(rules: dict[str, Column]) -> Column:
    return reduce(operator.and_, rules.values())


@built_once
def parsed_times() -> dict[str, Column]:
    return {name: parse_meter_time(F.col(name)) for name in TIME_COLUMNS}


@built_once
def _time_rules() -> dict[str, Column]:
    return {name: timestamp.isNotNull() for name, timestamp in parsed_times().items()}


@built_once
def _area_rules() -> dict[str, Column]:
    return {
        name: in_range(
            F.col(name),
            LATITUDE_RANGE if name.endswith("latitude") else LONGITUDE_RANGE,
        )
        for name in COORDINATES
    }


@built_once
def _range_rules() -> dict[str, Column]:
    return {
        "vendor_id": F.coalesce(
            F.col("vendor_id").isin(*VALID_VENDOR_IDS), F.lit(False)
        ),
        "passenger_count": in_range(F.col("passenger_count"), PASSENGER_RANGE),
        **_area_rules(),
        "trip_duration": in_range(F.col("trip_duration"), DURATION_RANGE_SECONDS),
    }


@built_once
def _physics_rules() -> dict[str, Column]:
    miles = haversine_miles(trip_endpoint("pickup"), trip_endpoint("dropoff"))
    return {
        "distance": in_range(miles, DISTANCE_RANGE_MILES),
        "speed": in_range(speed_mph(miles, F.col("trip_duration")), SPEED_RANGE_MPH),
    }


def in_service_area() -> Column:
    """Check that both pickup and dropoff are within the area that models are trained on."""
    return _all_rules_pass(_area_rules())


@built_once
def row_verdict() -> Column:
    """Return the first stage that a raw trip fails using row-level checks only, or ``valid``.

    The id stage checks only for a null id here, not for duplicates.
    """
    physics_rules = _physics_rules()
    return (
        F.when(~_all_rules_pass(_time_rules()), "times")
        .when(F.col("id").isNull(), "id")
        .when(~_all_rules_pass(_range_rules()), "ranges")
        .when(~physics_rules["distance"], "distance")
        .when(~physics_rules["speed"], "speed")
        .otherwise("valid")
    )


def identified_trips(raw_df: DataFrame) -> DataFrame:
    """Parse both timestamps and drop rows with a null id or an invalid timestamp."""
    return (
        coerce_trips(raw_df)
        .withColumns(parsed_times())
        .dropna(subset=["id", *TIME_COLUMNS])
    )


def _count_duplicate_ids(trips: DataFrame) -> Lookup:
    """Materialize a lookup of duplicate ids and their row counts (``copies``), shuffling only ids.

    Partial aggregation reduces each id to one row per task before the shuffle, so even a
    placeholder id on a third of the table causes no skew.
    """
    id_counts = identified_trips(trips).groupBy("id").agg(F.count("*").alias("copies"))
    return Lookup(
        materialize(id_counts.filter("copies > 1"), "repeated-ids"), ["id"], "copies"
    )


@built_once
def _scan_filter() -> Column:
    """Express the range rules as plain comparisons that Spark can push down to the file scan."""
    bounds = {
        name: LATITUDE_RANGE if name.endswith("latitude") else LONGITUDE_RANGE
        for name in COORDINATES
    }
    bounds |= {
        "passenger_count": PASSENGER_RANGE,
        "trip_duration": DURATION_RANGE_SECONDS,
    }
    in_bounds = {name: F.col(name).between(*limits) for name, limits in bounds.items()}
    return F.col("vendor_id").isin(*VALID_VENDOR_IDS) & _all_rules_pass(in_bounds)


def filter_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return the trips that pass every stage. All rows with a duplicate id are dropped.

    Ids are counted eagerly. The trips are then filtered without a shuffle, unless there are too
    many duplicate ids to broadcast.
    """
    candidates = identified_trips(raw_df).filter(
        _scan_filter() & _all_rules_pass(_physics_rules())
    )
    return (
        _count_duplicate_ids(raw_df)
        .attach(candidates, "left_anti")
        .select(*map(quoted, raw_df.columns))
    )


def _flag_duplicate_ids(trips: DataFrame) -> DataFrame:
    """Add an ``id_repeats`` flag that is true for rows with a duplicate id."""
    joined = _count_duplicate_ids(trips).attach(
        trips.select("id", F.struct("*").alias("trip")), "left"
    )
    return joined.select("trip.*", F.isnotnull("copies").alias("id_repeats"))


def with_validation_status(raw_df: DataFrame) -> DataFrame:
    """Add ``verdict`` to every raw row: the first stage that it fails, or ``valid``."""
    validated = _flag_duplicate_ids(coerce_trips(raw_df)).withColumn(
        "verdict", row_verdict()
    )
    is_duplicate = F.col("id_repeats") & (F.col("verdict") != "times")
    status = F.when(is_duplicate, "id").otherwise(F.col("verdict"))
    return validated.withColumn("verdict", status).drop("id_repeats")


def _failed_rule_names(rules: dict[str, Column]) -> Column:
    """Return the names of the failed rules, sorted and comma-separated."""
    return F.concat_ws(",", *(F.when(~rules[name], name) for name in sorted(rules)))


def with_failure_reasons(raw_df: DataFrame) -> DataFrame:
    """Add the first failing ``stage`` and that stage's ``failed_rules`` to every raw row.

    The stages here are ``times``, ``schema`` (id and ranges) and ``physics`` (distance and speed).
    All rules within a stage are checked. Both columns are null for a valid trip.
    """
    trips = coerce_trips(raw_df)
    id_rule = {"id": F.col("id").isNotNull() & ~F.col("id_repeats")}
    stages = {
        "times": _time_rules(),
        "schema": id_rule | _range_rules(),
        "physics": _physics_rules(),
    }
    validated = with_columns_no_pushdown(
        _flag_duplicate_ids(trips),
        {f"_{stage}": _failed_rule_names(rules) for stage, rules in stages.items()},
    )
    failures = {stage: F.col(f"_{stage}") for stage in stages}
    failed_stage = F.coalesce(
        *(F.when(names != "", stage) for stage, names in failures.items())
    )
    failed_rules = F.coalesce(
        *(F.when(names != "", names) for names in failures.values())
    )
    return validated.select(
        *trips.columns,
        failed_stage.alias("stage"),
        F.split(failed_rules, ",").alias("failed_rules"),
    )


def count_rows_by_stage(raw_df: DataFrame) -> DataFrame:
    """Count input and output rows per stage, attributing each rejection to the first failed stage."""
    status = F.col("verdict")
    post_id_stages = STAGES[2:]
    counts_by_id = (
        coerce_trips(raw_df)
        .select("id", row_verdict().alias("verdict"))
        .groupBy("id")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(status == stage).alias(stage)
                for stage in ("times", *post_id_stages)
            ),
        )
    )
    valid_time_count = F.col("rows") - F.col("times")
    is_unique = F.col("id").isNotNull() & (valid_time_count == 1)
    count_exprs = {
        "rows": F.col("rows"),
        "times": F.col("times"),
        "id": F.when(~is_unique, valid_time_count),
        **{stage: F.when(is_unique, F.col(stage)) for stage in post_id_stages},
    }
    totals = counts_by_id.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    stage_stats, rows_in = [], F.col("rows")
    for stage_no, stage in enumerate(STAGES, start=1):
        rows_out = rows_in - F.col(stage)
        stage_stats.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                rows_in.alias("rows_in"),
                F.col(stage).alias("rows_removed"),
                rows_out.alias("rows_out"),
                F.try_divide(rows_out, F.col("rows")).alias("retained_share"),
            )
        )
        rows_in = rows_out
    return totals.select(F.inline(F.array(*stage_stats)))
