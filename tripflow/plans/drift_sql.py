"""DuckDB reference queries for the drift reports."""

from tripflow.plans.inputs_sql import (
    ACCEPTED_REQUESTS,
    HISTORY_FEATURES,
    PREDICTIONS,
    SPLIT_HISTORY,
)
from tripflow.schemas import NUMERIC_FEATURES

TRAFFIC_FEATURES = (
    "trip_distance",
    "passenger_count",
    "vendor_id",
    "pickup_longitude",
    "pickup_latitude",
    "is_shared",
    "surge_factor",
    "gps_error_m",
)
_DRIFT_STATUS_COLUMNS = """round(stability, 6) AS psi,
    CASE WHEN stability IS NULL THEN 'UNAVAILABLE' WHEN stability < 0.10 THEN 'LOW'
        WHEN stability < 0.25 THEN 'MODERATE' ELSE 'HIGH' END AS drift"""


def cells(
    source_sql: str, features: tuple[str, ...], value_template: str = "{}::DOUBLE"
) -> str:
    values = ", ".join(value_template.format(name) for name in features)
    return f"""
    SELECT *, unnest({list(features)}) AS feature, unnest([{values}]) AS value FROM ({source_sql})"""


def _histograms_sql(
    reference_sql: str, current_sql: str, join_keys: str, group_keys: str
) -> str:
    """Build CTEs for reference and current histograms. ``group_keys`` must include ``join_keys``."""
    in_bin = """value >= lower_edge - 1e-9
        AND if(is_last, value <= upper_edge + 1e-9, value < upper_edge - 1e-9)"""
    return f"""
    WITH old AS MATERIALIZED (
        SELECT {join_keys}, if(isfinite(value), value, NULL) AS value FROM ({reference_sql})
    ), new AS MATERIALIZED (
        SELECT {group_keys}, if(isfinite(value), value, NULL) AS value FROM ({current_sql})
    ), deciles AS (
        SELECT {join_keys}, count(value) AS reference_values,
            quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS cuts
        FROM old GROUP BY ALL
    ), edges AS (
        SELECT {join_keys}, if(cuts[11] - cuts[1] <= 1e-9,
            list_transform(range(11), lambda k: cuts[1] - 0.5 + k / 10),
            list_filter(cuts, lambda cut, k: k = 1 OR cut - cuts[k - 1] > 1e-9)) AS edges
        FROM deciles WHERE reference_values > 0
    ), bins AS (
        SELECT {join_keys}, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge,
            edges[bin_no + 1] AS upper_edge, bin_no + 1 = len(edges) AS is_last
        FROM (SELECT *, unnest(range(1, len(edges))) AS bin_no FROM edges)
    ), old_bins AS (
        SELECT bins.*, count(*) FILTER ({in_bin}) AS reference_count
        FROM bins JOIN old USING ({join_keys}) GROUP BY ALL
    ), both_bins AS (
        SELECT {group_keys}, bin_no, lower_edge, upper_edge, reference_count,
            count(*) FILTER ({in_bin}) AS current_count
        FROM old_bins LEFT JOIN new USING ({join_keys}) GROUP BY ALL
    ), shares AS (
        SELECT *,
            reference_count / greatest(sum(reference_count) OVER side, 1) AS reference_share,
            current_count / greatest(sum(current_count) OVER side, 1) AS current_share
        FROM both_bins WINDOW side AS (PARTITION BY {group_keys})
    )"""


def drift_scores_sql(
    reference_sql: str,
    current_sql: str,
    join_keys: str,
    group_keys: str = "",
    join: str = "LEFT",
) -> str:
    """Build a query that scores drift per current group, with the unrounded PSI as ``stability``."""
    group_keys = group_keys or join_keys
    return f"""{_histograms_sql(reference_sql, current_sql, join_keys, group_keys)}, sums AS (
        SELECT {group_keys}, sum(current_count) AS in_range, sum((c - r) * ln(c / r)) AS total
        FROM (SELECT *, greatest(current_share, 1e-6) AS c, greatest(reference_share, 1e-6) AS r
            FROM shares)
        GROUP BY ALL
    ), sides AS (
        SELECT {group_keys}, coalesce(reference_values, 0) AS reference_values,
            coalesce(found, 0) AS current_values,
            coalesce(found - in_range, 0)::BIGINT AS out_of_range,
            if(found > 0, total, NULL) AS stability
        FROM (SELECT {group_keys}, count(value) AS found FROM new GROUP BY ALL)
        {join} JOIN deciles USING ({join_keys}) LEFT JOIN sums USING ({group_keys})
    )
    SELECT *, {_DRIFT_STATUS_COLUMNS} FROM sides"""


def drift_report_sql(scores_sql: str) -> str:
    return f"SELECT * EXCLUDE (stability) FROM ({scores_sql})"


_BASELINE_VALUES = cells("FROM baseline_traffic", TRAFFIC_FEATURES)
_LIVE_VALUES = cells("FROM live_traffic", TRAFFIC_FEATURES)


def traffic_drift_by(period_expr: str, alias: str) -> str:
    current_sql = f"SELECT *, {period_expr} AS {alias} FROM ({_LIVE_VALUES})"
    return drift_scores_sql(
        _BASELINE_VALUES, current_sql, "feature", f"{alias}, feature"
    )


DRIFT_BINS = f"{_histograms_sql(_BASELINE_VALUES, _LIVE_VALUES, 'feature', 'feature')} FROM shares"

FEATURE_DRIFT = drift_report_sql(
    drift_scores_sql(_BASELINE_VALUES, _LIVE_VALUES, "feature", join="FULL")
)

_TRAILING_WEEKS = f"""
WITH days AS (
    SELECT unnest(
        generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE
        AS window_end
    FROM live_traffic
)
SELECT window_end, feature, if(observed_at::DATE BETWEEN window_end - 6 AND window_end, value, NULL)
    AS value
FROM days, ({_LIVE_VALUES})"""

ROLLING_FEATURE_DRIFT = drift_report_sql(
    drift_scores_sql(
        _BASELINE_VALUES, _TRAILING_WEEKS, "feature", "window_end, feature"
    )
)

_ROUND_TEMPLATE = "round({}::DOUBLE, 6)"
_WEEKLY_VALUES = cells(
    f"SELECT *, date_trunc('week', pickup_datetime)::DATE AS week FROM ({HISTORY_FEATURES})",
    (
        "trip_duration",
        "haversine_dist",
        "passenger_count",
        "pickup_longitude",
        "pickup_latitude",
    ),
    _ROUND_TEMPLATE,
)

WEEK_OVER_WEEK_DRIFT = drift_report_sql(
    drift_scores_sql(
        f"SELECT *, week + 7 AS week_start FROM ({_WEEKLY_VALUES})",
        f"SELECT *, week AS week_start FROM ({_WEEKLY_VALUES})",
        "week_start, feature",
    )
)

_PICKUP_CELL_TEMPLATE = """
SELECT try_cast(floor(100 * pickup_latitude) AS BIGINT) AS cell_lat,
    try_cast(floor(100 * pickup_longitude) AS BIGINT) AS cell_lon, trip_distance AS value
FROM {} WHERE pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
    AND isfinite(pickup_latitude + pickup_longitude)"""

DRIFT_BY_PICKUP_CELL = drift_report_sql(
    drift_scores_sql(
        _PICKUP_CELL_TEMPLATE.format("baseline_traffic"),
        _PICKUP_CELL_TEMPLATE.format("live_traffic"),
        "cell_lat, cell_lon",
        join="FULL",
    )
)

_WEEKLY_ETAS = f"""
SELECT model_name, eta_minutes AS value, date_trunc('week', served_at)::DATE AS week_start,
    min(week_start) OVER (PARTITION BY model_name) AS reference_week
FROM ({PREDICTIONS})"""

PREDICTION_DRIFT = drift_report_sql(
    drift_scores_sql(
        f"FROM ({_WEEKLY_ETAS}) WHERE week_start = reference_week",
        f"FROM ({_WEEKLY_ETAS}) WHERE week_start > reference_week",
        "model_name",
        "model_name, week_start, reference_week",
    )
)

TRAIN_SERVE_DRIFT = drift_report_sql(
    drift_scores_sql(
        cells(
            f"FROM ({SPLIT_HISTORY}) WHERE split = 'train'",
            NUMERIC_FEATURES,
            _ROUND_TEMPLATE,
        ),
        cells(ACCEPTED_REQUESTS, NUMERIC_FEATURES, _ROUND_TEMPLATE),
        "feature",
        join="FULL",
    )
)

_LEVELS_TEMPLATE = """
SELECT {} AS is_current, unnest(['vendor_id', 'store_and_fwd_flag']) AS feature,
    unnest([vendor_id::VARCHAR, store_and_fwd_flag]) AS level FROM {}"""

CATEGORICAL_DRIFT = f"""
WITH levels AS (
    SELECT feature, level, count(level) FILTER (NOT is_current) AS old,
        count(level) FILTER (is_current) AS new
    FROM ({_LEVELS_TEMPLATE.format("false", "baseline_traffic")}
        UNION ALL {_LEVELS_TEMPLATE.format("true", "live_traffic")})
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(old / greatest(sum(old) OVER side, 1), 1e-6) AS r,
        greatest(new / greatest(sum(new) OVER side, 1), 1e-6) AS c
    FROM levels WINDOW side AS (PARTITION BY feature)
), sides AS (
    SELECT feature, sum(old)::BIGINT AS reference_values, sum(new)::BIGINT AS current_values,
        sum(if(old = 0, new, 0))::BIGINT AS unseen_values,
        if(sum(old) > 0 AND sum(new) > 0, sum((c - r) * ln(c / r)), NULL) AS stability
    FROM shares GROUP BY feature
)
SELECT * EXCLUDE (stability), {_DRIFT_STATUS_COLUMNS} FROM sides"""
