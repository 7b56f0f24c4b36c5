"""DuckDB SQL for the trip profiles."""

from tripflow.plans.inputs_sql import (
    DROPOFF,
    HISTORY_FEATURES,
    NUMERIC_FEATURES_SQL,
    PICKUP,
    haversine_sql,
)

_DURATION_QUANTILES = """quantile_cont(trip_duration::DOUBLE, 0.5) AS median_duration,
    quantile_cont(trip_duration::DOUBLE, 0.95) AS p95_duration"""

HOURLY_TRIP_PROFILE = f"""
SELECT pickup_dayofweek, pickup_hour,
    count(*) AS trip_count,
    avg(trip_duration) AS mean_duration,
    median(trip_duration::DOUBLE) AS median_duration,
    avg(haversine_dist) AS mean_distance,
    avg(haversine_dist / (trip_duration / 3600)) AS mean_speed
FROM ({HISTORY_FEATURES}) GROUP BY ALL"""

AIRPORT_TRIP_PROFILE = f"""
SELECT leg[:3] AS airport, if(leg LIKE '%pickup%', 'from', 'to') AS direction, is_rush_hour,
    count(*) AS trip_count, avg(haversine_dist) AS mean_distance, {_DURATION_QUANTILES}
FROM (UNPIVOT ({HISTORY_FEATURES}) ON COLUMNS('^(jfk|lga)_') INTO NAME leg VALUE miles_away)
WHERE miles_away <= 1 GROUP BY ALL"""

PICKUP_CELL_PROFILE = f"""
SELECT floor(100 * pickup_latitude)::BIGINT AS cell_lat,
    floor(100 * pickup_longitude)::BIGINT AS cell_lon,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER () AS trip_share,
    count(DISTINCT (floor(100 * dropoff_latitude), floor(100 * dropoff_longitude)))
        AS dropoff_cells,
    {_DURATION_QUANTILES}
FROM ({HISTORY_FEATURES}) GROUP BY cell_lat, cell_lon"""

NEAREST_LANDMARKS = f"""
WITH gaps AS (
    SELECT id, landmark,
        {haversine_sql(*PICKUP, "latitude", "longitude")} AS from_pickup,
        {haversine_sql(*DROPOFF, "latitude", "longitude")} AS from_dropoff
    FROM ({HISTORY_FEATURES})
    LEFT JOIN (FROM landmarks WHERE isfinite(latitude) AND isfinite(longitude)) ON true
)
SELECT id,
    arg_min(landmark, (from_pickup, landmark)) AS pickup_landmark,
    min(from_pickup) FILTER (landmark IS NOT NULL) AS pickup_landmark_dist,
    arg_min(landmark, (from_dropoff, landmark)) AS dropoff_landmark,
    min(from_dropoff) FILTER (landmark IS NOT NULL) AS dropoff_landmark_dist
FROM gaps GROUP BY id"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    UNPIVOT (SELECT id, {NUMERIC_FEATURES_SQL}, log_trip_duration FROM ({HISTORY_FEATURES}))
    ON COLUMNS(* EXCLUDE (id))::DOUBLE INTO NAME name VALUE value
)
SELECT a.name AS column_a, b.name AS column_b,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation, count(*) AS row_count
FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name GROUP BY ALL"""
