"""DuckDB reference queries for the baseline models."""

from tripflow.plans.inputs_sql import SPLIT_HISTORY

DISTANCE_BASELINE = f"""
WITH trips AS MATERIALIZED ({SPLIT_HISTORY}), line AS (
    SELECT regr_slope(log_trip_duration, haversine_dist) AS slope,
        regr_intercept(log_trip_duration, haversine_dist) AS intercept, count(*) AS train_rows
    FROM trips WHERE split = 'train'
), errors AS (
    SELECT *, intercept + slope * haversine_dist AS p,
        greatest(exp(p) - 1, 0) - trip_duration AS miss
    FROM trips, line WHERE split = 'validation'
)
SELECT slope, intercept, train_rows, count(*) AS validation_rows,
    sqrt(avg((p - log_trip_duration) ^ 2)) AS rmsle,
    sqrt(avg(miss ^ 2)) AS rmse_sec,
    avg(abs(miss)) AS mae_sec,
    1 - avg(miss ^ 2) / nullif(var_pop(trip_duration), 0) AS r2
FROM errors GROUP BY ALL"""

ROUTE_BASELINE = f"""
WITH trips AS MATERIALIZED (
    SELECT *, if(split = 'train', log_trip_duration, NULL) AS known,
        [floor(100 * angle) FOR angle IN
            [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude]] AS route
    FROM ({SPLIT_HISTORY})
), answers AS (
    SELECT *, unnest(CASE
        WHEN count(known) OVER a >= 5 THEN {{basis: 'route_and_period', p: avg(known) OVER a}}
        WHEN count(known) OVER b >= 5 THEN {{basis: 'route', p: avg(known) OVER b}}
        WHEN count(known) OVER c >= 5 THEN {{basis: 'distance_and_period', p: avg(known) OVER c}}
        ELSE {{basis: 'overall', p: avg(known) OVER ()}} END)
    FROM trips
    WINDOW a AS (PARTITION BY route, is_rush_hour), b AS (PARTITION BY route),
        c AS (PARTITION BY floor(4 * haversine_dist), is_rush_hour)
)
SELECT coalesce(basis, 'all') AS basis, count(*) AS validation_rows,
    sqrt(avg((p - log_trip_duration) ^ 2)) AS rmsle,
    sqrt(avg(miss ^ 2)) AS rmse_sec,
    avg(abs(miss)) AS mae_sec,
    1 - avg(miss ^ 2) / nullif(var_pop(trip_duration), 0) AS r2
FROM (SELECT *, exp(p) - 1 - trip_duration AS miss FROM answers WHERE split = 'validation') errors
GROUP BY ROLLUP (errors.basis) HAVING count(*) > 0"""
