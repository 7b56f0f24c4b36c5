"""DuckDB queries that compute the refreshed dataset as a full rebuild."""

from tripflow.plans.inputs_sql import (
    DELIVERED_TRIPS,
    HISTORY_FEATURES,
    feature_dataset_sql,
)

_ALL_RAW = f"""
SELECT *, 'history' AS origin FROM raw_trips
UNION ALL SELECT * EXCLUDE (file_name), 'delivery' FROM ({DELIVERED_TRIPS})"""

REFRESHED_DATASET = (
    f"SELECT * EXCLUDE (origin), origin FROM ({feature_dataset_sql(_ALL_RAW)})"
)

TAGGED_VERSIONS = f"""
SELECT 'v1' AS version_tag, * FROM ({HISTORY_FEATURES})
UNION ALL SELECT 'v2', * EXCLUDE (origin) FROM ({REFRESHED_DATASET})"""

DATASET_VERSION_DIFF = f"""
SELECT date_trunc('month', coalesce(a.pickup_datetime, b.pickup_datetime))::DATE AS month_start,
    count(a.id) AS old_rows,
    count(b.id) AS new_rows,
    count(*) - count(a.id) AS added_rows,
    count(*) - count(b.id) AS withdrawn_rows,
    avg(a.trip_duration) AS old_mean_duration,
    avg(b.trip_duration) AS new_mean_duration
FROM ({HISTORY_FEATURES}) a FULL JOIN ({REFRESHED_DATASET}) b ON a.id = b.id
GROUP BY ALL"""
