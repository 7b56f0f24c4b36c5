"""DuckDB queries for clean trips, quarantined trips and data quality reports."""

from tripflow.plans.inputs_sql import (
    FAILED_RULE_COLUMNS,
    clean_trips_sql,
    validate_trips_sql,
    parse_meter_time,
)
from tripflow.schemas import COORDINATES

_VALIDATED_TRIPS = validate_trips_sql("FROM raw_trips")

CLEAN_TRIPS = clean_trips_sql("FROM raw_trips")

_TRIPS_WITH_FAILURE_REASONS = f"""
SELECT * EXCLUDE ({FAILED_RULE_COLUMNS}, verdict),
    CASE WHEN verdict = 'times' THEN 'times' WHEN verdict IN ('id', 'ranges') THEN 'schema'
        WHEN verdict <> 'valid' THEN 'physics' END AS stage,
    CASE stage WHEN 'times' THEN bad_times
        WHEN 'schema' THEN list_sort(bad_ranges || if(bad_id, ['id'], []))
        ELSE bad_physics END AS failed_rules
FROM ({_VALIDATED_TRIPS})"""

QUARANTINE_TRIPS = f"FROM ({_TRIPS_WITH_FAILURE_REASONS}) WHERE stage IS NOT NULL"

VALIDATION_FUNNEL = f"""
WITH stages (stage_no, stage) AS (
    VALUES (1, 'times'), (2, 'id'), (3, 'ranges'), (4, 'distance'), (5, 'speed')
), removed AS (
    SELECT stage_no, stage, count(verdict) AS rows_removed,
        (SELECT count(*) FROM raw_trips) AS total
    FROM stages LEFT JOIN ({_VALIDATED_TRIPS}) ON verdict = stage GROUP BY stage_no, stage
), remaining AS (
    SELECT *, (total - sum(rows_removed) OVER (ORDER BY stage_no))::BIGINT AS rows_out FROM removed
)
SELECT stage_no, stage, rows_out + rows_removed AS rows_in, rows_removed, rows_out,
    rows_out / nullif(total, 0) AS retained_share
FROM remaining"""

REPEATED_TRIP_IDS = f"""
SELECT id, count(*) AS copies,
    count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
        {", ".join(f"if(isnan({name}), NULL, {name})" for name in COORDINATES)},
        store_and_fwd_flag, trip_duration)) AS versions,
    min(pickup_datetime)::TIMESTAMP AS first_pickup,
    max(pickup_datetime)::TIMESTAMP AS last_pickup
FROM ({_VALIDATED_TRIPS}) WHERE verdict = 'id' AND id IS NOT NULL GROUP BY id"""

DURATION_MISMATCHES = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, vendor_id, count(*) AS trip_count,
    count(*) FILTER (gap > 1) AS mismatched_trips, max(gap) AS largest_gap_seconds,
    avg((gap > 1)::INT) AS mismatch_rate
FROM (SELECT *, abs(epoch(dropoff_datetime) - epoch(pickup_datetime) - trip_duration) AS gap
    FROM ({CLEAN_TRIPS}))
GROUP BY ALL"""

DAILY_RULE_FAILURES = f"""
WITH dated AS (
    SELECT {parse_meter_time("pickup_datetime")}::DATE AS pickup_date, vendor_id, failed_rules
    FROM ({_TRIPS_WITH_FAILURE_REASONS})
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_date, vendor_id) AS group_rows FROM dated
)
SELECT pickup_date, vendor_id, rule_name, count(*) AS failed_rows, group_rows,
    count(*) / group_rows AS failure_rate
FROM (SELECT *, unnest(failed_rules) AS rule_name FROM sized)
GROUP BY pickup_date, vendor_id, rule_name, group_rows"""
