"""DuckDB queries for scoring with the stored linear models."""

from tripflow.plans.inputs_sql import (
    ACCEPTED_REQUESTS,
    VALIDATED_REQUESTS,
    MODEL_FEATURES_SQL,
    HISTORY_FEATURES,
    strip_whitespace,
)
from tripflow.schemas import MODEL_FEATURES

REQUEST_FEATURES = f"SELECT request_id, {MODEL_FEATURES_SQL} FROM ({ACCEPTED_REQUESTS})"

MODEL_FEATURE_CHECK = f"""
WITH expected AS (
    SELECT model_name, coalesce(
        list(feature ORDER BY first_term) FILTER (feature <> 'intercept'), []) AS expected_features
    FROM (SELECT model_name, feature, min(term_no) AS first_term FROM model_terms GROUP BY ALL)
    GROUP BY model_name
)
SELECT *, len(expected_features)::INT AS feature_count,
    list_filter(expected_features, lambda f: f NOT IN {MODEL_FEATURES}) AS missing_features,
    missing_features = [] AS servable
FROM expected"""

_FEATURE_AS_STRING = f"(CASE feature {' '.join(f"WHEN '{f}' THEN {f}::VARCHAR" for f in MODEL_FEATURES)} END)"
_SUM_OF_TERMS = f"""sum(weight * (
    CASE WHEN feature = 'intercept' THEN 1 WHEN category IS NULL THEN try_cast({_FEATURE_AS_STRING} AS DOUBLE)
        ELSE ({_FEATURE_AS_STRING} = category)::DOUBLE END - center) / spread)"""

_RESPONSES = f"""
WITH accepted AS MATERIALIZED ({ACCEPTED_REQUESTS}), scored AS (
    SELECT request_id, exp({_SUM_OF_TERMS}) - 1 AS seconds
    FROM accepted, model_terms WHERE model_name = 'linear_v2' GROUP BY request_id
)
SELECT * REPLACE (CASE WHEN status <> 'accepted' THEN status
    WHEN isfinite(seconds) AND seconds >= 0 THEN 'success' ELSE 'model' END AS status)
FROM ({VALIDATED_REQUESTS}) LEFT JOIN scored USING (request_id)"""

SCORED_REQUESTS = f"""
SELECT request_id, status,
    if(status = 'success', struct_pack(
        trip_duration_seconds := round(seconds, 2), trip_duration_minutes := round(seconds / 60, 2)
    ), NULL) AS prediction,
    if(status = 'success', struct_pack(name := 'linear_v2', target := 'log_trip_duration'), NULL)
        AS model,
    if(status = 'success', struct_pack(
        pickup_datetime := strftime(pickup_datetime, '%Y-%m-%dT%H:%M:%S'),
        passenger_count, vendor_id, store_and_fwd_flag
    ), NULL) AS input
FROM ({_RESPONSES})"""

DAILY_REQUEST_OUTCOMES = f"""
SELECT received_at::DATE AS received_date,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS request_count,
    count(*) FILTER (status = 'schema') AS schema_errors,
    count(*) FILTER (status = 'domain') AS domain_errors,
    count(*) FILTER (status = 'model') AS model_errors,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'success' AND (
        least(pickup_longitude, dropoff_longitude) < -74.25
        OR greatest(pickup_longitude, dropoff_longitude) > -73.70
        OR least(pickup_latitude, dropoff_latitude) < 40.50
        OR greatest(pickup_latitude, dropoff_latitude) > 40.92)) AS out_of_area,
    median(round(seconds / 60, 2)) FILTER (status = 'success') AS median_eta
FROM (SELECT request_id, received_at, count(*) AS copies FROM eta_requests GROUP BY ALL)
JOIN ({_RESPONSES}) USING (request_id) GROUP BY ALL"""

TRIP_SCORES = f"""
WITH trips AS (
    SELECT * REPLACE (coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag)
    FROM ({HISTORY_FEATURES})
), scored AS (
    SELECT id, model_name, trip_duration,
        if(bool_and(spread <> 0 AND isfinite(center) AND isfinite(spread) AND isfinite(weight)),
            {_SUM_OF_TERMS}, NULL) AS predicted_log
    FROM trips, model_terms
    WHERE model_name IN (SELECT model_name FROM ({MODEL_FEATURE_CHECK}) WHERE servable)
    GROUP BY id, model_name, trip_duration
)
SELECT *, if(predicted_log < 0, 0, exp(predicted_log) - 1) AS predicted_seconds FROM scored"""

TRAIN_SERVE_PARITY = f"""
WITH replayed AS (
    SELECT store_and_fwd_flag AS trained,
        upper({strip_whitespace("coalesce(store_and_fwd_flag, 'N')")}) AS served,
        passenger_count <= 6 AND served IN ('Y', 'N') AS accepted
    FROM ({HISTORY_FEATURES})
), totals AS (
    SELECT count(*) FILTER (accepted) AS compared_trips,
        count(*) FILTER (NOT accepted) AS rejected_trips,
        count(*) FILTER (accepted AND trained IS DISTINCT FROM served) AS normalized_flags
    FROM replayed
)
SELECT feature, compared_trips, rejected_trips,
    if(feature = 'store_and_fwd_flag', normalized_flags, 0) AS mismatches
FROM totals, unnest({list(MODEL_FEATURES)}) features (feature)"""
