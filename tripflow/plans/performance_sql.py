"""DuckDB SQL for the model performance reports."""

from tripflow.plans.inputs_sql import PREDICTIONS

LABELS = """
FROM trip_outcomes WHERE trip_duration > 0
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY reported_at DESC, trip_duration DESC) = 1
"""

LABELED_PREDICTIONS = f"""
SELECT *, eta_minutes - trip_duration / 60 AS minutes_off,
    60 * eta_minutes - trip_duration AS seconds_off
FROM ({PREDICTIONS}) JOIN ({LABELS}) USING (ride_id) WHERE isfinite(eta_minutes)"""

ALIGNED_PREDICTIONS = f"""
SELECT ride_id,
    CASE WHEN model_name IS NULL THEN 'no_prediction' WHEN reported_at IS NULL THEN 'no_outcome'
        ELSE 'matched' END AS match_status,
    served_at, eta_minutes, reported_at, trip_duration / 60 AS actual_minutes,
    (epoch_us(reported_at) - epoch_us(served_at)) / 1e6 AS label_delay_seconds
FROM ({PREDICTIONS} WHERE model_name = 'champion') FULL JOIN ({LABELS}) USING (ride_id)"""

LABEL_DELAY_PROFILE = f"""
SELECT served_at::DATE AS served_date, count(*) AS prediction_count,
    avg((match_status = 'matched')::INT) AS labelled_share,
    median(label_delay_seconds) / 3600 AS median_delay_hours,
    quantile_cont(label_delay_seconds, 0.95) / 3600 AS p95_delay_hours
FROM ({ALIGNED_PREDICTIONS}) WHERE match_status <> 'no_prediction' GROUP BY ALL"""

ETA_CALIBRATION = f"""
SELECT model_name,
    list_max([n FOR n IN [0, 5, 10, 15, 20, 30, 45, 60] IF n <= greatest(eta_minutes, 0)])
        AS from_minutes,
    count(*) AS pair_count, avg(eta_minutes) AS mean_eta, avg(trip_duration) / 60 AS mean_actual,
    avg((minutes_off < 0)::INT) AS late_share
FROM ({LABELED_PREDICTIONS}) GROUP BY ALL"""

ETA_RANGE_COVERAGE = f"""
WITH rides AS (
    SELECT model_name, date_trunc('week', served_at)::DATE AS week_start, reported_at,
        trip_duration / 60 / eta_minutes AS ratio
    FROM ({LABELED_PREDICTIONS}) WHERE eta_minutes > 0
), ranges AS (
    SELECT model_name, rides.week_start + 7 AS week_start, count(*) AS basis_pairs,
        quantile_cont(ratio, 0.05::DOUBLE) AS low_factor,
        quantile_cont(ratio, 0.95::DOUBLE) AS high_factor
    FROM rides WHERE reported_at < rides.week_start + 7 GROUP BY ALL
)
SELECT ranges.*, count(*) AS pair_count,
    avg((ratio BETWEEN low_factor AND high_factor)::INT) AS held_share
FROM ranges JOIN rides USING (model_name, week_start) GROUP BY ALL"""

PRODUCTION_ERROR = f"""
SELECT model_name,
    count(*) AS prediction_count,
    count(*) - count(trip_duration) AS unlabelled_count,
    count(trip_duration) - count(minutes_off) AS unusable_count,
    count(minutes_off) AS pair_count,
    avg(abs(minutes_off)) AS mae_minutes,
    sqrt(avg(minutes_off ^ 2)) AS rmse_minutes
FROM (
    SELECT *, if(isfinite(eta_minutes), eta_minutes - trip_duration / 60, NULL) AS minutes_off
    FROM ({PREDICTIONS}) LEFT JOIN ({LABELS}) USING (ride_id)
) GROUP BY model_name"""

PRODUCTION_LEADERBOARD = f"""
WITH weeks AS (
    SELECT date_trunc('week', served_at)::DATE AS week_start, model_name, count(*) AS pair_count,
        sqrt(avg((ln(1 + s) - ln(1 + trip_duration)) ^ 2)) AS rmsle,
        sqrt(avg((s - trip_duration) ^ 2)) AS rmse_sec,
        avg(abs(s - trip_duration)) AS mae_sec,
        1 - avg((s - trip_duration) ^ 2) / nullif(var_pop(trip_duration), 0) AS r2
    FROM (SELECT *, greatest(60 * eta_minutes, 0) AS s FROM ({LABELED_PREDICTIONS})) GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY rmse_sec, model_name))::INT AS model_rank
FROM weeks"""

PROMOTION_GATE = f"""
WITH pairs AS ({LABELED_PREDICTIONS}), shared AS (
    SELECT a.model_name, a.seconds_off AS own, b.seconds_off AS champions
    FROM pairs a JOIN pairs b ON a.ride_id = b.ride_id AND b.model_name = 'champion'
), compared AS (
    SELECT model_name, count(own) AS shared_rides,
        sqrt(avg(own ^ 2)) AS candidate_rmse_sec, sqrt(avg(champions ^ 2)) AS champion_rmse_sec,
        candidate_rmse_sec / nullif(champion_rmse_sec, 0) AS rmse_ratio,
        coalesce(rmse_ratio < 1, false) AS passed
    FROM (SELECT DISTINCT model_name FROM served_etas WHERE model_name <> 'champion')
    LEFT JOIN shared USING (model_name) GROUP BY model_name
)
SELECT *, passed AND rank() OVER (ORDER BY rmse_ratio, model_name) = 1 AS promote FROM compared"""

CHALLENGER_CONFIDENCE = f"""
WITH pairs AS ({LABELED_PREDICTIONS}), gains AS (
    SELECT a.model_name, abs(b.seconds_off) - abs(a.seconds_off) AS gain
    FROM pairs a JOIN pairs b USING (ride_id)
    WHERE b.model_name = 'champion' AND a.model_name <> 'champion'
), figures AS (
    SELECT model_name, count(*) AS shared_rides, avg((gain > 0)::INT) AS closer_share,
        avg(gain) AS gain_sec, if(count(*) >= 30, sqrt(var_samp(gain) / count(*)), NULL) AS spread
    FROM gains GROUP BY model_name
)
SELECT * EXCLUDE (spread), gain_sec - 1.96 * spread AS low_sec,
    gain_sec + 1.96 * spread AS high_sec,
    CASE WHEN low_sec > 0 THEN 'better' WHEN high_sec < 0 THEN 'worse' ELSE 'undecided' END
        AS verdict
FROM figures"""

ROLLING_PRODUCTION_ERROR = f"""
WITH pairs AS (SELECT *, served_at::DATE AS pair_date FROM ({LABELED_PREDICTIONS})), days AS (
    SELECT model_name,
        unnest(generate_series(min(pair_date), max(pair_date), INTERVAL 1 DAY))::DATE AS served_date
    FROM pairs GROUP BY model_name
)
SELECT days.model_name, served_date,
    count(minutes_off) FILTER (pair_date = served_date) AS day_pairs,
    sqrt(avg(minutes_off ^ 2) FILTER (pair_date = served_date)) AS day_rmse,
    count(minutes_off) AS window_pairs,
    avg(abs(minutes_off)) AS window_mae,
    sqrt(avg(minutes_off ^ 2)) AS window_rmse
FROM days LEFT JOIN pairs
    ON days.model_name = pairs.model_name AND pair_date BETWEEN served_date - 6 AND served_date
GROUP BY ALL"""

ERROR_BY_SEGMENT = f"""
WITH segmented AS (
    SELECT minutes_off, coalesce(vendor_id::VARCHAR, 'unknown') AS v,
        if(hour(served_at) IN (7, 8, 9, 16, 17, 18, 19), 'rush', 'off_peak') AS p,
        CASE WHEN (isfinite(trip_distance) AND trip_distance >= 0) IS NOT TRUE THEN 'unknown'
            WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium'
            ELSE 'long' END AS d
    FROM ({LABELED_PREDICTIONS}) LEFT JOIN (SELECT DISTINCT * FROM live_traffic) USING (ride_id)
    WHERE model_name = 'champion'
)
SELECT coalesce(v, 'all') AS vendor, coalesce(p, 'all') AS period,
    coalesce(d, 'all') AS distance_band, count(*) AS pair_count, avg(minutes_off) AS bias_minutes,
    avg(abs(minutes_off)) AS mae_minutes, sqrt(avg(minutes_off ^ 2)) AS rmse_minutes
FROM segmented GROUP BY CUBE (v, p, d) HAVING count(*) > 0"""

WORST_PREDICTIONS = f"""
SELECT model_name, served_date,
    (rank() OVER (PARTITION BY model_name, served_date ORDER BY miss_seconds DESC, ride_id))::INT
        AS miss_rank,
    ride_id, eta_minutes, trip_duration AS actual_seconds, miss_seconds
FROM (SELECT *, served_at::DATE AS served_date, round(abs(seconds_off), 3) AS miss_seconds
    FROM ({LABELED_PREDICTIONS}))
QUALIFY miss_rank <= 10"""
