"""DuckDB reference queries for the final output of the monitoring streams."""

from tripflow.plans.drift_sql import drift_report_sql, traffic_drift_by
from tripflow.plans.inputs_sql import PREDICTIONS
from tripflow.plans.monitoring_sql import (
    ETA_STATISTICS,
    RANGE_COUNTS,
    quality_flags_sql,
)

DAILY_QUALITY = f"""
SELECT observed_at::DATE AS observed_date, count(*) AS row_count,
    sum(list_sum(missing))::BIGINT AS missing_values,
    count(*) - count(DISTINCT ride_id) AS duplicate_rows,
    sum(list_sum(infinite))::BIGINT AS infinite_values,
    missing_values + duplicate_rows + infinite_values = 0 AS quality_passed
FROM ({quality_flags_sql("live_traffic")}) GROUP BY observed_date"""

DAILY_ETAS = f"""
SELECT model_name, served_at::DATE AS served_date, {RANGE_COUNTS}, {ETA_STATISTICS}
FROM (SELECT *, if(isfinite(eta_minutes), eta_minutes, NULL) AS eta FROM ({PREDICTIONS}))
GROUP BY model_name, served_date"""

_DAILY_SCORES = traffic_drift_by("observed_at::DATE", "observed_date")

DAILY_DRIFT = drift_report_sql(_DAILY_SCORES)

DRIFT_ALERTS = f"""
WITH firing AS (
    SELECT *, observed_date - 1 IS DISTINCT FROM lag(observed_date) OVER days AS starts_spell
    FROM ({_DAILY_SCORES}) WHERE stability > 0.25
    WINDOW days AS (PARTITION BY feature ORDER BY observed_date)
), spells AS (
    SELECT *, sum(starts_spell::INT) OVER (PARTITION BY feature ORDER BY observed_date) AS spell
    FROM firing
)
SELECT feature, min(observed_date) AS first_date, max(observed_date) AS last_date,
    count(*)::INT AS day_count, max(psi) AS peak_psi,
    max(observed_date) = (SELECT max(observed_at)::DATE FROM live_traffic) AS is_open
FROM spells GROUP BY feature, spell"""
