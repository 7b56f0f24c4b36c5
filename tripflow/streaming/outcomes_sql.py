"""DuckDB reference queries for the final output of the outcome streams."""

from tripflow.plans.inputs_sql import PREDICTIONS
from tripflow.plans.performance_sql import LABELS

_VALID_REPORTS = "SELECT DISTINCT * FROM trip_outcomes WHERE trip_duration > 0"

MATCHED_OUTCOMES = f"""
SELECT *, 60 * eta_minutes - trip_duration AS error_seconds
FROM ({PREDICTIONS}) JOIN ({_VALID_REPORTS}) USING (ride_id)
WHERE isfinite(eta_minutes) AND reported_at BETWEEN served_at AND served_at + INTERVAL 24 HOURS"""

TRUE_DURATIONS = f"""
FROM ({LABELS}) JOIN (
    SELECT ride_id, min(reported_at) AS first_reported_at, count(*) AS report_count
    FROM ({_VALID_REPORTS}) GROUP BY ride_id
) USING (ride_id)"""
