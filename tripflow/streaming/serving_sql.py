"""DuckDB reference query for the final output of the scoring stream."""

from tripflow.plans.serving_sql import SCORED_REQUESTS

ANSWERED_REQUESTS = f"""
SELECT request_id, received_at, status, prediction.trip_duration_seconds,
    prediction.trip_duration_minutes
FROM ({SCORED_REQUESTS})
JOIN (SELECT DISTINCT request_id, received_at FROM eta_requests) USING (request_id)"""
