"""DuckDB reference query for the final output of the trip validation stream."""

from tripflow.plans.inputs_sql import FAILED_RULE_COLUMNS, validate_trips_sql

TRIP_VERDICTS = f"SELECT * EXCLUDE ({FAILED_RULE_COLUMNS}) FROM ({validate_trips_sql('FROM raw_trips', False)})"
