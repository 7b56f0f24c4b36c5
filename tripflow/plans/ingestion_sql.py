"""DuckDB reference queries for the ingestion reports."""

from tripflow.plans.inputs_sql import (
    DECIMAL_PATTERN,
    PARSED_LINES,
    as_double,
    as_bigint,
)
from tripflow.schemas import TRIP_COLUMNS

DELIVERY_LOAD_PROFILE = f"""
SELECT file_name,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS byte_size,
    (max(len(string_split(line_text, ','))) FILTER (line_no = 1))::INT AS column_count,
    bool_or(line_no = 1
        AND regexp_replace(line_text, '^' || chr(65279), '') = '{",".join(TRIP_COLUMNS)}'
    ) AS header_ok,
    count(*) FILTER (fate = 'skipped') AS skipped_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'loaded') AS loaded_rows
FROM ({PARSED_LINES}) GROUP BY file_name"""

CSV_COERCION_FAILURES = f"""
WITH fields AS (
    SELECT file_name, line_no,
        unnest({list(TRIP_COLUMNS)}) AS column_name, unnest(cells) AS cell_text
    FROM ({PARSED_LINES}) WHERE fate = 'loaded'
), numbers AS (
    SELECT *, trim(cell_text, ' ') AS text, column_name NOT LIKE '%itude' AS whole
    FROM fields
    WHERE column_name LIKE '%itude'
        OR column_name IN ('vendor_id', 'passenger_count', 'trip_duration')
)
SELECT file_name, line_no, column_name, cell_text,
    CASE WHEN NOT regexp_full_match(text, '{DECIMAL_PATTERN}') THEN 'not_a_number'
        WHEN whole AND {as_double("text")} % 1 <> 0 THEN 'not_whole'
        ELSE 'too_large' END AS reason
FROM numbers
WHERE text <> '' AND if(whole, {as_bigint("text")} IS NULL, {as_double("text")} IS NULL)"""
