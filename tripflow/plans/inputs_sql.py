"""DuckDB SQL for the intermediate tables shared across jobs."""

from tripflow.schemas import CATEGORICAL_FEATURES, COORDINATES, NUMERIC_FEATURES

NUMERIC_FEATURES_SQL = ", ".join(NUMERIC_FEATURES)
MODEL_FEATURES_SQL = ", ".join(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def parse_meter_time(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0, {parsed}, NULL)"


def as_double(expr: str, pattern: str = DECIMAL_PATTERN) -> str:
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def as_bigint(expr: str, pattern: str = DECIMAL_PATTERN) -> str:
    return f"if({as_double(expr, pattern)} % 1 = 0, try_cast({expr} AS BIGINT), NULL)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 3958.8e0 * asin(sqrt(least(1, abs(
        sin(radians({lat2} - {lat1}) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ^ 2
    )))))"""


PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")


def validate_trips_sql(source_sql: str, unique_ids: bool = True) -> str:
    """Build SQL that tags each raw trip with its failed rules per stage and a ``verdict``."""
    is_duplicate = "count(*) FILTER (bad_times = []) OVER (PARTITION BY id) > 1"
    return f"""
    WITH timed AS (
        SELECT *, list_filter([
            if({parse_meter_time("dropoff_datetime")} IS NULL, 'dropoff_datetime', NULL),
            if({parse_meter_time("pickup_datetime")} IS NULL, 'pickup_datetime', NULL)
        ], lambda rule: rule IS NOT NULL) AS bad_times
        FROM ({source_sql})
    ), ranged AS (
        SELECT *, id IS NULL OR {is_duplicate if unique_ids else "false"} AS bad_id, list_filter([
            if(vendor_id IN (1, 2), NULL, 'vendor_id'),
            if(passenger_count BETWEEN 1 AND 8, NULL, 'passenger_count'),
            if(pickup_longitude BETWEEN -74.25 AND -73.70, NULL, 'pickup_longitude'),
            if(pickup_latitude BETWEEN 40.50 AND 40.92, NULL, 'pickup_latitude'),
            if(dropoff_longitude BETWEEN -74.25 AND -73.70, NULL, 'dropoff_longitude'),
            if(dropoff_latitude BETWEEN 40.50 AND 40.92, NULL, 'dropoff_latitude'),
            if(trip_duration BETWEEN 11 AND 7200, NULL, 'trip_duration')
        ], lambda rule: rule IS NOT NULL) AS bad_ranges
        FROM timed
    ), measured AS (
        SELECT *, try({haversine_sql(*PICKUP, *DROPOFF)}) AS trip_miles FROM ranged
    )
    SELECT * EXCLUDE (trip_miles),
        list_filter([
            if(trip_miles BETWEEN 0.05 AND 50, NULL, 'distance'),
            if(trip_miles / (trip_duration / 3600) BETWEEN 0.5 AND 80, NULL, 'speed')
        ], lambda rule: rule IS NOT NULL) AS bad_physics,
        CASE WHEN bad_times <> [] THEN 'times' WHEN bad_id THEN 'id'
            WHEN bad_ranges <> [] THEN 'ranges' ELSE coalesce(bad_physics[1], 'valid')
        END AS verdict
    FROM measured"""


FAILED_RULE_COLUMNS = "bad_times, bad_id, bad_ranges, bad_physics"


def clean_trips_sql(source_sql: str, unique_ids: bool = True) -> str:
    return f"""
    SELECT * EXCLUDE ({FAILED_RULE_COLUMNS}, verdict) REPLACE (
        try_cast(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
        try_cast(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime)
    FROM ({validate_trips_sql(source_sql, unique_ids)}) WHERE verdict = 'valid'"""


def derived(source_sql: str) -> str:
    jfk = ("40.6413e0", "-73.7781e0")
    lga = ("40.7769e0", "-73.8740e0")
    return f"""
    SELECT *,
        {haversine_sql(*PICKUP, *DROPOFF)} AS haversine_dist,
        {haversine_sql(*PICKUP, DROPOFF[0], PICKUP[1])}
            + {haversine_sql(*PICKUP, PICKUP[0], DROPOFF[1])} AS manhattan_dist,
        (360 + degrees(atan2(
            sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
            cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
                - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * cos(radians(dropoff_longitude - pickup_longitude))))) % 360 AS direction_bearing,
        {haversine_sql(*PICKUP, *jfk)} AS jfk_pickup_dist,
        {haversine_sql(*DROPOFF, *jfk)} AS jfk_dropoff_dist,
        {haversine_sql(*PICKUP, *lga)} AS lga_pickup_dist,
        {haversine_sql(*DROPOFF, *lga)} AS lga_dropoff_dist,
        hour(pickup_datetime)::INT AS pickup_hour,
        (isodow(pickup_datetime) - 1)::INT AS pickup_dayofweek,
        month(pickup_datetime)::INT AS pickup_month,
        (pickup_dayofweek >= 5)::INT AS is_weekend,
        (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19)::INT AS is_rush_hour,
        sin(2 * pi() * pickup_hour / 24) * (pickup_hour % 12 <> 0)::INT AS hour_sin,
        cos(2 * pi() * pickup_hour / 24) * (pickup_hour % 12 <> 6)::INT AS hour_cos
    FROM ({source_sql})"""


def feature_dataset_sql(source_sql: str, unique_ids: bool = True) -> str:
    features_sql = derived(clean_trips_sql(source_sql, unique_ids))
    return f"SELECT *, ln(1 + trip_duration) AS log_trip_duration FROM ({features_sql})"


HISTORY_FEATURES = feature_dataset_sql("FROM raw_trips")

SPLIT_HISTORY = f"""
SELECT *, if(row_number() OVER (ORDER BY md5('42|' || id), id) <= (count(*) OVER () + 4) // 5,
    'validation', 'train') AS split
FROM ({HISTORY_FEATURES})"""

_QUOTED_PATTERN = '"(?:[^"]|"")*"'
_FIELD_PATTERN = f'(?:{_QUOTED_PATTERN})?(?:[^",][^,]*)?'

PARSED_LINES = f"""
SELECT *,
    CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN},){{11}}') THEN 'loaded'
        ELSE 'malformed' END AS fate,
    list_transform(
        regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: nullif(if(regexp_full_match(f, '{_QUOTED_PATTERN}'), replace(f[2:-2], '""', '"'), f), '')
    ) AS cells
FROM trip_csv_lines"""

DELIVERED_TRIPS = f"""
SELECT file_name,
    cells[1] AS id,
    {as_bigint("trim(cells[2], ' ')")} AS vendor_id,
    cells[3] AS pickup_datetime,
    cells[4] AS dropoff_datetime,
    {as_bigint("trim(cells[5], ' ')")} AS passenger_count,
    {as_double("trim(cells[6], ' ')")} AS pickup_longitude,
    {as_double("trim(cells[7], ' ')")} AS pickup_latitude,
    {as_double("trim(cells[8], ' ')")} AS dropoff_longitude,
    {as_double("trim(cells[9], ' ')")} AS dropoff_latitude,
    cells[10] AS store_and_fwd_flag,
    {as_bigint("trim(cells[11], ' ')")} AS trip_duration
FROM ({PARSED_LINES}) WHERE fate = 'loaded'"""

_JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP_SUFFIX_PATTERN = r"(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"


def _extract_json_value(key: str, default: str = "null") -> str:
    """Build SQL that extracts a JSON value by key, using the last occurrence of a duplicate key."""
    return f"coalesce(list_last(list_filter(entries, lambda e: e[1] = '{key}'))[2], '{default}')"


def validate_requests_sql(source_sql: str) -> str:
    """Build SQL for each request's validation status and, if accepted, its parsed fields."""
    coordinates = ", ".join(
        f"{as_double(f"({_extract_json_value(name)} ->> '$')", _JSON_NUMBER_PATTERN)} AS {name}"
        for name in COORDINATES
    )
    return f"""
    WITH bodies AS (
        SELECT request_id, if(json_valid(payload), payload, 'null') AS body FROM ({source_sql})
    ), keyed AS (
        SELECT request_id, list_zip(json_keys(body), json_extract(body, '$.*')) AS entries
        FROM bodies
    ), typed AS (
        SELECT request_id,
            {_extract_json_value("pickup_datetime")} ->> '$' AS time_text,
            if(regexp_full_match(time_text, '.{{10}}[T ].{{8}}{_TIMESTAMP_SUFFIX_PATTERN}'),
                {parse_meter_time("(time_text[:10] || ' ' || time_text[12:19])")}, NULL
            ) AS pickup_datetime,
            {coordinates},
            {as_bigint(f"({_extract_json_value('passenger_count', '1')} ->> '$')", _JSON_NUMBER_PATTERN)}
                AS passenger_count,
            {as_bigint(f"({_extract_json_value('vendor_id', '1')} ->> '$')", _JSON_NUMBER_PATTERN)} AS vendor_id,
            {_extract_json_value("store_and_fwd_flag", '"N"')} AS flag,
            upper({strip_whitespace("(flag ->> '$')")}) AS store_and_fwd_flag
        FROM keyed
    ), classed AS (
        SELECT * EXCLUDE (time_text, flag), CASE
            WHEN ({" AND ".join(f"{name} IS NOT NULL" for name in COORDINATES)}
                AND pickup_datetime IS NOT NULL
                AND passenger_count BETWEEN 1 AND 6 AND vendor_id IS NOT NULL
                AND json_type(flag) = 'VARCHAR') IS NOT TRUE THEN 'schema'
            WHEN store_and_fwd_flag IN ('Y', 'N') THEN 'accepted' ELSE 'domain' END AS status
        FROM typed
    )
    SELECT request_id, status,
        if(status = 'accepted', COLUMNS(* EXCLUDE (request_id, status)), NULL)
    FROM classed"""


VALIDATED_REQUESTS = validate_requests_sql("SELECT DISTINCT * FROM eta_requests")

ACCEPTED_REQUESTS = derived(f"FROM ({VALIDATED_REQUESTS}) WHERE status = 'accepted'")

PREDICTIONS = "SELECT DISTINCT * FROM served_etas"
