"""DuckDB SQL for the train/validation split and preprocessing."""

from tripflow.plans.inputs_sql import NUMERIC_FEATURES_SQL, SPLIT_HISTORY
from tripflow.schemas import NUMERIC_FEATURES

TRAIN_VALIDATION_SPLIT = f"SELECT id, split FROM ({SPLIT_HISTORY})"

_PREPROCESSING_CTES = f"""
WITH trips AS MATERIALIZED ({SPLIT_HISTORY}), numbers AS (
    UNPIVOT (SELECT id, split, {NUMERIC_FEATURES_SQL} FROM trips)
    ON COLUMNS(* EXCLUDE (id, split))::DOUBLE INTO NAME feature VALUE value
), scalings AS (
    SELECT feature, list_position({list(NUMERIC_FEATURES)}, feature)::INT AS feature_no,
        median(value) AS fill_value, avg(value) AS center,
        if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM numbers WHERE split = 'train' GROUP BY feature
), given AS (
    SELECT id, split, unnest(['vendor_id', 'store_and_fwd_flag']) AS feature,
        unnest([vendor_id::VARCHAR, store_and_fwd_flag]) AS category
    FROM trips
), fills AS (
    SELECT feature, category AS fill FROM given WHERE split = 'train' AND category IS NOT NULL
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
), filled AS (
    SELECT id, split, feature, coalesce(category, fill) AS category, fill
    FROM given LEFT JOIN fills USING (feature)
), counted AS (
    SELECT feature, category, category IS NOT DISTINCT FROM fill AS is_fill,
        count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'validation') AS validation_rows
    FROM filled WHERE category IS NOT NULL GROUP BY ALL
), levels AS (
    SELECT feature, category,
        if(train_rows > 0, rank() OVER (PARTITION BY feature, train_rows > 0 ORDER BY category) - 1,
            NULL)::INT AS slot,
        is_fill, train_rows, validation_rows
    FROM counted
)"""

NUMERIC_PREP_STATISTICS = f"{_PREPROCESSING_CTES} FROM scalings"

CATEGORY_LEVELS = f"{_PREPROCESSING_CTES} FROM levels"

MODEL_MATRIX = f"""{_PREPROCESSING_CTES}, entries AS (
    SELECT id, 0 AS part, feature_no AS place, (value - center) / spread AS entry
    FROM numbers JOIN scalings USING (feature)
    UNION ALL
    SELECT id, if(feature = 'vendor_id', 1, 2), slot, (filled.category = levels.category)::DOUBLE
    FROM filled JOIN levels USING (feature) WHERE slot IS NOT NULL
)
SELECT id, split, list(entry ORDER BY part, place) AS features, log_trip_duration AS label
FROM trips JOIN entries USING (id) GROUP BY ALL"""


def _z_score_sql(column: str) -> str:
    median = f"(SELECT median({column}::DOUBLE) FROM baseline_traffic WHERE isfinite({column}::DOUBLE))"
    imputed = f"if(isfinite({column}::DOUBLE), {column}, {median})"
    baseline = f"(SELECT {imputed} AS v FROM baseline_traffic)"
    return f"""({imputed} - (SELECT avg(v) FROM {baseline}))
        / (SELECT if(min(v) = max(v), 1, stddev_pop(v)) FROM {baseline})"""


def _one_hot_sql(column: str) -> str:
    non_null_baseline = f"FROM baseline_traffic WHERE {column} IS NOT NULL"
    return f"""(
        SELECT list((level = coalesce(ride.{column}, (
            SELECT {column} {non_null_baseline} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )))::INT ORDER BY level)
        FROM (SELECT DISTINCT {column} AS level {non_null_baseline}))"""


IMPUTED_LIVE_TRAFFIC = f"""
SELECT ride_id,
    {_z_score_sql("trip_distance")} AS distance_z,
    {_z_score_sql("passenger_count")} AS passenger_z,
    coalesce({_one_hot_sql("vendor_id")}, []) AS vendor_slots,
    coalesce({_one_hot_sql("store_and_fwd_flag")}, []) AS flag_slots,
    (isfinite(trip_distance) IS NOT TRUE)::INT + (passenger_count IS NULL)::INT
        + (vendor_id IS NULL)::INT + (store_and_fwd_flag IS NULL)::INT AS filled_cells
FROM (SELECT DISTINCT * FROM live_traffic) ride"""
