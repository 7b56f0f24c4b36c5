"""DuckDB SQL for the monitoring metrics."""

from tripflow.plans.drift_sql import FEATURE_DRIFT, traffic_drift_by
from tripflow.plans.inputs_sql import PREDICTIONS
from tripflow.plans.performance_sql import LABELED_PREDICTIONS, PRODUCTION_ERROR
from tripflow.schemas import TABLE_SCHEMAS

_TABLES = ("raw_trips", "baseline_traffic", "live_traffic")


def quality_flags_sql(table: str) -> str:
    """Build SQL that adds per-row lists of column names, values and missing/infinite flags.

    Values are cast to strings, with missing values represented as null.
    """
    types = dict(column.split() for column in TABLE_SCHEMAS[table].split(", "))
    value_exprs = (
        f"if(isnan({n}), NULL, {n})" if t == "double" else n for n, t in types.items()
    )
    inf_flags = (
        f"(isinf({n}) IS TRUE)::INT" if t == "double" else "0" for n, t in types.items()
    )
    return f"""
    SELECT *, {list(types)} AS names, [{"::VARCHAR, ".join(value_exprs)}::VARCHAR] AS cells,
        list_transform(cells, lambda cell: (cell IS NULL)::INT) AS missing,
        [{", ".join(inf_flags)}] AS infinite
    FROM {table}"""


DATA_QUALITY_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, max(len(names))::INT AS column_count,
        sum(list_sum(missing))::BIGINT AS missing_values,
        count(*) - count(DISTINCT cells) AS duplicate_rows,
        sum(list_sum(infinite))::BIGINT AS infinite_values,
        missing_values + duplicate_rows + infinite_values = 0 AS quality_passed
    FROM ({quality_flags_sql(table)})""" for table in _TABLES)

COLUMN_QUALITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, sum(m)::BIGINT AS missing_values,
        sum(i)::BIGINT AS infinite_values, avg(m) AS missing_rate
    FROM (SELECT unnest(names) AS column_name, unnest(missing) AS m, unnest(infinite) AS i
        FROM ({quality_flags_sql(table)}))
    GROUP BY column_name HAVING sum(m + i) > 0""" for table in _TABLES)

ETA_STATISTICS = """avg(eta) AS mean_eta, median(eta) AS median_eta, stddev_pop(eta) AS std_eta,
    min(eta) AS min_eta, max(eta) AS max_eta, quantile_cont(eta, 0.95) AS p95_eta"""

RANGE_COUNTS = """count(*) AS prediction_count,
    count(*) FILTER ((eta_minutes BETWEEN 0 AND 300) IS NOT TRUE) AS invalid_count,
    invalid_count / prediction_count AS invalid_rate"""

PREDICTION_SUMMARY = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (isfinite(eta_minutes) IS NOT TRUE) OVER (PARTITION BY model_name)
        AS non_finite_count
    FROM ({PREDICTIONS})
)
SELECT model_name, count(*) AS prediction_count, non_finite_count, {ETA_STATISTICS}
FROM (SELECT *, if(non_finite_count = 0, eta_minutes, NULL) AS eta FROM marked)
GROUP BY model_name, non_finite_count"""

PREDICTION_RANGE_CHECK = f"""
SELECT model_name, {RANGE_COUNTS}, invalid_count = 0 AS quality_passed,
    0e0 AS minimum_allowed, 300e0 AS maximum_allowed
FROM ({PREDICTIONS}) GROUP BY model_name"""


def _report_section_sql(
    section: int, source_sql: str, condition: str, metrics: str, judged: bool = False
) -> str:
    names = metrics.split()
    status_expr = "if(quality_passed, 'PASS', 'FAIL')" if judged else "NULL"
    return f"""
    SELECT {section} AS section, unnest({names}) AS metric,
        unnest([{", ".join(f"{name}::DOUBLE" for name in names)}]) AS figure, {status_expr} AS verdict
    FROM ({source_sql}) WHERE {condition}"""


_CHAMPION_FILTER = "model_name = 'champion'"
_QUALITY_METRICS = (
    "row_count column_count missing_values duplicate_rows infinite_values"
)
_SUMMARY_METRICS = (
    "prediction_count mean_eta median_eta std_eta min_eta max_eta p95_eta"
)
_RANGE_METRICS = "invalid_count invalid_rate minimum_allowed maximum_allowed"
_ERROR_METRICS = "mae_minutes rmse_minutes"

MONITORING_REPORT = " UNION ALL ".join(
    [
        _report_section_sql(
            2,
            DATA_QUALITY_SUMMARY,
            "table_name = 'live_traffic'",
            _QUALITY_METRICS,
            judged=True,
        ),
        _report_section_sql(3, PREDICTION_SUMMARY, _CHAMPION_FILTER, _SUMMARY_METRICS),
        _report_section_sql(
            4, PREDICTION_RANGE_CHECK, _CHAMPION_FILTER, _RANGE_METRICS, judged=True
        ),
        f"SELECT 5, feature, psi, drift FROM ({FEATURE_DRIFT})",
        _report_section_sql(
            6,
            PRODUCTION_ERROR,
            f"{_CHAMPION_FILTER} AND pair_count > 0",
            _ERROR_METRICS,
        ),
    ]
)

RETRAINING_TRIGGER = f"""
WITH drifts AS (
    SELECT week_start, max(psi) AS max_psi,
        coalesce(list(feature ORDER BY feature) FILTER (stability > 0.25), []) AS drifted_features
    FROM ({traffic_drift_by("date_trunc('week', observed_at)::DATE", "week_start")}) GROUP BY ALL
), errors AS (
    SELECT date_trunc('week', served_at)::DATE AS week_start, sqrt(avg(seconds_off ^ 2)) AS rmse_sec
    FROM ({LABELED_PREDICTIONS}) WHERE {_CHAMPION_FILTER} GROUP BY ALL
)
SELECT *, drifted_features <> [] AS drift_fired, coalesce(rmse_sec > 276.09, false) AS error_fired,
    drift_fired OR error_fired AS retrain
FROM drifts LEFT JOIN errors USING (week_start)"""
