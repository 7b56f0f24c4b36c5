"""DuckDB queries for the experiment tracking reports."""

from tripflow.plans.inputs_sql import (
    DECIMAL_PATTERN,
    WHITESPACE_CHARS,
    as_double,
    strip_whitespace,
)

_METRICS = ("rmsle", "rmse_sec", "mae_sec", "r2")


def _entry_lookup_sql(kind: str, key: str, value_expr: str) -> str:
    return f"""(SELECT {value_expr} FROM entries e
        WHERE e.run_path = metas.run_path AND kind = '{kind}' AND entry_key = '{key}')"""


_METRIC_TEXTS = ", ".join(
    f"coalesce({_entry_lookup_sql('metrics', name, 'lines[-1][2]')}, '') AS {name}"
    for name in _METRICS
)

TRACKED_RUNS = f"""
WITH files AS (
    SELECT file_text, string_split(file_path, '/') AS parts, parts[1] || '/' || parts[2] AS run_path
    FROM run_files WHERE file_path NOT LIKE '.%'
), meta_lines AS (
    SELECT run_path, string_split(file_text, chr(10)) AS lines, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM files WHERE parts[3:] = ['meta.yaml']
), meta_values AS (
    SELECT run_path, {strip_whitespace("line[:strpos(line, ': ') - 1]")} AS meta_key,
        arg_max(trim({strip_whitespace("line[strpos(line, ': ') + 2:]")}, '''"'), line_no) AS meta_value
    FROM meta_lines WHERE line LIKE '%: %' AND line NOT LIKE ' %' GROUP BY ALL
), metas AS (
    SELECT run_path, map(list(meta_key), list(meta_value)) AS meta
    FROM meta_values GROUP BY run_path HAVING meta['run_id'] <> ''
), entries AS (
    SELECT run_path, parts[3] AS kind, parts[4] AS entry_key,
        {strip_whitespace("file_text")} AS entry_value,
        list_filter(
            list_transform(
                string_split(file_text, chr(10)), lambda l: regexp_extract_all(l, '[^{WHITESPACE_CHARS}]+')),
            lambda tokens: tokens <> []) AS lines
    FROM files JOIN metas USING (run_path) WHERE len(parts) = 4
), runs AS (
    SELECT run_path,
        coalesce(meta['experiment_id'], split_part(run_path, '/', 1)) AS experiment_id,
        coalesce(meta['run_name'], {_entry_lookup_sql("tags", "mlflow.runName", "entry_value")}, '')
            AS run_name,
        CASE meta['status']
            WHEN '1' THEN 'RUNNING' WHEN '2' THEN 'SCHEDULED' WHEN '3' THEN 'FINISHED'
            WHEN '4' THEN 'FAILED' WHEN '5' THEN 'KILLED' ELSE coalesce(meta['status'], '') END
            AS status,
        meta['run_id'] AS run_id,
        coalesce({_entry_lookup_sql("tags", "mlflow.source.git.commit", "entry_value[:12]")}, '')
            AS git_commit,
        {_METRIC_TEXTS}
    FROM metas
), finished AS (
    SELECT * REPLACE ({as_double("rmse_sec")} AS rmse_sec)
    FROM runs WHERE status = 'FINISHED' AND {as_double("runs.rmse_sec")} IS NOT NULL
)"""


def _format_column_sql(name: str) -> str:
    formatted_metric = (
        f"printf('%.4f', {as_double(name)}), " if name in _METRICS else ""
    )
    return f"coalesce({formatted_metric}nullif({name}, ''), chr(8212)) AS {name}"


RANKED_RUN_REPORT = f"""{TRACKED_RUNS}, ordered AS (
    SELECT *, row_number() OVER (ORDER BY
        CASE WHEN rmse_sec = '' THEN 'inf'::DOUBLE
            WHEN regexp_full_match(lower(rmse_sec), '{DECIMAL_PATTERN}|[+-]?inf(inity)?')
            THEN try_cast(rmse_sec AS DOUBLE) END NULLS LAST,
        string_split(run_path, '/')) AS run_rank
    FROM runs
)
SELECT run_path, run_rank, {_format_column_sql("run_name")}, status, {", ".join(map(_format_column_sql, _METRICS))},
    {_format_column_sql("git_commit")}, run_id[:12] AS run_id
FROM ordered"""

RUN_LAST_METRICS = f"""{TRACKED_RUNS}
SELECT run_path, entry_key AS metric, len(lines) AS line_count, lines[-1][2] AS value_text,
    {as_double("value_text")} AS metric_value
FROM entries WHERE kind = 'metrics' AND lines <> []"""

RUN_PARAMS_AND_TAGS = f"""{TRACKED_RUNS}
SELECT run_path, kind, entry_key, entry_value FROM entries WHERE kind IN ('params', 'tags')"""

RUN_METRIC_CURVES = f"""{TRACKED_RUNS}, logged AS (
    SELECT run_path, entry_key AS metric, unnest(lines) AS tokens,
        generate_subscripts(lines, 1) AS line_no
    FROM entries WHERE kind = 'metrics'
), points AS (
    SELECT *, {as_double("tokens[2]")} AS value, try_cast(tokens[3] AS BIGINT) AS step
    FROM logged WHERE len(tokens) = 3 AND regexp_full_match(tokens[3], '[+-]?[0-9]+')
)
SELECT run_path, metric, count(*) AS point_count,
    arg_min(value, line_no) AS start_value, arg_max(value, line_no) AS final_value,
    min(value) AS min_value, arg_min(step, (value, line_no)) AS min_step,
    bool_or(step <= step_before) AS resumed
FROM (
    SELECT *, lag(step) OVER (PARTITION BY run_path, metric ORDER BY line_no) AS step_before
    FROM points WHERE value IS NOT NULL AND step IS NOT NULL
) GROUP BY run_path, metric HAVING count(*) > 1"""

BEST_RUNS_PER_EXPERIMENT = f"""{TRACKED_RUNS}
SELECT experiment_id,
    (rank() OVER (PARTITION BY experiment_id ORDER BY rmse_sec, run_path))::INT AS run_rank,
    run_path, run_name, git_commit, rmse_sec,
    count(*) OVER (PARTITION BY experiment_id) AS candidate_runs
FROM (FROM finished QUALIFY run_path = min(run_path) OVER (PARTITION BY experiment_id, run_id))
QUALIFY run_rank <= 3"""

_DEDUPLICATE_RUNS = "QUALIFY run_path = min(run_path) OVER (PARTITION BY run_id)"

RUN_REPRODUCIBILITY = f"""{TRACKED_RUNS}, setups AS (
    SELECT run_path, list([entry_key, entry_value] ORDER BY entry_key) AS parameters
    FROM entries WHERE kind = 'params' GROUP BY run_path
)
SELECT min(run_path) AS first_run_path, git_commit, count(*) AS run_count,
    min(rmse_sec) AS min_rmse_sec, max(rmse_sec) AS max_rmse_sec,
    min_rmse_sec = max_rmse_sec AS reproducible
FROM (FROM finished WHERE git_commit <> '' {_DEDUPLICATE_RUNS}) LEFT JOIN setups USING (run_path)
GROUP BY git_commit, parameters HAVING count(*) > 1"""

HYPERPARAMETER_EFFECTS = f"""{TRACKED_RUNS}
SELECT types.entry_value AS model_type, other.entry_key AS param_key,
    other.entry_value AS param_value, count(*) AS run_count, avg(rmse_sec) AS mean_rmse_sec,
    median(rmse_sec) AS median_rmse_sec, min(rmse_sec) AS best_rmse_sec
FROM (FROM finished {_DEDUPLICATE_RUNS})
JOIN (FROM entries WHERE kind = 'params' AND entry_key = 'model_type') types USING (run_path)
JOIN (FROM entries WHERE kind = 'params' AND entry_key <> 'model_type') other USING (run_path)
GROUP BY ALL"""
