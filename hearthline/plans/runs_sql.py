"""DuckDB reference queries for the experiment tracking jobs."""

from hearthline.plans.sql_parts import parse_decimal

FLATTEN_RUN_RECORDS = f"""
SELECT run_id, 'run' AS kind, 'model_type' AS name, experiment_id, model_type AS text_value,
    NULL::DOUBLE AS metric_value
FROM training_runs
UNION ALL
SELECT run_id, 'tuned', e.name, experiment_id, e.value, NULL
FROM (SELECT *, unnest(tuned_params) AS e FROM training_runs)
UNION ALL
SELECT run_id, 'default', 'default_' || e.name, experiment_id, e.value, NULL
FROM (SELECT *, unnest(all_params) AS e FROM training_runs)
WHERE list_contains([t.name FOR t IN tuned_params], e.name) IS NOT TRUE
UNION ALL
SELECT run_id, 'metric', e.name, experiment_id, NULL, {parse_decimal("e.value")} AS number
FROM (SELECT *, unnest(metrics) AS e FROM training_runs)
WHERE number IS NOT NULL
"""

BEST_RUN_PER_EXPERIMENT = f"""
WITH scored AS (
    SELECT *, [m.value FOR m IN metrics IF m.name = 'r2'][1] AS r2_text, {parse_decimal("r2_text")} AS r2
    FROM training_runs
), placed AS (
    SELECT *, CASE WHEN r2 IS NOT NULL THEN row_number() OVER (
        PARTITION BY experiment_id ORDER BY r2 DESC NULLS LAST, started_ts, run_id) END AS place
    FROM scored
)
SELECT experiment_id, count(*) AS n_runs, count(r2) AS n_usable,
    max(run_id) FILTER (place = 1) AS best_run_id,
    max(model_type) FILTER (place = 1) AS best_model_type,
    max(r2) FILTER (place = 1) AS best_r2,
    max(model_type) FILTER (place = 2) AS second_model_type,
    max(r2) FILTER (place = 2) AS second_r2
FROM placed GROUP BY experiment_id
"""
