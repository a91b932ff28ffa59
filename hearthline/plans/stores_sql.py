"""DuckDB reference queries for the store management jobs."""

from hearthline.plans.sql_parts import (
    AS_OF,
    json_integer,
    json_number,
    json_object,
    json_text,
    to_utc,
)


def _version(pattern: str) -> str:
    return f"nullif(try_cast(regexp_extract(object_key, '{pattern}', 1) AS BIGINT), 0)"


_OBJECTS = f"""(
    SELECT *, coalesce(object_key ^@ ('models/price_check_CO' || candidate || '/'), false) AS in_top
    FROM (
        SELECT *, max(version) FILTER (role = 'CO') OVER (PARTITION BY project) AS candidate,
            max(version) FILTER (role = 'BO') OVER (PARTITION BY project) AS production
        FROM (
            SELECT *, regexp_extract(object_key, '^models/price_check_(BO|CO)', 1) AS role,
                {_version("^models/price_check_[BC]O([0-9]+)/")} AS version,
                regexp_replace(object_key, '^[^/]*/[^/]*/', '') AS file,
                {_version("^data/raw/train_V([0-9]+)[.]csv")} AS raw,
                {_version("^data/processed/train_V([0-9]+)[.]csv")} AS processed
            FROM stored_objects)))"""

MODEL_VERSIONS = f"""
SELECT project, model_role, count(own) > 0 AS has_model, count(DISTINCT own) AS n_versions,
    coalesce(max(own), 1) AS latest_version, latest_version + 1 AS next_version,
    'models/price_check_' || model_role || latest_version || '/' AS latest_prefix
FROM (
    SELECT *, CASE WHEN role = model_role THEN version END AS own
    FROM (SELECT *, unnest(['BO', 'CO']) AS model_role FROM {_OBJECTS}))
GROUP BY project, model_role
"""

PLAN_TRAINING_RUNS = f"""
WITH projects AS (
    SELECT project, production, candidate, list(object_key) AS object_keys,
        coalesce(max(raw), max(processed), 1) AS dataset_version,
        coalesce(first(object_key ORDER BY raw DESC, object_key) FILTER (raw > 0),
            first(object_key ORDER BY processed DESC, object_key) FILTER (processed > 0),
            'data/raw/train_V1.csv') AS dataset_key
    FROM {_OBJECTS} GROUP BY 1, 2, 3
)
SELECT project, dataset_version, dataset_key,
    CASE WHEN list_contains(object_keys, dataset_key) THEN 'found'
         WHEN list_contains(object_keys, 'data/raw/train.csv') THEN 'legacy'
         ELSE 'missing' END AS data_status,
    'data/processed/preprocessed_data_V' || dataset_version || '.csv' AS processed_key,
    CASE WHEN production IS NULL THEN 'BO' ELSE 'CO' END AS model_role,
    coalesce(CASE model_role WHEN 'CO' THEN candidate ELSE production END + 1, 2) AS model_version,
    'models/price_check_' || model_role || model_version || '/' AS model_prefix
FROM projects
"""

COLLECT_MODEL_REPORTS = f"""
WITH versions AS (
    SELECT project, role, version, count(*) AS n_objects,
        count(DISTINCT file) FILTER (file IN ('metadata.json', 'validation/model_metrics.json'))
            AS present,
        first(doc ORDER BY object_key) FILTER (file = 'metadata.json') AS meta,
        first(doc ORDER BY object_key) FILTER (file = 'validation/model_metrics.json') AS report
    FROM (SELECT *, {json_object("body")} AS doc FROM {_OBJECTS} WHERE version IS NOT NULL)
    GROUP BY 1, 2, 3
)
SELECT project, role AS model_role, version AS model_version, n_objects,
    {json_text("meta", "model_type")} AS model_type,
    {json_number("meta", "test_score")} AS test_score,
    {json_integer("meta", "data_rows")} AS data_rows,
    {json_integer("meta", "dataset_version")} AS dataset_version,
    {json_number("report", "rmse")} AS rmse, {json_number("report", "mae")} AS mae,
    {json_number("report", "r2")} AS r2,
    (present - (meta IS NOT NULL)::INT - (report IS NOT NULL)::INT)::INTEGER AS broken_reports
FROM versions
"""

PROMOTE_CANDIDATES = f"""
SELECT project, object_key, size_bytes, {to_utc("modified_ts")} AS modified_ts, body,
    NULL::VARCHAR AS copied_from
FROM stored_objects
UNION ALL
SELECT project, 'models/price_check_BO' || coalesce(production + 1, 2) || '/' || file, size_bytes,
    {AS_OF}, body, object_key
FROM {_OBJECTS} WHERE in_top
"""

ROLLBACK_CANDIDATES = f"""
SELECT project, candidate AS removed_version, count(*) FILTER (in_top) AS removed_objects,
    coalesce(sum(size_bytes) FILTER (in_top), 0)::BIGINT AS removed_bytes,
    max(version) FILTER (role = 'CO' AND NOT in_top) AS current_version,
    count(*) FILTER (NOT in_top) AS remaining_objects
FROM {_OBJECTS} WHERE candidate IS NOT NULL GROUP BY project, candidate
"""

APPLY_DEPLOYMENT_DECISIONS = f"""
WITH reports AS ({COLLECT_MODEL_REPORTS}), projects AS (
    SELECT project, production, candidate, count(*) AS total, count(*) FILTER (in_top) AS files,
        max(version) FILTER (role = 'CO' AND NOT in_top) AS runner_up
    FROM {_OBJECTS} GROUP BY 1, 2, 3
)
SELECT s.project, production AS production_version, candidate AS candidate_version,
    CASE WHEN p.r2 - c.r2 > 0.05::DOUBLE * abs(p.r2) THEN 'rollback'
         WHEN c.mae <> 0 AND c.mae < 0.9::DOUBLE * p.mae THEN 'promote' ELSE 'skip' END AS decision,
    CASE decision WHEN 'skip' THEN 0 ELSE files END AS changed_objects,
    total + CASE decision WHEN 'promote' THEN files WHEN 'rollback' THEN -files ELSE 0 END
        AS n_objects,
    CASE WHEN decision = 'promote' AND files > 0 THEN production + 1 ELSE production END
        AS current_production,
    CASE decision WHEN 'rollback' THEN runner_up ELSE candidate END AS current_candidate,
    decision <> 'skip' AS retrain
FROM projects s
LEFT JOIN reports p ON p.project = s.project AND p.model_role = 'BO'
    AND p.model_version = production
LEFT JOIN reports c ON c.project = s.project AND c.model_role = 'CO'
    AND c.model_version = candidate
"""
