"""DuckDB reference queries for the drift jobs."""

from hearthline.plans.sql_parts import (
    AS_OF,
    PREDICTIONS,
    SNAPSHOTS,
    drift_percentage,
    location_weight,
)

# Snapshots with a non-null timestamp, unpivoted to one row per feature.
FEATURE_VALUES = f"""(
    SELECT id, ts, lower(location) AS location,
        unnest(['total_sqft', 'bhk', 'bath', 'prediction']) AS feature,
        unnest([total_sqft, bhk, bath, prediction]) AS value
    FROM {SNAPSHOTS} WHERE ts IS NOT NULL)"""

BASELINE = """(
    SELECT unnest(['total_sqft', 'bhk', 'bath', 'prediction']) AS feature,
        unnest([1, 2, 3, 4]) AS place, unnest([1500, 2.8, 2.4, 63]::DOUBLE[]) AS baseline)"""

_SHIFT = drift_percentage("reference_mean", "current_mean")

_FIGURES = """feature, reference_rows, current_rows, reference_mean, current_mean,
    drift_percentage, significant_drift"""


def action(n_drifted: str) -> str:
    """Build a SQL expression that maps the number of drifted features to an action."""
    return f"""CASE {n_drifted} WHEN 0 THEN 'none' WHEN 1 THEN 'alert_only'
        ELSE 'trigger_retraining' END"""


def _drift_checks_sql(timestamps_sql: str) -> str:
    """Build a subquery that checks every feature for drift at each timestamp in a SQL list."""
    return f"""(
    WITH vals AS {FEATURE_VALUES},
    checks AS (SELECT *, unnest({timestamps_sql}) AS as_of FROM {BASELINE}),
    recent AS (
        SELECT as_of, c.feature, place, count(id) AS current_rows, avg(value) AS current_mean
        FROM checks c LEFT JOIN vals v
            ON v.feature = c.feature AND ts > as_of - INTERVAL 7 DAYS AND ts <= as_of
        GROUP BY ALL
    ), sampled AS (
        SELECT c.*, id, value
        FROM checks c LEFT JOIN vals v ON v.feature = c.feature AND ts < as_of - INTERVAL 7 DAYS
        QUALIFY row_number() OVER (PARTITION BY as_of, c.feature ORDER BY ts DESC, id DESC) <= 100
    ), earlier AS (
        SELECT as_of, feature, coalesce(nullif(count(id), 0), 5) AS reference_rows,
            CASE WHEN count(id) > 0 THEN avg(value) ELSE baseline END AS reference_mean
        FROM sampled GROUP BY as_of, feature, baseline
    )
    SELECT *, {_SHIFT} AS drift_percentage,
        coalesce(drift_percentage > 20, false) AS significant_drift
    FROM recent JOIN earlier USING (as_of, feature))"""


DRIFT_REPORT = f"""
SELECT {_FIGURES}, bool_or(significant_drift) OVER () AS overall_drift
FROM {_drift_checks_sql(f"[{AS_OF}]")} WHERE current_rows > 0
"""

MONITOR_DRIFT = f"""
WITH summary AS (
    SELECT as_of, reference_rows, current_rows, count(*) FILTER (significant_drift) AS n,
        coalesce(string_agg(feature, ',' ORDER BY place) FILTER (significant_drift), '') AS drifted
    FROM {_drift_checks_sql(f"[{AS_OF}]")} GROUP BY 1, 2, 3
)
SELECT as_of, CASE WHEN current_rows > 0 THEN 'success' ELSE 'no_current_data' END AS status,
    reference_rows, current_rows, drifted AS drifted_features, {action("n")} AS action,
    CASE WHEN current_rows = 0 THEN 'drift_check_failed' WHEN n = 0 THEN 'no_significant_drift'
         WHEN n = 1 THEN 'drift_in_' || drifted
         ELSE 'significant_drift_in_' || n || '_features' END AS reason,
    CASE n WHEN 0 THEN 'no_action_needed' WHEN 1 THEN 'alert_sent'
         ELSE 'retraining_triggered' END AS outcome
FROM summary
"""

_MIDNIGHTS = f"""(
    SELECT generate_series(min(ts)::DATE::TIMESTAMP, max(ts) + INTERVAL 7 DAYS, INTERVAL 1 DAY)
    FROM {SNAPSHOTS})"""

DRIFT_HISTORY = f"""
SELECT as_of, {_FIGURES},
    {action("count(*) FILTER (significant_drift) OVER (PARTITION BY as_of)")} AS action
FROM {_drift_checks_sql(_MIDNIGHTS)} WHERE current_rows > 0
"""

DRIFT_BY_LOCATION = f"""
WITH vals AS {FEATURE_VALUES},
recent AS (
    SELECT location, feature, count(*) AS current_rows, avg(value) AS current_mean FROM vals
    WHERE ts > {AS_OF} - INTERVAL 7 DAYS AND ts <= {AS_OF} GROUP BY ALL
), sampled AS (
    SELECT * FROM vals WHERE ts < {AS_OF} - INTERVAL 7 DAYS
    QUALIFY row_number() OVER (PARTITION BY location, feature ORDER BY ts DESC, id DESC) <= 100
), earlier AS (
    SELECT location, feature, count(*) AS reference_rows, avg(value) AS reference_mean
    FROM sampled GROUP BY ALL
), compared AS (
    SELECT *, {_SHIFT} AS drift_percentage,
        coalesce(drift_percentage > 20 + 1e-9, false) AS significant_drift
    FROM recent JOIN earlier USING (location, feature)
)
SELECT location, {_FIGURES} FROM compared
"""

DESCRIBE_LOGGED_FEATURES = f"""
SELECT date_trunc('week', ts)::DATE AS week_start, feature, count(value) AS n_values,
    count(*) - count(value) AS n_missing, avg(value) AS mean_value,
    stddev_samp(value) AS sd_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM {FEATURE_VALUES} GROUP BY 1, 2
"""

TRAINING_SERVING_SKEW = f"""
WITH pairs AS (
    SELECT variant, unnest(['total_sqft', 'bhk', 'bath', 'prediction']) AS feature,
        unnest((SELECT [avg(total_sqft), avg(bhk), avg(bath), avg(price)] FROM training_listings))
            AS training_mean,
        unnest([sqft, bhk, bath, prediction]) AS value
    FROM {PREDICTIONS}
)
SELECT variant, feature, count(value) AS n_values, training_mean, avg(value) AS serving_mean,
    {drift_percentage("training_mean", "serving_mean")} AS drift_percentage,
    coalesce(drift_percentage > 20, false) AS significant_drift
FROM pairs GROUP BY variant, feature, training_mean
"""

UNKNOWN_LOCATIONS = f"""
WITH requested AS (
    SELECT variant, lower(location) AS location, count(*) AS n_requests
    FROM prediction_logs WHERE location IS NOT NULL GROUP BY 1, 2
), checked AS (
    SELECT r.*, {location_weight("b", "location")} IS NULL AS is_unknown,
        sum(n_requests) OVER (PARTITION BY variant) AS used
    FROM requested r JOIN model_bundles b USING (variant)
)
SELECT variant,
    (row_number() OVER (PARTITION BY variant ORDER BY n_requests DESC, location))::INTEGER
        AS position,
    location, n_requests,
    sum(n_requests) OVER (PARTITION BY variant) / used AS variant_unknown_share
FROM checked WHERE is_unknown QUALIFY position <= 20
"""
