"""DuckDB reference queries for the monitoring jobs."""

from hearthline.plans.feedback_sql import VALIDATED_POSTS, VERDICT_COUNTS
from hearthline.plans.sql_parts import (
    AS_OF,
    FEEDBACK,
    PREDICTIONS,
    TYPED_REQUESTS,
    to_utc,
)

_LATENCY_AGGREGATES = """count(*) AS total_count, avg(prediction_time_ms) AS avg_latency_ms,
    quantile_cont(prediction_time_ms, 0.95) AS p95_latency_ms,
    quantile_cont(prediction_time_ms, 0.99) AS p99_latency_ms,
    min(prediction_time_ms) AS min_latency_ms, max(prediction_time_ms) AS max_latency_ms"""

VARIANT_METRICS_REPORT = f"""
WITH latency AS (
    SELECT variant, {_LATENCY_AGGREGATES} FROM {PREDICTIONS}
    WHERE ts > {AS_OF} - INTERVAL 24 HOURS AND ts <= {AS_OF} GROUP BY variant
), opinions AS (
    SELECT variant, count(*) AS feedback_count, avg(stars) AS avg_rating, {VERDICT_COUNTS}
    FROM {FEEDBACK}
    WHERE feedback_ts > {AS_OF} - INTERVAL 24 HOURS AND feedback_ts <= {AS_OF} GROUP BY variant
)
SELECT variant, coalesce(total_count, 0) AS total_count,
    round_even(coalesce(avg_latency_ms, 0), 2) AS avg_latency_ms,
    round_even(coalesce(p95_latency_ms, 0), 2) AS p95_latency_ms,
    round_even(coalesce(p99_latency_ms, 0), 2) AS p99_latency_ms,
    round_even(coalesce(min_latency_ms, 0), 2) AS min_latency_ms,
    round_even(coalesce(max_latency_ms, 0), 2) AS max_latency_ms,
    coalesce(feedback_count, 0) AS feedback_count,
    round_even(coalesce(avg_rating, 0), 2) AS avg_rating,
    coalesce(accurate_count, 0) AS accurate_count, coalesce(too_high_count, 0) AS too_high_count,
    coalesce(too_low_count, 0) AS too_low_count
FROM (SELECT DISTINCT variant FROM prediction_logs)
LEFT JOIN latency USING (variant) LEFT JOIN opinions USING (variant)
"""

ROLLING_LATENCY_SUMMARY = f"""
SELECT as_of, variant, {_LATENCY_AGGREGATES}
FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(25))) AS as_of FROM {PREDICTIONS})
WHERE ts > as_of - INTERVAL 24 HOURS AND ts <= as_of
GROUP BY as_of, variant
"""

LATENCY_HISTOGRAM = f"""
SELECT variant, le, count(*) FILTER (seconds <= le::DOUBLE) AS bucket_count,
    count(*) AS total_count, sum(seconds) AS sum_seconds
FROM (
    SELECT variant, prediction_time_ms / 1000 AS seconds,
        unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
                '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
    FROM {PREDICTIONS} WHERE prediction_time_ms IS NOT NULL)
GROUP BY variant, le
"""

_STEP = "time_bucket(INTERVAL 5 MINUTES, ts)"

RUNNING_MEAN_LATENCY = f"""
WITH running AS (
    SELECT variant, {_STEP} AS step_start, count(*) OVER w AS n,
        sum(prediction_time_ms) OVER w / 1000 AS seconds
    FROM {PREDICTIONS} WHERE prediction_time_ms IS NOT NULL
    WINDOW w AS (PARTITION BY variant ORDER BY {_STEP})
)
SELECT variant, step_start, count(*) AS step_count, max(n) AS total_count,
    max(seconds) AS total_seconds, total_seconds / total_count AS mean_seconds
FROM running GROUP BY variant, step_start
"""

REQUEST_COUNTERS = f"""
SELECT service, 'predictions_total' AS metric, 'predict' AS label, count(*) AS total,
    max(ts) AS last_ts
FROM {TYPED_REQUESTS} GROUP BY service
UNION ALL
SELECT service, 'prediction_errors_total', 'prediction_failed', count(*), max(ts)
FROM {TYPED_REQUESTS} WHERE fails GROUP BY service
"""

SERVICE_COUNTERS = f"""
SELECT service, metric, label, total FROM ({REQUEST_COUNTERS})
UNION ALL
SELECT service, 'feedback_total', feedback_type, count(*)
FROM {VALIDATED_POSTS} WHERE status <> 'rejected' GROUP BY service, feedback_type
"""

# Deduplicated, non-stale samples, each paired with the previous sample in its series.
_SAMPLES = f"""(
    SELECT *, CASE WHEN value < previous THEN value ELSE value - previous END AS rise
    FROM (
        SELECT *, lag(value) OVER w AS previous, lag(ts) OVER w AS previous_ts
        FROM (SELECT DISTINCT * REPLACE ({to_utc("ts")} AS ts) FROM metric_samples)
        WHERE isfinite(value)
        WINDOW w AS (PARTITION BY instance, metric, variant, label ORDER BY ts)))"""

COUNTER_RATES = f"""
SELECT variant, metric, label, {_STEP} AS step_start, coalesce(sum(rise), 0) AS increase,
    count(*) FILTER (value < previous) AS n_resets, increase / 300 AS rate
FROM {_SAMPLES}
WHERE metric IN ('predictions_total', 'prediction_errors_total', 'feedback_total')
GROUP BY 1, 2, 3, 4
"""


def _p95_sql(latest_samples: str, group_keys: str) -> str:
    """Build a subquery for the total count and p95 per group from histogram bucket samples."""
    return f"""(
    WITH summed AS (
        SELECT {group_keys}, try_cast(label AS DOUBLE) AS bound, sum(value) AS n FROM {latest_samples}
        WHERE metric = 'prediction_duration_seconds_bucket' GROUP BY ALL
    ), listed AS (
        SELECT {group_keys}, list(bound ORDER BY bound) AS bounds, list(n ORDER BY bound) AS counts,
            max(n) FILTER (isinf(bound)) AS total_count,
            max(bound) FILTER (isfinite(bound)) AS highest
        FROM summed GROUP BY {group_keys}
    ), located AS (
        SELECT *, list_position([n >= 0.95 * total_count FOR n IN counts], true) AS i,
            coalesce(bounds[i - 1], 0) AS low, coalesce(counts[i - 1], 0) AS below
        FROM listed
    )
    SELECT {group_keys}, total_count,
        CASE WHEN total_count <= 0 THEN NULL WHEN isinf(bounds[i]) THEN highest
             ELSE low + (bounds[i] - low) * (0.95 * total_count - below) / (counts[i] - below)
        END AS p95_seconds
    FROM located)"""


def _latest_samples_sql(samples: str, step: str) -> str:
    return f"""(
        SELECT * FROM {samples}
        QUALIFY ts = max(ts) OVER (PARTITION BY instance, metric, variant, label, {step}))"""


_LATEST_BY_STEP = _latest_samples_sql(
    f"(SELECT *, {_STEP} AS step_start FROM {_SAMPLES})", "step_start"
)

HISTOGRAM_P95 = f"SELECT * FROM {_p95_sql(_LATEST_BY_STEP, 'variant, step_start')}"

SCRAPED_MEAN_LATENCY = f"""
WITH closing AS (
    SELECT variant, {_STEP} AS step_start, s.value AS seconds, c.value AS requests
    FROM {_SAMPLES} s JOIN {_SAMPLES} c USING (instance, variant, ts)
    WHERE s.metric = 'prediction_duration_seconds_sum'
        AND c.metric = 'prediction_duration_seconds_count'
    QUALIFY ts = max(ts) OVER (PARTITION BY instance, variant, step_start)
)
SELECT variant, step_start, count(*) AS n_instances, sum(seconds) AS total_seconds,
    sum(requests) AS total_count, total_seconds / nullif(total_count, 0) AS mean_seconds
FROM closing GROUP BY variant, step_start
"""

GAUGE_SERIES = f"""
SELECT variant, metric, date_trunc('minute', ts) AS step_start, count(*) AS n_instances,
    avg(value) AS mean_value, max(value) AS max_value,
    first(value ORDER BY ts DESC, instance DESC) AS latest_value, max(ts) AS latest_ts
FROM {_latest_samples_sql(_SAMPLES, "date_trunc('minute', ts)")}
WHERE metric IN ('system_cpu_percent', 'system_memory_percent')
GROUP BY 1, 2, 3
"""

SERVICE_DASHBOARD = f"""
WITH ticked AS (
    SELECT * FROM (
        SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS tick FROM {_SAMPLES})
    WHERE ts > tick - INTERVAL 5 MINUTES AND ts <= tick
), panels AS (
    SELECT tick, instance, variant,
        sum(rise) FILTER (metric = 'predictions_total' AND previous_ts > tick - INTERVAL 5 MINUTES)
            / 300 AS request_rate,
        arg_max(value, ts) FILTER (metric = 'system_cpu_percent') AS cpu_percent,
        arg_max(value, ts) FILTER (metric = 'system_memory_percent') AS memory_percent
    FROM ticked GROUP BY 1, 2, 3
)
SELECT tick, instance, variant, request_rate, p95_seconds, cpu_percent, memory_percent
FROM panels LEFT JOIN {_p95_sql(_latest_samples_sql("ticked", "tick"), "tick, instance, variant")}
    USING (tick, instance, variant)
"""

SERVICE_ALERTS = f"""
WITH timed AS (
    SELECT variant, date_trunc('hour', ts) AS hour_start, prediction_time_ms AS latency
    FROM {PREDICTIONS} WHERE prediction_time_ms IS NOT NULL
), steps AS (
    SELECT 'high_error_rate' AS alert, variant, step_start, INTERVAL 5 MINUTES AS step,
        10 AS enough, floor(sum(increase) FILTER (metric = 'predictions_total'))::BIGINT AS n,
        coalesce(sum(increase) FILTER (metric = 'prediction_errors_total'), 0) AS events
    FROM ({COUNTER_RATES}) GROUP BY variant, step_start HAVING n > 0
    UNION ALL
    SELECT 'latency_spike', variant, hour_start, INTERVAL 1 HOUR, 100, count(*), 0
    FROM timed GROUP BY 2, 3
    UNION ALL
    SELECT 'low_feedback', variant, ts::DATE::TIMESTAMP, INTERVAL 1 DAY, 10, count(*),
        count(*) FILTER (id IN (SELECT prediction_id FROM user_feedback))
    FROM {PREDICTIONS} GROUP BY 2, 3
), counted AS (
    SELECT *, sum(n) OVER (PARTITION BY alert, variant ORDER BY step_start) AS so_far,
        sum(n) OVER (PARTITION BY alert, variant) AS in_all
    FROM steps
), windows AS (
    SELECT alert, variant, s.step_start, s.step, s.n, min(e.step_start) AS since,
        sum(e.events) / sum(e.n) AS share
    FROM counted s JOIN counted e USING (alert, variant)
    WHERE s.so_far - e.so_far BETWEEN 0 AND s.enough - 1 AND s.so_far >= least(s.enough, s.in_all)
    GROUP BY 1, 2, 3, 4, 5
), tails AS (
    SELECT alert, variant, step_start, step, n, quantile_cont(latency, 0.95) AS p95
    FROM windows JOIN timed USING (variant)
    WHERE alert = 'latency_spike' AND hour_start BETWEEN since AND step_start GROUP BY 1, 2, 3, 4, 5
), norms AS (
    SELECT step_start, quantile_disc(p95, 0.5) OVER (ORDER BY step_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS norm
    FROM (SELECT step_start, last(p95 ORDER BY n, variant) AS p95 FROM tails GROUP BY 1)
), measurements AS (
    SELECT alert, variant, step_start, step, n, p95 AS value,
        3 * least(norm, quantile_disc(p95, 0.5) OVER (PARTITION BY variant ORDER BY step_start
            RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)) AS threshold
    FROM tails JOIN norms USING (step_start)
    UNION ALL
    SELECT alert, variant, step_start, step, n, share, if(alert = 'low_feedback', 0.1, 0.05)
    FROM windows WHERE alert <> 'latency_spike'
), numbered AS (
    SELECT *, count(*) FILTER (excess <= 0)
        OVER (PARTITION BY alert, variant ORDER BY step_start) AS run
    FROM (SELECT *, if(alert = 'low_feedback', -1, 1) * (value - threshold) AS excess
          FROM measurements)
)
SELECT alert, variant, min(step_start) AS started_at, max(step_start + step) AS ended_at,
    sum(n)::BIGINT AS n_requests, last(value ORDER BY excess, step_start) AS worst_value,
    last(threshold ORDER BY excess, step_start) AS threshold
FROM numbered WHERE excess > 0 GROUP BY alert, variant, run
"""
