"""DuckDB SQL for the streaming metrics after all input has been processed."""

from hearthline.plans.drift_sql import BASELINE, FEATURE_VALUES, action
from hearthline.plans.monitoring_sql import LATENCY_HISTOGRAM, REQUEST_COUNTERS
from hearthline.plans.sql_parts import TYPED_REQUESTS

STREAM_SERVICE_COUNTERS = REQUEST_COUNTERS

STREAM_LATENCY_HISTOGRAM = LATENCY_HISTOGRAM

STREAM_REQUEST_RATES = f"""
SELECT service, window_start, count(*) AS n_requests, count(*) FILTER (fails) AS n_errors,
    n_requests / 300 AS request_rate, n_errors / 300 AS error_rate
FROM (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
    FROM {TYPED_REQUESTS})
GROUP BY service, window_start
"""

STREAM_DRIFT_WATCH = f"""
WITH means AS (
    SELECT window_end, feature, place, count(*) AS n_rows, avg(value) AS mean,
        abs(avg(value) - baseline) / baseline * 100 > 20 AS drifts
    FROM (SELECT *, ts::DATE + to_days(unnest(range(1, 8))) AS window_end FROM {FEATURE_VALUES})
    JOIN {BASELINE} USING (feature)
    GROUP BY window_end, feature, place, baseline
)
SELECT window_end, n_rows, max(mean) FILTER (feature = 'total_sqft') AS mean_total_sqft,
    max(mean) FILTER (feature = 'bhk') AS mean_bhk,
    max(mean) FILTER (feature = 'bath') AS mean_bath,
    max(mean) FILTER (feature = 'prediction') AS mean_prediction,
    coalesce(string_agg(feature, ',' ORDER BY place) FILTER (drifts), '') AS drifted_features,
    {action("count(*) FILTER (drifts)")} AS action
FROM means GROUP BY window_end, n_rows
"""
