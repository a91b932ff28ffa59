"""DuckDB reference queries for the feedback jobs."""

from hearthline.plans.sql_parts import FEEDBACK, finite, to_utc

VALIDATED_POSTS = f"""(
    SELECT *,
        CASE WHEN about IS NULL OR coalesce(feedback_type, '') = '' THEN 'rejected'
             WHEN about NOT IN (SELECT id FROM prediction_logs) THEN 'orphan'
             ELSE 'recorded' END AS status
    FROM (
        SELECT r.*, coalesce(nullif(r.prediction_id, 0), p.id) AS about
        FROM (SELECT DISTINCT * FROM feedback_requests) r
        ASOF LEFT JOIN (SELECT session_id, ts, max(id) AS id FROM prediction_logs GROUP BY ALL) p
            ON p.session_id = r.session_id AND p.ts <= r.ts))"""

RECORD_FEEDBACK = f"""
SELECT request_id, about AS prediction_id, status, feedback_type,
    {finite("feedback_value")} AS feedback_value, coalesce(feedback_text, '') AS feedback_text,
    {to_utc("ts")} AS feedback_ts
FROM {VALIDATED_POSTS}
"""

CLASSIFY_DETAIL_FEEDBACK = f"""
WITH posts AS (
    SELECT DISTINCT *, nullif(feedback_type, '') AS given_type,
        CASE WHEN isfinite(feedback_value) THEN 'actual_price'
             WHEN feedback_text <> '' THEN 'comment' END AS derived_type
    FROM feedback_requests
)
SELECT request_id, coalesce(given_type, derived_type) AS feedback_type,
    CASE WHEN given_type IS NOT NULL THEN 'given' WHEN derived_type IS NOT NULL THEN 'derived'
         ELSE 'rejected' END AS type_source,
    {finite("feedback_value")} AS feedback_value, coalesce(feedback_text, '') AS feedback_text
FROM posts
"""

VERDICT_COUNTS = """count(*) FILTER (feedback_type = 'accurate') AS accurate_count,
    count(*) FILTER (feedback_type = 'too_high') AS too_high_count,
    count(*) FILTER (feedback_type = 'too_low') AS too_low_count"""

DAILY_FEEDBACK_TREND = f"""
WITH dated AS (
    SELECT *, feedback_ts::DATE AS feedback_date, avg(stars) OVER (
        PARTITION BY variant ORDER BY feedback_ts::DATE RANGE INTERVAL 6 DAYS PRECEDING) AS weekly
    FROM {FEEDBACK} WHERE feedback_ts IS NOT NULL
)
SELECT variant, feedback_date, count(*) AS feedback_count, count(DISTINCT id) AS n_predictions,
    {VERDICT_COUNTS}, avg(stars) AS avg_rating, max(weekly) AS avg_rating_7d
FROM dated GROUP BY variant, feedback_date
"""

FEEDBACK_QUALITY = f"""
SELECT as_of, variant, count(*) AS feedback_count, coalesce(avg(score), 0) AS avg_rating,
    coalesce(avg(score) FILTER (feedback_type <> 'actual_price'), 0) AS avg_rating_without_prices,
    count(*) FILTER (feedback_type = 'actual_price') AS actual_price_count,
    CASE WHEN count(abs_error) >= 5 THEN avg(abs_error) END AS mae
FROM (SELECT *, ts::DATE + to_days(unnest(range(8))) AS as_of FROM {FEEDBACK})
WHERE as_of - INTERVAL 7 DAYS < ts AND ts <= as_of
GROUP BY as_of, variant HAVING count(*) >= 10
"""
