"""DuckDB reference queries for the A/B test jobs."""

from hearthline.plans.sql_parts import AS_OF, FEEDBACK, PREDICTIONS, to_utc


def _time_steps_sql(unit: str) -> str:
    """Build a subquery of every hour or day boundary between the first and last prediction."""
    return f"""(
        SELECT as_of FROM (
            SELECT earliest, unnest(generate_series(
                date_trunc('{unit}', earliest), latest, INTERVAL 1 {unit})) AS as_of
            FROM (SELECT min(ts) AS earliest, max(ts) AS latest FROM {PREDICTIONS}))
        WHERE as_of >= earliest)"""


def _active_arms_sql(timestamps_sql: str) -> str:
    return f"""(
        SELECT *, (SELECT arg_max(variant, model_version) FROM model_bundles
                   WHERE model_role = arm AND {to_utc("saved_ts")} <= as_of) AS live
        FROM (SELECT as_of, unnest(['BO', 'CO']) AS arm FROM {timestamps_sql}))"""


def _decisions_sql(timestamps_sql: str) -> str:
    return f"""
    WITH traffic AS (
        SELECT as_of, arm, live, min(ts) AS first_ts,
            count(*) FILTER (ts > as_of - INTERVAL 24 HOURS) AS requests
        FROM {_active_arms_sql(timestamps_sql)} LEFT JOIN {PREDICTIONS} ON variant = live AND ts <= as_of
        GROUP BY as_of, arm, live
    ), figures AS (
        SELECT as_of, arm, live, first_ts, requests,
            CASE WHEN count(id) >= 10 THEN coalesce(avg(score), 0) END AS rating,
            CASE WHEN count(id) >= 10 AND count(abs_error) >= 5 THEN avg(abs_error) END AS mae
        FROM traffic LEFT JOIN {FEEDBACK} ON variant = live
            AND ts > as_of - INTERVAL 7 DAYS AND ts <= as_of AND coalesce(feedback_ts, ts) <= as_of
        GROUP BY as_of, arm, live, first_ts, requests
    )
    SELECT as_of, p.live AS production, c.live AS candidate,
        p.requests AS production_requests, c.requests AS candidate_requests,
        p.rating AS production_rating, c.rating AS candidate_rating,
        p.mae AS production_mae, c.mae AS candidate_mae,
        CASE WHEN c.requests < 50 THEN 1
             WHEN c.rating IS NULL OR p.rating IS NULL THEN 2
             WHEN c.rating < 0.8 * p.rating THEN 3
             WHEN c.rating > 1.1 * p.rating THEN 4
             WHEN c.mae <> 0 AND c.mae < 0.9 * p.mae THEN 5
             WHEN c.first_ts <= as_of - INTERVAL 192 HOURS THEN 6
             ELSE 7 END AS rule_no,
        CASE WHEN rule_no IN (4, 5) OR (rule_no = 2 AND c.requests >= 100) THEN 'promote'
             WHEN rule_no IN (3, 6) THEN 'rollback' ELSE 'skip' END AS decision
    FROM figures p JOIN figures c USING (as_of)
    WHERE p.arm = 'BO' AND c.arm = 'CO'
    """


EVALUATE_AB_TEST = _decisions_sql(f"(SELECT {AS_OF} AS as_of)")

VARIANT_EXPOSURE = f"""
SELECT variant, min(ts) AS first_ts, date_sub('day', first_ts, {AS_OF}) AS days_live,
    count(*) FILTER (ts > {AS_OF} - INTERVAL 1 DAY) AS requests
FROM {PREDICTIONS} WHERE ts <= {AS_OF} GROUP BY variant
"""

AB_DECISION_HISTORY = f"""
SELECT * FROM ({_decisions_sql(_time_steps_sql("hour"))})
WHERE production IS NOT NULL AND candidate IS NOT NULL
"""

COMPOSITE_DECISION = f"""
WITH figures AS (
    SELECT *,
        (SELECT avg(prediction_time_ms) FROM {PREDICTIONS}
         WHERE variant = live AND ts > as_of - INTERVAL 1 DAY AND ts <= as_of) AS latency,
        (SELECT avg(stars) FROM {FEEDBACK}
         WHERE variant = live AND feedback_ts > as_of - INTERVAL 1 DAY AND feedback_ts <= as_of
        ) AS rating
    FROM {_active_arms_sql(_time_steps_sql("day"))} WHERE live IS NOT NULL
), scores AS (
    SELECT *, CASE WHEN latency IS NOT NULL
        THEN 0.7 * rating / 5 + 0.3 * greatest(0, (5000 - latency) / 5000) END AS score
    FROM figures
)
SELECT as_of, p.live AS production, c.live AS candidate,
    p.score AS production_score, c.score AS candidate_score,
    CASE WHEN c.score > 1.05 * p.score THEN 'promote' WHEN c.score < 0.8 * p.score THEN 'rollback'
         ELSE 'continue_testing' END AS decision
FROM scores p JOIN scores c USING (as_of)
WHERE p.arm = 'BO' AND c.arm = 'CO'
"""

EXPERIMENT_HEALTH = f"""
WITH armed AS (
    SELECT ts::DATE AS log_date, session_id,
        CASE WHEN variant = 'candidate_model' OR variant ^@ 'price_check_CO' THEN 'candidate'
             WHEN variant = 'best_model' OR variant ^@ 'price_check_BO' THEN 'production'
             ELSE 'unknown' END AS arm,
        id IN (SELECT prediction_id FROM user_feedback WHERE feedback_type = 'rating') AS rated
    FROM {PREDICTIONS}
)
SELECT log_date, arm, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS actual_share,
    (CASE arm WHEN 'candidate' THEN 0.2 WHEN 'production' THEN 0.8 ELSE 0 END)::DOUBLE
        AS expected_share,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT session_id) FILTER (rated) AS n_rating_sessions,
    n_rating_sessions / nullif(n_sessions, 0) AS rating_share
FROM armed GROUP BY log_date, arm
"""

RELEASE_NOTICES = f"""
SELECT candidate, as_of, production, decision,
    CASE rule_no WHEN 2 THEN 'volume_only' WHEN 3 THEN 'worse_rating' WHEN 4 THEN 'better_rating'
        WHEN 5 THEN 'better_mae' WHEN 6 THEN 'test_expired' END AS reason,
    CASE decision WHEN 'promote'
        THEN (SELECT 'price_check_BO' || (model_version + 1) FROM model_bundles
              WHERE variant = production)
        ELSE (SELECT arg_max(variant, model_version) FROM model_bundles
              WHERE model_role = 'CO' AND variant <> candidate AND {to_utc("saved_ts")} <= as_of)
    END AS successor,
    candidate_requests, production_rating, candidate_rating, production_mae, candidate_mae,
    CASE decision WHEN 'promote' THEN 'trigger_after_promo_' ELSE 'trigger_after_rollback_' END
        || strftime(as_of, '%Y-%m-%dT%H:%M:%S') AS training_run_id
FROM (
    SELECT * FROM ({AB_DECISION_HISTORY}) WHERE decision <> 'skip'
    QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY as_of) = 1)
"""
