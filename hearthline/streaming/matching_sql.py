"""DuckDB SQL for the feedback matches after both streams are fully processed."""

from hearthline.plans.sql_parts import FEEDBACK

STREAM_FEEDBACK_JOIN = f"""
SELECT feedback_id, id AS prediction_id, variant, ts AS prediction_ts, feedback_ts, feedback_type,
    score, abs_error
FROM {FEEDBACK} WHERE feedback_ts BETWEEN ts AND ts + INTERVAL 7 DAYS
"""
