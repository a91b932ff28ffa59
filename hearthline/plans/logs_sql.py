"""DuckDB reference queries for the log maintenance jobs."""

from hearthline.plans.sql_parts import (
    PREDICTIONS,
    SNAPSHOTS,
    json_integer,
    json_number,
    json_object,
    json_text,
    json_time,
)

PARSED_LINES = f"(SELECT *, {json_object('line')} AS doc FROM backup_lines)"

TAIL_BACKUP_LOGS = f"""
WITH tails AS (
    SELECT * FROM {PARSED_LINES}
    QUALIFY row_number() OVER (PARTITION BY instance, log_type ORDER BY line_no DESC) <= 100
)
SELECT instance, log_type, line_no,
    (row_number() OVER (PARTITION BY instance, log_type ORDER BY line_no))::INTEGER AS position,
    line
FROM tails WHERE doc IS NOT NULL
"""

_PREDICTION_RECORDS = f"""(
    SELECT instance, line_no, {json_integer("doc", "prediction_id")} AS prediction_id,
        {json_time("doc", "ts")} AS ts, {json_text("doc", "variant")} AS variant,
        {json_text("doc", "location")} AS location, {json_number("doc", "sqft")} AS sqft,
        {json_integer("doc", "bhk", "INTEGER")} AS bhk,
        {json_integer("doc", "bath", "INTEGER")} AS bath,
        {json_number("doc", "prediction")} AS prediction,
        {json_number("doc", "prediction_time_ms")} AS prediction_time_ms,
        {json_text("doc", "session_id")} AS session_id, {json_text("doc", "user_ip")} AS user_ip,
        {json_text("doc", "db_error")} AS db_error, line
    FROM {PARSED_LINES} WHERE log_type = 'predictions' AND doc IS NOT NULL)"""

PARSE_PREDICTION_BACKUP = f"SELECT * EXCLUDE (line) FROM {_PREDICTION_RECORDS}"

RESTORE_PREDICTIONS_FROM_BACKUP = f"""
WITH merged AS (
    SELECT DISTINCT variant, ts, prediction, trim(line, ' ') AS line FROM {_PREDICTION_RECORDS} r
    WHERE variant IS NOT NULL AND ts IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM prediction_logs WHERE id = r.prediction_id)
    UNION ALL SELECT variant, ts, prediction, NULL FROM {PREDICTIONS}
)
SELECT variant, ts::DATE AS log_date, count(*) - count(line) AS stored_rows,
    count(line) AS restored_rows, count(*) AS total_rows, avg(prediction) AS mean_prediction
FROM merged GROUP BY ALL
"""

REPLAY_REFUSED_FEEDBACK = f"""
WITH refused AS (
    SELECT *, {json_integer("doc", "prediction_id")} AS prediction_id,
        {json_text("doc", "feedback_type")} AS feedback_type,
        {json_number("doc", "feedback_value")} AS feedback_value,
        row_number() OVER (PARTITION BY trim(line, ' ') ORDER BY instance, line_no) AS copy_no
    FROM {PARSED_LINES}
    WHERE log_type = 'feedback' AND {json_text("doc", "db_error")} IS NOT NULL
)
SELECT instance, line_no, prediction_id, feedback_type, feedback_value,
    CASE WHEN copy_no > 1 THEN 'duplicate'
         WHEN feedback_type IS NULL
            OR (prediction_id IS NULL AND json_type(doc, '$.prediction_id') <> 'NULL')
            OR (feedback_value IS NULL AND json_type(doc, '$.feedback_value') <> 'NULL')
            THEN 'invalid'
         WHEN prediction_id IS NOT NULL AND prediction_id NOT IN (SELECT id FROM prediction_logs)
            THEN 'orphan'
         ELSE 'restored' END AS status
FROM refused
"""

AUDIT_FEATURE_SNAPSHOTS = f"""
WITH checked AS (
    SELECT p.id, variant, p.ts::DATE AS log_date, count(s.id) AS copies,
        count(s.id) FILTER (
            s.ts IS DISTINCT FROM p.ts OR s.location IS DISTINCT FROM p.location
            OR s.total_sqft IS DISTINCT FROM p.sqft OR s.bhk IS DISTINCT FROM p.bhk
            OR s.bath IS DISTINCT FROM p.bath OR s.prediction IS DISTINCT FROM p.prediction
        ) AS wrong
    FROM {PREDICTIONS} p LEFT JOIN {SNAPSHOTS} s ON s.prediction_id = p.id
    GROUP BY 1, 2, 3
)
SELECT variant, log_date, count(*) AS n_predictions, count(*) FILTER (copies = 0) AS n_missing,
    count(*) FILTER (copies > 1) AS n_repeated, count(*) FILTER (wrong > 0) AS n_disagreeing,
    count(*) FILTER (copies = 1 AND wrong = 0) AS n_sound
FROM checked GROUP BY variant, log_date
"""
