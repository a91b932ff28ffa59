"""DuckDB SQL for the counts per backup file after all input has been ingested."""

from hearthline.plans.logs_sql import PARSED_LINES
from hearthline.plans.sql_parts import json_text

STREAM_BACKUP_INGEST = f"""
SELECT instance, log_type, count(*) AS n_lines, max(line_no) AS last_line_no,
    count(doc) AS n_records, count(*) - count(doc) AS n_malformed, count(db_error) AS n_refused,
    arg_max(db_error, line_no) FILTER (db_error IS NOT NULL) AS last_error
FROM (SELECT *, {json_text("doc", "db_error")} AS db_error FROM {PARSED_LINES})
GROUP BY instance, log_type
"""
