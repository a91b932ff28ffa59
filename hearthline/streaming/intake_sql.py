"""DuckDB SQL for the intake streams, which match the batch jobs once all input is processed."""

from hearthline.plans.feedback_sql import RECORD_FEEDBACK
from hearthline.plans.serving_sql import SERVE_PREDICTIONS

STREAM_SERVE_PREDICTIONS = SERVE_PREDICTIONS

STREAM_RECORD_FEEDBACK = RECORD_FEEDBACK
