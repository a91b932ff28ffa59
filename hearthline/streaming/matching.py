"""Streaming joins between feedback and predictions, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from hearthline.functions.feedback import (
    ACTUAL_PRICE,
    feedback_score,
    feedback_value_for_type,
)
from hearthline.functions.numbers import finite
from hearthline.functions.times import WEEK, format_interval, shift_timestamp
from hearthline.operators.joins import join_parents
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path
from hearthline.sources.tables import DeliveryTable
from hearthline.sources.workspace import materialize, resolve_output_folder
from hearthline.streaming.runner import StreamJob, replay_table

_KEY = "prediction_id"


def _prepare_predictions(predictions: DataFrame) -> DataFrame:
    renamed_df = predictions.withColumnsRenamed({"id": _KEY, "ts": "prediction_ts"})
    return renamed_df.select(_KEY, "variant", "prediction_ts", "prediction")


def _prepare_feedback(feedback: DataFrame) -> DataFrame:
    valid_df = feedback.dropna(subset=[_KEY, "feedback_ts"]).withColumnRenamed(
        "id", "feedback_id"
    )
    return valid_df.select(
        _KEY, "feedback_id", "feedback_ts", "feedback_type", "feedback_value"
    )


def _score_matches(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "feedback_id",
        _KEY,
        "variant",
        "prediction_ts",
        "feedback_ts",
        "feedback_type",
        feedback_score(col("feedback_type"), col("feedback_value")).alias("score"),
        F.abs(feedback_value_for_type(ACTUAL_PRICE) - finite("prediction")).alias(
            "abs_error"
        ),
    )


def join_with_watermarks(
    predictions: DataFrame,
    feedback: DataFrame,
    lateness: timedelta,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Build a stream-stream join with bounded state. Rows later than ``lateness`` may be lost."""
    left = _prepare_predictions(predictions).withWatermark(
        "prediction_ts", format_interval(lateness)
    )
    right = _prepare_feedback(feedback).withWatermark(
        "feedback_ts", format_interval(lateness)
    )
    prediction_ts = col("prediction_ts")
    within_horizon = col("feedback_ts").between(
        prediction_ts, prediction_ts + lit(horizon)
    )
    return _score_matches(
        left.join(right, (left[_KEY] == right[_KEY]) & within_horizon).drop(right[_KEY])
    )


def build_matching_job(
    predictions: DataFrame, feedback: DataFrame, folder: str, horizon: timedelta = WEEK
) -> StreamJob:
    """Build a job that emits each match exactly once, no matter how late either side arrives.

    A stream-stream join without watermarks would keep both streams in state indefinitely, with all
    feedback for a prediction in one partition. This job stores seen predictions and pending
    feedback in tables instead. Each batch reads only the prediction files that its feedback could
    reference, and carries forward only the unmatched feedback.
    """
    spark = predictions.sparkSession
    predictions, feedback = _prepare_predictions(predictions), _prepare_feedback(
        feedback
    )
    predictions_table = DeliveryTable(
        spark, join_path(folder, "seen_predictions"), predictions.schema, _KEY
    )
    pending_table = DeliveryTable(
        spark, join_path(folder, "waiting_feedback"), feedback.schema
    )
    schema = _score_matches(feedback.join(predictions, _KEY)).schema
    matches_table = DeliveryTable(spark, join_path(folder, "feedback_matches"), schema)
    prediction_ts = col("prediction_ts")
    within_horizon = col("feedback_ts").between(
        prediction_ts, shift_timestamp(prediction_ts, horizon)
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_predictions = batch_df.where(isnull("feedback_id")).select(
            *predictions.columns
        )
        new_feedback = batch_df.where(isnotnull("feedback_id")).select(
            *feedback.columns
        )
        candidate_feedback = new_feedback.unionByName(
            pending_table.read_one(batch_id - 1)
        )
        candidate_predictions = new_predictions.unionByName(
            predictions_table.others_near(new_feedback, batch_id)
        )
        joined_df = materialize(
            join_parents(candidate_feedback, candidate_predictions, _KEY)
        )
        writes = [
            lambda: matches_table.write(
                _score_matches(joined_df.where(within_horizon)), batch_id
            ),
            lambda: pending_table.write(
                joined_df.where(prediction_ts.isNull()), batch_id
            ),
            lambda: predictions_table.write(new_predictions, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    combined_df = predictions.unionByName(feedback, allowMissingColumns=True)
    return StreamJob(
        combined_df, folder, "feedback_matches", match_batch, matches_table.read
    )


def stream_feedback_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both logs through the matching job; return the feedback given within seven days."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    predictions = replay_table(spark, data_dir, "prediction_logs")
    feedback = replay_table(spark, data_dir, "user_feedback")
    return build_matching_job(predictions, feedback, folder).catch_up()
