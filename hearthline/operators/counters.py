"""Rebuild the service's counter metrics from the POST requests it received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from hearthline.functions.text import is_null_or_empty
from hearthline.operators.feedback import has_prediction_id
from hearthline.operators.joins import lookup_join, semi_join_on_key

REQUESTS_TOTAL = "predictions_total"
ERRORS_TOTAL = "prediction_errors_total"
FEEDBACK_TOTAL = "feedback_total"
COUNTERS = (REQUESTS_TOTAL, ERRORS_TOTAL, FEEDBACK_TOTAL)

PREDICT_ENDPOINT = "predict"


def request_counters(typed_requests: DataFrame) -> DataFrame:
    """Count requests (including failures) and errors per service. Supports streaming input."""

    def build_event(metric: str, label: Column) -> Column:
        return struct(lit(metric).alias("metric"), label.alias("label"))

    events = array(
        build_event(REQUESTS_TOTAL, lit(PREDICT_ENDPOINT)),
        build_event(ERRORS_TOTAL, col("error_type")),
    )
    return (
        typed_requests.select("service", "ts", inline(events))
        .where(col("label").isNotNull())
        .groupBy("service", "metric", "label")
        .agg(count("*").alias("total"), F.max("ts").alias("last_ts"))
    )


def feedback_counters(posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count accepted feedback posts per service and type, including orphaned feedback.

    A post without a prediction ID is accepted if its session already has a prediction, so only
    each session's earliest timestamp is needed from the prediction log.
    """
    with_type = posts.where(~is_null_or_empty(col("feedback_type")))
    without_id = with_type.where(~has_prediction_id())
    session_predictions = semi_join_on_key(predictions, without_id, "session_id")
    sessions = session_predictions.groupBy("session_id").agg(
        F.min("ts").alias("first_ts")
    )
    attributable = lookup_join(without_id, sessions, ["session_id"], "inner").where(
        "first_ts <= ts"
    )
    accepted = with_type.where(has_prediction_id()).unionByName(
        attributable.drop("first_ts")
    )
    return accepted.groupBy(
        "service",
        lit(FEEDBACK_TOTAL).alias("metric"),
        col("feedback_type").alias("label"),
    ).agg(count("*").alias("total"))
