"""Streaming jobs for prediction requests and feedback posts.

Redeliveries are deduplicated against stored outcomes rather than streaming state. Duplicates are
dropped no matter how late they arrive, and executors keep no state between batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.plans.feedback import feedback_receipts, ingest_feedback_batch
from hearthline.plans.serving import (
    Deployment,
    open_response_table,
    serve_request_batch,
)
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import resolve_output_folder
from hearthline.streaming.runner import StreamJob, replay_table


def build_serving_job(
    requests: DataFrame,
    load_deployment: Callable[[SparkSession], Deployment],
    folder: str,
) -> StreamJob:
    """Build a job that serves and logs requests, resolving models per batch to pick up new ones."""

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        serve_request_batch(
            batch_df, load_deployment(batch_df.sparkSession), folder, batch_id
        )

    response_table = open_response_table(requests.sparkSession, folder)
    return StreamJob(requests, folder, "serving", serve_batch, response_table.read)


def build_feedback_job(
    posts: DataFrame, load_predictions: Callable[[SparkSession], DataFrame], folder: str
) -> StreamJob:
    """Build a job that validates and stores posts, reloading the prediction log for each batch."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_feedback_batch(
            batch_df, load_predictions(batch_df.sparkSession), folder, batch_id
        )

    read_receipts = partial(feedback_receipts, posts.sparkSession, folder)
    return StreamJob(posts, folder, "feedback", ingest_batch, read_receipts)


def stream_serve_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Stream the stored requests through the serving job; return the outcome of each."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    requests = replay_table(spark, data_dir, "prediction_requests")
    job = build_serving_job(
        requests, lambda session: Deployment.find(session, data_dir, store), folder
    )
    return job.catch_up()


def stream_record_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored posts through the feedback job; return the status of each."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    posts = replay_table(spark, data_dir, "feedback_requests")

    def load_predictions(session: SparkSession) -> DataFrame:
        return read_table(session, data_dir, "prediction_logs")

    return build_feedback_job(posts, load_predictions, folder).catch_up()
