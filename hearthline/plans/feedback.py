"""Jobs that ingest user feedback on predictions and compute daily feedback metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_date

from hearthline.functions.times import DAY, utc_date
from hearthline.operators.experiments import compute_rolling_quality
from hearthline.operators.feedback import (
    ORPHAN,
    REJECTED,
    VERDICT_COUNTS,
    classify_posts,
    compute_satisfaction_metrics,
    validate_posts,
)
from hearthline.operators.requests import deduplicate_requests
from hearthline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_struct
from hearthline.sources.files import join_path
from hearthline.sources.logs import append_feedback
from hearthline.sources.tables import DeliveryTable, compute_delivery_id, read_table
from hearthline.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

RECEIPTS = build_struct(
    request_id=LONG,
    service=STRING,
    prediction_id=LONG,
    status=STRING,
    feedback_type=STRING,
    feedback_value=DOUBLE,
    feedback_text=STRING,
    feedback_ts=TIMESTAMP,
)
_ACCEPTED = build_struct(service=STRING, feedback_type=STRING, total=LONG)


def _open_receipt_table(spark: SparkSession, folder: str) -> DeliveryTable:
    return DeliveryTable(
        spark, join_path(folder, "feedback_receipts"), RECEIPTS, "request_id"
    )


def _open_accepted_counts_table(spark: SparkSession, folder: str) -> DeliveryTable:
    return DeliveryTable(spark, join_path(folder, "feedback_counts"), _ACCEPTED)


def feedback_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipt, including status, of every feedback post ingested into ``folder``."""
    return _open_receipt_table(spark, folder).read().drop("service")


def read_accepted_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative count of non-rejected posts by service and feedback type."""
    counts = _open_accepted_counts_table(spark, folder).read()
    return counts.groupBy("service", "feedback_type").agg(F.sum("total").alias("total"))


def ingest_feedback_batch(
    posts: DataFrame, predictions: DataFrame, folder: str, delivery_id: str | int
) -> None:
    """Validate, store and count posts, skipping any already ingested by another delivery.

    A post counts as processed only once it has a receipt, which is written after the feedback
    and its backup. A delivery that fails at any step is therefore safe to retry.
    """
    spark = posts.sparkSession
    receipts = _open_receipt_table(spark, folder)
    is_accepted = col("status") != REJECTED
    with scratch_scope(spark):
        new_posts = materialize(
            receipts.unseen(deduplicate_requests(posts), delivery_id)
        )
        validated = materialize(validate_posts(new_posts, predictions))
        log_columns = {"id": col("request_id"), "is_orphan": col("status") == ORPHAN}
        append_feedback(
            validated.where(is_accepted).withColumns(log_columns), folder, delivery_id
        )
        receipts.write(validated, delivery_id)
    grouped = (
        receipts.read_one(delivery_id)
        .where(is_accepted)
        .groupBy("service", "feedback_type")
    )
    _open_accepted_counts_table(spark, folder).write(
        grouped.agg(count("*").alias("total")), delivery_id
    )


def record_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute, validate and store a batch of raw feedback posts; return the status of each."""
    posts = read_table(spark, data_dir, "feedback_requests")
    predictions = read_table(spark, data_dir, "prediction_logs")
    folder = resolve_output_folder(spark, output_dir, "logs")
    ingest_feedback_batch(
        posts, predictions, folder, compute_delivery_id(posts, "request_id")
    )
    return feedback_receipts(spark, folder)


def classify_detail_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feedback type of untyped detail-form posts: actual price, comment or null."""
    posts = classify_posts(read_table(spark, data_dir, "feedback_requests"))
    columns = ("feedback_type", "type_source", "feedback_value", "feedback_text")
    return deduplicate_requests(posts, *columns)


def daily_feedback_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verdict counts and daily and 7-day mean ratings by variant and feedback date."""
    feedback = read_table(spark, data_dir, "user_feedback").dropna(subset="feedback_ts")
    dated_feedback = feedback.withColumn("feedback_date", utc_date("feedback_ts"))
    daily_metrics = compute_satisfaction_metrics(
        dated_feedback,
        read_table(spark, data_dir, "prediction_logs"),
        ["feedback_date"],
    )
    window_7d = (
        Window.partitionBy("variant")
        .orderBy(unix_date("feedback_date"))
        .rangeBetween(-6, 0)
    )
    avg_rating_7d = try_divide(
        F.sum("rating_sum").over(window_7d), F.sum("rating_count").over(window_7d)
    )
    return daily_metrics.select(
        "variant",
        "feedback_date",
        "feedback_count",
        "n_predictions",
        *VERDICT_COUNTS,
        "avg_rating",
        avg_rating_7d.alias("avg_rating_7d"),
    )


def feedback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feedback metrics at each midnight for each variant's last 7 days of predictions."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    feedback = read_table(spark, data_dir, "user_feedback")
    return compute_rolling_quality(predictions, feedback, DAY, with_hindsight=True)
