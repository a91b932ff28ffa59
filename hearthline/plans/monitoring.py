"""Operational metrics for the prediction service: traffic, latency, resource usage and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.numbers import report_round
from hearthline.functions.times import DAY, DEFAULT_AS_OF, HOUR, MINUTE
from hearthline.operators import alerts, counters, latency, series
from hearthline.operators.feedback import VERDICT_COUNTS, compute_satisfaction_metrics
from hearthline.operators.requests import deduplicate_requests, parse_requests
from hearthline.operators.windows import RollingWindow, filter_trailing_window
from hearthline.sources.files import join_path, write_report
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import resolve_output_folder

RATE_STEP = 5 * MINUTE


def variant_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Write a JSON report of recent traffic, latency and feedback per variant.

    Idle variants report zeros. Feedback is filtered on its own timestamp, regardless of when the
    prediction was made.
    """
    predictions = read_table(spark, data_dir, "prediction_logs")
    feedback = read_table(spark, data_dir, "user_feedback")
    latencies = latency.summarize_latency(
        filter_trailing_window(predictions, "ts", hours * HOUR, as_of)
    )
    recent_feedback = filter_trailing_window(
        feedback, "feedback_ts", hours * HOUR, as_of
    )
    report = (
        predictions.select("variant")
        .distinct()
        .join(latencies, "variant", "left")
        .join(
            compute_satisfaction_metrics(recent_feedback, predictions),
            "variant",
            "left",
        )
        .fillna(0)
        .select(
            "variant",
            "total_count",
            *(
                report_round(name).alias(name)
                for name in latency.LATENCY_METRICS.values()
            ),
            "feedback_count",
            report_round("avg_rating").alias("avg_rating"),
            *VERDICT_COUNTS,
        )
    )
    return write_report(
        report,
        join_path(resolve_output_folder(spark, output_dir, "reports"), "metrics.json"),
    )


def rolling_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per variant over a trailing 24-hour window, every hour."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    return latency.summarize_latency(predictions, RollingWindow(DAY, HOUR))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and all-time tail latency per variant in a single pass."""
    return latency.approximate_tail_latency(
        read_table(spark, data_dir, "prediction_logs")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time cumulative latency histogram per variant."""
    return latency.compute_cumulative_histogram(
        read_table(spark, data_dir, "prediction_logs")
    )


def running_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative mean latency per variant at five-minute intervals."""
    return latency.compute_running_mean(
        read_table(spark, data_dir, "prediction_logs"), RATE_STEP
    )


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each service's request, error and feedback counters from the raw requests."""
    requests = parse_requests(read_table(spark, data_dir, "prediction_requests"))
    request_counts = counters.request_counters(
        deduplicate_requests(requests, "ts", "service", "error_type")
    )
    feedback = read_table(spark, data_dir, "feedback_requests")
    feedback = deduplicate_requests(
        feedback, "ts", "service", "prediction_id", "feedback_type", "session_id"
    )
    feedback_counts = counters.feedback_counters(
        feedback, read_table(spark, data_dir, "prediction_logs")
    )
    return request_counts.drop("last_ts").unionByName(feedback_counts)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request, error and feedback rates per variant from scraped counters.

    Accounts for counter resets caused by restarts.
    """
    return series.compute_rates_by_variant(
        read_table(spark, data_dir, "metric_samples"), RATE_STEP
    )


def histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency per variant over time from scraped histogram buckets."""
    return series.compute_p95_by_variant(
        read_table(spark, data_dir, "metric_samples"), RATE_STEP
    )


def scraped_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per variant over time from scraped duration sums and counts."""
    return series.compute_mean_duration_by_variant(
        read_table(spark, data_dir, "metric_samples"), RATE_STEP
    )


def gauge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and memory usage by variant and minute."""
    return series.aggregate_gauges_by_variant(
        read_table(spark, data_dir, "metric_samples"), MINUTE
    )


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, p95 latency, and CPU and memory usage by instance and minute."""
    samples = read_table(spark, data_dir, "metric_samples")
    return series.compute_instance_metrics(samples, RollingWindow(RATE_STEP, MINUTE))


def service_alerts(
    spark: SparkSession, data_dir: str, rules: alerts.AlertRules = alerts.AlertRules()
) -> DataFrame:
    """Detect periods of high error rate, high latency or low feedback rate per variant."""
    tables = ("metric_samples", "prediction_logs", "user_feedback")
    return alerts.generate_alerts(
        *(read_table(spark, data_dir, name) for name in tables), rules
    )
