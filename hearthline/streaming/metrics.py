"""Streaming counters, rates, latency histograms and drift windows.

By default there is no watermark, so state is retained for every request ID and time window.
Pass ``lateness`` to bound a job's state, at the cost of dropping rows behind the watermark.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, size, window

from hearthline.functions.times import DAY, MINUTE, format_interval
from hearthline.operators import drift
from hearthline.operators.counters import request_counters
from hearthline.operators.latency import compute_cumulative_histogram
from hearthline.operators.requests import parse_requests
from hearthline.operators.snapshots import MONITORED_FEATURES, with_features
from hearthline.sources.workspace import resolve_output_folder
from hearthline.streaming.runner import StreamJob, replay_table, build_upsert_job


def _deduplicate_within_chunks(requests: DataFrame) -> DataFrame:
    """Deduplicate requests within each Arrow batch to avoid shuffling a retry storm.

    Unlike the batch version, streaming ``dropDuplicates`` sends every duplicate to the same task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["request_id"], return_index=True)[1])

    return requests.mapInArrow(deduplicate_batches, requests.schema)


def _deduplicate_outcomes(requests: DataFrame, lateness: timedelta | None) -> DataFrame:
    outcomes = parse_requests(requests).select(
        "request_id", "ts", "service", "error_type"
    )
    outcomes = _deduplicate_within_chunks(outcomes)
    if lateness is None:
        return outcomes.dropDuplicates(["request_id"])
    # Duplicates share a timestamp, and including it in the key lets the watermark evict old state.
    watermarked_df = outcomes.withWatermark("ts", format_interval(lateness))
    return watermarked_df.dropDuplicates(["request_id", "ts"])


def build_counter_job(
    requests: DataFrame, folder: str, lateness: timedelta | None = None
) -> StreamJob:
    """Build a job that maintains request and error totals per service."""
    totals = request_counters(_deduplicate_outcomes(requests, lateness))
    keys = ["service", "metric", "label"]
    return build_upsert_job(totals, keys, folder, "service_counters", large_state=True)


def build_rate_job(
    requests: DataFrame,
    folder: str,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta | None = None,
) -> StreamJob:
    """Build a job that maintains request and error rates per service over sliding windows."""
    rates = (
        _deduplicate_outcomes(requests, lateness)
        .groupBy(
            "service", window("ts", format_interval(length), format_interval(slide))
        )
        .agg(count("*").alias("n_requests"), count("error_type").alias("n_errors"))
        .select(
            "service",
            col("window.start").alias("window_start"),
            "n_requests",
            "n_errors",
            (col("n_requests") / length.total_seconds()).alias("request_rate"),
            (col("n_errors") / length.total_seconds()).alias("error_rate"),
        )
    )
    return build_upsert_job(
        rates, ["service", "window_start"], folder, "request_rates", large_state=True
    )


def build_histogram_job(predictions: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains cumulative latency histograms, with one state row per variant."""
    buckets = compute_cumulative_histogram(predictions)
    return build_upsert_job(buckets, ["variant", "le"], folder, "latency_histogram")


def build_drift_job(
    snapshots: DataFrame,
    folder: str,
    rules: drift.DriftRules = drift.DriftRules(),
    lateness: timedelta | None = None,
) -> StreamJob:
    """Build a job that tracks drift from the fixed baseline over windows ending each midnight."""
    if lateness is not None:
        snapshots = snapshots.withWatermark("ts", format_interval(lateness))
    baseline = {
        f"reference_{name}": lit(mean) for name, mean in drift.BASELINE_MEANS.items()
    }
    means = (
        with_features(snapshots)
        .groupBy(
            window("ts", format_interval(rules.current_window), format_interval(DAY))
        )
        .agg(*drift.build_mean_aggregates("current"))
        .withColumns(baseline)
    )
    windows = drift.compare_means(means, rules.threshold_percent).select(
        col("window.end").alias("window_end"),
        col("current_rows").alias("n_rows"),
        *(col(f"current_{name}").alias(f"mean_{name}") for name in MONITORED_FEATURES),
        array_join(drift.get_drifted_feature_names(), ",").alias("drifted_features"),
        drift.get_drift_action(size(drift.get_drifted_feature_names()), rules).alias(
            "action"
        ),
    )
    return build_upsert_job(windows, ["window_end"], folder, "drift_windows")


def stream_service_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored requests through the counter job; return the totals."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    return build_counter_job(
        replay_table(spark, data_dir, "prediction_requests"), folder
    ).catch_up()


def stream_request_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored requests through the rate job; return every five-minute window."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    return build_rate_job(
        replay_table(spark, data_dir, "prediction_requests"), folder
    ).catch_up()


def stream_latency_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log through the histogram job; return the buckets."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    return build_histogram_job(
        replay_table(spark, data_dir, "prediction_logs"), folder
    ).catch_up()


def stream_drift_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feature log through the drift job; return every seven-day window."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    return build_drift_job(
        replay_table(spark, data_dir, "feature_logs"), folder
    ).catch_up()
