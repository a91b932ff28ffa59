"""Time series aggregations over scraped metrics with the ``metric_samples`` schema.

Each series is first aggregated to one row per time step, and only those rows are sorted across
steps. Scrapes do not need deduplication: duplicates affect neither the latest value nor the sum
of increases.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hearthline.functions.numbers import finite
from hearthline.functions.times import floor_timestamp, shift_timestamp
from hearthline.operators.counters import COUNTERS, REQUESTS_TOTAL
from hearthline.operators.windows import RollingWindow

CPU_PERCENT = "system_cpu_percent"
MEMORY_PERCENT = "system_memory_percent"
DURATION_BUCKET = "prediction_duration_seconds_bucket"
DURATION_SUM = "prediction_duration_seconds_sum"
DURATION_COUNT = "prediction_duration_seconds_count"

SERIES_KEYS = ("instance", "metric", "variant", "label")


def _filter_non_stale_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep finite samples of ``metrics`` (all by default), dropping NaN staleness markers."""
    selected = samples.where(col("metric").isin(*metrics)) if metrics else samples
    return selected.where(finite("value").isNotNull())


def _latest_per_step(samples: DataFrame, step: Column) -> DataFrame:
    return samples.groupBy(*SERIES_KEYS, step).agg(
        max_by("value", "ts").alias("value"), F.max("ts").alias("ts")
    )


def _counter_increase(previous: Column, value: Column) -> Column:
    """Return the increase between two counter samples, treating a decrease as a reset to zero."""
    return when(value < previous, value).otherwise(value - previous)


def _compute_step_increases(samples: DataFrame, step: Column) -> DataFrame:
    """Compute the counter increases for each series and ``step``.

    ``within`` is the increase inside the step, and ``entering`` is the increase from the last
    sample of ``previous_step`` to the first of this step. Each is null without a pair of samples.
    """
    step_window = Window.partitionBy(*SERIES_KEYS, "step").orderBy("ts")
    previous = when(
        lag("ts").over(step_window) < col("ts"), lag("value").over(step_window)
    )
    steps = (
        samples.withColumn("step", step)
        .withColumn("previous", previous)
        .groupBy(*SERIES_KEYS, "step")
        .agg(
            F.sum(_counter_increase(col("previous"), col("value"))).alias("within"),
            count_if(col("value") < col("previous")).alias("resets"),
            min_by("value", "ts").alias("opening"),
            max_by("value", "ts").alias("closing"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("step")
    previous_closing = lag("closing").over(series_window)
    opening = col("opening")
    return steps.withColumns(
        {
            "previous_step": lag("step").over(series_window),
            "entering": _counter_increase(previous_closing, opening),
            "resets": col("resets") + when(opening < previous_closing, 1).otherwise(0),
        }
    )


def compute_rates_by_variant(samples: DataFrame, step: timedelta) -> DataFrame:
    """Compute each counter's increase, resets and per-second rate by step, across all instances.

    Rates are not extrapolated to step boundaries.
    """
    increase = F.sum(zeroifnull("within") + zeroifnull("entering"))
    return (
        _compute_step_increases(
            _filter_non_stale_samples(samples, *COUNTERS), floor_timestamp("ts", step)
        )
        .groupBy("variant", "metric", "label", col("step").alias("step_start"))
        .agg(increase.alias("increase"), F.sum("resets").alias("n_resets"))
        .withColumn("rate", col("increase") / step.total_seconds())
    )


def aggregate_gauges_by_variant(samples: DataFrame, step: timedelta) -> DataFrame:
    """Aggregate CPU and memory usage from each instance's latest sample in each step."""
    step_start = floor_timestamp("ts", step).alias("step_start")
    latest = _latest_per_step(
        _filter_non_stale_samples(samples, CPU_PERCENT, MEMORY_PERCENT), step_start
    )
    return latest.groupBy("variant", "metric", "step_start").agg(
        F.count("*").alias("n_instances"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        max_by("value", struct("ts", "instance")).alias("latest_value"),
        F.max("ts").alias("latest_ts"),
    )


def compute_mean_duration_by_variant(samples: DataFrame, step: timedelta) -> DataFrame:
    """Compute mean latency across instances from the cumulative totals at the end of each step.

    Uses each instance's latest scrape that has both the sum and the count, so the two are in sync.
    """

    def metric_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col("value")))

    total_cols = ("total_seconds", "total_count")
    return (
        _filter_non_stale_samples(samples, DURATION_SUM, DURATION_COUNT)
        .groupBy("instance", "variant", "ts")
        .agg(
            metric_value(DURATION_SUM).alias(total_cols[0]),
            metric_value(DURATION_COUNT).alias(total_cols[1]),
        )
        .dropna()
        .groupBy("instance", "variant", floor_timestamp("ts", step).alias("step_start"))
        .agg(*(max_by(name, "ts").alias(name) for name in total_cols))
        .groupBy("variant", "step_start")
        .agg(
            F.count("*").alias("n_instances"),
            *(F.sum(name).alias(name) for name in total_cols)
        )
        .withColumn("mean_seconds", try_divide(*total_cols))
    )


def histogram_quantile(
    buckets: DataFrame, group_keys: Sequence[str], quantile: float
) -> DataFrame:
    """Compute ``total_count`` and ``quantile`` per group from summed cumulative bucket counts.

    The quantile is interpolated within the first bucket that reaches its rank. If that is the
    ``+Inf`` bucket, the highest finite bound is returned.
    """
    infinity = float("inf")
    bound, count = col("bound"), col("count")
    bucket_window = Window.partitionBy(*group_keys).orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = (
        buckets.groupBy(*group_keys, col("label").try_cast("double").alias("bound"))
        .agg(F.sum("value").alias("count"))
        .withColumns(
            {
                "total_count": F.max(when(bound == infinity, count)).over(full_window),
                "lower_bound": lag("bound").over(bucket_window),
                "lower_count": lag("count", 1, 0.0).over(bucket_window),
            }
        )
    )
    rank = quantile * col("total_count")
    lower = zeroifnull("lower_bound")
    lower_count = col("lower_count")
    interpolated = lower + (bound - lower) * try_divide(
        rank - lower_count, count - lower_count
    )
    estimate = when(bound == infinity, col("lower_bound")).otherwise(interpolated)
    return bucket_counts.groupBy(*group_keys).agg(
        F.max("total_count").alias("total_count"),
        min_by(estimate, when((rank > 0) & (count >= rank), bound)).alias("quantile"),
    )


def compute_p95_by_variant(samples: DataFrame, step: timedelta) -> DataFrame:
    """Compute p95 latency per variant and step from the histogram buckets of all instances."""
    step_start = floor_timestamp("ts", step).alias("step_start")
    buckets = _latest_per_step(
        _filter_non_stale_samples(samples, DURATION_BUCKET), step_start
    )
    quantiles = histogram_quantile(buckets, ["variant", "step_start"], 0.95)
    return quantiles.withColumnRenamed("quantile", "p95_seconds")


def compute_instance_metrics(samples: DataFrame, rolling: RollingWindow) -> DataFrame:
    """Compute request rate, p95 latency, CPU and memory per instance and trailing window."""
    group_keys = ["as_of", "instance", "variant"]
    metric, value = col("metric"), col("value")

    # Forward-fill each step's last sample until the series' next step or until it leaves the window.
    steps = _latest_per_step(_filter_non_stale_samples(samples), rolling.step_end())
    next_step = lead("step_end").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("step_end")
    )
    latest = rolling.to_windows(steps.withColumn("next_step", next_step))
    latest = latest.where(col("next_step").isNull() | (col("as_of") < col("next_step")))
    gauges = latest.groupBy(*group_keys).agg(
        F.max(when(metric == CPU_PERCENT, value)).alias("cpu_percent"),
        F.max(when(metric == MEMORY_PERCENT, value)).alias("memory_percent"),
    )
    quantiles = histogram_quantile(
        latest.where(metric == DURATION_BUCKET), group_keys, 0.95
    )

    increases = _compute_step_increases(
        _filter_non_stale_samples(samples, REQUESTS_TOTAL), rolling.step_end()
    )
    previous_in_window = col("previous_step") > shift_timestamp(
        "as_of", -rolling.length
    )
    intra_step = col("within")
    inter_step = when(previous_in_window, col("entering"))
    increase = F.sum(coalesce(intra_step + inter_step, intra_step, inter_step))
    rates = (
        rolling.to_windows(increases.withColumnRenamed("step", "step_end"))
        .groupBy(*group_keys)
        .agg((increase / rolling.length.total_seconds()).alias("request_rate"))
    )
    return (
        gauges.join(rates, group_keys, "left")
        .join(quantiles, group_keys, "left")
        .select(
            *group_keys, "request_rate", "quantile", "cpu_percent", "memory_percent"
        )
        .withColumnsRenamed({"as_of": "tick", "quantile": "p95_seconds"})
    )
