"""Latency metrics computed from ``prediction_time_ms`` in the prediction log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from hearthline.functions.numbers import finite
from hearthline.functions.times import HOUR, floor_timestamp, utc_date
from hearthline.operators.distributions import summarize
from hearthline.operators.windows import RollingWindow

# Upper bounds of the latency histogram buckets, in seconds. A final unbounded bucket is added.
BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
UNBOUNDED = "+Inf"

TAIL_PERCENTILES = {"p95": 0.95, "p99": 0.99}

LATENCY_METRICS = {
    "mean": "avg_latency_ms",
    "p95": "p95_latency_ms",
    "p99": "p99_latency_ms",
    "min": "min_latency_ms",
    "max": "max_latency_ms",
}

# A KLL sketch of this size has a typical rank error of 0.01%, a tenth of the tolerance.
SKETCH_SIZE = 8192


def _select_valid_latencies(predictions: DataFrame) -> DataFrame:
    latency_ms = finite("prediction_time_ms")
    return predictions.where(latency_ms.isNotNull()).select(
        "variant", "ts", latency_ms.alias("ms"), (latency_ms / 1000).alias("seconds")
    )


def summarize_latency(
    predictions: DataFrame, rolling_window: RollingWindow | None = None
) -> DataFrame:
    """Compute request counts and exact latency metrics per variant, overall or per window."""
    summary = summarize(
        predictions, ["variant"], "prediction_time_ms", TAIL_PERCENTILES, rolling_window
    )
    return summary.select(
        *(["as_of"] if rolling_window else []),
        "variant",
        col("n_rows").alias("total_count"),
        *(col(metric).alias(name) for metric, name in LATENCY_METRICS.items()),
    )


def approximate_tail_latency(predictions: DataFrame) -> DataFrame:
    """Estimate tail percentiles per variant and ``period`` (each date, plus 'all').

    Rank error is within 0.1%. Sketches are built per hour and then merged, so no single reducer
    has to merge a sketch from every map task.
    """
    hourly_sketches = (
        _select_valid_latencies(predictions)
        .groupBy("variant", floor_timestamp("ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("ms").alias("min_ms"),
            F.max("ms").alias("max_ms"),
            kll_sketch_agg_double("ms", SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    percentile_cols = [
        kll_sketch_get_quantile_double(merged_sketch, lit(quantile)).alias(f"{name}_ms")
        for name, quantile in TAIL_PERCENTILES.items()
    ]
    periods = array(utc_date("hour").cast("string"), lit("all"))
    return (
        hourly_sketches.withColumn("period", explode(periods))
        .groupBy("variant", "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
            *percentile_cols,
        )
    )


def compute_cumulative_histogram(
    predictions: DataFrame, bounds: tuple[float, ...] = BUCKET_BOUNDS
) -> DataFrame:
    """Count latencies at or below each bound ``le``, per variant. Supports streaming input."""
    counts = {str(bound): count_if(col("seconds") <= bound) for bound in bounds}
    counts[UNBOUNDED] = F.count("*")
    buckets = [
        struct(lit(le).alias("le"), n.alias("bucket_count")) for le, n in counts.items()
    ]
    return (
        _select_valid_latencies(predictions)
        .groupBy("variant")
        .agg(
            array(*buckets).alias("buckets"),
            F.count("*").alias("total_count"),
            F.sum("seconds").alias("sum_seconds"),
        )
        .select("variant", inline("buckets"), "total_count", "sum_seconds")
    )


def compute_running_mean(predictions: DataFrame, step: timedelta) -> DataFrame:
    """Compute each variant's cumulative mean latency at every time step with traffic."""
    step_totals = (
        _select_valid_latencies(predictions)
        .groupBy("variant", floor_timestamp("ts", step).alias("step_start"))
        .agg(F.count("*").alias("step_count"), F.sum("seconds").alias("seconds"))
    )
    running_window = Window.partitionBy("variant").orderBy("step_start")
    count = F.sum("step_count").over(running_window)
    seconds = F.sum("seconds").over(running_window)
    running_totals = step_totals.withColumns(
        {"total_count": count, "total_seconds": seconds}
    ).drop("seconds")
    return running_totals.withColumn(
        "mean_seconds", col("total_seconds") / col("total_count")
    )
