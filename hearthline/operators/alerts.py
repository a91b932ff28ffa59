"""Alerts on a variant's error rate, latency and feedback rate.

Each check returns one measurement per variant and time step: ``variant``, ``step_start``, the
step's ``n_requests``, a ``value`` and the ``threshold`` it is compared with. Low-traffic steps are
not dropped: their lookback window extends over earlier steps until it has enough requests.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
    when,
)

from hearthline.functions.numbers import finite
from hearthline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    to_microseconds,
    shift_timestamp,
)
from hearthline.operators.counters import ERRORS_TOTAL, REQUESTS_TOTAL
from hearthline.operators.distributions import summarize
from hearthline.operators.feedback import add_feedback_flag
from hearthline.operators.joins import lookup_join
from hearthline.operators.series import compute_rates_by_variant
from hearthline.sources.workspace import materialize

_STEP_KEYS = ["variant", "step_start"]


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds and evaluation intervals.

    Rates need at least ``min_requests`` requests, and tail latency needs ``min_timed_requests``.
    A variant with fewer requests in total is evaluated once, over all of them.
    """

    min_requests: int = 10
    min_timed_requests: int = 100
    error_step: timedelta = 5 * MINUTE
    max_error_share: float = 0.05
    latency_step: timedelta = HOUR
    latency_history: timedelta = DAY
    max_latency_factor: float = 3.0
    feedback_step: timedelta = DAY
    min_feedback_share: float = 0.1


def _variant_time_window() -> WindowSpec:
    return Window.partitionBy("variant").orderBy("step_start")


def _with_running_count(steps: DataFrame, min_requests: int) -> DataFrame:
    """Add the variant's running request count (``so_far``) and flag the steps to evaluate."""
    running_count = F.sum("n_requests").over(_variant_time_window())
    window = _variant_time_window()
    is_due = (running_count >= min_requests) | lead("step_start").over(window).isNull()
    return steps.withColumns({"so_far": running_count, "is_due": is_due})


def _lookback_window(min_requests: int) -> WindowSpec:
    """Return the smallest trailing window of steps that covers ``min_requests`` requests."""
    return (
        Window.partitionBy("variant")
        .orderBy("so_far")
        .rangeBetween(1 - min_requests, 0)
    )


def _compute_event_rates(
    steps: DataFrame, min_requests: int, threshold: float
) -> DataFrame:
    """Compute ``n_events`` per request over each step's lookback window."""
    window = _lookback_window(min_requests)
    rate = try_divide(F.sum("n_events").over(window), F.sum("n_requests").over(window))
    measurements = _with_running_count(steps, min_requests).withColumn("value", rate)
    return measurements.where("is_due").withColumn("threshold", lit(threshold))


def compute_error_rates(samples: DataFrame, rules: AlertRules) -> DataFrame:
    """Compute errors per request from the scraped counters, across all error types."""

    def sum_increases(metric: str) -> Column:
        return F.sum(when(col("metric") == metric, col("increase")).otherwise(0))

    steps = compute_rates_by_variant(samples, rules.error_step).groupBy(*_STEP_KEYS)
    counts = steps.agg(
        sum_increases(REQUESTS_TOTAL).try_cast("bigint").alias("n_requests"),
        sum_increases(ERRORS_TOTAL).alias("n_events"),
    )
    return _compute_event_rates(
        counts.where("n_requests > 0"), rules.min_requests, rules.max_error_share
    )


def compute_tail_latencies(predictions: DataFrame, rules: AlertRules) -> DataFrame:
    """Compute p95 latency in milliseconds per step, with a multiple of the baseline as threshold.

    The baseline is the median p95 over ``latency_history``, which is robust to a single spike. It
    is computed for the variant and for each step's busiest variant, and the lower is used, so a
    candidate that is slow from its first hour is compared with production.
    """
    latencies = predictions.select(
        "variant",
        floor_timestamp("ts", rules.latency_step).alias("step_start"),
        finite("prediction_time_ms").alias("latency"),
    ).dropna()
    counts = latencies.groupBy(*_STEP_KEYS).agg(count("*").alias("n_requests"))
    lookback_steps = collect_list("step_start").over(
        _lookback_window(rules.min_timed_requests)
    )
    steps = _with_running_count(counts, rules.min_timed_requests).withColumn(
        "covered", lookback_steps
    )
    steps = materialize(steps.where("is_due"))

    windows = steps.select(*_STEP_KEYS, explode("covered").alias("covered"))
    windowed = lookup_join(
        latencies.withColumnRenamed("step_start", "covered"),
        windows,
        ["variant", "covered"],
        "inner",
    )
    p95_df = summarize(windowed, _STEP_KEYS, "latency", {"value": 0.95}).select(
        *_STEP_KEYS, "value"
    )
    p95_df = materialize(
        p95_df.join(steps.select(*_STEP_KEYS, "n_requests"), _STEP_KEYS)
    )

    def rolling_median(window: WindowSpec, frame_end: int) -> Column:
        frame = window.orderBy(unix_micros("step_start"))
        frame = frame.rangeBetween(-to_microseconds(rules.latency_history), frame_end)
        return percentile_approx("value", 0.5).over(frame)

    busiest_p95 = max_by("value", struct("n_requests", "variant")).alias("value")
    baselines = p95_df.groupBy("step_start").agg(busiest_p95)
    baselines = baselines.select(
        "step_start", rolling_median(Window.partitionBy(), 0).alias("norm")
    )
    threshold = rules.max_latency_factor * least(
        rolling_median(Window.partitionBy("variant"), -1), "norm"
    )
    return p95_df.join(baselines, "step_start").withColumn("threshold", threshold)


def compute_feedback_rates(
    predictions: DataFrame, feedback: DataFrame, rules: AlertRules
) -> DataFrame:
    """Compute the fraction of predictions that received feedback."""
    step_start = floor_timestamp("ts", rules.feedback_step).alias("step_start")
    steps = add_feedback_flag(predictions, feedback).groupBy("variant", step_start)
    counts = steps.agg(
        count("*").alias("n_requests"), count_if("has_feedback").alias("n_events")
    )
    return _compute_event_rates(counts, rules.min_requests, rules.min_feedback_share)


def find_alert_episodes(
    measurements: DataFrame, alert_name: str, step: timedelta, too_high: bool = True
) -> DataFrame:
    """Merge each variant's consecutive threshold breaches into one alert with the worst value."""
    excess = (col("value") - col("threshold")) * (1 if too_high else -1)
    is_breach = coalesce(excess > 0, lit(False))
    severity = struct(excess, "step_start")
    return (
        measurements.withColumn(
            "run", count_if(~is_breach).over(_variant_time_window())
        )
        .where(is_breach)
        .groupBy(lit(alert_name).alias("alert"), "variant", "run")
        .agg(
            F.min("step_start").alias("started_at"),
            shift_timestamp(F.max("step_start"), step).alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            max_by("value", severity).alias("worst_value"),
            max_by("threshold", severity).alias("threshold"),
        )
        .drop("run")
    )


def generate_alerts(
    samples: DataFrame,
    predictions: DataFrame,
    feedback: DataFrame,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Return the union of the error rate, latency and feedback alert episodes."""
    feedback_rates = compute_feedback_rates(predictions, feedback, rules)
    alerts = [
        find_alert_episodes(
            compute_error_rates(samples, rules), "high_error_rate", rules.error_step
        ),
        find_alert_episodes(
            compute_tail_latencies(predictions, rules),
            "latency_spike",
            rules.latency_step,
        ),
        find_alert_episodes(
            feedback_rates, "low_feedback", rules.feedback_step, too_high=False
        ),
    ]
    return reduce(DataFrame.unionByName, alerts)
