"""Detect drift by comparing each logged feature's mean with a reference mean."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from hearthline.functions.listings import location_key
from hearthline.functions.numbers import pooled_mean
from hearthline.functions.times import (
    DAY,
    WEEK,
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
)
from hearthline.operators.ranking import get_top_n_per_group
from hearthline.operators.snapshots import MONITORED_FEATURES, with_features
from hearthline.operators.windows import RollingWindow, filter_trailing_window
from hearthline.sources.workspace import materialize

# Fallback baseline of five typical homes, used until the log is old enough for a reference sample.
BASELINE_ROWS = 5
BASELINE_MEANS = {"total_sqft": 1500.0, "bhk": 2.8, "bath": 2.4, "prediction": 63.0}

RETRAIN = "trigger_retraining"
ALERT = "alert_only"
NO_ACTION = "none"

# In locations with few rows, the means often differ by exactly the threshold. This margin, in
# percentage points, prevents floating-point error from flagging them as drift.
SMALL_GROUP_MARGIN = 1e-9


@dataclass(frozen=True)
class DriftRules:
    """Sampling settings and thresholds for drift detection."""

    current_window: timedelta = WEEK
    reference_rows: int = 100
    threshold_percent: float = 20.0
    features_to_retrain: int = 2


def drift_percentage(reference: Column, current: Column) -> Column:
    """Return the absolute shift as a percentage of the signed reference mean.

    A zero or negative reference mean never registers as drift.
    """
    shift = F.abs(current - reference)
    return when(reference != 0, shift / reference * 100).when(shift.isNotNull(), 0.0)


def exceeds(percentage: Column, threshold: float) -> Column:
    """Return whether the percentage exceeds the threshold, or false if it is null."""
    return coalesce(percentage > threshold, lit(False))


def get_drift_action(n_drifted: Column, rules: DriftRules = DriftRules()) -> Column:
    """Return the action for the given number of drifted features."""
    retrain = when(n_drifted >= rules.features_to_retrain, RETRAIN)
    return retrain.when(n_drifted > 0, ALERT).otherwise(NO_ACTION)


def get_drifted_feature_names(features: Column | str = "features") -> Column:
    """Return the names of features with significant drift, in report order."""
    return F.filter(features, lambda feature: feature["significant_drift"])["feature"]


def build_mean_aggregates(prefix: str) -> list[Column]:
    """Build aggregates for ``<prefix>_rows`` and each feature's mean, ``<prefix>_<feature>``."""
    means = [avg(name).alias(f"{prefix}_{name}") for name in MONITORED_FEATURES]
    return [count("*").alias(f"{prefix}_rows"), *means]


def compare_means(means: DataFrame, threshold: float) -> DataFrame:
    """Add a ``features`` array with one drift result per feature.

    Expects the reference and current columns produced by ``build_mean_aggregates``.
    """

    def compare_feature(name: str) -> Column:
        reference = col(f"reference_{name}")
        current = col(f"current_{name}")
        percentage = drift_percentage(reference, current)
        return struct(
            lit(name).alias("feature"),
            reference.alias("reference_mean"),
            current.alias("current_mean"),
            percentage.alias("drift_percentage"),
            exceeds(percentage, threshold).alias("significant_drift"),
        )

    return means.withColumn(
        "features", array(*map(compare_feature, MONITORED_FEATURES))
    )


def explode_feature_comparison(
    comparison: DataFrame, keys: Sequence[str] = (), **extra_cols: Column
) -> DataFrame:
    """Explode a comparison into one row per feature and append ``extra_cols``."""
    exploded = comparison.withColumns(extra_cols).select("*", inline("features"))
    return exploded.select(
        *keys,
        "feature",
        "reference_rows",
        "current_rows",
        "reference_mean",
        "current_mean",
        "drift_percentage",
        "significant_drift",
        *extra_cols,
    )


def _fill_empty_reference_with_baseline(means: DataFrame) -> DataFrame:
    """Fall back to the fixed baseline when the reference sample is empty."""
    has_sample = col("reference_rows") > 0
    defaults = {"rows": BASELINE_ROWS, **BASELINE_MEANS}
    columns = {f"reference_{name}": value for name, value in defaults.items()}
    return means.withColumns(
        {
            name: when(has_sample, col(name)).otherwise(value)
            for name, value in columns.items()
        }
    )


def _latest_first_ordering() -> list[Column]:
    return [desc("ts"), desc("id")]


def get_reference_sample(snapshots: DataFrame, cutoff: datetime, n: int) -> DataFrame:
    """Return the latest ``n`` snapshots strictly before ``cutoff``.

    On a high-traffic service they all fall within the last day, so older history is not scanned.
    """
    history = snapshots.where(col("ts") < timestamp_literal(cutoff))
    last_day = filter_trailing_window(history, "ts", DAY, cutoff)
    has_enough_rows = len(last_day.select("id").take(n)) == n
    return (
        (last_day if has_enough_rows else history)
        .orderBy(*_latest_first_ordering())
        .limit(n)
    )


def check_drift(
    snapshots: DataFrame, as_of: datetime, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Return a single row comparing the current window with the snapshots just before it."""
    current = filter_trailing_window(snapshots, "ts", rules.current_window, as_of)
    reference = get_reference_sample(
        snapshots, as_of - rules.current_window, rules.reference_rows
    )
    sample_stats = with_features(reference).agg(*build_mean_aggregates("reference"))
    sample_stats = sample_stats.unionByName(
        with_features(current).agg(*build_mean_aggregates("current")),
        allowMissingColumns=True,
    )
    means = sample_stats.agg(
        *(F.max(name).alias(name) for name in sample_stats.columns)
    )
    return compare_means(
        _fill_empty_reference_with_baseline(means), rules.threshold_percent
    ).select(
        timestamp_literal(as_of).alias("as_of"),
        when(col("current_rows") > 0, "success")
        .otherwise("no_current_data")
        .alias("status"),
        "reference_rows",
        "current_rows",
        "features",
        (size(get_drifted_feature_names()) > 0).alias("overall_drift"),
    )


def recommend_drift_action(
    drift_result: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Derive an action, reason and outcome from the result of ``check_drift``."""
    n_drifted = size(get_drifted_feature_names())
    action = col("action")
    feature_names = col("drifted_features")
    reason = (
        when(col("current_rows") == 0, "drift_check_failed")
        .when(
            action == RETRAIN,
            format_string("significant_drift_in_%d_features", n_drifted),
        )
        .when(action == ALERT, format_string("drift_in_%s", feature_names))
        .otherwise("no_significant_drift")
    )
    outcome = (
        when(action == RETRAIN, "retraining_triggered")
        .when(action == ALERT, "alert_sent")
        .otherwise("no_action_needed")
    )
    return (
        drift_result.withColumn(
            "drifted_features", array_join(get_drifted_feature_names(), ",")
        )
        .withColumn("action", get_drift_action(n_drifted, rules))
        .withColumns({"reason": reason, "outcome": outcome})
        .drop("features", "overall_drift")
    )


def check_drift_by_location(
    snapshots: DataFrame, as_of: datetime, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Run the drift check for each location that has both a current and a reference sample."""

    def parse_with_location(df: DataFrame) -> DataFrame:
        parsed = with_features(df, with_location=True).drop("features")
        return parsed.withColumn("location", location_key()).dropna(subset="location")

    history = parse_with_location(
        snapshots.where(col("ts") < timestamp_literal(as_of - rules.current_window))
    )
    reference = get_top_n_per_group(
        history, ["location"], _latest_first_ordering(), rules.reference_rows
    )
    current = parse_with_location(
        filter_trailing_window(snapshots, "ts", rules.current_window, as_of)
    )
    means = (
        reference.groupBy("location")
        .agg(*build_mean_aggregates("reference"))
        .join(
            current.groupBy("location").agg(*build_mean_aggregates("current")),
            "location",
        )
    )
    comparison = compare_means(means, rules.threshold_percent + SMALL_GROUP_MARGIN)
    return explode_feature_comparison(comparison, ["location"])


def replay_drift(snapshots: DataFrame, rules: DriftRules = DriftRules()) -> DataFrame:
    """Backfill the drift check for every midnight with a non-empty current window.

    Snapshots are pre-aggregated by day, so each is summed only once.
    """
    timestamped = snapshots.where(col("ts").isNotNull())
    rolling = RollingWindow(rules.current_window, DAY)
    daily_totals = (
        with_features(timestamped)
        .groupBy(rolling.step_end())
        .agg(
            count("*").alias("rows"),
            *(F.sum(name).alias(f"sum_{name}") for name in MONITORED_FEATURES),
            *(count(name).alias(f"n_{name}") for name in MONITORED_FEATURES),
        )
    )
    windows = rolling.to_windows(materialize(daily_totals)).groupBy("as_of")
    current = windows.agg(
        F.sum("rows").alias("current_rows"),
        *(
            pooled_mean(f"sum_{n}", f"n_{n}").alias(f"current_{n}")
            for n in MONITORED_FEATURES
        ),
    )
    samples = _get_rolling_reference_samples(
        timestamped, current.select("as_of"), rules
    )
    reference = (
        with_features(samples).groupBy("as_of").agg(*build_mean_aggregates("reference"))
    )
    means = _fill_empty_reference_with_baseline(
        current.join(reference, "as_of", "left")
    )
    action = get_drift_action(size(get_drifted_feature_names()), rules)
    return explode_feature_comparison(
        compare_means(means, rules.threshold_percent), ["as_of"], action=action
    )


def _get_rolling_reference_samples(
    snapshots: DataFrame, check_times: DataFrame, rules: DriftRules
) -> DataFrame:
    """Return the reference sample for every ``as_of``.

    Only the latest ``reference_rows`` rows of each day can appear in a sample. These get sequential
    row numbers across all days, and each sample takes the last row numbers before its cutoff,
    regardless of how many days they span.
    """
    n = rules.reference_rows
    eligible_from = shift_timestamp(
        floor_timestamp("ts", DAY), DAY + rules.current_window
    )
    by_day = snapshots.select(eligible_from.alias("as_of"), "ts", "id", "features")
    latest_per_day = materialize(
        get_top_n_per_group(by_day, ["as_of"], _latest_first_ordering(), n)
    )

    # The unpartitioned window processes only one row per calendar day.
    calendar = (
        latest_per_day.unionByName(check_times, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(count("position").alias("kept"))
        .select(
            "as_of", F.sum("kept").over(Window.orderBy("as_of")).alias("last_number")
        )
    )
    last_number = col("last_number")
    numbered = latest_per_day.join(calendar, "as_of").select(
        (last_number - col("position") + 1).alias("number"), "features"
    )
    sample_keys = calendar.select(
        "as_of", explode(sequence(last_number - n + 1, last_number)).alias("number")
    )
    return sample_keys.join(numbered, "number")
