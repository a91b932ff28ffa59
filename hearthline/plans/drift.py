"""Jobs that monitor logged requests for feature drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from hearthline.functions.numbers import finite
from hearthline.functions.times import DEFAULT_AS_OF, week_start
from hearthline.operators import drift
from hearthline.operators.distributions import describe_numeric
from hearthline.operators.scoring import get_top_unknown_locations
from hearthline.operators.snapshots import MONITORED_FEATURES, with_features
from hearthline.sources.files import join_path, write_report
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import resolve_output_folder

# Maps each monitored feature to its (training listings, prediction log) column names.
_COUNTERPARTS = {
    "total_sqft": ("total_sqft", "sqft"),
    "bhk": ("bhk", "bhk"),
    "bath": ("bath", "bath"),
    "prediction": ("price", "prediction"),
}


def _run_check_and_write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: datetime
) -> DataFrame:
    """Run the drift check and write its status and per-feature results as one JSON document."""
    result = drift.check_drift(read_table(spark, data_dir, "feature_logs"), as_of)
    return write_report(
        result,
        join_path(resolve_output_folder(spark, output_dir, "reports"), "drift.json"),
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report each monitored feature's reference mean, current mean and drift percentage."""
    result = _run_check_and_write_report(spark, data_dir, output_dir, as_of).where(
        "current_rows > 0"
    )
    return drift.explode_feature_comparison(result, overall_drift=col("overall_drift"))


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the daily drift report and recommend retraining, an alert or no action."""
    return drift.recommend_drift_action(
        _run_check_and_write_report(spark, data_dir, output_dir, as_of)
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily drift check over the full log, with a separate reference sample per day."""
    return drift.replay_drift(read_table(spark, data_dir, "feature_logs"))


def drift_by_location(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the drift check per location to identify local market shifts."""
    return drift.check_drift_by_location(
        read_table(spark, data_dir, "feature_logs"), as_of
    )


def describe_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly summary statistics, including exact quartiles, for each logged feature."""
    snapshots = with_features(
        read_table(spark, data_dir, "feature_logs").dropna(subset="ts")
    )
    weekly = snapshots.withColumn("week_start", week_start("ts"))
    return describe_numeric(weekly, ["week_start"], MONITORED_FEATURES)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of each variant's inputs and predictions with the training means."""
    listings = read_table(spark, data_dir, "training_listings")
    training_means = listings.agg(
        *(avg(column) for column, _ in _COUNTERPARTS.values())
    ).first()
    feature_stats = [
        struct(
            lit(feature).alias("feature"),
            count(finite(col(serving_col).cast("double"))).alias("n_values"),
            lit(mean).cast("double").alias("training_mean"),
            avg(finite(col(serving_col).cast("double"))).alias("serving_mean"),
        )
        for (feature, (_, serving_col)), mean in zip(
            _COUNTERPARTS.items(), training_means
        )
    ]
    drift_percent = drift.drift_percentage(col("training_mean"), col("serving_mean"))
    is_significant = drift.exceeds(drift_percent, drift.DriftRules.threshold_percent)
    return (
        read_table(spark, data_dir, "prediction_logs")
        .groupBy("variant")
        .agg(array(*feature_stats).alias("features"))
        .select("variant", inline("features"))
        .withColumns(
            {"drift_percentage": drift_percent, "significant_drift": is_significant}
        )
    )


def unknown_locations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most requested locations that each deployed model scores as 'other'."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    return get_top_unknown_locations(
        predictions, read_table(spark, data_dir, "model_bundles"), top
    )
