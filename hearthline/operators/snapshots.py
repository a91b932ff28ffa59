"""Build, parse and reconcile the JSON feature snapshots stored with each logged prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json

from hearthline.functions.numbers import finite
from hearthline.functions.times import utc_date
from hearthline.operators.documents import with_json_fields
from hearthline.schemas import DOUBLE, INT, STRING, build_struct

SNAPSHOT_SCHEMA = build_struct(
    total_sqft=DOUBLE, bhk=INT, bath=INT, location=STRING, prediction=DOUBLE
)

# Numeric features monitored for drift, in the order they appear in reports.
MONITORED_FEATURES = ("total_sqft", "bhk", "bath", "prediction")


def _expected_snapshot_values() -> dict[str, Column]:
    """Map each snapshot key to its expected value from the prediction log."""
    return {
        "total_sqft": finite("sqft"),
        "bhk": col("bhk"),
        "bath": col("bath"),
        "location": col("location"),
        "prediction": finite("prediction"),
    }


def build_snapshots(predictions: DataFrame) -> DataFrame:
    """Build one snapshot per prediction, with the same timestamp. Null fields are preserved."""
    payload = struct(
        *(value.alias(key) for key, value in _expected_snapshot_values().items())
    )
    features = to_json(payload, {"ignoreNullFields": "false"})
    return predictions.select(
        col("id").alias("prediction_id"), features.alias("features"), "ts"
    )


def with_features(snapshots: DataFrame, with_location: bool = False) -> DataFrame:
    """Parse each monitored feature into a double column, and optionally add ``location``."""
    fields = dict.fromkeys(MONITORED_FEATURES, DOUBLE)
    if with_location:
        fields["location"] = STRING
    return with_json_fields(snapshots, "features", build_struct(**fields))


def find_predictions_without_snapshot(
    predictions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the predictions that have no matching snapshot."""
    referenced_ids = snapshots.select(col("prediction_id").alias("id")).distinct()
    return predictions.join(referenced_ids, "id", "left_anti")


def reconcile_snapshots(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count predictions with missing, duplicate or mismatched snapshots per variant and day.

    All of a prediction's snapshots match it if and only if their min and max do, so any number
    of snapshots can be aggregated to those two values before the join.
    """
    content = struct("ts", "location", *MONITORED_FEATURES)
    snapshot_stats = (
        with_features(snapshots.dropna(subset="prediction_id"), with_location=True)
        .groupBy(col("prediction_id").alias("id"))
        .agg(
            count("*").alias("copies"),
            F.min(content).alias("low"),
            F.max(content).alias("high"),
        )
    )
    expected_values = _expected_snapshot_values()
    numeric_cols = (
        expected_values[name].cast(DOUBLE).alias(name) for name in MONITORED_FEATURES
    )
    expected = struct("ts", "location", *numeric_cols)
    is_match = (col("low") == expected) & (col("high") == expected)
    return (
        predictions.join(snapshot_stats, "id", "left")
        .groupBy("variant", utc_date("ts").alias("log_date"))
        .agg(
            count("*").alias("n_predictions"),
            count_if(col("copies").isNull()).alias("n_missing"),
            count_if(col("copies") > 1).alias("n_repeated"),
            count_if(~is_match).alias("n_disagreeing"),
            count_if((col("copies") == 1) & is_match).alias("n_sound"),
        )
    )
