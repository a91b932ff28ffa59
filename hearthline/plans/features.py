"""Feature manifest, encoding, scaling and train/test split shared by training and serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hearthline.functions.keys import MANIFEST_FILE
from hearthline.functions.listings import NUMERIC_FEATURES
from hearthline.models.features import (
    Scaling,
    count_by_location,
    build_location_vocabulary,
    with_sparse_vector,
    write_manifest,
)
from hearthline.models.splits import SEED, hold_out
from hearthline.operators.scoring import select_logged_homes
from hearthline.sources.files import join_path
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import resolve_output_folder


def feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ordered feature manifest and return each feature with its listing count."""
    location_counts = count_by_location(
        read_table(spark, data_dir, "training_listings")
    )
    locations = build_location_vocabulary(location_counts)
    folder = resolve_output_folder(spark, output_dir, "manifest")
    write_manifest(spark, join_path(folder, MANIFEST_FILE), locations)
    features = [
        (name, False, sum(location_counts.values())) for name in NUMERIC_FEATURES
    ]
    features += [(location, True, location_counts[location]) for location in locations]
    return create_local_dataframe(
        spark,
        [(position, *feature) for position, feature in enumerate(features)],
        "position int, feature string, is_location boolean, n_listings bigint",
    )


def _union_training_and_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the features of training listings and logged requests, tagged by source."""
    listings = read_table(spark, data_dir, "training_listings")
    requests = select_logged_homes(read_table(spark, data_dir, "prediction_logs"))

    def select_features(df: DataFrame, source: str, id_column: str) -> DataFrame:
        key_columns = lit(source).alias("source"), col(id_column).alias("row_id")
        return df.select(*key_columns, *NUMERIC_FEATURES, "location")

    return select_features(listings, "training", "listing_id").unionByName(
        select_features(requests, "serving", "id")
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode listings and logged requests as sparse vectors using the training vocabulary."""
    locations = build_location_vocabulary(
        count_by_location(read_table(spark, data_dir, "training_listings"))
    )
    features = _union_training_and_serving(spark, data_dir).dropna(
        subset=list(NUMERIC_FEATURES)
    )
    encoded = with_sparse_vector(features, locations)
    return encoded.select(
        "source", "row_id", "n_features", "positions", "feature_values"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a z-score scaler on the training listings; scale them and logged requests."""
    scaling = Scaling.fit(read_table(spark, data_dir, "training_listings"))
    scaling.save(
        spark,
        join_path(resolve_output_folder(spark, output_dir, "scaling"), "scaling.json"),
    )
    scaled = _union_training_and_serving(spark, data_dir).select(
        "source", "row_id", *scaling.z_scores()
    )
    return scaled.toDF("source", "row_id", "z_sqft", "z_bath", "z_bhk")


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each processed listing to the train or test set in a deterministic 80/20 split."""
    split = hold_out(read_table(spark, data_dir, "training_listings"), seed=seed)
    return split.rows.select(
        "listing_id",
        when(col("is_test"), "test").otherwise("train").alias("side"),
        lit(split.test_rows).cast("bigint").alias("test_rows"),
        lit(split.train_rows).cast("bigint").alias("train_rows"),
    )
