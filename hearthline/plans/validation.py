"""Jobs that validate stored models against listing prices and user-reported prices."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from hearthline.functions.feedback import ACTUAL_PRICE
from hearthline.functions.keys import MODEL_PREFIX, PRODUCTION, VALIDATION_FILE
from hearthline.functions.numbers import finite
from hearthline.functions.times import DEFAULT_AS_OF, format_utc
from hearthline.models.base import Model
from hearthline.models.linear import LinearModel
from hearthline.models.storage import load_model
from hearthline.operators import scoring
from hearthline.operators.joins import join_parents
from hearthline.operators.validation import (
    METRICS,
    bin_residuals,
    compute_regression_metrics,
    compute_residuals,
)
from hearthline.schemas import DOUBLE, LONG, STRING, build_struct
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path, write_json_document, written_once
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.listings import read_processed
from hearthline.sources.tables import compute_delivery_id, read_table
from hearthline.sources.workspace import resolve_output_folder

_REPORT = {"n_rows": LONG, **dict.fromkeys(METRICS, DOUBLE), "validated_at": STRING}


def write_validation_report(
    model: Model, listings: DataFrame, output_dir: str, as_of: datetime
) -> dict:
    """Score labelled listings and write the validation report to ``output_dir``.

    The report's ``points`` key holds the path of the source table for the two validation plots.
    The path is content-addressed, so a rerun does not create a duplicate.
    """
    spark = listings.sparkSession
    residuals = compute_residuals(model.transform(listings))
    relative_path = (
        f"validation/points-{compute_delivery_id(residuals, *residuals.columns)}"
    )
    with written_once(spark, join_path(output_dir, relative_path)) as staging_dir:
        residuals.write.parquet(staging_dir)
    residuals = spark.read.schema(residuals.schema).parquet(
        join_path(output_dir, relative_path)
    )
    metrics = compute_regression_metrics(
        residuals, actual="actual", estimate="predicted"
    ).first()
    report = {**metrics.asDict(), "timestamp": format_utc(as_of)}
    write_json_document(
        spark,
        join_path(output_dir, VALIDATION_FILE),
        {**report, "points": relative_path},
    )
    return report


def validate_saved_model(
    spark: SparkSession,
    model_path: str,
    data_path: str,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    multi_line: bool = True,
) -> DataFrame:
    """Validate the model at ``model_path`` against a processed dataset."""
    model = load_model(spark, model_path)
    report = write_validation_report(
        model, read_processed(spark, data_path, multi_line), output_dir, as_of
    )
    return create_local_dataframe(
        spark, [tuple(report.values())], build_struct(**_REPORT)
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate the latest production and candidate bundles against the processed listings."""
    latest_bundles = scoring.get_latest_bundles(
        read_table(spark, data_dir, "model_bundles")
    ).collect()
    if not latest_bundles:
        raise LookupError(f"There is no model to validate in {data_dir}")
    listings = read_table(spark, data_dir, "training_listings")
    store = resolve_output_folder(spark, output_dir, "store")

    def validate_bundle(bundle: Row) -> tuple:
        model_dir = join_path(
            store, MODEL_PREFIX % (bundle.model_role, bundle.model_version)
        )
        report = write_validation_report(
            LinearModel.from_bundle(bundle), listings, model_dir, as_of
        )
        return bundle.model_role, bundle.variant, *report.values()

    reports = run_concurrently(
        spark, (partial(validate_bundle, bundle) for bundle in latest_bundles)
    )
    return create_local_dataframe(
        spark, reports, build_struct(model_role=STRING, variant=STRING, **_REPORT)
    )


def residual_diagnostics(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Return the data for the production model's two validation plots, binned to bound its size."""
    listings = read_table(spark, data_dir, "training_listings")
    bundles = read_table(spark, data_dir, "model_bundles")
    scored = scoring.with_role_estimates(listings, bundles, PRODUCTION)
    return bin_residuals(compute_residuals(scored), bins)


def validation_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per bundle and location to show where a model version degraded."""
    scored = scoring.with_all_bundle_estimates(
        read_table(spark, data_dir, "training_listings"),
        read_table(spark, data_dir, "model_bundles"),
    )
    location = col("location_key").alias("location")
    return compute_regression_metrics(scored, by=["variant", location, "is_known"])


def backtest_models_on_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bundles by MAE against user-reported prices."""
    homes = scoring.filter_scorable_homes(
        scoring.select_logged_homes(read_table(spark, data_dir, "prediction_logs"))
    )
    actual_prices = (
        read_table(spark, data_dir, "user_feedback")
        .where(col("feedback_type") == ACTUAL_PRICE)
        .select(
            col("prediction_id").alias("id"), finite("feedback_value").alias("price")
        )
        .dropna()
    )
    labelled_homes = join_parents(actual_prices, homes, "id", "inner")
    scored = scoring.with_all_bundle_estimates(
        labelled_homes, read_table(spark, data_dir, "model_bundles")
    )
    # An unpartitioned window is safe here because there is only one row per bundle.
    rank = row_number().over(Window.orderBy(F.round("mae", 6), "variant"))
    return compute_regression_metrics(scored, by=["variant"]).select(
        "variant",
        col("n_rows").alias("n_cases"),
        "mae",
        "rmse",
        "r2",
        rank.alias("position"),
    )
