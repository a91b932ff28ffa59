"""Jobs that clean uploaded listings and report the effect of each cleaning rule."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from hearthline.functions.listings import price_per_sqft
from hearthline.functions.numbers import population_sd
from hearthline.functions.text import nullify_missing_tokens
from hearthline.operators import cleaning
from hearthline.operators.cleaning import CleaningRules
from hearthline.operators.profiling import compute_fingerprints, profile_table
from hearthline.schemas import INT, LONG, STRING, build_struct
from hearthline.sources.csv import write_csv
from hearthline.sources.files import join_path, write_json_document
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.listings import PROCESSED_COLUMNS, read_upload, write_processed
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_PROFILE = build_struct(
    dataset=STRING,
    column_name=STRING,
    position=INT,
    data_type=STRING,
    n_rows=LONG,
    n_columns=INT,
    n_missing=LONG,
)


def preprocess_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: CleaningRules = CleaningRules(),
    multi_line: bool = True,
) -> DataFrame:
    """Clean an uploaded CSV, write the training dataset as CSV and return the cleaned rows.

    Disabling ``multi_line`` makes a file splittable across tasks, but disallows newlines in fields.
    """
    cleaned = materialize(
        cleaning.clean_listings(read_upload(spark, input_path, multi_line), rules)
    )
    write_processed(cleaned, output_path)
    log.info("Wrote %d clean listings to %s", cleaned.count(), output_path)
    return cleaned


def clean_location_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and compute listing counts and price statistics by location."""
    cleaned = cleaning.clean_listings(read_table(spark, data_dir, "raw_listings"))
    return _aggregate_price_stats(cleaned, "location")


def location_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for the processed listings by location and bedroom count."""
    return _aggregate_price_stats(
        read_table(spark, data_dir, "training_listings"), "location", "bhk"
    )


def _aggregate_price_stats(listings: DataFrame, *group_keys: str) -> DataFrame:
    unit_price = price_per_sqft(col("price"), col("total_sqft"))
    return listings.groupBy(*group_keys).agg(
        count("*").alias("n_listings"),
        avg("price").alias("mean_price"),
        avg(unit_price).alias("mean_unit_price"),
        population_sd(unit_price).alias("sd_unit_price"),
    )


def listing_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw listings as CSV and read them back as an upload."""
    path = join_path(
        resolve_output_folder(spark, output_dir, "export"), "raw_listings.csv"
    )
    write_csv(read_table(spark, data_dir, "raw_listings"), path)
    return read_upload(spark, path)


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's parsed bedroom count, area, unit price and completeness flag."""
    parsed = cleaning.with_parsed_fields(read_table(spark, data_dir, "raw_listings"))
    return parsed.select(
        "listing_id", "bhk", "area", "is_range", "price_per_sqft", "is_complete"
    )


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usable listings with a unit price within one standard deviation of the location mean."""
    usable = cleaning.filter_usable_listings(
        read_table(spark, data_dir, "raw_listings")
    )
    return cleaning.flag_within_std_band(usable, "location", "price_per_sqft").select(
        "listing_id",
        "location",
        "price_per_sqft",
        "group_rows",
        "group_mean",
        "group_sd",
        "is_kept",
    )


def flag_bedroom_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usable listings with a unit price below the location's mean for one fewer bedroom."""
    usable = cleaning.filter_usable_listings(
        read_table(spark, data_dir, "raw_listings")
    )
    return cleaning.flag_below_lower_tier(
        usable, "location", "bhk", "price_per_sqft"
    ).select(
        "listing_id",
        "location",
        "bhk",
        "price_per_sqft",
        "tier_rows",
        "tier_mean",
        "is_outlier",
    )


def collapse_rare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw listing's location and replace rare locations with 'other'."""
    locations = read_table(spark, data_dir, "raw_listings").select(
        "listing_id", nullify_missing_tokens(col("location")).alias("location")
    )
    collapsed = cleaning.collapse_rare_categories(locations, "location")
    return collapsed.select("listing_id", "location", "location_rows")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw listings dropped and retained at each cleaning stage."""
    return cleaning.count_by_stage(read_table(spark, data_dir, "raw_listings"))


def profile_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the shape, types and missing-value counts of raw and processed listings."""
    folder = resolve_output_folder(spark, output_dir, "profiles")
    rows = []
    for dataset in ("raw_listings", "training_listings"):
        summary = profile_table(read_table(spark, data_dir, dataset))
        write_json_document(spark, join_path(folder, f"{dataset}.json"), summary)
        shape = summary["n_rows"], summary["n_columns"]
        rows += [
            (
                dataset,
                column["name"],
                position,
                column["type"],
                *shape,
                column["n_missing"],
            )
            for position, column in enumerate(summary["columns"], start=1)
        ]
    return create_local_dataframe(spark, rows, _PROFILE)


def fingerprint_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the training data, overall and by location, to show where two versions differ."""
    listings = read_table(spark, data_dir, "training_listings")
    return compute_fingerprints(listings, PROCESSED_COLUMNS, by="location")
