"""Readers and writers for uploaded and processed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from hearthline.schemas import RAW_LISTINGS, TRAINING_LISTINGS
from hearthline.sources.csv import read_csv, write_csv
from hearthline.sources.workspace import materialize

RAW_COLUMNS = ("location", "size", "total_sqft", "bath", "price")
PROCESSED_COLUMNS = ("location", "total_sqft", "bath", "price", "bhk")

# Number duplicate listings in chunks to limit the size of each sequence array.
_DUPLICATES_PER_CHUNK = 100_000


def _require_columns(
    listings: DataFrame, columns: tuple[str, ...], path: str
) -> DataFrame:
    if missing_columns := [name for name in columns if name not in listings.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return listings


def read_upload(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read an uploaded CSV. Extra columns and any column order are allowed; IDs are optional."""
    return _require_columns(
        read_csv(spark, path, RAW_LISTINGS, multi_line), RAW_COLUMNS, path
    )


def write_processed(listings: DataFrame, path: str) -> None:
    """Write cleaned listings as CSV, overwriting any previous output."""
    write_csv(listings.select(*PROCESSED_COLUMNS), path)


def with_listing_ids(listings: DataFrame) -> DataFrame:
    """Materialize the listings in a scratch table for training, adding ``listing_id`` if missing.

    Each ID is a hash of the listing's values and its index among duplicates. The IDs, and thus
    the holdout split, are deterministic regardless of file layout and partitioning.
    """
    if "listing_id" not in listings.columns:
        duplicate_count = col("count")
        chunk_start = col("first")
        chunk_end = least(chunk_start + _DUPLICATES_PER_CHUNK - 1, duplicate_count)
        listings = (
            listings.groupBy(*PROCESSED_COLUMNS)
            .count()
            .withColumn(
                "first",
                explode(sequence(lit(1), duplicate_count, lit(_DUPLICATES_PER_CHUNK))),
            )
            .withColumn("copy", explode(sequence(chunk_start, chunk_end)))
            .withColumn("listing_id", xxhash64(*PROCESSED_COLUMNS, "copy"))
        )
    return materialize(listings.select(*TRAINING_LISTINGS.names))


def read_processed(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read cleaned listings from a Parquet table or the CSV output of ``write_processed``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TRAINING_LISTINGS).parquet(path)
    listings = read_csv(spark, path, TRAINING_LISTINGS, multi_line)
    return with_listing_ids(_require_columns(listings, PROCESSED_COLUMNS, path))
