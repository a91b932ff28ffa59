"""Model features: three numeric columns followed by a one-hot encoding of known locations."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, avg, col, lit, when
from pyspark.sql.types import DataType

from hearthline.functions.listings import NUMERIC_FEATURES, OTHER_LOCATION, location_key
from hearthline.functions.numbers import population_sd
from hearthline.operators.joins import lookup_join
from hearthline.schemas import DOUBLE, INT, STRING, build_struct
from hearthline.sources.files import read_json_document, write_json_document
from hearthline.sources.frames import collect_at_most, create_local_dataframe

# Models hold their locations in memory. Exceeding this limit means rare ones were not collapsed.
MAX_LOCATIONS = 500_000


def count_by_location(listings_df: DataFrame) -> dict[str, int]:
    """Count listings per lowercased location, including the baseline."""
    counts_df = listings_df.groupBy(location_key()).count()
    return dict(
        collect_at_most(
            counts_df, MAX_LOCATIONS, "locations; collapse the rare ones first"
        )
    )


def build_location_vocabulary(location_keys: Iterable[str | None]) -> list[str]:
    """Return the locations to one-hot encode, sorted by code point."""
    return sorted(set(location_keys) - {OTHER_LOCATION, None})


def data_columns(locations: Sequence[str]) -> list[str]:
    """Return all feature names in feature vector order."""
    return [*NUMERIC_FEATURES, *locations]


def write_manifest(spark: SparkSession, path: str, locations: Sequence[str]) -> None:
    """Write the feature names as JSON. The request form also reads its locations from this file."""
    write_json_document(spark, path, {"data_columns": data_columns(locations)})


def with_location_value(
    df: DataFrame,
    values: Iterable[tuple[str, object]],
    output_col: str,
    data_type: DataType,
) -> DataFrame:
    """Add ``output_col`` by looking up each row's location in ``values``; null if unmatched."""
    lookup_df = create_local_dataframe(
        df.sparkSession,
        values,
        build_struct(location_key=STRING, **{output_col: data_type}),
    )
    keyed_df = df.withColumn("location_key", location_key())
    return lookup_join(keyed_df, lookup_df, ["location_key"]).drop("location_key")


def with_location_code(df: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Add ``location_code``: a 1-based index for known locations, otherwise 0 (the baseline)."""
    codes = ((location, code) for code, location in enumerate(locations, start=1))
    return with_location_value(df, codes, "location_code", INT).fillna(
        0, ["location_code"]
    )


def with_sparse_vector(df: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Add ``n_features`` and the non-zero entries as ``positions`` and ``feature_values``."""
    code = col("location_code")
    entries = [
        (lit(i), col(name).cast(DOUBLE)) for i, name in enumerate(NUMERIC_FEATURES)
    ]
    entries.append((len(NUMERIC_FEATURES) - 1 + code, (code > 0).cast(DOUBLE)))
    vector_cols = {
        "n_features": lit(len(data_columns(locations))),
        "positions": array_compact(array(*(when(x != 0, idx) for idx, x in entries))),
        "feature_values": array_compact(array(*(when(x != 0, x) for _, x in entries))),
    }
    return (
        with_location_code(df, locations).withColumns(vector_cols).drop("location_code")
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature z-score parameters: mean and population standard deviation (1 if constant)."""

    centers: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> "Scaling":
        """Compute each column's mean and standard deviation in a single pass."""
        means, stddevs = df.agg(
            array(*map(avg, columns)), array(*map(population_sd, columns))
        ).first()
        return cls(means, [stddev or 1.0 for stddev in stddevs])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load the scaling parameters written by ``save``."""
        return cls(**read_json_document(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means and standard deviations as JSON."""
        write_json_document(spark, path, asdict(self))

    def z_scores(self, columns: Sequence[str] = NUMERIC_FEATURES) -> list[Column]:
        """Return a z-score expression for each column, without clipping."""
        return [
            (col(c) - mean) / sd
            for c, mean, sd in zip(columns, self.centers, self.scales)
        ]
