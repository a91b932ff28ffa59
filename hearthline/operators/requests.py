"""Parse, validate and route raw price requests in batch or streaming DataFrames."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from hearthline.functions.keys import CANDIDATE, PRODUCTION
from hearthline.functions.numbers import uniform_hash
from hearthline.functions.text import parse_decimal, parse_integer
from hearthline.operators.columns import with_columns_once

PREDICTION_FAILED = "prediction_failed"
REQUIRED_FIELDS = ("total_sqft", "location", "bhk", "bath")

# Target traffic share for each model role.
TRAFFIC_SHARES = {CANDIDATE: 0.2, PRODUCTION: 0.8}


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Drop exact duplicates from redelivery. Pass ``columns`` to project before the shuffle."""
    return (requests.select("request_id", *columns) if columns else requests).distinct()


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the numeric form fields and add ``bad_fields`` and ``error_type``.

    There are no range checks: zero, negative numbers and unknown locations are all accepted.
    """
    numeric_cols = {
        "total_sqft": parse_decimal(col("total_sqft")),
        "bhk": parse_integer(col("bhk")),
        "bath": parse_integer(col("bath")),
    }
    parsed_requests = with_columns_once(requests, numeric_cols).select(
        *requests.columns
    )
    bad_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    error_type = when(col("bad_fields") != "", PREDICTION_FAILED)
    return parsed_requests.withColumn("bad_fields", bad_fields).withColumn(
        "error_type", error_type
    )


def routing_key(column: str) -> Column:
    """Build a routing key from ``column``, falling back to ``request_id`` when it is null."""
    value = col(column)
    return struct(value, when(value.isNull(), col("request_id")))


def route_by_hash(
    key: Column, weights: Mapping[str, float], experiment: str = "traffic-split"
) -> Column:
    """Deterministically assign one of the weighted labels by hashing the key.

    Each ``experiment`` name produces an independent split.
    """
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Routing weights must not be negative, and one must be positive"
        )
    hash_fraction = uniform_hash(lit(experiment), key)
    cumulative_weights = zip(weights, accumulate(weights.values()))
    branches = [
        when(hash_fraction < upper_bound / total_weight, label)
        for label, upper_bound in cumulative_weights
    ]
    return coalesce(*branches[:-1], lit(list(weights)[-1]))
