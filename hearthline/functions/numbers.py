"""Numeric helpers. NaN and infinite values are treated as missing throughout the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    rint,
    shiftrightunsigned,
    signum,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def round_two_decimals(value: Column) -> Column:
    """Round half to even at two decimals, avoiding slow decimal arithmetic where it is safe."""
    scaled = value * 100
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    return when(use_fast_path, rint(scaled) / 100 + 0.0).otherwise(bround(value, 2))


def report_round(value: Column | str) -> Column:
    """Round to two decimals for reporting, replacing null with 0."""
    return round_two_decimals(coalesce(value, lit(0.0)))


def population_sd(value: Column | str) -> Column:
    """Compute the population standard deviation; exactly 0 (no float error) for constant input."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def pooled_mean(total: Column | str, count: Column | str) -> Column:
    """Compute the overall mean from pre-aggregated sums and counts."""
    return try_divide(F.sum(total), F.sum(count))


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Assign an order-preserving, log-scale bucket index without knowing the data's range.

    Bucket width is ``1 / resolution`` near zero and that fraction of the value far from zero, so
    the full range of doubles spans fewer than ``1500 * resolution`` buckets.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def uniform_hash(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
