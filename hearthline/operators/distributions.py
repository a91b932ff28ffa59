"""Summary statistics with exact percentiles, for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory. This
module uses a histogram to find the buckets containing the target ranks and sorts only those.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from hearthline.functions.numbers import finite, magnitude_bucket, pooled_mean
from hearthline.operators.joins import lookup_join
from hearthline.operators.windows import RollingWindow
from hearthline.sources.workspace import materialize

BUCKETS_PER_UNIT = 8

# A target bucket that is too large to sort in one task is repeatedly split into slices.
TASK_VALUES = 2_000_000
SLICES = 4096

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    rolling: RollingWindow | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean``, ``min``, ``max`` and named percentiles per group.

    Percentile p interpolates linearly at zero-based position ``p * (n - 1)`` of the sorted values.
    Keys must be non-null. With ``rolling``, return one row per group and window over ``ts``.
    """
    step_cols = [rolling.step_end()] if rolling else []
    values = rows.select(
        *keys, *step_cols, finite(col(value).cast("double")).alias("value")
    )
    values = values.withColumn(
        "bucket", magnitude_bucket(col("value"), BUCKETS_PER_UNIT)
    )
    bucket_keys = [name for name in values.columns if name != "value"]
    group_cols = [*keys, "as_of"] if rolling else list(keys)

    histogram = values.groupBy(*bucket_keys).agg(
        count("*").alias("n_rows"),
        F.sum("value").alias("total"),
        *_count_min_max_aggs(),
    )
    if rolling:
        sums = [F.sum(name).alias(name) for name in ("n_rows", "total", "n")]
        histogram = rolling.to_windows(histogram).groupBy(*group_cols, "bucket")
        histogram = histogram.agg(
            *sums, F.min("min").alias("min"), F.max("max").alias("max")
        )
    n_values = F.sum("n").over(Window.partitionBy(*group_cols))
    histogram = histogram.withColumns({"n_values": n_values, "before": lit(0)})
    histogram = materialize(_with_cumulative_offsets(histogram, group_cols, "bucket"))

    summary = histogram.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_values"),
        pooled_mean("total", "n").alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    buckets = histogram.where(_contains_any_percentile(percentiles)).drop(
        "n_rows", "total"
    )
    candidates = lookup_join(
        values, rolling.to_steps(buckets) if rolling else buckets, bucket_keys, "inner"
    )
    candidates = _refine_buckets(candidates, buckets, group_cols, percentiles)
    return summary.join(
        _interpolate_percentiles(candidates, group_cols, percentiles),
        group_cols,
        "left",
    )


def describe_numeric(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and feature."""
    numeric_df = rows.select(
        *keys, *(finite(col(c).cast("double")).alias(c) for c in columns)
    )
    values = materialize(numeric_df).unpivot(
        list(keys), list(columns), "feature", "value"
    )
    group_cols = [*keys, "feature"]
    stddevs = values.groupBy(*group_cols).agg(stddev_samp("value").alias("sd_value"))
    return (
        summarize(values, group_cols, "value", QUARTILES)
        .join(stddevs, group_cols)
        .select(
            *group_cols,
            "n_values",
            (col("n_rows") - col("n_values")).alias("n_missing"),
            col("mean").alias("mean_value"),
            "sd_value",
            col("min").alias("min_value"),
            *QUARTILES,
            col("max").alias("max_value"),
        )
    )


def _count_min_max_aggs() -> list[Column]:
    return [
        count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]


def _percentile_position(share: float) -> Column:
    return share * (col("n_values") - 1)


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based ``rank`` falls in the range ``[before, before + n)``."""
    return (col("before") <= rank) & (rank < col("before") + col("n"))


def _contains_any_percentile(percentiles: Mapping[str, float]) -> Column:
    positions = [_percentile_position(quantile) for quantile in percentiles.values()]
    return reduce(
        or_,
        (_contains_rank(floor(pos)) | _contains_rank(ceil(pos)) for pos in positions),
    )


def _with_cumulative_offsets(
    parts: DataFrame, partition_cols: list[str], order: str
) -> DataFrame:
    """Increase ``before`` by the sum of ``n`` over preceding rows in the same window partition."""
    running_total = F.sum("n").over(Window.partitionBy(*partition_cols).orderBy(order))
    return parts.withColumn("before", col("before") + running_total - col("n"))


def _refine_buckets(
    candidates: DataFrame,
    buckets: DataFrame,
    group_cols: list[str],
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Split and prune buckets until none is too large to sort, regardless of value distribution."""
    needs_split = (col("n") > TASK_VALUES) & (col("min") < col("max"))
    scaled_value = try_divide(col("value") - col("min"), col("max") - col("min"))
    slice_no = floor(zeroifnull(scaled_value) * SLICES).alias("slice")
    parent_keys = [*group_cols, "n_values", "parent"]
    while not buckets.where(needs_split).isEmpty():
        candidates = candidates.select(
            *group_cols, "n_values", col("before").alias("parent"), slice_no, "value"
        )
        slices = candidates.groupBy(*parent_keys, "slice").agg(
            *_count_min_max_aggs(), col("parent").alias("before")
        )
        buckets = materialize(
            _with_cumulative_offsets(slices, parent_keys, "slice").where(
                _contains_any_percentile(percentiles)
            )
        )
        candidates = lookup_join(candidates, buckets, [*parent_keys, "slice"], "inner")
    return candidates


def _interpolate_percentiles(
    candidates: DataFrame, group_cols: list[str], percentiles: Mapping[str, float]
) -> DataFrame:
    def interpolate(position: Column) -> Column:
        lower = F.max(when(_contains_rank(floor(position)), col("value")))
        upper = F.max(when(_contains_rank(ceil(position)), col("value")))
        return lower + (position - floor(position)) * (upper - lower)

    value_counts = candidates.groupBy(*group_cols, "n_values", "before", "value").agg(
        count("*").alias("n")
    )
    return (
        _with_cumulative_offsets(value_counts, [*group_cols, "before"], "value")
        .groupBy(*group_cols, "n_values")
        .agg(
            *(
                interpolate(_percentile_position(quantile)).alias(name)
                for name, quantile in percentiles.items()
            )
        )
        .drop("n_values")
    )
