"""Regression metrics and residuals for price estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

METRICS = ("mse", "rmse", "mae", "r2")


def compute_regression_metrics(
    scored: DataFrame,
    by: Sequence[Column | str] = (),
    actual: str = "price",
    estimate: str = "estimate",
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` (null if all prices are equal)."""
    error = col(actual) - col(estimate)
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
    )


def compute_residuals(scored: DataFrame) -> DataFrame:
    """Return the data points for the actual vs. predicted plot and the residual plot."""
    return scored.select(
        col("price").alias("actual"),
        col("estimate").alias("predicted"),
        (col("price") - col("estimate")).alias("residual"),
    )


def bin_residuals(residuals: DataFrame, n_bins: int) -> DataFrame:
    """Aggregate residuals into equal-width prediction bins; the last includes its upper edge."""
    low, high, min_price, max_price = residuals.agg(
        F.min("predicted"), F.max("predicted"), F.min("actual"), F.max("actual")
    ).first()
    if low is None:
        residuals = residuals.limit(0)
    if low == high:
        bin_id = lit(1)
    else:
        bin_id = least(
            floor((col("predicted") - low) * n_bins / (high - low)) + 1, lit(n_bins)
        )
    return residuals.groupBy(bin_id.cast("int").alias("bin")).agg(
        count("*").alias("n_rows"),
        avg("predicted").alias("mean_predicted"),
        avg("actual").alias("mean_actual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
        sqrt(avg(col("residual") * col("residual"))).alias("rmse"),
        lit(min_price).cast("double").alias("min_price"),
        lit(max_price).cast("double").alias("max_price"),
    )
