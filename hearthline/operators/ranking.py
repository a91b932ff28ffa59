"""Top-N selection, exact rank lookup and surrogate ids without a global sort."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from hearthline.sources.workspace import materialize

# Each pass of a rank search splits the remaining range into 2**SLICE_BITS buckets.
SLICE_BITS = 12

TOP_N_SALT_BUCKETS = 1024


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group under a total ordering, with a one-based ``position``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    For larger ``n``, a salted first pass reduces skewed groups instead.
    """

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("position", position).where(col("position") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, pmod(xxhash64(*df.columns), lit(TOP_N_SALT_BUCKETS)))
    return take_top_n(df, *keys)


class _Search(NamedTuple):
    """Search state for the ``rank``-th smallest value between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    rank: int

    def narrowed(self, buckets: list[Row]) -> "_Search":
        rank = self.rank
        for bucket in buckets:
            if self.low <= bucket.low <= self.high:
                if rank <= bucket.rows:
                    return _Search(bucket.low, bucket.high, rank)
                rank -= bucket.rows
        raise ValueError("A rank exceeds the number of rows")


def find_values_at_ranks(
    df: DataFrame, value: Column, ranks: Sequence[int]
) -> list[int]:
    """Return the exact values of a bigint expression at the given one-based ranks.

    Each pass counts values in a few thousand buckets and narrows to those containing a target
    rank. This takes at most six scans of the column, and no input rows are shuffled.
    """
    searches = [_Search(-(2**63), 2**63 - 1, rank) for rank in ranks]
    while max_width := max(
        (search.high - search.low for search in searches), default=0
    ):
        in_search_range = reduce(
            or_, (value.between(low, high) for low, high, _ in searches)
        )
        buckets = (
            df.where(in_search_range)
            .groupBy(shiftright(value, max(max_width.bit_length() - SLICE_BITS, 0)))
            .agg(
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                count("*").alias("rows"),
            )
        )
        sorted_buckets = sorted(buckets.select("low", "high", "rows").collect())
        searches = [search.narrowed(sorted_buckets) for search in searches]
    return [search.low for search in searches]


def with_surrogate_ids(df: DataFrame, *existing_tables: DataFrame) -> DataFrame:
    """Assign each row a unique negative ``id`` lower than every id in ``existing_tables``.

    The service's ids increase, so these cannot collide with its future ids either. The result is
    materialized immediately because a retried task could assign different ids.
    """
    negative_ids = reduce(
        DataFrame.union, (table.select("id") for table in existing_tables)
    ).where("id < 0")
    min_id = negative_ids.agg(F.min("id")).first()[0] or 0
    return materialize(df.withColumn("id", min_id - 1 - monotonically_increasing_id()))
