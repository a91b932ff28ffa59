"""Trailing time windows with an exclusive start and an inclusive end."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from hearthline.functions.times import (
    as_utc,
    ceil_timestamp,
    floor_timestamp,
    timestamp_literal,
    to_microseconds,
    shift_timestamp,
)
from hearthline.sources.tables import LOG_DATE


def filter_trailing_window(
    df: DataFrame, ts_col: str, length: timedelta, as_of: datetime
) -> DataFrame:
    """Keep rows with ``as_of - length < ts_col <= as_of``, pruning date partitions if present."""
    end = as_utc(as_of)
    start = end - length
    if LOG_DATE in df.columns:
        df = df.where(col(LOG_DATE).between(start.date(), end.date()))
    return df.where(
        (col(ts_col) > timestamp_literal(start))
        & (col(ts_col) <= timestamp_literal(end))
    )


def explode_time_steps(
    df: DataFrame,
    start: Column,
    end: Column,
    step: timedelta,
    output_col: str = "as_of",
) -> DataFrame:
    """Explode each row into one per step from ``start`` to ``end``, dropping empty ranges."""
    steps = sequence(unix_micros(start), unix_micros(end), lit(to_microseconds(step)))
    exploded = df.withColumn(output_col, explode(when(start <= end, steps)))
    return exploded.withColumn(output_col, timestamp_micros(output_col))


def generate_time_steps(df: DataFrame, step: timedelta) -> DataFrame:
    """Generate an ``as_of`` row for each multiple of ``step`` between the min and max ``ts``."""
    bounds = df.agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
    steps = explode_time_steps(
        bounds, ceil_timestamp("earliest", step), floor_timestamp("latest", step), step
    )
    return steps.select("as_of")


@dataclass(frozen=True)
class RollingWindow:
    """A trailing window evaluated at every multiple of ``step``.

    Pre-aggregate by ``step_end`` and explode the aggregates into windows instead of the raw rows.
    """

    length: timedelta
    step: timedelta

    def step_end(self, ts_col: Column | str = "ts") -> Column:
        """Return the end of the first window containing the timestamp, aliased ``step_end``."""
        return ceil_timestamp(ts_col, self.step).alias("step_end")

    def to_windows(
        self, steps: DataFrame, not_before: Column | None = None
    ) -> DataFrame:
        """Explode each ``step_end`` row into one ``as_of`` row per window that contains it."""
        start = (
            col("step_end") if not_before is None else greatest("step_end", not_before)
        )
        return explode_time_steps(
            steps,
            start,
            shift_timestamp("step_end", self.length - self.step),
            self.step,
        )

    def to_steps(self, windows: DataFrame) -> DataFrame:
        """Explode each ``as_of`` row into one ``step_end`` row per step in that window."""
        start = shift_timestamp("as_of", self.step - self.length)
        return explode_time_steps(windows, start, col("as_of"), self.step, "step_end")
