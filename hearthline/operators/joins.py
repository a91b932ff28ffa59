"""Join strategies for data with skewed join keys."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hearthline.functions.times import MINUTE, floor_timestamp
from hearthline.sources.workspace import materialize

# Lookups estimated to be within this size are broadcast without being materialized first.
TRUSTED_ESTIMATE_BYTES = 4 << 20

# Other lookups are materialized, and broadcast only if they are within both limits.
BROADCAST_BYTES = 32 << 20
BROADCAST_ROWS = 1_000_000

# Number of hot keys for lookups too large to broadcast. No other key exceeds 1/HOT_KEYS of rows.
HOT_KEYS = 10_000

# Number of salt buckets, allocated to hot keys in proportion to their row counts.
SALTS = 10_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is the total file size for a plain scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def hint_shuffle_hash_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, unless Spark would broadcast the lookup."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup
        if estimate_size_bytes(lookup) <= threshold
        else lookup.hint("shuffle_hash")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    ``how`` is ``left`` or ``inner``. Lookups are usually aggregated on the join key, and Spark's
    AQE skew handling does not apply to a join that directly follows such an aggregation.
    ``row_count`` can name a lookup column of per-key row counts to avoid an extra scan of ``rows``.
    """
    keys = list(keys)
    if not _is_reliably_small(lookup):
        lookup = materialize(lookup)
        if not _can_broadcast(lookup):
            return _skew_aware_join(rows, lookup, keys, how, row_count)
    return rows.join(broadcast(lookup), keys, how)


def semi_join_on_key(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``other_df``. Small key sets are broadcast to avoid a shuffle."""
    return lookup_join(rows, other_df.select(key).distinct(), [key], "inner")


def join_parents(
    rows: DataFrame, parents: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join against a large parent table with a unique key.

    Only distinct keys are joined to ``parents``, and the matches are used as a lookup table.
    """
    return lookup_join(rows, rows.select(key).distinct().join(parents, key), [key], how)


def _is_reliably_small(lookup: DataFrame) -> bool:
    """Check that the size estimate is small and no Generate or Expand node makes it unreliable."""
    plan = lookup._jdf.queryExecution().optimizedPlan()
    if int(plan.stats().sizeInBytes()) > TRUSTED_ESTIMATE_BYTES:
        return False
    return not re.search(r"\b(Generate|Expand) ", plan.toString())


def _can_broadcast(df: DataFrame) -> bool:
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= TRUSTED_ESTIMATE_BYTES:
        return True
    return size_bytes <= BROADCAST_BYTES and df.count() <= BROADCAST_ROWS


def _skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, row_count: str | None
) -> DataFrame:
    """Join without concentrating any hot key, including null, in a single partition.

    With ``row_count``, use a salted join that scans ``rows`` once. Otherwise, broadcast the
    lookup's hot-key subset if it is small enough, and fall back to salting if it is not.
    """
    key_hash = xxhash64(*keys)
    count_source, count_expr = (
        (lookup, F.max(row_count)) if row_count else (rows, count("*"))
    )
    key_counts = count_source.groupBy(key_hash.alias("hot_hash")).agg(
        count_expr.alias("n")
    )
    top_keys = key_counts.orderBy(desc("n"), "hot_hash").limit(HOT_KEYS)
    share = col("n") / F.sum("n").over(Window.partitionBy())
    hot_keys = materialize(
        top_keys.select("hot_hash", ceil(SALTS * share).alias("salts"))
    )
    if row_count:
        return _salted_join(rows, lookup, keys, how, hot_keys)

    hot_hashes = broadcast(hot_keys)
    is_hot = key_hash == col("hot_hash")
    hot_lookup = materialize(lookup.join(hot_hashes, is_hot, "left_semi"))
    if not _can_broadcast(hot_lookup):
        return _salted_join(rows, lookup, keys, how, hot_keys)
    joined_hot_rows = rows.join(hot_hashes, is_hot, "left_semi").join(
        broadcast(hot_lookup), keys, how
    )
    return joined_hot_rows.unionByName(
        rows.join(hot_hashes, is_hot, "left_anti").join(lookup, keys, how)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join with hot keys salted by row hash, which keeps task retries deterministic."""

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), xxhash64(*keys) == col("hot_hash"), "left")

    n_salts = coalesce("salts", lit(1))
    row_salt = pmod(xxhash64(struct(*rows.columns)), n_salts).alias("salt")
    exploded_salt = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    salted_rows = with_salt_counts(rows).select(*rows.columns, row_salt)
    replicated_lookup = with_salt_counts(lookup).select(*lookup.columns, exploded_salt)
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def as_of_join(
    rows: DataFrame, events: DataFrame, key: str, value: str, step: timedelta = MINUTE
) -> DataFrame:
    """Add ``value`` from the latest event with the same key at or before each row's ``ts``.

    Timestamp ties resolve to the highest value. Keys and timestamps must be non-null on both
    sides. Events are partitioned by key and time step, and only each step's last event is carried
    forward, so a hot key is still spread across many tasks.
    """
    timeline = materialize(
        _prune_as_of_events(rows, events, key, value).unionByName(
            rows.select(key, "ts", struct("*").alias("row")), allowMissingColumns=True
        )
    ).withColumn("step", floor_timestamp("ts", step))
    running_window = Window.partitionBy(key, "step").orderBy("ts")
    matched_rows = timeline.withColumn("event", F.max("event").over(running_window))
    matched_rows = matched_rows.where(col("row").isNotNull())

    prior_steps_window = (
        Window.partitionBy(key)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        timeline.groupBy(key, "step")
        .agg(
            F.max("event").alias("closing"),
            bool_or(col("event").isNull()).alias("asked"),
        )
        .withColumn("carried", F.max("closing").over(prior_steps_window))
        .where(col("asked") & col("carried").isNotNull())
        .select(key, "step", "carried")
    )
    latest_value = coalesce("event", "carried")[value]
    return lookup_join(matched_rows, prior_events, [key, "step"]).select(
        "row.*", latest_value.alias(value)
    )


def _prune_as_of_events(
    rows: DataFrame, events: DataFrame, key: str, value: str
) -> DataFrame:
    """Keep events within each key's time range in ``rows``, plus the latest earlier event.

    Earlier events are aggregated map-side, so a small batch of recent rows shuffles few events.
    """
    time_ranges = rows.groupBy(key).agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )
    eligible_events = lookup_join(events, time_ranges, [key], "inner").where(
        col("ts") <= col("until")
    )
    grouped_events = eligible_events.groupBy(key, greatest("ts", "since"))
    latest_events = grouped_events.agg(F.max(struct("ts", value)).alias("event"))
    return latest_events.select(key, "event.ts", "event")
