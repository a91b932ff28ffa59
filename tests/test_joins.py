"""Test skew-resistant joins against standard joins and brute-force results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from hearthline.operators import joins
from hearthline.operators.feedback import join_feedback
from hearthline.operators.joins import as_of_join, join_parents, lookup_join
from hearthline.session import settings
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.workspace import materialize
from tests.support import ago, assert_same_rows, collect_mapping, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 6000, 1, 12).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("join", [lookup_join, join_parents])
def test_large_lookup_matches_standard_join(
    skewed, lookup, nothing_fits_a_broadcast, join, how
):
    join_key = ["key"] if join is lookup_join else "key"
    assert_same_rows(
        join(skewed, lookup, join_key, how), skewed.join(lookup, "key", how)
    )


def test_hot_and_null_keys_do_not_skew_partitions(
    spark, skewed, lookup, nothing_fits_a_broadcast
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            lookup_join(skewed, lookup, ["key"]),
            join_parents(skewed, lookup, "key"),
        ):
            partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
            assert partition_counts_df.agg(F.max("count")).first()[0] < 6000 / 10


def test_small_lookup_avoids_shuffle(skewed, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, lookup, ["key"])
    )


def test_aqe_splits_skewed_feedback_partitions(spark, skewed, nothing_fits_a_broadcast):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    feedback_df = skewed.toDF("feedback_id", "prediction_id")
    with settings(spark, skew_join_conf):
        predictions_df = spark.range(6000).withColumn("variant", col("id") % 2)
        joined_df = join_feedback(feedback_df, predictions_df, "variant")
        totals_df = joined_df.groupBy("variant").sum("feedback_id")
        totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_timestamp():
        return ago(seconds=rng.choice([rng.randint(0, 90), 60 * rng.randint(0, 900)]))

    def generate_rows(count):
        return [(rng.choice("aaaabcd"), generate_timestamp(), n) for n in range(count)]

    events = generate_rows(300)
    rows = [*generate_rows(300), ("stranger", ago(days=0), 300)]
    joined_df = as_of_join(
        create_local_dataframe(spark, rows, "key string, ts timestamp, n int"),
        create_local_dataframe(spark, events, "key string, ts timestamp, value int"),
        "key",
        "value",
    )

    def get_latest_value(key, ts):
        prior_events = [
            (event_ts, value)
            for event_key, event_ts, value in events
            if event_key == key and event_ts <= ts
        ]
        return max(prior_events, default=(None, None))[1]

    assert collect_mapping(joined_df, "n", "value") == {
        n: get_latest_value(key, ts) for key, ts, n in rows
    }


def test_as_of_join_does_not_materialize_full_history(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        joins, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    timestamps_df = spark.range(0, 50_000, 1, 4).withColumns(
        {"key": lit("busy"), "ts": timestamp_seconds("id")}
    )
    events_df = timestamps_df.where("id % 10 = 0").withColumnRenamed("id", "value")
    joined_df = as_of_join(
        timestamps_df.where("id IN (40005, 40030)"), events_df, "key", "value"
    )
    assert collect_mapping(joined_df, "id", "value") == {40_005: 40_000, 40_030: 40_030}
    assert max(df.count() for df in materialized_dfs) == 6


def test_lookup_join_with_known_counts_scans_once_and_balances_partitions(
    spark, skewed, nothing_fits_a_broadcast
):
    counts_df = materialize(skewed.groupBy("key").count())
    # Planning the join must not scan the input; this DataFrame raises if evaluated.
    failing_df = skewed.where(assert_true(col("id") < 0).isNull())
    plan = get_physical_plan(
        lookup_join(failing_df, counts_df, ["key"], row_count="count")
    )
    assert plan.count(") Range") == 1
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, counts_df, ["key"], row_count="count")
        assert_same_rows(joined_df, skewed.join(counts_df, "key", "left"))
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*").alias("n")
        )
        assert partition_counts_df.agg(F.max("n") / avg("n")).first()[0] < 1.25


def test_hot_key_with_many_lookup_rows_is_salted(
    skewed, lookup, nothing_fits_a_broadcast
):
    large_lookup_df = lookup.union(lookup).union(lookup)
    joined_df = lookup_join(skewed, large_lookup_df, ["key"])
    assert "salt#" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(large_lookup_df, "key", "left"))


def test_exploded_lookup_size_is_measured_not_estimated(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "TRUSTED_ESTIMATE_BYTES", 1000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    exploded_df = spark.range(1).select(explode(sequence("id", lit(5000))).alias("key"))
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, exploded_df, ["key"])
    )
