"""Test exact ranks and percentiles against reference results from sorting in Python."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc

from hearthline.operators import distributions
from hearthline.operators.ranking import (
    get_top_n_per_group,
    find_values_at_ranks,
    with_surrogate_ids,
)
from hearthline.sources.frames import create_local_dataframe
from tests.support import collect_dicts, get_physical_plan


def test_find_values_at_ranks(spark):
    rng = random.Random(2)
    values = [-(2**63), 2**63 - 1, *[5] * 300, *range(10**10, 10**10 + 9000)]
    values += [rng.randint(-(2**63), 2**63 - 1) for _ in range(500)]
    ranks = [1, 2, 400, 401, 5000, len(values)]
    actual = find_values_at_ranks(
        create_local_dataframe(spark, zip(values), "v bigint"), col("v"), ranks
    )
    assert actual == [sorted(values)[rank - 1] for rank in ranks]


def test_rank_exceeding_row_count_raises(spark):
    with pytest.raises(ValueError, match="exceeds"):
        find_values_at_ranks(spark.range(3), col("id"), [4])


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(4000).withColumn("odd", col("id") % 2)
    top_rows = collect_dicts(
        get_top_n_per_group(df, ["odd"], [desc("id")], n).where("odd = 1"), "position"
    )
    assert [row["id"] for row in top_rows] == list(range(3999, 0, -2))[:n]


def test_top_n_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(4000).withColumn("odd", col("id") % 2)
    top_df = get_top_n_per_group(df, ["odd"], [asc("id")], 100)
    assert "100, Partial" in get_physical_plan(top_df)


def test_surrogate_ids_do_not_collide_with_existing_ids(spark):
    existing_id_dfs = spark.range(9), spark.range(-7, 0)
    result_df = with_surrogate_ids(spark.range(0, 50, 1, 4).toDF("n"), *existing_id_dfs)
    ids = {row["id"] for row in collect_dicts(result_df)}
    assert len(ids) == 50 and max(ids) < -7


@pytest.mark.parametrize("task_values", [10, 1_000_000])
def test_percentiles_are_exact_across_distributions(spark, monkeypatch, task_values):
    monkeypatch.setattr(distributions, "TASK_VALUES", task_values)
    monkeypatch.setattr(distributions, "SLICES", 64)
    rng = random.Random(4)
    groups = {
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [-7.5],
        "constant": [2.0] * 100,
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(999)],
        "narrow": [100.001, *(100 + rng.random() / 1e6 for _ in range(999))],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("four", None), ("four", float("nan")), ("empty", float("inf"))]
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = create_local_dataframe(spark, rows, "name string, x double")
    summaries = {
        r["name"]: r
        for r in collect_dicts(distributions.summarize(df, ["name"], "x", quantiles))
    }

    assert summaries["four"]["p95"] == pytest.approx(8.95)
    assert (summaries["four"]["n_rows"], summaries["four"]["n_values"]) == (6, 4)
    assert summaries["empty"]["p50"] is None and summaries["empty"]["n_values"] == 0
    for name, group_values in groups.items():
        expected = np.quantile(group_values, list(quantiles.values()))
        assert [summaries[name][p] for p in quantiles] == pytest.approx(
            expected, rel=1e-13
        )
