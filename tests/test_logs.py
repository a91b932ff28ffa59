"""Tests for log append, import and repair operations."""

import json
import math
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import count, count_distinct
from hearthline.sources.tables import compute_id_ranges, read_table
from tests.support import (
    make_df,
)


def _has_unique_ids(df):
    row_count, distinct_count = df.agg(count("*"), count_distinct("id")).first()
    return row_count == distinct_count


def test_id_ranges_split_only_at_large_gaps(spark):
    recent_df = spark.range(10**9, 10**9 + 100_001, 50)
    assert compute_id_ranges(recent_df, "id") == [(10**9, 10**9 + 100_000)]
    outlier_range, *recent_ranges = compute_id_ranges(
        recent_df.union(spark.range(7, 8)), "id"
    )
    assert outlier_range == (7, 7) and (recent_ranges[0][0], recent_ranges[-1][1]) == (
        10**9,
        10**9 + 100_000,
    )
