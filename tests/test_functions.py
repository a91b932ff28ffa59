"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from hearthline.functions import keys, listings, numbers, text, times
from hearthline.session import settings
from hearthline.sources.frames import create_local_dataframe
from tests.support import AS_OF, ago, collect_dicts


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, data_type="string"):
        df = create_local_dataframe(
            spark, enumerate(cases), f"n int, given {data_type}"
        )
        results = collect_dicts(df.withColumn("result", function(col("given"))), "n")
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_parse_decimal(check):
    valid = {
        "12": 12,
        "3.5": 3.5,
        ".5": 0.5,
        "7.": 7,
        "1.2e3": 1200,
        " -4\t": -4,
        "+1E-1\n": 0.1,
    }
    invalid = [
        "12d",
        "12f",
        "1,200",
        "nan",
        "Infinity",
        "1e999",
        "",
        ".",
        "١٢",
        "1_0",
        "0x1p3",
        None,
    ]
    check(text.parse_decimal, {**valid, **dict.fromkeys(invalid)})


def test_parse_integer(check):
    valid = {"02": 2, " +3 ": 3, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    check(
        text.parse_integer,
        {**valid, **dict.fromkeys(["2.0", "2147483648", "2 BHK", "", None])},
    )


def test_parse_square_feet(check):
    valid = {"1056": 1056, "2100 - 2850": 2475, "1-2": 1.5}
    invalid = ["34.46Sq. Meter", "1-2-3", "12d", "-5", "a-b", "900 -", None]
    check(listings.square_feet, {**valid, **dict.fromkeys(invalid)})


def test_parse_bedrooms(check):
    valid = {"2 BHK": 2, "4 Bedroom": 4, "3": 3}
    check(
        listings.bedrooms,
        {**valid, **dict.fromkeys([" 2 BHK", "3BHK", "Studio", "2.5 BHK"])},
    )


def test_strip_padding_preserves_inner_whitespace(check):
    long_gap = "a" + " " * 100_000 + "b"
    check(
        text.strip_padding,
        {"\u00a0\t a  b\u2003\n": "a  b", "  ": "", long_gap: long_gap},
    )


def test_extract_version_from_object_key(check):
    cases = {
        "data/raw/train_V5.csv": 5,
        "data/raw/train_V007.csv.bak": 7,
        "invalid_key": None,
    }
    cases |= dict.fromkeys(["data/raw/train_V0.csv", "old/data/raw/train_V2.csv"])
    check(lambda key: keys.extract_version(key, keys.RAW_DATASET_PATTERN), cases)
    cases = {"models/price_check_BO3/model.json": 3, "models/price_check_BO3.zip": None}
    check(lambda key: keys.extract_version(key, keys.MODEL_PATTERN), cases)


def test_report_round_uses_half_even_and_maps_null_to_zero(check):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        1.015: 1.02,
        -7.126: -7.13,
        1e307: 1e307,
        None: 0.0,
    }
    check(numbers.report_round, cases, "double")


def test_magnitude_buckets_preserve_order(spark):
    values = [-1e308, -5.0, -1e-300, 0.0, 1e-300, 0.5, 3.0, 3.1, 1e308]
    df = create_local_dataframe(spark, zip(values), "value double")
    bucketed_df = df.withColumn("bucket", numbers.magnitude_bucket(col("value"), 8))
    buckets = [row["bucket"] for row in collect_dicts(bucketed_df, "value")]
    assert buckets == sorted(buckets) and buckets[-1] - buckets[0] < 1500 * 8


def test_time_buckets_use_utc_regardless_of_session_timezone(spark, check):
    just_before = ago(microseconds=1)
    before_epoch = datetime(1969, 12, 31, 12, tzinfo=timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        ceilings = {
            AS_OF: AS_OF,
            just_before: AS_OF,
            ago(microseconds=-1): ago(days=-1),
        }
        check(lambda ts: times.ceil_timestamp(ts, times.DAY), ceilings, "timestamp")
        dates = {
            just_before: date(2024, 1, 30),
            before_epoch: date(1969, 12, 31),
            None: None,
        }
        check(times.utc_date, dates, "timestamp")
        week_starts = {
            ago(days=2): date(2024, 1, 29),
            ago(days=2, seconds=1): date(2024, 1, 22),
        }
        check(times.week_start, week_starts, "timestamp")


def test_parse_and_format_utc(check):
    valid = {
        "2024-01-31 00:00:00": AS_OF,
        "2024-01-31 00:00:00.0000019": ago(microseconds=-1),
    }
    invalid = [
        "2024-01-31T00:00:00",
        "2024-02-30 00:00:00",
        "2024-01-31 24:00:00",
        "2024-01-31",
    ]
    check(times.parse_utc, {**valid, **dict.fromkeys(invalid)})
    assert (
        times.format_utc(AS_OF.astimezone(timezone(timedelta(hours=5))))
        == "2024-01-31 00:00:00"
    )
