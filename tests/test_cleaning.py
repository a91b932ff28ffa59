"""Boundary tests for the cleaning rules and end-to-end tests for the cleaning job."""

import csv
import random

import pytest

from hearthline.operators import cleaning
from hearthline.operators.profiling import compute_fingerprints
from hearthline.plans.listings import preprocess_file
from hearthline.plans.listings_sql import CLEAN_LISTINGS
from hearthline.sources.csv import write_csv
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.listings import PROCESSED_COLUMNS
from hearthline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    run_sql,
    make_df,
)


def test_std_band_excludes_lower_bound_and_includes_upper_bound(spark):
    rng = random.Random(5)
    groups = {"single": [5], "constant": [0.1] * 7, "pair": [1, 3], "three": [1, 2, 3]}
    pairs = {
        f"pair {n}": sorted(rng.uniform(1, 9e4) for _ in range(2)) for n in range(200)
    }
    rows = [
        (name, float(x)) for name, values in {**groups, **pairs}.items() for x in values
    ]
    flagged = cleaning.flag_within_std_band(
        create_local_dataframe(spark, rows, "name string, x double"), "name", "x"
    )
    max_by_pair = {name: values[1] for name, values in pairs.items()}
    assert collect_mapping(flagged.where("is_kept"), "name", "x") == {
        "pair": 3,
        "three": 2,
        **max_by_pair,
    }


@pytest.mark.parametrize(
    ("tier_rows", "bhk", "flagged"), [(6, 3, [99]), (5, 3, []), (6, 4, [])]
)
def test_outlier_flag_requires_adjacent_lower_tier_with_enough_rows(
    spark, tier_rows, bhk, flagged
):
    rows = [("a", 2, 100.0)] * tier_rows + [
        ("a", bhk, 99.0),
        ("a", bhk, 100.0),
        ("b", 3, 1.0),
    ]
    listings = create_local_dataframe(spark, rows, "place string, bhk int, x double")
    result = cleaning.flag_below_lower_tier(listings, "place", "bhk", "x").where(
        "is_outlier"
    )
    assert [row["x"] for row in collect_dicts(result)] == flagged


def test_collapses_categories_with_at_most_ten_rows(spark):
    places = ["ten"] * 10 + ["eleven"] * 10 + ["\televen ", "Eleven", None]
    collapsed = cleaning.collapse_rare_categories(
        create_local_dataframe(spark, zip(places), "place string"), "place"
    )
    counts = collect_mapping(collapsed.groupBy("place").count(), "place", "count")
    assert counts == {"other": 11, "eleven": 11, None: 1}


def test_drops_listing_with_missing_value_in_unused_column(spark):
    listing = {
        "location": "a",
        "size": "2 BHK",
        "total_sqft": "900",
        "bath": 1.0,
        "price": 50.0,
    }
    rows = [
        {**listing, "listing_id": n, "note": note}
        for n, note in enumerate([None, "NA", " NA"])
    ]
    usable = cleaning.filter_usable_listings(make_df(spark, "raw_listings", rows))
    assert [row["listing_id"] for row in collect_dicts(usable)] == [2]


def test_job_overwrites_output_with_cleaned_rows(spark, awkward_dir, tmp_path):
    upload = str(tmp_path / "upload.csv")
    output = tmp_path / "clean.csv"
    write_csv(read_table(spark, awkward_dir, "raw_listings"), upload)
    write_csv(spark.range(5), str(output))
    cleaned = preprocess_file(spark, upload, str(output))

    assert_same_rows(cleaned, run_sql(CLEAN_LISTINGS, awkward_dir))
    parts = [
        part.read_text().splitlines(keepends=True) for part in output.glob("part-*")
    ]
    written = [row for lines in parts for row in csv.DictReader(lines)]
    assert (
        len(written) == cleaned.count() > 0 and tuple(written[0]) == PROCESSED_COLUMNS
    )


def test_accepts_upload_with_extra_columns_and_no_ids(spark, tmp_path):
    upload = tmp_path / "upload.csv"
    upload.write_text(
        "price,floor.no,bath,total_sqft,size,location\r\n"
        "10,1,2,1000,2 BHK,a\r\n30,1,2,1000,2 BHK,a\r\n20,,2,1000,2 BHK,a\r\n"
    )
    cleaned = preprocess_file(spark, str(upload), str(tmp_path / "clean.csv"))
    assert [tuple(row) for row in cleaned.collect()] == [
        ("other", 1000.0, 2.0, 30.0, 2)
    ]


def test_rejects_upload_without_price_column(spark, tmp_path):
    (tmp_path / "upload.csv").write_text("location,size,total_sqft,bath\n")
    with pytest.raises(ValueError, match="lacks the columns price"):
        preprocess_file(
            spark, str(tmp_path / "upload.csv"), str(tmp_path / "clean.csv")
        )


def test_fingerprints_depend_only_on_content(spark):
    def collect_fingerprints(rows, num_partitions=1):
        listings = create_local_dataframe(
            spark, rows, "place string, x double, y double"
        ).repartition(num_partitions)
        return collect_mapping(
            compute_fingerprints(listings, listings.columns, "place"),
            "place",
            "fingerprint",
        )

    first = ("a", 1.0, 2.0)
    second = ("a", 3.0, None)
    other_place_row = ("b", 1.0, 1.0)
    original = collect_fingerprints([first, second, other_place_row])
    assert (
        collect_fingerprints([other_place_row, second, first], num_partitions=3)
        == original
    )
    for changed_rows in (
        [("a", 2.0, 1.0), second],
        [first, ("a", None, 3.0)],
        [("a", 3.0, 2.0), ("a", 1.0, None)],
        [first, first, first, second],
    ):
        changed = collect_fingerprints([*changed_rows, other_place_row])
        assert {place for place in original if changed[place] != original[place]} == {
            "",
            "a",
        }
