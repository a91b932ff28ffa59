"""Test train/test splits, model selection and publishing, including recovery of interrupted runs."""

import json
import math
from collections import defaultdict
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import functions as F

from hearthline.functions.times import WEEK
from hearthline.models import selection
from hearthline.models.registry import Registry
from hearthline.models.splits import hold_out
from hearthline.models.storage import load_model
from hearthline.plans import training
from hearthline.plans.features import split_train_test
from hearthline.plans.fitting import compare_candidate_recipes
from hearthline.plans.listings_sql import CLEAN_LISTINGS
from hearthline.plans.runs import open_run_table
from hearthline.plans.validation import validate_model, validate_saved_model
from hearthline.session import settings
from hearthline.sources.csv import read_csv, write_csv
from hearthline.sources.listings import read_processed, write_processed
from hearthline.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    AS_OF,
    collect_dicts,
    collect_mapping,
    read_rows,
    run_sql,
    stopping_at,
    write_tables,
)

FAST_ALGORITHMS = (selection.LEAST_SQUARES, selection.RIDGE)


@dataclass
class FailingEstimator:
    name = "failing"
    grid = ()

    def parameters(self, params):
        return {}

    def fit(self, data, params):
        raise ArithmeticError("made to fail")


def _read_json(path):
    return json.loads(path.read_text())


def test_split_has_exact_size_and_is_unbiased(spark, sample_dir):
    split_by_id = collect_mapping(
        split_train_test(spark, sample_dir), "listing_id", "side"
    )
    listings = read_rows(sample_dir, "training_listings")
    assert list(split_by_id.values()).count("test") == math.ceil(len(listings) / 5)
    groups = defaultdict(list)
    for sort_column in ("price", "listing_id", "location"):
        for rank, row in enumerate(sorted(listings, key=lambda row: row[sort_column])):
            group = (
                row[sort_column]
                if sort_column == "location"
                else 10 * rank // len(listings)
            )
            groups[sort_column, group].append(split_by_id[row["listing_id"]] == "test")
    for is_test in (group for group in groups.values() if len(group) >= 100):
        assert abs(sum(is_test) / len(is_test) - 0.2) <= 2 / math.sqrt(len(is_test))


@pytest.mark.parametrize("n", [0, 1, 2, 15, 16])
def test_small_splits_are_independent_of_partitioning(spark, n):
    listings_df = spark.range(n).toDF("listing_id")
    original_folds, repartitioned_folds = (
        collect_mapping(hold_out(df).rows, "listing_id", "fold")
        for df in (listings_df, listings_df.repartition(3))
    )
    sizes = [list(original_folds.values()).count(fold) for fold in (0, 1, 2, None)]
    assert (
        original_folds == repartitioned_folds
        and sizes[3] == math.ceil(n / 5)
        and sizes[0] - sizes[2] in (0, 1)
    )


def test_model_selection_meets_r2_thresholds_and_saves_best_model(
    spark, sample_dir, tmp_path
):
    leaderboard = collect_dicts(
        training.train_best_model(spark, sample_dir, str(tmp_path)), "ordinal"
    )
    expected_types = [
        "linear_regression",
        "lasso",
        "ridge",
        "decision_tree",
        "random_forest",
    ]
    assert [row["model_type"] for row in leaderboard] == expected_types
    assert set(json.loads(leaderboard[4]["best_params"])) == {
        "n_estimators",
        "max_depth",
    }
    (best,) = (row for row in leaderboard if row["is_best"])
    assert best["r2"] > 0.68 and all(
        0.55 < row["r2"] <= best["r2"] for row in leaderboard
    )

    test_df = hold_out(read_table(spark, sample_dir, "training_listings")).test
    saved_model = load_model(spark, str(tmp_path / "model"))
    assert selection.evaluate_model(saved_model, test_df)["r2"] == pytest.approx(
        best["r2"]
    )
    assert (
        _read_json(tmp_path / "columns.json")["data_columns"][3:]
        == saved_model.locations
    )
    (profiles,) = map(_read_json, (tmp_path / "experiments").glob("*.json"))
    assert (profiles["train"]["n_rows"], profiles["test"]["n_rows"]) == (4000, 1000)
    logged_keys = {
        (row["kind"], row["name"])
        for row in collect_dicts(open_run_table(spark, str(tmp_path)).read())
    }
    assert logged_keys >= {
        ("tuned", "alpha"),
        ("default", "default_seed"),
        ("metric", "r2"),
    }


def test_model_selection_skips_failed_algorithm_and_breaks_ties_by_order(
    spark, tiny_dir, tmp_path
):
    data_path, model_dir, manifest_path = (
        str(tmp_path / name) for name in ("data.csv", "model", "columns.json")
    )
    write_processed(read_table(spark, tiny_dir, "training_listings"), data_path)
    algorithms = (
        FailingEstimator(),
        selection.LEAST_SQUARES,
        replace(selection.LEAST_SQUARES, name="twin"),
    )
    leaderboard_df = training.train_from_file(
        spark, data_path, model_dir, manifest_path, algorithms=algorithms
    )
    results = [
        (row["r2"] is None, row["is_best"])
        for row in collect_dicts(leaderboard_df, "ordinal")
    ]
    assert results == [(True, False), (False, True), (False, False)]

    for _ in range(2):
        (report,) = collect_dicts(
            validate_saved_model(spark, model_dir, data_path, model_dir)
        )
    assert len(list(tmp_path.glob("model/validation/points*"))) == 1
    saved_metrics = _read_json(tmp_path / "model/validation/model_metrics.json")
    assert saved_metrics["r2"] == report["r2"]
    assert (
        spark.read.parquet(f"{model_dir}/{saved_metrics['points']}").count()
        == report["n_rows"]
        == 500
    )


def test_split_without_listing_ids_is_independent_of_partitioning(
    spark, tiny_dir, tmp_path
):
    listings_df = read_table(spark, tiny_dir, "training_listings")
    results = []
    for num_files, num_partitions, multi_line in [(1, "2", True), (5, "8", False)]:
        data_path, model_dir, manifest_path = (
            str(tmp_path / f"{num_files}{suffix}") for suffix in (".csv", "", ".json")
        )
        write_processed(
            listings_df.unionByName(listings_df).repartition(num_files), data_path
        )
        partition_conf_keys = (
            "spark.sql.files.minPartitionNum",
            "spark.sql.shuffle.partitions",
        )
        with settings(spark, dict.fromkeys(partition_conf_keys, num_partitions)):
            test_rows = collect_dicts(
                hold_out(read_processed(spark, data_path, multi_line)).test,
                "listing_id",
            )
            leaderboard_df = training.train_from_file(
                spark,
                data_path,
                model_dir,
                manifest_path,
                algorithms=FAST_ALGORITHMS,
                multi_line=multi_line,
            )
        results.append((test_rows, collect_mapping(leaderboard_df, "model_type", "r2")))
    (first_rows, first_scores), (second_rows, second_scores) = results
    assert first_rows == second_rows and len(first_rows) == 200
    assert first_scores == pytest.approx(second_scores)


def test_validation_raises_for_missing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        validate_saved_model(spark, str(tmp_path), "unread.csv", str(tmp_path))
    with pytest.raises(LookupError, match="no model"):
        validate_model(spark, write_tables(tmp_path))


def test_all_recipes_meet_r2_threshold(spark, sample_dir):
    rows = collect_dicts(compare_candidate_recipes(spark, sample_dir), "test_score")
    assert rows[0]["test_score"] > 0.65
    assert [row["is_best"] for row in rows] == [False, False, False, True]
    assert [row["model_type"] for row in rows if row["is_scheduled"]] == ["elastic_net"]


def test_weekly_recipe_is_registered_as_next_candidate_version(
    spark, tiny_dir, tmp_path
):
    split = hold_out(read_table(spark, tiny_dir, "training_listings"))
    recipes = ["elastic_net", "random_forest", "ridge_no_scale", "ridge_tuned"]
    for week in (0, 1, 2, 3, 0):
        as_of = AS_OF + week * WEEK
        (row,) = collect_dicts(
            training.generate_candidate(spark, tiny_dir, str(tmp_path), as_of)
        )
        assert (row["candidate_version"], row["model_type"]) == (
            14 + week,
            recipes[week],
        )
        model_dir = tmp_path / f"models/price_check_CO{14 + week}"
        assert _read_json(model_dir / "metadata.json")["data_rows"] == 500
        scores = selection.compute_train_test_r2(
            load_model(spark, str(model_dir)), split
        )
        assert scores == pytest.approx((row["train_score"], row["test_score"]))
    assert Registry(spark, str(tmp_path)).bundles().count() == 12 + 4


def test_restarted_weekly_run_reuses_reserved_version_and_dataset(
    spark, sample_dir, tmp_path
):
    store_dir = str(tmp_path)
    raw_df = read_table(spark, sample_dir, "raw_listings")
    write_csv(raw_df.limit(1), f"{store_dir}/data/raw/train_V9.csv")
    write_csv(raw_df, f"{store_dir}/data/raw/train_V10.csv")
    registry = training.open_registry(spark, sample_dir, store_dir)
    with stopping_at(Registry, "register"):
        training.train_latest_upload(spark, store_dir, algorithms=FAST_ALGORITHMS)
    write_csv(raw_df.limit(1), f"{store_dir}/data/raw/train_V11.csv")
    assert registry.reserve("another run").model_version == 15

    (row,) = collect_dicts(
        training.train_latest_upload(spark, store_dir, algorithms=FAST_ALGORITHMS)
    )
    clean_listings = run_sql(CLEAN_LISTINGS, sample_dir)
    locations = {name.lower() for name in clean_listings["location"].to_pylist()} - {
        "other"
    }
    assert (row["dataset_version"], row["model_prefix"]) == (
        10,
        "models/price_check_CO14/",
    )
    assert (row["raw_rows"], row["clean_rows"]) == (10_000, clean_listings.num_rows)
    assert (
        row["n_features"] == 3 + len(locations)
        and min(row["test_r2"], row["r2"]) > 0.65
    )
    processed_df = read_csv(
        spark, f"{store_dir}/data/processed/preprocessed_data_V10.csv"
    )
    assert processed_df.count() == clean_listings.num_rows
    assert (tmp_path / "candidate_model").exists() and not (
        tmp_path / "best_model"
    ).exists()
    assert open_run_table(spark, store_dir).read().where("kind = 'run'").count() == len(
        FAST_ALGORITHMS
    )
    assert collect_dicts(
        training.train_latest_upload(spark, store_dir, algorithms=[FailingEstimator()])
    ) == [row]


def test_first_model_in_store_gets_production_role(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no data set"):
        training.train_latest_upload(spark, str(tmp_path))
    raw_df = read_table(spark, tiny_dir, "raw_listings").drop("listing_id")
    write_csv(raw_df, str(tmp_path / "data/raw/train.csv"))
    (row,) = collect_dicts(
        training.train_latest_upload(spark, str(tmp_path), algorithms=FAST_ALGORITHMS)
    )
    assert (row["model_role"], row["model_version"]) == ("BO", 2)


def test_registry_skips_versions_used_by_legacy_model_dirs(spark, tmp_path):
    for name in ("price_check_BO3", "price_check_CO08", "price_check_CO99.zip"):
        (tmp_path / "models" / name).mkdir(parents=True)
    assert (
        Registry(spark, str(tmp_path)).reserve("first run").variant == "price_check_CO9"
    )


@pytest.mark.parametrize(
    ("features", "n_drifted"), [({"bhk": 9}, 1), ({"bhk": 9, "bath": 9}, 2)]
)
def test_retraining_requires_two_drifted_features_and_is_idempotent(
    spark, tmp_path, features, n_drifted
):
    snapshots = [{"id": 1, "ts": AS_OF, "features": json.dumps(features)}]
    data_dir = write_tables(
        tmp_path / "data", **{**generate_edge_case_tables(), "feature_logs": snapshots}
    )
    store_dir = str(tmp_path / "store")
    result, retry_result = (
        collect_dicts(training.drift_triggered_retraining(spark, data_dir, store_dir))[
            0
        ]
        for _ in range(2)
    )
    assert result == retry_result and result["n_drifted"] == n_drifted
    if n_drifted == 2:
        assert result["retrained"] and (
            result["candidate_version"],
            result["data_rows"],
        ) == (12, 203)
        assert (
            Registry(spark, store_dir).bundles().agg(F.max("model_version")).first()[0]
            == 12
        )
    else:
        assert not result["retrained"] and result["model_type"] is None
        assert not (tmp_path / "store").exists()
