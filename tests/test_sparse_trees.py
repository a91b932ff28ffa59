"""Test sparse trees against a brute-force reference and MLlib, and the jobs that use them."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import lit, xxhash64

from hearthline.models import selection, sparse_trees, trees
from hearthline.models.base import TrainingSet
from hearthline.models.registry import Registry
from hearthline.models.splits import FOLDS, hold_out
from hearthline.models.storage import load_model, save_model
from hearthline.models.trees import TreeLearner
from hearthline.plans import fitting, training
from hearthline.session import settings
from hearthline.sources.csv import write_csv
from hearthline.sources.tables import read_table
from tests.support import (
    AS_OF,
    collect_dicts,
    collect_mapping,
    get_physical_plan,
    make_df,
    write_tables,
)
from tests.test_trees import LISTINGS, _brute_force_tree_predictions, _collect_estimates

# Synthetic data: rows x locations exceeds the size limit for a dense MLlib fit.
HIGH_CARDINALITY_LISTINGS = [
    {
        "listing_id": i,
        "location": f"Quarter {i % 500}",
        "total_sqft": 1000.0 + 100 * (i % 7),
        "bath": 2.0,
        "bhk": 2,
        "price": 50.0 + 30 * (i % 7 in (2, 3)) + 40 * (i % 500 == 9),
    }
    for i in range(7000)
]


@pytest.fixture
def always_sparse(monkeypatch):
    monkeypatch.setattr(trees, "DENSE_VALUES", 0)


@pytest.fixture
def no_dense_fit(monkeypatch):
    def fail_on_fit(estimator, dataset):
        raise AssertionError("Every indicator of every row would be visited")

    monkeypatch.setattr(Estimator, "fit", fail_on_fit)


@pytest.fixture
def data(spark, always_sparse):
    return TrainingSet(make_df(spark, "training_listings", LISTINGS))


@pytest.fixture
def shuffled_by_level(monkeypatch):
    row_counts = []
    original_best_splits = sparse_trees._best_splits

    def best_splits_spy(sums_df, *args):
        row_counts.append(sums_df.count())
        return original_best_splits(sums_df, *args)

    monkeypatch.setattr(sparse_trees, "_best_splits", best_splits_spy)
    return row_counts


def _make_dense_data(locations):
    numeric_features = [
        [row["total_sqft"], row["bath"], row["bhk"]] for row in LISTINGS
    ]
    indicators = [
        [row["location"].lower() == name for name in locations] for row in LISTINGS
    ]
    return np.hstack([numeric_features, indicators]), np.array(
        [row["price"] for row in LISTINGS]
    )


def test_sparse_tree_matches_brute_force(data):
    for depth in (0, 4, 30):
        predictions = _collect_estimates(
            TreeLearner("tree", max_depth=depth).fit(data, {}), data.rows
        )
        assert predictions == pytest.approx(
            _brute_force_tree_predictions(*_make_dense_data(data.locations), depth)
        )


def test_each_tree_matches_brute_force_on_independent_bootstrap_sample(data):
    forest = TreeLearner("forest", max_depth=3, n_estimators=2).fit(data, {})
    first_tree_preds, forest_preds = (
        np.array(_collect_estimates(replace(forest, n_trees=n), data.rows))
        for n in (1, 2)
    )
    hashes_df = data.rows.orderBy("listing_id").select(xxhash64("listing_id", lit(42)))
    bootstrap_counts = [
        sparse_trees._draws(hashes_df.toArrow()[0].to_numpy(), tree_index)
        for tree_index in (0, 1)
    ]
    assert abs(np.corrcoef(bootstrap_counts)[0, 1]) < 0.25
    for counts, predictions in zip(
        bootstrap_counts, (first_tree_preds, 2 * forest_preds - first_tree_preds)
    ):
        assert (counts.mean(), counts.std()) == pytest.approx((1, 1), abs=0.25)
        x, y = (
            values.repeat(counts, axis=0) for values in _make_dense_data(data.locations)
        )
        assert predictions.repeat(counts) == pytest.approx(
            _brute_force_tree_predictions(x, y, 3)
        )


def test_baseline_location_has_no_indicator(spark, always_sparse):
    prices = {"other": 90.0, "East": 10.0, "West": 20.0}
    rows = [
        {
            **HIGH_CARDINALITY_LISTINGS[0],
            "listing_id": i,
            "location": location,
            "price": price,
        }
        for i, (location, price) in enumerate(prices.items())
    ]
    listings_df = make_df(spark, "training_listings", rows)
    stump = TreeLearner("tree", max_depth=1).fit(TrainingSet(listings_df), {})
    assert _collect_estimates(stump, listings_df) == [55.0, 10.0, 55.0]


def test_tree_respects_min_leaf_share(data):
    tree = TreeLearner("tree", min_leaf_share=0.2).fit(data, {})
    leaf_sizes = np.unique(_collect_estimates(tree, data.rows), return_counts=True)[1]
    assert len(leaf_sizes) > 1 and leaf_sizes.min() >= 0.2 * len(LISTINGS)


@pytest.mark.parametrize("gap", [{"bath": None}, {"price": float("nan")}])
def test_fit_rejects_null_and_nan_values(spark, always_sparse, gap):
    listings_df = make_df(
        spark,
        "training_listings",
        [HIGH_CARDINALITY_LISTINGS[0], {**HIGH_CARDINALITY_LISTINGS[1], **gap}],
    )
    with pytest.raises(ValueError, match="finite"):
        TreeLearner("tree").fit(TrainingSet(listings_df), {})


def test_sparse_forest_matches_mllib_r2(spark, sample_dir, monkeypatch):
    split = hold_out(read_table(spark, sample_dir, "training_listings"))
    learner = TreeLearner("forest", 5, n_estimators=20)
    data = selection.build_training_set(split)
    dense_scores = selection.compute_train_test_r2(learner.fit(data, {}), split)
    monkeypatch.setattr(trees, "DENSE_VALUES", 0)
    assert selection.compute_train_test_r2(
        learner.fit(data, {}), split
    ) == pytest.approx(dense_scores, abs=0.01)


def test_reloaded_forest_gives_same_predictions_without_shuffle(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(sparse_trees, "NODES_PER_RECORD", 7)
    forest = TreeLearner("forest", max_depth=3, n_estimators=4).fit(data, {})
    save_model(spark, forest, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    assert _collect_estimates(reloaded, data.rows) == _collect_estimates(
        forest, data.rows
    )
    assert not re.search(
        r"\bExchange", get_physical_plan(reloaded.transform(data.rows))
    )


def test_high_cardinality_recipe_comparison_avoids_dense_fit(
    spark, tmp_path, no_dense_fit
):
    data_dir = write_tables(tmp_path, training_listings=HIGH_CARDINALITY_LISTINGS)
    forest_result = collect_dicts(
        fitting.compare_candidate_recipes(spark, data_dir), "slot"
    )[2]
    assert forest_result["is_best"] and forest_result["test_score"] > 0.99


@pytest.mark.parametrize("sizes", [[None], [2, 3]])
def test_shared_forest_fold_errors_match_separate_fits(spark, always_sparse, sizes):
    data = selection.build_training_set(
        hold_out(make_df(spark, "training_listings", LISTINGS))
    )
    grid = [{"max_depth": depth, "n_estimators": n} for depth in (1, 2) for n in sizes]
    grid_errors = TreeLearner("trees", grid=grid).cross_validate(data).fold_errors
    train_folds = TrainingSet(data.rows.where("fold != 1"), data.locations)
    for params, fold_errors in zip(grid, grid_errors, strict=True):
        separate_model = TreeLearner("trees").fit(train_folds, params)
        metrics = selection.evaluate_model(separate_model, data.rows.where("fold = 1"))
        assert fold_errors[1] == pytest.approx(metrics["mse"])


def test_high_cardinality_model_selection_avoids_dense_fit(
    spark, tmp_path, no_dense_fit
):
    data_dir = write_tables(tmp_path, training_listings=HIGH_CARDINALITY_LISTINGS)
    *linear_results, tree_result, forest_result = collect_dicts(
        training.train_best_model(spark, data_dir), "ordinal"
    )
    assert min(tree_result["r2"], forest_result["r2"]) > 0.99 and not any(
        row["is_best"] for row in linear_results
    )


def test_high_cardinality_retraining_registers_tree(spark, tmp_path, no_dense_fit):
    snapshots = [{"id": 1, "ts": AS_OF, "features": '{"bhk": 9, "bath": 9}'}]
    data_dir = write_tables(
        tmp_path / "data",
        training_listings=HIGH_CARDINALITY_LISTINGS,
        feature_logs=snapshots,
    )
    store_dir = str(tmp_path / "store")
    (row,) = collect_dicts(
        training.drift_triggered_retraining(spark, data_dir, store_dir)
    )
    assert row["model_type"] == "decision_tree" and row["test_r2"] == pytest.approx(1)
    registered_model = Registry(spark, store_dir).nonlinear_models()["price_check_CO2"]
    listings_df = make_df(spark, "training_listings", HIGH_CARDINALITY_LISTINGS)
    assert _collect_estimates(registered_model, listings_df) == [
        listing["price"] for listing in HIGH_CARDINALITY_LISTINGS
    ]


def test_high_cardinality_weekly_run_publishes_tree(spark, tmp_path, no_dense_fit):
    # Synthetic data: unit prices cycle through 0.04-0.06, with outliers for the two largest areas.
    unit_prices = [0.04, 0.06, 0.04, 0.06, 0.05, 0.01, 0.09]
    raw_listings = [
        {
            "listing_id": i,
            "location": f"Quarter {i % 500}",
            "size": "2 BHK",
            "total_sqft": str(1000 + 100 * (i % 7)),
            "bath": 2.0,
            "price": (1000 + 100 * (i % 7)) * unit_prices[i % 7],
            "note": "ready",
        }
        for i in range(10_500)
    ]
    write_csv(
        make_df(spark, "raw_listings", raw_listings),
        str(tmp_path / "data/raw/train_V1.csv"),
    )
    (row,) = collect_dicts(training.train_latest_upload(spark, str(tmp_path)))
    assert (row["clean_rows"], row["n_features"], row["model_type"]) == (
        7500,
        503,
        "decision_tree",
    )
    assert row["r2"] == pytest.approx(1)


def test_sparse_forest_is_independent_of_holdout_prices_row_order_and_partitioning(
    spark, tmp_path, monkeypatch, no_dense_fit
):
    def fit_and_predict(name, listings):
        data_dir = write_tables(tmp_path / name, training_listings=listings)
        return fitting.fit_forest(spark, data_dir, n_trees=5, max_depth=4)

    listings = [
        {
            **row,
            "total_sqft": row["total_sqft"] + i % 97,
            "price": row["price"] + i % 13 / 10,
        }
        for i, row in enumerate(HIGH_CARDINALITY_LISTINGS)
    ]
    baseline_df = fit_and_predict("first", listings)
    is_test = collect_mapping(baseline_df, "listing_id", "is_test")
    modified_listings = [
        {**row, "price": 1e6} if is_test[row["listing_id"]] else row for row in listings
    ]
    monkeypatch.setattr(sparse_trees, "PARTITION_ROWS", 300)
    refit_df = fit_and_predict("second", modified_listings[::-1])
    assert collect_mapping(refit_df, "listing_id", "prediction") == collect_mapping(
        baseline_df, "listing_id", "prediction"
    )


def test_cross_validation_uses_one_pass_per_level_with_bounded_shuffle(
    spark, shuffled_by_level
):
    data = selection.build_training_set(
        hold_out(make_df(spark, "training_listings", HIGH_CARDINALITY_LISTINGS))
    )
    TreeLearner("forest", n_estimators=2, grid=[{"max_depth": 2}]).cross_validate(data)
    num_partitions = data.summary(sparse_trees.SparseRows).rows.rdd.getNumPartitions()
    assert len(shuffled_by_level) == 2
    assert max(shuffled_by_level) <= num_partitions * 2 * FOLDS


def test_tree_is_independent_of_node_group_and_arrow_batch_size(
    spark, data, monkeypatch
):
    monkeypatch.setattr(sparse_trees, "NODES_PER_GROUP", 3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        tree = TreeLearner("tree", max_depth=4).fit(data, {})
    assert _collect_estimates(tree, data.rows) == pytest.approx(
        _brute_force_tree_predictions(*_make_dense_data(data.locations), 4)
    )


def test_cross_validation_does_not_rescan_listings(spark, always_sparse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    train_df = hold_out(make_df(spark, "training_listings", LISTINGS)).train
    data = TrainingSet(train_df.mapInArrow(count_rows, train_df.schema))
    data.summary(sparse_trees.SparseRows)
    rows_read_before_cv = rows_read.value
    cv_result = TreeLearner(
        "tree", grid=[{"max_depth": 0}, {"max_depth": 1}]
    ).cross_validate(data)
    assert np.shape(cv_result.fold_errors) == (2, FOLDS)
    assert rows_read.value == rows_read_before_cv > 0


def test_partition_count_rounds_up_to_core_multiple_without_changing_predictions(
    spark, data, monkeypatch
):
    learner = TreeLearner("forest", 2, n_estimators=2)
    num_cores = spark.sparkContext.defaultParallelism
    expected = _collect_estimates(learner.fit(data, {}), data.rows)
    monkeypatch.setattr(sparse_trees, "PARTITION_ROWS", len(LISTINGS) // num_cores - 1)
    repartitioned_data = TrainingSet(data.rows.where("listing_id IS NOT NULL"))
    assert (
        repartitioned_data.summary(sparse_trees.SparseRows).rows.rdd.getNumPartitions()
        == 2 * num_cores
    )
    monkeypatch.setattr(sparse_trees, "DRAW_ROWS", 3)
    assert (
        _collect_estimates(learner.fit(repartitioned_data, {}), data.rows) == expected
    )
