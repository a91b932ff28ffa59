"""Test trees and forests against a brute-force reference and check invariants on sample data."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from hearthline.models import selection
from hearthline.models.base import TrainingSet
from hearthline.models.mllib import with_feature_vector
from hearthline.models.splits import hold_out
from hearthline.models.trees import TreeLearner, truncate_forest
from hearthline.plans import fitting
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    get_physical_plan,
    make_df,
    write_tables,
)

# With so few distinct total_sqft values, each gets its own bin, so every split point is available.
LISTINGS = [
    {**row, "total_sqft": row["total_sqft"] // 100 * 100}
    for row in sorted(
        generate_edge_case_tables()["training_listings"],
        key=lambda row: row["listing_id"],
    )
]


def _brute_force_tree_predictions(x, y, depth):
    """Return the fitted values of a regression tree built by exhaustive split search."""
    split_masks = [
        column > threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if depth == 0 or not split_masks:
        return np.full(len(y), y.mean())
    best_mask = min(
        split_masks,
        key=lambda mask: y[mask].var() * mask.sum() + y[~mask].var() * (~mask).sum(),
    )
    predictions = np.empty(len(y))
    for child_mask in (best_mask, ~best_mask):
        predictions[child_mask] = _brute_force_tree_predictions(
            x[child_mask], y[child_mask], depth - 1
        )
    return predictions


def _compute_r2(rows):
    prices = np.array([row["price"] for row in rows])
    return (
        1 - np.mean((prices - [row["prediction"] for row in rows]) ** 2) / prices.var()
    )


def _collect_estimates(model, listings_df):
    return [
        row["estimate"]
        for row in collect_dicts(model.transform(listings_df), "listing_id")
    ]


@pytest.fixture
def data(spark):
    return TrainingSet(make_df(spark, "training_listings", LISTINGS))


def test_tree_matches_brute_force(data):
    numeric_features = [
        [row["total_sqft"], row["bath"], row["bhk"]] for row in LISTINGS
    ]
    indicators = [
        [row["location"].lower() == name for name in data.locations] for row in LISTINGS
    ]
    x = np.hstack([numeric_features, indicators])
    y = np.array([row["price"] for row in LISTINGS])
    for depth in (0, 4, 30):
        predictions = _collect_estimates(
            TreeLearner("tree", max_depth=depth).fit(data, {}), data.rows
        )
        assert predictions == pytest.approx(_brute_force_tree_predictions(x, y, depth))


def test_forest_scoring_avoids_python_udfs_and_shuffles(data):
    forest = TreeLearner("forest", max_depth=3, n_estimators=4).fit(data, {})
    plan = get_physical_plan(forest.transform(data.rows))
    assert not re.search(r"Python|Pandas|Arrow|\bExchange", plan)


def test_cross_validation_uses_out_of_fold_predictions(spark):
    data = selection.build_training_set(
        hold_out(make_df(spark, "training_listings", LISTINGS))
    )
    rows = collect_dicts(data.rows)
    prices, folds = (
        np.array([row[name] for row in rows]) for name in ("price", "fold")
    )
    expected = [
        np.mean((prices[folds == f] - prices[folds != f].mean()) ** 2) for f in range(3)
    ]
    learner = TreeLearner("tree", grid=[{"max_depth": 0}])
    assert learner.cross_validate(data).fold_errors[0] == pytest.approx(expected)


def test_tree_splits_on_every_rare_location_in_large_dataset(spark):
    listings_df = spark.range(40_000).selectExpr(
        "id AS listing_id",
        "if(id < 7, concat('hamlet ', id), 'other') AS location",
        "1000D AS total_sqft",
        "2D AS bath",
        "2 AS bhk",
        "if(id < 7, 100D + 10 * id, 50D) AS price",
    )
    tree = TreeLearner("tree", max_depth=7).fit(TrainingSet(listings_df), {})
    assert tree.transform(listings_df).where("estimate != price").isEmpty()


def test_truncated_forest_averages_first_n_trees(data):
    model = TreeLearner("forest", max_depth=3, n_estimators=4).fit(data, {})
    forest = model.pipeline.stages[0]
    features_df = with_feature_vector(data.rows, data.locations, True)
    first_tree, second_tree = forest.trees[:2]
    for row in truncate_forest(forest, 2).transform(features_df).take(10):
        expected = (
            first_tree.predict(row.features) + second_tree.predict(row.features)
        ) / 2
        assert row.estimate == pytest.approx(expected)


def test_cross_validation_fits_one_forest_per_depth_and_fold(spark, monkeypatch):
    data = selection.build_training_set(
        hold_out(make_df(spark, "training_listings", LISTINGS))
    )
    grid = [{"max_depth": depth, "n_estimators": n} for depth in (0, 2) for n in (2, 4)]
    full_forest_errors = (
        TreeLearner("forest", grid=grid[1::2]).cross_validate(data).fold_errors
    )
    tree_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, dataset):
        tree_counts.append(estimator.getNumTrees())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    grid_errors = TreeLearner("forest", grid=grid).cross_validate(data).fold_errors
    assert tree_counts == [4] * 6
    assert np.allclose(grid_errors[1::2], full_forest_errors) and not np.allclose(
        grid_errors[::2], full_forest_errors
    )


def test_trees_predict_leaf_means(spark, sample_dir):
    rows = collect_dicts(fitting.fit_tree(spark, sample_dir))
    training_scores = []
    for depth in (5, 10, 15):
        depth_rows = [row for row in rows if row["max_depth"] == depth]
        train, test = (
            [row for row in depth_rows if row["is_test"] == is_test]
            for is_test in (False, True)
        )
        prices_by_leaf = defaultdict(list)
        for row in train:
            prices_by_leaf[row["prediction"]].append(row["price"])
        assert (len(train), len(test)) == (4000, 1000) and len(
            prices_by_leaf
        ) <= 2**depth
        assert {row["prediction"] for row in test} <= set(prices_by_leaf)
        assert list(prices_by_leaf) == pytest.approx(
            [np.mean(prices) for prices in prices_by_leaf.values()]
        )
        assert _compute_r2(test) > 0.55
        training_scores.append(_compute_r2(train))
    assert training_scores[0] < training_scores[1] < training_scores[2]


def test_forest_meets_r2_threshold_on_holdout_set(spark, sample_dir):
    rows = collect_dicts(fitting.fit_forest(spark, sample_dir))
    train_prices = [row["price"] for row in rows if not row["is_test"]]
    predictions = [row["prediction"] for row in rows]
    assert min(train_prices) <= min(predictions) and max(predictions) <= max(
        train_prices
    )
    assert _compute_r2([row for row in rows if row["is_test"]]) > 0.65


def test_forest_is_independent_of_holdout_prices_and_row_order(spark, tmp_path):
    def fit_and_predict(name, listings):
        data_dir = write_tables(tmp_path / name, training_listings=listings)
        return fitting.fit_forest(spark, data_dir, n_trees=5)

    baseline_df = fit_and_predict("first", LISTINGS)
    is_test = collect_mapping(baseline_df, "listing_id", "is_test")
    modified_listings = [
        {**row, "price": 1e6} if is_test[row["listing_id"]] else row for row in LISTINGS
    ]
    assert_same_rows(
        fit_and_predict("second", modified_listings[::-1]).drop("price"),
        baseline_df.drop("price"),
    )
