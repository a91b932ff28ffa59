"""Test linear models against dense reference solutions, optimality conditions and MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from hearthline.models import linear
from hearthline.models.base import TrainingSet
from hearthline.models.linear import LinearLearner
from hearthline.models.mllib import MllibAlgorithm
from hearthline.models.storage import load_model, save_model
from hearthline.plans import fitting
from hearthline.sources.files import read_json_document
from hearthline.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import collect_dicts, read_rows, make_df, write_tables

LISTINGS = generate_edge_case_tables()["training_listings"]

DEGENERATE_DATASETS = {
    "no_baseline": [row for row in LISTINGS if row["location"].lower() != "other"],
    "collinear": [{**row, "bath": 2.0 * row["bhk"]} for row in LISTINGS],
    "fixed_by_location": [
        {**row, "total_sqft": 0.1 * len(row["location"])} for row in LISTINGS
    ],
    "constant": [{**row, "bath": 0.1, "location": "a"} for row in LISTINGS],
    "three_rows": LISTINGS[:3],
}


@pytest.fixture(params=["sample", *DEGENERATE_DATASETS])
def data_dir(request, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    return write_tables(tmp_path, training_listings=DEGENERATE_DATASETS[request.param])


def _load_dense_data(data_dir):
    rows = sorted(
        read_rows(data_dir, "training_listings"), key=lambda row: row["listing_id"]
    )
    locations = sorted({row["location"].lower() for row in rows} - {"other"})
    numeric_features = [[row["total_sqft"], row["bath"], row["bhk"]] for row in rows]
    one_hot = [
        [row["location"].lower() == location for location in locations] for row in rows
    ]
    return (
        np.hstack([numeric_features, one_hot]),
        np.array([row["price"] for row in rows]),
        locations,
    )


def _fit_reference_ridge(x, y, alpha):
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1])), 1e-11
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def _assert_optimal(x, y, rows, l1, l2):
    """Assert the KKT conditions, which guarantee a global minimum for a convex objective."""
    intercept, *weights = (row["weight"] for row in rows)
    weights = np.array(weights)
    residuals = y - intercept - x @ weights
    neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(y) - l2 * weights
    assert abs(residuals.mean()) < 1e-8 and np.all(np.abs(neg_gradient) <= l1 + 1e-6)
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-6
    )
    objective = (
        np.mean(residuals**2) / 2
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )
    assert rows[0]["objective"] == pytest.approx(objective)


def test_least_squares(spark, data_dir, tmp_path):
    x, y, locations = _load_dense_data(data_dir)
    intercept, weights = _fit_reference_ridge(x, y, 0.0)
    expected = intercept + x @ weights
    fitted = collect_dicts(
        fitting.fit_linear(spark, data_dir, str(tmp_path / "out")), "listing_id"
    )
    assert [row["prediction"] for row in fitted] == pytest.approx(expected, abs=1e-7)
    assert fitted[0]["r2"] == pytest.approx(1 - np.mean((y - expected) ** 2) / y.var())
    manifest = read_json_document(
        spark, str(tmp_path / "out/linear_regression/columns.json")
    )
    assert manifest == {"data_columns": ["total_sqft", "bath", "bhk", *locations]}


def test_ridge(spark, data_dir):
    x, y, _ = _load_dense_data(data_dir)
    fitted = collect_dicts(fitting.fit_ridge(spark, data_dir), "alpha", "position")
    expected = np.concatenate(
        [np.append(*_fit_reference_ridge(x, y, alpha)) for alpha in (0.1, 1, 10)]
    )
    assert [row["weight"] for row in fitted] == pytest.approx(expected, abs=1e-7)


def test_lasso(spark, data_dir):
    x, y, _ = _load_dense_data(data_dir)
    fitted = collect_dicts(fitting.fit_lasso(spark, data_dir), "position")
    for alpha in (0.1, 1, 10):
        _assert_optimal(
            x, y, [row for row in fitted if row["alpha"] == alpha], alpha, 0.0
        )


def test_elastic_net(spark, data_dir):
    x, y, _ = _load_dense_data(data_dir)
    centers = x.mean(axis=0)
    scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1.0)
    fitted = collect_dicts(fitting.fit_elastic_net(spark, data_dir), "position")
    assert [row["center"] for row in fitted] == pytest.approx([0, *centers])
    assert [row["scale"] for row in fitted] == pytest.approx([1, *scales])
    _assert_optimal((x - centers) / scales, y, fitted, 0.05, 0.05)


def test_grid_search_uses_contiguous_folds_and_saves_best_models(
    spark, awkward_dir, tmp_path
):
    x, y, _ = _load_dense_data(awkward_dir)
    cv_results_df = fitting.grid_search_penalties(spark, awkward_dir, str(tmp_path))
    rows = collect_dicts(cv_results_df, "cv_mse", "alpha")
    ridge, lasso = (
        [r for r in rows if r["model_type"] == name] for name in ("ridge", "lasso")
    )
    for row in ridge:
        for fold_number, fold in enumerate(
            np.array_split(np.arange(len(y)), 3), start=1
        ):
            intercept, weights = _fit_reference_ridge(
                np.delete(x, fold, 0), np.delete(y, fold), row["alpha"]
            )
            residuals = y[fold] - intercept - x[fold] @ weights
            assert row[f"mse_{fold_number}"] == pytest.approx(
                np.mean(residuals**2), rel=1e-9
            )
    assert [row["is_best"] for row in ridge + lasso] == [True, False, False] * 2
    saved_model = load_model(spark, str(tmp_path / "ridge"))
    assert saved_model.weights == pytest.approx(
        _fit_reference_ridge(x, y, ridge[0]["alpha"])[1], abs=1e-7
    )


def test_lasso_fold_errors_match_independent_fits(spark, awkward_dir):
    cv_results = collect_dicts(fitting.grid_search_penalties(spark, awkward_dir))
    (row,) = (r for r in cv_results if (r["model_type"], r["alpha"]) == ("lasso", 1.0))
    listings = sorted(LISTINGS, key=lambda listing: listing["listing_id"])
    for fold_number, fold in enumerate(np.array_split(listings, 3), start=1):
        train_df = make_df(
            spark,
            "training_listings",
            [listing for listing in listings if listing not in fold],
        )
        lasso = LinearLearner("lasso", 1.0, l1_ratio=1.0).fit(TrainingSet(train_df), {})
        scored = collect_dicts(
            lasso.transform(make_df(spark, "training_listings", fold))
        )
        squared_errors = [
            (listing["price"] - listing["estimate"]) ** 2 for listing in scored
        ]
        assert row[f"mse_{fold_number}"] == pytest.approx(np.mean(squared_errors))


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_SWEEPS", 2)
    with pytest.raises(ArithmeticError, match="still moving"):
        fitting.fit_lasso(spark, awkward_dir)


def test_lasso_matches_mllib(spark, awkward_dir, tmp_path):
    training_set = TrainingSet(read_table(spark, awkward_dir, "training_listings"))
    estimator = LinearRegression(
        elasticNetParam=1, standardization=False, tol=1e-14, maxIter=5000
    )
    mllib_model = MllibAlgorithm("mllib", estimator).fit(
        training_set, {"regParam": 0.1}
    )
    save_model(spark, mllib_model, str(tmp_path))
    models = load_model(spark, str(tmp_path)), LinearLearner(
        "own", 0.1, l1_ratio=1.0
    ).fit(training_set, {})
    expected, actual = (
        collect_dicts(model.transform(training_set.rows), "listing_id")
        for model in models
    )
    assert [r["estimate"] for r in actual] == pytest.approx(
        [r["estimate"] for r in expected], abs=1e-3
    )
