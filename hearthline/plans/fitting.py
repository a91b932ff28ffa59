"""Jobs that fit individual price models to inspect their coefficients or predictions."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.functions.times import DEFAULT_AS_OF
from hearthline.models import selection
from hearthline.models.base import Algorithm, Model, Hyperparameters, TrainingSet
from hearthline.models.features import data_columns
from hearthline.models.linear import LinearModel
from hearthline.models.splits import hold_out, with_consecutive_folds
from hearthline.models.storage import load_model, save_bundle
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.tables import read_table
from hearthline.sources.workspace import resolve_output_folder

_WEIGHTS = "alpha double, position int, feature string, weight double"


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_listings")


def _save_and_reload(
    spark: SparkSession,
    model: Model,
    algorithm: Algorithm,
    setting: Hyperparameters,
    folder: str,
) -> Model:
    """Save a model under its algorithm's name and return the reloaded model."""
    path = join_path(folder, algorithm.name)
    metadata = {"model_type": algorithm.name, "params": algorithm.parameters(setting)}
    save_bundle(spark, model, path, metadata)
    return load_model(spark, path)


def _extract_coefficients(model: LinearModel) -> list[tuple[int, str, float]]:
    """Return (position, name, value) for the intercept and each weight."""
    intercept, weights = model.scaled_coefficients()
    coefficients = zip(
        ["intercept", *data_columns(model.locations)], [intercept, *weights]
    )
    return [
        (position, name, value) for position, (name, value) in enumerate(coefficients)
    ]


def _score_listings(model: Model, listings: DataFrame, *columns: str) -> DataFrame:
    scored = model.transform(listings)
    return scored.select(
        "listing_id", *columns, "price", col("estimate").alias("prediction")
    )


def fit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the least-squares model, then score all listings with it."""
    listings = _listings(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "models")
    fitted = selection.LEAST_SQUARES.fit(TrainingSet(listings), {})
    model = _save_and_reload(spark, fitted, selection.LEAST_SQUARES, {}, folder)
    r2 = selection.evaluate_model(model, listings)["r2"]
    return _score_listings(model, listings).withColumn("r2", lit(r2).cast("double"))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge (L2) model for each alpha and return the coefficients."""
    training_set = TrainingSet(_listings(spark, data_dir))
    rows = [
        (alpha, *coefficient)
        for alpha in selection.ALPHAS
        for coefficient in _extract_coefficients(
            selection.RIDGE.fit(training_set, {"alpha": alpha})
        )
    ]
    return create_local_dataframe(spark, rows, _WEIGHTS)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso (L1) model for each alpha and return the coefficients, including zeros."""
    training_set = TrainingSet(_listings(spark, data_dir))
    rows = []
    for alpha in selection.ALPHAS:
        lasso = replace(selection.LASSO, alpha=alpha)
        model = lasso.fit(training_set, {})
        objective = lasso.objective(training_set, model)
        rows += [
            (alpha, *coefficient, objective)
            for coefficient in _extract_coefficients(model)
        ]
    return create_local_dataframe(spark, rows, f"{_WEIGHTS}, objective double")


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on z-scored features; return its coefficients and scaling parameters."""
    training_set = TrainingSet(_listings(spark, data_dir))
    model = selection.ELASTIC_NET.fit(training_set, {})
    objective = selection.ELASTIC_NET.objective(training_set, model)
    scaling = zip([0.0, *model.scaling.centers], [1.0, *model.scaling.scales])
    rows = [
        (position, name, center, scale, weight, objective)
        for (position, name, weight), (center, scale) in zip(
            _extract_coefficients(model), scaling
        )
    ]
    columns = "position int, feature string, center double, scale double, weight double"
    return create_local_dataframe(spark, rows, f"{columns}, objective double")


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree for each max depth and score the train and test sets."""
    split = hold_out(_listings(spark, data_dir))
    training_set = selection.build_training_set(split)

    def fit_and_score(depth: int) -> DataFrame:
        tree = selection.DECISION_TREE.fit(training_set, {"max_depth": depth})
        scored = _score_listings(tree, split.rows, "is_test")
        return scored.select(lit(depth).alias("max_depth"), "*")

    scored_by_depth = run_concurrently(
        spark, (partial(fit_and_score, depth) for depth in selection.TREE_DEPTHS)
    )
    return reduce(DataFrame.unionByName, scored_by_depth)


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 50,
    max_depth: int = 10,
) -> DataFrame:
    """Fit, save and reload a random forest, then score the train and test sets with it."""
    split = hold_out(_listings(spark, data_dir))
    setting = {"n_estimators": n_trees, "max_depth": max_depth}
    folder = resolve_output_folder(spark, output_dir, "models")
    fitted = selection.RANDOM_FOREST.fit(selection.build_training_set(split), setting)
    model = _save_and_reload(spark, fitted, selection.RANDOM_FOREST, setting, folder)
    return _score_listings(model, split.rows, "is_test")


def grid_search_penalties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the lasso and ridge penalties, then refit and save the best model of each."""
    training_set = TrainingSet(with_consecutive_folds(_listings(spark, data_dir)))
    folder = resolve_output_folder(spark, output_dir, "models")
    rows = []
    for algorithm in (selection.LASSO, selection.RIDGE):
        cv_result = algorithm.cross_validate(training_set)
        best_params = selection.select_best_params(algorithm, cv_result)
        _save_and_reload(
            spark, cv_result.refit(best_params), algorithm, best_params, folder
        )
        rows += [
            (
                algorithm.name,
                setting["alpha"],
                *errors,
                fmean(errors),
                setting == best_params,
            )
            for setting, errors in zip(algorithm.grid, cv_result.fold_errors)
        ]
    mse_fields = "mse_1 double, mse_2 double, mse_3 double, cv_mse double"
    return create_local_dataframe(
        spark, rows, f"model_type string, alpha double, {mse_fields}, is_best boolean"
    )


def compare_candidate_recipes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Train all candidate recipes on one split; flag the best and the one scheduled this week."""
    split = hold_out(_listings(spark, data_dir))
    training_set = selection.build_training_set(split)

    def fit_and_evaluate(recipe: Algorithm) -> tuple[float | None, float | None]:
        return selection.compute_train_test_r2(recipe.fit(training_set, {}), split)

    scores = run_concurrently(
        spark, (partial(fit_and_evaluate, recipe) for recipe in selection.RECIPES)
    )
    test_scores = {
        slot: test_r2 for slot, (_, test_r2) in enumerate(scores) if test_r2 is not None
    }
    best_slot = max(test_scores, key=test_scores.get, default=None)
    scheduled_slot = selection.rotation_slot(as_of)
    row_counts = split.train_rows, split.test_rows
    return create_local_dataframe(
        spark,
        [
            (
                slot,
                recipe.name,
                *row_counts,
                *scores[slot],
                slot == best_slot,
                slot == scheduled_slot,
            )
            for slot, recipe in enumerate(selection.RECIPES)
        ],
        "slot int, model_type string, train_rows bigint, test_rows bigint,"
        " train_score double, test_score double, is_best boolean, is_scheduled boolean",
    )
