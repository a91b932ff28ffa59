"""Hyperparameter tuning and model selection for several regressors on one train/test split."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from hearthline.functions.times import as_utc
from hearthline.models.base import (
    Algorithm,
    Model,
    GridSearchResult,
    Hyperparameters,
    TrainingSet,
)
from hearthline.models.features import count_by_location
from hearthline.models.linear import LinearLearner
from hearthline.models.splits import TrainTestSplit
from hearthline.models.trees import TreeLearner
from hearthline.operators.validation import METRICS, compute_regression_metrics
from hearthline.session import run_concurrently

log = logging.getLogger(__name__)

ALPHAS = (0.1, 1.0, 10.0)
TREE_DEPTHS = (5, 10, 15)
FOREST_SIZES = (50, 100)
FOREST_DEPTHS = (5, 10)

LEAST_SQUARES = LinearLearner("linear_regression")
LASSO = LinearLearner(
    "lasso", l1_ratio=1.0, grid=[{"alpha": alpha} for alpha in ALPHAS]
)
RIDGE = LinearLearner("ridge", grid=[{"alpha": alpha} for alpha in ALPHAS])
ELASTIC_NET = LinearLearner("elastic_net", alpha=0.1, l1_ratio=0.5, scaled=True)
DECISION_TREE = TreeLearner(
    "decision_tree", grid=[{"max_depth": depth} for depth in TREE_DEPTHS]
)
RANDOM_FOREST = TreeLearner(
    "random_forest",
    grid=[
        {"n_estimators": n, "max_depth": depth}
        for depth in FOREST_DEPTHS
        for n in FOREST_SIZES
    ],
)

# Algorithms compared in the weekly training run. Ties go to the one listed first.
ALGORITHMS = (LEAST_SQUARES, LASSO, RIDGE, DECISION_TREE, RANDOM_FOREST)

# Candidate model configurations, rotated weekly.
RECIPES = (
    LinearLearner("ridge_tuned", alpha=0.1, scaled=True),
    ELASTIC_NET,
    TreeLearner("random_forest", n_estimators=50),
    LinearLearner("ridge_no_scale", alpha=1.0),
)


def rotation_slot(as_of: datetime, n_recipes: int = len(RECIPES)) -> int:
    """Return the recipe index for the ISO week of ``as_of``."""
    return as_utc(as_of).isocalendar().week % n_recipes


def build_training_set(split: TrainTestSplit) -> TrainingSet:
    """Build the training set, with a feature for every location in the train or test rows."""
    return TrainingSet(split.train, list(count_by_location(split.rows)))


def select_best_params(
    algorithm: Algorithm, search: GridSearchResult
) -> Hyperparameters:
    """Return the hyperparameters with the lowest mean error across folds. Ties go to the first."""
    mean_errors = [fmean(errors) for errors in search.fold_errors]
    return algorithm.grid[mean_errors.index(min(mean_errors))]


def evaluate_model(model: Model, listings: DataFrame) -> dict[str, float | None]:
    """Compute the model's regression metrics on labelled listings."""
    return (
        compute_regression_metrics(model.transform(listings))
        .select(*METRICS)
        .first()
        .asDict()
    )


def compute_train_test_r2(
    model: Model, split: TrainTestSplit
) -> tuple[float | None, float | None]:
    """Compute the model's R-squared on the train and test sets in a single pass."""
    split_metrics = compute_regression_metrics(
        model.transform(split.rows), by=["is_test"]
    )
    scores = dict(split_metrics.select("is_test", "r2").collect())
    return scores.get(False), scores.get(True)


@dataclass(frozen=True)
class TuningRun:
    """Result of tuning one algorithm. If the run failed, the model and all metrics are ``None``."""

    algorithm: Algorithm
    setting: Hyperparameters = field(default_factory=dict)
    model: Model | None = None
    metrics: dict[str, float | None] = field(
        default_factory=lambda: dict.fromkeys(METRICS)
    )


def _tune(algorithm: Algorithm, data: TrainingSet, test: DataFrame) -> TuningRun:
    try:
        if algorithm.grid:
            search = algorithm.cross_validate(data)
            params = select_best_params(algorithm, search)
            model = search.refit(params)
        else:
            params, model = {}, algorithm.fit(data, {})
        return TuningRun(algorithm, params, model, evaluate_model(model, test))
    except Exception:
        log.exception("Training %s failed; the other algorithms go on", algorithm.name)
        return TuningRun(algorithm)


def tune_all(
    split: TrainTestSplit, algorithms: Sequence[Algorithm] = ALGORITHMS
) -> list[TuningRun]:
    """Cross-validate each algorithm, refit with its best parameters and score on the test set."""
    data = build_training_set(split)
    tasks = [partial(_tune, algorithm, data, split.test) for algorithm in algorithms]
    return run_concurrently(split.rows.sparkSession, tasks)


def select_best_run(runs: Sequence[TuningRun]) -> TuningRun | None:
    """Return the first run with the highest test R-squared, or ``None`` if no run has a score."""
    scored_runs = [run for run in runs if run.metrics["r2"] is not None]
    return max(scored_runs, key=lambda run: run.metrics["r2"], default=None)
