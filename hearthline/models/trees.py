"""Regression trees and random forests, using MLlib or a sparse implementation for large inputs."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from hearthline.models.base import GridSearchResult, Hyperparameters, TrainingSet
from hearthline.models.features import data_columns
from hearthline.models.mllib import COLUMN_PARAMS, MllibModel, CachedVectors
from hearthline.models.sparse_trees import SparseForest, SparseRows
from hearthline.models.splits import FOLDS, SEED
from hearthline.session import run_concurrently

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Number of bins per numeric feature for small datasets.
FEWEST_BINS = 64

# Memory budget for the split statistics that one task aggregates at a time.
TASK_MEMORY_MB = 64

# Cache node ids above this depth, as the trees are too large to send to tasks on every pass.
SHALLOW_DEPTH = 10

# Maximum rows x features for MLlib, which stores and scans every value, including zeros.
DENSE_VALUES = 2_000_000


@dataclass(frozen=True)
class TreeLearner:
    """Trains a decision tree, or a bootstrapped forest if ``n_estimators`` is set.

    Every split considers all features. Each leaf holds at least ``min_leaf_share`` of the rows,
    which bounds the size of a deep model regardless of data volume.

    MLlib samples as many rows as the square of the bin count to find thresholds, so the bin count
    scales with the row count, up to ``max_bins``. The default covers every row up to a million.
    Beyond that, a location just large enough for a leaf is missed with probability 3 in 100,000.

    When rows x features exceeds ``DENSE_VALUES``, the sparse implementation is used with the same
    split criterion and hyperparameters. It computes thresholds from all rows, and its bootstrap
    samples differ from MLlib's.
    """

    name: str
    max_depth: int = MAX_DEPTH
    n_estimators: int | None = None
    max_bins: int = 1024
    min_leaf_share: float = 1e-5
    seed: int = SEED
    grid: Sequence[Hyperparameters] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 0 to {MAX_DEPTH}")

    def parameters(self, params: Hyperparameters) -> dict:
        defaults = {
            name: value
            for name, value in vars(self).items()
            if name not in ("name", "grid")
        }
        return {**defaults, **params}

    def fit(
        self, data: TrainingSet, params: Hyperparameters
    ) -> MllibModel | SparseForest:
        if _is_large(data):
            return replace(self, **params)._grow_sparse(data, [None])[0]
        vectors = data.summary(_paired_vectors)
        return vectors.fit(replace(self, **params)._estimator(vectors.count))

    def cross_validate(self, data: TrainingSet) -> GridSearchResult:
        """Cross-validate the grid. Adjacent entries differing only in tree count share one fit."""
        if _is_large(data):
            return GridSearchResult(
                self._sparse_fold_errors(data), partial(self.fit, data)
            )
        vectors = data.summary(_paired_vectors)

        def fit_group(
            group: list[TreeLearner], train_df: DataFrame
        ) -> list[Transformer]:
            largest = max(group, key=lambda learner: learner.n_estimators or 1)
            model = largest._estimator(vectors.count).fit(train_df)
            return [
                (
                    model
                    if learner == largest
                    else truncate_forest(model, learner.n_estimators)
                )
                for learner in group
            ]

        learners = (replace(self, **params) for params in self.grid)
        groups = groupby(
            learners,
            lambda learner: replace(learner, n_estimators=learner.n_estimators and 1),
        )
        fit_fns = [partial(fit_group, list(group)) for _, group in groups]
        return GridSearchResult(vectors.fold_errors(fit_fns), partial(self.fit, data))

    def _grow_sparse(
        self, data: TrainingSet, holdout_folds: Sequence[int | None]
    ) -> list[SparseForest]:
        tree_params = (
            self.n_estimators,
            self.max_depth,
            self._bins(data.count),
            self.min_leaf_share,
        )
        return data.summary(SparseRows).grow(*tree_params, self.seed, holdout_folds)

    def _sparse_fold_errors(self, data: TrainingSet) -> list[list[float]]:
        """Compute fold errors per grid entry, reusing one forest across depths and tree counts."""
        learners = [replace(self, **params, grid=()) for params in self.grid]
        groups = defaultdict(list)
        for learner in learners:
            groups[
                replace(learner, max_depth=0, n_estimators=learner.n_estimators and 1)
            ].append(learner)
        forests_by_learner = {}
        for group_key, group in groups.items():
            max_trees = group_key.n_estimators and max(
                learner.n_estimators for learner in group
            )
            max_depth = max(learner.max_depth for learner in group)
            largest = replace(group_key, n_estimators=max_trees, max_depth=max_depth)
            forests = largest._grow_sparse(data, range(FOLDS))
            for learner in group:
                limits = {
                    "n_trees": learner.n_estimators or 1,
                    "depth": learner.max_depth,
                }
                forests_by_learner[learner] = [
                    replace(forest, **limits) for forest in forests
                ]

        def evaluate_fold(fold: int) -> list[float]:
            forests = [forests_by_learner[learner][fold] for learner in learners]
            errors = data.summary(SparseRows).errors(forests, fold)
            if None in errors:
                raise ValueError(f"There are too few listings for {FOLDS} folds")
            return errors

        fold_errors = run_concurrently(
            data.rows.sparkSession, (partial(evaluate_fold, n) for n in range(FOLDS))
        )
        return [list(learner_errors) for learner_errors in zip(*fold_errors)]

    def _bins(self, n_rows: int) -> int:
        return min(max(math.isqrt(n_rows) + 1, FEWEST_BINS), self.max_bins)

    def _estimator(self, n_rows: int) -> Estimator:
        tree_params = {
            **COLUMN_PARAMS,
            "maxDepth": self.max_depth,
            "maxBins": self._bins(n_rows),
            "minWeightFractionPerNode": self.min_leaf_share,
            "maxMemoryInMB": TASK_MEMORY_MB,
            "cacheNodeIds": self.max_depth > SHALLOW_DEPTH,
            "seed": self.seed,
        }
        if self.n_estimators is None:
            return DecisionTreeRegressor(**tree_params)
        return RandomForestRegressor(
            numTrees=self.n_estimators, featureSubsetStrategy="all", **tree_params
        )


def truncate_forest(forest: RandomForestRegressionModel, n_trees: int) -> Transformer:
    """Keep the first ``n_trees`` trees. Each is bootstrapped separately, so any subset is valid."""
    prediction_cols = [f"tree_{i}" for i in range(n_trees)]
    trees = [
        tree.setPredictionCol(name) for name, tree in zip(prediction_cols, forest.trees)
    ]
    mean_sql = f"SELECT *, ({' + '.join(prediction_cols)}) / {n_trees} AS estimate FROM __THIS__"
    return PipelineModel([*trees, SQLTransformer(statement=mean_sql)])


def _is_large(data: TrainingSet) -> bool:
    return data.count * len(data_columns(data.locations)) > DENSE_VALUES


def _paired_vectors(data: TrainingSet) -> CachedVectors:
    return CachedVectors(data, paired=True)
