"""Least squares, ridge, lasso and elastic net from a single aggregation of the listings.

Location is the only categorical feature, so per-location counts, means and covariances are
sufficient statistics for any linear model's squared error. Spark computes them once per fold,
and all penalties, folds and refits are solved from them without rescanning the listings.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, zeroifnull

from hearthline.functions.listings import NUMERIC_FEATURES
from hearthline.models.base import GridSearchResult, Hyperparameters, TrainingSet
from hearthline.models.features import Scaling, with_location_code, with_location_value
from hearthline.models.splits import FOLDS
from hearthline.schemas import DOUBLE

N_NUMERIC = len(NUMERIC_FEATURES)

# Coordinate descent converges once no weight update changes the predictions by more than this
# fraction of the price standard deviation.
TOLERANCE = 1e-12
MAX_SWEEPS = 200_000

# Variation below this fraction of a feature's magnitude is treated as floating-point error.
NOISE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature, in unscaled units.

    ``scaling`` records the standardization used for regularization. The weights already include it.
    """

    kind: ClassVar[str] = "linear"

    locations: list[str]
    weights: list[float]
    intercept: float
    scaling: Scaling | None = None

    @classmethod
    def from_bundle(cls, bundle: Row) -> "LinearModel":
        """Build a model from a ``model_bundles`` row. Duplicate locations keep the first weight."""
        location_weights: dict[str, float] = {}
        for location, weight in zip(
            bundle.data_columns[N_NUMERIC:], bundle.weights[N_NUMERIC:]
        ):
            location_weights.setdefault(location, weight)
        weights = [*bundle.weights[:N_NUMERIC], *location_weights.values()]
        return cls(list(location_weights), weights, bundle.intercept)

    def transform(self, df: DataFrame) -> DataFrame:
        location_weights = zip(self.locations, self.weights[N_NUMERIC:])
        products = (
            weight * col(name) for weight, name in zip(self.weights, NUMERIC_FEATURES)
        )
        estimate = sum(products, lit(self.intercept)) + zeroifnull("location_weight")
        joined_df = with_location_value(df, location_weights, "location_weight", DOUBLE)
        return joined_df.withColumn("estimate", estimate).drop("location_weight")

    def scaled_coefficients(self) -> tuple[float, list[float]]:
        """Return the intercept and weights on the feature scale used for regularization."""
        if self.scaling is None:
            return self.intercept, self.weights
        intercept = self.intercept + float(np.dot(self.weights, self.scaling.centers))
        return intercept, np.multiply(self.weights, self.scaling.scales).tolist()

    def export(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> "LinearModel":
        return cls(
            **{**state, "scaling": state["scaling"] and Scaling(**state["scaling"])}
        )


class Moments(NamedTuple):
    """Numeric feature and price statistics as parallel arrays, one entry per fold and location."""

    fold: np.ndarray
    location_code: np.ndarray
    rows: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def where(self, mask: np.ndarray) -> "Moments":
        """Filter the entries by a boolean mask."""
        if not mask.any():
            raise ValueError(f"There are too few listings for {FOLDS} folds")
        return Moments(*(values[mask] for values in self))

    def mean_squared_error(self, model: LinearModel) -> float:
        """Compute the model's MSE on the listings summarized by these moments."""
        residual_coefs = np.append(np.negative(model.weights[:N_NUMERIC]), 1.0)
        offsets = model.intercept + np.append(0.0, model.weights[N_NUMERIC:])
        bias = self.means @ residual_coefs - offsets[self.location_code]
        variance = self.covariances @ residual_coefs @ residual_coefs
        return max(float(np.average(bias**2 + variance, weights=self.rows)), 0.0)


def location_moments(data: TrainingSet) -> Moments:
    """Aggregate moments by fold and location. Result size scales with locations, not row count."""
    columns = [*NUMERIC_FEATURES, "price"]
    covariances = [
        array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns
    ]
    groups = (
        with_location_code(data.rows, data.locations)
        .groupBy("fold", "location_code")
        .agg(count("*"), array(*map(avg, columns)), array(*covariances))
        .collect()
    )
    if not groups:
        raise ValueError("There are no listings to train on")
    return Moments(*map(np.array, zip(*sorted(groups))))


class _CenteredMoments:
    """Moments pooled by location and centered. Location 0 is the baseline, which has no weight.

    ``rows`` and ``means`` are per location. ``gram`` is the scatter matrix of the numeric features
    and the price about their overall mean, ``center``; ``within`` is the within-location scatter
    matrix. Both solvers minimize ``SSE / 2 + sum(l1 * |w|) + sum(l2 * w**2) / 2``.
    """

    def __init__(self, moments: Moments, n_locations: int) -> None:
        code = moments.location_code
        self.n = moments.rows.sum()
        self.center = np.average(moments.means, axis=0, weights=moments.rows)
        self.rows = np.bincount(code, moments.rows, n_locations + 1)
        centered_means = moments.means - self.center
        self.means = np.zeros((n_locations + 1, N_NUMERIC + 1))
        np.add.at(
            self.means, code, centered_means * (moments.rows / self.rows[code])[:, None]
        )
        between_folds = _weighted_gram_matrix(
            centered_means - self.means[code], moments.rows
        )
        self.within = np.tensordot(moments.rows, moments.covariances, 1) + between_folds
        self.gram = self.within + _weighted_gram_matrix(self.means, self.rows)
        self.deviations = np.sqrt(np.diag(self.gram) / self.n)
        self.deviations[self.deviations <= NOISE * np.abs(self.center)] = 0.0
        self.varying = np.flatnonzero(self.deviations[:N_NUMERIC])

    def scaling(self) -> Scaling:
        """Return feature means and standard deviations, derived from frequencies for indicators."""
        freqs = self.rows[1:] / self.n
        stddevs = np.append(self.deviations[:N_NUMERIC], np.sqrt(freqs * (1 - freqs)))
        centers = np.append(self.center[:N_NUMERIC], freqs)
        return Scaling(centers.tolist(), np.where(stddevs > 0, stddevs, 1.0).tolist())

    def _residual_means(self, slopes: np.ndarray) -> np.ndarray:
        return self.means[:, -1] - self.means[:, :-1] @ slopes

    def solve_smooth(self, l2: np.ndarray) -> np.ndarray:
        """Eliminate the location weights, then solve one normal equation per numeric feature."""
        # Fraction of each location's mean residual that is explained by its own weight.
        shrinkage = np.append(
            0.0, _safe_divide(self.rows[1:], self.rows[1:] + l2[N_NUMERIC:])
        )
        effective_counts = self.rows * (1 - shrinkage)
        # If all are zero, the intercept is not identifiable; use the unweighted mean of locations.
        center_weights = (
            effective_counts if effective_counts.any() else np.sign(self.rows)
        )
        center = np.average(self.means, axis=0, weights=center_weights)
        gram = self.within + _weighted_gram_matrix(
            self.means - center, effective_counts
        )

        # Use a pseudo-inverse in standardized units so that collinear features share their weight.
        active = self.varying
        scale = self.deviations[self.varying] * np.sqrt(self.n)
        system = (gram[np.ix_(active, active)] + np.diag(l2[active])) / np.outer(
            scale, scale
        )
        eigvals, eigvecs = np.linalg.eigh(system)
        eigen_coefs = _safe_divide(
            eigvecs.T @ (gram[active, -1] / scale), eigvals * (eigvals > NOISE)
        )
        slopes = np.zeros(N_NUMERIC)
        slopes[active] = eigvecs @ eigen_coefs / scale

        residuals = self._residual_means(slopes)
        offsets = shrinkage * (
            residuals - np.average(residuals, weights=center_weights)
        )
        return np.append(slopes, offsets[1:])

    def solve_sparse(self, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
        """Run coordinate descent. Locations are disjoint, so their weights update in one step."""
        weights = np.zeros(len(l1))
        slopes = weights[:N_NUMERIC]
        offsets = weights[N_NUMERIC:]
        counts = self.rows[1:]
        scales = np.append(self.deviations[:N_NUMERIC], np.ones(len(counts)))
        for _ in range(MAX_SWEEPS):
            prev_weights = weights.copy()
            # The intercept is held at its optimum: the negative mean of the location weights.
            rho = counts * (
                self._residual_means(slopes)[1:] + counts @ offsets / self.n
            )
            offsets[:] = _safe_divide(
                _soft_threshold(rho, l1[N_NUMERIC:]), counts + l2[N_NUMERIC:]
            )
            targets = self.gram[:, -1] - (counts * offsets) @ self.means[1:]
            for j in self.varying:
                rho = (
                    targets[j]
                    - self.gram[j, :-1] @ slopes
                    + self.gram[j, j] * slopes[j]
                )
                slopes[j] = _soft_threshold(rho, l1[j]) / (self.gram[j, j] + l2[j])
            if (
                np.max(np.abs(weights - prev_weights) * scales)
                <= TOLERANCE * self.deviations[-1]
            ):
                return weights
        raise ArithmeticError(
            f"The weights were still moving after {MAX_SWEEPS:,} sweeps"
        )


def _weighted_gram_matrix(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (points.T * weights) @ points


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def _soft_threshold(value: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Apply soft thresholding: ``sign(value) * max(|value| - by, 0)``."""
    return value - np.clip(value, -by, by)


@dataclass(frozen=True)
class LinearLearner:
    """Linear regression with an unpenalized intercept.

    Without ``l1_ratio`` it minimizes ``SSE + alpha * L2``: ridge, or least squares at ``alpha=0``.
    Otherwise it minimizes ``SSE / 2n + alpha * (l1_ratio * L1 + (1 - l1_ratio) * L2 / 2)``: elastic
    net, or lasso at ``l1_ratio=1``. L1 and L2 are the sums of the absolute and squared weights. If
    ``scaled`` is set, the penalty applies to the weights of the standardized features.
    """

    name: str
    alpha: float = 0.0
    l1_ratio: float | None = None
    scaled: bool = False
    grid: Sequence[Hyperparameters] = ()

    def parameters(self, params: Hyperparameters) -> dict:
        return {
            "alpha": self.alpha,
            "l1_ratio": self.l1_ratio,
            "scaled": self.scaled,
            **params,
        }

    def fit(self, data: TrainingSet, params: Hyperparameters) -> LinearModel:
        return replace(self, **params)._solve(
            data.summary(location_moments), data.locations
        )

    def cross_validate(self, data: TrainingSet) -> GridSearchResult:
        moments = data.summary(location_moments)

        def evaluate_fold(params: Hyperparameters, fold: int) -> float:
            train_moments = moments.where(moments.fold != fold)
            model = replace(self, **params)._solve(train_moments, data.locations)
            return moments.where(moments.fold == fold).mean_squared_error(model)

        errors = [
            [evaluate_fold(params, fold) for fold in range(FOLDS)]
            for params in self.grid
        ]
        return GridSearchResult(errors, partial(self.fit, data))

    def objective(self, data: TrainingSet, model: LinearModel) -> float:
        """Evaluate the regularized objective function at the model's weights."""
        moments = data.summary(location_moments)
        mse = moments.mean_squared_error(model)
        weights = np.array(model.scaled_coefficients()[1])
        l1, l2 = np.abs(weights).sum(), weights @ weights
        if self.l1_ratio is None:
            return float(mse * moments.rows.sum() + self.alpha * l2)
        return float(
            mse / 2 + self.alpha * (self.l1_ratio * l1 + (1 - self.l1_ratio) * l2 / 2)
        )

    def _solve(self, moments: Moments, locations: list[str]) -> LinearModel:
        problem = _CenteredMoments(moments, len(locations))
        scaling = problem.scaling()
        penalty_scale = (
            np.array(scaling.scales) if self.scaled else np.ones(len(scaling.scales))
        )
        if self.l1_ratio is None:
            l1, l2 = 0.0, self.alpha
        else:
            l1, l2 = (
                self.alpha * problem.n * np.array([self.l1_ratio, 1 - self.l1_ratio])
            )
        if l1 > 0:
            weights = problem.solve_sparse(l1 * penalty_scale, l2 * penalty_scale**2)
        else:
            weights = problem.solve_smooth(l2 * penalty_scale**2)
        intercept = float(problem.center[-1] - weights @ scaling.centers)
        return LinearModel(
            locations, weights.tolist(), intercept, scaling if self.scaled else None
        )
