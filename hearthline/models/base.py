"""Common regressor interfaces for training, model selection and serving."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock
from typing import Any, NamedTuple, Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.models.features import count_by_location, build_location_vocabulary

T = TypeVar("T")

Hyperparameters = Mapping[str, Any]


class TrainingSet:
    """Training listings, with cached summaries that are shared across fits.

    ``locations`` defaults to those in ``rows``. Without a ``fold`` column, all rows are in fold 0.
    """

    def __init__(self, rows: DataFrame, locations: Sequence[str] | None = None) -> None:
        self.rows = rows if "fold" in rows.columns else rows.withColumn("fold", lit(0))
        self.locations = build_location_vocabulary(
            count_by_location(rows) if locations is None else locations
        )
        self._summaries: dict[Callable, Any] = {}
        self._locks: dict[Callable, Lock] = {}

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.summary(_count)

    def summary(self, compute: Callable[["TrainingSet"], T]) -> T:
        """Return the memoized result of ``compute``, which runs once even under concurrent fits."""
        with self._locks.setdefault(compute, Lock()):
            if compute not in self._summaries:
                self._summaries[compute] = compute(self)
            return self._summaries[compute]


def _count(data: TrainingSet) -> int:
    return data.rows.count()


class Model(Protocol):
    """A fitted regressor."""

    kind: str
    locations: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``estimate`` column. Input rows must have no missing features."""

    def export(self, folder: str) -> dict:
        """Write any distributed artifacts to ``folder`` and return other state as plain values."""

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> "Model":
        """Rebuild the model from the artifacts and state produced by ``export``."""


class GridSearchResult(NamedTuple):
    """Validation MSE per parameter set and fold, plus a function to refit on all rows."""

    fold_errors: list[list[float]]
    refit: Callable[[Hyperparameters], Model]


class Algorithm(Protocol):
    """A training algorithm and its hyperparameter grid."""

    name: str
    grid: Sequence[Hyperparameters]

    def parameters(self, params: Hyperparameters) -> dict:
        """Return all parameter values, with ``params`` applied as overrides."""

    def fit(self, data: TrainingSet, params: Hyperparameters) -> Model:
        """Fit on all rows."""

    def cross_validate(self, data: TrainingSet) -> GridSearchResult:
        """Cross-validate every parameter set in the grid."""
