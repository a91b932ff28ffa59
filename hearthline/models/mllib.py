"""Adapters for using any MLlib regressor in model selection or to train a candidate model."""

import math
import weakref
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from hearthline.functions.listings import NUMERIC_FEATURES
from hearthline.models.base import GridSearchResult, Hyperparameters, TrainingSet
from hearthline.models.features import with_location_code
from hearthline.models.splits import FOLDS
from hearthline.operators.validation import compute_regression_metrics
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path, exists, unique_name, written_once

# Maximum number of concurrent fits. Each holds its own binned copy of the training data.
PARALLEL_FITS = 6

# Each partition scans its rows and shuffles statistics for every active tree node. Scan and shuffle
# costs balance when rows per partition equal this multiple of the square root of the row count.
PARTITION_ROOTS = 25
MAX_PARTITION_ROWS = 250_000

COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "price",
    "predictionCol": "estimate",
}


def with_feature_vector(
    df: DataFrame, locations: list[str], paired: bool = False
) -> DataFrame:
    """Add the sparse ``features`` vector: three numeric features, then the one-hot location.

    If ``paired``, two indicators share a vector slot, encoded as -1 and +1. A threshold on the slot
    can isolate either location, so a tree gets the same splits at half the cost.
    """
    input_cols = list(NUMERIC_FEATURES)
    encoded_df = df
    if locations:
        locations_per_slot = 2 if paired else 1
        location_idx = col("location_code") - 1
        # The baseline maps to the last category, which the encoder drops.
        n_categories = math.ceil(len(locations) / locations_per_slot) + 1
        category = pmod(
            floor(location_idx / locations_per_slot), lit(n_categories)
        ).cast("double")
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories}}
        indexed_df = with_location_code(df, locations)
        indexed_df = indexed_df.select(
            "*", category.alias("category", metadata=nominal_metadata)
        )
        encoder = OneHotEncoder(inputCol="category", outputCol="indicators")
        encoded_df = encoder.fit(indexed_df).transform(indexed_df)
        if paired:
            interaction = Interaction(
                inputCols=["sign", "indicators"], outputCol="pairs"
            )
            encoded_df = interaction.transform(
                encoded_df.withColumn("sign", location_idx % 2 * 2.0 - 1)
            )
        input_cols.append("pairs" if paired else "indicators")
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(encoded_df)
    return assembled_df.select(*df.columns, "features")


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib regressor. Scoring is a map-only operation in the JVM, with no shuffle."""

    kind: ClassVar[str] = "mllib"

    locations: list[str]
    pipeline: PipelineModel
    paired: bool = False
    name: str = field(default_factory=partial(unique_name, "pipeline"))

    def transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(
            with_feature_vector(df, self.locations, self.paired)
        )
        return scored_df.select(*df.columns, "estimate")

    def export(self, folder: str) -> dict:
        spark = SparkSession.active()
        path = join_path(folder, self.name)
        if not exists(spark, path):
            with written_once(spark, path) as staging_path:
                self.pipeline.save(staging_path)
        return {
            "locations": self.locations,
            "pipeline": self.name,
            "paired": self.paired,
        }

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> "MllibModel":
        name = state["pipeline"]
        paired = state.get("paired", False)
        return cls(
            state["locations"],
            PipelineModel.load(join_path(folder, name)),
            paired,
            name,
        )


class CachedVectors:
    """A training set's feature vectors, cached until this object is garbage collected.

    MLlib's random sampling depends on partitioning and row order. Both are derived only from IDs
    and features, so models are reproducible regardless of input layout or executor loss. Sorting
    also makes similar rows adjacent, which keeps the tree nodes they update in the CPU cache.
    """

    def __init__(self, data: TrainingSet, paired: bool = False) -> None:
        self.locations = data.locations
        self.paired = paired
        self.count = data.count
        n_partitions = max(
            math.sqrt(self.count) / PARTITION_ROOTS, self.count / MAX_PARTITION_ROWS, 1
        )
        partitioned_df = data.rows.repartition(math.ceil(n_partitions), "listing_id")
        vectors_df = with_feature_vector(partitioned_df, self.locations, paired)
        sorted_df = vectors_df.sortWithinPartitions(*NUMERIC_FEATURES, "listing_id")
        self.rows = sorted_df.select("fold", "price", "features").cache()
        weakref.finalize(self, self.rows.unpersist).atexit = False

    def fit(self, estimator: Estimator) -> MllibModel:
        """Fit on all rows."""
        return MllibModel(
            self.locations, PipelineModel([estimator.fit(self.rows)]), self.paired
        )

    def fold_errors(
        self, fit_fns: Sequence[Callable[[DataFrame], list[Transformer]]]
    ) -> list[list[float]]:
        """Cross-validate each fit function and return the per-fold MSE of each resulting model."""

        def evaluate_fold(
            fit_fn: Callable[[DataFrame], list[Transformer]], fold: int
        ) -> list[float]:
            is_held_out = col("fold") == fold
            models = fit_fn(self.rows.where(~is_held_out))
            test_df = self.rows.where(is_held_out)
            return [
                compute_regression_metrics(model.transform(test_df)).first().mse
                for model in models
            ]

        tasks = [
            partial(evaluate_fold, fit_fn, fold)
            for fit_fn in fit_fns
            for fold in range(FOLDS)
        ]
        # Grids list the most expensive parameter sets last, so reverse to start those first.
        results = run_concurrently(self.rows.sparkSession, tasks[::-1], PARALLEL_FITS)[
            ::-1
        ]
        if any(None in result for result in results):
            raise ValueError(f"There are too few listings for {FOLDS} folds")
        results_by_fit = (
            results[start : start + FOLDS] for start in range(0, len(tasks), FOLDS)
        )
        return [
            list(model_errors)
            for folds in results_by_fit
            for model_errors in zip(*folds)
        ]


@dataclass(frozen=True)
class MllibAlgorithm:
    """Adapter for an MLlib estimator. Entries in ``grid`` are keyed by its param names."""

    name: str
    estimator: Estimator
    grid: Sequence[Hyperparameters] = ()

    def parameters(self, params: Hyperparameters) -> dict:
        defaults = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return {**defaults, **COLUMN_PARAMS, **params}

    def fit(self, data: TrainingSet, params: Hyperparameters) -> MllibModel:
        return data.summary(CachedVectors).fit(self._estimator(params))

    def cross_validate(self, data: TrainingSet) -> GridSearchResult:
        def fit(params: Hyperparameters, train_df: DataFrame) -> list[Transformer]:
            return [self._estimator(params).fit(train_df)]

        fit_fns = [partial(fit, params) for params in self.grid]
        return GridSearchResult(
            data.summary(CachedVectors).fold_errors(fit_fns), partial(self.fit, data)
        )

    def _estimator(self, params: Hyperparameters) -> Estimator:
        return self.estimator.copy().setParams(**COLUMN_PARAMS, **params)
