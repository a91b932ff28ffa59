"""Histogram-based regression trees for high-cardinality, one-hot encoded locations.

Location is the only one-hot feature, so the gain of every split depends only on each node's row
count and price sum per numeric bin and location. Training takes one aggregation per tree level.
Each row updates four histogram bins regardless of the number of locations, whereas MLlib would
scan every one-hot column.
"""

import math
import sys
import weakref
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    lit,
    log,
    pandas_udf,
    posexplode,
    rint,
    signum,
    struct,
    xxhash64,
)

from hearthline.functions.listings import NUMERIC_FEATURES
from hearthline.functions.numbers import finite
from hearthline.models.base import TrainingSet
from hearthline.models.features import with_location_code
from hearthline.sources.files import join_path, exists, unique_name, written_once

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUTS = (*NUMERIC_FEATURES, "location_code")
LOCATION = len(NUMERIC_FEATURES)

# Each partition emits its own partial sums per location, so larger partitions reduce shuffle size.
PARTITION_ROWS = 1_000_000
NODES_PER_RECORD = 20_000

# Rows per chunk when computing bootstrap weights, sized to fit in the CPU cache.
DRAW_ROWS = 16_384

# Nodes per block. A partition's sums for a block are shuffled as one record and merged together.
NODES_PER_GROUP = 256

# Approximate relative width of the value ranges between which split thresholds are placed.
RESOLUTION = 1 / 4096

# Relative tolerance below which a difference between means is treated as rounding error.
NOISE = 1e-12

# Lookup table from the top 16 bits of a row's hash to its Poisson(1) bootstrap weight.
DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
)

# Parallel arrays in level order, roots first. A row goes to node ``left + 1`` if its ``feature``
# bin is in ``[low, high]``, and to ``left`` otherwise. A leaf points to itself.
Nodes = dict[str, np.ndarray]

# Three int64 rows: keys packed as ``node << 32 | feature << 28 | bin``, counts and price sums.
Sums = np.ndarray

_SUMS = "forest int, tree int, block int, sums binary"
_SPLITS = (
    "forest bigint, node bigint, feature bigint, bin bigint,"
    " gain double, mean double, left_mean double, right_mean double"
)


@dataclass(frozen=True, eq=False)
class SparseForest:
    """Averages the first ``n_trees`` trees, truncated at ``depth``. Scoring needs no shuffle."""

    kind: ClassVar[str] = "sparse_forest"

    locations: list[str]
    thresholds: list[list[float]]
    nodes: Nodes
    n_trees: int
    depth: int
    name: str = field(default_factory=partial(unique_name, "nodes"))

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.nodes)

    def transform(self, df: DataFrame) -> DataFrame:
        encoded = with_location_code(df, self.locations)
        return encoded.select(*df.columns, self.estimate().alias("estimate"))

    def estimate(self) -> Column:
        """Return the prediction column, scored once per bin vector. Requires ``location_code``."""
        shared = self._shared
        thresholds = self.thresholds
        n_trees = self.n_trees
        depth = self.depth

        @pandas_udf("double")
        def estimate(inputs: pd.DataFrame) -> pd.Series:
            nodes = shared.value
            bins = _bins(inputs, thresholds)
            order = np.lexsort(bins.T)
            vectors, vector_idx = _deduplicate_bin_rows(bins[order])
            means = (
                nodes["mean"][_traverse_tree(nodes, tree, vectors, depth)]
                for tree in range(n_trees)
            )
            estimates = np.empty(len(bins))
            estimates[order] = (sum(means) / n_trees)[vector_idx]
            return pd.Series(estimates).where(inputs.notna().all(axis=1).to_numpy())

        return estimate(struct(*INPUTS))

    def export(self, folder: str) -> dict:
        spark = SparkSession.active()
        path = join_path(folder, self.name)
        if not exists(spark, path):
            offsets = np.arange(0, len(self.nodes["mean"]), NODES_PER_RECORD)
            records = {
                name: np.split(values, offsets[1:])
                for name, values in self.nodes.items()
            }
            with written_once(spark, path) as staging_path:
                spark.createDataFrame(
                    pa.table({"first": offsets, **records})
                ).write.parquet(staging_path)
        state_fields = ("locations", "thresholds", "n_trees", "depth", "name")
        return {name: getattr(self, name) for name in state_fields}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> "SparseForest":
        records = (
            spark.read.parquet(join_path(folder, state["name"]))
            .toArrow()
            .sort_by("first")
        )
        names = [name for name in records.column_names if name != "first"]
        return cls(
            nodes={n: np.concatenate(records[n].to_numpy()) for n in names}, **state
        )


class SparseRows:
    """Location-encoded training rows, cached for the lifetime of this object.

    Prices are summed as fixed-point multiples of ``unit`` and bootstrap weights are derived from
    listing ids, so training is deterministic regardless of input partitioning or task order. Rows
    are range-partitioned by feature values, so most sums are fully aggregated before the shuffle.
    """

    def __init__(self, data: TrainingSet) -> None:
        finite_cols = [
            finite(col(name).cast("double")) for name in (*NUMERIC_FEATURES, "price")
        ]
        abs_price_sum, *finite_counts = data.rows.agg(
            F.sum(F.abs("price")), *map(F.count, finite_cols)
        ).first()
        if not data.count or min(finite_counts) < data.count:
            raise ValueError(
                "Trees need listings whose features and prices are all finite"
            )
        self.locations = data.locations
        self.unit = 2.0 ** (math.frexp(abs_price_sum * DRAWS.max())[1] - 62)
        units = rint(col("price") / self.unit).cast("long").alias("units")
        encoded = with_location_code(data.rows, data.locations)
        encoded = encoded.select("listing_id", "fold", *INPUTS, "price", units)
        cores = encoded.sparkSession.sparkContext.defaultParallelism
        n_partitions = cores * math.ceil(data.count / PARTITION_ROWS / cores)
        partitioned = encoded.repartitionByRange(n_partitions, *INPUTS, "listing_id")
        self.rows = partitioned.sortWithinPartitions(*INPUTS).cache()
        weakref.finalize(self, self.rows.unpersist).atexit = False
        self._ranges = _value_ranges(self.rows)

    def grow(
        self,
        n_trees: int | None,
        max_depth: int,
        n_bins: int,
        min_leaf_share: float,
        seed: int,
        holdout_folds: Sequence[int | None] = (None,),
    ) -> list[SparseForest]:
        """Train ``n_trees`` bootstrapped trees, or a single tree without resampling if ``None``.

        Returns one forest per held-out fold. Each pass over the data adds a level to all forests.
        """
        row_hash = xxhash64("listing_id", lit(seed)).alias("hash")
        rows = self.rows.select(*INPUTS, "fold", "units", row_hash)
        fold_sizes = dict(rows.groupBy("fold").count().collect())
        train_counts = [
            sum(
                n
                for fold, n in fold_sizes.items()
                if holdout is None or fold not in (holdout, None)
            )
            for holdout in holdout_folds
        ]
        min_leaf_sizes = [max(min_leaf_share * count, 1) for count in train_counts]
        thresholds = [_thresholds(ranges, n_bins) for ranges in self._ranges]
        forests = [_make_leaves(0, np.zeros(n_trees or 1)) for _ in holdout_folds]
        depths, frontier_starts = [0] * len(forests), dict.fromkeys(
            range(len(forests)), 0
        )
        for depth in range(max(max_depth, 1)):
            active_forests = [
                (i, holdout_folds[i], _drop_node_means(forests[i]), frontier_starts[i])
                for i in frontier_starts
            ]
            shared = rows.sparkSession.sparkContext.broadcast(active_forests)
            aggregate_partition = partial(
                _partial_sums, shared, thresholds, n_trees, depth
            )
            try:
                level_splits = _best_splits(
                    rows.mapInArrow(aggregate_partition, _SUMS), min_leaf_sizes
                ).toArrow()
            finally:
                shared.destroy()
            frontier_starts = {}
            for i, best in level_splits.sort_by("node").to_pandas().groupby("forest"):
                forests[i]["mean"][best["node"]] = best["mean"] * self.unit
                splits = best[best["gain"] > 0]
                if not splits.empty and depth < max_depth:
                    frontier_starts[i], depths[i] = len(forests[i]["mean"]), depth + 1
                    forests[i] = _apply_splits(forests[i], splits, self.unit)
            if not frontier_starts:
                break
        return [
            SparseForest(self.locations, thresholds, nodes, n_trees or 1, depth)
            for nodes, depth in zip(forests, depths)
        ]

    def errors(self, forests: Sequence[SparseForest], fold: int) -> list[float | None]:
        """Compute each forest's mean squared error on a fold in a single pass."""
        residual_cols = [
            (col("price") - f.estimate()).alias(f"miss_{i}")
            for i, f in enumerate(forests)
        ]
        residuals = self.rows.where(col("fold") == fold).select(residual_cols)
        return list(
            residuals.agg(*(avg(col(c) * col(c)) for c in residuals.columns)).first()
        )


def _value_ranges(rows: DataFrame) -> list[pd.DataFrame]:
    """Bucket each numeric feature into narrow log-scale ranges with their bounds and row counts."""
    feature_values = array(*(col(name).cast("double") for name in NUMERIC_FEATURES))
    ranges = (
        rows.select(posexplode(feature_values).alias("feature", "value"))
        .groupBy("feature", signum("value"), floor(log(F.abs("value")) / RESOLUTION))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
    )
    sorted_ranges = ranges.toArrow().sort_by("low").to_pandas()
    return [feature_ranges for _, feature_ranges in sorted_ranges.groupby("feature")]


def _thresholds(ranges: pd.DataFrame, n_bins: int) -> list[float]:
    """Return midpoints between ranges, using equal-frequency binning above ``n_bins`` ranges."""
    midpoints = ranges["high"].to_numpy()[:-1] / 2 + ranges["low"].to_numpy()[1:] / 2
    if len(ranges) > n_bins:
        ranks = ranges["rows"].cumsum() - ranges["rows"] / 2
        midpoints = midpoints[np.diff(ranks * n_bins // ranges["rows"].sum()) > 0]
    return midpoints.tolist()


def _best_splits(sums: DataFrame, min_leaves: Sequence[float]) -> DataFrame:
    """Incrementally merge the partial sums per node block and select each node's best split."""

    def select_splits(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        forest = key[0].as_py()
        merged = np.empty((3, 0), np.int64)
        for batch in batches:
            partials = (
                np.frombuffer(x.as_buffer(), np.int64).reshape(3, -1)
                for x in batch["sums"]
            )
            merged = _sum_by_key(*np.hstack([merged, *partials]))
        best = _find_best_splits(merged, min_leaves[forest])
        yield pa.RecordBatch.from_pydict(
            {"forest": np.full(len(best["node"]), forest), **best}
        )

    return sums.groupBy("forest", "tree", "block").applyInArrow(select_splits, _SPLITS)


def _find_best_splits(sums: Sums, min_leaf_size: float) -> dict[str, np.ndarray]:
    """Return each node's mean and the split minimizing its squared error. Ties go to the first."""
    sums = sums.take(sums[0].argsort(), axis=1)
    key = sums[0]
    bin_sums = sums[1:]
    cum_sums = sums[1:].cumsum(axis=1)
    node = key >> 32
    feature = key >> 28 & 15
    bins = key & (2**28 - 1)
    starts, lengths = _find_runs(key >> 28)
    suffix_sums = (
        cum_sums.take(starts + lengths - 1, axis=1).repeat(lengths, axis=1)
        - cum_sums
        + bin_sums
    )
    weight, total = suffix_sums.take(starts, axis=1).repeat(lengths, axis=1)
    # A location split is one-vs-rest. A numeric split sends all bins above the threshold right.
    right_weight, right_total = np.where(feature == LOCATION, bin_sums, suffix_sums)
    left_weight = weight - right_weight
    left_total = total - right_total
    left_mean = left_total / np.maximum(left_weight, 1)
    right_mean = right_total / right_weight
    mean_diff = np.abs(left_mean - right_mean)
    is_baseline = (feature == LOCATION) & (bins == 0)
    is_valid = (
        ~is_baseline
        & (np.minimum(left_weight, right_weight) >= min_leaf_size)
        & (mean_diff > NOISE * abs(right_mean))
    )
    gain = np.where(
        is_valid, mean_diff * mean_diff * left_weight * right_weight / weight, 0.0
    )
    starts, lengths = _find_runs(node)
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, starts).repeat(lengths)
    )
    best_idx = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
    splits = {"node": node, "feature": feature, "bin": bins, "gain": gain}
    means = {"mean": total / weight, "left_mean": left_mean, "right_mean": right_mean}
    return {name: values[best_idx] for name, values in {**splits, **means}.items()}


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return starts, np.diff(starts, append=len(sorted_values))


def _sum_by_key(keys: np.ndarray, weight: np.ndarray, total: np.ndarray) -> Sums:
    group_idx, unique_keys = pd.factorize(keys, size_hint=4096)
    sums = np.zeros((3, len(unique_keys)), np.int64)
    sums[0] = unique_keys
    np.add.at(sums[1], group_idx, weight)
    np.add.at(sums[2], group_idx, total)
    return sums


def _drop_node_means(nodes: Nodes) -> Nodes:
    return {name: values for name, values in nodes.items() if name != "mean"}


def _make_leaves(first: int, means: np.ndarray) -> Nodes:
    return {
        "feature": np.zeros(len(means), np.int8),
        "low": np.ones(len(means), np.int32),
        "high": np.zeros(len(means), np.int32),
        "left": np.arange(first, first + len(means), dtype=np.int32),
        "mean": means,
    }


def _apply_splits(nodes: Nodes, splits: pd.DataFrame, unit: float) -> Nodes:
    means = splits[["left_mean", "right_mean"]].to_numpy().ravel() * unit
    children = _make_leaves(len(nodes["mean"]), means)
    updated = {
        name: np.append(values, children[name]) for name, values in nodes.items()
    }
    parents, feature, low = (
        splits[name].to_numpy() for name in ("node", "feature", "bin")
    )
    updated["feature"][parents], updated["low"][parents] = feature, low
    updated["high"][parents] = np.where(
        feature == LOCATION, low, np.iinfo(np.int32).max
    )
    updated["left"][parents] = children["left"][::2]
    return updated


def _bins(pdf: pd.DataFrame, thresholds: list[list[float]]) -> np.ndarray:
    numeric_bins = [
        np.searchsorted(edges, pdf[name]) for edges, name in zip(thresholds, INPUTS)
    ]
    return np.column_stack([*numeric_bins, pdf[INPUTS[LOCATION]]]).astype(np.int32)


def _traverse_tree(nodes: Nodes, tree: int, bins: np.ndarray, depth: int) -> np.ndarray:
    """Return the index of the node that each row reaches after ``depth`` levels of a tree."""
    node = np.full(len(bins), tree)
    row_offsets = np.arange(len(bins)) * len(INPUTS)
    for _ in range(depth):
        row_bin = bins.take(row_offsets + nodes["feature"].take(node))
        is_right = (row_bin >= nodes["low"].take(node)) & (
            row_bin <= nodes["high"].take(node)
        )
        node = np.add(nodes["left"].take(node), is_right, dtype=np.int64)
    return node


def _draws(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's bootstrap weight for a tree, using SplitMix64-style hash mixing."""
    mixed = hashes.view(np.uint64) + np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    # View as int64: an unpickled array has its own dtype object, making ``np.add.at`` much slower.
    return DRAWS.take((mixed >> 48).view(np.int64)).view(np.int64)


def _partial_sums(
    shared: Broadcast,
    thresholds: list[list[float]],
    n_trees: int | None,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's row counts and price sums by frontier node, feature and bin."""
    if not (batches := list(batches)):
        return
    pdf = pa.Table.from_batches(batches).to_pandas()
    bins = _bins(pdf, thresholds)
    order = np.lexsort(bins.T[::-1])
    bins = bins[order]
    units = pdf["units"].values[order]
    hashes = pdf["hash"].values[order]
    # Rows with the same bin vector keep their own bootstrap weights but share one tree traversal.
    # Vectors that differ only in location share a numeric prefix, and thus its three numeric sums.
    vectors, vector_idx = _deduplicate_bin_rows(bins)
    prefixes, prefix_idx = _deduplicate_bin_rows(vectors[:, :LOCATION])
    numeric_keys = prefixes | np.arange(LOCATION) << 28
    location_keys = vectors[:, -1] | LOCATION << 28
    fold_idx, folds = pd.factorize(pdf["fold"].values[order], use_na_sentinel=False)
    flat_idx = fold_idx * len(vectors) + vector_idx
    for tree in range(n_trees or 1):
        by_fold = np.zeros((2, len(folds), len(vectors)), np.int64)
        for chunk in (
            slice(start, start + DRAW_ROWS)
            for start in range(0, len(flat_idx), DRAW_ROWS)
        ):
            row_weights = (
                np.ones_like(units[chunk])
                if n_trees is None
                else _draws(hashes[chunk], tree)
            )
            np.add.at(by_fold[0].ravel(), flat_idx[chunk], row_weights)
            np.add.at(by_fold[1].ravel(), flat_idx[chunk], row_weights * units[chunk])
        records = []
        for forest, holdout, nodes, frontier_start in shared.value:
            train_sums = (
                by_fold
                if holdout is None
                else by_fold.compress(pd.notna(folds) & (folds != holdout), 1)
            )
            weight, total = train_sums.sum(axis=1)
            sampled = np.flatnonzero(weight > 0)
            node = _traverse_tree(nodes, tree, vectors.take(sampled, axis=0), depth)
            is_frontier = node >= frontier_start
            sampled = sampled[is_frontier]
            node = node[is_frontier] << 32
            stats = weight.take(sampled), total.take(sampled)
            location_sums = _sum_by_key(node | location_keys.take(sampled), *stats)
            key, *stats = _sum_by_key(node | prefix_idx.take(sampled), *stats)
            keys = (key >> 32 << 32)[:, None] | numeric_keys.take(
                key & (2**32 - 1), axis=0
            )
            numeric_sums = _sum_by_key(
                keys.ravel(), *(values.repeat(LOCATION) for values in stats)
            )
            sums = np.hstack([numeric_sums, location_sums])
            records += [(forest, tree, *packed) for packed in _pack_sums(sums)]
        if records:
            columns = map(
                pa.array, zip(*records), ("int32", "int32", "int32", "binary")
            )
            yield pa.record_batch(list(columns), ["forest", "tree", "block", "sums"])


def _deduplicate_bin_rows(sorted_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of a sorted bin matrix and each input row's index into them."""
    is_first = np.diff(sorted_bins, axis=0, prepend=np.int32(-1)).any(axis=1)
    return sorted_bins[is_first], is_first.cumsum() - 1


def _pack_sums(sums: Sums) -> Iterator[tuple[int, bytes]]:
    blocks = (sums[0] >> 32) // NODES_PER_GROUP
    for block in pd.unique(blocks):
        yield block, sums.compress(blocks == block, axis=1).tobytes()
