"""Training jobs that tune, validate and register model versions."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, regexp_replace, size

from hearthline.functions import keys
from hearthline.functions.times import DEFAULT_AS_OF, as_utc, format_utc
from hearthline.models import selection
from hearthline.models.base import Algorithm
from hearthline.models.features import data_columns, write_manifest
from hearthline.models.registry import Registry, Release
from hearthline.models.selection import TuningRun
from hearthline.models.splits import TrainTestSplit, hold_out
from hearthline.models.storage import load_model, save_bundle, save_model
from hearthline.operators import catalog, drift
from hearthline.operators.cleaning import clean_listings
from hearthline.operators.profiling import profile_table
from hearthline.operators.validation import METRICS
from hearthline.plans.runs import record_runs
from hearthline.plans.validation import write_validation_report
from hearthline.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MODEL_BUNDLES,
    STRING,
    TIMESTAMP,
    TRAINING_RUNS,
    build_struct,
)
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path, list_objects, write_json_document
from hearthline.sources.frames import create_local_dataframe, single_row
from hearthline.sources.listings import (
    PROCESSED_COLUMNS,
    read_processed,
    read_upload,
    with_listing_ids,
    write_processed,
)
from hearthline.sources.tables import read_if_exists, read_table, get_table_path
from hearthline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_METRICS = dict.fromkeys(METRICS, DOUBLE)

_LEADERBOARD = build_struct(
    model_type=STRING,
    ordinal=INT,
    train_rows=LONG,
    test_rows=LONG,
    best_params=STRING,
    **_METRICS,
    is_best=BOOLEAN,
)
_WEEKLY_RUN = build_struct(
    dataset_version=LONG,
    raw_rows=LONG,
    clean_rows=LONG,
    n_features=INT,
    model_role=STRING,
    model_version=LONG,
    model_prefix=STRING,
    model_type=STRING,
    test_r2=DOUBLE,
    **_METRICS,
)
_CANDIDATE = build_struct(
    candidate_version=LONG,
    model_type=STRING,
    data_rows=LONG,
    training_date=TIMESTAMP,
    train_score=DOUBLE,
    test_score=DOUBLE,
)
_RETRAINING = build_struct(
    as_of=TIMESTAMP,
    n_drifted=INT,
    retrained=BOOLEAN,
    data_rows=LONG,
    candidate_version=LONG,
    model_type=STRING,
    test_r2=DOUBLE,
)


def open_registry(spark: SparkSession, data_dir: str, store: str | None) -> Registry:
    """Open the store's model registry and import any bundles found in ``data_dir``."""
    bundles = read_if_exists(
        spark, get_table_path(data_dir, "model_bundles"), MODEL_BUNDLES
    )
    return Registry(spark, resolve_output_folder(spark, store, "store")).adopt(bundles)


def run_experiment(
    split: TrainTestSplit,
    tracking_dir: str,
    as_of: datetime,
    algorithms: Sequence[Algorithm],
) -> list[TuningRun]:
    """Tune the algorithms, recording every run and the train and test data profiles.

    The experiment ID is derived from ``as_of`` and the training data, so retries are idempotent.
    """
    spark = split.rows.sparkSession
    runs, train_profile, test_profile = run_concurrently(
        spark,
        [
            lambda: selection.tune_all(split, algorithms),
            lambda: profile_table(split.train.select(*PROCESSED_COLUMNS)),
            lambda: profile_table(split.test.select(*PROCESSED_COLUMNS)),
        ],
    )
    experiment_id = _stable_id(format_utc(as_of), train_profile["fingerprint"])
    profiles = {"train": train_profile, "test": test_profile}
    write_json_document(
        spark, join_path(tracking_dir, "experiments", f"{experiment_id}.json"), profiles
    )
    rows = [
        (
            _stable_id(experiment_id, run.algorithm.name),
            experiment_id,
            run.algorithm.name,
            as_utc(as_of),
            _to_name_value_entries(run.setting),
            _to_name_value_entries(run.algorithm.parameters(run.setting)),
            _to_name_value_entries(run.metrics),
        )
        for run in runs
    ]
    record_runs(
        create_local_dataframe(spark, rows, TRAINING_RUNS).coalesce(1), tracking_dir
    )
    return runs


def _stable_id(*parts: object) -> int:
    return (
        int.from_bytes(hashlib.sha256(json.dumps(parts).encode()).digest()[:8], "big")
        >> 1
    )


def _to_name_value_entries(values: Mapping[str, object]) -> list[dict]:
    return [
        {"name": name, "value": None if v is None else str(v)}
        for name, v in values.items()
    ]


def train_from_file(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    manifest_path: str,
    tracking_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    algorithms: Sequence[Algorithm] = selection.ALGORITHMS,
    multi_line: bool = True,
) -> DataFrame:
    """Tune all algorithms on a processed dataset, save the best model and return the leaderboard.

    Disabling ``multi_line`` makes CSV files splittable, but fields must not contain line breaks.
    """
    split = hold_out(read_processed(spark, data_path, multi_line))
    runs = run_experiment(
        split, resolve_output_folder(spark, tracking_dir, "runs"), as_of, algorithms
    )
    best_run = selection.select_best_run(runs)
    if best_run is None:
        log.error("No algorithm could be scored, so no model was saved")
    else:
        save_model(spark, best_run.model, model_path)
        write_manifest(spark, manifest_path, best_run.model.locations)
    row_counts = split.train_rows, split.test_rows
    rows = [
        (
            run.algorithm.name,
            ordinal,
            *row_counts,
            json.dumps(run.setting),
            *run.metrics.values(),
            run is best_run,
        )
        for ordinal, run in enumerate(runs, start=1)
    ]
    return create_local_dataframe(spark, rows, _LEADERBOARD)


def train_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune five regression algorithms on the processed listings and save the best model."""
    data_path = get_table_path(data_dir, "training_listings")
    training_dir = resolve_output_folder(spark, output_dir, "training")
    model_path = join_path(training_dir, "model")
    manifest_path = join_path(training_dir, keys.MANIFEST_FILE)
    return train_from_file(
        spark, data_path, model_path, manifest_path, tracking_dir=training_dir
    )


def _build_model_metadata(
    release: Release, split: TrainTestSplit, as_of: datetime, **extra_metadata: object
) -> dict:
    """Build the metadata stored with a model version."""
    is_candidate = release.model_role == keys.CANDIDATE
    return {
        **extra_metadata,
        "training_date": as_utc(as_of).isoformat(),
        "data_rows": split.train_rows + split.test_rows,
        "dataset_version": release.dataset_version,
        "candidate_version": release.model_version if is_candidate else None,
    }


def release_best_model(
    registry: Registry,
    release: Release,
    listings: DataFrame,
    as_of: datetime,
    algorithms: Sequence[Algorithm] = selection.ALGORITHMS,
    **extra_metadata: object,
) -> dict:
    """Save the best model, validate the saved copy, register it and return its metadata."""
    split = hold_out(listings)
    best_run = selection.select_best_run(
        run_experiment(split, registry.store, as_of, algorithms)
    )
    if best_run is None:
        raise RuntimeError(
            f"No algorithm could be trained and scored for {release.variant}"
        )
    metadata = _build_model_metadata(
        release,
        split,
        as_of,
        model_type=best_run.algorithm.name,
        params=best_run.setting,
        test_score=best_run.metrics["r2"],
        n_features=len(data_columns(best_run.model.locations)),
        **extra_metadata,
    )
    model_dir = registry.folder(release)
    save_bundle(registry.spark, best_run.model, model_dir, metadata)
    saved_model = load_model(registry.spark, model_dir)
    metadata["validation"] = write_validation_report(
        saved_model, listings, model_dir, as_of
    )
    registry.register(release, saved_model, metadata, as_of)
    return metadata


def release_candidate(
    registry: Registry,
    listings: DataFrame,
    as_of: datetime,
    recipes: Sequence[Algorithm] = selection.RECIPES,
) -> dict:
    """Train and register the week's recipe as the next candidate, and return its metadata.

    Idempotent for a given ``as_of``.
    """
    run_key = f"candidate {format_utc(as_of)}"
    if metadata := registry.outcome(run_key):
        return metadata
    release = registry.reserve(run_key, keys.CANDIDATE)
    recipe = recipes[selection.rotation_slot(as_of, len(recipes))]
    split = hold_out(listings)
    model = recipe.fit(selection.build_training_set(split), {})
    scores = dict(
        zip(
            ("train_score", "test_score"), selection.compute_train_test_r2(model, split)
        )
    )
    metadata = _build_model_metadata(
        release, split, as_of, model_type=recipe.name, **scores
    )
    save_bundle(registry.spark, model, registry.folder(release), metadata)
    registry.register(release, model, metadata, as_of)
    return metadata


def generate_candidate(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train this week's rotating recipe and store it as the next candidate version."""
    listings = read_table(spark, data_dir, "training_listings")
    metadata = release_candidate(open_registry(spark, data_dir, store), listings, as_of)
    return single_row(spark, {**metadata, "training_date": as_utc(as_of)}, _CANDIDATE)


def _find_latest_dataset(spark: SparkSession, store: str) -> dict[str, int | str]:
    """Return the version and key of the dataset to train on, which may be a file or a directory."""
    dataset_root_key = regexp_replace("object_key", r"(?<=\.csv)/.*", "")
    objects = list_objects(spark, store, "data").withColumn(
        "object_key", dataset_root_key
    )
    plan = catalog.plan_training(objects).first()
    if plan is None or plan.data_status == "missing":
        raise FileNotFoundError(
            f"There is no data set like {keys.RAW_KEY % 1} in {store}"
        )
    key = plan.dataset_key if plan.data_status == "found" else keys.LEGACY_RAW_KEY
    return {"dataset_version": plan.dataset_version, "dataset_key": key}


def train_latest_upload(
    spark: SparkSession,
    store: str,
    as_of: datetime = DEFAULT_AS_OF,
    algorithms: Sequence[Algorithm] = selection.ALGORITHMS,
    multi_line: bool = True,
) -> DataFrame:
    """Run the weekly job: clean the latest upload, then train, validate and register a model.

    The model version and dataset are reserved first, so a restart resumes with the same ones. The
    upload is scanned once. Disabling ``multi_line`` makes CSV files splittable, but fields must
    not contain line breaks.
    """
    registry = Registry(spark, store)
    release = registry.reserve(
        f"weekly {format_utc(as_of)}", **_find_latest_dataset(spark, store)
    )
    metadata = registry.outcome(release.run)
    if metadata is None:
        raw_df = read_upload(spark, join_path(store, release.dataset_key), multi_line)
        observation = Observation()
        clean_df = with_listing_ids(
            clean_listings(raw_df.observe(observation, count("*").alias("raw_rows")))
        )
        write_processed(
            clean_df, join_path(store, keys.PROCESSED_KEY % release.dataset_version)
        )
        metadata = release_best_model(
            registry, release, clean_df, as_of, algorithms, **observation.get
        )
    summary = {
        **metadata,
        **metadata["validation"],
        "clean_rows": metadata["data_rows"],
        "model_role": release.model_role,
        "model_version": release.model_version,
        "model_prefix": release.prefix,
        "test_r2": metadata["test_score"],
    }
    return single_row(spark, summary, _WEEKLY_RUN)


def drift_triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and register a new candidate only when enough features have drifted."""
    n_drifted = size(drift.get_drifted_feature_names())
    drift_check = drift.check_drift(
        read_table(spark, data_dir, "feature_logs"), as_of
    ).select(
        n_drifted.alias("n_drifted"),
        (drift.get_drift_action(n_drifted) == drift.RETRAIN).alias("retrained"),
    )
    summary = {"as_of": as_utc(as_of), **drift_check.first().asDict()}
    if summary["retrained"]:
        registry = open_registry(spark, data_dir, store)
        release = registry.reserve(f"drift {format_utc(as_of)}", keys.CANDIDATE)
        metadata = registry.outcome(release.run)
        if metadata is None:
            listings = read_table(spark, data_dir, "training_listings")
            metadata = release_best_model(registry, release, listings, as_of)
        summary.update(metadata, test_r2=metadata["test_score"])
    return single_row(spark, summary, _RETRAINING)
