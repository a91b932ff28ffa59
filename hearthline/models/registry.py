"""Model registry backed by an append-only event table in the deployment's store.

Every change is tagged with a run ID, and retrying a run is idempotent. Rollbacks are soft
deletes: the version is hidden, its files are retained and its number is never reused.
The registry assumes a single writer at a time.
"""

import json
import re
from dataclasses import asdict, dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from hearthline.functions import keys
from hearthline.functions.keys import CANDIDATE, PRODUCTION
from hearthline.functions.times import as_utc, timestamp_literal
from hearthline.models.base import Model
from hearthline.models.features import data_columns
from hearthline.models.linear import LinearModel
from hearthline.models.storage import load_model, save_bundle, withdraw_model
from hearthline.schemas import LONG, MODEL_BUNDLES, STRING, build_struct
from hearthline.sources.files import join_path, list_entry_names
from hearthline.sources.frames import collect_at_most, single_row
from hearthline.sources.tables import KeyedTable

RESERVED = "reserved"
REGISTERED = "registered"
ROLLED_BACK = "rolled_back"

MAX_EVENTS = 1_000_000

EVENTS = build_struct(
    event=STRING,
    run=STRING,
    **{field.name: field.dataType for field in MODEL_BUNDLES},
    dataset_version=LONG,
    dataset_key=STRING,
    copied_from=STRING,
)


@dataclass(frozen=True)
class Release:
    """The model version reserved by a run, and the dataset the run started with."""

    run: str
    model_role: str
    model_version: int
    dataset_version: int | None = None
    dataset_key: str | None = None

    @property
    def variant(self) -> str:
        """The variant name used in prediction logs."""
        return keys.VARIANT_NAME % (self.model_role, self.model_version)

    @property
    def prefix(self) -> str:
        """The release's path prefix within the store."""
        return keys.MODEL_PREFIX % (self.model_role, self.model_version)


class Registry:
    """Tracks the model versions of the deployment at the ``store`` path."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store
        self.events = KeyedTable(
            spark, join_path(store, "registry"), EVENTS, ["event", "variant"]
        )

    def adopt(self, bundles_df: DataFrame) -> "Registry":
        """Backfill bundles that were deployed before the registry existed."""
        registered = [
            event.variant for event in self._history() if event.event == REGISTERED
        ]
        unregistered_df = bundles_df.where(~col("variant").isin(registered))
        if not unregistered_df.isEmpty():
            self.events.append(
                unregistered_df.withColumn("event", lit(REGISTERED)).to(EVENTS)
            )
        return self

    def bundles(self) -> DataFrame:
        """Return active versions as ``model_bundles`` rows. Only linear models have weights."""
        is_active = col("variant").isin([event.variant for event in self._in_service()])
        active_df = self.events.read().where((col("event") == REGISTERED) & is_active)
        return active_df.select(*MODEL_BUNDLES.names)

    def load(self, variant: str) -> tuple[Model, dict]:
        """Load a registered version's model and metadata."""
        is_match = (col("event") == REGISTERED) & (col("variant") == variant)
        bundle = self.events.read().where(is_match).first()
        if bundle is None:
            raise LookupError(f"{variant} is not registered in {self.store}")
        if bundle.weights is None:
            return load_model(
                self.spark, self.folder(_release_from_event(bundle))
            ), _metadata(bundle)
        return LinearModel.from_bundle(bundle), _metadata(bundle)

    def nonlinear_models(self) -> dict[str, Model]:
        """Load the active models that cannot be scored from bundle weights, keyed by variant."""
        return {
            event.variant: load_model(
                self.spark, self.folder(_release_from_event(event))
            )
            for event in self._in_service()
            if event.intercept is None
        }

    def folder(self, release: Release) -> str:
        """Return the release's artifact directory."""
        return join_path(self.store, release.prefix)

    def outcome(self, run: str) -> dict | None:
        """Return the metadata registered by a run, or None if it has not registered a model."""
        registrations = (
            e for e in self._history() if e.run == run and e.event == REGISTERED
        )
        return next(map(_metadata, registrations), None)

    def reserve(
        self, run: str, role: str | None = None, **dataset: int | str
    ) -> Release:
        """Reserve the role's next version for a run, or return the run's existing reservation.

        By default, a deployment's first model is production and later ones are candidates.
        Model directories that predate the registry also count as existing versions.
        """
        history = self._history()
        if run_events := [event for event in history if event.run == run]:
            return _release_from_event(run_events[0])
        allocated = {(event.model_role, event.model_version) for event in history}
        unregistered = self._model_folders() - allocated
        if role is None:
            roles = [event.model_role for event in history if event.event == REGISTERED]
            roles += [model_role for model_role, _ in unregistered]
            role = CANDIDATE if PRODUCTION in roles else PRODUCTION
        versions = [
            version
            for model_role, version in allocated | unregistered
            if model_role == role
        ]
        release = Release(
            run, role, max(versions, default=keys.DEFAULT_VERSION) + 1, **dataset
        )
        self._record(RESERVED, release)
        return release

    def register(
        self,
        release: Release,
        model: Model,
        metadata: dict,
        as_of: datetime,
        copied_from: str | None = None,
    ) -> None:
        """Publish a saved model to its role's serving directory and register it as active."""
        self._publish(release.model_role, model, metadata)
        is_linear = isinstance(model, LinearModel)
        self._record(
            REGISTERED,
            release,
            saved_ts=as_utc(as_of),
            data_columns=data_columns(model.locations),
            weights=model.weights if is_linear else None,
            intercept=model.intercept if is_linear else None,
            metadata=json.dumps(metadata),
            copied_from=copied_from,
        )

    def promote(self, run: str, candidate: str, as_of: datetime) -> None:
        """Copy a candidate to the next production version, leaving the candidate unchanged."""
        if self.outcome(run) is None:
            model, metadata = self.load(candidate)
            release = self.reserve(run, PRODUCTION)
            save_bundle(self.spark, model, self.folder(release), metadata)
            self.register(release, model, metadata, as_of, copied_from=candidate)

    def roll_back(self, run: str, candidate: str) -> None:
        """Deactivate a candidate and republish the latest candidate that is still active.

        If there is none, the role's serving directory is marked as having no model.
        """
        events = {
            event.event: event
            for event in self._history()
            if event.variant == candidate
        }
        if REGISTERED not in events or events[REGISTERED].model_role != CANDIDATE:
            raise LookupError(
                f"{candidate} is not a registered candidate in {self.store}"
            )
        if ROLLED_BACK not in events:
            self._record(
                ROLLED_BACK, Release(run, CANDIDATE, events[REGISTERED].model_version)
            )
        if candidates := [
            event for event in self._in_service() if event.model_role == CANDIDATE
        ]:
            previous = max(candidates, key=lambda event: event.model_version)
            self._publish(CANDIDATE, *self.load(previous.variant))
        else:
            withdraw_model(self.spark, join_path(self.store, keys.SERVICES[CANDIDATE]))

    def production_metadata(self, as_of: datetime) -> dict:
        """Return the metadata of the production version at ``as_of``, or an empty dict if none."""
        is_eligible = (col("model_role") == PRODUCTION) & (
            col("saved_ts") <= timestamp_literal(as_of)
        )
        metadata_df = (
            self.bundles()
            .where(is_eligible)
            .orderBy(desc("model_version"))
            .select("metadata")
        )
        return next(map(_metadata, metadata_df.take(1)), {})

    def _in_service(self) -> list[Row]:
        history = self._history()
        rolled_back = {event.variant for event in history if event.event == ROLLED_BACK}
        return [
            e for e in history if e.event == REGISTERED and e.variant not in rolled_back
        ]

    def _model_folders(self) -> set[tuple[str, int]]:
        names = list_entry_names(self.spark, join_path(self.store, keys.MODELS_FOLDER))
        matches = (re.fullmatch(keys.VARIANT_PATTERN, name) for name in names)
        return {(match[1], int(match[2])) for match in matches if match}

    def _publish(self, role: str, model: Model, metadata: dict) -> None:
        save_bundle(
            self.spark, model, join_path(self.store, keys.SERVICES[role]), metadata
        )

    def _history(self) -> list[Row]:
        events_df = self.events.read().drop("data_columns", "weights").coalesce(1)
        return collect_at_most(events_df, MAX_EVENTS, "registry events")

    def _record(self, event: str, release: Release, **details: object) -> None:
        values = {
            "event": event,
            "variant": release.variant,
            **asdict(release),
            **details,
        }
        self.events.append(single_row(self.spark, values, EVENTS))


def _release_from_event(event: Row) -> Release:
    return Release(*(event[field.name] for field in fields(Release)))


def _metadata(bundle: Row) -> dict:
    """Parse a bundle's metadata, which may be missing or arbitrary text for backfilled bundles."""
    try:
        return dict(json.loads(bundle.metadata or "{}"))
    except (TypeError, ValueError):
        return {"text": bundle.metadata}
