"""Model lifecycle loop: train, serve, ingest feedback, evaluate, check for drift and retrain."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, count_if, isnull, max_by

from hearthline.functions.times import (
    DAY,
    DEFAULT_AS_OF,
    as_utc,
    timestamp_literal,
    format_utc_compact,
)
from hearthline.models import selection
from hearthline.models.base import Algorithm
from hearthline.models.registry import Registry
from hearthline.operators import drift
from hearthline.operators.cleaning import clean_listings
from hearthline.operators.experiments import SKIP
from hearthline.operators.feedback import RECORDED
from hearthline.operators.requests import TRAFFIC_SHARES
from hearthline.plans.experiments import decide_and_apply
from hearthline.plans.feedback import feedback_receipts, ingest_feedback_batch
from hearthline.plans.serving import (
    Deployment,
    open_response_table,
    serve_request_batch,
)
from hearthline.plans.training import open_registry, release_candidate
from hearthline.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TABLES,
    STRING,
    TIMESTAMP,
    build_struct,
)
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path
from hearthline.sources.frames import single_row
from hearthline.sources.listings import with_listing_ids
from hearthline.sources.logs import log_table
from hearthline.sources.tables import (
    KeyedTable,
    read_if_exists,
    read_table,
    get_table_path,
    exclude_existing_ids,
)

JOURNAL = build_struct(
    cycle_start=TIMESTAMP,
    cycle_end=TIMESTAMP,
    trained_recipe=STRING,
    trained_score=DOUBLE,
    production=STRING,
    candidate=STRING,
    answered=LONG,
    failed=LONG,
    feedback_recorded=LONG,
    candidate_requests=LONG,
    rule_no=INT,
    decision=STRING,
    drifted_features=STRING,
    retrain_next=BOOLEAN,
)


@dataclass(frozen=True)
class Lifecycle:
    """A deployment that continues from the history in ``data_dir`` and writes to its store.

    A cycle is appended to the journal once it completes. Every step is idempotent, so after an
    interruption the first cycle missing from the journal is rerun.
    The first cycle also backfills all requests and posts from before its start.
    """

    spark: SparkSession
    data_dir: str
    registry: Registry

    @property
    def journal(self) -> KeyedTable:
        """The journal table, with one row per completed cycle."""
        return KeyedTable(
            self.spark, join_path(self.registry.store, "cycles"), JOURNAL, ["cycle_end"]
        )

    def run(self, start: datetime, length: timedelta, cycles: int) -> None:
        """Run consecutive cycles, skipping those that are complete."""
        for cycle_index in range(cycles):
            cycle_start = as_utc(start) + cycle_index * length
            if self._completed(cycle_start + length).isEmpty():
                self._run_cycle(cycle_start, cycle_start + length)

    def _completed(self, end: datetime) -> DataFrame:
        return self.journal.read().where(col("cycle_end") == timestamp_literal(end))

    @cached_property
    def _listings(self) -> DataFrame:
        raw = read_table(self.spark, self.data_dir, "raw_listings")
        return with_listing_ids(clean_listings(raw))

    def _whole_log(self, name: str) -> DataFrame:
        """Union a log's historical rows with the rows appended by the loop."""
        history = read_table(self.spark, self.data_dir, name)
        appended = log_table(self.spark, self.registry.store, name).read()
        return history.unionByName(appended.select(*history.columns))

    def _posts(self) -> DataFrame:
        """Union posts on logged predictions with any follow-ups on requests served by the loop.

        Each table has its own id sequence, so follow-ups get negative ids to avoid collisions.
        """
        path = get_table_path(self.data_dir, "followup_posts")
        followups = read_if_exists(self.spark, path, TABLES["feedback_requests"])
        followups = followups.withColumn("request_id", bitwise_not("request_id"))
        return read_table(self.spark, self.data_dir, "feedback_requests").unionByName(
            followups
        )

    def _next_recipe(self, start: datetime) -> Algorithm:
        """Return the recipe after the last one trained, defaulting to the week's scheduled recipe.

        The production recipe is skipped: on the same listings it would produce the same model.
        """
        recipes = selection.RECIPES
        training_cycles = self.journal.read().dropna(subset="trained_recipe")
        last_trained = training_cycles.agg(
            max_by("trained_recipe", "cycle_end")
        ).first()[0]
        names = [recipe.name for recipe in recipes]
        slot = (
            names.index(last_trained) + 1
            if last_trained in names
            else selection.rotation_slot(start)
        )
        production_model_type = self.registry.production_metadata(start).get(
            "model_type"
        )
        rotation = (*recipes[slot:], *recipes[:slot])
        return next(
            recipe for recipe in rotation if recipe.name != production_model_type
        )

    def _open_requests(self, start: datetime | None, end: datetime) -> DataFrame:
        """Return a cycle's requests, excluding ids already in the historical prediction log."""
        requests = _filter_time_range(
            read_table(self.spark, self.data_dir, "prediction_requests"), start, end
        )
        history = read_table(self.spark, self.data_dir, "prediction_logs")
        return exclude_existing_ids(
            requests, history.withColumnRenamed("id", "request_id"), "request_id"
        )

    def _run_cycle(self, start: datetime, end: datetime) -> None:
        previous_cycle = self._completed(start).first()
        training_result = {}
        if previous_cycle is None or previous_cycle.retrain_next:
            recipe = self._next_recipe(start)
            training_result = release_candidate(
                self.registry, self._listings, start, [recipe]
            )
        since = None if previous_cycle is None else start
        request_counts = self._serve(since, end)
        experiment_result, drift_result = run_concurrently(
            self.spark,
            [lambda: self._decide(since, end), lambda: self._check_drift(end)],
        )
        # Promotion and rollback both end an A/B test, and the next one needs a new candidate.
        retrain_next = (
            experiment_result["decision"] != SKIP
            or drift_result["action"] == drift.RETRAIN
        )
        entry = {
            "cycle_start": start,
            "cycle_end": end,
            "trained_recipe": training_result.get("model_type"),
            "trained_score": training_result.get("test_score"),
            **request_counts,
            **experiment_result,
            **drift_result,
            "retrain_next": retrain_next,
        }
        self.journal.append(single_row(self.spark, entry, JOURNAL))

    def _serve(self, start: datetime | None, end: datetime) -> dict:
        store = self.registry.store
        requests = self._open_requests(start, end)
        deployment = Deployment.of(self.registry, TRAFFIC_SHARES)
        serve_request_batch(requests, deployment, store, format_utc_compact(end))
        responses = _filter_time_range(
            open_response_table(self.spark, store).read(), start, end
        )
        counts = count_if(isnull("error_type")), count("error_type")
        return dict(zip(("answered", "failed"), responses.agg(*counts).first()))

    def _decide(self, start: datetime | None, end: datetime) -> dict:
        store = self.registry.store
        predictions = self._whole_log("prediction_logs")
        ingest_feedback_batch(
            _filter_time_range(self._posts(), start, end),
            predictions,
            store,
            format_utc_compact(end),
        )
        receipts = _filter_time_range(
            feedback_receipts(self.spark, store), start, end, "feedback_ts"
        )
        recorded_count = receipts.where(col("status") == RECORDED).count()
        feedback = self._whole_log("user_feedback")
        decision = decide_and_apply(self.registry, predictions, feedback, end)
        return {"feedback_recorded": recorded_count, **decision.first().asDict()}

    def _check_drift(self, end: datetime) -> dict:
        drift_report = drift.check_drift(self._whole_log("feature_logs"), end)
        return drift.recommend_drift_action(drift_report).first().asDict()


def _filter_time_range(
    rows: DataFrame, start: datetime | None, end: datetime, ts: str = "ts"
) -> DataFrame:
    filtered = rows.where(col(ts) <= timestamp_literal(end))
    return (
        filtered
        if start is None
        else filtered.where(col(ts) > timestamp_literal(start))
    )


def model_lifecycle_loop(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cycles: int = 2,
    days_per_cycle: int = 4,
) -> DataFrame:
    """Run the given number of cycles, ending at ``as_of``, and return the journal.

    All requests and posts up to ``as_of`` are ingested, regardless of the number of cycles.
    """
    lifecycle = Lifecycle(spark, data_dir, open_registry(spark, data_dir, store))
    length = days_per_cycle * DAY
    lifecycle.run(as_of - cycles * length, length, cycles)
    return lifecycle.journal.read()
