"""A/B test jobs that evaluate the candidate against production and check experiment health."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_micros

from hearthline.functions.times import (
    DAY,
    DEFAULT_AS_OF,
    timestamp_literal,
    to_microseconds,
    format_utc,
)
from hearthline.models.registry import Registry
from hearthline.operators import drift, experiments
from hearthline.operators.experiments import PromotionRules
from hearthline.operators.notices import NOTICE_SCHEMA, build_release_notices
from hearthline.plans.training import open_registry
from hearthline.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_struct
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path
from hearthline.sources.tables import KeyedTable, read_table
from hearthline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

DECISIONS = build_struct(
    as_of=TIMESTAMP,
    production=STRING,
    candidate=STRING,
    production_requests=LONG,
    candidate_requests=LONG,
    production_rating=DOUBLE,
    candidate_rating=DOUBLE,
    production_mae=DOUBLE,
    candidate_mae=DOUBLE,
    rule_no=INT,
    decision=STRING,
)
TRAINING_REQUESTS = build_struct(
    candidate=STRING, training_run_id=STRING, as_of=TIMESTAMP, reason=STRING
)


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    predictions = read_table(spark, data_dir, "prediction_logs")
    return predictions, read_table(spark, data_dir, "user_feedback")


def open_decision_log(registry: Registry) -> KeyedTable:
    """Open the audit log of a deployment's decisions and their supporting metrics."""
    return KeyedTable(
        registry.spark, join_path(registry.store, "decisions"), DECISIONS, ["as_of"]
    )


def decide_and_apply(
    registry: Registry,
    predictions: DataFrame,
    feedback: DataFrame,
    as_of: datetime,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Evaluate the candidate, then log, apply and publish the decision.

    Retries are idempotent: they finish applying the logged decision instead of re-evaluating,
    because the first attempt may already have modified the registry.
    """
    audit_log = open_decision_log(registry)

    def read_decision() -> DataFrame:
        return audit_log.read().where(col("as_of") == timestamp_literal(as_of))

    if read_decision().isEmpty():
        bundles = registry.bundles()
        audit_log.append(
            experiments.decide_promotion(predictions, feedback, bundles, as_of, rules)
        )
    record = read_decision().first()
    run_id = f"decision {format_utc(as_of)}"
    if record.decision == experiments.PROMOTE:
        registry.promote(run_id, record.candidate, as_of)
    elif record.decision == experiments.ROLLBACK:
        registry.roll_back(run_id, record.candidate)
    if record.decision != experiments.SKIP:
        publish_release_notices(read_decision(), registry.bundles(), registry.store)
    return read_decision()


def _warn_on_drift(spark: SparkSession, data_dir: str, as_of: datetime) -> None:
    """Log a warning on feature drift. Neither drift nor a failed check affects the decision."""
    try:
        result = drift.check_drift(read_table(spark, data_dir, "feature_logs"), as_of)
        if drifted_features := result.select(drift.get_drifted_feature_names()).first()[
            0
        ]:
            log.warning("These features have drifted: %s", ", ".join(drifted_features))
    except Exception:
        log.exception("The drift check failed")


def evaluate_ab_test(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the hourly A/B comparison of traffic and feedback, then promote, roll back or skip."""

    def evaluate() -> DataFrame:
        registry = open_registry(spark, data_dir, store)
        return decide_and_apply(registry, *_read_logs(spark, data_dir), as_of)

    return run_concurrently(
        spark, [evaluate, lambda: _warn_on_drift(spark, data_dir, as_of)]
    )[0]


def variant_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each variant's past-day request count and the full days since its first request."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("first_ts")
    return (
        experiments.get_first_request_times(predictions)
        .where(age_micros >= 0)
        .withColumn("days_live", floor(age_micros / to_microseconds(DAY)))
        .join(
            experiments.count_requests_by_variant(predictions, as_of), "variant", "left"
        )
        .fillna(0, ["requests"])
    )


def ab_decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hourly decisions over the full log without applying them."""
    bundles = read_table(spark, data_dir, "model_bundles")
    return experiments.replay_promotions(*_read_logs(spark, data_dir), bundles)


def publish_release_notices(
    decisions: DataFrame, bundles: DataFrame, output_dir: str
) -> DataFrame:
    """Write a release notice and a training request for each promoted or rolled-back candidate.

    Each candidate gets at most one notice, regardless of later decisions. Training is left to a
    scheduler that reads ``training_requests``. Returns all notices in ``output_dir``.
    """
    spark = decisions.sparkSession
    notices = KeyedTable(
        spark, join_path(output_dir, "notices"), NOTICE_SCHEMA, ["candidate"]
    )
    notices.append_new(build_release_notices(decisions, bundles))
    requests_path = join_path(output_dir, "training_requests")
    KeyedTable(spark, requests_path, TRAINING_REQUESTS, ["candidate"]).append_new(
        notices.read()
    )
    return notices.read()


def release_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish release notices and training requests for the full A/B decision history."""
    bundles = read_table(spark, data_dir, "model_bundles")
    notices_dir = resolve_output_folder(spark, output_dir, "notices")
    return publish_release_notices(
        ab_decision_history(spark, data_dir), bundles, notices_dir
    )


def composite_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily promotion decisions from a weighted score of user rating and latency."""
    bundles = read_table(spark, data_dir, "model_bundles")
    return experiments.decide_by_composite_score(*_read_logs(spark, data_dir), bundles)


def experiment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily actual vs. expected traffic split and share of sessions with a rating."""
    return experiments.compute_daily_split_and_reach(*_read_logs(spark, data_dir))


def approx_rating_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users served, and how many left a rating, per variant and trailing week."""
    return experiments.estimate_rolling_reach(*_read_logs(spark, data_dir))
