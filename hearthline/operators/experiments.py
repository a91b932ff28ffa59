"""The A/B test between the production model and the candidate."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hearthline.functions.feedback import ACTUAL_PRICE, feedback_value_for_type
from hearthline.functions.keys import ARMS, arm_of_variant, explode_roles
from hearthline.functions.numbers import finite, pooled_mean
from hearthline.functions.times import (
    DAY,
    HOUR,
    WEEK,
    as_utc,
    ceil_timestamp,
    timestamp_literal,
    shift_timestamp,
    utc_date,
)
from hearthline.operators.feedback import (
    add_feedback_flag,
    join_feedback,
    filter_ratings,
    compute_satisfaction_metrics,
    aggregate_feedback,
)
from hearthline.operators.requests import TRAFFIC_SHARES
from hearthline.operators.scoring import get_latest_bundles, with_active_variant
from hearthline.operators.windows import (
    RollingWindow,
    generate_time_steps,
    filter_trailing_window,
)
from hearthline.schemas import STRING, TIMESTAMP, build_struct
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.tables import prune_by_id_ranges

PROMOTE = "promote"
ROLLBACK = "rollback"
SKIP = "skip"

# 2**14 registers give a standard error of 0.8%, so an estimate is practically never 5% off.
SKETCH_BITS = 14

_QUALITY_TOTALS = (
    "feedback_count",
    "score_sum",
    "score_count",
    "opinion_sum",
    "opinion_count",
    "actual_price_count",
    "error_sum",
    "error_count",
)


@dataclass(frozen=True)
class PromotionRules:
    """When there is enough evidence, and how large a difference between the arms must be."""

    traffic_window: timedelta = DAY
    feedback_window: timedelta = WEEK
    min_requests: int = 50
    requests_to_promote_unrated: int = 100
    min_feedback: int = 10
    min_reported_prices: int = 5
    rollback_rating_ratio: float = 0.8
    promote_rating_ratio: float = 1.1
    promote_mae_ratio: float = 0.9
    test_expires_after: timedelta = 8 * DAY


@dataclass(frozen=True)
class CompositeRules:
    """The score that weighs user rating against latency, and the margins it must clear."""

    rating_weight: float = 0.7
    latency_weight: float = 0.3
    best_rating: float = 5.0
    worst_latency_ms: float = 5000.0
    promote_ratio: float = 1.05
    rollback_ratio: float = 0.8


def count_requests_by_variant(
    predictions: DataFrame, as_of: datetime, length: timedelta = DAY
) -> DataFrame:
    """The ``requests`` that each variant answered in a trailing window."""
    recent = filter_trailing_window(predictions, "ts", length, as_of)
    return recent.groupBy("variant").agg(count("*").alias("requests"))


def get_first_request_times(predictions: DataFrame) -> DataFrame:
    """When each variant's test began, as ``first_ts``."""
    return predictions.groupBy("variant").agg(F.min("ts").alias("first_ts"))


def _join_feedback_with_error(
    predictions: DataFrame, feedback: DataFrame, *by: Column
) -> DataFrame:
    """Feedback tallies with their prediction's ``variant`` and ``ts``, and its error."""
    tallies = aggregate_feedback(
        feedback, feedback_value_for_type(ACTUAL_PRICE).alias("reported_price"), *by
    )
    error = F.abs(col("reported_price") - finite("prediction"))
    return join_feedback(
        tallies, predictions, "variant", "ts", "prediction"
    ).withColumns(
        {
            "error_sum": error * col("feedback_count"),
            "error_count": when(error.isNotNull(), col("feedback_count")),
        }
    )


def _aggregate_quality_metrics(scored: DataFrame, rules: PromotionRules) -> DataFrame:
    """Each variant's feedback figures per ``as_of``, where there is enough feedback."""
    has_prices = F.sum("error_count") >= rules.min_reported_prices
    opinion = zeroifnull(pooled_mean("opinion_sum", "opinion_count"))
    figures = scored.groupBy("as_of", "variant").agg(
        F.sum("feedback_count").alias("feedback_count"),
        zeroifnull(pooled_mean("score_sum", "score_count")).alias("avg_rating"),
        opinion.alias("avg_rating_without_prices"),
        F.sum("actual_price_count").alias("actual_price_count"),
        when(has_prices, pooled_mean("error_sum", "error_count")).alias("mae"),
    )
    return figures.where(col("feedback_count") >= rules.min_feedback)


def compute_rolling_quality(
    predictions: DataFrame,
    feedback: DataFrame,
    step: timedelta,
    with_hindsight: bool,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Feedback quality at every step, over the predictions of the trailing feedback window.

    Without hindsight, feedback counts only from its own time on. Undated feedback always counts.
    """
    rolling = RollingWindow(rules.feedback_window, step)
    known_from = (
        lit(None).cast("timestamp")
        if with_hindsight
        else ceil_timestamp("feedback_ts", step)
    )
    steps = (
        _join_feedback_with_error(predictions, feedback, known_from.alias("known_from"))
        .groupBy("variant", rolling.step_end(), "known_from")
        .agg(*(F.sum(name).alias(name) for name in _QUALITY_TOTALS))
    )
    return _aggregate_quality_metrics(
        rolling.to_windows(steps, not_before=col("known_from")), rules
    )


def _get_active_arms(instants: DataFrame, bundles: DataFrame) -> DataFrame:
    """A row for each ``as_of`` and role, with the variant that held the role then."""
    return with_active_variant(
        instants.select("as_of", explode_roles()), bundles, "as_of"
    )


def pivot_arm_metrics(arms: DataFrame, **figures: Column) -> DataFrame:
    """One row per ``as_of``: each arm's variant, and every figure as ``<arm>_<figure>``."""

    def of_role(role: str, figure: Column) -> Column:
        return F.max(when(col("model_role") == role, figure))

    variants = [of_role(role, col("variant")).alias(arm) for role, arm in ARMS.items()]
    paired = [
        of_role(role, figure).alias(f"{arm}_{name}")
        for name, figure in figures.items()
        for role, arm in ARMS.items()
    ]
    return arms.groupBy("as_of").agg(*variants, *paired)


def apply_promotion_rules(
    pairs: DataFrame, rules: PromotionRules = PromotionRules()
) -> DataFrame:
    """Add the ``rule_no`` of the first rule that matches, and its ``decision``."""
    requests = col("candidate_requests")
    rating = col("candidate_rating")
    production_rating = col("production_rating")
    mae = col("candidate_mae")
    production_mae = col("production_mae")
    on_volume = when(requests >= rules.requests_to_promote_unrated, PROMOTE).otherwise(
        SKIP
    )
    ordered = [
        (requests < rules.min_requests, SKIP),
        (rating.isNull() | production_rating.isNull(), on_volume),
        (rating < rules.rollback_rating_ratio * production_rating, ROLLBACK),
        (rating > rules.promote_rating_ratio * production_rating, PROMOTE),
        ((mae != 0) & (mae < rules.promote_mae_ratio * production_mae), PROMOTE),
        (
            shift_timestamp("candidate_first_ts", rules.test_expires_after)
            <= col("as_of"),
            ROLLBACK,
        ),
        (lit(True), SKIP),
    ]
    numbers = [
        when(matches, number) for number, (matches, _) in enumerate(ordered, start=1)
    ]
    decisions = [when(matches, decision) for matches, decision in ordered]
    return pairs.withColumns(
        {"rule_no": coalesce(*numbers), "decision": coalesce(*decisions)}
    )


def _decide(
    arms: DataFrame,
    traffic: DataFrame,
    quality: DataFrame,
    predictions: DataFrame,
    rules: PromotionRules,
) -> DataFrame:
    figures = (
        arms.join(traffic, ["as_of", "variant"], "left")
        .join(quality, ["as_of", "variant"], "left")
        .join(get_first_request_times(predictions), "variant", "left")
    )
    pairs = pivot_arm_metrics(
        figures,
        requests=zeroifnull("requests"),
        rating=col("avg_rating"),
        mae=col("mae"),
        first_ts=col("first_ts"),
    )
    return apply_promotion_rules(pairs, rules).drop(
        "production_first_ts", "candidate_first_ts"
    )


def decide_promotion(
    predictions: DataFrame,
    feedback: DataFrame,
    bundles: DataFrame,
    as_of: datetime,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """One row with both arms' figures and the decision, from what was known at ``as_of``.

    This runs every hour, so the scans are narrowed to the two live variants and to the range of
    their recent ids. Most of the history is then skipped by its file statistics.
    """
    now = timestamp_literal(as_of)
    saved = get_latest_bundles(bundles.where(col("saved_ts") <= now))
    live = dict(saved.select("model_role", "variant").collect())
    arms = [(as_utc(as_of), role, live.get(role)) for role in ARMS]

    own = predictions.where(col("variant").isin(list(live.values())))
    recent = filter_trailing_window(own, "ts", rules.feedback_window, as_of)
    known = feedback.where(col("feedback_ts").isNull() | (col("feedback_ts") <= now))
    known = prune_by_id_ranges(
        known, recent.select(col("id").alias("prediction_id")), "prediction_id"
    )
    return _decide(
        create_local_dataframe(
            bundles.sparkSession,
            arms,
            build_struct(as_of=TIMESTAMP, model_role=STRING, variant=STRING),
        ),
        count_requests_by_variant(own, as_of, rules.traffic_window).withColumn(
            "as_of", now
        ),
        _aggregate_quality_metrics(
            _join_feedback_with_error(recent, known).withColumn("as_of", now), rules
        ),
        own,
        rules,
    )


def replay_promotions(
    predictions: DataFrame,
    feedback: DataFrame,
    bundles: DataFrame,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """What ``decide_promotion`` gives at each hour of the log at which both roles had a model."""
    rolling = RollingWindow(rules.traffic_window, HOUR)
    hourly = predictions.groupBy("variant", rolling.step_end()).count()
    windows = rolling.to_windows(hourly).groupBy("as_of", "variant")
    decisions = _decide(
        _get_active_arms(generate_time_steps(predictions, HOUR), bundles),
        windows.agg(F.sum("count").alias("requests")),
        compute_rolling_quality(
            predictions, feedback, HOUR, with_hindsight=False, rules=rules
        ),
        predictions,
        rules,
    )
    return decisions.dropna(subset=list(ARMS.values()))


def decide_by_composite_score(
    predictions: DataFrame,
    feedback: DataFrame,
    bundles: DataFrame,
    rules: CompositeRules = CompositeRules(),
) -> DataFrame:
    """Score both arms on the past day at each midnight of the log, and decide between them."""
    latencies = predictions.groupBy(
        ceil_timestamp("ts", DAY).alias("as_of"), "variant"
    ).agg(avg(finite("prediction_time_ms")).alias("latency"))
    dated = filter_ratings(feedback).withColumn(
        "as_of", ceil_timestamp("feedback_ts", DAY)
    )
    figures = (
        _get_active_arms(generate_time_steps(predictions, DAY), bundles)
        .join(latencies, ["as_of", "variant"], "left")
        .join(
            compute_satisfaction_metrics(dated, predictions, ["as_of"]),
            ["as_of", "variant"],
            "left",
        )
    )
    speed = (rules.worst_latency_ms - col("latency")) / rules.worst_latency_ms
    for_rating = rules.rating_weight * col("avg_rating") / rules.best_rating
    for_speed = rules.latency_weight * when(speed < 0, 0.0).otherwise(speed)
    candidate = col("candidate_score")
    production = col("production_score")
    decision = (
        when(candidate > rules.promote_ratio * production, PROMOTE)
        .when(candidate < rules.rollback_ratio * production, ROLLBACK)
        .otherwise("continue_testing")
    )
    pairs = pivot_arm_metrics(figures, score=for_rating + for_speed).dropna(
        subset=list(ARMS.values())
    )
    return pairs.withColumn("decision", decision)


def compute_daily_split_and_reach(
    predictions: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Per day and arm: actual against planned traffic, and the share of sessions that rate."""
    log_date = utc_date("ts").alias("log_date")
    arm = arm_of_variant(col("variant")).alias("arm")
    armed = predictions.select("id", "session_id", log_date, arm)
    sessions = (
        add_feedback_flag(armed, filter_ratings(feedback), keep_neighbours=True)
        .groupBy("log_date", "arm", "session_id")
        .agg(count("*").alias("requests"), bool_or("has_feedback").alias("rated"))
    )
    arms = sessions.groupBy("log_date", "arm").agg(
        F.sum("requests").alias("n_requests"),
        count("session_id").alias("n_sessions"),
        count(when(col("rated"), col("session_id"))).alias("n_rating_sessions"),
    )
    day_requests = F.sum("n_requests").over(Window.partitionBy("log_date"))
    planned = [
        when(col("arm") == ARMS[role], share) for role, share in TRAFFIC_SHARES.items()
    ]
    return arms.select(
        "log_date",
        "arm",
        "n_requests",
        (col("n_requests") / day_requests).alias("actual_share"),
        coalesce(*planned, lit(0.0)).alias("expected_share"),
        "n_sessions",
        "n_rating_sessions",
        try_divide("n_rating_sessions", "n_sessions").alias("rating_share"),
    )


def estimate_rolling_reach(
    predictions: DataFrame,
    feedback: DataFrame,
    rolling: RollingWindow = RollingWindow(WEEK, DAY),
) -> DataFrame:
    """Estimated distinct sessions served, and giving a rating, per variant and window.

    Each step is sketched once, and a window merges the sketches of its steps.
    """
    # Sketches skip empty text, which is a valid session id, so they are given its hash.
    session = when(col("session_id").isNotNull(), xxhash64("session_id"))
    steps = (
        add_feedback_flag(predictions, filter_ratings(feedback))
        .groupBy("variant", rolling.step_end())
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg(session, SKETCH_BITS).alias("served"),
            hll_sketch_agg(when(col("has_feedback"), session), SKETCH_BITS).alias(
                "rating"
            ),
        )
    )
    served = hll_sketch_estimate(hll_union_agg("served"))
    rating = hll_sketch_estimate(hll_union_agg("rating"))
    windows = rolling.to_windows(steps).groupBy("as_of", "variant")
    return windows.agg(
        F.sum("requests").alias("n_requests"),
        served.alias("approx_sessions"),
        least(rating, served).alias("approx_rating_sessions"),
    )
