"""Validate incoming feedback posts and aggregate stored feedback by prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nullifzero,
    shiftright,
    when,
    zeroifnull,
)

from hearthline.functions.feedback import (
    ACTUAL_PRICE,
    RATING,
    VERDICT_RATINGS,
    infer_feedback_type,
    feedback_score,
    feedback_value_for_type,
)
from hearthline.functions.numbers import finite, pooled_mean
from hearthline.functions.text import is_null_or_empty
from hearthline.operators.joins import (
    as_of_join,
    hint_shuffle_hash_if_large,
    join_parents,
)
from hearthline.sources.tables import prune_by_id_ranges

RECORDED = "recorded"
ORPHAN = "orphan"
REJECTED = "rejected"

VERDICT_COUNTS = tuple(f"{verdict}_count" for verdict in VERDICT_RATINGS)

# Number of low bits dropped to group consecutive ids into blocks of 1,024.
ID_BLOCK_BITS = 10


def _normalize_posts(posts: DataFrame) -> DataFrame:
    text = coalesce("feedback_text", lit(""))
    return posts.withColumns(
        {"feedback_value": finite("feedback_value"), "feedback_text": text}
    )


def classify_posts(posts: DataFrame) -> DataFrame:
    """Infer missing feedback types and record each type's origin in ``type_source``."""
    has_type = ~is_null_or_empty(col("feedback_type"))
    inferred_type = infer_feedback_type(col("feedback_value"), col("feedback_text"))
    type_source = (
        when(has_type, "given")
        .when(inferred_type.isNotNull(), "derived")
        .otherwise(REJECTED)
    )
    feedback_type = when(has_type, col("feedback_type")).otherwise(inferred_type)
    return _normalize_posts(
        posts.withColumns({"feedback_type": feedback_type, "type_source": type_source})
    )


def has_prediction_id() -> Column:
    """Check whether a post has a prediction id. The form sends 0 for a missing id."""
    return zeroifnull("prediction_id") != 0


def flag_orphans(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``is_orphan`` for an unmatched ``prediction_id``. As in a foreign key, null is valid."""
    prediction_ids = predictions.select(
        col("id").alias("prediction_id"), lit(False).alias("is_orphan")
    )
    is_orphan = coalesce("is_orphan", col("prediction_id").isNotNull())
    return join_parents(df, prediction_ids, "prediction_id").withColumn(
        "is_orphan", is_orphan
    )


def attribute_by_session(posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Set ``prediction_id`` to the session's latest prediction as of each post's timestamp."""
    events = predictions.select(
        "session_id", "ts", col("id").alias("prediction_id")
    ).dropna()
    return as_of_join(
        posts.drop("prediction_id"), events, "session_id", "prediction_id"
    )


def validate_posts(posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Resolve each post's prediction, add ``status`` and rename ``ts`` to ``feedback_ts``.

    Posts without a prediction or a feedback type are rejected. Posts that reference an unknown
    prediction are marked as orphans. Unrecognized feedback types are accepted.
    """
    needs_attribution = ~has_prediction_id() & col("session_id").isNotNull()
    attributed_posts = attribute_by_session(posts.where(needs_attribution), predictions)
    direct_posts = posts.where(~needs_attribution).withColumn(
        "prediction_id", nullifzero("prediction_id")
    )
    pruned_predictions = prune_by_id_ranges(
        predictions, direct_posts.select(col("prediction_id").alias("id")), "id"
    )
    resolved_posts = flag_orphans(direct_posts, pruned_predictions).unionByName(
        attributed_posts, allowMissingColumns=True
    )
    status = (
        when(
            col("prediction_id").isNull() | is_null_or_empty(col("feedback_type")),
            REJECTED,
        )
        .when(col("is_orphan"), ORPHAN)
        .otherwise(RECORDED)
    )
    validated_posts = (
        _normalize_posts(resolved_posts).withColumn("status", status).drop("is_orphan")
    )
    return validated_posts.withColumnRenamed("ts", "feedback_ts")


def join_feedback(
    feedback_totals: DataFrame, predictions: DataFrame, *columns: str
) -> DataFrame:
    """Inner join aggregated feedback to predictions, adding the given prediction columns."""
    prediction_details = predictions.select(col("id").alias("prediction_id"), *columns)
    return feedback_totals.join(prediction_details, "prediction_id")


def aggregate_feedback(feedback: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute counts and sums per ``prediction_id`` and ``group_cols``, without deduplicating.

    Aggregating before a join avoids skew from predictions with a lot of feedback.
    Spark prunes any aggregates that are not used downstream.
    """
    feedback_type = col("feedback_type")
    value = col("feedback_value")
    metrics = {
        "rating": feedback_value_for_type(RATING),
        "score": feedback_score(feedback_type, value),
        "opinion": feedback_score(feedback_type, value, include_prices=False),
    }
    counted_types = (*VERDICT_RATINGS, ACTUAL_PRICE)
    return feedback.groupBy("prediction_id", *group_cols).agg(
        count("*").alias("feedback_count"),
        *(
            count_if(feedback_type == name).alias(f"{name}_count")
            for name in counted_types
        ),
        *(count(metric).alias(f"{name}_count") for name, metric in metrics.items()),
        *(F.sum(metric).alias(f"{name}_sum") for name, metric in metrics.items()),
    )


def compute_satisfaction_metrics(
    feedback: DataFrame, predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate verdict counts and star ratings by variant and the given feedback columns."""
    feedback_totals = join_feedback(
        aggregate_feedback(feedback, *group_cols), predictions, "variant"
    )
    sum_cols = ("feedback_count", *VERDICT_COUNTS, "rating_sum", "rating_count")
    return feedback_totals.groupBy("variant", *group_cols).agg(
        count("*").alias("n_predictions"),
        pooled_mean("rating_sum", "rating_count").alias("avg_rating"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def add_feedback_flag(
    predictions: DataFrame, feedback: DataFrame, keep_neighbours: bool = False
) -> DataFrame:
    """Add ``has_feedback`` to predictions. Ids are unique on both sides of the join.

    Joining on id shuffles consecutive requests across all partitions. ``keep_neighbours`` joins on
    id blocks instead, so a session's requests compress well and mostly share a partition.
    """
    ids_with_feedback = feedback.select(col("prediction_id").alias("id"))
    if keep_neighbours:
        block = shiftright("id", ID_BLOCK_BITS)
        ids_by_block = ids_with_feedback.groupBy(block.alias("block")).agg(
            collect_set("id").alias("answered")
        )
        flagged_predictions = (
            predictions.join(
                hint_shuffle_hash_if_large(ids_by_block), block == col("block"), "left"
            )
            .withColumn("has_feedback", array_contains("answered", col("id")))
            .drop("block", "answered")
        )
    else:
        feedback_flags = ids_with_feedback.distinct().withColumn(
            "has_feedback", lit(True)
        )
        flagged_predictions = predictions.join(feedback_flags, "id", "left")
    return flagged_predictions.fillna(False, ["has_feedback"])


def filter_ratings(feedback: DataFrame) -> DataFrame:
    """Return star-rating feedback without validating its values."""
    return feedback.where(col("feedback_type") == RATING)
