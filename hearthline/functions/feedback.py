"""Column expressions for classifying and scoring user feedback."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hearthline.functions.numbers import finite
from hearthline.functions.text import is_null_or_empty

RATING = "rating"
ACTUAL_PRICE = "actual_price"
COMMENT = "comment"

# Star rating assigned to each one-click verdict.
VERDICT_RATINGS = {"accurate": 5.0, "too_high": 2.0, "too_low": 2.0}


def feedback_value_for_type(feedback_type: str) -> Column:
    """Return the finite ``feedback_value`` where ``feedback_type`` matches exactly, else null."""
    return when(col("feedback_type") == feedback_type, finite("feedback_value"))


def feedback_score(
    feedback_type: Column, value: Column, include_prices: bool = True
) -> Column:
    """Return the score used in a variant's rating, or null for comments and unknown types.

    The promotion rules average reported prices together with star ratings. Pass
    ``include_prices=False`` to keep the score on the star-rating scale.
    """
    numeric_types = (RATING, ACTUAL_PRICE) if include_prices else (RATING,)
    score = when(feedback_type.isin(*numeric_types), finite(value))
    for verdict, rating in VERDICT_RATINGS.items():
        score = score.when(feedback_type == verdict, rating)
    return score


def infer_feedback_type(value: Column, text: Column) -> Column:
    """Infer the feedback type, preferring a price over a comment; null if neither is present."""
    return when(finite(value).isNotNull(), ACTUAL_PRICE).when(
        ~is_null_or_empty(text), COMMENT
    )
