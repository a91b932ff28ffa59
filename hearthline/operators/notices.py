"""Build one release notice per completed candidate test from the hourly decision log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    min_by,
    pmod,
    struct,
    unix_seconds,
    when,
)

from hearthline.functions import keys
from hearthline.functions.times import utc_date
from hearthline.operators.experiments import PROMOTE, ROLLBACK
from hearthline.operators.joins import lookup_join
from hearthline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_struct

NOTICE_SCHEMA = build_struct(
    candidate=STRING,
    as_of=TIMESTAMP,
    production=STRING,
    decision=STRING,
    reason=STRING,
    successor=STRING,
    candidate_requests=LONG,
    production_rating=DOUBLE,
    candidate_rating=DOUBLE,
    production_mae=DOUBLE,
    candidate_mae=DOUBLE,
    training_run_id=STRING,
)

# Training run ids combine the trigger and the UTC timestamp of the decision.
RUN_ID_FORMAT = "trigger_after_%s_%sT%02d:%02d:%02d"

# Reason codes for the promotion rules that end a test, keyed by rule number.
REASONS_BY_RULE = {
    2: "volume_only",
    3: "worse_rating",
    4: "better_rating",
    5: "better_mae",
    6: "test_expired",
}


def build_release_notices(decisions: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return each candidate's earliest promotion or rollback, with the successor variant."""
    actions = decisions.where(col("decision").isin(PROMOTE, ROLLBACK))
    earliest_actions = actions.groupBy("candidate").agg(
        min_by(struct("*"), "as_of").alias("action")
    )
    is_promotion = col("decision") == PROMOTE
    role = when(is_promotion, keys.PRODUCTION).otherwise(keys.CANDIDATE)
    # A deployment has few model versions, so collecting them into one array per role is safe.
    releases = bundles.groupBy("model_role").agg(
        collect_list(struct("model_version", "variant", "saved_ts")).alias("releases")
    )
    completed_tests = earliest_actions.select("action.*").withColumn("model_role", role)
    completed_tests = lookup_join(completed_tests, releases, ["model_role"])

    replaced_release = array_max(
        F.filter("releases", lambda release: release.variant == col("production"))
    )
    variant_prefix = keys.VARIANT_NAME % (keys.PRODUCTION, "")
    promoted_variant = concat(lit(variant_prefix), replaced_release.model_version + 1)
    fallback_releases = F.filter(
        "releases",
        lambda release: (release.variant != col("candidate"))
        & (release.saved_ts <= col("as_of")),
    )
    seconds_of_day = pmod(unix_seconds("as_of"), 86_400)
    time_parts = (
        floor(seconds_of_day / 3600),
        floor(seconds_of_day / 60) % 60,
        seconds_of_day % 60,
    )
    trigger = when(is_promotion, "promo").otherwise(ROLLBACK)
    decision_date = utc_date("as_of").cast(STRING)
    notice_cols = {
        "reason": coalesce(
            *(
                when(col("rule_no") == rule_no, reason)
                for rule_no, reason in REASONS_BY_RULE.items()
            )
        ),
        "successor": when(is_promotion, promoted_variant).otherwise(
            array_max(fallback_releases).variant
        ),
        "training_run_id": format_string(
            RUN_ID_FORMAT, trigger, decision_date, *time_parts
        ),
    }
    return completed_tests.withColumns(notice_cols).select(*NOTICE_SCHEMA.names)
