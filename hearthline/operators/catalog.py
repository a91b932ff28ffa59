"""Dataset and model versions across deployments, derived from object store listings.

Every operator aggregates the listing per project before joining back to it, so data skew from
a project with many objects does not cause a bottleneck.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from hearthline.functions import keys
from hearthline.functions.keys import CANDIDATE, PRODUCTION
from hearthline.functions.times import timestamp_literal
from hearthline.operators.columns import with_columns_once
from hearthline.operators.documents import with_validated_json_fields
from hearthline.operators.experiments import PROMOTE, ROLLBACK, SKIP
from hearthline.operators.joins import lookup_join
from hearthline.schemas import DOUBLE, LONG, STRING, build_struct

# Schema of the fields read from each of a model's two report files.
REPORT_FIELDS = {
    keys.METADATA_FILE: build_struct(
        model_type=STRING, test_score=DOUBLE, data_rows=LONG, dataset_version=LONG
    ),
    keys.VALIDATION_FILE: build_struct(rmse=DOUBLE, mae=DOUBLE, r2=DOUBLE),
}

# Metrics used to make a deployment decision.
REPORTED_METRICS = ("production_mae", "candidate_mae", "production_r2", "candidate_r2")


def with_model_version(objects: DataFrame) -> DataFrame:
    """Add ``model_role`` and ``model_version`` (null if absent), parsed from the object key."""
    role = keys.extract_role("object_key")
    version = keys.extract_version("object_key", keys.MODEL_PATTERN)
    return with_columns_once(objects, {"model_role": role, "model_version": version})


def _version_for_role(role: str) -> Column:
    return when(col("model_role") == role, col("model_version"))


def versions_by_role(objects: DataFrame) -> DataFrame:
    """Return the latest and next version per project and role, even for projects with no models."""

    def role_summary(role: str) -> Column:
        return struct(
            lit(role).alias("model_role"),
            count(_version_for_role(role)).alias("n_versions"),
            keys.version_or_default(F.max(_version_for_role(role))).alias(
                "latest_version"
            ),
        )

    versions = with_model_version(objects).select(
        "project", "model_role", "model_version"
    )
    projects = versions.distinct().groupBy("project")
    roles = projects.agg(array(*map(role_summary, keys.ARMS)).alias("roles"))
    return roles.select("project", inline("roles")).select(
        "project",
        "model_role",
        (col("n_versions") > 0).alias("has_model"),
        "n_versions",
        "latest_version",
        (col("latest_version") + 1).alias("next_version"),
        keys.model_prefix("model_role", "latest_version").alias("latest_prefix"),
    )


def plan_training(objects: DataFrame) -> DataFrame:
    """Return the input dataset and output model version for each project's next training run.

    Raw data takes precedence over processed data of any version. A project's first model goes
    straight to production, and later ones start as candidates.
    """
    key = col("object_key")

    def latest_dataset(tier: str) -> Column:
        version = col(tier)
        ranked = struct(
            (-version).alias("rank"), key.alias("key"), version.alias("version")
        )
        return F.min(when(version.isNotNull(), ranked))

    tier_versions = {
        "raw": keys.extract_version(key, keys.RAW_DATASET_PATTERN),
        "processed": keys.extract_version(key, keys.PROCESSED_DATASET_PATTERN),
    }
    dataset = coalesce(*map(latest_dataset, tier_versions))
    projects = (
        with_columns_once(with_model_version(objects), tier_versions)
        .groupBy("project")
        .agg(
            dataset.alias("dataset"),
            bool_or(key == keys.LEGACY_RAW_KEY).alias("has_legacy"),
            *(
                F.max(_version_for_role(role)).alias(arm)
                for role, arm in keys.ARMS.items()
            ),
        )
    )
    status = when(col("dataset").isNotNull(), "found").when(col("has_legacy"), "legacy")
    dataset_version = keys.version_or_default("dataset.version")
    has_production = col("production").isNotNull()
    role = when(has_production, CANDIDATE).otherwise(PRODUCTION)
    version = keys.version_or_default(when(has_production, col("candidate"))) + 1
    return projects.select(
        "project",
        dataset_version.alias("dataset_version"),
        coalesce("dataset.key", lit(keys.RAW_KEY % keys.DEFAULT_VERSION)).alias(
            "dataset_key"
        ),
        status.otherwise("missing").alias("data_status"),
        format_string(keys.PROCESSED_KEY, dataset_version).alias("processed_key"),
        role.alias("model_role"),
        version.alias("model_version"),
        keys.model_prefix(role, version).alias("model_prefix"),
    )


def latest_candidates(objects: DataFrame) -> DataFrame:
    """Return the latest ``candidate_version`` and next ``production_version`` per project.

    Projects without a candidate are omitted.
    """
    projects = with_model_version(objects).groupBy("project")
    return projects.agg(
        F.max(_version_for_role(CANDIDATE)).alias("candidate_version"),
        (keys.version_or_default(F.max(_version_for_role(PRODUCTION))) + 1).alias(
            "production_version"
        ),
    ).dropna(subset="candidate_version")


def flag_candidate_files(objects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``candidates`` on project and add the ``is_candidate_file`` flag."""
    prefix = keys.model_prefix(lit(CANDIDATE), "candidate_version")
    has_prefix = col("candidate_version").isNotNull() & col("object_key").startswith(
        prefix
    )
    return lookup_join(objects, candidates, ["project"]).withColumn(
        "is_candidate_file", has_prefix
    )


def with_promoted_copies(
    objects: DataFrame, candidates: DataFrame, as_of: datetime
) -> DataFrame:
    """Add production copies of candidate files to the listing without overwriting existing ones."""
    target_prefix = keys.model_prefix(lit(PRODUCTION), "production_version")
    candidate_files = flag_candidate_files(objects, candidates).where(
        "is_candidate_file"
    )
    copies = candidate_files.select(
        "project",
        concat(target_prefix, keys.extract_model_file("object_key")).alias(
            "object_key"
        ),
        "size_bytes",
        timestamp_literal(as_of).alias("modified_ts"),
        "body",
        col("object_key").alias("copied_from"),
    )
    production = objects.where(keys.extract_role("object_key") == PRODUCTION)
    new_copies = copies.join(production, ["project", "object_key"], "left_anti")
    return objects.unionByName(new_copies, allowMissingColumns=True)


def summarize_rollback(
    removed: DataFrame, remaining: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Summarize removed objects and the new latest candidate for each project with a candidate."""
    removed_stats = removed.groupBy("project").agg(
        count("*").alias("removed_objects"), F.sum("size_bytes").alias("removed_bytes")
    )
    remaining_stats = (
        with_model_version(remaining)
        .groupBy("project")
        .agg(
            F.max(_version_for_role(CANDIDATE)).alias("current_version"),
            count("*").alias("remaining_objects"),
        )
    )
    return (
        candidates.select("project", col("candidate_version").alias("removed_version"))
        .join(removed_stats, "project", "left")
        .join(remaining_stats, "project", "left")
        .fillna(0, ["removed_objects", "removed_bytes", "remaining_objects"])
    )


def model_reports(objects: DataFrame) -> DataFrame:
    """Return one row per model version with its report fields and malformed report count."""
    version_cols = ["project", "model_role", "model_version"]
    file_name = keys.extract_model_file("object_key")
    payload = struct("object_key", "body")
    documents = array(
        *(F.min(when(file_name == name, payload)) for name in REPORT_FIELDS)
    )
    reports = (
        with_model_version(objects)
        .where(col("model_version").isNotNull())
        .groupBy(*version_cols)
        .agg(count("*").alias("n_objects"), documents.alias("documents"))
        .withColumn("broken_reports", lit(0))
    )
    for index, schema in enumerate(REPORT_FIELDS.values()):
        document = col("documents")[index]
        is_malformed = (document.isNotNull() & ~col("is_record")).cast("int")
        reports = with_validated_json_fields(
            reports.withColumn("body", document["body"]), "body", schema
        )
        reports = reports.withColumn(
            "broken_reports", col("broken_reports") + is_malformed
        )
    field_names = [name for schema in REPORT_FIELDS.values() for name in schema.names]
    return reports.select(*version_cols, "n_objects", *field_names, "broken_reports")


def highest_versions(objects: DataFrame) -> DataFrame:
    """Return each project's highest ``production`` and ``candidate`` versions and ``n_objects``."""
    versions = (
        F.max(_version_for_role(role)).alias(arm) for role, arm in keys.ARMS.items()
    )
    projects = with_model_version(objects).groupBy("project")
    return projects.agg(*versions, count("*").alias("n_objects"))


def decide_from_reports(
    objects: DataFrame, max_r2_loss: float = 0.05, promote_mae_ratio: float = 0.9
) -> DataFrame:
    """Return a ``decision`` per project with models, using each role's latest validation report.

    Roll back the candidate if its relative R-squared loss exceeds ``max_r2_loss``. Otherwise,
    promote it if its MAE is below ``promote_mae_ratio`` times the production MAE. A null metric
    or an MAE of exactly 0 never triggers a rule.
    """
    metrics = struct("mae", "r2")
    latest = (
        max_by(metrics, _version_for_role(role)).alias(arm)
        for role, arm in keys.ARMS.items()
    )
    r2 = col("production.r2")
    mae = col("candidate.mae")
    decision = (
        when(r2 - col("candidate.r2") > max_r2_loss * F.abs(r2), ROLLBACK)
        .when((mae != 0) & (mae < promote_mae_ratio * col("production.mae")), PROMOTE)
        .otherwise(SKIP)
    )
    metric_cols = (col(name.replace("_", ".")).alias(name) for name in REPORTED_METRICS)
    projects = model_reports(objects).groupBy("project").agg(*latest)
    return projects.select("project", decision.alias("decision"), *metric_cols)
