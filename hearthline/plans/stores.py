"""Jobs that manage model versions across deployments using their object store listings.

Promotion and rollback first record each project's target version in an audit log, keyed by the
run's ``as_of``. Retries read that entry back, so they target the same versions even when given
the listing produced by the first attempt.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, every, lit, zeroifnull

from hearthline.functions import keys
from hearthline.functions.times import DEFAULT_AS_OF, format_utc_compact
from hearthline.operators import catalog
from hearthline.operators.experiments import PROMOTE, ROLLBACK, SKIP
from hearthline.schemas import DOUBLE, BOOLEAN, LONG, STRING, build_struct
from hearthline.sources.files import join_path, written_once
from hearthline.sources.tables import KeyedTable, read_table, get_table_path
from hearthline.sources.workspace import materialize, resolve_output_folder

PROMOTIONS = build_struct(
    run=STRING,
    project=STRING,
    candidate_version=LONG,
    production_version=LONG,
    copied_objects=LONG,
)
ROLLBACKS = build_struct(run=STRING, project=STRING, candidate_version=LONG)
REMOVED_OBJECTS = build_struct(
    run=STRING, project=STRING, object_key=STRING, size_bytes=LONG
)
DECISIONS = build_struct(
    run=STRING,
    project=STRING,
    production_version=LONG,
    candidate_version=LONG,
    decision=STRING,
    **dict.fromkeys(catalog.REPORTED_METRICS, DOUBLE),
    retrain=BOOLEAN,
)
CHANGED_OBJECTS = build_struct(
    run=STRING, project=STRING, object_key=STRING, decision=STRING
)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and next production and candidate versions for each store."""
    return catalog.versions_by_role(read_table(spark, data_dir, "stored_objects"))


def plan_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's training dataset, whether it exists, and the model version to write."""
    return catalog.plan_training(read_table(spark, data_dir, "stored_objects"))


def collect_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored metadata and validation reports of all model versions into one table."""
    return catalog.model_reports(read_table(spark, data_dir, "stored_objects"))


def _record_audit_entries(
    audit_log: KeyedTable, rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Append rows to the audit log without overwriting existing keys; return this run's entries."""
    run_id = format_utc_compact(as_of)
    audit_log.append_new(rows.withColumn("run", lit(run_id)))
    return audit_log.read().where(F.col("run") == run_id).drop("run")


def _write_listing(
    listing: DataFrame, folder: str, operation: str, as_of: datetime
) -> DataFrame:
    """Write the listing to a per-run folder that can be used as the next run's ``data_dir``."""
    spark = listing.sparkSession
    path = get_table_path(
        join_path(folder, f"{operation}-{format_utc_compact(as_of)}"), "stored_objects"
    )
    with written_once(spark, path) as staging_path:
        listing.write.parquet(staging_path)
    return spark.read.schema(listing.schema).parquet(path)


def promote_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Copy each store's latest candidate to its next production version; return the listing."""
    objects = read_table(spark, data_dir, "stored_objects")
    folder = resolve_output_folder(spark, output_dir, "stores")
    audit_log = KeyedTable(
        spark, join_path(folder, "promotions"), PROMOTIONS, ["run", "project"]
    )
    flagged = catalog.flag_candidate_files(objects, catalog.latest_candidates(objects))
    version_groups = flagged.groupBy(
        "project", "candidate_version", "production_version"
    )
    plan = version_groups.agg(count_if("is_candidate_file").alias("copied_objects"))
    candidates = _record_audit_entries(
        audit_log, plan.where("copied_objects > 0"), as_of
    )
    updated_listing = catalog.with_promoted_copies(objects, candidates, as_of)
    return _write_listing(updated_listing, folder, "promoted", as_of)


def rollback_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Remove each store's latest candidate from the listing and return a rollback summary."""
    objects = read_table(spark, data_dir, "stored_objects")
    folder = resolve_output_folder(spark, output_dir, "stores")
    audit_log = KeyedTable(
        spark, join_path(folder, "rollbacks"), ROLLBACKS, ["run", "project"]
    )
    candidates = _record_audit_entries(
        audit_log, catalog.latest_candidates(objects), as_of
    )

    flagged = catalog.flag_candidate_files(objects, candidates)
    removal_log = KeyedTable(
        spark,
        join_path(folder, "removed_objects"),
        REMOVED_OBJECTS,
        ["run", "project", "object_key"],
    )
    removed_objects = _record_audit_entries(
        removal_log, flagged.where("is_candidate_file"), as_of
    )
    retained_objects = flagged.where(~F.col("is_candidate_file")).select(
        *objects.columns
    )
    updated_listing = _write_listing(retained_objects, folder, "rolled-back", as_of)
    return catalog.summarize_rollback(removed_objects, updated_listing, candidates)


def _build_deployment_plan(objects: DataFrame, decisions: DataFrame) -> DataFrame:
    """Validate decisions and return each project's versions and decision in audit log format."""
    decisions = materialize(decisions)
    is_known_decision = coalesce(
        F.col("decision").isin(PROMOTE, ROLLBACK, SKIP), lit(False)
    )
    is_valid = ((count("*") == 1) & every(is_known_decision)).alias("is_clear")
    if (
        invalid_row := decisions.groupBy("project")
        .agg(is_valid)
        .where("NOT is_clear")
        .first()
    ):
        raise ValueError(
            f"{invalid_row.project} needs one decision: {PROMOTE}, {ROLLBACK} or {SKIP}"
        )
    metric_columns = {
        name: F.col(name) if name in decisions.columns else lit(None)
        for name in catalog.REPORTED_METRICS
    }
    project_decisions = decisions.select(
        "project",
        "decision",
        *(col.alias(name) for name, col in metric_columns.items()),
    )
    versions = catalog.highest_versions(objects).withColumnsRenamed(
        {arm: f"{arm}_version" for arm in keys.ARMS.values()}
    )
    plan = versions.join(project_decisions, "project", "left").fillna(
        SKIP, ["decision"]
    )
    return plan.withColumn("retrain", F.col("decision") != SKIP)


def apply_decisions(
    objects: DataFrame,
    decisions: DataFrame,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Promote, roll back or skip each project based on its (``project``, ``decision``) row.

    Projects without a row are skipped. Decisions and the copied or removed object keys are
    recorded in audit logs, and the updated listing for all projects is written as one table.
    Returns the outcome for each project.
    """
    spark = objects.sparkSession
    decision = F.col("decision")
    audit_log = KeyedTable(
        spark, join_path(folder, "deployment_decisions"), DECISIONS, ["run", "project"]
    )
    plan = _record_audit_entries(
        audit_log, _build_deployment_plan(objects, decisions), as_of
    )
    next_production = keys.version_or_default("production_version") + 1
    actions = plan.where(decision != SKIP).select(
        "project",
        decision,
        "candidate_version",
        next_production.alias("production_version"),
    )

    flagged = catalog.flag_candidate_files(objects, actions)
    change_log = KeyedTable(
        spark,
        join_path(folder, "changed_objects"),
        CHANGED_OBJECTS,
        ["run", "project", "object_key"],
    )
    changed_objects = _record_audit_entries(
        change_log, flagged.where("is_candidate_file"), as_of
    )
    retained_objects = flagged.where(
        ~(F.col("is_candidate_file") & (decision == ROLLBACK))
    )
    promotions = actions.where(decision == PROMOTE)
    updated_listing = catalog.with_promoted_copies(
        retained_objects.select(*objects.columns), promotions, as_of
    )
    updated_versions = catalog.highest_versions(
        _write_listing(updated_listing, folder, "decided", as_of)
    )

    outcomes = plan.join(changed_objects.groupBy("project").count(), "project", "left")
    return outcomes.join(updated_versions, "project", "left").select(
        "project",
        "production_version",
        "candidate_version",
        decision,
        zeroifnull("count").alias("changed_objects"),
        zeroifnull("n_objects").alias("n_objects"),
        F.col("production").alias("current_production"),
        F.col("candidate").alias("current_candidate"),
        "retrain",
    )


def apply_deployment_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    decisions_path: str | None = None,
) -> DataFrame:
    """Promote or roll back each store based on its validation reports; flag those to retrain.

    A Parquet table of ``project`` and ``decision`` at ``decisions_path`` overrides the reports.
    """
    objects = read_table(spark, data_dir, "stored_objects")
    if decisions_path is None:
        decisions = catalog.decide_from_reports(objects)
    else:
        decisions = spark.read.parquet(decisions_path)
    return apply_decisions(
        objects, decisions, resolve_output_folder(spark, output_dir, "stores"), as_of
    )
