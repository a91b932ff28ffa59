"""Experiment tracking jobs for past training runs."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.runs import (
    RUN_RECORD_KEY,
    RUN_RECORD_SCHEMA,
    select_best_runs,
    build_run_records,
)
from hearthline.sources.files import join_path
from hearthline.sources.tables import KeyedTable, read_table
from hearthline.sources.workspace import resolve_output_folder


def open_run_table(spark: SparkSession, tracking_dir: str) -> KeyedTable:
    """Return the table of run records in ``tracking_dir``."""
    return KeyedTable(
        spark, join_path(tracking_dir, "runs"), RUN_RECORD_SCHEMA, RUN_RECORD_KEY
    )


def record_runs(runs: DataFrame, tracking_dir: str) -> None:
    """Append records for the given runs to the run table, skipping any that already exist."""
    open_run_table(runs.sparkSession, tracking_dir).append_new(build_run_records(runs))


def flatten_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each training run as model type, parameter and metric rows; return the run table."""
    folder = resolve_output_folder(spark, output_dir, "runs")
    record_runs(read_table(spark, data_dir, "training_runs"), folder)
    return open_run_table(spark, folder).read()


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and second-best run per experiment, ranked by holdout R-squared."""
    return select_best_runs(read_table(spark, data_dir, "training_runs"))
