"""Experiment tracking for tables with the ``training_runs`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    col,
    concat,
    count,
    desc_nulls_last,
    get,
    inline,
    lit,
    struct,
    when,
)

from hearthline.functions.text import parse_decimal
from hearthline.operators.ranking import get_top_n_per_group
from hearthline.schemas import DOUBLE, LONG, STRING, build_struct

RUN_RECORD_SCHEMA = build_struct(
    run_id=LONG,
    kind=STRING,
    name=STRING,
    experiment_id=LONG,
    text_value=STRING,
    metric_value=DOUBLE,
)
RUN_RECORD_KEY = ("run_id", "kind", "name")


def build_run_records(runs: DataFrame) -> DataFrame:
    """Flatten each run into rows for its model type, each parameter and each numeric metric.

    Untuned parameters are prefixed with ``default_``. Failed runs still produce a model type row.
    """

    def explode_entries(kind: str, entries: Column | str) -> DataFrame:
        return runs.select("*", lit(kind).alias("kind"), inline(entries))

    name, value = col("name"), col("value")
    model_type_entry = struct(
        lit("model_type").alias("name"), col("model_type").alias("value")
    )
    is_tuned = array_contains("tuned_params.name", name).eqNullSafe(True)
    default_params = explode_entries("default", "all_params").where(~is_tuned)
    text_records = (
        explode_entries("run", array(model_type_entry))
        .unionByName(explode_entries("tuned", "tuned_params"))
        .unionByName(default_params.withColumn("name", concat(lit("default_"), name)))
        .withColumn("text_value", value)
    )
    metrics = explode_entries("metric", "metrics").withColumn(
        "metric_value", parse_decimal(value)
    )
    numeric_records = metrics.where(col("metric_value").isNotNull())
    return text_records.unionByName(numeric_records, allowMissingColumns=True).select(
        *RUN_RECORD_SCHEMA.names
    )


def select_best_runs(runs: DataFrame, metric: str = "r2") -> DataFrame:
    """Return each experiment's top two runs by ``metric``, breaking ties by earliest start.

    Runs without a numeric value for the metric are never selected.
    """
    metric_entry = get(F.filter("metrics", lambda entry: entry["name"] == metric), 0)
    scored_runs = runs.withColumn("text", metric_entry["value"])
    scored_runs = scored_runs.withColumn("score", parse_decimal(col("text")))
    run_counts = scored_runs.groupBy("experiment_id").agg(
        count("*").alias("n_runs"), count("score").alias("n_usable")
    )

    def value_at_rank(rank: int, column: str) -> Column:
        matches_rank = (col("position") == rank) & col("score").isNotNull()
        return F.max(when(matches_rank, col(column)))

    order_by = [desc_nulls_last("score"), asc("started_ts"), asc("run_id")]
    top_runs = (
        get_top_n_per_group(scored_runs, ["experiment_id"], order_by, 2)
        .groupBy("experiment_id")
        .agg(
            value_at_rank(1, "run_id").alias("best_run_id"),
            value_at_rank(1, "model_type").alias("best_model_type"),
            value_at_rank(1, "score").alias(f"best_{metric}"),
            value_at_rank(2, "model_type").alias("second_model_type"),
            value_at_rank(2, "score").alias(f"second_{metric}"),
        )
    )
    return run_counts.join(top_runs, "experiment_id")
