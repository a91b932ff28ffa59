"""Jobs that serve price predictions and replay logged requests through other models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from hearthline.functions.keys import ARMS, role_of_service
from hearthline.models.base import Model
from hearthline.models.registry import Registry
from hearthline.operators import scoring
from hearthline.operators.requests import (
    PREDICTION_FAILED,
    REQUIRED_FIELDS,
    TRAFFIC_SHARES,
    deduplicate_requests,
    route_by_hash,
    routing_key,
    parse_requests,
)
from hearthline.operators.snapshots import build_snapshots
from hearthline.schemas import (
    DOUBLE,
    LONG,
    PREDICTION_LOGS,
    STRING,
    TIMESTAMP,
    build_struct,
)
from hearthline.sources.files import join_path
from hearthline.sources.logs import append_predictions, log_table
from hearthline.sources.tables import DeliveryTable, compute_delivery_id, read_table
from hearthline.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

ANSWERS = build_struct(
    request_id=LONG, ts=TIMESTAMP, variant=STRING, prediction=DOUBLE, error_type=STRING
)


@dataclass(frozen=True)
class Deployment:
    """The deployed models and their request routing configuration.

    ``nonlinear`` holds the models for bundles without linear weights. If ``traffic_shares`` is
    set, sessions are split between model roles; otherwise the service that received a request
    determines its role.
    """

    bundles: DataFrame
    nonlinear: Mapping[str, Model] = field(default_factory=dict)
    traffic_shares: Mapping[str, float] | None = None

    @classmethod
    def of(
        cls, registry: Registry, traffic_shares: Mapping[str, float] | None = None
    ) -> "Deployment":
        """Create a deployment from a registry's active models."""
        return cls(registry.bundles(), registry.nonlinear_models(), traffic_shares)

    @classmethod
    def find(
        cls, spark: SparkSession, data_dir: str, store: str | None
    ) -> "Deployment":
        """Load a deployment from ``store`` if given, otherwise from the bundles in ``data_dir``."""
        if store is not None:
            return cls.of(Registry(spark, store))
        return cls(read_table(spark, data_dir, "model_bundles"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Parse requests and add the ``variant`` active at request time and its ``prediction``."""
        if self.traffic_shares:
            role = route_by_hash(routing_key("session_id"), self.traffic_shares)
        else:
            role = role_of_service("service")
        parsed = parse_requests(requests).withColumn("model_role", role)
        routed = scoring.with_active_variant(parsed, self.bundles, "ts")
        is_valid = col("error_type").isNull() & col("variant").isNotNull()

        nonlinear_variants = []
        if self.nonlinear:
            routed = materialize(routed)
            nonlinear_requests = routed.where(
                is_valid & col("variant").isin(list(self.nonlinear))
            )
            nonlinear_variants = [
                row.variant
                for row in nonlinear_requests.select("variant").distinct().collect()
            ]

        linear_requests = routed.where(
            ~(is_valid & col("variant").isin(nonlinear_variants))
        )
        scored = scoring.with_estimates(linear_requests, self.bundles).select(
            *routed.columns, "estimate"
        )
        for variant in nonlinear_variants:
            variant_requests = routed.where(is_valid & (col("variant") == variant))
            scored = scored.unionByName(
                self.nonlinear[variant].transform(variant_requests)
            )
        response_columns = {
            "prediction": when(is_valid, scoring.to_quoted_price()),
            "error_type": when(~is_valid, PREDICTION_FAILED),
        }
        return scored.withColumns(response_columns).drop("estimate", "bad_fields")


def open_response_table(spark: SparkSession, folder: str) -> DeliveryTable:
    """Return the table of all responses. Failed requests are stored only here, not in the logs."""
    return DeliveryTable(spark, join_path(folder, "answers"), ANSWERS, "request_id")


def serve_request_batch(
    requests: DataFrame, deployment: Deployment, folder: str, delivery_id: str | int
) -> None:
    """Score requests not seen in other deliveries; log the predictions and feature snapshots.

    Responses are written last. Until then the requests count as unprocessed, so a delivery
    that fails at any step can be safely retried.
    """
    spark = requests.sparkSession
    response_table = open_response_table(spark, folder)
    with scratch_scope(spark):
        new_requests = response_table.unseen(
            deduplicate_requests(requests), delivery_id
        )
        responses = materialize(deployment.answer(new_requests))
        total_count, failed_count = responses.agg(
            count("*"), count("error_type")
        ).first()
        log.info(
            "Delivery %s has %d new requests, of which %d failed",
            delivery_id,
            total_count,
            failed_count,
        )
        predictions = (
            responses.where(col("error_type").isNull())
            .withColumnsRenamed({"request_id": "id", "total_sqft": "sqft"})
            .to(PREDICTION_LOGS)
        )
        logged_predictions = append_predictions(predictions, folder, delivery_id)
        snapshots = build_snapshots(logged_predictions).withColumn(
            "id", col("prediction_id")
        )
        log_table(spark, folder, "feature_logs").append_new(snapshots)
        response_table.write(responses, delivery_id)


def serve_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Validate, score and log a batch of raw requests; return the response table."""
    requests = read_table(spark, data_dir, "prediction_requests")
    folder = resolve_output_folder(spark, output_dir, "logs")
    deployment = Deployment.find(spark, data_dir, store)
    serve_request_batch(
        requests, deployment, folder, compute_delivery_id(requests, "request_id")
    )
    return open_response_table(spark, folder).read()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw requests into typed columns and list each request's invalid fields."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return parse_requests(deduplicate_requests(requests, *REQUIRED_FIELDS))


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    key: str = "session_id",
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Assign requests to experiment arms by ``weights``; equal keys always get the same arm."""
    weights = weights or {ARMS[role]: share for role, share in TRAFFIC_SHARES.items()}
    requests = read_table(spark, data_dir, "prediction_requests")
    routed = requests.withColumn("arm", route_by_hash(routing_key(key), weights))
    return deduplicate_requests(routed, "session_id", "arm")


def route_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests through the router, scoring each with its role's latest model."""
    homes = scoring.select_logged_homes(
        read_table(spark, data_dir, "prediction_logs"), "ts"
    )
    routed = scoring.filter_scorable_homes(homes).withColumn(
        "model_role", route_by_hash(col("id"), TRAFFIC_SHARES)
    )
    scored = scoring.with_latest_estimates(
        routed, read_table(spark, data_dir, "model_bundles")
    )
    price = scoring.to_quoted_price().alias("prediction")
    return scored.select("id", "ts", "model_role", "variant", price)


def shadow_score_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score logged requests with each role's latest model before shifting traffic."""
    homes = scoring.select_logged_homes(read_table(spark, data_dir, "prediction_logs"))
    bundles = read_table(spark, data_dir, "model_bundles")
    for role, arm in ARMS.items():
        homes = scoring.with_role_estimates(homes, bundles, role).select(
            *homes.columns,
            scoring.to_quoted_price().alias(f"{arm}_price"),
            col("is_known").alias(f"{arm}_knows"),
        )
    return homes.select(
        "id",
        "production_price",
        "candidate_price",
        "production_knows",
        "candidate_knows",
    )
