"""Test the output and idempotency of model serving and feedback ingestion."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearthline.functions.times import WEEK
from hearthline.models.registry import Registry
from hearthline.operators.requests import parse_requests
from hearthline.plans import feedback, serving
from hearthline.plans.training import generate_candidate
from hearthline.sources.tables import DeliveryTable, read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    AS_OF,
    collect_dicts,
    collect_mapping,
    read_rows,
    stopping_at,
    make_df,
    write_tables,
)


def _assert_twenty_percent_selected(groups):
    for assignments in (group for group in groups.values() if len(group) >= 100):
        assert abs(sum(assignments.values()) / len(assignments) - 0.2) <= 2 / math.sqrt(
            len(assignments)
        )


def test_random_forest_candidate_serves_from_registration_time(
    spark, awkward_dir, tmp_path
):
    store = str(tmp_path)
    registered_at = AS_OF - 3 * WEEK
    assert (
        generate_candidate(spark, awkward_dir, store, registered_at).first()[1]
        == "random_forest"
    )
    responses_df = serving.serve_predictions(spark, awkward_dir, store=store)
    forest_responses_df = responses_df.where(
        "variant = 'price_check_CO12' AND error_type IS NULL"
    )

    requests_df = parse_requests(
        read_table(spark, awkward_dir, "prediction_requests").distinct()
    )
    valid_df = requests_df.where(
        "error_type IS NULL AND lower(service) LIKE '%candidate%'"
    )
    scored_df = Registry(spark, store).load("price_check_CO12")[0].transform(valid_df)
    expected = collect_mapping(scored_df, "request_id", "estimate")
    assert responses_df.count() == requests_df.count() and expected
    assert collect_mapping(
        forest_responses_df, "request_id", "prediction"
    ) == pytest.approx(expected, abs=0.0051)


def test_assignment_is_sticky_and_routes_twenty_percent_to_candidate(
    spark, sample_dir, tmp_path
):
    requests = read_rows(sample_dir, "prediction_requests")
    arms = collect_mapping(
        serving.assign_variants(spark, sample_dir), "request_id", "arm"
    )
    groups = defaultdict(dict)
    for row in requests:
        key = row["request_id"] if row["session_id"] is None else row["session_id"]
        is_candidate = arms[row["request_id"]] == "candidate"
        for group in ("all", row["ts"].date(), row["service"]):
            assert groups[group].setdefault(key, is_candidate) == is_candidate
    _assert_twenty_percent_selected(groups)
    assert (
        len({arms[row["request_id"]] for row in requests if row["session_id"] is None})
        == 2
    )

    subset_dir = write_tables(tmp_path, prediction_requests=requests[::-7])
    subset_arms = collect_mapping(
        serving.assign_variants(spark, subset_dir), "request_id", "arm"
    )
    assert subset_arms.items() <= arms.items()
    weighted_df = serving.assign_variants(
        spark, subset_dir, "user_ip", {"a": 1, "b": 0, "c": 3}
    )
    assert {row["arm"] for row in collect_dicts(weighted_df)} == {"a", "c"}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_routed_requests_use_latest_model_for_role(spark, request, data):
    data_dir = request.getfixturevalue(data)
    bundles = sorted(
        read_rows(data_dir, "model_bundles"), key=lambda row: row["model_version"]
    )
    latest_by_role = {bundle["model_role"]: bundle for bundle in bundles}
    routed = {
        row["id"]: row
        for row in collect_dicts(serving.route_and_score(spark, data_dir))
    }
    groups = defaultdict(dict)
    for log_row in read_rows(data_dir, "prediction_logs"):
        numeric_features = log_row["sqft"], log_row["bath"], log_row["bhk"]
        if None in (*numeric_features, log_row["location"]) or not math.isfinite(
            log_row["sqft"]
        ):
            assert log_row["id"] not in routed
            continue
        row = routed[log_row["id"]]
        bundle = latest_by_role[row["model_role"]]
        location_weights = dict(
            zip(bundle["data_columns"][:2:-1], bundle["weights"][:2:-1])
        )
        estimate = bundle["intercept"] + sum(
            w * x for w, x in zip(bundle["weights"], numeric_features)
        )
        estimate += location_weights.get(log_row["location"].lower(), 0)
        assert (row["variant"], row["prediction"]) == (
            bundle["variant"],
            round(estimate, 2),
        )
        for group in ("all", log_row["ts"].date(), log_row["variant"]):
            groups[group][log_row["id"]] = row["model_role"] == "CO"
    _assert_twenty_percent_selected(groups)


def test_feedback_is_stored_backed_up_and_counted_exactly_once(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    log_dir = str(tmp_path / "logs")
    tables["feedback_requests"] = tables["feedback_requests"][:200]
    feedback.record_feedback(
        spark, write_tables(tmp_path / "earlier", **tables), log_dir
    )
    with stopping_at(DeliveryTable, "write", call=2):
        feedback.record_feedback(spark, awkward_dir, log_dir)
    for _ in range(2):
        receipts = collect_dicts(
            feedback.record_feedback(spark, awkward_dir, log_dir), "request_id"
        )

    recorded_ids = [
        row["request_id"] for row in receipts if row["status"] == "recorded"
    ]
    orphan_ids = [row["request_id"] for row in receipts if row["status"] == "orphan"]
    stored_rows = collect_dicts(read_table(spark, log_dir, "user_feedback"), "id")
    assert [row["id"] for row in stored_rows] == recorded_ids and len(receipts) == 300
    backup_files = (tmp_path / "logs/backup/feedback").rglob("*.json")
    error_flags = [
        "db_error" in json.loads(line)
        for p in backup_files
        for line in p.read_text().splitlines()
    ]
    assert (error_flags.count(False), error_flags.count(True)) == (
        len(recorded_ids),
        len(orphan_ids),
    ) and orphan_ids
    assert feedback.read_accepted_totals(spark, log_dir).agg(F.sum("total")).first()[
        0
    ] == len(error_flags)
