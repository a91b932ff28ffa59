"""Tests for promotion rules, the resulting registry updates, and approximate reports."""

import math
import re
from collections import defaultdict

import pytest

from hearthline.functions.times import WEEK
from hearthline.models.registry import Registry
from hearthline.models.storage import load_model
from hearthline.operators.experiments import decide_promotion
from hearthline.operators.feedback import add_feedback_flag
from hearthline.plans import experiments
from hearthline.plans.experiments_sql import EXPERIMENT_HEALTH
from hearthline.plans.monitoring import approx_latency_percentiles
from hearthline.sources.frames import create_local_dataframe
from tests.support import (
    ago,
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    read_rows,
    run_sql,
    stopping_at,
    make_df,
    write_tables,
)

PRODUCTION = "price_check_BO3"
CANDIDATE = "price_check_CO7"

BUNDLES = [
    {
        "variant": f"price_check_{role}{version}",
        "model_role": role,
        "model_version": version,
        "saved_ts": ago(days=30),
        "data_columns": ["total_sqft", "bath", "bhk"],
        "weights": [0.1, 1.0, 1.0],
        "intercept": float(version),
    }
    for role, version in [("BO", 3), ("CO", 4), ("CO", 7)]
]


def _make_experiment_tables(
    n_requests=50, production=(), candidate=(), began=ago(hours=1), estimate=100.0
):
    """Build experiment tables, attaching each arm's (type, value) feedback to one prediction."""
    candidate_row = {
        "ts": ago(hours=1),
        "variant": CANDIDATE,
        "prediction_time_ms": 200.0,
    }
    predictions = [
        {**candidate_row, "id": n, "prediction": estimate}
        for n in range(1, n_requests + 1)
    ]
    predictions[-1]["ts"] = began
    production_row = {
        "variant": PRODUCTION,
        "prediction": 100.0,
        "prediction_time_ms": 250.0,
    }
    predictions.append({**production_row, "id": 0, "ts": ago(hours=0)})
    feedback_entries = [(0, *pair) for pair in production] + [
        (1, *pair) for pair in candidate
    ]
    columns = ("prediction_id", "feedback_type", "feedback_value")
    feedback = [
        {"id": n, "feedback_ts": ago(hours=0), **dict(zip(columns, entry))}
        for n, entry in enumerate(feedback_entries)
    ]
    return {
        "prediction_logs": predictions,
        "user_feedback": feedback,
        "model_bundles": BUNDLES,
    }


def _make_ratings(value, n=10):
    return [("rating", value)] * n


def _make_price_feedback(n):
    return [("actual_price", 110.0)] * n + [("comment", None)] * (10 - n)


@pytest.mark.parametrize(
    ("tables", "rule_no", "decision"),
    [
        (_make_experiment_tables(49), 1, "skip"),
        (_make_experiment_tables(50, began=ago(hours=24)), 1, "skip"),
        (_make_experiment_tables(99), 2, "skip"),
        (
            _make_experiment_tables(100, _make_ratings(5), _make_ratings(1, n=9)),
            2,
            "promote",
        ),
        (
            _make_experiment_tables(50, _make_ratings(5), _make_ratings(3.9)),
            3,
            "rollback",
        ),
        (
            _make_experiment_tables(50, _make_ratings(5), _make_price_feedback(0)),
            3,
            "rollback",
        ),
        (_make_experiment_tables(50, _make_ratings(5), _make_ratings(4)), 7, "skip"),
        (
            _make_experiment_tables(50, _make_ratings(4), _make_ratings(4.5)),
            4,
            "promote",
        ),
        (
            _make_experiment_tables(
                50, _make_price_feedback(5), _make_price_feedback(5), estimate=102.0
            ),
            5,
            "promote",
        ),
        (
            _make_experiment_tables(
                50, _make_price_feedback(5), _make_price_feedback(4), estimate=102.0
            ),
            7,
            "skip",
        ),
        (
            _make_experiment_tables(
                50, _make_price_feedback(5), _make_price_feedback(5), estimate=110.0
            ),
            7,
            "skip",
        ),
        (
            _make_experiment_tables(
                51, _make_ratings(4), _make_ratings(4), began=ago(days=8)
            ),
            6,
            "rollback",
        ),
        (
            _make_experiment_tables(
                51, _make_ratings(4), _make_ratings(4), began=ago(days=7, hours=23)
            ),
            7,
            "skip",
        ),
    ],
)
def test_first_matching_rule_determines_decision(spark, tables, rule_no, decision):
    dfs = [make_df(spark, name, rows) for name, rows in tables.items()]
    (row,) = collect_dicts(decide_promotion(*dfs, as_of=ago(hours=0)))
    assert (row["rule_no"], row["decision"]) == (rule_no, decision)


def _in_service(registry):
    return {
        row["variant"][-3:]: row["intercept"]
        for row in collect_dicts(registry.bundles())
    }


def test_promotion_is_idempotent_after_crash(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **_make_experiment_tables(100))
    store = str(tmp_path / "store")
    with stopping_at(Registry, "register"):
        experiments.evaluate_ab_test(spark, data_dir, store)
    for _ in range(2):
        (row,) = collect_dicts(experiments.evaluate_ab_test(spark, data_dir, store))
        assert (row["production"], row["decision"]) == (PRODUCTION, "promote")
    assert _in_service(Registry(spark, store)) == {
        "BO3": 3,
        "BO4": 7,
        "CO4": 4,
        "CO7": 7,
    }
    assert load_model(spark, f"{store}/best_model").intercept == 7
    (request,) = collect_dicts(spark.read.parquet(f"{store}/training_requests"))
    assert request["training_run_id"] == "trigger_after_promo_2024-01-31T00:00:00"


def test_rollback_restores_previous_candidate_idempotently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **_make_experiment_tables(50, _make_ratings(5), _make_ratings(1)),
    )
    registry = Registry(spark, str(tmp_path / "store"))
    for _ in range(2):
        experiments.evaluate_ab_test(spark, data_dir, registry.store)
    assert _in_service(registry) == {"BO3": 3, "CO4": 4}
    assert load_model(spark, f"{registry.store}/candidate_model").intercept == 4
    assert experiments.open_decision_log(registry).read().count() == 1
    assert registry.reserve("next").variant == "price_check_CO8"


def test_rolling_back_the_only_candidate_withdraws_it(spark, tmp_path):
    registry = Registry(spark, str(tmp_path)).adopt(
        make_df(spark, "model_bundles", BUNDLES)
    )
    for variant in (CANDIDATE, "price_check_CO4"):
        registry.roll_back(f"drop {variant}", variant)
    with pytest.raises(FileNotFoundError, match="withdrawn"):
        load_model(spark, str(tmp_path / "candidate_model"))


def test_drift_logs_warning_without_affecting_decision(spark, tmp_path, caplog):
    snapshots = [{"id": 1, "ts": ago(hours=1), "features": '{"bhk": 9}'}]
    data_dir = write_tables(
        tmp_path, feature_logs=snapshots, **_make_experiment_tables(10)
    )
    assert experiments.evaluate_ab_test(spark, data_dir).first().decision == "skip"
    assert "These features have drifted: bhk" in caplog.text


def test_publishes_one_notice_per_candidate_despite_conflicting_later_decisions(
    spark, tmp_path
):
    def make_decision_row(hours, rule_no, decision):
        return (
            ago(hours=hours),
            PRODUCTION,
            CANDIDATE,
            9,
            60,
            5,
            1,
            None,
            None,
            rule_no,
            decision,
        )

    log = [
        make_decision_row(9, 1, "skip"),
        make_decision_row(8, 3, "rollback"),
        make_decision_row(7, 4, "promote"),
    ]
    bundles = make_df(spark, "model_bundles", BUNDLES)
    for rows in (log, log[2:]):
        decisions = create_local_dataframe(spark, rows, experiments.DECISIONS)
        (notice,) = collect_dicts(
            experiments.publish_release_notices(decisions, bundles, str(tmp_path))
        )
        assert (notice["reason"], notice["successor"]) == (
            "worse_rating",
            "price_check_CO4",
        )
    (request,) = collect_dicts(spark.read.parquet(str(tmp_path / "training_requests")))
    assert request["training_run_id"] == "trigger_after_rollback_2024-01-30T16:00:00"


def test_slightly_better_composite_score_continues_testing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **_make_experiment_tables(50, _make_ratings(4.0), _make_ratings(4.2))
    )
    (row,) = collect_dicts(experiments.composite_decision(spark, data_dir))
    assert (row["production_score"], row["candidate_score"]) == pytest.approx(
        (0.845, 0.876)
    )
    assert row["decision"] == "continue_testing"


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions, feedback = (
        read_rows(data_dir, t) for t in ("prediction_logs", "user_feedback")
    )
    rated_ids = {
        row["prediction_id"] for row in feedback if row["feedback_type"] == "rating"
    }
    windows = collect_dicts(experiments.approx_rating_reach(spark, data_dir))
    assert sum(row["n_requests"] for row in windows) == 7 * len(predictions)
    for row in windows:
        matching = [p for p in predictions if p["variant"] == row["variant"]]
        matching = [
            p for p in matching if row["as_of"] - WEEK < p["ts"] <= row["as_of"]
        ]
        sessions = {p["session_id"] for p in matching} - {None}
        rating_sessions = {
            p["session_id"] for p in matching if p["id"] in rated_ids
        } - {None}
        assert row["n_requests"] == len(matching)
        assert row["approx_sessions"] == pytest.approx(len(sessions), rel=0.05)
        assert row["approx_rating_sessions"] == pytest.approx(
            len(rating_sessions), rel=0.05
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    latencies = defaultdict(list)
    for p in read_rows(data_dir, "prediction_logs"):
        if p["prediction_time_ms"] is not None and math.isfinite(
            p["prediction_time_ms"]
        ):
            for period in ("all", str(p["ts"].date())):
                latencies[p["variant"], period].append(p["prediction_time_ms"])
    rows = collect_dicts(approx_latency_percentiles(spark, data_dir))
    assert len(rows) == len(latencies)
    for row in rows:
        values = sorted(latencies[row["variant"], row["period"]])
        n = len(values)
        assert (row["n_values"], row["min_ms"], row["max_ms"]) == (
            n,
            values[0],
            values[-1],
        )
        for name, quantile in {"p95_ms": 0.95, "p99_ms": 0.99}.items():
            low = math.floor((quantile - 0.001) * n)
            high = math.ceil((quantile + 0.001) * n) + 1
            assert values[max(low, 1) - 1] <= row[name] <= values[min(high, n) - 1]


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_health_check_shuffles_narrow_rows_by_id_block(spark, awkward_dir):
    plan = get_physical_plan(experiments.experiment_health(spark, awkward_dir))
    shuffles = "\n".join(re.findall(r"\) Exchange\n(Input .*\nArguments: .*)", plan))
    assert "hashpartitioning(shiftright(id#" in shuffles
    assert not re.search(r"\b(ts|variant)#", shuffles)
    assert "Broadcast" not in plan and "SortMergeJoin" not in plan


def test_health_check_uses_broadcast_join_for_small_feedback_table(spark, awkward_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        experiments.experiment_health(spark, awkward_dir)
    )


def _make_edge_case_logs():
    """Build logs with null, duplicate and extreme IDs; sessions span ID blocks, days and arms."""
    ids = [
        None,
        None,
        -(2**63),
        -1025,
        -1024,
        -1,
        0,
        5,
        5,
        6,
        1023,
        1024,
        1029,
        2**63 - 1,
    ]
    sessions = ["a", "", None, "b", "c"]
    variants = [PRODUCTION, CANDIDATE, None]
    predictions = [
        {
            "id": n,
            "ts": ago(days=i % 2),
            "variant": variants[i % 3],
            "session_id": session,
        }
        for i, (n, session) in enumerate(zip(ids * 3, sessions * 9))
    ]
    rated_ids = [None, -(2**63), -1024, 5, 5, 7, 1024, 2**63 - 1]
    feedback = [{"prediction_id": n, "feedback_type": "rating"} for n in rated_ids]
    feedback += [
        {"prediction_id": 6, "feedback_type": feedback_type}
        for feedback_type in ("Rating", None)
    ]
    return predictions, feedback


@pytest.mark.parametrize("empty", [None, "prediction_logs", "user_feedback"])
def test_health_check_matches_sql_on_edge_case_and_empty_logs(spark, tmp_path, empty):
    logs = dict(zip(("prediction_logs", "user_feedback"), _make_edge_case_logs()))
    logs.pop(empty, None)
    data_dir = write_tables(tmp_path, **logs)
    health = experiments.experiment_health(spark, data_dir)
    assert_same_rows(health, run_sql(EXPERIMENT_HEALTH, data_dir))


def test_block_partitioned_join_matches_default_join(spark):
    predictions, feedback = _make_edge_case_logs()
    logs = make_df(spark, "prediction_logs", predictions), make_df(
        spark, "user_feedback", feedback
    )
    assert_same_rows(
        add_feedback_flag(*logs, keep_neighbours=True), add_feedback_flag(*logs)
    )
