"""Tests for drift detection thresholds and window boundaries."""

import json

import pytest

from hearthline.plans.drift import drift_report, monitor_drift
from tests.support import AS_OF, ago, collect_dicts, write_tables


def _write_feature_logs(data_dir, *snapshots):
    rows = [
        {"id": n, "ts": ts, "features": json.dumps(f)}
        for n, (ts, f) in enumerate(snapshots)
    ]
    return write_tables(data_dir, feature_logs=rows)


@pytest.mark.parametrize(
    ("before", "now", "action", "reason"),
    [
        ({"bhk": 100}, {"bhk": 120}, "none", "no_significant_drift"),
        ({"bhk": 100}, {"bhk": 121}, "alert_only", "drift_in_bhk"),
        ({"bhk": 0, "bath": -1}, {"bhk": 5, "bath": 5}, "none", "no_significant_drift"),
        ({}, {"bhk": 5}, "none", "no_significant_drift"),
        (
            {"bhk": 1, "bath": 9},
            {"bhk": 5, "bath": 5},
            "trigger_retraining",
            "significant_drift_in_2_features",
        ),
    ],
)
def test_drift_thresholds_determine_action(
    spark, tmp_path, before, now, action, reason
):
    (row,) = collect_dicts(
        monitor_drift(
            spark, _write_feature_logs(tmp_path, (ago(days=90), before), (AS_OF, now))
        )
    )
    assert (row["action"], row["reason"]) == (action, reason)


def test_excludes_row_on_window_boundary_and_falls_back_to_baseline(spark, tmp_path):
    current_features = {"total_sqft": 1500, "bhk": 2.1, "prediction": 89.8}
    data_dir = _write_feature_logs(
        tmp_path, (ago(days=7), {"bhk": 50}), (AS_OF, current_features)
    )
    rows = {row["feature"]: row for row in collect_dicts(drift_report(spark, data_dir))}
    assert (rows["bhk"]["reference_rows"], rows["bhk"]["current_rows"]) == (5, 1)
    assert rows["bhk"]["drift_percentage"] == pytest.approx(25)
    assert rows["bath"]["drift_percentage"] is None and rows["bath"]["overall_drift"]


def test_empty_current_window_reports_no_current_data(spark, tmp_path):
    data_dir = _write_feature_logs(
        tmp_path / "data", (ago(days=-1), {"bhk": 50}), (None, {"bhk": 50})
    )
    assert drift_report(spark, data_dir, str(tmp_path)).count() == 0
    (report,) = json.loads((tmp_path / "drift.json").read_text())["rows"]
    assert report["status"] == "no_current_data"
    assert (
        collect_dicts(monitor_drift(spark, data_dir))[0]["reason"]
        == "drift_check_failed"
    )
