"""Test job outputs against hand-calculated results for a small sample deployment.

The four training listings cost 10,000, 5,000, 10,000 and 10,000 rupees per square foot. The
production model predicts 110, 110, 300 and 300 lakhs; the candidate predicts 50, 50, 150 and 150.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from hearthline.cli import discover_jobs
from tests.support import AS_OF, ago, collect_dicts, write_tables

BO = "price_check_BO1"
CO = "price_check_CO2"
TODAY = date(2024, 1, 30)
LAST_WEEK = ago(days=8)
RECENT = ago(hours=1)
MINUTE_AGO = ago(minutes=1)


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_snapshot_json(bhk):
    return json.dumps(
        {"total_sqft": 1000, "bhk": bhk, "bath": 2, "prediction": 0, "location": "A"}
    )


TABLES = {
    # Valid prices in location "a" are 40, 50, 60 and 150: mean 75, standard deviation 43.9.
    "raw_listings": _rows(
        "listing_id location size total_sqft bath price note",
        (1, "a", "2 BHK", "1000", 2, 50, "N/A"),
        (2, "a", "Studio", "1000", 2, 50, "x"),
        (3, "a", "2 BHK", "9 acres", 2, 50, "x"),
        (4, "a", "1 BHK", "1000", 2, 50, "x"),
        *(
            (price, "a", "2 BHK", "900 - 1100", 2, price, "x")
            for price in (40, 50, 60, 150)
        ),
    ),
    "training_listings": _rows(
        "listing_id location total_sqft bath price bhk",
        (1, "A", 1000, 2, 100, 2),
        (2, "A", 1000, 2, 50, 2),
        (3, "b", 3000, 2, 300, 4),
        (4, "other", 3000, 2, 300, 4),
    ),
    "model_bundles": _rows(
        "variant model_role model_version saved_ts data_columns weights intercept",
        (
            BO,
            "BO",
            1,
            ago(days=30),
            ["total_sqft", "bath", "bhk", "a"],
            [0.1, 0, 0, 10],
            0,
        ),
        (CO, "CO", 2, RECENT, ["total_sqft", "bath", "bhk"], [0.05, 0, 0], 0),
    ),
    "prediction_logs": _rows(
        "id ts variant location sqft bhk bath prediction prediction_time_ms session_id",
        (1, ago(hours=2), BO, "A", 1000, 2, 2, 110, 10, "s"),
        (2, RECENT, BO, "Nowhere", 4000, 4, 0, 400, 30, "t"),
        (3, RECENT, CO, None, None, 3, 3, None, None, None),
    ),
    "user_feedback": _rows(
        "id prediction_id feedback_type feedback_value feedback_ts",
        *((n, 1, "actual_price", 120, RECENT) for n in range(5)),
        *((5 + n, 1, "rating", rating, RECENT) for n, rating in enumerate([4, 5, 3])),
        (8, 2, "too_high", None, RECENT),
        (9, 1, "rating", 2, ago(days=2)),
    ),
    "feature_logs": _rows(
        "id ts features",
        (1, LAST_WEEK, _make_snapshot_json(2)),
        (2, AS_OF, _make_snapshot_json(3)),
    ),
    "prediction_requests": _rows(
        "request_id ts service total_sqft location bhk bath",
        *[(1, RECENT, "web", "1000", "a", "2", "2")] * 2,
        (2, RECENT, "web", "1000", "a", "2.5", "2"),
    ),
    "feedback_requests": _rows(
        "request_id ts service prediction_id feedback_type feedback_value feedback_text session_id",
        *[(1, RECENT, "web", None, "rating", 4, None, "s")] * 2,
        (2, RECENT, "web", 1, None, 0, "and text", None),
        (3, RECENT, "web", 1, "", None, " ", None),
        (4, RECENT, "web", 1, None, None, None, None),
    ),
    "metric_samples": _rows(
        "instance variant metric label ts value",
        ("i", "v", "system_cpu_percent", "", ago(seconds=50), 90),
        ("i", "v", "system_cpu_percent", "", ago(seconds=40), 30),
        ("j", "v", "system_cpu_percent", "", ago(seconds=40), 10),
        ("i", "v", "predictions_total", "predict", ago(seconds=50), 100),
        ("i", "v", "predictions_total", "predict", ago(seconds=40), 60),
        ("i", "v", "prediction_duration_seconds_bucket", "2.0", ago(seconds=40), 8),
        ("i", "v", "prediction_duration_seconds_bucket", "+Inf", ago(seconds=40), 8),
        ("i", "v", "prediction_duration_seconds_sum", "", ago(seconds=40), 2),
        ("i", "v", "prediction_duration_seconds_count", "", ago(seconds=40), 8),
    ),
    "stored_objects": _rows(
        "project object_key body",
        (
            "p",
            "models/price_check_BO3/metadata.json",
            '{"model_type": "ridge", "data_rows": "7"}',
        ),
        ("p", "models/price_check_BO3/validation/model_metrics.json", '{"mae": 1'),
    ),
    "training_runs": _rows(
        "run_id experiment_id model_type started_ts metrics",
        *(
            (n, 1, model_type, ago(days=n), [{"name": "r2", "value": r2}])
            for n, (model_type, r2) in enumerate(
                [("late", "0.8"), ("early", ".8"), ("failed", "nan")]
            )
        ),
    ),
}

# Maps each job name to a SQL filter on its output and the expected rows.
EXAMPLES = {
    "location_price_stats": ("bhk = 2", [("A", 2, 2, 75, 7500, 2500)]),
    "clean_location_prices": ("true", [("other", 3, 50, 5000, sqrt(2e6 / 3))]),
    "cleaning_funnel": (
        "true",
        [
            (1, "incomplete", 8, 1, 7),
            (2, "bad_size", 7, 1, 6),
            (3, "bad_area", 6, 1, 5),
            (4, "few_bedrooms", 5, 1, 4),
            (5, "price_outlier", 4, 1, 3),
            (6, "bedroom_outlier", 3, 0, 3),
        ],
    ),
    "profile_datasets": (
        "n_missing > 0",
        [("raw_listings", "note", 7, "string", 8, 7, 1)],
    ),
    "feature_manifest": (
        "position > 1",
        [(2, "bhk", False, 4), (3, "a", True, 2), (4, "b", True, 1)],
    ),
    "encode_features": (
        "source = 'serving'",
        [
            ("serving", 1, 5, [0, 1, 2, 3], [1000, 2, 2, 1]),
            ("serving", 2, 5, [0, 2], [4000, 4]),
        ],
    ),
    "standardize_features": (
        "source = 'serving' AND row_id > 1",
        [("serving", 2, 2, -2, 1), ("serving", 3, None, 1, 0)],
    ),
    "residual_diagnostics": (
        "true",
        [
            (1, 2, 110, 75, -60, -10, sqrt(1850), 50, 300),
            (50, 2, 300, 300, 0, 0, 0, 50, 300),
        ],
    ),
    "validation_by_location": (
        "location = 'a'",
        [
            (BO, "a", True, 2, 1850, sqrt(1850), 35, -1.96),
            (CO, "a", False, 2, 1250, sqrt(1250), 25, -1),
        ],
    ),
    "backtest_models_on_actuals": (
        "true",
        [(BO, 5, 10, 10, None, 1), (CO, 5, 70, 70, None, 2)],
    ),
    "best_run_per_experiment": ("true", [(1, 3, 2, 1, "early", 0.8, "late", 0.8)]),
    "shadow_score_logs": (
        "true",
        [
            (1, 110, 50, True, False),
            (2, 400, 200, False, False),
            (3, None, None, False, False),
        ],
    ),
    "classify_detail_feedback": (
        "true",
        [
            (1, "rating", "given", 4, ""),
            (2, "actual_price", "derived", 0, "and text"),
            (3, "comment", "derived", None, " "),
            (4, None, "rejected", None, ""),
        ],
    ),
    "daily_feedback_trend": (
        "feedback_count > 1",
        [(BO, TODAY, 9, 2, 0, 1, 0, 4, 3.5)],
    ),
    "feedback_quality": ("day(as_of) = 31", [(AS_OF, BO, 10, 61.6, 3.2, 5, 10)]),
    "variant_exposure": ("true", [(BO, ago(hours=2), 0, 2), (CO, RECENT, 0, 1)]),
    "ab_decision_history": (
        "true",
        [(RECENT, BO, CO, 2, 1, 61.6, None, 10, None, 1, "skip")],
    ),
    "experiment_health": (
        "true",
        [
            (TODAY, "candidate", 1, 1 / 3, 0.2, 0, 0, None),
            (TODAY, "production", 2, 2 / 3, 0.8, 2, 1, 0.5),
        ],
    ),
    "drift_history": (
        "day(as_of) = 31 AND feature IN ('bhk', 'prediction')",
        [
            (AS_OF, "bhk", 1, 1, 2, 3, 50, True, "alert_only"),
            (AS_OF, "prediction", 1, 1, 0, 0, 0, False, "alert_only"),
        ],
    ),
    "drift_by_location": ("significant_drift", [("a", "bhk", 1, 1, 2, 3, 50, True)]),
    "training_serving_skew": (
        "feature = 'total_sqft'",
        [
            (BO, "total_sqft", 2, 2000, 2500, 25, True),
            (CO, "total_sqft", 0, 2000, None, None, False),
        ],
    ),
    "unknown_locations": ("true", [(BO, 1, "nowhere", 1, 0.5)]),
    "variant_metrics_report": (
        "true",
        [
            (BO, 2, 20, 29, 29.8, 10, 30, 9, 4, 0, 1, 0),
            (CO, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "latency_histogram": (
        "le IN ('0.005', '0.01', '0.05')",
        [(BO, "0.005", 0, 2, 0.04), (BO, "0.01", 1, 2, 0.04), (BO, "0.05", 2, 2, 0.04)],
    ),
    "running_mean_latency": (
        "true",
        [(BO, ago(hours=2), 1, 1, 0.01, 0.01), (BO, RECENT, 1, 2, 0.04, 0.02)],
    ),
    "service_counters": (
        "true",
        [
            ("web", "feedback_total", "rating", 1),
            ("web", "prediction_errors_total", "prediction_failed", 1),
            ("web", "predictions_total", "predict", 2),
        ],
    ),
    "scraped_mean_latency": ("true", [("v", ago(minutes=5), 1, 2, 8, 0.25)]),
    "gauge_series": (
        "true",
        [("v", "system_cpu_percent", MINUTE_AGO, 2, 20, 30, 10, ago(seconds=40))],
    ),
    "service_dashboard": (
        "minute(tick) = 0",
        [
            (AS_OF, "i", "v", 0.2, 1.9, 30, None),
            (AS_OF, "j", "v", None, None, 10, None),
        ],
    ),
    "collect_model_reports": ("true", [("p", "BO", 3, 2, "ridge", *[None] * 6, 1)]),
}


def _approx_if_numeric(value):
    return pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name):
        filtered_df = discover_jobs()[name](spark, data_dir).where(EXAMPLES[name][0])
        return [
            tuple(row.values())
            for row in collect_dicts(filtered_df, *filtered_df.columns)
        ]

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(map(_approx_if_numeric, row)) for row in EXAMPLES[name][1]
    ]


@pytest.mark.parametrize(
    ("name", "file", "expected"),
    [
        (
            "feature_manifest",
            "columns.json",
            {"data_columns": "total_sqft bath bhk a b".split()},
        ),
        (
            "standardize_features",
            "scaling.json",
            {"centers": [2000, 2, 3], "scales": [1000, 1, 1]},
        ),
        ("profile_datasets", "raw_listings.json", {"n_rows": 8, "n_columns": 7}),
    ],
)
def test_job_writes_json_artifact(spark, data_dir, tmp_path, name, file, expected):
    discover_jobs()[name](spark, data_dir, str(tmp_path))
    artifact = json.loads((tmp_path / file).read_text())
    assert all(artifact[key] == pytest.approx(value) for key, value in expected.items())


def test_metrics_report_is_written_as_json(spark, data_dir, tmp_path):
    report_df = discover_jobs()["variant_metrics_report"](
        spark, data_dir, str(tmp_path)
    )
    assert json.loads((tmp_path / "metrics.json").read_text()) == {
        "rows": collect_dicts(report_df)
    }
