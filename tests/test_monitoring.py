"""Test metric time series and alerts against hand-calculated examples."""

import pytest

from hearthline.plans import monitoring
from tests.support import ago, collect_dicts, write_tables


def _make_metric_samples(metric, label, values_by_minutes_ago):
    series = {"instance": "pod", "variant": "v", "metric": metric, "label": label}
    return [
        {**series, "ts": ago(minutes=m), "value": v}
        for m, v in values_by_minutes_ago.items()
    ]


def test_counter_decrease_is_treated_as_reset(spark, tmp_path):
    samples = _make_metric_samples(
        "predictions_total", "predict", {60: 100, 4: 130, 3: float("nan"), 2: 15}
    )
    rates_df = monitoring.counter_rates(
        spark, write_tables(tmp_path, metric_samples=samples * 2)
    )
    steps = [
        (row["increase"], row["n_resets"], row["rate"])
        for row in collect_dicts(rates_df, "step_start")
    ]
    assert steps == [(0, 0, 0), (45, 1, 0.15)]


@pytest.mark.parametrize(
    ("counts", "p95"),
    [
        ({"2.5": 90, "10.0": 100, "+Inf": 100}, 6.25),
        ({"2.5": 100, "+Inf": 100}, 2.375),
        ({"2.5": 1, "10.0": 2, "+Inf": 100}, 10.0),
        ({"+Inf": 100}, None),
        ({"2.5": 100}, None),
        ({"2.5": 0, "+Inf": 0}, None),
    ],
)
def test_histogram_p95(spark, tmp_path, counts, p95):
    metric = "prediction_duration_seconds_bucket"
    samples = [
        row
        for bound, n in counts.items()
        for row in _make_metric_samples(metric, bound, {1: n})
    ]
    (row,) = collect_dicts(
        monitoring.histogram_p95(spark, write_tables(tmp_path, metric_samples=samples))
    )
    assert row["p95_seconds"] == pytest.approx(p95)


def test_consecutive_breaches_merge_into_one_alert(spark, tmp_path):
    # The last high-latency hour has too few requests, so it is pooled with the previous hour.
    hourly_traffic = {
        9: (100, 1),
        8: (100, 1),
        7: (100, 9),
        6: (100, 20),
        5: (100, 1),
        4: (99, 50),
    }
    latency_samples = [
        (hour, latency)
        for hour, (n, latency) in hourly_traffic.items()
        for _ in range(n)
    ]
    predictions = [
        {"id": n, "variant": "v", "ts": ago(hours=hour), "prediction_time_ms": latency}
        for n, (hour, latency) in enumerate(latency_samples)
    ]
    samples = _make_metric_samples(
        "predictions_total", "predict", {20: 0, 15: 100, 10: 200, 5: 300}
    )
    samples += _make_metric_samples(
        "prediction_errors_total", "prediction_failed", {20: 0, 15: 5, 10: 35}
    )
    feedback = [
        {"id": n, "prediction_id": 0, "feedback_type": "comment"} for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        prediction_logs=predictions,
        metric_samples=samples,
        user_feedback=feedback,
    )
    columns = "alert", "started_at", "ended_at", "worst_value"
    alerts = collect_dicts(
        monitoring.service_alerts(spark, data_dir).select(*columns), *columns
    )
    assert [tuple(row.values()) for row in alerts] == [
        ("high_error_rate", ago(minutes=10), ago(minutes=5), 0.3),
        ("latency_spike", ago(hours=7), ago(hours=5), 20),
        ("latency_spike", ago(hours=4), ago(hours=3), 50),
        ("low_feedback", ago(days=1), ago(days=0), 1 / 599),
    ]


def test_consistently_slow_low_traffic_arms_trigger_alerts(spark, tmp_path):
    # Values are (requests per hour, latency in ms). The slow arm reaches 100 requests in hour 4.
    arms = {"production": (200, 1), "quick": (30, 2), "slow": (30, 9), "tiny": (1, 9)}
    latency_samples = [
        (arm, ms, hour) for arm, (n, ms) in arms.items() for hour in [6, 5, 4, 3, 2] * n
    ]
    predictions = [
        {"id": n, "variant": arm, "ts": ago(hours=hour), "prediction_time_ms": ms}
        for n, (arm, ms, hour) in enumerate(latency_samples)
    ]
    alerts_df = monitoring.service_alerts(
        spark, write_tables(tmp_path, prediction_logs=predictions)
    )
    spikes_df = alerts_df.where("alert = 'latency_spike'").select(
        "variant", "started_at", "threshold"
    )
    assert [tuple(row.values()) for row in collect_dicts(spikes_df, "variant")] == [
        ("slow", ago(hours=3), 3),
        ("tiny", ago(hours=2), 3),
    ]
