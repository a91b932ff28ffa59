"""Test that streams resume after a stop or on new input, and watermarks drop only late rows."""

import pyarrow.parquet as pq
import pytest

from hearthline.functions.times import DAY, HOUR
from hearthline.schemas import TABLES
from hearthline.sources.tables import read_table
from hearthline.streaming import matching, metrics, runner
from hearthline.streaming.matching_sql import STREAM_FEEDBACK_JOIN
from hearthline.streaming.runner import read_parquet_stream, replay_table
from tests.support import (
    ago,
    make_arrow_table,
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    run_sql,
)
from tests.test_sql_agreement import JOBS_WITH_SQL

STREAMING_JOB_NAMES = [name for name in JOBS_WITH_SQL if name.startswith("stream_")]


def _append_parquet_file(table_dir, table_name, *rows):
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def _append_quarter_of_rows(source_dir, data_dir, quarter, full_load_tables):
    """Append a quarter of each table's rows as a new file. Write ``full_load_tables`` in full."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in full_load_tables:
            pq.write_table(table, table_dir / "all.parquet")
        else:
            pq.write_table(table[quarter::4], table_dir / f"{quarter}.parquet")


@pytest.mark.parametrize(("lateness", "total"), [(None, 3), (HOUR, 2)])
def test_late_requests_are_counted_unless_older_than_watermark(
    spark, tmp_path, lateness, total
):
    input_dir = tmp_path / "inbox"
    first_request = {"request_id": 1, "service": "s", "ts": ago(hours=0)}
    late_requests = [
        {**first_request, "request_id": request_id, "ts": ago(minutes=delay)}
        for request_id, delay in [(2, 30), (3, 90)]
    ]
    for batch in ([first_request], [first_request, *late_requests]):
        _append_parquet_file(input_dir, "prediction_requests", *batch)
        requests_df = read_parquet_stream(spark, str(input_dir), "prediction_requests")
        totals_df = metrics.build_counter_job(
            requests_df, str(tmp_path), lateness
        ).catch_up()
    assert collect_mapping(totals_df, "metric", "total")["predictions_total"] == total


def test_job_config_does_not_leak_into_session(spark, tmp_path):
    _append_parquet_file(
        tmp_path / "inbox", "prediction_requests", {"request_id": 1, "ts": ago(hours=1)}
    )
    original_conf = spark.conf.getAll
    requests_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), "prediction_requests"
    )
    metrics.build_counter_job(requests_df, str(tmp_path)).catch_up()
    assert (
        list((tmp_path / "checkpoints").rglob("*.changelog"))
        and spark.conf.getAll == original_conf
    )


def test_state_store_updates_without_tracking_total_rows(spark, tmp_path):
    _append_parquet_file(
        tmp_path / "inbox", "prediction_requests", {"request_id": 1, "ts": ago(hours=1)}
    )
    requests_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), "prediction_requests"
    )
    query = metrics.build_rate_job(requests_df, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert sorted((op.numRowsUpdated, op.numRowsTotal) for op in state_operators) == [
        (1, 0),
        (5, 0),
    ]


def test_deduplicates_requests_with_nulls_after_resuming_checkpoint_with_row_tracking(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    invalid_request = {"service": "s", "ts": ago(hours=1)}
    valid_request = {
        **invalid_request,
        "location": "",
        "total_sqft": "900",
        "bhk": "2",
        "bath": "1",
    }
    edge_cases = [
        invalid_request,
        {**valid_request, "request_id": 1},
        {**valid_request, "request_id": 2, "ts": None},
    ]

    def process_batch(*rows):
        _append_parquet_file(input_dir, "prediction_requests", *rows)
        requests_df = read_parquet_stream(spark, str(input_dir), "prediction_requests")
        rates = collect_dicts(
            metrics.build_rate_job(requests_df, str(tmp_path)).catch_up(), "service"
        )
        return [(row["service"], row["n_requests"], row["n_errors"]) for row in rates]

    with monkeypatch.context() as patch:
        row_tracking_key = (
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
        )
        patch.setitem(runner.ROCKSDB_STATE_CONF, row_tracking_key, "true")
        assert process_batch(*edge_cases, *edge_cases) == [("s", 2, 1)] * 5
    new_requests = [
        {**valid_request, "request_id": 3},
        {**invalid_request, "request_id": 4, "service": None},
    ]
    for batch in ([*edge_cases, *new_requests], [], new_requests):
        assert process_batch(*batch) == [(None, 1, 1)] * 5 + [("s", 3, 1)] * 5


def test_late_snapshot_updates_open_windows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for i, (bhk, expected_action) in enumerate([(3, "none"), (9, "alert_only")]):
        snapshot = {"id": i, "ts": ago(hours=1 + i), "features": f'{{"bhk": {bhk}}}'}
        _append_parquet_file(input_dir, "feature_logs", snapshot)
        snapshots_df = read_parquet_stream(spark, str(input_dir), "feature_logs")
        windows = collect_dicts(
            metrics.build_drift_job(
                snapshots_df, str(tmp_path), lateness=DAY
            ).catch_up()
        )
        assert [row["action"] for row in windows] == [expected_action] * 7


def test_watermarked_join_finds_all_matches_within_allowed_lateness(
    spark, awkward_dir, tmp_path
):
    table_names = ("prediction_logs", "user_feedback")
    streams = (replay_table(spark, awkward_dir, name) for name in table_names)
    writer = matching.join_with_watermarks(*streams, lateness=30 * DAY).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start(
        str(tmp_path / "matches")
    ).awaitTermination()
    matched_df = spark.read.parquet(str(tmp_path / "matches"))
    assert_same_rows(matched_df, run_sql(STREAM_FEEDBACK_JOIN, awkward_dir))


def test_pending_feedback_is_matched_when_prediction_arrives(spark, tmp_path):
    def make_feedback(record_id):
        return {
            "id": record_id,
            "prediction_id": record_id,
            "feedback_type": "rating",
            "feedback_ts": ago(days=1),
        }

    for prediction_id, feedback_ids in [(1, [2, 3]), (2, [1])]:
        prediction = {"id": prediction_id, "variant": "v", "ts": ago(days=2)}
        _append_parquet_file(
            tmp_path / "prediction_logs.parquet", "prediction_logs", prediction
        )
        _append_parquet_file(
            tmp_path / "user_feedback.parquet",
            "user_feedback",
            *map(make_feedback, feedback_ids),
        )
        matched_df = matching.stream_feedback_join(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_mapping(matched_df, "feedback_id", "prediction_id") == {1: 1, 2: 2}
    pending_df = spark.read.parquet(str(tmp_path / "out/waiting_feedback/delivery=1"))
    assert [row["feedback_id"] for row in collect_dicts(pending_df)] == [3]
