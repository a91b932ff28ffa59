"""End-to-end test of the model lifecycle loop, including recovery from a mid-cycle failure."""

import pyarrow.parquet as pq

from hearthline.models.registry import Registry
from hearthline.plans import lifecycle
from hearthline.plans.feedback import feedback_receipts
from hearthline.plans.serving import assign_variants
from hearthline.sources.tables import read_table
from tests.support import (
    ago,
    make_arrow_table,
    collect_dicts,
    read_rows,
    stopping_at,
    write_tables,
)

HOME_FEATURES = {"total_sqft": "1500", "location": "other", "bhk": "3", "bath": "2"}


def _posts(ids, ts, **fields):
    return [
        dict(fields, request_id=n, ts=ts, service="s", session_id=str(n)) for n in ids
    ]


def test_lifecycle_promotes_retrains_and_rolls_back_exactly_once(
    spark, sample_dir, tmp_path
):
    """The first candidate is promoted on traffic alone; the second is rolled back on low ratings."""
    recent_requests = _posts(range(1001, 2001), ago(hours=2), **HOME_FEATURES)
    tables = {
        name: read_rows(sample_dir, name) for name in ("raw_listings", "model_bundles")
    }
    tables["prediction_requests"] = [
        *_posts(range(1, 1001), ago(days=4), **HOME_FEATURES),
        *recent_requests,
        *_posts([2001], ago(hours=2)),
    ]
    assignments = collect_dicts(
        assign_variants(
            spark, write_tables(tmp_path / "late", prediction_requests=recent_requests)
        )
    )
    ratings_by_id = {
        row["request_id"]: 1 if row["arm"] == "candidate" else 5 for row in assignments
    }
    rating_requests = _posts(ratings_by_id, ago(hours=1), feedback_type="rating")
    tables["feedback_requests"] = [
        {**r, "feedback_value": ratings_by_id[r["request_id"]]} for r in rating_requests
    ]
    tables["feedback_requests"] += [
        *_posts([1], ago(days=40)),
        *_posts([2], ago(hours=-1)),
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    store = str(tmp_path / "store")
    followups = make_arrow_table("feedback_requests", _posts([1], ago(days=4)))
    pq.write_table(followups, tmp_path / "data/followup_posts.parquet")

    # Fail after the first cycle has served and promoted, but before it is written to the journal.
    with stopping_at(lifecycle, "single_row"):
        lifecycle.model_lifecycle_loop(spark, data_dir, store)
    first, second = collect_dicts(
        lifecycle.model_lifecycle_loop(spark, data_dir, store), "cycle_end"
    )

    assert (first["candidate"], first["decision"]) == ("price_check_CO14", "promote")
    assert (second["candidate"], second["decision"]) == ("price_check_CO15", "rollback")
    assert second["production"] == "price_check_BO6" and second["trained_score"] > 0.65
    assert (second["answered"], second["failed"], second["feedback_recorded"]) == (
        1000,
        1,
        1000,
    )
    assert Registry(spark, store).bundles().count() == 12 + 2
    assert read_table(spark, store, "prediction_logs").count() == 2000
    assert read_table(spark, store, "user_feedback").count() == 1000
    receipts = collect_dicts(feedback_receipts(spark, store), "request_id")
    assert [row["request_id"] for row in receipts] == [~1, 1, *range(1001, 2001)]
    registry = Registry(spark, store)
    promoted_model, retrained_model = (
        registry.load(row["candidate"])[0] for row in (first, second)
    )
    assert promoted_model.weights != retrained_model.weights
    rerun_df = lifecycle.model_lifecycle_loop(spark, data_dir, store)
    assert collect_dicts(rerun_df, "cycle_end") == [first, second]
