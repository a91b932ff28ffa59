"""Test version resolution from object keys, and idempotent promotion and rollback."""

import json

import pytest

from hearthline.functions.times import HOUR
from hearthline.plans import stores
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.tables import read_table
from tests.support import (
    AS_OF,
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    write_tables,
)


def _write_stored_objects(data_dir, **keys_by_project):
    rows = [
        {"project": project, "object_key": key, "size_bytes": 10, "modified_ts": AS_OF}
        for project, keys in keys_by_project.items()
        for key in keys
    ]
    return write_tables(data_dir, stored_objects=rows)


def _make_model_keys(*suffixes):
    return [f"models/price_check_{suffix}/columns.json" for suffix in suffixes]


def test_dataset_version_prefers_raw_data_and_sorts_numerically(spark, tmp_path):
    data_dir = _write_stored_objects(
        tmp_path,
        mixed=["data/raw/train_V2.csv", "data/processed/train_V9.csv"],
        numeric=["data/raw/train_V9.csv", "data/raw/train_V10.csv"],
        zero=["data/raw/train_V0.csv"],
    )
    versions = collect_mapping(
        stores.plan_training_runs(spark, data_dir), "project", "dataset_version"
    )
    assert versions == {"mixed": 2, "numeric": 10, "zero": 1}


def test_next_version_defaults_to_two_for_role_without_models(spark, tmp_path):
    versions_df = stores.model_versions(
        spark,
        _write_stored_objects(tmp_path, only=_make_model_keys("BO1", "BO3", "BO2")),
    )
    assert collect_mapping(versions_df, "model_role", "next_version") == {
        "BO": 4,
        "CO": 2,
    }


def test_promotion_is_idempotent(spark, tmp_path):
    input_dir = _write_stored_objects(
        tmp_path / "before", p=_make_model_keys("BO1", "CO5")
    )
    output_dir = str(tmp_path / "out")
    first_result = (
        stores.promote_candidates(spark, input_dir, output_dir)
        .drop("copied_from")
        .toArrow()
    )
    promoted_dir = f"{output_dir}/promoted-20240131T000000"
    assert_same_rows(
        stores.promote_candidates(spark, promoted_dir, output_dir).drop("copied_from"),
        first_result,
    )
    (audit_entry,) = collect_dicts(spark.read.parquet(f"{output_dir}/promotions"))
    assert (audit_entry["candidate_version"], audit_entry["production_version"]) == (
        5,
        2,
    )
    assert (
        stores.promote_candidates(spark, promoted_dir, output_dir, AS_OF + HOUR).count()
        == 4
    )


def test_rollback_is_idempotent(spark, tmp_path):
    input_dir = _write_stored_objects(
        tmp_path / "before", p=_make_model_keys("CO2", "CO9")
    )
    output_dir = str(tmp_path / "out")
    first_result = collect_dicts(
        stores.rollback_candidates(spark, input_dir, output_dir)
    )
    assert list(first_result[0].values()) == ["p", 9, 1, 10, 2, 1]
    rolled_back_dir = f"{output_dir}/rolled-back-20240131T000000"
    assert (
        collect_dicts(stores.rollback_candidates(spark, rolled_back_dir, output_dir))
        == first_result
    )
    removed_objects = collect_dicts(spark.read.parquet(f"{output_dir}/removed_objects"))
    assert [row["object_key"] for row in removed_objects] == _make_model_keys("CO9")


def test_promotion_is_not_logged_when_no_objects_are_copied(spark, tmp_path):
    input_dir = _write_stored_objects(
        tmp_path / "before",
        padded=_make_model_keys("CO007"),
        plain=_make_model_keys("CO7"),
    )
    stores.promote_candidates(spark, input_dir, str(tmp_path))
    audit_df = spark.read.parquet(str(tmp_path / "promotions"))
    assert collect_mapping(audit_df, "project", "copied_objects") == {"plain": 1}


def test_deployment_decisions_are_per_project_and_idempotent(spark, tmp_path):
    metrics_by_project = {
        "better": (8.9, 0.8),
        "even": (9.0, 0.77),
        "perfect": (0, 1),
        "worse": (1, 0.75),
    }
    objects = [
        {
            "project": project,
            "object_key": f"models/price_check_{version}/validation/model_metrics.json",
            "body": json.dumps({"mae": mae, "r2": r2}),
        }
        for project, candidate_metrics in metrics_by_project.items()
        for version, (mae, r2) in {
            "BO1": (10, 0.8),
            "CO2": (99, 0),
            "CO5": candidate_metrics,
        }.items()
    ]
    objects.append({"project": "unused", "object_key": "data/raw/train.csv"})
    input_dir = write_tables(tmp_path / "in", stored_objects=objects)
    output_dir = str(tmp_path / "out")
    for data_dir in (input_dir, f"{output_dir}/decided-20240131T000000"):
        results = collect_dicts(
            stores.apply_deployment_decisions(spark, data_dir, output_dir), "project"
        )
        assert [tuple(row.values()) for row in results] == [
            ("better", 1, 5, "promote", 1, 4, 2, 5, True),
            ("even", 1, 5, "skip", 0, 3, 1, 5, False),
            ("perfect", 1, 5, "skip", 0, 3, 1, 5, False),
            ("unused", None, None, "skip", 0, 1, None, None, False),
            ("worse", 1, 5, "rollback", 1, 2, 1, 2, True),
        ]
    changed_projects = collect_mapping(
        spark.read.parquet(f"{output_dir}/changed_objects"), "project", "decision"
    )
    assert changed_projects == {"better": "promote", "worse": "rollback"}


def test_apply_decisions_accepts_custom_table_and_rejects_duplicate_projects(
    spark, tmp_path
):
    input_dir = _write_stored_objects(
        tmp_path / "before", p=_make_model_keys("CO5"), q=_make_model_keys("CO5")
    )
    objects_df = read_table(spark, input_dir, "stored_objects")
    schema = "project string, decision string"
    decisions_df = create_local_dataframe(spark, [("p", "promote")], schema)
    with pytest.raises(ValueError, match="p needs one decision"):
        stores.apply_decisions(
            objects_df, decisions_df.union(decisions_df), str(tmp_path)
        )
    result_df = stores.apply_decisions(objects_df, decisions_df, str(tmp_path))
    assert collect_mapping(result_df, "project", "current_production") == {
        "p": 2,
        "q": None,
    }
