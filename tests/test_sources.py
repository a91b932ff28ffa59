"""Tests for file I/O, tables and scratch storage."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthline.functions.text import MISSING_TOKENS
from hearthline.functions.times import DAY
from hearthline.schemas import DOUBLE, LONG, STRING, build_struct
from hearthline.session import settings
from hearthline.sources import files, tables, workspace
from hearthline.sources.csv import read_csv, write_csv
from hearthline.sources.frames import collect_at_most, create_local_dataframe
from hearthline.sources.jsonl import read_backup_lines
from hearthline.sources.listings import read_upload
from hearthline.sources.tables import DeliveryTable, UpsertTable, read_table
from tests.support import collect_dicts, collect_mapping, make_df


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    rng = random.Random(6)

    def generate_text():
        return "".join(rng.choices("a \",\\\n\r\t#'é😀\ufeff", k=rng.randint(1, 6)))

    schema = build_struct(first=STRING, n=LONG, x=DOUBLE, last=STRING)
    numbers = [1e-320, -0.1, 1e300, float("inf"), None]
    rows = [
        (generate_text(), n, rng.choice([*numbers, rng.random()]), generate_text())
        for n in range(5000)
    ]
    rows.append(("x" * 2_000_000, 5000, None, None))
    write_csv(create_local_dataframe(spark, rows, schema), str(tmp_path / "out"))
    actual = read_csv(spark, str(tmp_path / "out"), schema).orderBy("n").collect()
    assert [tuple(row) for row in actual] == rows


def test_csv_reads_only_exact_missing_tokens_as_null(spark, tmp_path):
    values = [*MISSING_TOKENS, " NA", "na", "none"]
    write_csv(
        create_local_dataframe(spark, enumerate(values), "n int, v string"),
        str(tmp_path / "out"),
    )
    actual = [
        row["v"] for row in collect_dicts(read_csv(spark, str(tmp_path / "out")), "n")
    ]
    assert actual == [None] * len(MISSING_TOKENS) + values[-3:]


def test_csv_schema_inference_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n1,NA,1\nnull,2.5,12d\n")
    inferred_df = read_csv(spark, str(tmp_path / "in.csv"), multi_line=False)
    assert inferred_df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "upload.csv").write_text("a\n1\n")
    for path in (tmp_path, tmp_path / "upload.csv"):
        with pytest.raises(FileExistsError, match="upload.csv"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "upload.csv").read_text() == "a\n1\n"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(KeyError), files.written_once(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise KeyError("stopped on purpose")
    assert list(tmp_path.iterdir()) == []


def _corrupt_deliveries(table_dir, *delivery_ids):
    """Corrupt the Parquet files of the given deliveries so that any attempt to read them fails."""
    for delivery_id in delivery_ids:
        for file in (table_dir / f"delivery={delivery_id}").rglob("*.parquet"):
            file.write_bytes(b"made-up garbage")


def test_upsert_keeps_latest_values_and_skips_compacted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    schema = build_struct(key=STRING, total=LONG)
    table = UpsertTable(DeliveryTable(spark, str(tmp_path), schema), ["key"])
    assert table.read().isEmpty()
    batches = [
        (0, {"a": 1, "b": 1}),
        (1, {"a": 2}),
        (1, {"z": 0}),
        (2, {"c": 1}),
        (3, {"c": 5}),
    ]
    for delivery_id, rows in batches:
        table.write(create_local_dataframe(spark, rows.items(), schema), delivery_id)
    _corrupt_deliveries(tmp_path, 0, 1)
    assert collect_mapping(table.read(), "key", "total") == {"a": 2, "b": 1, "c": 5}


def test_lookup_with_one_old_id_prunes_intermediate_deliveries(spark, tmp_path):
    table = DeliveryTable(spark, str(tmp_path), build_struct(id=LONG), key="id")
    for delivery_id in range(10):
        table.write(
            spark.range(
                delivery_id * 10_000, (delivery_id + 1) * 10_000, numPartitions=1
            ),
            delivery_id,
        )
    _corrupt_deliveries(tmp_path, *range(1, 9))
    incoming_df = create_local_dataframe(
        spark, [(5,), (99_999,), (100_000,)], table.schema
    )
    assert collect_dicts(table.unseen(incoming_df, 10)) == [{"id": 100_000}]


def test_large_upload_is_split_into_partitions_only_on_request(spark, tmp_path):
    upload_path = tmp_path / "upload.csv"
    upload_path.write_text(
        "location,size,total_sqft,bath,price\n" + "a,2 BHK,1000,2,50\n" * 1000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        unsplit_df = read_upload(spark, str(upload_path))
        split_df = read_upload(spark, str(upload_path), False)
        assert (
            unsplit_df.rdd.getNumPartitions() == 1
            and split_df.rdd.getNumPartitions() > 4
        )
        assert split_df.count() == 1000


def test_json_overwrite_leaves_no_staging_file(spark, tmp_path):
    for version in (1, 2):
        files.write_json_document(
            spark, str(tmp_path / "model.json"), {"version": version}
        )
    assert files.read_json_document(spark, str(tmp_path / "model.json")) == {
        "version": 2
    }
    assert files.list_entry_names(spark, str(tmp_path)) == ["model.json"]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 2001)]
    (tmp_path / "my backup" / "feedback").mkdir(parents=True)
    (tmp_path / "my backup" / "feedback" / "api-1.jsonl").write_text(
        "\n".join(lines) + "\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = collect_dicts(
            read_backup_lines(spark, str(tmp_path / "my backup")), "line_no"
        )
    assert [tuple(row.values()) for row in numbered_lines] == [
        ("api-1.jsonl", "feedback", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_list_objects_filters_by_prefix(spark, tmp_path):
    store = str(tmp_path / "my store")
    assert files.list_objects(spark, store, "data").count() == 0
    for key in ("data/raw/a b.json", "models/other.json"):
        files.write_json_document(spark, files.join_path(store, key), {"é": 1})
    objects = collect_dicts(files.list_objects(spark, store, "data"))
    assert [row["object_key"] for row in objects] == ["data/raw/a b.json"]
    assert files.read_json_document(
        spark, files.join_path(store, "models/other.json")
    ) == {"é": 1}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_path = workspace.materialize(spark.range(3)).inputFiles()[0]
    assert Path(workspace.get_shared_folder(spark)).name in scoped_path
    assert not files.exists(spark, scoped_path) and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
