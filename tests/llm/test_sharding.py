"""Shards are balanced, complete, contiguously numbered and independent of input partitioning."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from hearthline.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_dicts

VARIED_LENGTH_DOCS = [
    (n, f"{n} " + generate_text(n, 1 + n % 20, "bb")) for n in range(4000)
]


def _validate_and_measure_shards(assignments, input_rows):
    """Assert the sharding invariants and return each shard's total size in bytes."""
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(
        input_rows
    )
    slots, sizes = defaultdict(list), Counter()
    for row in assignments:
        assert (
            row["size"] == len((row["text"] or "").encode()) + 1
            and row["key"] == "extra"
        )
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shards_are_balanced_within_one_document_regardless_of_partitioning(spark):
    docs = documents(spark, VARIED_LENGTH_DOCS)
    config = ShardingConfig(tolerance=0, group_tolerance=0)
    assignments = collect_dicts(assign_shards(docs, config), "doc_id")
    sizes = _validate_and_measure_shards(assignments, VARIED_LENGTH_DOCS)
    mean = sizes.total() / 16
    max_doc_size = max(row["size"] for row in assignments)
    assert all(abs(sizes[shard] - mean) <= max_doc_size for shard in range(16))
    assert (
        collect_dicts(assign_shards(docs.repartition(3), config), "doc_id")
        == assignments
    )


def test_splits_only_groups_exceeding_tolerance(spark):
    small_groups = [(10_000 + n, f"group {n % 300}") for n in range(1500)]
    rows = [
        *VARIED_LENGTH_DOCS,
        *small_groups,
        *((20_000 + n, generate_text("hot", 12)) for n in range(3000)),
    ]
    assignments = collect_dicts(assign_shards(documents(spark, rows)))
    sizes = _validate_and_measure_shards(assignments, rows)
    assert all(abs(size * 16 / sizes.total() - 1) <= 0.1 for size in sizes.values())
    shard_counts = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in assignments}
    )
    assert [text for text, n_shards in shard_counts.items() if n_shards > 1] == [
        generate_text("hot", 12)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    sizes = _validate_and_measure_shards(
        collect_dicts(assign_shards(documents(spark, make_edge_case_rows()))),
        make_edge_case_rows(),
    )
    assert set(sizes) <= set(range(16))
    assert assign_shards(documents(spark, [])).isEmpty()


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, VARIED_LENGTH_DOCS[:200]),
        str(tmp_path / "shards"),
        ShardingConfig(shards=3),
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    for file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written.select("doc_id", "text")) == to_sorted_tuples(
        VARIED_LENGTH_DOCS[:200]
    )
