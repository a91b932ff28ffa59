"""Near-duplicate clustering with weighted MinHash LSH, verified by weighted Jaccard similarity.

Candidate pairs within an LSH bucket are never materialised. Edges are found in two passes:

1. Each text is compared with the most representative text that shares a band with it. This
   resolves most of a duplicate cluster in linear time.
2. Buckets whose representatives are now in one cluster form a candidate group (``district``).
   Texts in the group that are still outside that cluster are compared with the group's members.
   Texts whose weight bounds rule out any match are pruned first, as are pages that share only
   boilerplate.

Any two similar texts that share a band therefore end up in one cluster. Groups are split into
tiles of bounded size, and each tile emits only edges that merge clusters. To avoid missing an
edge, the second pass costs each group's unresolved texts times its members.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    log,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthline.llm.batches import offsets_from_counts
from hearthline.llm.components import connected_components
from hearthline.llm.corpus import (
    document_key,
    with_document_key,
    repartition_if_small,
    store,
    materialize_result,
)
from hearthline.llm.shingle_weights import (
    SimilarityConfig,
    block_count,
    text_digest,
    build_weighted_sets,
)
from hearthline.session import get_fixed_partition_count

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 100_000

# Ratio between consecutive total-weight bins used to summarise a candidate group.
WEIGHT_STEP = 1.01

_TILE = ("district", "tile")
_LINKS = pa.schema({"node": pa.int64(), "other": pa.int64()})


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    A cluster is a connected component of exact or near duplicates. ``class_id`` is its lowest
    id, and ``kept`` marks that document. Null ids sort last, so a cluster has a null id only if
    all its rows do, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text get the same result. Null text is treated as empty, and texts without words match only
    exact duplicates. Other columns are ignored, and empty input returns no rows.
    """
    clusters = materialize_result(
        docs.sparkSession, lambda: _cluster_documents(docs, similarity)
    )
    return clusters.select("key.doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one canonical row per cluster, preserving all columns."""
    canonical_keys = materialize_result(
        docs.sparkSession,
        lambda: _cluster_documents(docs, similarity).where("kept").select("key"),
    )
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    ranked_docs = with_document_key(docs).withColumn(
        "repeat", row_number().over(dedup_window)
    )
    return (
        ranked_docs.where(col("repeat") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = repartition_if_small(docs)
    size = octet_length("text").alias("size")
    doc_digests = store(docs.select(document_key(), text_digest(), size))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    unique_texts = store(
        doc_digests.groupBy("digest").agg(
            F.min(sort_key).alias("first"),
            count("*").alias("rows"),
            F.max("size").alias("size"),
        )
    )
    n_texts, total_bytes = unique_texts.agg(count("*"), F.sum("size")).first()
    n_blocks = block_count(
        total_bytes or 0, get_fixed_partition_count(docs.sparkSession)
    )
    sets = store(build_weighted_sets(docs, similarity, n_texts, n_blocks))

    components = connected_components(_find_similarity_edges(sets, similarity))
    text_components = sets.select("digest", "node").join(components, "node", "left")
    component_id = coalesce("root", "node")
    cluster_key = struct(
        component_id.alias("family"),
        when(component_id.isNull(), col("digest")).alias("text"),
    )
    clustered_texts = store(
        unique_texts.join(text_components, "digest", "left").withColumn(
            "group", cluster_key
        )
    )
    clusters = store(
        clustered_texts.groupBy("group").agg(
            F.min("first")["key"].alias("head"), F.sum("rows").alias("class_size")
        )
    )
    clusters_by_digest = store(
        clustered_texts.join(clusters, "group").select("digest", "head", "class_size")
    )
    return doc_digests.join(clusters_by_digest, "digest").select(
        "key",
        col("head.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("head")).alias("kept"),
    )


def _find_similarity_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges that connect all similar texts sharing an LSH band."""
    node = col("node")
    buckets = sets.select("node", "n_shared", explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(
        F.min(node).alias("centre"), count("*").alias("n")
    )
    centres = store(centres.where(col("n") > 1).drop("n"))
    neighbours = store(buckets.join(centres, "bucket").drop("bucket").distinct())

    min_centres = neighbours.groupBy("node", "n_shared").agg(
        F.min("centre").alias("centre")
    )
    star_candidates = min_centres.where(node != col("centre")).unionByName(
        neighbours.where(node == col("centre"))
    )
    star_candidates = star_candidates.withColumnRenamed(
        "centre", "district"
    ).withColumns({"label": node, "asks": node == col("district")})
    star_edges = store(_verify(star_candidates, sets, similarity))

    # A centre has the lowest id in its star graph, so each node has at most one edge to a lower id.
    labels = star_edges.select(greatest("node", "other"), least("node", "other"))
    labelled_nodes = neighbours.join(labels.toDF("node", "label"), "node", "left")
    candidates = labelled_nodes.join(
        labels.toDF("centre", "district"), "centre", "left"
    ).select(
        "node",
        "n_shared",
        coalesce("label", "node").alias("label"),
        coalesce("district", "centre").alias("district"),
    )
    candidates = candidates.distinct().withColumn(
        "asks", col("label") != col("district")
    )
    return star_edges.unionByName(
        _verify(_filter_by_weight_bounds(candidates, sets), sets, similarity)
    )


def _filter_by_weight_bounds(seats: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep candidates whose weight bounds allow a match within their group.

    ``seats`` assigns texts to candidate groups. A match requires at least one query text
    (``asks``), and each text's ``total`` must not exceed the other's upper bound (``reach``).
    Each weight bin is summarised by its minimum total and maximum reach, which keeps the summary
    small without false negatives.
    """
    weighted_candidates = store(
        seats.join(sets.select("node", "total", "reach"), "node")
    )
    weight_bins = weighted_candidates.groupBy(
        "district", "asks", floor(log(WEIGHT_STEP, "total"))
    ).agg(F.min("total").alias("total"), F.max("reach").alias("reach"))
    summaries = weight_bins.groupBy("district").agg(
        collect_list(struct("asks", "total", "reach")).alias("steps")
    )
    unresolved_groups = store(summaries.where(array_contains("steps.asks", True)))

    def can_match(weight_bin: Column) -> Column:
        within_bounds = (weight_bin.total <= col("reach")) & (
            col("total") <= weight_bin.reach
        )
        return within_bounds & (weight_bin.asks | col("asks"))

    eligible_candidates = weighted_candidates.join(unresolved_groups, "district").where(
        exists("steps", can_match)
    )
    return eligible_candidates.select(*seats.columns)


def _verify(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare query texts with their group and return edges between the labels of similar texts.

    ``seats`` assigns texts to candidate groups (``district``) and flags the queries (``asks``).
    A group's tiles form a grid. Each text is replicated down one column, and each query also
    across one row.
    """
    seats = store(seats)
    n_query_shingles = F.sum(when(col("asks"), col("n_shared")))
    grids = seats.groupBy("district").agg(
        ceil(n_query_shingles / TILE_SHINGLES).alias("height"),
        ceil(F.sum("n_shared") / TILE_SHINGLES).alias("width"),
        count("*").alias("n"),
    )
    grids = store(grids.where(col("height").isNotNull() & (col("n") > 1)))
    height, width = col("height"), col("width")
    row, column = (pmod(xxhash64("node"), dim) for dim in (height, width))
    column_tiles = sequence(column, column + (height - 1) * width, width)
    row_tiles = when(col("asks"), sequence(row * width, (row + 1) * width - 1))
    tiles = array_union(column_tiles, coalesce(row_tiles, array()))
    assignments = seats.join(grids, "district").select(
        "district",
        "node",
        "label",
        "asks",
        row.alias("row"),
        width,
        explode(tiles).alias("tile"),
    )
    is_tile_query = col("asks") & (expr("tile DIV width") == col("row"))
    assignments = assignments.select(
        *_TILE, "node", "label", is_tile_query.alias("asks")
    )
    tiled_sets = assignments.join(
        sets.select("node", "total", "shingles", "weights"), "node"
    )
    partitioned_sets = tiled_sets.repartition(*_TILE).sortWithinPartitions(
        *_TILE, "node"
    )
    return partitioned_sets.mapInArrow(
        partial(_find_edges_in_batches, similarity), "node long, other long"
    )


def _find_edges_in_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    edges = []
    for _, tile in groupby(rows, itemgetter(*_TILE)):
        edges += _find_edges_in_tile(list(tile), similarity)
        if len(edges) >= 10_000:
            yield pa.RecordBatch.from_pylist(edges, _LINKS)
            edges = []
    yield pa.RecordBatch.from_pylist(edges, _LINKS)


def _find_edges_in_tile(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Compute exact weighted Jaccard similarity and yield only edges that merge two clusters."""
    shingles = np.frombuffer(b"".join(row["shingles"] for row in tile), np.int64)
    weights = np.frombuffer(
        b"".join(row["weights"] for row in tile), np.float32
    ).astype(float)
    offsets = offsets_from_counts(
        [len(row["shingles"]) // shingles.itemsize for row in tile]
    )
    totals, labels = (
        np.array([row[name] for row in tile]) for name in ("total", "label")
    )
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    query_weights = np.zeros(len(unique_shingles))
    for query_idx in (index for index, row in enumerate(tile) if row["asks"]):
        query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        query_weights[codes[query_slice]] = weights[query_slice]
        intersections = np.add.reduceat(
            np.minimum(query_weights[codes], weights), offsets[:-1]
        )
        query_weights[codes[query_slice]] = 0
        is_similar = similarity.reached(
            intersections, totals + totals[query_idx] - intersections
        )
        label = int(labels[query_idx])
        matched_labels = np.unique(labels[is_similar & (labels != label)])
        labels[np.isin(labels, matched_labels)] = label
        yield from (
            {"node": label, "other": other} for other in matched_labels.tolist()
        )
