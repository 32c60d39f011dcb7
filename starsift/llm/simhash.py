"""Near-duplicate detection using SimHash fingerprints, BK-trees and connected components.

A single tree over all fingerprints would prune poorly, because unrelated fingerprints all have a
Hamming distance of about 32. Instead, the bits are split into blocks: fingerprints within the
radius differ in at most ``radius`` blocks, and each combination of matching blocks defines a
*bucket*. The sorted buckets are partitioned into shards of bounded size, with one BK-tree per
bucket and shard, and every fingerprint probes all trees of its buckets. A skewed bucket spans
several shards, each with its own bit prefix, and shards probe each other only if their common bits
allow a match. This pruning produces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from starsift.llm.bk_trees import BKForest, build_trees
from starsift.llm.components import connected_components
from starsift.llm.survivors import select_canonical_rows
from starsift.llm.texts import select_texts_with_id, sliced_udf, to_utf8
from starsift.operators.scaling import estimated_bytes
from starsift.sources.scratch import materialize

HASH_SEED = 42

_MEMBER_COLUMNS = ("bucket", "fingerprint", "doc_id")
_SHARD_SCHEMA = """bucket array<long>, fingerprint array<long>, doc_id array<long>, slot array<int>,
            first_bucket long, first_ones long, first_zeros long,
            last_bucket long, last_ones long, last_zeros long"""
_TARGET_BUCKET_SIZE = 128
_MAX_BUCKETS_PER_FINGERPRINT = 500


def simhash(text_col: str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased word n-grams joined by spaces, and every occurrence counts. A text shorter than
    ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_words) for t in texts.to_pylist()],
            pa.int64(),
        )

    return sliced_udf(compute_fingerprints, "long")(to_utf8(text_col))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``radius``. ``component_id`` is the smallest id in the connected component.

    Texts are not truncated. Null and blank texts have fingerprint 0, which is matched like any
    other. Duplicate rows are preserved, rows with a null id are dropped, empty input returns no
    rows, and other columns are ignored.
    """
    fingerprints = select_texts_with_id(docs, id_col, text_col).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints, "fingerprints"), radius, shard_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    **options,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows in the component share that id, the one whose values sort first is kept.
    """
    dedup_results = find_near_duplicates(
        docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col, **options
    ).selectExpr(
        "doc_id",
        "doc_id = component_id AS kept",
        "fingerprint AS mark",
        "component_id AS group",
    )
    return select_canonical_rows(
        docs, dedup_results, simhash(text_col, shingle_words), id_col
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int = 4096
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints",
    )
    edges = _find_edges(build_shards(distinct_fingerprints, radius, shard_size), radius)
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    components = distinct_fingerprints.join(roots, "doc_id", "left").select(
        "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )
    # Both sides are plain shuffles, so AQE can split the partition of a skewed fingerprint.
    joined = fingerprints.join(components, "fingerprint")
    return joined.select("doc_id", "fingerprint", "component_id")


def build_bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks to keep the expected bucket size small.
    """
    for num_blocks in count(radius + 1):
        bucket_size = num_fingerprints / 2 ** (64 * (num_blocks - radius) / num_blocks)
        can_add_block = (
            num_blocks < 64
            and math.comb(num_blocks + 1, radius) <= _MAX_BUCKETS_PER_FINGERPRINT
        )
        if bucket_size <= _TARGET_BUCKET_SIZE or not can_add_block:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_shards(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build one row per shard, numbered in bucket order, with its members and BK-trees as arrays.

    A shard's first and last buckets may span other shards. For each of the two, the row also stores
    masks of the bits that are 1 in all of its members and the bits that are 0 in all of them.
    """

    def build_partition_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), shard_size):
                shard = {
                    name: batch[name].slice(start, shard_size).to_numpy()
                    for name in _MEMBER_COLUMNS
                }
                shard["slot"] = build_trees(shard["bucket"], shard["fingerprint"])
                for prefix, bucket in zip(("first", "last"), shard["bucket"][[0, -1]]):
                    members = shard["fingerprint"][shard["bucket"] == bucket]
                    shard[f"{prefix}_bucket"] = bucket
                    shard[f"{prefix}_ones"] = np.bitwise_and.reduce(members)
                    shard[f"{prefix}_zeros"] = np.bitwise_and.reduce(~members)
                yield pa.record_batch({name: [value] for name, value in shard.items()})

    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
        for mask in build_bucket_masks(radius, distinct_fingerprints.count())
    ]
    return materialize(
        distinct_fingerprints.select(
            explode(array(*bucket_keys)).alias("bucket"), "fingerprint", "doc_id"
        )
        .orderBy("bucket", "fingerprint")
        .mapInArrow(build_partition_shards, _SHARD_SCHEMA)
        .withColumn("shard", monotonically_increasing_id()),
        "bk-trees",
    )


def find_shard_routes(shards: DataFrame, radius: int) -> DataFrame:
    """Pair each ``origin`` with every later ``shard`` that may hold a match for its last bucket.

    A bit that is 1 in all probes and 0 in all nodes, or vice versa, differs in every pair, so the
    number of such bits is a lower bound on the Hamming distance.
    """
    min_distance = expr(
        "bit_count((last_ones & first_zeros) | (last_zeros & first_ones))"
    )
    last_buckets = shards.selectExpr(
        "shard AS origin", "last_bucket AS shared", "last_ones", "last_zeros"
    )
    first_buckets = shards.selectExpr(
        "shard", "first_bucket AS shared", "first_ones", "first_zeros"
    )
    return (
        last_buckets.join(first_buckets, "shared")
        .filter((col("origin") < col("shard")) & (min_distance <= radius))
        .select("origin", "shard")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _find_edges(shards: DataFrame, radius: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``radius``."""
    last_bucket_start = array_position("bucket", col("last_bucket")).cast("int")
    last_buckets = shards.select(
        col("shard").alias("origin"),
        *(
            F.slice(name, last_bucket_start, size(name)).alias(name)
            for name in _MEMBER_COLUMNS
        ),
    )
    probes = shards.select("shard", *_MEMBER_COLUMNS).unionByName(
        last_buckets.join(find_shard_routes(shards, radius), "origin").select(
            "shard", *_MEMBER_COLUMNS
        )
    )
    trees = shards.select("shard", struct(*_MEMBER_COLUMNS, "slot").alias("trees"))
    # Broadcast the trees if their materialized size is within the session's threshold. Otherwise,
    # each tree is shuffled only to the tasks that probe it.
    threshold = (
        shards.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    trees = broadcast(trees) if estimated_bytes(shards) <= threshold else trees
    return probes.join(trees, "shard").mapInArrow(
        partial(_probe_shards, radius), "node long, root long"
    )


def _probe_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard with a batch of probes and reduce the matches to one edge per id."""
    for batch in batches:
        for row in batch.to_struct_array():
            probes = {name: row[name].values.to_numpy() for name in _MEMBER_COLUMNS}
            nodes = {
                name: value.values.to_numpy() for name, value in row["trees"].items()
            }
            forest = BKForest(nodes["bucket"], nodes["fingerprint"], nodes["slot"])
            ids = np.union1d(probes["doc_id"], nodes["doc_id"])
            probe_indices, node_indices = (
                np.searchsorted(ids, side["doc_id"]) for side in (probes, nodes)
            )
            roots = np.arange(len(ids))
            for probe, node in forest.search(
                probes["bucket"], probes["fingerprint"], radius
            ):
                roots = _union_pairs(roots, probe_indices[probe], node_indices[node])
            is_non_root = ids != ids[roots]
            yield pa.record_batch(
                {"node": ids[is_non_root], "root": ids[roots[is_non_root]]}
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find with full path compression. Each set's root is its minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
