"""Tests for SimHash near-duplicate detection against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from starsift.llm import queries
from starsift.llm.bk_trees import ROOT, BKForest, build_trees
from starsift.llm.components import connected_components
from starsift.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
    build_shards,
    find_shard_routes,
    simhash,
)
from tests.helpers import collect_column, rows, table
from tests.llm.corpora import documents, words


def plain_fingerprint(text: str | None) -> int:
    tokens = [word.lower() for word in words(text)]
    starts = range(max(len(tokens) - 3, 1)) if tokens else []
    shingles = [b" ".join(tokens[start : start + 4]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[int]:
    roots: dict[int, int] = {}
    for start in range(len(fingerprints)):
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in queue:
            for candidate, value in enumerate(fingerprints):
                if (
                    candidate not in roots
                    and (value ^ fingerprints[node]).bit_count() <= radius
                ):
                    roots[candidate] = start
                    queue.append(candidate)
    return [roots[n] for n in range(len(fingerprints))]


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping up to six bits of an earlier one or of a random value."""
    rng, fingerprints = random.Random(0), [2**63 + 5]
    while len(fingerprints) < count:
        base = rng.choice(
            [
                fingerprints[0],
                fingerprints[-1],
                rng.choice(fingerprints),
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return fingerprints


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_query_matches_brute_force(spark, data_dir, corpus):
    fingerprints = [plain_fingerprint(row["text"]) for row in corpus]
    expected = [
        (row["doc_id"], f"{value:016x}", corpus[root]["doc_id"])
        for row, value, root in zip(
            corpus, fingerprints, reference_components(fingerprints, 4)
        )
    ]
    assert rows(queries.simhash_near_dedup(spark, data_dir)) == expected


def test_edge_case_texts_match_brute_force(odd_docs, odd_texts):
    fingerprints = list(map(plain_fingerprint, odd_texts))
    expected = zip(
        range(len(odd_texts)),
        to_signed_int64(fingerprints),
        reference_components(fingerprints, 4),
    )
    assert rows(find_near_duplicates(odd_docs)) == list(expected)
    assert fingerprints[:3] == [0, 0, 0] and len(set(fingerprints[4:8])) == 1


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    docs = documents(spark, ["École  DU\tSoir"])
    hashes_df = docs.select(simhash("text"), xxhash64(lit("École du soir")))
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_bk_trees_are_keyed_by_hamming_distance_and_find_all_pairs(radius):
    values = sorted(set(make_clustered_fingerprints(400)))
    buckets = np.arange(len(values)) // 150
    slots = build_trees(buckets, to_signed_int64(values))
    edges = [(n, *divmod(slot, 65)) for n, slot in enumerate(slots) if slot != ROOT]
    assert all(
        (values[n] ^ values[parent]).bit_count() == distance
        for n, parent, distance in edges
    )
    matches = BKForest(buckets, to_signed_int64(values), slots).search(
        buckets, to_signed_int64(values), radius
    )
    assert sorted(pair for probes, nodes in matches for pair in zip(probes, nodes)) == [
        (a, b)
        for a in range(len(values))
        for b in range(len(values))
        if buckets[a] == buckets[b] and (values[a] ^ values[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, masks", [(10**5, 5), (10**8, 15), (10**10, 35)])
def test_near_duplicates_share_bucket_at_every_corpus_size(count, masks):
    rng = random.Random(0)
    bucket_masks = build_bucket_masks(4, count)
    assert len(bucket_masks) == masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in bucket_masks)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_multi_shard_buckets_preserve_components(spark, setting, broadcast_threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    values = make_clustered_fingerprints(600)
    df = table(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(to_signed_int64(values).tolist()),
    )
    components_df = group_fingerprints(df, radius=4, shard_size=16)
    assert collect_column(
        components_df, "component_id", by="doc_id"
    ) == reference_components(values, 4)


def test_shard_routes_are_pruned_by_prefix_distance(spark):
    # All combinations of ten odd-position bits. They share one even-bit bucket spanning 128 shards.
    values = [
        sum((n >> bit & 1) << 2 * bit + 1 for bit in range(10)) for n in range(1024)
    ]
    df = table(spark, "doc_id bigint, fingerprint bigint", enumerate(values))
    assert (
        128 <= find_shard_routes(build_shards(df, 1, 8), 1).count() < 128 * 127 / 2 / 4
    )
    sample = random.Random(0).sample(values, 150)
    df = table(spark, "doc_id bigint, fingerprint bigint", enumerate(sample))
    components_df = group_fingerprints(df, radius=1, shard_size=2)
    assert collect_column(
        components_df, "component_id", by="doc_id"
    ) == reference_components(sample, 1)


def test_connected_components_converges_quickly_on_long_chain(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = table(
        spark, "a bigint, b bigint", [*zip(chain, chain[1:]), (900, 901), (950, 950)]
    )
    components_df = connected_components(edges_df, max_steps=15)
    assert rows(components_df) == [*((n, 0) for n in range(1, 200)), (901, 900)]


def test_component_id_propagates_to_leaves_when_star_center_merges_last(spark):
    edges_df = table(spark, "a bigint, b bigint", [(3, 2), (4, 2), (4, 1)])
    assert rows(connected_components(edges_df)) == [(2, 1), (3, 1), (4, 1)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_docs):
    docs = documents(
        spark, ["A b", "a B", "a B", "other", "no id"], ids=[5, 3, 3, 8, None]
    )
    assert rows(drop_near_duplicates(docs), "doc_id", "text") == [
        (3, "a B"),
        (8, "other"),
    ]
    assert drop_near_duplicates(no_docs).isEmpty()
