"""Tests for apportionment and weighted source mixing."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    plan_mix,
    sainte_lague,
)
from tests.helpers import collect_column, rows, table
from tests.llm.corpora import words


def make_documents(spark, entries):
    """Build a documents DataFrame from (doc_id, source, word count) tuples."""
    records = [(doc_id, source, "word " * size) for doc_id, source, size in entries]
    return table(spark, "doc_id bigint, source string, text string", records)


def reference_targets(weights: list[int], sizes: list[int]) -> list[Fraction]:
    capped: set[int] = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[n] for n in capped)
        share = Fraction(
            remaining, sum(w for n, w in enumerate(weights) if n not in capped)
        )
        targets = [
            3 * sizes[n] if n in capped else share * w for n, w in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        ):
            return targets
        capped |= over_cap


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda n: Fraction(votes[n], 2 * allocated[n] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == allocated


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 5), st.sampled_from([0, 1, 7, 40, 1000])), min_size=1
    )
)
def test_excess_over_cap_is_redistributed(sources):
    weights, sizes = map(list, zip(*sources))
    caps = [3 * size for size in sizes]
    actual = allocate_capped_targets(
        Fraction(sum(sizes)), list(map(Fraction, weights)), caps
    )
    assert actual == reference_targets(weights, sizes)


def test_query_meets_source_targets_within_tolerance(spark, data_dir, corpus):
    plan_by_id = {
        row.doc_id: row for row in queries.source_mixing(spark, data_dir).collect()
    }
    by_source = defaultdict(list)
    for document in sorted(corpus, key=lambda row: row["source"]):
        row = plan_by_id.pop(document["doc_id"])
        assert (
            row.size == len(words(document["text"])) and 0 <= row.taken <= 3 * row.size
        )
        by_source[document["source"]].append(row)
    sizes = [sum(row.size for row in source_rows) for source_rows in by_source.values()]
    targets = reference_targets([(5, 2, 1)[n % 3] for n in range(len(sizes))], sizes)
    for source_rows, size, target in zip(by_source.values(), sizes, targets):
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)


def test_skewed_source_is_sharded_and_plan_is_deterministic_per_seed(spark):
    entries = [(n, "hot" if n % 10 else None, 1 + n % 37) for n in range(2000)] + [
        (-1, "tiny", 4)
    ]
    docs = make_documents(spark, entries)
    weights = {"hot": 3, "tiny": 1, None: 1}
    plan = plan_mix(docs, weights).collect()
    assert rows(plan_mix(docs.repartition(5), weights)) == sorted(plan)
    assert rows(plan_mix(docs, weights, seed=1)) != sorted(plan)
    assert [row.taken for row in plan if row.source == "tiny"] == [12]
    hot_rows = [row for row in plan if row.source == "hot"]
    assert len({row.shard for row in hot_rows}) == 8
    assert sum(row.taken for row in hot_rows) == pytest.approx(
        hot_rows[0].target, abs=1
    )
    assert (
        max(Counter(row.shard for row in hot_rows if row.taken % row.size).values())
        <= 2
    )


def test_mix_upsamples_or_drops_whole_documents(spark):
    entries = [
        (1, "up", 10),
        (2, "up", 10),
        (2, "up", 10),
        (3, "unweighted", 60),
        (4, "up", 0),
    ]
    mixed_df = mix_sources(make_documents(spark, entries), {"up": 1})
    assert rows(mixed_df) == [(n, "up", "word " * 10) for n in [1] * 3 + [2] * 6]


def test_handles_edge_case_texts_null_ids_and_empty_input(
    spark, odd_docs, odd_texts, no_docs
):
    sizes = [len(words(text)) for text in odd_texts]
    plan_df = plan_mix(odd_docs, queries.repeating_weights, block_words=1)
    assert rows(plan_df, "doc_id", "size", "taken") == [
        (n, s, s) for n, s in enumerate(sizes)
    ]
    mixed_df = mix_sources(odd_docs, {None: 1})
    assert mixed_df.columns == odd_docs.columns
    assert collect_column(mixed_df, "doc_id", by="doc_id") == [
        n for n, size in enumerate(sizes) if size
    ]
    null_id_plan_df = plan_mix(
        make_documents(spark, [(None, "a", 2), (1, "b", 0)]), queries.repeating_weights
    )
    assert rows(null_id_plan_df, "doc_id", "target", "taken") == [
        (None, 2.0, 2),
        (1, 0.0, 0),
    ]
    assert mix_sources(no_docs, {}).isEmpty()
