"""Tests for exact deduplication and its underlying radix trie."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starsift.llm.radix_trie import RadixTrie
from tests.helpers import collect_column, rows
from tests.llm.corpora import assert_matches_table_sql, documents, save_tables


def reference_duplicate_groups(keys: list[bytes]) -> list[tuple]:
    groups = {
        key: [n for n, other in enumerate(keys) if other == key]
        for key in sorted(set(keys))
    }
    return [(key, -indices[-1], indices) for key, indices in groups.items()]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=7).map(str.encode)))
def test_trie_groups_equal_keys_even_if_one_is_a_prefix_of_another(keys):
    trie = RadixTrie()
    for index, key in enumerate(keys):
        trie.insert(key, -index, index)
    assert list(trie.entries()) == reference_duplicate_groups(keys)


@pytest.mark.parametrize("prefix", [b"", b"all keys start alike "])
def test_trie_merges_spilled_subtrees_and_deletes_spill_files(tmp_path, prefix):
    rng = random.Random(0)
    keys = [prefix + bytes(rng.choices(b"abc", k=rng.randrange(6))) for _ in range(600)]
    with RadixTrie(f"file:{tmp_path}/spills", memory_bytes=20_000) as trie:
        for index, key in enumerate(keys):
            trie.insert(key, -index, index)
        assert len(list(tmp_path.glob("spills/*"))) > 3
        assert list(trie.entries()) == reference_duplicate_groups(keys)
    assert not list(tmp_path.glob("spills/*"))


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_dedup(spark, data_dir)
    assert_matches_table_sql(result_df, queries.EXACT_DEDUP_SQL, data_dir, "documents")


def test_edge_case_texts_match_reference_sql_when_spilling(odd_docs, tmp_path):
    result_df = find_exact_duplicates(odd_docs, memory_bytes=1000)
    folder = save_tables(tmp_path, documents=odd_docs.select("doc_id", "text"))
    assert_matches_table_sql(result_df, queries.EXACT_DEDUP_SQL, folder, "documents")


def test_hot_key_forms_single_duplicate_group(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    docs = documents(
        spark, ["hot  text" if n % 3 == 2 else f"text {n}" for n in range(900)]
    )
    actual = rows(
        find_exact_duplicates(docs.repartition(4)), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(n, 2, 300) if n % 3 == 2 else (n, n, 1) for n in range(900)]


def test_keeps_one_of_identical_rows_and_drops_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "a", "a", "b"], ids=[7, 7, 9, None, None]
    ).repartition(3)
    actual = rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == [(7, 7, 3, False), (7, 7, 3, True), (9, 7, 3, False)]
    assert rows(drop_exact_duplicates(docs), "doc_id", "text") == [(7, "a")]


def test_deduplication_preserves_columns_and_handles_empty_input(
    odd_docs, odd_texts, no_docs
):
    result_df = drop_exact_duplicates(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert set(range(len(odd_texts))) - set(
        collect_column(result_df, "doc_id", by="doc_id")
    ) == {1, 6}
    assert drop_exact_duplicates(no_docs).isEmpty()
