"""Tests for canonical row selection in deduplication, with duplicate ids and column collisions."""

import pytest
from pyspark.sql.functions import create_map, lit

from starsift.llm.exact_dedup import drop_exact_duplicates
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.survivors import select_canonical_rows
from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import documents

DEDUP_FUNCTIONS = [drop_exact_duplicates, drop_near_duplicates]


@pytest.mark.parametrize("drop", DEDUP_FUNCTIONS)
def test_keeps_unique_text_over_duplicate_with_same_id(spark, drop):
    docs = documents(
        spark, ["a b", "a b", "other words", "a b"], ids=[1, 2, 2, 2]
    ).coalesce(1)
    assert rows(drop(docs), "doc_id", "text") == [(1, "a b"), (2, "other words")]


def test_keeps_all_distinct_texts_with_same_id(spark):
    docs = documents(spark, ["a", "b", "b", None, None], ids=[1, 1, 1, 2, 2])
    assert rows(drop_exact_duplicates(docs), "doc_id", "text") == [
        (1, "a"),
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize("drop", DEDUP_FUNCTIONS)
@pytest.mark.parametrize("texts", [["a b", "a  b"], ["a  b", "a b"]])
def test_canonical_row_is_independent_of_row_order_and_extra_columns(
    spark, drop, texts
):
    colliding_cols = dict.fromkeys(
        ["mark", "row", "group", "kept"], create_map(lit(1), lit(2))
    )
    docs = documents(spark, texts, ids=[7, 7]).coalesce(1).withColumns(colliding_cols)
    docs = docs.withColumnsRenamed({"doc_id": "key", "text": "body"})
    deduped_df = drop(docs, id_col="key", text_col="body")
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "key", "body") == [(7, "a  b")]


def test_skips_aggregation_when_ids_are_unique(spark):
    deduped_df = drop_exact_duplicates(documents(spark, ["a", "a", "b"]))
    assert "Aggregate" not in get_physical_plan(deduped_df)


def test_avoids_shuffling_texts_when_duplicates_are_rare(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    docs = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    flags_df = docs.selectExpr(
        "doc_id", "doc_id % 500 > 0 AS kept", "text mark", "text group"
    )
    deduped_df = select_canonical_rows(docs, flags_df, docs["text"], "doc_id")
    assert "Exchange hashpartitioning" not in get_physical_plan(deduped_df)
    assert rows(deduped_df, "doc_id") == [(n,) for n in range(50_000) if n % 500]
