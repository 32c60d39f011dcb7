"""Tests that the helpers for data skew and large lookups match their unoptimized equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.operators import scaling
from starsift.operators.cleaning import LexiconCleaner, clean_text
from starsift.operators.history import build_review_versions
from starsift.operators.keywords import fit_tfidf, tfidf_vectors
from starsift.operators.sentiment import (
    WordCountBackend,
    WordWeightBackend,
    score_sentiment,
)
from starsift.queries import feed, keywords
from starsift.queries.inputs import cleaned_collected
from starsift.schemas import LEXICON
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_matches_sql,
    collect_column,
    get_physical_plan,
    sum_plan_metric,
    rows,
    table,
    texts,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 50 END AS key"
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id", key_expr, "hash(id) % 100 AS value"
    )


@pytest.mark.parametrize("count", [3, 500, 1200])
@pytest.mark.parametrize("keys", [["key"], []])
def test_top_rows_match_row_number_window(skewed, keys, count):
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("value", "id"))
    expected = skewed.withColumn("place", row_number).filter(col("place") <= count)
    assert rows(
        scaling.top_rows(skewed, keys, ["value", "id"], count, "place")
    ) == rows(expected)


def test_group_totals_match_window_aggregates(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select("*", F.count("*").over(window), F.min("id").over(window))
    aggregations = {"size": (F.sum, lit(1)), "first": (F.min, col("id"))}
    assert rows(
        scaling.with_group_totals(skewed, ["key"], "id", **aggregations)
    ) == rows(expected)


def test_salting_splits_hot_key_into_small_buckets(skewed):
    bucket_counts = (
        scaling.with_salt(skewed, "id").filter("key = 0").groupBy(scaling.SALT).count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] < 50


def test_row_numbers_follow_sort_order_across_partitions(skewed, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = scaling.number_rows(skewed, "number", ["value", "id"], start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row[2] for row in rows(numbered_df, "value", "id", "number")] == list(
        range(10, 3010)
    )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(skewed):
    numbered_df = scaling.number_rows(skewed.filter("id < 5 OR id >= 2995"), "number")
    assert collect_column(numbered_df, "number", by="id") == list(range(1, 11))
    assert scaling.number_rows(skewed.filter("id < 0"), "number").collect() == []


def test_range_splits_are_ordered_and_contain_each_row_once(skewed):
    splits = [
        collect_column(df, "id", by="id")
        for df in scaling.split_by_range(skewed, "id", 3)
    ]
    assert [len(ids) for ids in splits] == pytest.approx([1000] * 3, abs=10)
    assert sum(splits, []) == list(range(3000))


def test_lookup_is_broadcast_only_below_threshold(spark, data_dir, skewed, setting):
    banks = read_table(spark, data_dir, "banks")

    def get_join_plan() -> str:
        lookup_df = scaling.broadcast_if_small(
            banks.selectExpr("bank_id AS key"), [banks]
        )
        return get_physical_plan(skewed.join(lookup_df, "key", "left"))

    assert "BroadcastHashJoin" in get_join_plan()
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(
    "step, part",
    [
        (clean_text, LexiconCleaner),
        (score_sentiment, WordCountBackend),
        (score_sentiment, WordWeightBackend),
    ],
)
def test_large_lexicon_join_matches_inline_lookup(spark, awkward_dir, step, part):
    reviews, lexicon = read_tables(spark, awkward_dir, "collected_reviews", "lexicon")
    reviews = reviews.drop("review_id")
    joined_df = step(reviews, part(lexicon, inline_entries=2))
    assert "Join" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(step(reviews, part(lexicon)))


def test_lexicon_lookup_handles_very_long_word(spark):
    long_word = "a" * 100_000
    lexicon = table(
        spark, LEXICON, [(long_word, "scream", False), ("bugs", "bug", False)]
    )
    cleaned_df = clean_text(texts(spark, f"bugs {long_word}"), LexiconCleaner(lexicon))
    assert collect_column(cleaned_df, "clean_review") == ["bug scream"]


def test_chunked_review_versions_match_reference_sql(spark, awkward_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    versions = build_review_versions(
        read_table(spark, awkward_dir, "review_feed"), fetches_per_task=2
    )
    assert_matches_sql(versions.toArrow(), feed.REVIEW_EDIT_HISTORY_SQL, awkward_dir)


def test_neighbours_across_chunks_match_unchunked_window(skewed, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keyed_df = skewed.filter("key IS NOT NULL")
    chunked_df = scaling.with_ordered_chunks(keyed_df, "key", "id")
    assert chunked_df.filter("key = 0").select(scaling.CHUNK).distinct().count() > 2
    result = scaling.with_neighbours(chunked_df, "key", "id", "value").drop(
        scaling.CHUNK
    )
    assert rows(result) == rows(scaling.with_neighbours(keyed_df, "key", "id", "value"))


def test_idf_join_avoids_shuffling_frequent_terms(spark, awkward_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    cleaned_df = cleaned_collected(spark, awkward_dir)
    vocabulary = materialize(fit_tfidf(cleaned_df), "vocabulary")
    shuffle_records = []
    for limit in (1, 20, 10_000):
        vectors = tfidf_vectors(cleaned_df, vocabulary, broadcast_terms=limit)
        assert_matches_sql(
            vectors.select("*").toArrow(), keywords.TFIDF_VECTORS_SQL, awkward_dir
        )
        shuffle_records.append(
            sum_plan_metric(vectors, "Exchange", "shuffleRecordsWritten")
        )
    doc_freqs = [count for (count,) in reversed(rows(vocabulary, "doc_freq"))]
    assert shuffle_records[0] - shuffle_records[1] == sum(doc_freqs[1:20])
    assert shuffle_records[2] == sum(doc_freqs)
