"""Unit tests for operators, using small inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from starsift.operators import feed, keywords, quality, records
from starsift.operators.cleaning import LexiconCleaner, clean_text
from starsift.operators.english import english_lexicon
from starsift.operators.theme_analysis import frequent_theme_sets
from starsift.plans.enrich import Enricher
from starsift.schemas import BANKS, REVIEW_FEED, MissingColumnsError
from tests.helpers import assert_same_rows, collect_column, rows, table, texts
from tests.plain_python import strip

TAGGED_REVIEWS_SCHEMA = (
    "review_id bigint, review string, rating int, posted_at timestamp_ntz, bank string"
)


def test_dedup_uses_full_timestamp_and_treats_nulls_as_equal(spark):
    ten_am = datetime(2024, 1, 5, 10)
    eleven_am = datetime(2024, 1, 5, 11)
    tagged_df = table(
        spark,
        TAGGED_REVIEWS_SCHEMA,
        [
            (2, "Good app", 5, ten_am, "ALP"),
            (1, "Good app", 5, ten_am, "ALP"),
            (3, "Good app", 5, eleven_am, "ALP"),
            (4, "Good app", 5, ten_am, "BET"),
            (5, None, 1, ten_am, "ALP"),
            (6, None, 1, ten_am, "ALP"),
            (7, "Slow", None, ten_am, "BET"),
            (8, "Crash", 1, None, "GAM"),
            (9, "   ", 3, ten_am, "GAM"),
        ],
    ).selectExpr("*", "'Store' AS source")
    deduped_df = feed.dedup_reviews(tagged_df)
    assert collect_column(deduped_df, "review_id") == [1, 3, 4, 5, 7, 8, 9]
    assert collect_column(feed.drop_incomplete(deduped_df), "review_id") == [1, 3, 4, 9]
    assert rows(quality.missing_rate(deduped_df))[0] == (None, 7, 3, 8.57, False)


def test_feed_filters_can_be_set_or_disabled(spark):
    feed_df = table(
        spark, REVIEW_FEED, [(1, "a", "en", "et", "", 5), (2, "a", None, "us", "", 1)]
    )
    assert collect_column(feed.filter_feed(feed_df, None, None), "review_id") == [1, 2]
    assert collect_column(feed.filter_feed(feed_df, None, "us"), "review_id") == [2]
    assert collect_column(feed.filter_feed(feed_df, stars=1), "review_id") == []


def test_entity_column_is_selected_per_table_not_per_row(spark):
    df = table(spark, "bank_name string, app_name string", [("Alpha Bank", None)])
    assert rows(records.pick_entity_column(df), "bank") == [(None,)]


@pytest.mark.parametrize(
    "operator",
    [
        records.pick_entity_column,
        records.coerce_review_types,
        records.select_output_columns,
    ],
)
def test_missing_required_columns_fail_fast(spark, operator):
    with pytest.raises(MissingColumnsError):
        operator(texts(spark, "no bank, no rating"))


def test_missing_optional_output_columns_are_omitted(spark):
    df = table(
        spark, "rating string, extra int, bank string, review string", [("five",)]
    )
    assert records.select_output_columns(df).columns == ["review", "bank", "rating"]
    assert rows(records.coerce_review_types(df, invalid_rating=None), "rating") == [
        (None,)
    ]


def test_builtin_lexicon_enriches_english_reviews(spark):
    reviews = texts(
        spark, "It stopped working, crashes daily", "Doesn't lag. Loved it, great!"
    )
    enricher = Enricher.from_lexicon(english_lexicon(spark))
    enriched_df = enricher.enrich(
        reviews.selectExpr("*", "'ALP' AS bank", "'5' AS rating")
    )
    cleaned_texts = [" ".join(words) for words in collect_column(enriched_df, "words")]
    assert cleaned_texts == ["stop work crash daily", "lag love great"]
    assert collect_column(enriched_df, "sentiment_label") == ["NEGATIVE", "POSITIVE"]
    assert collect_column(enriched_df, "identified_themes") == [
        "Reliability & Bugs",
        "General/Other",
    ]


@pytest.mark.parametrize("copies, terms", [(5, 6), (4, 0)])
def test_tfidf_applies_min_doc_freq_and_ignores_empty_texts(spark, copies, terms):
    reviews = texts(spark, *["Slow money transfer"] * copies, "good app", "")
    vocabulary = keywords.fit_tfidf(
        clean_text(reviews, LexiconCleaner(english_lexicon(spark)))
    )
    assert_same_rows(
        rows(vocabulary, "doc_freq", "idf"), [(5, math.log(7 / 6) + 1)] * terms
    )


def test_frequent_theme_sets_avoid_combinatorial_explosion_on_rare_themes(spark):
    rare_themes = ",".join(f"stray {i}" for i in range(20_000))
    reviews = [("A, B", 5)] * 4 + [(f"B,{rare_themes},A", 0), (None, 1)]
    result = frequent_theme_sets(
        table(spark, "identified_themes string, rating int", reviews)
    )
    assert_same_rows(rows(result), [("A, B", 2, 5, 4.0, 1.2)])
