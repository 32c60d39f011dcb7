"""Repair stored reviews in place, upserting only the affected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starsift.functions.sentiment import UNCERTAIN, is_labelled
from starsift.operators.cleaning import Cleaner, clean_text
from starsift.operators.scaling import repartition_if_small
from starsift.operators.sentiment import SentimentBackend, score_sentiment
from starsift.operators.themes import KeywordMatcher, assign_themes
from starsift.sources.scratch import checkpoint
from starsift.sources.stored_table import StoredTable


def needs_rescoring() -> Column:
    """Return a predicate for reviews whose sentiment label is missing, failed or uncertain."""
    label = col("sentiment_label")
    return ~is_labelled(label) | (label == UNCERTAIN)


def rescore_failed_reviews(
    reviews: StoredTable, backend: SentimentBackend
) -> DataFrame:
    """Rescore reviews matching ``needs_rescoring`` and return all rows with a ``rescored`` flag."""
    failed = repartition_if_small(reviews.read()).filter(needs_rescoring())
    rescored = reviews.upsert(score_sentiment(failed, backend, "review_text"))
    flags = rescored.select("review_id", lit(True).alias("rescored"))
    return reviews.read().join(flags, "review_id", "left").fillna(False, ["rescored"])


def retag_themes(
    reviews: StoredTable, cleaner: Cleaner, matcher: KeywordMatcher
) -> DataFrame:
    """Retag all reviews with the current rules and return old and new themes for changed rows."""
    changed = checkpoint(
        repartition_if_small(reviews.read())
        .withColumnRenamed("identified_themes", "old_themes")
        .transform(clean_text, cleaner, "review_text")
        .transform(assign_themes, matcher)
        .filter("NOT identified_themes <=> old_themes")
        .drop("words", "clean_review")
    )
    reviews.upsert(changed)
    return changed.selectExpr(
        "review_id", "old_themes", "identified_themes AS new_themes"
    )
