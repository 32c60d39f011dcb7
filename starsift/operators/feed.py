"""Transform the raw app store feed into clean reviews."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, when

from starsift.functions.dates import format_date
from starsift.functions.themes import is_star_rating
from starsift.operators.scaling import top_rows

# Default app store request parameters and the source label for a collection run.
LANGUAGE = "en"
COUNTRY = "et"
REVIEWS_PER_APP = 500
FEED_SOURCE = "Google Play"

# Deduplication uses the full timestamp, so the same text posted twice in a day is not a duplicate.
REVIEW_DEDUP_KEYS = ("bank", "review", "rating", "posted_at")
CRITICAL_COLUMNS = ("review", "rating", "posted_at")


def union_feeds(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def in_locale(language: str | None = LANGUAGE, country: str | None = COUNTRY) -> Column:
    """Return whether a feed row matches the language and country; ``None`` matches any value."""
    condition = lit(True)
    if language is not None:
        condition &= col("lang") == language
    if country is not None:
        condition &= col("country") == country
    return condition


def filter_feed(
    feed: DataFrame,
    language: str | None = LANGUAGE,
    country: str | None = COUNTRY,
    stars: int | None = None,
) -> DataFrame:
    """Filter the feed by locale and, optionally, by star rating."""
    feed = feed.filter(in_locale(language, country))
    return feed if stars is None else feed.filter(col("score") == stars)


def latest_per_app(feed: DataFrame, count: int = REVIEWS_PER_APP) -> DataFrame:
    """Return each app's latest rows with ``recency_rank``, counting duplicates; null dates last."""
    return top_rows(feed, ["app_id"], _newest_first(feed), count, "recency_rank")


def latest_per_app_and_star(feed: DataFrame, count: int = REVIEWS_PER_APP) -> DataFrame:
    """Return the latest rows per app and rating (1 to 5), so rare ratings stay represented."""
    rated = feed.filter(is_star_rating(col("score")))
    return top_rows(
        rated, ["app_id", "score"], _newest_first(feed), count, "recency_rank"
    )


def tag_reviews(
    feed: DataFrame, apps: DataFrame, source: str = FEED_SOURCE
) -> DataFrame:
    """Filter to tracked apps, add ``bank`` and ``source``, and rename to the review schema."""
    return (
        feed.join(apps.select("app_id", "bank"), "app_id")
        .withColumnsRenamed({"content": "review", "score": "rating"})
        .withColumn("source", lit(source))
    )


def dedup_reviews(tagged: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the lowest ``review_id`` and the row count as ``copies``.

    Uses an aggregation rather than a window, so duplicates are combined map-side before shuffling.
    """
    return tagged.groupBy(*REVIEW_DEDUP_KEYS, "source").agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("copies")
    )


def is_complete() -> Column:
    """Return whether text, rating and time are non-null. Blank text and invalid ratings pass."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in CRITICAL_COLUMNS))


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null text, rating or timestamp."""
    return reviews.filter(is_complete())


def normalize_date(reviews: DataFrame) -> DataFrame:
    """Add ``review_date``: ``posted_at`` formatted as ``YYYY-MM-DD``."""
    return reviews.withColumn("review_date", format_date(col("posted_at")))


def get_rejected_rows(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the feed rows that cleaning drops, with a ``reason``: untracked_app or incomplete."""
    incomplete = (
        col("content").isNull() | col("score").isNull() | col("posted_at").isNull()
    )
    reason = when(col("bank").isNull(), "untracked_app").when(incomplete, "incomplete")
    return (
        feed.join(apps.select("app_id", "bank"), "app_id", "left")
        .select(*feed.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _newest_first(feed: DataFrame) -> list[Column | str]:
    tie_breakers = [
        name for name in ("review_id", "fetched_at") if name in feed.columns
    ]
    return [desc_nulls_last("posted_at"), *tie_breakers]
