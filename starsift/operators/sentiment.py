"""Sentiment scoring with pluggable backends, and evaluation of the scores."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    size,
    try_divide,
    when,
)

from starsift.functions.sentiment import (
    FAILED,
    NEGATIVE,
    FALLBACK_SCORE,
    POSITIVE,
    UNCERTAIN,
    is_answer,
    polarity,
)
from starsift.functions.text import tokenize_alphanumeric, is_blank
from starsift.functions.themes import is_high_rating, is_low_rating
from starsift.operators.cleaning import tokens_of
from starsift.operators.lookup import MAX_INLINE_ENTRIES, WordLookup
from starsift.operators.scaling import with_overall_row
from starsift.schemas import require_columns


class SentimentBackend(Protocol):
    """Interface for scoring raw text. See ``starsift.models`` for Python and trained backends."""

    def with_sentiment(self, reviews: DataFrame, text: str) -> DataFrame:
        """Add ``sentiment_label`` and ``sentiment_score``, from 0 (negative) to 1 (positive)."""


class WordCountBackend:
    """Scores a text with p positive and n negative lexicon words as (p + 1) / (p + n + 2).

    Requires no model or Python worker. Ties are labelled ``UNCERTAIN``.
    """

    def __init__(self, lexicon: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        entries = lexicon.filter("polarity != 0").selectExpr(
            "word", "polarity > 0 AS value"
        )
        self._is_positive = WordLookup(entries, inline_entries)

    def with_sentiment(self, reviews: DataFrame, text: str) -> DataFrame:
        tokens = tokens_of(reviews, text)
        matched = self._is_positive.apply(reviews, tokens, "_votes", then=array_compact)
        score = (size(array_remove("_votes", False)) + 1) / (size("_votes") + 2)
        label = when(score > FALLBACK_SCORE, POSITIVE).when(
            score < FALLBACK_SCORE, NEGATIVE
        )
        return matched.withColumns(
            {"sentiment_label": label.otherwise(UNCERTAIN), "sentiment_score": score}
        ).drop("_votes")


class WordWeightBackend:
    """Runs a linear model, supplied as the lexicon's ``weight`` column, inside the JVM.

    Input is truncated to ``max_tokens``, the length the model was trained on (``None`` disables
    truncation). Token weights are summed, clipped to +/- ``max_logit`` and passed through a
    sigmoid. A text without tokens gets no prediction.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        max_tokens: int | None = 512,
        max_logit: float = 12.0,
        inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        # Fixed-point integers sum exactly, so weights that cancel give 0 and a stable label.
        scaled_weight = F.round(col("weight") * 1_000_000).cast("bigint").alias("value")
        entries = lexicon.filter("weight != 0").select("word", scaled_weight)
        self._weights = WordLookup(entries, inline_entries)
        self._max_tokens = max_tokens
        self._max_logit = max_logit

    def with_sentiment(self, reviews: DataFrame, text: str) -> DataFrame:
        return normalize_sentiment(self.with_answers(reviews, text)).drop("confidence")

    def with_answers(self, reviews: DataFrame, text: str) -> DataFrame:
        """Add the raw ``sentiment_label`` and ``confidence``; null if there is no prediction."""
        tokens = tokenize_alphanumeric(text)
        if self._max_tokens is not None:
            tokens = F.slice(tokens, 1, self._max_tokens)
        weighted = self._weights.apply(
            reviews,
            tokens,
            "_weights",
            each=lambda word, weight: coalesce(weight, lit(0)),
        )
        total = aggregate("_weights", lit(0).cast("bigint"), lambda acc, w: acc + w)
        logit = col("_logit")
        abs_logit = when(logit.isNotNull(), least(F.abs(logit), lit(self._max_logit)))
        return (
            weighted.withColumn("_logit", when(size("_weights") > 0, total / 1_000_000))
            .withColumn(
                "sentiment_label", when(logit >= 0, POSITIVE).when(logit < 0, NEGATIVE)
            )
            .withColumn("confidence", 1 / (1 + exp(-abs_logit)))
            .drop("_weights", "_logit")
        )


def normalize_sentiment(predictions: DataFrame) -> DataFrame:
    """Convert a model's ``sentiment_label`` and ``confidence`` to a ``sentiment_score``.

    Rows without a prediction default to ``UNCERTAIN`` with a score of 0.5.
    """
    label = col("sentiment_label")
    return predictions.withColumns(
        {
            "sentiment_label": coalesce(label, lit(UNCERTAIN)),
            "sentiment_score": coalesce(
                polarity(label, col("confidence")), lit(FALLBACK_SCORE)
            ),
        }
    )


def score_sentiment(
    reviews: DataFrame, backend: SentimentBackend, text: str = "review"
) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` from the raw text; nulls for blank text."""
    scored = backend.with_sentiment(reviews, text)
    has_result = ~is_blank(text) | (col("sentiment_label") == FAILED)
    return scored.withColumns(
        {
            name: when(has_result, col(name))
            for name in ("sentiment_label", "sentiment_score")
        }
    )


def filter_scored(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose score is non-null and not exactly 0.5, regardless of label."""
    return reviews.filter(is_answer(col("sentiment_score")))


def mean_sentiment_by_bank_rating(reviews: DataFrame) -> DataFrame:
    """Return the mean non-fallback score per bank and rating, rounded to four decimal places."""
    require_columns(reviews, ["bank", "rating", "sentiment_score"])
    # Floating-point sums depend on order. Round off that error first so ties round consistently.
    mean = bround(F.round(avg(col("sentiment_score").cast("double")), 10), 4)
    return (
        filter_scored(reviews)
        .filter("bank IS NOT NULL")
        .groupBy("bank", "rating")
        .agg(count("*").alias("review_count"), mean.alias("mean_sentiment_score"))
    )


def compare_sentiment_backends(
    reviews: DataFrame, backend: SentimentBackend, text: str = "review_text"
) -> DataFrame:
    """Return the review count and mean absolute score difference per (stored, new) label pair."""
    stored = reviews.select(
        text,
        col("sentiment_label").alias("stored_label"),
        col("sentiment_score").cast("double").alias("stored_score"),
    )
    score_diff = F.abs(col("sentiment_score") - col("stored_score"))
    return (
        score_sentiment(stored, backend, text)
        .groupBy("stored_label", col("sentiment_label").alias("new_label"))
        .agg(count("*").alias("review_count"), avg(score_diff).alias("mean_gap"))
    )


def sentiment_rating_agreement(reviews: DataFrame) -> DataFrame:
    """Measure how well scores separate high and low ratings, per bank and overall (null ID).

    ``auc`` is the fraction of (high, low) pairs in which the high-rated review scores higher, with
    ties counting half. It is computed from counts per stored score (10,001 possible values from 0
    to 1), which avoids a pairwise join.
    """
    rating = col("rating")
    score = col("sentiment_score")
    score_counts = (
        filter_scored(reviews)
        .filter(rating.isin(1, 2, 4, 5))
        .groupBy("bank_id", "sentiment_score")
        .agg(
            count_if(is_high_rating(rating)).alias("high"),
            count_if(is_low_rating(rating)).alias("low"),
        )
    )
    score_counts = with_overall_row(score_counts, "bank_id", within=["sentiment_score"])
    cumulative_low = F.sum("low").over(Window.partitionBy("bank_id").orderBy(score))
    half_wins = col("high").cast("decimal(18,0)") * (2 * cumulative_low - col("low"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    totals = (
        score_counts.withColumn("half_wins", half_wins)
        .groupBy("bank_id")
        .agg(
            F.sum("high").alias("high_count"),
            F.sum("low").alias("low_count"),
            sum_if("high", score < FALLBACK_SCORE).alias("high_but_negative"),
            sum_if("low", score > FALLBACK_SCORE).alias("low_but_positive"),
            F.sum("half_wins").cast("double").alias("half_wins"),
        )
    )
    high = col("high_count")
    low = col("low_count")
    agreement_count = high + low - col("high_but_negative") - col("low_but_positive")
    return totals.withColumns(
        {
            "agreement": try_divide(agreement_count, high + low),
            "auc": try_divide("half_wins", 2.0 * high * low),
        }
    ).drop("half_wins")
