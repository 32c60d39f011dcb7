"""Queries for sentiment scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models.inference import ModelBackend
from starsift.models.pretrained import (
    SENTIMENT_MODEL_CONFIG_KEY,
    StoredOnnxSentiment,
    resolve_loader,
)
from starsift.operators import sentiment
from starsift.operators.records import coerce_review_types
from starsift.plans.enrich import score_reviews
from starsift.queries.inputs import collected_texts, stored_texts
from starsift.queries.sql_parts import (
    COERCED_RATING,
    COLLECTED_TEXT_CTES,
    STORED_TEXT_CTES,
    is_blank,
)
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table


def mean_sentiment_by_bank_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score collected reviews by lexicon word counts and return the mean per bank and rating."""
    backend = sentiment.WordCountBackend(read_table(spark, data_dir, "lexicon"))
    return (
        collected_texts(spark, data_dir)
        .transform(coerce_review_types)
        .transform(sentiment.score_sentiment, backend)
        .transform(sentiment.mean_sentiment_by_bank_rating)
    )


MEAN_SENTIMENT_BY_BANK_RATING_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}
    SELECT bank, {COERCED_RATING} AS rating, count(*) AS review_count,
           round_even(round(avg(new_score) * 10000, 6), 0) / 10000 AS mean_sentiment_score
    FROM scored WHERE bank IS NOT NULL AND p != n GROUP BY 1, 2"""


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score each collected review by lexicon word counts."""
    backend = sentiment.WordCountBackend(read_table(spark, data_dir, "lexicon"))
    scored = sentiment.score_sentiment(collected_texts(spark, data_dir), backend)
    return scored.select("review_id", "sentiment_label", "sentiment_score")


SCORE_SENTIMENT_SQL = f"""
    WITH {COLLECTED_TEXT_CTES}
    SELECT review_id, new_label AS sentiment_label, new_score AS sentiment_score FROM scored"""


def score_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score each collected review with a logistic model using the lexicon's weights."""
    backend = sentiment.WordWeightBackend(read_table(spark, data_dir, "lexicon"))
    collected_reviews = read_table(spark, data_dir, "collected_reviews")
    return score_reviews(collected_reviews, backend, scratch_path(spark, "sentiment"))


SCORE_SENTIMENT_MODEL_SQL = f"""
    WITH {COLLECTED_TEXT_CTES},
    logits AS (
        SELECT review_id, greatest(-12, least(12, sum(coalesce(weight, 0))))::DOUBLE AS z
        FROM runs LEFT JOIN lexicon USING (word) WHERE place <= 512 GROUP BY review_id)
    SELECT review_id,
           CASE WHEN z >= 0 THEN 'POSITIVE' WHEN z < 0 THEN 'NEGATIVE'
                WHEN NOT {is_blank("review")} THEN 'UNCERTAIN' END AS sentiment_label,
           CASE WHEN NOT {is_blank("review")} THEN 1 / (1 + exp(-coalesce(z, 0))) END
               AS sentiment_score
    FROM collected_reviews LEFT JOIN logits USING (review_id)"""


def score_sentiment_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score each collected review with a pretrained model running on the executors.

    ``spark.starsift.sentimentModel`` selects the model. If unset, the model is loaded from the
    ``sentiment_model_files`` table. If loading fails, every row is labeled ``FAILED``.
    """
    if model_name := spark.conf.get(SENTIMENT_MODEL_CONFIG_KEY, None):
        model_loader = resolve_loader(model_name)
    else:
        model_loader = StoredOnnxSentiment(
            read_table(spark, data_dir, "sentiment_model_files")
        )
    collected_reviews = read_table(spark, data_dir, "collected_reviews")
    backend = ModelBackend(model_loader, on_load_error="mark")
    return score_reviews(collected_reviews, backend, scratch_path(spark, "sentiment"))


def normalize_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-weight model's labels with their confidence and normalized score."""
    backend = sentiment.WordWeightBackend(read_table(spark, data_dir, "lexicon"))
    predictions = backend.with_answers(collected_texts(spark, data_dir), "review")
    normalized = sentiment.normalize_sentiment(
        predictions.filter("confidence IS NOT NULL")
    )
    return normalized.select(
        "review_id", "sentiment_label", "confidence", "sentiment_score"
    )


NORMALIZE_SENTIMENT_SQL = f"""
    SELECT review_id, sentiment_label, greatest(sentiment_score, 1 - sentiment_score) AS confidence,
           sentiment_score
    FROM ({SCORE_SENTIMENT_MODEL_SQL}) WHERE sentiment_label != 'UNCERTAIN'"""


def filter_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews whose sentiment score is neither null nor the 0.5 placeholder."""
    return sentiment.filter_scored(read_table(spark, data_dir, "reviews"))


FILTER_SCORED_SQL = "SELECT * FROM reviews WHERE sentiment_score != 0.5"


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between stored sentiment and star ratings, per bank and overall."""
    return sentiment.sentiment_rating_agreement(read_table(spark, data_dir, "reviews"))


SENTIMENT_RATING_AGREEMENT_SQL = """
    WITH used AS (
        SELECT unnest([bank_id, NULL]) AS bank_id, rating >= 4 AS high, sentiment_score AS score
        FROM reviews WHERE rating IN (1, 2, 4, 5) AND sentiment_score != 0.5
        UNION ALL SELECT NULL, NULL, NULL),
    ranked AS (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM used WINDOW w AS (PARTITION BY bank_id ORDER BY score NULLS LAST))
    SELECT bank_id, count(*) FILTER (high) AS high_count, count(*) FILTER (NOT high) AS low_count,
           count(*) FILTER (high AND score < 0.5) AS high_but_negative,
           count(*) FILTER (NOT high AND score > 0.5) AS low_but_positive,
           avg((high = (score > 0.5))::INT) AS agreement,
           (sum(mid_rank) FILTER (high) - high_count * (high_count + 1) / 2)
               / nullif(high_count * low_count, 0) AS auc
    FROM ranked GROUP BY bank_id"""


def compare_sentiment_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored and lexicon labels to show the impact of switching backends."""
    backend = sentiment.WordCountBackend(read_table(spark, data_dir, "lexicon"))
    crosstab = sentiment.compare_sentiment_backends(
        stored_texts(spark, data_dir), backend
    )
    return crosstab.withColumnRenamed("new_label", "lexicon_label")


COMPARE_SENTIMENT_BACKENDS_SQL = f"""
    WITH {STORED_TEXT_CTES}
    SELECT sentiment_label AS stored_label, new_label AS lexicon_label, count(*) AS review_count,
           avg(abs(new_score - sentiment_score)) AS mean_gap
    FROM scored GROUP BY ALL"""
