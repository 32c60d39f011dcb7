"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.themes import is_low_rating
from starsift.operators import sampling, sketches
from starsift.queries.inputs import cleaned_stored
from starsift.sources.tables import read_table


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviews in the feed per app and month."""
    return sketches.approx_distinct_reviews(read_table(spark, data_dir, "review_feed"))


def approx_vocabulary_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per bank in stored reviews, to size a vocabulary before fitting."""
    return sketches.approx_vocabulary_by_bank(cleaned_stored(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in low-rated reviews, with approximate counts."""
    complaints = cleaned_stored(spark, data_dir).filter(is_low_rating(col("rating")))
    return sketches.approx_frequent_terms(complaints)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quartiles per bank and rating, to show polarization a mean would hide."""
    return sketches.approx_sentiment_quantiles(read_table(spark, data_dir, "reviews"))


def sample_reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample 400 stored reviews per bank for manual label and theme checks."""
    reviews = read_table(spark, data_dir, "reviews")
    sample = sampling.sample_reviews_per_bank(reviews)
    return sample.drop("review_date", "sentiment_score", "source")


def bootstrap_bank_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the uncertainty in each bank's mean rating and in which bank ranks first."""
    return sampling.bootstrap_bank_ratings(read_table(spark, data_dir, "reviews"))
