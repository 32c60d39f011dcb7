"""Shared query helpers for reading and cleaning review text."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import LexiconCleaner, clean_text
from starsift.operators.scaling import repartition_if_small
from starsift.sources.tables import read_table, read_tables


def collected_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``collected_reviews``, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(read_table(spark, data_dir, "collected_reviews"))


def stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``reviews``, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(read_table(spark, data_dir, "reviews"))


def cleaned_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``collected_reviews`` and add ``words`` and ``clean_review`` using the lexicon table."""
    reviews, lexicon = read_tables(spark, data_dir, "collected_reviews", "lexicon")
    return clean_text(repartition_if_small(reviews), LexiconCleaner(lexicon), "review")


def cleaned_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``reviews`` and add ``words`` and ``clean_review`` using the lexicon table."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return clean_text(
        repartition_if_small(reviews), LexiconCleaner(lexicon), "review_text"
    )
