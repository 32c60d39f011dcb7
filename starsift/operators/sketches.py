"""Approximate aggregations using mergeable sketches, which avoid the shuffle cost of exact ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from starsift.functions.dates import month_start, format_month
from starsift.functions.text import term_length
from starsift.operators.scaling import SALT
from starsift.operators.sentiment import filter_scored
from starsift.operators.terms import drop_short_words, term_occurrences

# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14
_MERGE_FAN_IN = 256


def approx_distinct_reviews(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct reviews per app and month, and per app (null month)."""
    dated = feed.filter("posted_at IS NOT NULL").withColumn(
        "month", month_start(col("posted_at"))
    )
    return _distinct_with_subtotal(
        dated, "review_id", kept="app_id", rolled_up="month"
    ).select(
        "app_id",
        format_month(col("month")).alias("month_year"),
        col("rows").alias("feed_rows"),
        col("estimate").alias("distinct_reviews"),
    )


def approx_vocabulary_by_bank(cleaned: DataFrame) -> DataFrame:
    """Count occurrences and estimate distinct terms per length, by bank and overall (null ID)."""
    terms = term_occurrences(drop_short_words(cleaned), "bank_id")
    terms = terms.withColumn("term_length", term_length("term"))
    return _distinct_with_subtotal(
        terms, "term", kept="term_length", rolled_up="bank_id"
    ).select(
        "bank_id",
        "term_length",
        col("rows").alias("term_count"),
        col("estimate").alias("distinct_terms"),
    )


def approx_frequent_terms(cleaned: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find terms with a frequency above 1 / ``inverse_support`` among terms of the same length.

    Frequent-item sketches are shuffled instead of terms. A sketch of ``m`` counters has an error of
    at most 3.5 / m of all occurrences, here under a quarter of the threshold. No frequent term is
    therefore missed, and none below half the threshold is reported.
    """
    num_counters = lit(16 * inverse_support)
    top_k = lit(2 * inverse_support)
    total = F.sum("total_count").alias("total_count")
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    sketches = (
        term_occurrences(drop_short_words(cleaned))
        .withColumn(SALT, spark_partition_id() % _MERGE_FAN_IN)
        .groupBy(term_length("term").alias("term_length"), SALT)
        .agg(
            count("*").alias("total_count"),
            call_function("approx_top_k_accumulate", col("term"), num_counters).alias(
                "sketch"
            ),
        )
        .groupBy("term_length")
        .agg(total, merged_sketch.alias("sketch"))
    )
    top_terms = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        sketches.select(
            "term_length", "total_count", top_terms.alias("term", "estimated_count")
        )
        .filter(col("estimated_count") * inverse_support > col("total_count") * 0.75)
        .select("term", "term_length", "total_count", "estimated_count")
    )


def approx_sentiment_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate non-fallback score quartiles per bank and rating; rank error <= 1 / ``accuracy``."""
    score = col("sentiment_score").cast("double")
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    estimates = percentile_approx(score, list(quartiles.values()), accuracy)
    return (
        filter_scored(reviews)
        .groupBy("bank_id", "rating")
        .agg(
            count("*").alias("review_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quartiles)),
        )
    )


def _distinct_with_subtotal(
    df: DataFrame, column: str, kept: str, rolled_up: str
) -> DataFrame:
    """Build HyperLogLog sketches at the finest grain in one pass and merge them for subtotals."""
    return (
        df.groupBy(kept, rolled_up)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(column, _REGISTER_BITS).alias("sketch"),
        )
        .groupingSets([[kept, rolled_up], [kept]], kept, rolled_up)
        .agg(
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
