"""Deterministic sampling. Results depend only on the data and seed, so task retries are safe."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    pandas_udf,
    percentile,
    posexplode,
    struct,
    xxhash64,
)

from starsift.functions.themes import is_star_rating
from starsift.operators.insights import mean_rating, rating_totals
from starsift.operators.quality import MIN_REVIEWS_PER_BANK
from starsift.operators.scaling import top_rows
from starsift.sources.scratch import checkpoint


def sample_reviews_per_bank(
    reviews: DataFrame, size: int = MIN_REVIEWS_PER_BANK, seed: int = 0
) -> DataFrame:
    """Sample each bank's reviews uniformly. ``sample_weight`` is the inverse sampling fraction."""
    sort_key = xxhash64("review_id", lit(seed))
    sampled = top_rows(reviews, ["bank_id"], [sort_key, "review_id"], size, "draw_no")
    weight = count("*") / least(count("*"), lit(size))
    weights = reviews.groupBy("bank_id").agg(weight.alias("sample_weight"))
    return sampled.join(weights, "bank_id").select(*reviews.columns, "sample_weight")


def bootstrap_bank_ratings(
    reviews: DataFrame, resamples: int = 200, min_reviews: int = 30, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each bank's mean star rating.

    ``best_share`` is the fraction of resamples in which the bank ranks first.

    Sampling n reviews with replacement is one multinomial draw over the bank's five rating counts,
    so reviews are read once and the resampling cost is independent of the review count.
    """
    rating = col("rating")
    star_counts = array(*(count_if(rating == stars) for stars in range(1, 6)))
    bank_stats = checkpoint(
        reviews.where(is_star_rating(rating))
        .groupBy("bank_id")
        .agg(*rating_totals(reviews), star_counts.alias("star_counts"))
        .where(col("review_count") >= min_reviews)
        .select(
            "bank_id", "review_count", mean_rating(), _resampled_means(resamples, seed)
        )
    )
    replicates = bank_stats.select("*", posexplode("means").alias("resample", "mean"))
    best_shares = (
        replicates.groupBy("resample")
        .agg(min_by("bank_id", struct(-col("mean"), "bank_id")).alias("bank_id"))
        .groupBy("bank_id")
        .agg((count("*") / resamples).alias("best_share"))
    )
    intervals = replicates.groupBy("bank_id", "review_count", "avg_rating").agg(
        percentile("mean", 0.025).alias("low_rating"),
        percentile("mean", 0.975).alias("high_rating"),
    )
    return intervals.join(best_shares, "bank_id", "left").fillna(0.0, ["best_share"])


def _resampled_means(resamples: int, seed: int) -> Column:
    def bootstrap_means(bank_seed: int, counts: np.ndarray) -> np.ndarray:
        size = counts.sum()
        rng = np.random.default_rng(int(bank_seed) % 2**64)
        return rng.multinomial(size, counts / size, resamples) @ np.arange(1, 6) / size

    @pandas_udf("array<double>")
    def bootstrap_means_udf(bank_seeds: pd.Series, star_counts: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(bootstrap_means, bank_seeds, star_counts)), dtype=object
        )

    return bootstrap_means_udf(xxhash64("bank_id", lit(seed)), "star_counts").alias(
        "means"
    )
