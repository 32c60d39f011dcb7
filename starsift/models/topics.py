"""Unsupervised topic modeling of reviews, for comparison with the manually defined themes.

Most reviews are a few words on one subject, too short for latent Dirichlet allocation to infer a
topic mixture. The model is therefore a mixture of unigrams, one topic per review, fitted by
expectation maximization (Nigam et al., 2000). Each pass soft-assigns reviews to topics and
aggregates the per-topic word counts, which stay in a DataFrame.

Each of a review's n words has weight 1/sqrt(n), as in an L2-normalized vector. Otherwise a few very
long reviews would each dominate a topic.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    explode,
    expr,
    log,
    posexplode,
    size,
    sqrt,
    transform,
    zip_with,
)

from starsift.functions.literals import nested_literal
from starsift.models.bags_of_words import (
    BROADCAST_NUMBERS,
    WordBags,
    frequent_word_bags,
    leading_words,
    sum_over_reviews,
)
from starsift.operators.keywords import MIN_DOC_FREQ
from starsift.operators.scaling import compute_once

_SMOOTHING = 0.01


def fit_topics(
    cleaned: DataFrame,
    num_topics: int = 12,
    passes: int = 12,
    min_reviews: int = MIN_DOC_FREQ,
    broadcast_numbers: int = BROADCAST_NUMBERS,
    seed: int = 0,
) -> DataFrame:
    """Add topic ``shares``, keeping reviews with a word seen in ``min_reviews`` or more reviews."""
    bags = frequent_word_bags(cleaned, min_reviews, broadcast_numbers)
    # Assign each word to a topic by seeded hash, and initialize reviews from their words' topics.
    word_count = f"size(filter(dimensions, at -> pmod(xxhash64(at, {seed}), {num_topics}) = topic))"
    logits = expr(
        f"transform(sequence(0, {num_topics - 1}), topic -> ln(2 + {word_count}))"
    )
    reviews = _with_topic_shares(bags.reviews, logits)
    for _ in range(passes if bags.size else 0):
        reviews = _run_em_step(bags, reviews, num_topics)
    return reviews.select(*cleaned.columns, "shares")


def discover_topics(
    cleaned: DataFrame, num_topics: int = 12, num_words: int = 10, **options
) -> DataFrame:
    """Return one row per ``bank_id`` and ``topic_id``, with the topic's ``leading_words``.

    ``topic_share`` is the topic's share of the bank's ``review_count`` reviews in ``fit_topics``.
    """
    reviews = fit_topics(cleaned.select("bank_id", "words"), num_topics, **options)
    weights = reviews.select(
        "bank_id", "words", posexplode("shares").alias("topic_id", "weight")
    )
    per_bank = weights.groupBy("bank_id", "topic_id").agg(
        F.count("*").alias("review_count"), avg("weight").alias("topic_share")
    )
    word_weights = weights.filter(col("weight") >= 1 / num_topics).withColumns(
        {"weight": col("weight") * _word_weight("words"), "word": explode("words")}
    )
    summary = per_bank.join(
        leading_words(word_weights, "topic_id", num_words), "topic_id", "left"
    )
    return summary.select(
        "bank_id", "topic_id", "leading_words", "review_count", "topic_share"
    )


def _run_em_step(bags: WordBags, reviews: DataFrame, num_topics: int) -> DataFrame:
    """Re-estimate per-topic word counts (M-step), then each review's topic shares (E-step)."""
    weight = _word_weight("dimensions")
    counts = sum_over_reviews(
        reviews, transform("shares", lambda share: share * weight), num_topics
    )
    log_counts = transform("vector", lambda count: log(count + _SMOOTHING))
    log_totals = nested_literal(
        np.log(counts.sums + _SMOOTHING * bags.size).tolist(), "array<double>"
    )
    log_likelihoods = zip_with(
        "sums",
        log_totals,
        lambda log_sum, total: (log_sum - size("dimensions") * total) * weight,
    )
    review_sums = bags.sum_over_words(
        counts.table.withColumn("vector", log_counts), num_topics
    )
    return _with_topic_shares(review_sums, log_likelihoods)


def _word_weight(words_col: str) -> Column:
    return 1 / sqrt(size(words_col))


def _with_topic_shares(reviews: DataFrame, log_likelihoods: Column) -> DataFrame:
    with_logits = compute_once(reviews, "_logs", log_likelihoods)
    with_logits = compute_once(with_logits, "_highest", array_max("_logs"))
    odds = compute_once(
        with_logits, "_odds", expr("transform(_logs, x -> exp(x - _highest))")
    )
    softmax = "aggregate(_odds, 0d, (a, b) -> a + b, total -> transform(_odds, x -> x / total))"
    return compute_once(odds, "shares", expr(softmax))
