"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from starsift.operators import sampling, sketches
from starsift.queries import estimates
from starsift.sources.tables import read_table
from tests.helpers import rows, run_sql, read_stored_rows
from tests.plain_python import load_cleaned_reviews, terms


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, with a tolerance only on the last column (approx. distinct count)."""
    distinct_counts = {row[:-1]: row[-1] for row in expected}
    assert Counter(row[:-1] for row in actual) == Counter(distinct_counts.keys())
    for *group, estimate in actual:
        assert estimate == pytest.approx(distinct_counts[tuple(group)], rel=0.05, abs=2)


def assert_frequent_terms(actual: list[tuple], counts: Counter) -> None:
    totals = Counter()
    for term, count in counts.items():
        totals[len(term.split())] += count
    frequent = {
        term
        for term, count in counts.items()
        if count > totals[len(term.split())] / 500
    }
    assert frequent and frequent <= {row[0] for row in actual}
    for term, length, total, estimate in actual:
        assert (length, total) == (len(term.split()), totals[length])
        assert counts[term] >= total / 1000 >= abs(estimate - counts[term])


def test_approx_distinct_reviews(spark, any_dir):
    sql = """SELECT app_id, strftime(posted_at, '%Y-%m') AS m, count(*), count(DISTINCT review_id)
               FROM review_feed WHERE posted_at IS NOT NULL GROUP BY app_id, ROLLUP (m)"""
    actual = rows(estimates.approx_distinct_reviews(spark, any_dir))
    assert_close_counts(actual, run_sql(sql, any_dir))


def test_approx_vocabulary_by_bank(spark, any_dir):
    groups = defaultdict(list)
    for review in load_cleaned_reviews(any_dir):
        for term in terms(review["words"]):
            groups[review["bank_id"], len(term.split())].append(term)
            groups[None, len(term.split())].append(term)
    expected = [
        (*group, len(ngrams), len(set(ngrams))) for group, ngrams in groups.items()
    ]
    assert_close_counts(
        rows(estimates.approx_vocabulary_by_bank(spark, any_dir)), expected
    )


def test_approx_frequent_terms(spark, any_dir):
    complaints = (
        review for review in load_cleaned_reviews(any_dir) if review["rating"] <= 2
    )
    counts = Counter(term for review in complaints for term in terms(review["words"]))
    assert_frequent_terms(rows(estimates.approx_frequent_terms(spark, any_dir)), counts)


def test_approx_frequent_terms_when_sketch_capacity_is_exceeded(spark):
    word_expr = "concat('w', IF(id % 4 = 0, int(sqrt(id % 30011)), id))"
    cleaned = spark.range(0, 400_000, 1, 4).selectExpr(f"array({word_expr}) AS words")
    counts = Counter(words[0] for words in cleaned.toArrow()["words"].to_pylist())
    assert_frequent_terms(rows(sketches.approx_frequent_terms(cleaned)), counts)


def test_approx_sentiment_quartiles(spark, any_dir):
    sql = """SELECT bank_id, rating, list(sentiment_score::DOUBLE ORDER BY sentiment_score)
               FROM reviews WHERE sentiment_score != 0.5 GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_sql(sql, any_dir)}
    for bank, rating, size, *actual in rows(
        estimates.approx_sentiment_quantiles(spark, any_dir)
    ):
        scores = groups.pop((bank, rating))
        assert size == len(scores) and actual == sorted(actual)
        for quantile, estimate in zip((0.25, 0.5, 0.75), actual):
            lower = math.floor((quantile - 0.01) * size)
            upper = math.ceil((quantile + 0.01) * size)
            assert estimate in scores[max(lower - 1, 0) : upper]
    assert not groups


def test_stratified_sample_preserves_rows_and_bank_distributions(spark, any_dir):
    sample = estimates.sample_reviews_per_bank(spark, any_dir).toArrow().to_pylist()
    reviews = {
        review["review_id"]: review for review in read_stored_rows(any_dir, "reviews")
    }
    for bank in {review["bank_id"] for review in reviews.values()}:
        stratum = [review for review in reviews.values() if review["bank_id"] == bank]
        sampled = [review for review in sample if review["bank_id"] == bank]
        assert (
            len(sampled)
            == len({r["review_id"] for r in sampled})
            == min(400, len(stratum))
        )
        for review in sampled:
            assert review.pop("sample_weight") == len(stratum) / len(sampled)
            assert review.items() <= reviews[review["review_id"]].items()
        median = statistics.median(review["review_id"] for review in stratum)
        for col, cutoff in (("rating", 4), ("review_id", median)):
            fractions = [
                statistics.mean(r[col] >= cutoff for r in g) for g in (stratum, sampled)
            ]
            assert fractions[0] == pytest.approx(fractions[1], abs=0.13)


def test_bootstrap_intervals_match_standard_error(spark, any_dir):
    sql = """SELECT bank_id, count(*) AS n, avg(rating), stddev_pop(rating) / sqrt(n)
               FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1 HAVING n >= 30 ORDER BY 1"""
    expected = run_sql(sql, any_dir)
    actual = rows(estimates.bootstrap_bank_ratings(spark, any_dir))
    assert [row[:3] for row in actual] == [bank[:3] for bank in expected]
    assert sum(row[5] for row in actual) == pytest.approx(1)
    max_lower_bound = max(mean - 3 * error for _, _, mean, error in expected)
    for (_, _, mean, error), (*_, low, high, best_share) in zip(expected, actual):
        assert (low, high) == pytest.approx(
            (mean - 1.96 * error, mean + 1.96 * error), abs=error
        )
        assert best_share <= 0.02 or mean + 3 * error >= max_lower_bound


@pytest.mark.parametrize(
    "draw", [sampling.sample_reviews_per_bank, sampling.bootstrap_bank_ratings]
)
def test_sampling_depends_on_seed_not_row_order(spark, data_dir, draw):
    reviews = read_table(spark, data_dir, "reviews")
    baseline = rows(draw(reviews, seed=1))
    assert rows(draw(reviews.repartition(5), seed=1)) == baseline
    assert rows(draw(reviews, seed=2)) != baseline
