"""Queries for rating and theme trends and cross-bank theme comparisons."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import theme_analysis, trends
from starsift.operators.scaling import split_by_range
from starsift.plans import totals
from starsift.queries.sql_parts import REVIEW_THEMES, is_blank, top
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table, read_tables

_MONTH_YEAR = "strftime(review_date, '%Y-%m') AS month_year"


def filter_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with a non-null date, as required for trend analysis."""
    return trends.filter_dated(read_table(spark, data_dir, "reviews"))


FILTER_DATED_SQL = "SELECT * FROM reviews WHERE review_date IS NOT NULL"


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per calendar month across all banks."""
    return trends.monthly_rating_trend(read_table(spark, data_dir, "reviews"))


MONTHLY_RATING_TREND_SQL = f"""
    SELECT {_MONTH_YEAR}, (row_number() OVER (ORDER BY min(review_date)))::INT AS month_no,
           count(*) AS review_count, avg(rating) AS avg_rating
    FROM ({FILTER_DATED_SQL}) GROUP BY 1"""


def bank_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's monthly rating, 3-month rolling mean, month-over-month change and rank."""
    return trends.bank_monthly_trend(*read_tables(spark, data_dir, "reviews", "banks"))


BANK_MONTHLY_TREND_SQL = f"""
    WITH months AS (
        SELECT bank_name, {_MONTH_YEAR}, year(review_date) * 12 + month(review_date) AS n,
               count(*) AS review_count, sum(rating) AS stars, stars / review_count AS avg_rating
        FROM ({FILTER_DATED_SQL}) JOIN banks USING (bank_id) GROUP BY 1, 2, 3)
    SELECT bank_name, month_year, review_count, avg_rating,
           (SELECT sum(o.stars) / sum(o.review_count) FROM months o
            WHERE o.bank_name = m.bank_name AND m.n - o.n BETWEEN 0 AND 2) AS rolling_avg_rating,
           avg_rating - (SELECT o.avg_rating FROM months o
                         WHERE o.bank_name = m.bank_name AND o.n = m.n - 1) AS rating_change,
           (rank() OVER (PARTITION BY n ORDER BY avg_rating DESC))::INT AS month_rank
    FROM months m"""


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load reviews in three batches and return the stored summary by bank and month."""
    splits = split_by_range(read_table(spark, data_dir, "reviews"), "review_id", 3)
    batches = {
        f"load-{batch_no}": batch for batch_no, batch in enumerate(splits, start=1)
    }
    summary_table = totals.monthly_summary_table(
        spark, scratch_path(spark, "monthly-summary")
    )
    return totals.refresh_monthly_summary(batches, summary_table)


REFRESH_MONTHLY_SUMMARY_SQL = f"""
    SELECT bank_id, {_MONTH_YEAR}, count(*) AS review_count, avg(rating) AS avg_rating,
           count(*) FILTER (rating >= 4) AS driver_count,
           count(*) FILTER (rating <= 2) AS pain_point_count
    FROM ({FILTER_DATED_SQL}) GROUP BY 1, 2"""


def theme_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's share of monthly reviews and the fraction that are pain points."""
    return trends.theme_monthly_trend(read_table(spark, data_dir, "reviews"))


THEME_MONTHLY_TREND_SQL = f"""
    WITH {REVIEW_THEMES}
    SELECT month_year, theme, count(*) AS review_count, count(*) / total AS month_share,
           avg((rating <= 2)::INT) AS pain_point_share, avg(rating) AS avg_rating
    FROM (SELECT *, {_MONTH_YEAR} FROM review_themes)
    JOIN (SELECT {_MONTH_YEAR}, count(*) AS total FROM reviews GROUP BY 1) USING (month_year)
    GROUP BY month_year, theme, total"""


def pain_point_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily complaint spikes per bank and theme against a trailing 28-day baseline."""
    return trends.pain_point_spikes(read_table(spark, data_dir, "reviews"))


PAIN_POINT_SPIKES_SQL = f"""
    WITH {REVIEW_THEMES},
    days AS (
        SELECT bank_id, theme, review_date, count(*) AS complaint_count
        FROM review_themes WHERE rating <= 2 AND review_date IS NOT NULL GROUP BY ALL)
    SELECT d.*, coalesce(sum(o.complaint_count), 0)::BIGINT AS baseline_count
    FROM days d LEFT JOIN days o ON o.bank_id = d.bank_id AND o.theme = d.theme
         AND d.review_date - o.review_date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4
    HAVING d.complaint_count >= 3 AND 28 * d.complaint_count > 3 * baseline_count"""


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in each bank's mean rating."""
    return trends.rating_change_points(read_table(spark, data_dir, "reviews"))


RATING_CHANGE_POINTS_SQL = """
    WITH splits AS (
        SELECT bank_id, review_date AS change_date,
               sum(count(*)) OVER earlier AS nb, sum(sum(rating)) OVER earlier AS sb,
               sum(count(*)) OVER later AS na, sum(sum(rating)) OVER later AS sa
        FROM reviews WHERE review_date IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1, 2
        WINDOW later AS (PARTITION BY bank_id ORDER BY review_date DESC),
               earlier AS (PARTITION BY bank_id ORDER BY review_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT bank_id, change_date, nb::BIGINT AS before_count, na::BIGINT AS after_count,
           sb / nb AS before_avg_rating, sa / na AS after_avg_rating
    FROM splits WHERE nb > 0
    QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY
        (sa * nb - sb * na) * (sa * nb - sb * na) * 10000000000000000 // (na * nb) DESC,
        change_date) = 1"""


def bank_theme_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each bank's rating per theme against its peers and the rest of its own reviews."""
    return theme_analysis.bank_theme_benchmark(
        *read_tables(spark, data_dir, "reviews", "banks")
    )


BANK_THEME_BENCHMARK_SQL = f"""
    WITH {REVIEW_THEMES},
    own AS (
        SELECT bank_name, theme, count(*) AS n, sum(rating) AS stars
        FROM review_themes JOIN banks USING (bank_id) GROUP BY ALL),
    whole AS (
        SELECT bank_name, count(*) AS all_n, sum(rating) AS all_stars
        FROM reviews JOIN banks USING (bank_id) GROUP BY ALL)
    SELECT bank_name, theme, n AS review_count, stars / n AS avg_rating,
           (SELECT sum(o.stars) / sum(o.n) FROM own o
            WHERE o.theme = own.theme AND o.bank_name != own.bank_name) AS peer_avg_rating,
           (all_stars - stars) / nullif(all_n - n, 0) AS rest_avg_rating,
           (rank() OVER (PARTITION BY theme ORDER BY stars / n DESC))::INT AS bank_rank
    FROM own JOIN whole USING (bank_name)"""


def frequent_theme_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring theme pairs and triples with their mean rating and lift."""
    return theme_analysis.frequent_theme_sets(read_table(spark, data_dir, "reviews"))


FREQUENT_THEME_SETS_SQL = f"""
    WITH {REVIEW_THEMES},
    held AS (
        SELECT review_id, rating, theme,
               count(*) OVER (PARTITION BY theme) / (SELECT count(*) FROM reviews) AS part
        FROM review_themes),
    pairs AS (
        SELECT review_id, a.rating, a.theme || ', ' || b.theme AS theme_set, 2 AS set_size,
               a.part * b.part AS part, b.theme
        FROM held a JOIN held b USING (review_id) WHERE a.theme < b.theme),
    triples AS (
        SELECT review_id, a.rating, theme_set || ', ' || b.theme, 3, a.part * b.part, b.theme
        FROM pairs a JOIN held b USING (review_id) WHERE a.theme < b.theme)
    SELECT theme_set, set_size, count(*) AS review_count, avg(rating) AS avg_rating,
           count(*) / (SELECT count(*) FROM reviews) / max(part) AS lift
    FROM (FROM pairs UNION ALL FROM triples) GROUP BY 1, 2 HAVING review_count >= 5"""


def theme_example_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reviews by sentiment strength for each bank's drivers and pain points."""
    return theme_analysis.theme_example_reviews(read_table(spark, data_dir, "reviews"))


_QUOTE_GROUP = "bank_id, theme, theme_type"
_STRONGEST_FIRST = "if(rating >= 4, -sentiment_score, sentiment_score), review_id"

THEME_EXAMPLE_REVIEWS_SQL = f"""
    WITH {REVIEW_THEMES},
    candidates AS (
        SELECT * FROM review_themes
        WHERE rating != 3 AND sentiment_score != 0.5 AND NOT {is_blank("review_text")}),
    texts AS {top("candidates", _QUOTE_GROUP + ", review_text", _STRONGEST_FIRST, 1, "n")}
    SELECT bank_id, theme, theme_type, example_rank, review_id, review_text, sentiment_score
    FROM {top("texts", _QUOTE_GROUP, _STRONGEST_FIRST, 3, "example_rank")}"""
