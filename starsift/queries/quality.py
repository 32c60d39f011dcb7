"""Data quality checks for volume, completeness and freshness."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import quality
from starsift.plans.prepare import ALL_REVIEWS, distinct_reviews
from starsift.queries.sql_parts import IN_LOCALE, TAGGED_FEED, percentage
from starsift.sources.tables import read_table, read_tables


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deduplicated feed's null rate against the 5% target, per bank and overall."""
    raw_feed, apps = read_tables(spark, data_dir, "review_feed", "apps")
    return quality.missing_rate(
        distinct_reviews(quality.hash_review_texts(raw_feed), apps, ALL_REVIEWS)
    )


MISSING_RATE_SQL = f"""
    WITH {TAGGED_FEED}
    SELECT *, {percentage("null_cells", "5 * row_count")} AS missing_pct,
           4 * null_cells < row_count AS kpi_met
    FROM (SELECT bank, count(*) AS row_count,
                 3 * count(*) - count(review) - count(rating) - count(posted_at) AS null_cells
          FROM (SELECT DISTINCT bank, review, rating, posted_at FROM tagged_feed WHERE {IN_LOCALE})
          GROUP BY ROLLUP (bank))"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per bank after each cleaning step and check the 400-review target."""
    raw_feed, apps = read_tables(spark, data_dir, "review_feed", "apps")
    return quality.row_audit(raw_feed, apps)


ROW_AUDIT_SQL = f"""
    SELECT bank, count(review_id) AS landed_rows, count(*) FILTER ({IN_LOCALE}) AS locale_rows,
           count(DISTINCT (content, score, posted_at)) FILTER ({IN_LOCALE}) AS distinct_rows,
           count(DISTINCT (content, score, posted_at)) FILTER ({IN_LOCALE}
               AND content IS NOT NULL AND score IS NOT NULL AND posted_at IS NOT NULL)
               AS complete_rows,
           complete_rows >= 400 AS kpi_met
    FROM apps LEFT JOIN review_feed USING (app_id) GROUP BY bank"""


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sentiment coverage of stored reviews against the 90% target, per bank and overall."""
    return quality.sentiment_coverage(read_table(spark, data_dir, "reviews"))


SENTIMENT_COVERAGE_SQL = """
    SELECT bank_id, count(*) AS review_count,
           count(*) FILTER (sentiment_label NOT IN ('nan', 'FAILED')) AS scored_count,
           scored_count / nullif(review_count, 0) AS coverage,
           coalesce(coverage >= 0.9, false) AS kpi_met
    FROM reviews GROUP BY ROLLUP (bank_id)"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per app, which determines the lookback window a refresh needs."""
    return quality.feed_freshness(read_table(spark, data_dir, "review_feed"))


FEED_FRESHNESS_SQL = """
    SELECT app_id, count(*) AS review_count, count(*) FILTER (delay > 86400) AS late_count,
           count(*) FILTER (delay < 0) AS early_count,
           list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_lag,
           list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_lag,
           max(delay) AS max_lag
    FROM (SELECT app_id, floor((epoch_us(fetched_at) - epoch_us(posted_at)) / 1e6)::BIGINT AS delay
          FROM review_feed
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at) = 1)
    WHERE delay IS NOT NULL GROUP BY app_id"""


def find_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reviews that a repeated load may have duplicated under new keys."""
    return quality.find_repeated_loads(read_table(spark, data_dir, "reviews"))


FIND_REPEATED_LOADS_SQL = """
    SELECT review_id, bank_id, min(review_id) OVER w AS first_review_id, count(*) OVER w AS copies
    FROM reviews
    WINDOW w AS (PARTITION BY bank_id, review_text, rating, review_date, sentiment_label,
                              sentiment_score, identified_themes, source)
    QUALIFY review_id > first_review_id"""
