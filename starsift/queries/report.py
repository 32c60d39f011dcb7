"""Queries for the full warehouse report and its individual metrics."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.themes import DRIVER, PAIN_POINT
from starsift.operators import insights
from starsift.plans import report
from starsift.plans.all_stages import PipelineRun
from starsift.plans.enrich import Enricher
from starsift.queries import sql_parts as sql
from starsift.queries.sql_parts import MENTIONS, RANKED_MENTIONS, THEME_TYPE
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table, read_tables


def report_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: write all report tables and return each bank's drivers, pain points and rank."""
    reviews, banks = read_tables(spark, data_dir, "reviews", "banks")
    return report.write_report(reviews, banks, scratch_path(spark, "report")).tables[
        "insights"
    ]


_STANDINGS = """
    SELECT bank_name, count(*) AS review_count, avg(rating) AS avg_rating,
           (row_number() OVER (ORDER BY sum(rating) / count(*) DESC, bank_name))::INT AS rating_rank
    FROM reviews JOIN banks USING (bank_id) GROUP BY bank_name"""

REPORT_INSIGHTS_SQL = f"""
    WITH {MENTIONS}, {RANKED_MENTIONS}
    SELECT bank_name, coalesce(high_themes, []) AS drivers, coalesce(low_themes, []) AS pain_points,
           review_count, avg_rating, rating_rank
    FROM ({_STANDINGS}) LEFT JOIN theme_lists USING (bank_name)"""


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare, enrich, load and report stages on the feed and return per-bank metrics."""
    raw_feed, apps, lexicon, rules, banks, abbreviations = read_tables(
        spark,
        data_dir,
        "review_feed",
        "apps",
        "lexicon",
        "theme_rules",
        "banks",
        "abbreviations",
    )
    enricher = Enricher.from_lexicon(lexicon, rules)
    return PipelineRun(
        raw_feed, apps, enricher, banks, abbreviations, scratch_path(spark, "run")
    ).run()


RUN_ALL_STAGES_SQL = f"""
    WITH {sql.TAGGED_FEED}, {sql.ALIASES},
    loaded AS MATERIALIZED (
        SELECT row_number() OVER () AS review_id, bank_id, review, rating
        FROM (SELECT DISTINCT bank, review, rating, posted_at FROM tagged_feed
              WHERE {sql.IN_LOCALE} AND {sql.IS_COMPLETE})
        JOIN aliases ON alias = {sql.stripped("bank")}),
    {sql.text_ctes("loaded", "review")}, {sql.theme_ctes()},
    mentions AS (
        SELECT bank_id, {THEME_TYPE} AS theme_type, unnest(string_split(new_themes, ', ')) AS theme
        FROM loaded JOIN tagged USING (review_id)),
    {RANKED_MENTIONS}
    SELECT bank_name, review_count, avg_rating, positive_count,
           coalesce(high_themes, []) AS drivers, coalesce(low_themes, []) AS pain_points
    FROM (SELECT bank_name, count(*) AS review_count, avg(rating) AS avg_rating,
                 count(*) FILTER (p > n) AS positive_count
          FROM scored JOIN banks USING (bank_id) GROUP BY bank_name)
    LEFT JOIN theme_lists USING (bank_name)"""


def bank_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's drivers, pain points and rank without writing any tables."""
    return insights.bank_insights(*read_tables(spark, data_dir, "reviews", "banks"))


BANK_INSIGHTS_SQL = REPORT_INSIGHTS_SQL


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's three most mentioned themes in high-rated reviews."""
    return insights.top_themes(
        *read_tables(spark, data_dir, "reviews", "banks"), DRIVER
    )


TOP_DRIVERS_SQL = f"""
    WITH {MENTIONS}, {RANKED_MENTIONS}
    SELECT bank_name, theme_rank, theme, mention_count FROM ranked WHERE theme_type = 'Driver'"""


def top_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's three most mentioned themes in low-rated reviews."""
    return insights.top_themes(
        *read_tables(spark, data_dir, "reviews", "banks"), PAIN_POINT
    )


TOP_PAIN_POINTS_SQL = f"""
    WITH {MENTIONS}, {RANKED_MENTIONS}
    SELECT bank_name, theme_rank, theme, mention_count FROM ranked
    WHERE theme_type = 'Pain Point'"""


def avg_rating_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by mean rating."""
    return insights.avg_rating_by_bank(
        *read_tables(spark, data_dir, "reviews", "banks")
    )


AVG_RATING_BY_BANK_SQL = _STANDINGS


def best_worst_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks with the highest and lowest mean rating, plus the overall rating range."""
    return insights.best_worst_bank(*read_tables(spark, data_dir, "reviews", "banks"))


BEST_WORST_BANK_SQL = f"""
    SELECT arg_min(bank_name, rating_rank) AS best_bank, max(avg_rating) AS best_avg_rating,
           arg_max(bank_name, rating_rank) AS worst_bank, min(avg_rating) AS worst_avg_rating,
           count(*) AS bank_count,
           (SELECT min(rating) FROM reviews JOIN banks USING (bank_id)) AS min_rating,
           (SELECT max(rating) FROM reviews JOIN banks USING (bank_id)) AS max_rating
    FROM ({_STANDINGS})"""


def distinct_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks with at least one stored review."""
    return insights.distinct_banks(*read_tables(spark, data_dir, "reviews", "banks"))


DISTINCT_BANKS_SQL = "SELECT DISTINCT bank_name FROM reviews JOIN banks USING (bank_id)"


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum stored rating."""
    return insights.rating_range(read_table(spark, data_dir, "reviews"))


RATING_RANGE_SQL = (
    "SELECT min(rating) AS min_rating, max(rating) AS max_rating FROM reviews"
)


def join_reviews_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report view by joining stored reviews to the bank dimension."""
    return insights.join_reviews_banks(
        *read_tables(spark, data_dir, "reviews", "banks")
    )


JOIN_REVIEWS_BANKS_SQL = """
    SELECT review_id, bank_name, rating, review_text, sentiment_label,
           sentiment_score::DOUBLE AS sentiment_score, identified_themes, review_date
    FROM reviews JOIN banks USING (bank_id)"""


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report view with row numbers assigned in date order."""
    return insights.order_by_date(join_reviews_banks(spark, data_dir))


ORDER_BY_DATE_SQL = f"""
    SELECT row_number() OVER (ORDER BY review_date NULLS LAST, review_id) AS row_no, *
    FROM ({JOIN_REVIEWS_BANKS_SQL})"""


def export_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report view in date order and return the exported rows."""
    reviews, banks = read_tables(spark, data_dir, "reviews", "banks")
    return report.export_report_view(reviews, banks, scratch_path(spark, "report-view"))


EXPORT_REPORT_VIEW_SQL = ORDER_BY_DATE_SQL


def filter_themed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews whose theme string is neither null nor ``'nan'``."""
    themed_reviews = insights.filter_themed(read_table(spark, data_dir, "reviews"))
    return themed_reviews.select("review_id", "identified_themes")


FILTER_THEMED_SQL = f"""
    SELECT * FROM (
        SELECT review_id, {sql.stripped("identified_themes")} AS identified_themes FROM reviews)
    WHERE identified_themes != 'nan'"""


def classify_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored review as driver, pain point or neutral based on its rating."""
    reviews = read_table(spark, data_dir, "reviews")
    return insights.classify_rating(reviews.select("review_id", "rating"))


CLASSIFY_RATING_SQL = (
    f"SELECT review_id, rating, {THEME_TYPE} AS theme_type FROM reviews"
)


def explode_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored reviews into one row per theme mention."""
    mentions = insights.explode_themes(join_reviews_banks(spark, data_dir))
    return mentions.select(
        "review_id", "theme_no", "theme", "bank_name", "rating", "theme_type"
    )


EXPLODE_THEMES_SQL = f"""
    WITH {MENTIONS}
    SELECT review_id, theme_no, theme, bank_name, rating, theme_type
    FROM mentions JOIN banks USING (bank_id)"""


def theme_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each theme's mention counts into driver, neutral and pain point columns."""
    return insights.theme_type_pivot(read_table(spark, data_dir, "reviews"))


THEME_TYPE_PIVOT_SQL = f"""
    WITH {MENTIONS}
    SELECT theme, count(*) FILTER (rating >= 4) AS driver, count(*) FILTER (rating = 3) AS neutral,
           count(*) FILTER (rating <= 2) AS pain_point, driver + pain_point AS total_impact
    FROM mentions GROUP BY theme"""


def top_impact_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten themes by combined driver and pain point mentions."""
    return insights.top_impact_themes(read_table(spark, data_dir, "reviews"))


TOP_IMPACT_THEMES_SQL = f"""
    SELECT impact_rank, theme, driver, pain_point, total_impact
    FROM {sql.top(f"({THEME_TYPE_PIVOT_SQL})", "", "total_impact DESC, theme", 10, "impact_rank")}
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of stored reviews for each sentiment label."""
    return insights.sentiment_distribution(read_table(spark, data_dir, "reviews"))


SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT sentiment_label, count(*) AS review_count,
           {sql.percentage("count(*)", "sum(count(*)) OVER ()")} AS percentage
    FROM reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reviews by rating and bank."""
    return insights.rating_distribution(
        *read_tables(spark, data_dir, "reviews", "banks")
    )


RATING_DISTRIBUTION_SQL = """
    SELECT rating, bank_name, count(*) AS review_count
    FROM reviews JOIN banks USING (bank_id) GROUP BY ALL"""


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, ratings and sentiment by bank and year, with subtotals and a grand total."""
    return insights.rating_rollup(*read_tables(spark, data_dir, "reviews", "banks"))


RATING_ROLLUP_SQL = """
    SELECT ['bank_year', 'bank', 'year', 'total'][grouping(bank_name, review_year) + 1] AS grain,
           bank_name, review_year, count(*) AS review_count, avg(rating) AS avg_rating,
           avg(nullif(sentiment_score, 0.5)) AS avg_sentiment
    FROM (SELECT *, year(review_date)::INT AS review_year FROM reviews JOIN banks USING (bank_id))
    GROUP BY CUBE (bank_name, review_year) HAVING review_count > 0"""
