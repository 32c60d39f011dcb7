"""Queries that filter, clean and store the raw review feed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import feed, history
from starsift.operators.scaling import split_by_range
from starsift.plans import history as history_jobs
from starsift.plans import prepare
from starsift.queries.sql_parts import IN_LOCALE, IS_COMPLETE, TAGGED_FEED, top
from starsift.sources.feed_dumps import select_valid_records, parse_feed_lines
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table, read_tables

_NEWEST_FIRST = "posted_at DESC NULLS LAST, review_id, fetched_at"
_TAGGED_COLUMNS = ("review_id", "review", "rating", "posted_at", "bank", "source")


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1: clean each tracked app's latest reviews and write them as CSV."""
    raw_feed, apps = read_tables(spark, data_dir, "review_feed", "apps")
    return prepare.prepare_reviews(raw_feed, apps, scratch_path(spark, "clean")).reviews


PREPARE_REVIEWS_SQL = f"""
    WITH {TAGGED_FEED}
    SELECT min(review_id) AS review_id, review, rating, posted_at::DATE::TEXT AS review_date,
           bank, source
    FROM {top(f"tagged_feed WHERE {IN_LOCALE}", "app_id", _NEWEST_FIRST, 500, "recency_rank")}
    WHERE {IS_COMPLETE} GROUP BY review, rating, posted_at, bank, source"""


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed with the valid records parsed from the raw dumps."""
    raw_feed, lines = read_tables(spark, data_dir, "review_feed", "feed_lines")
    return feed.union_feeds(
        [raw_feed.drop("fetched_at"), select_valid_records(parse_feed_lines(lines))]
    )


def filter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to the default language and country."""
    return feed.filter_feed(read_table(spark, data_dir, "review_feed"))


FILTER_FEED_SQL = f"SELECT * FROM review_feed WHERE {IN_LOCALE}"


def latest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 feed rows per app in the default locale."""
    return feed.latest_per_app(filter_feed(spark, data_dir))


LATEST_PER_APP_SQL = top(
    f"review_feed WHERE {IN_LOCALE}", "app_id", _NEWEST_FIRST, 500, "recency_rank"
)


def latest_reviews_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 feed rows per app and star rating in the default locale."""
    return feed.latest_per_app_and_star(filter_feed(spark, data_dir)).select(
        "app_id",
        "score",
        "recency_rank",
        "review_id",
        "content",
        "posted_at",
        "fetched_at",
    )


LATEST_REVIEWS_BY_STAR_SQL = f"""
    WITH rated AS (SELECT * FROM review_feed WHERE {IN_LOCALE} AND score BETWEEN 1 AND 5)
    SELECT app_id, score, recency_rank, review_id, content, posted_at, fetched_at
    FROM {top("rated", "app_id, score", _NEWEST_FIRST, 500, "recency_rank")}"""


def tag_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed rows of tracked apps to reviews tagged with bank and source."""
    raw_feed, apps = read_tables(spark, data_dir, "review_feed", "apps")
    return feed.tag_reviews(raw_feed, apps).select(*_TAGGED_COLUMNS)


TAG_REVIEWS_SQL = (
    f"WITH {TAGGED_FEED} SELECT {', '.join(_TAGGED_COLUMNS)} FROM tagged_feed"
)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tagged feed."""
    return feed.dedup_reviews(tag_reviews(spark, data_dir))


DEDUP_REVIEWS_SQL = f"""
    SELECT bank, review, rating, posted_at, source, min(review_id) AS review_id, count(*) AS copies
    FROM ({TAG_REVIEWS_SQL}) GROUP BY ALL"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tagged feed rows with a missing text, rating or timestamp."""
    return feed.drop_incomplete(tag_reviews(spark, data_dir))


DROP_INCOMPLETE_SQL = f"{TAG_REVIEWS_SQL} WHERE {IS_COMPLETE}"


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed row's ``posted_at`` as a date string."""
    raw_feed = read_table(spark, data_dir, "review_feed")
    return feed.normalize_date(raw_feed.select("review_id", "posted_at"))


NORMALIZE_DATE_SQL = """
    SELECT review_id, posted_at, strftime(posted_at, '%Y-%m-%d') AS review_date FROM review_feed"""


def backfill_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full feed and backfill a history table partitioned by month."""
    raw_feed, apps = read_tables(spark, data_dir, "review_feed", "apps")
    return history_jobs.backfill_review_history(
        raw_feed, apps, scratch_path(spark, "history")
    )


BACKFILL_REVIEW_HISTORY_SQL = f"""
    SELECT bank, review, rating, posted_at, review_id, posted_at::DATE AS review_date, copies
    FROM ({DEDUP_REVIEWS_SQL}) WHERE {IS_COMPLETE}"""


def merge_feed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in three batches by ``fetched_at`` and return each review's current state."""
    periods = split_by_range(
        read_table(spark, data_dir, "review_feed"), "fetched_at", 3
    )
    batches = {f"period-{i}": df for i, df in enumerate(periods, start=1)}
    state_table = history_jobs.review_states_table(
        spark, scratch_path(spark, "review-states")
    )
    return history_jobs.merge_feed_fetches(batches, state_table)


MERGE_FEED_FETCHES_SQL = """
    SELECT review_id, app_id, content, score, posted_at,
           min(fetched_at) OVER (PARTITION BY review_id) AS first_fetched_at,
           fetched_at AS last_fetched_at
    FROM review_feed QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC) = 1
"""


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each review's SCD Type 2 history, with validity intervals and rating changes."""
    return history.build_review_versions(read_table(spark, data_dir, "review_feed"))


REVIEW_EDIT_HISTORY_SQL = """
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * FROM review_feed)
        WINDOW w AS (PARTITION BY review_id ORDER BY fetched_at)
        QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
             OR score IS DISTINCT FROM lag(score) OVER w
             OR posted_at IS DISTINCT FROM lag(posted_at) OVER w)
    SELECT review_id, (row_number() OVER v)::INT AS version_no, content, score, posted_at,
           fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
           score::BIGINT - lag(score) OVER v AS score_change
    FROM starts WINDOW v AS (PARTITION BY review_id ORDER BY fetched_at)"""
