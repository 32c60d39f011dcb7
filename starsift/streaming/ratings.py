"""Streaming rating and theme metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import seconds_between
from starsift.functions.themes import is_low_rating
from starsift.operators.insights import THEMES_PER_BANK, count_mentions, rank_mentions
from starsift.plans.totals import add_to_totals
from starsift.schemas import REVIEW_FEED
from starsift.sources.scratch import checkpoint
from starsift.sources.stored_table import DELETED, StoredTable
from starsift.streaming.runtime import Schedule, deduplicate_stream

CURRENT_SCORES = {
    "review_id": "bigint",
    "app_id": "string",
    "score": "int",
    "fetched_at": "timestamp_ntz",
}
APP_RATINGS = {
    "app_id": "string",
    "review_count": "bigint",
    "rated_count": "bigint",
    "avg_rating": "double",
    "pain_point_count": "bigint",
    "rating_sum": "bigint",
}
DAILY_RATINGS = {
    "bank": "string",
    "review_date": "date",
    "review_count": "bigint",
    "avg_rating": "double",
    "late_count": "bigint",
    "rating_sum": "bigint",
}
LATE_ROWS = {**REVIEW_FEED, "bank": "string"}
THEME_RANKING = {
    "bank_name": "string",
    "theme_type": "string",
    "theme_rank": "int",
    "theme": "string",
    "mention_count": "bigint",
}


class CurrentRatings:
    """Maintains per-app rating metrics in ``figures``, using the latest score of each review.

    ``scores`` stores each review's current contribution. A newer fetch retracts the old score and
    adds the new one, so the metrics never need a full recompute.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = StoredTable(
            spark, f"{folder}/scores", CURRENT_SCORES, ["review_id"]
        )
        self.figures = StoredTable(
            spark, f"{folder}/app_ratings", APP_RATINGS, ["app_id"]
        )

    def start(self, feed: DataFrame, schedule: Schedule) -> list[StreamingQuery]:
        return [
            schedule.update_table(
                feed.select(*CURRENT_SCORES), self.scores, self._update
            )
        ]

    def _update(self, batch_df: DataFrame, batch_label: str) -> None:
        state = struct("fetched_at", "app_id", "score")
        stored_df = self.scores.read(matching=batch_df).select(
            "review_id", state.alias("old")
        )
        changes_df = checkpoint(
            batch_df.groupBy("review_id")
            .agg(F.max(state).alias("new"))
            .join(stored_df, "review_id", "left")
            .filter("old IS NULL OR new.fetched_at > old.fetched_at")
        )
        sign, score = col("sign"), col("state.score")
        deltas_df = (
            changes_df.selectExpr("stack(2, new, 1, old, -1) AS (state, sign)")
            .filter("state IS NOT NULL")
            .groupBy("state.app_id")
            .agg(
                F.sum(sign).alias("review_count"),
                F.sum(when(score.isNotNull(), sign).otherwise(0)).alias("rated_count"),
                F.sum(when(is_low_rating(score), sign).otherwise(0)).alias(
                    "pain_point_count"
                ),
                F.sum(sign * coalesce(score, lit(0)).cast("bigint")).alias(
                    "rating_sum"
                ),
            )
        )
        derived_columns = {
            "avg_rating": try_divide("rating_sum", "rated_count"),
            DELETED: col("review_count") == 0,
        }
        # Write the metrics first: a retried batch still needs the old scores to retract them.
        add_to_totals(self.figures, deltas_df, batch_label, **derived_columns)
        self.scores.upsert(changes_df.select("review_id", "new.*"), batch_label)


class DailyRatings:
    """Maintains metrics per bank and review date in ``figures``, and late data in ``late_rows``.

    A review is on time if it was fetched at least once within ``grace_hours`` of being posted. This
    uses event time rather than processing time, so a backfill gives the same metrics as a live run.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_hours: int = 168):
        keys = ["bank", "review_date"]
        self.figures = StoredTable(
            spark, f"{folder}/daily_ratings", DAILY_RATINGS, keys
        )
        self.late_rows = StoredTable(spark, f"{folder}/late_rows", LATE_ROWS)
        self._grace_seconds = grace_hours * 3600

    def start(
        self, feed: DataFrame, apps: DataFrame, schedule: Schedule
    ) -> list[StreamingQuery]:
        rated_df = feed.filter("score IS NOT NULL AND posted_at IS NOT NULL").join(
            apps, "app_id"
        )
        is_late = (
            seconds_between(col("posted_at"), col("fetched_at")) > self._grace_seconds
        )
        # A review is initially counted as late, then reclassified by its first on-time fetch.
        on_time_flags = when(is_late, lit([False])).otherwise(lit([False, True]))
        deduplicated_df = deduplicate_stream(
            rated_df.withColumn("on_time", explode(on_time_flags)),
            ["bank", "review_id", "posted_at", "score", "on_time"],
        )
        return [
            schedule.update_table(deduplicated_df, self.figures, self._update),
            schedule.update_table(
                rated_df.filter(is_late), self.late_rows, self.late_rows.append
            ),
        ]

    def _update(self, batch_df: DataFrame, batch_label: str) -> None:
        on_time = col("on_time")
        review_date = col("posted_at").cast("date").alias("review_date")
        deltas_df = batch_df.groupBy("bank", review_date).agg(
            count_if(on_time).alias("review_count"),
            F.sum(when(on_time, col("score")).otherwise(0)).alias("rating_sum"),
            F.sum(when(on_time, -1).otherwise(1)).alias("late_count"),
        )
        avg_rating = try_divide("rating_sum", "review_count")
        add_to_totals(self.figures, deltas_df, batch_label, avg_rating=avg_rating)


class TopThemes:
    """Ranks each bank's drivers and pain points in ``ranking``. State is one count per theme."""

    def __init__(self, spark: SparkSession, folder: str, count: int = THEMES_PER_BANK):
        self.ranking = StoredTable(spark, f"{folder}/theme_ranking", THEME_RANKING)
        self._count = count

    def start(
        self, reviews: DataFrame, banks: DataFrame, schedule: Schedule
    ) -> list[StreamingQuery]:
        def rank(counts: DataFrame, batch_label: str) -> None:
            self.ranking.replace(
                rank_mentions(checkpoint(counts), banks, self._count), batch_label
            )

        return [
            schedule.update_table(
                count_mentions(reviews), self.ranking, rank, "complete"
            )
        ]
