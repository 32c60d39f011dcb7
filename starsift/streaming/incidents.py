"""Detect possible outages in the streaming feed. Late-arriving data may update earlier results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import seconds_between, time_bucket
from starsift.functions.themes import is_low_rating
from starsift.plans.totals import add_to_totals
from starsift.sources.scratch import checkpoint
from starsift.sources.stored_table import DELETED, StoredTable
from starsift.streaming.runtime import Schedule, deduplicate_stream

RATING_WINDOWS = {
    "app_id": "string",
    "window_start": "timestamp_ntz",
    "review_count": "bigint",
    "low_count": "bigint",
    "is_alert": "boolean",
}
COMPLAINT_RUNS = {
    "app_id": "string",
    "first_posted_at": "timestamp_ntz",
    "last_posted_at": "timestamp_ntz",
    "complaint_count": "bigint",
}


class PainPointAlerts:
    """Counts reviews per app in sliding ``windows`` and flags those dominated by low ratings."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        min_low_count: int = 3,
        min_low_percent: float = 75,
    ):
        keys = ["app_id", "window_start"]
        self.windows = StoredTable(
            spark, f"{output_dir}/rating_windows", RATING_WINDOWS, keys
        )
        self._window = F.window("posted_at", length, slide)
        low_count = col("low_count")
        total = col("review_count")
        self._is_alert = (low_count >= min_low_count) & (
            low_count * 100 >= total * min_low_percent
        )

    def start(self, feed_df: DataFrame, schedule: Schedule) -> list[StreamingQuery]:
        rated_df = feed_df.filter("score IS NOT NULL AND posted_at IS NOT NULL")
        reviews_df = deduplicate_stream(
            rated_df, ["app_id", "review_id", "posted_at", "score"]
        )
        return [schedule.update_table(reviews_df, self.windows, self._update)]

    def alerts(self) -> DataFrame:
        """Return the windows that currently meet the alert thresholds."""
        return self.windows.read().filter("is_alert").drop("is_alert")

    def _update(self, reviews_df: DataFrame, label: str) -> None:
        counts_df = (
            reviews_df.groupBy("app_id", self._window)
            .agg(
                count("*").alias("review_count"),
                count_if(is_low_rating(col("score"))).alias("low_count"),
            )
            .selectExpr(
                "app_id", "window.start AS window_start", "review_count", "low_count"
            )
        )
        add_to_totals(self.windows, counts_df, label, is_alert=self._is_alert)


class ComplaintBursts:
    """Sessionizes each app's complaints into ``runs``, using an inactivity gap of ``gap_hours``.

    Complaints in the same ``gap_hours`` time bucket always share a session, so each bucket is
    pre-aggregated to a time range and count before sorting. This bounds the work per app by the
    number of time buckets, regardless of complaint volume during an outage.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_hours: int = 2):
        keys = ["app_id", "first_posted_at"]
        self.runs = StoredTable(
            spark, f"{output_dir}/complaint_runs", COMPLAINT_RUNS, keys
        )
        self._gap_seconds = gap_hours * 3600

    def start(self, feed_df: DataFrame, schedule: Schedule) -> list[StreamingQuery]:
        low_rated_df = feed_df.filter(
            is_low_rating(col("score")) & col("posted_at").isNotNull()
        )
        complaints_df = deduplicate_stream(
            low_rated_df, ["app_id", "review_id", "posted_at"]
        )
        return [schedule.update_table(complaints_df, self.runs, self._update)]

    def bursts(self, min_complaints: int = 2) -> DataFrame:
        """Return the sessions with at least ``min_complaints`` complaints."""
        return self.runs.read().filter(col("complaint_count") >= min_complaints)

    def _update(self, complaints_df: DataFrame, label: str) -> None:
        bucket = time_bucket(col("posted_at"), self._gap_seconds).alias("slot")
        new_df = checkpoint(
            complaints_df.groupBy("app_id", bucket)
            .agg(
                F.min("posted_at").alias("first_posted_at"),
                F.max("posted_at").alias("last_posted_at"),
                count("*").alias("complaint_count"),
                lit(True).alias("is_new"),
            )
            .drop("slot")
        )
        stored_df = self.runs.read().join(
            new_df.select("app_id").distinct(), "app_id", "left_semi"
        )
        intervals_df = new_df.unionByName(stored_df.withColumn("is_new", lit(False)))
        self.runs.upsert(self._changed_runs(intervals_df), label)

    def _changed_runs(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals, returning new or updated sessions and tombstones for superseded ones."""
        window = Window.partitionBy("app_id").orderBy("first_posted_at", "is_new")
        prev_end = F.max("last_posted_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            seconds_between(prev_end, col("first_posted_at")) > self._gap_seconds
        )
        stored_key = when(~col("is_new"), col("first_posted_at"))
        sessions_df = (
            intervals_df.withColumn("breaks", exceeds_gap)
            .withColumn("run_no", count_if("breaks").over(window))
            .groupBy("app_id", "run_no")
            .agg(
                F.min("first_posted_at").alias("start"),
                F.max("last_posted_at").alias("last_posted_at"),
                F.sum("complaint_count").alias("complaint_count"),
                F.max("is_new").alias("grew"),
                collect_list(stored_key).alias("old_keys"),
            )
            .filter("grew")
        )
        keys = explode(array_union("old_keys", array("start")))
        is_superseded = col("first_posted_at") != col("start")
        return sessions_df.withColumn("first_posted_at", keys).withColumn(
            DELETED, is_superseded
        )
