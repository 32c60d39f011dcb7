"""Derive each review's latest state and version history from repeated fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, struct, when

from starsift.operators.scaling import with_ordered_chunks, with_neighbours
from starsift.sources.scratch import materialize

REVIEW_STATES = {
    "review_id": "bigint",
    "app_id": "string",
    "content": "string",
    "score": "int",
    "posted_at": "timestamp_ntz",
    "first_fetched_at": "timestamp_ntz",
    "last_fetched_at": "timestamp_ntz",
}

# State columns in sort priority order, used to pick the latest state and break ties.
_RECENCY_ORDER_COLUMNS = ("last_fetched_at", "posted_at", "score", "content", "app_id")
_FETCHES_PER_TASK = 10_000


def get_latest_states(feed: DataFrame) -> DataFrame:
    """Return the latest state of each review, with its first and last fetch timestamps.

    Ties within a fetch are broken by the latest ``posted_at``, regardless of row order.
    """
    return (
        feed.withColumn("last_fetched_at", col("fetched_at"))
        .groupBy("review_id")
        .agg(
            F.max(struct(*_RECENCY_ORDER_COLUMNS)).alias("state"),
            F.min("fetched_at").alias("first"),
        )
        .select("review_id", "state.*", col("first").alias("first_fetched_at"))
        .select(*REVIEW_STATES)
    )


def compute_state_upserts(fetches: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored review states for a batch of fetches.

    An older fetch can only update ``first_fetched_at``, so out-of-order and replayed batches
    are safe.
    """

    def pack_states(states: DataFrame, prefix: str) -> DataFrame:
        return states.select(
            "review_id",
            struct(*_RECENCY_ORDER_COLUMNS).alias(prefix),
            col("first_fetched_at").alias(f"{prefix}_first"),
        )

    is_newer = expr("old IS NULL OR new > old")
    return (
        pack_states(get_latest_states(fetches), "new")
        .join(pack_states(stored_states, "old"), "review_id", "left")
        .filter(is_newer | (col("new_first") < col("old_first")))
        .withColumn("state", when(is_newer, col("new")).otherwise(col("old")))
        .select(
            "review_id",
            "state.*",
            least("new_first", "old_first").alias("first_fetched_at"),
        )
    )


def build_review_versions(
    feed: DataFrame, fetches_per_task: int = _FETCHES_PER_TASK
) -> DataFrame:
    """Build each review's SCD Type 2 history, with validity intervals and rating changes.

    Non-skewed reviews need one shuffle. A hot key with more than ``fetches_per_task`` rows, such
    as a placeholder ID from a faulty collector, is split across multiple tasks.
    """
    state = struct("content", "score", "posted_at").alias("state")
    fetches = feed.select("review_id", "fetched_at", state)
    hot_keys = feed.groupBy("review_id").count().filter(col("count") > fetches_per_task)
    if hot_keys.isEmpty():
        return _build_versions(fetches)
    hot_keys = materialize(hot_keys.select("review_id"), "crowded-reviews")
    non_skewed = fetches.join(hot_keys, "review_id", "left_anti")
    skewed = fetches.join(hot_keys, "review_id", "left_semi").distinct()
    chunked = with_ordered_chunks(skewed, "review_id", "fetched_at")
    return _build_versions(non_skewed).unionByName(_build_versions(chunked))


def _build_versions(fetches: DataFrame) -> DataFrame:
    version_starts = (
        with_neighbours(fetches, "review_id", "fetched_at", "state")
        .filter("NOT state <=> previous")
        .select(*fetches.drop("state").columns, "state.*")
        .withColumn("start", struct("fetched_at", "score"))
    )
    return with_neighbours(version_starts, "review_id", "fetched_at", "start").select(
        "review_id",
        col("position").cast("int").alias("version_no"),
        "content",
        "score",
        "posted_at",
        col("fetched_at").alias("valid_from"),
        col("following.fetched_at").alias("valid_to"),
        (col("score").cast("bigint") - col("previous.score")).alias("score_change"),
    )
