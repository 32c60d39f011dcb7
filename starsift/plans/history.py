"""Backfill and upsert jobs for the feed's history tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, collect_set, lit

from starsift.concurrency import run_concurrently
from starsift.functions.dates import format_month
from starsift.operators.feed import (
    REVIEW_DEDUP_KEYS,
    dedup_reviews,
    drop_incomplete,
    tag_reviews,
    get_rejected_rows,
)
from starsift.operators.history import REVIEW_STATES, compute_state_upserts
from starsift.sources.filesystem import Folder
from starsift.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def backfill_review_history(
    feed: DataFrame, apps: DataFrame, output: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write cleaned reviews from all locales to ``history`` and rejected rows to ``set_aside``.

    Both tables are partitioned by posting month. The given ``months`` (``YYYY-MM``), or by default
    all months in ``feed``, are overwritten in both, even if that leaves a partition empty. Returns
    the full stored history.
    """
    month = format_month(col("posted_at"))
    if months:
        first, last = (
            lit(f"{name}-01").cast("date") for name in (min(months), max(months))
        )
        bounds = (day.cast("timestamp_ntz") for day in (first, add_months(last, 1)))
        feed = feed.filter(col("posted_at").between(*bounds) & month.isin(*months))
    cleaned = dedup_reviews(drop_incomplete(tag_reviews(feed, apps)))
    review_date = col("posted_at").cast("date").alias("review_date")
    history = cleaned.select(*REVIEW_DEDUP_KEYS, "review_id", review_date, "copies")

    rejected = get_rejected_rows(feed, apps)
    spark = feed.sparkSession
    outputs = {f"{output}/history": history, f"{output}/set_aside": rejected}
    written = run_concurrently(
        spark,
        *(partial(_overwrite_month_partitions, *pair) for pair in outputs.items()),
    )

    # Dynamic partition overwrite skips months with no rows, so clear those explicitly.
    target_months = set(months or ()).union(*written)
    for (path, rows), written_months in zip(outputs.items(), written):
        stale_partitions = {
            f"posting_month={name}" for name in target_months - written_months
        }
        for name in stale_partitions.intersection(Folder(spark, path).names()):
            rows.limit(0).write.parquet(f"{path}/{name}", mode="overwrite")
    return (
        spark.read.schema(history.schema)
        .parquet(f"{output}/history")
        .drop("posting_month")
    )


def _overwrite_month_partitions(path: str, rows: DataFrame) -> set[str]:
    """Overwrite the posting month partitions present in ``rows`` and return those months."""
    observation = Observation()
    month = coalesce("posting_month", lit(_NULL_MONTH_PARTITION))
    (
        rows.withColumn("posting_month", format_month(col("posted_at")))
        # Rebalancing avoids small files while still splitting a skewed month across tasks.
        .hint("rebalance", "posting_month")
        .observe(observation, collect_set(month).alias("months"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy="posting_month")
    )
    return set(observation.get["months"])


def review_states_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores each review's current state."""
    return StoredTable(spark, path, REVIEW_STATES, keys=["review_id"])


def merge_feed_fetches(
    batches: Mapping[str, DataFrame], states: StoredTable
) -> DataFrame:
    """Upsert named batches of fetches into ``states``, skipping batches already merged."""
    for name, fetches in batches.items():
        if states.has(name):
            log.info("batch %s is merged already", name)
        else:
            states.upsert(
                compute_state_upserts(fetches, states.read(matching=fetches)),
                label=name,
            )
    return states.read()
