"""Data quality metrics. Missed targets are reported in ``kpi_met`` and never fail a job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    floor,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from starsift.functions.dates import seconds_between
from starsift.functions.numbers import percentage
from starsift.functions.sentiment import is_labelled
from starsift.functions.text import fingerprint
from starsift.operators.feed import (
    COUNTRY,
    CRITICAL_COLUMNS,
    LANGUAGE,
    REVIEW_DEDUP_KEYS,
    in_locale,
    is_complete,
    tag_reviews,
)
from starsift.operators.scaling import with_group_totals, with_overall_row
from starsift.sources.scratch import checkpoint

# KPI thresholds for a collection run.
MIN_REVIEWS_PER_BANK = 400
MAX_MISSING_PERCENT = 5
MIN_SCORED_PERCENT = 90

MISSING_RATE_COLUMNS = (*REVIEW_DEDUP_KEYS, "source")

_HOUR, _DAY = 3600, 86400


def null_cells() -> Column:
    """Count the nulls in a cleaned review across ``MISSING_RATE_COLUMNS``."""
    return sum(col(name).isNull().cast("int") for name in MISSING_RATE_COLUMNS)


def hash_review_texts(feed: DataFrame) -> DataFrame:
    """Replace ``content`` with its hash to reduce shuffle size when counting duplicates."""
    return feed.withColumn("content", fingerprint(col("content")))


def missing_rate(
    reviews: DataFrame, max_percent: float = MAX_MISSING_PERCENT
) -> DataFrame:
    """Compute the percentage of null cells per bank, plus an overall row with a null bank."""
    counts = reviews.groupBy("bank").agg(
        count("*").alias("row_count"), F.sum(null_cells()).alias("null_cells")
    )
    nulls = col("null_cells")
    cells = col("row_count") * len(MISSING_RATE_COLUMNS)
    return with_overall_row(counts, "bank").withColumns(
        {
            "missing_pct": percentage(nulls, cells),
            "kpi_met": nulls * 100 < cells * max_percent,
        }
    )


def sentiment_coverage(
    reviews: DataFrame,
    group_col: str = "bank_id",
    min_percent: float = MIN_SCORED_PERCENT,
) -> DataFrame:
    """Compute the share of model-labelled reviews per bank, plus an overall row with a null key."""
    counts = reviews.groupBy(group_col).agg(*coverage_counts())
    scored = col("scored_count")
    total = col("review_count")
    return with_overall_row(counts, group_col).withColumns(
        {
            "coverage": try_divide(scored, total),
            "kpi_met": (total > 0) & (scored * 100 >= total * min_percent),
        }
    )


def coverage_counts() -> list[Column]:
    """Return the ``review_count`` and ``scored_count`` aggregates for sentiment coverage."""
    return [
        count("*").alias("review_count"),
        count_if(is_labelled(col("sentiment_label"))).alias("scored_count"),
    ]


def row_audit(
    feed: DataFrame,
    apps: DataFrame,
    language: str | None = LANGUAGE,
    country: str | None = COUNTRY,
    min_reviews: int = MIN_REVIEWS_PER_BANK,
) -> DataFrame:
    """Count each tracked bank's rows after every cleaning step, in one pass over the feed."""
    matches_locale = coalesce(in_locale(language, country), lit(False))
    # Rows from other locales only need counting, so collapse them into one group per bank.
    groups = (
        tag_reviews(hash_review_texts(feed), apps)
        .groupBy(
            "bank",
            matches_locale.alias("wanted"),
            *(when(matches_locale, col(name)).alias(name) for name in CRITICAL_COLUMNS),
        )
        .count()
    )
    step_aggs = {
        "landed_rows": F.sum("count"),
        "locale_rows": F.sum(when(col("wanted"), col("count"))),
        "distinct_rows": count_if("wanted"),
        "complete_rows": count_if(is_complete()),
    }
    counts = groups.groupBy("bank").agg(
        *(expr.alias(name) for name, expr in step_aggs.items())
    )
    return (
        apps.select("bank")
        .distinct()
        .join(counts, "bank", "left")
        .fillna(0, list(step_aggs))
        .withColumn("kpi_met", col("complete_rows") >= min_reviews)
    )


def feed_freshness(feed: DataFrame) -> DataFrame:
    """Summarize ingestion lag per app, in seconds from posting to first fetch.

    Percentiles are exact without sorting all of an app's lags in one partition: an hourly histogram
    locates each percentile's bucket, and only that bucket's 3,600 possible values are sorted.
    """
    first_fetches = (
        feed.groupBy("review_id")
        .agg(F.min(struct("fetched_at", "app_id", "posted_at")).alias("first"))
        .select("first.*")
        .filter("posted_at IS NOT NULL")
    )
    lag = floor(seconds_between(col("posted_at"), col("fetched_at"))).cast("bigint")
    lag_counts = checkpoint(first_fetches.groupBy("app_id", lag.alias("lag")).count())
    lag_counts = lag_counts.withColumn("hour", floor(col("lag") / _HOUR))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    totals = lag_counts.groupBy("app_id").agg(
        F.sum("count").alias("review_count"),
        count_where(col("lag") > _DAY).alias("late_count"),
        count_where(col("lag") < 0).alias("early_count"),
        F.max("lag").alias("max_lag"),
    )
    return totals.join(
        _lag_percentiles(lag_counts, median_lag=50, p95_lag=95), "app_id"
    ).select(
        "app_id",
        "review_count",
        "late_count",
        "early_count",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def _lag_percentiles(lag_counts: DataFrame, **percentiles: int) -> DataFrame:
    app_window = Window.partitionBy("app_id")
    histogram = (
        lag_counts.groupBy("app_id", "hour")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(app_window.orderBy("hour")) - col("size")
        )
        .withColumn("total", F.sum("size").over(app_window))
    )
    ranks = {
        name: F.expr(f"(total * {pct} + 99) DIV 100")
        for name, pct in percentiles.items()
    }
    contains_percentile = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("before")).between(1, col("size")),
    )
    hour_window = Window.partitionBy("app_id", "hour").orderBy("lag")
    return (
        lag_counts.join(histogram.filter(contains_percentile), ["app_id", "hour"])
        .withColumn("reached", col("before") + F.sum("count").over(hour_window))
        .groupBy("app_id")
        .agg(
            *(
                F.min(when(col("reached") >= rank, col("lag"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def find_repeated_loads(reviews: DataFrame) -> DataFrame:
    """Find duplicates from repeated loads: rows matching an earlier one except for ``review_id``.

    Rows are compared by a SHA-256 digest of their content to avoid shuffling review text.
    """
    content = to_json(
        struct(*(name for name in reviews.columns if name != "review_id"))
    )
    digests = reviews.select(
        "review_id", "bank_id", fingerprint(content).alias("digest")
    )
    grouped = with_group_totals(
        checkpoint(digests),
        ["digest"],
        varying="review_id",
        first_review_id=(F.min, col("review_id")),
        copies=(F.sum, lit(1)),
    )
    return grouped.filter("copies > 1 AND review_id > first_review_id").drop("digest")
