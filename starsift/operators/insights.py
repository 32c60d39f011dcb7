"""Report aggregates for stored reviews: drivers, pain points, rankings and distributions.

Reviews are pre-aggregated by ``bank_id`` before joining the bank dimension, so joins and rankings
operate on counts and are unaffected by skew across banks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping_id,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    year,
)

from starsift.functions.dates import month_start
from starsift.functions.numbers import percentage
from starsift.functions.sentiment import NAN_TEXT, is_answer
from starsift.functions.text import strip
from starsift.functions.themes import DRIVER, NEUTRAL, PAIN_POINT, theme_type
from starsift.operators.scaling import number_rows, top_rows

# Number of themes the report lists per bank and theme type, and overall.
THEMES_PER_BANK = 3
THEMES_OVERALL = 10

# Column holding the number of reviews in each ``aggregate_for_report`` row.
MERGED_REVIEWS = "merged_reviews"

REPORT_VIEW = (
    "review_id",
    "bank_name",
    "rating",
    "review_text",
    "sentiment_label",
    "sentiment_score",
    "identified_themes",
    "review_date",
)


def aggregate_for_report(reviews: DataFrame) -> DataFrame:
    """Pre-aggregate reviews by bank, rating, sentiment label, month and theme string.

    Bank and theme rankings, distributions and the monthly trend accept these rows in place of
    individual reviews and return the same results.
    """
    month = month_start(col("review_date")).alias("review_date")
    grouped = reviews.groupBy(
        "bank_id", "rating", "sentiment_label", month, "identified_themes"
    )
    return grouped.agg(count("*").alias(MERGED_REVIEWS))


def with_bank_name(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Replace ``bank_id`` with a leading ``bank_name`` column, dropping unmatched rows."""
    other_cols = [name for name in df.columns if name != "bank_id"]
    return df.join(banks.select("bank_id", "bank_name"), "bank_id").select(
        "bank_name", *other_cols
    )


def join_reviews_banks(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Build the report view: join bank names and cast ``sentiment_score`` to double."""
    view = with_bank_name(reviews, banks).select(*REPORT_VIEW)
    return view.withColumn("sentiment_score", col("sentiment_score").cast("double"))


def order_by_date(view: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by ``review_date`` (nulls last) and then ``review_id``."""
    numbered = number_rows(
        view, "row_no", order=[asc_nulls_last("review_date"), "review_id"]
    )
    return numbered.select("row_no", *view.columns)


def filter_themed(reviews: DataFrame) -> DataFrame:
    """Trim ``identified_themes`` and drop reviews where it is null or ``NAN_TEXT``."""
    stripped = reviews.withColumn("identified_themes", strip("identified_themes"))
    return stripped.filter(col("identified_themes") != NAN_TEXT)


def classify_rating(reviews: DataFrame) -> DataFrame:
    """Add ``theme_type``, derived from the star rating rather than the sentiment."""
    return reviews.withColumn("theme_type", theme_type(col("rating")))


def explode_themes(reviews: DataFrame) -> DataFrame:
    """Explode themes to one row per mention, with ``theme_no``, ``theme`` and ``theme_type``.

    Every comma-separated value counts as a mention, including empty and duplicate values.
    """
    exploded = posexplode(split("identified_themes", ",")).alias("theme_no", "theme")
    mentions = classify_rating(filter_themed(reviews)).select("*", exploded)
    return mentions.withColumns(
        {"theme_no": col("theme_no") + 1, "theme": strip("theme")}
    )


def aggregate_by_theme_string(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute ``rating_totals`` grouped by ``keys``, rating and theme string.

    Theme strings have low cardinality, so aggregating before exploding saves most of the work.
    """
    return reviews.groupBy(*keys, "rating", "identified_themes").agg(
        *rating_totals(reviews)
    )


def count_mentions(reviews: DataFrame) -> DataFrame:
    """Count driver and pain point mentions per bank and theme."""
    if reviews.isStreaming:
        # A stream without a watermark may be aggregated only once.
        counts = reviews.withColumn("review_count", lit(1))
    else:
        counts = aggregate_by_theme_string(reviews, "bank_id")
    return (
        explode_themes(counts)
        .filter(col("theme_type") != NEUTRAL)
        .groupBy("bank_id", "theme_type", "theme")
        .agg(F.sum("review_count").alias("mention_count"))
    )


def rank_mentions(
    counts: DataFrame, banks: DataFrame, top_n: int = THEMES_PER_BANK
) -> DataFrame:
    """Return the most mentioned themes per bank and theme type, with their ``theme_rank``."""
    keys = ["bank_name", "theme_type"]
    totals = sum_by_bank_name(counts, banks, "theme_type", "theme")
    ranked = top_rows(
        totals, keys, [desc("mention_count"), "theme"], top_n, "theme_rank"
    )
    return ranked.select(*keys, "theme_rank", "theme", "mention_count")


def top_themes(
    reviews: DataFrame, banks: DataFrame, target_type: str, top_n: int = THEMES_PER_BANK
) -> DataFrame:
    """Return each bank's top themes of ``target_type``: ``Driver`` or ``Pain Point``."""
    filtered = reviews.filter(theme_type(col("rating")) == target_type)
    return rank_mentions(count_mentions(filtered), banks, top_n).drop("theme_type")


def avg_rating_by_bank(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Return ``review_count``, ``avg_rating`` and ``rating_rank`` (1 is best) per reviewed bank.

    The unpartitioned ranking window processes only one row per bank.
    """
    totals = sum_by_bank_name(
        reviews.groupBy("bank_id").agg(*rating_totals(reviews)), banks
    )
    rank_window = Window.orderBy(desc("avg_rating"), "bank_name")
    avg_ratings = totals.select("bank_name", "review_count", mean_rating())
    return avg_ratings.withColumn("rating_rank", row_number().over(rank_window))


def distinct_banks(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the distinct names of banks with at least one review."""
    return with_bank_name(reviews.select("bank_id").distinct(), banks).distinct()


def bank_insights(
    reviews: DataFrame, banks: DataFrame, top_n: int = THEMES_PER_BANK
) -> DataFrame:
    """Return ranked ``drivers`` and ``pain_points`` and rating metrics per reviewed bank."""

    def collect_themes(target_type: str) -> Column:
        entry = when(col("theme_type") == target_type, struct("theme_rank", "theme"))
        return sort_array(collect_list(entry))["theme"]

    theme_lists = (
        rank_mentions(count_mentions(reviews), banks, top_n)
        .groupBy("bank_name")
        .agg(
            collect_themes(DRIVER).alias("drivers"),
            collect_themes(PAIN_POINT).alias("pain_points"),
        )
    )
    return (
        avg_rating_by_bank(reviews, banks)
        .join(theme_lists, "bank_name", "left")
        .select(
            "bank_name",
            *(
                coalesce(name, array()).alias(name)
                for name in ("drivers", "pain_points")
            ),
            "review_count",
            "avg_rating",
            "rating_rank",
        )
    )


def best_worst_bank(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Return a single row with the best and worst banks and the overall rating range.

    Banks are ranked by average rating, with ties broken by name.
    """
    per_bank = (
        with_bank_name(
            reviews.groupBy("bank_id", "rating").agg(*rating_totals(reviews)), banks
        )
        .groupBy("bank_name")
        .agg(
            (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
            *_rating_bounds(),
        )
    )
    sort_key = struct(-col("avg_rating"), "bank_name")
    return per_bank.agg(
        min_by("bank_name", sort_key).alias("best_bank"),
        F.max("avg_rating").alias("best_avg_rating"),
        max_by("bank_name", sort_key).alias("worst_bank"),
        F.min("avg_rating").alias("worst_avg_rating"),
        count("*").alias("bank_count"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )


def rating_range(reviews: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum rating, used as chart axis limits."""
    return reviews.agg(*_rating_bounds())


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per sentiment label, with their percentage of all labelled reviews."""
    labelled = reviews.filter("sentiment_label IS NOT NULL")
    counts = labelled.groupBy("sentiment_label").agg(review_count(reviews))
    total = counts.agg(F.sum("review_count")).scalar()
    percent = percentage(col("review_count"), col("total"))
    return counts.withColumn("total", total).select(
        *counts.columns, percent.alias("percentage")
    )


def rating_distribution(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Count reviews per rating and bank."""
    counts = reviews.groupBy("bank_id", "rating").agg(review_count(reviews))
    return sum_by_bank_name(counts, banks, "rating").select(
        "rating", "bank_name", "review_count"
    )


def theme_type_pivot(reviews: DataFrame) -> DataFrame:
    """Pivot each theme's mention counts by type. ``total_impact`` sums drivers and pain points."""
    theme_types = {"driver": DRIVER, "neutral": NEUTRAL, "pain_point": PAIN_POINT}
    counts = (
        count_reviews_where(col("theme_type") == label).alias(name)
        for name, label in theme_types.items()
    )
    pivot = (
        explode_themes(aggregate_by_theme_string(reviews)).groupBy("theme").agg(*counts)
    )
    return pivot.withColumn("total_impact", col("driver") + col("pain_point"))


def top_impact_themes(reviews: DataFrame, top_n: int = THEMES_OVERALL) -> DataFrame:
    """Return the top themes by combined driver and pain point mentions."""
    pivot = theme_type_pivot(reviews).drop("neutral")
    ranked = top_rows(pivot, [], [desc("total_impact"), "theme"], top_n, "impact_rank")
    return ranked.select("impact_rank", *pivot.columns)


def rating_rollup(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Cube review counts and averages by bank and year. ``grain`` gives the aggregation level."""
    score = when(is_answer(col("sentiment_score")), col("sentiment_score"))
    bank_year_totals = reviews.groupBy(
        "bank_id", year("review_date").alias("review_year")
    ).agg(
        *rating_totals(reviews),
        F.sum((score * 10_000).cast("bigint")).alias("score_sum"),
        count(score).alias("score_count"),
    )
    grains = lit(["bank_year", "bank", "year", "total"])
    return (
        with_bank_name(bank_year_totals, banks)
        .cube("bank_name", "review_year")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("review_count").alias("review_count"),
            (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
            try_divide(F.sum("score_sum"), F.sum("score_count") * 10_000).alias(
                "avg_sentiment"
            ),
        )
        .select(
            "grain",
            "bank_name",
            "review_year",
            "review_count",
            "avg_rating",
            "avg_sentiment",
        )
    )


def review_count(reviews: DataFrame) -> Column:
    """Return the ``review_count`` aggregate for individual or pre-aggregated reviews."""
    is_aggregated = MERGED_REVIEWS in reviews.columns
    return (F.sum(MERGED_REVIEWS) if is_aggregated else count("*")).alias(
        "review_count"
    )


def rating_totals(reviews: DataFrame) -> list[Column]:
    """Return the additive integer aggregates ``review_count`` and ``rating_sum``."""
    weight = col(MERGED_REVIEWS) if MERGED_REVIEWS in reviews.columns else 1
    return [review_count(reviews), F.sum(col("rating") * weight).alias("rating_sum")]


def summed_totals() -> list[Column]:
    """Return aggregates that roll up ``rating_totals`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("review_count", "rating_sum")]


def count_reviews_where(condition: Column) -> Column:
    """Sum ``review_count`` over rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col("review_count")).otherwise(0))


def mean_rating() -> Column:
    """Compute ``avg_rating`` from ``rating_totals``.

    Equal means produce identical doubles, so ties are exact.
    """
    return (col("rating_sum") / col("review_count")).alias("avg_rating")


def sum_by_bank_name(counts: DataFrame, banks: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate counts per ``bank_id`` and ``keys`` by ``bank_name`` and ``keys``."""
    measures = [name for name in counts.columns if name not in ("bank_id", *keys)]
    grouped = with_bank_name(counts, banks).groupBy("bank_name", *keys)
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def _rating_bounds() -> list[Column]:
    return [F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")]
