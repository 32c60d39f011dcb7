"""Stage 4: compute insights and chart metrics from the warehouse."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starsift.concurrency import run_concurrently
from starsift.functions.themes import DRIVER, PAIN_POINT
from starsift.operators import insights
from starsift.operators.scaling import coalesce_if_tiny
from starsift.operators.trends import monthly_rating_trend
from starsift.sources.tables import write_table

log = logging.getLogger(__name__)

COUNTS_FOLDER = "review_counts"


@dataclass(frozen=True)
class Report:
    """The stored report tables, keyed by name, and summary statistics.

    ``best_bank`` and ``worst_bank`` are ``None`` when there are no reviews.
    """

    tables: dict[str, DataFrame]
    review_count: int
    bank_count: int
    best_bank: str | None
    worst_bank: str | None

    def figures(self) -> DataFrame:
        """Return all metrics in long format: ``section``, ``bank_name``, ``item``, ``figure``."""
        tables = self.tables
        theme_type = col("theme_type")
        drivers, pain_points = (
            tables["top_themes"].filter(theme_type == t) for t in (DRIVER, PAIN_POINT)
        )
        sentiment = tables["sentiment_distribution"]
        sections = [
            ("driver", drivers, "bank_name", "theme", "mention_count"),
            ("pain_point", pain_points, "bank_name", "theme", "mention_count"),
            ("impact", tables["top_impact_themes"], "NULL", "theme", "total_impact"),
            ("bank", tables["insights"], "bank_name", "NULL", "avg_rating"),
            (
                "rating",
                tables["rating_distribution"],
                "bank_name",
                "rating",
                "review_count",
            ),
            ("sentiment", sentiment, "NULL", "sentiment_label", "percentage"),
            (
                "month",
                tables["monthly_rating_trend"],
                "NULL",
                "month_year",
                "avg_rating",
            ),
        ]
        section_dfs = (
            df.selectExpr(
                f"'{name}'", f"string({bank})", f"string({item})", f"double({metric})"
            )
            for name, df, bank, item, metric in sections
        )
        return reduce(DataFrame.union, section_dfs).toDF(
            "section", "bank_name", "item", "figure"
        )


def write_report(reviews: DataFrame, banks: DataFrame, output_dir: str) -> Report:
    """Write each report table as Parquet under the new directory ``output_dir``.

    Reviews are scanned once, skipping the text column, and pre-aggregated into counts from which
    all metrics are derived.
    """
    observation = Observation()
    review_count = coalesce(F.sum(insights.MERGED_REVIEWS), lit(0)).alias("reviews")
    aggregated = insights.aggregate_for_report(reviews).observe(
        observation, review_count
    )
    counts = coalesce_if_tiny(write_table(aggregated, f"{output_dir}/{COUNTS_FOLDER}"))
    builders = {
        "insights": lambda: insights.bank_insights(counts, banks).orderBy("bank_name"),
        "top_themes": lambda: insights.rank_mentions(
            insights.count_mentions(counts), banks
        ),
        "best_worst_bank": lambda: insights.best_worst_bank(counts, banks),
        "sentiment_distribution": lambda: insights.sentiment_distribution(counts),
        "rating_distribution": lambda: insights.rating_distribution(counts, banks),
        "top_impact_themes": lambda: insights.top_impact_themes(counts),
        "monthly_rating_trend": lambda: monthly_rating_trend(counts),
    }

    def write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_dir}/{name}")

    stored = run_concurrently(
        reviews.sparkSession, *(partial(write, name) for name in builders)
    )
    tables = dict(zip(builders, stored))
    summary = (
        tables["best_worst_bank"]
        .select("bank_count", "best_bank", "worst_bank")
        .first()
    )
    log.info(
        "%d reviews of %d banks; best rated: %s; worst: %s",
        observation.get["reviews"],
        *summary,
    )
    return Report(tables, observation.get["reviews"], *summary)


def export_report_view(
    reviews: DataFrame, banks: DataFrame, output_dir: str
) -> DataFrame:
    """Write the report view to a new directory. File name order matches date order."""
    return write_table(
        insights.order_by_date(insights.join_reviews_banks(reviews, banks)), output_dir
    )
