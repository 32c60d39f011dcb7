"""Update stored aggregates incrementally with the counts from each new batch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from starsift.operators.insights import mean_rating
from starsift.operators.trends import monthly_totals
from starsift.sources.stored_table import StoredTable

MONTHLY_SUMMARY = {
    "bank_id": "bigint",
    "month_year": "string",
    "review_count": "bigint",
    "avg_rating": "double",
    "driver_count": "bigint",
    "pain_point_count": "bigint",
    "rating_sum": "bigint",
}


def add_to_totals(
    table: StoredTable, counts: DataFrame, label: str, **derived: Column
) -> None:
    """Add ``counts`` to the stored totals by key. Idempotent per ``label``.

    Only keys in ``counts`` are upserted. ``derived`` columns, such as means, are computed from the
    updated sums.
    """
    measures = [name for name in counts.columns if name not in table.keys]
    stored = table.read().select(*table.keys, struct(*measures).alias("stored"))
    sums = {name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in measures}
    totals = counts.join(stored, table.keys, "left").withColumns(sums)
    table.upsert(totals.withColumns(derived), label)


def monthly_summary_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the summary table keyed by bank and month. Its ``history`` lists applied batches."""
    return StoredTable(spark, path, MONTHLY_SUMMARY, keys=["bank_id", "month_year"])


def refresh_monthly_summary(
    batches: Mapping[str, DataFrame], summary: StoredTable
) -> DataFrame:
    """Add named batches of fact rows from any months to the summary, counting each batch once."""
    for name, reviews in batches.items():
        add_to_totals(summary, monthly_totals(reviews), name, avg_rating=mean_rating())
    return summary.read().drop("rating_sum")
