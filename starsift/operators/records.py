"""Column selection and type coercion for records ingested as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starsift.functions.dates import leading_date, whole_text_date
from starsift.functions.numbers import to_float, to_truncated_int, to_whole_int
from starsift.schemas import (
    ENRICHED_HEADER,
    ENTITY_COLUMNS,
    ESSENTIAL_COLUMNS,
    MissingColumnsError,
    column_names,
    require_columns,
)


def as_text(col_name: str) -> Column:
    """Cast a column to string so typed input follows the same parsing rules as file input."""
    return col(col_name).cast("string")


def coerce_review_types(
    reviews: DataFrame, invalid_rating: int | None = 0
) -> DataFrame:
    """Cast ``review`` and ``bank`` to string, and ``rating`` to int, truncating toward zero.

    Unparseable ratings become ``invalid_rating``. The default of 0 counts as a pain point and
    lowers averages; pass ``None`` to exclude these ratings from both.
    """
    require_columns(reviews, ESSENTIAL_COLUMNS)
    rating = coalesce(to_truncated_int(as_text("rating")), lit(invalid_rating))
    return reviews.withColumns(
        {"review": as_text("review"), "bank": as_text("bank"), "rating": rating}
    )


def coerce_report_types(records: DataFrame) -> DataFrame:
    """Parse rating, score and date for reporting. Invalid values become null; all rows are kept."""
    return records.withColumns(
        {
            "rating": to_whole_int(as_text("rating")),
            "sentiment_score": to_float(as_text("sentiment_score")),
            "review_date": whole_text_date(as_text("review_date")),
        }
    )


def parse_date_lenient(records: DataFrame) -> DataFrame:
    """Parse the first token of ``review_date`` as year-month-day. Invalid dates become null."""
    return records.withColumn("review_date", leading_date(as_text("review_date")))


def select_output_columns(reviews: DataFrame) -> DataFrame:
    """Select the available enriched columns in schema order. ``ESSENTIAL_COLUMNS`` are required."""
    input_cols = require_columns(reviews, ESSENTIAL_COLUMNS).columns
    return reviews.select(
        *(name for name in column_names(ENRICHED_HEADER) if name in input_cols)
    )


def pick_entity_column(records: DataFrame) -> DataFrame:
    """Rename the first column found among ``bank``, ``app_name`` and ``bank_name`` to ``bank``.

    The column is chosen from the schema, so empty values do not fall back to the next column.
    """
    for name in ENTITY_COLUMNS:
        if name in records.columns:
            return records.withColumnRenamed(name, "bank")
    raise MissingColumnsError(
        f"none of {ENTITY_COLUMNS} among the columns {records.columns}"
    )
