"""Schemas for the tables and files shared between jobs, as ordered column-to-type mappings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from starsift.functions.literals import nested_literal

Schema = Mapping[str, str]

FEED_RECORD = {
    "review_id": "bigint",
    "app_id": "string",
    "lang": "string",
    "country": "string",
    "content": "string",
    "score": "int",
    "posted_at": "timestamp_ntz",
}
REVIEW_FEED = {**FEED_RECORD, "fetched_at": "timestamp_ntz"}
COLLECTED_REVIEWS = {
    "review_id": "bigint",
    "review": "string",
    "rating": "string",
    "review_date": "string",
    "bank": "string",
    "source": "string",
}
STAGED_REVIEWS = {
    "row_id": "bigint",
    "review_id": "bigint",
    "review": "string",
    "bank": "string",
    "rating": "string",
    "review_date": "string",
    "sentiment_label": "string",
    "sentiment_score": "string",
    "identified_themes": "string",
}
REVIEWS = {
    "review_id": "bigint",
    "bank_id": "bigint",
    "review_text": "string",
    "rating": "int",
    "review_date": "date",
    "sentiment_label": "string",
    "sentiment_score": "decimal(5,4)",
    "identified_themes": "string",
    "source": "string",
}
BANKS = {"bank_id": "bigint", "bank_name": "string", "app_name": "string"}
BANK_ROSTER = {"entry_no": "bigint", "bank_name": "string", "app_name": "string"}
APPS = {"app_id": "string", "bank": "string"}
ABBREVIATIONS = {"alias": "string", "bank_name": "string"}
THEME_RULES = {"rule_no": "bigint", "theme": "string", "keywords": "array<string>"}
LEXICON = {
    "word": "string",
    "lemma": "string",
    "is_stop": "boolean",
    "polarity": "int",
    "weight": "decimal(6,3)",
}
LEMMA_RULES = {
    "rule_no": "bigint",
    "tag": "string",
    "ending": "string",
    "replacement": "string",
    "whole_word": "boolean",
}

TABLES = {
    "review_feed": REVIEW_FEED,
    "feed_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "collected_reviews": COLLECTED_REVIEWS,
    "export_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "staged_reviews": STAGED_REVIEWS,
    "reviews": REVIEWS,
    "banks": BANKS,
    "bank_roster": BANK_ROSTER,
    "apps": APPS,
    "abbreviations": ABBREVIATIONS,
    "theme_rules": THEME_RULES,
    "lexicon": LEXICON,
    "sentiment_model_files": {"file_name": "string", "content": "binary"},
    "tagger_weights": {"feature": "string", "tag": "string", "weight": "int"},
    "lemma_rules": LEMMA_RULES,
}

# Headers of the two CSV exports, and the candidate bank columns in order of preference.
CLEAN_HEADER = ("review", "rating", "date", "bank", "source")
ENRICHED_HEADER = (
    "review",
    "bank",
    "rating",
    "date",
    "sentiment_label",
    "sentiment_score",
    "identified_theme(s)",
)
ENTITY_COLUMNS = ("bank", "app_name", "bank_name")
ESSENTIAL_COLUMNS = ("review", "bank", "rating")

# Header names that differ from the names used in DataFrames.
HEADER_TO_COLUMN = {"date": "review_date", "identified_theme(s)": "identified_themes"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, failing fast if any of ``columns`` is missing."""
    existing_columns = df.columns
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"missing columns {missing}; the input has {existing_columns}"
        )
    return df


def column_names(header: Iterable[str]) -> list[str]:
    """Map file header names to DataFrame column names."""
    return [HEADER_TO_COLUMN.get(name, name) for name in header]


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    require_columns(df, schema)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any schema columns missing from ``df`` as typed nulls."""
    columns = df.columns
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in columns
    }
    return df.withColumns(missing) if missing else df


def single_row(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame, such as a log entry."""
    return spark.range(0, 1, 1, 1).select(
        *(lit(v).alias(name) for name, v in values.items())
    )


def constant_table(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_array = nested_literal(records, f"array<struct<{ddl(schema)}>>")
    return spark.range(0, 1, 1, 1).select(inline(records_array))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in schema.items())
    return spark.range(1).selectExpr(*columns).filter("false")
