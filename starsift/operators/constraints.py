"""Fact table types and constraints, validated before writing as Parquet does not enforce them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    when,
)

from starsift.functions.numbers import is_number, to_stored_score, to_truncated_int
from starsift.functions.sentiment import NAN_TEXT
from starsift.operators.aliases import resolve_entity
from starsift.operators.records import as_text, parse_date_lenient, pick_entity_column
from starsift.operators.scaling import SALT, compute_once, with_salt
from starsift.schemas import add_missing_columns, require_columns

# The fact table's default source and the maximum lengths of its short string columns.
DEFAULT_SOURCE = "Google Play Store"
MAX_LABEL_LENGTH = 50
MAX_SOURCE_LENGTH = 50

REQUIRED_FOR_LOAD = (
    "review",
    "rating",
    "sentiment_label",
    "sentiment_score",
    "identified_themes",
)

_IDS = ("row_id", "review_id")


def check_records(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``bank_id`` and ``reasons``, the non-key constraints that each record violates.

    Input fields keep their values. An invalid date or a rating outside 1 to 5 is not a violation.
    """
    records = require_columns(pick_entity_column(records), REQUIRED_FOR_LOAD)
    records = _cast_ids_to_numeric(records).drop("bank_id")
    rating = as_text("rating")
    score = as_text("sentiment_score")
    rules = {
        "unknown_bank": col("bank_id").isNull(),
        "rating_null": rating.isNull(),
        "rating_type": rating.isNotNull() & to_truncated_int(rating).isNull(),
        "label_length": length("sentiment_label") > MAX_LABEL_LENGTH,
        "score_type": (score != NAN_TEXT) & ~is_number(score),
        "score_precision": to_stored_score(score).isNull() & is_number(score),
    }
    if "source" in records.columns:
        rules["source_length"] = length("source") > MAX_SOURCE_LENGTH
    return compute_once(
        resolve_entity(records, aliases, "left"), "reasons", _violated_rules(rules)
    )


def check_constraints(
    records: DataFrame, aliases: DataFrame, existing: DataFrame
) -> DataFrame:
    """Run ``check_records`` and primary key checks on keyed records, and add ``accepted``.

    A key must not be in ``existing``, and among duplicates only the lowest ``row_id`` may use it.
    The join to the per-key statistics is salted to avoid skew from hot or null keys. Existing keys
    that are absent from the input are filtered out at the scan.
    """
    salted = with_salt(_cast_ids_to_numeric(require_columns(records, _IDS)), "row_id")
    existing_keys = existing.select("review_id").join(
        get_distinct_review_ids(records), "review_id", "left_semi"
    )
    partial_stats = (
        salted.filter("review_id IS NOT NULL")
        .groupBy("review_id", SALT)
        .agg(F.min("row_id").alias("first_row"))
        .unionByName(existing_keys, allowMissingColumns=True)
    )
    key_window = Window.partitionBy("review_id")
    key_stats = partial_stats.select(
        "review_id",
        SALT,
        F.min("first_row").over(key_window).alias("first_row"),
        F.max(col(SALT).isNull()).over(key_window).alias("is_stored"),
    )
    key_rules = {
        "key_exists": col("is_stored"),
        "key_repeated": col("row_id") > col("first_row"),
    }
    checked = check_records(salted, aliases)
    return (
        checked.join(key_stats, ["review_id", SALT], "left")
        .withColumn("reasons", concat(_violated_rules(key_rules), "reasons"))
        .select(*checked.drop(SALT).columns, is_accepted().alias("accepted"))
    )


def get_distinct_review_ids(records: DataFrame) -> DataFrame:
    """Return the distinct non-null ``review_id`` values in ``records``."""
    return _cast_ids_to_numeric(records.select("review_id")).dropna().distinct()


def is_accepted() -> Column:
    """Return whether a checked record has no constraint violations."""
    return size("reasons") == 0


def conform_reviews(
    records: DataFrame, default_source: str | None = DEFAULT_SOURCE
) -> DataFrame:
    """Conform accepted records to the fact table schema. Other columns pass through."""
    records = add_missing_columns(
        records, {"review_date": "string", "source": "string"}
    )
    return (
        parse_date_lenient(records)
        .withColumnRenamed("review", "review_text")
        .withColumns(
            {
                "rating": to_truncated_int(as_text("rating")),
                "sentiment_score": to_stored_score(as_text("sentiment_score")),
                "source": coalesce("source", lit(default_source)),
            }
        )
    )


def _cast_ids_to_numeric(records: DataFrame) -> DataFrame:
    """Cast IDs to bigint. CSV IDs are read as strings, so "9" would sort after "10"."""
    ids = {
        name: col(name).try_cast("bigint") for name in _IDS if name in records.columns
    }
    return records.withColumns(ids)


def _violated_rules(rules: Mapping[str, Column]) -> Column:
    names = (
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    return array_remove(array(*names), "")
