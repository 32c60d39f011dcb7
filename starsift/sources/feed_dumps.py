"""Read and parse the collector's raw JSON Lines dumps of the app store feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    schema_of_variant,
    timestamp_add,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from starsift.functions.dates import epoch, strict_timestamp
from starsift.functions.text import is_blank
from starsift.operators.scaling import compute_once
from starsift.schemas import FEED_RECORD
from starsift.sources.tables import file_stream

# Parse statuses for a feed line.
OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"
STATUSES = (OK, BLANK, MALFORMED, INCOMPLETE)


def read_feed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read dumps under ``paths`` as ``file_name`` and ``raw_line``. Dumps may be compressed."""
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding a ``status`` and, for valid lines, the typed feed fields.

    A line is malformed unless it is exactly one JSON object with integer ``review_id`` and
    ``score`` and a valid ``at`` timestamp, where present. It is incomplete without ``review_id`` or
    ``app_id``. If the input has a ``fetched_at`` column, a valid value in the record overrides it.
    """
    # Spark's JSON parsers stop after the first value. Wrap the line in a two-element array to
    # detect trailing content; the second element is a checksum, so the line cannot spoof it.
    checksum = xxhash64("raw_line")
    wrapped = concat(lit("["), "raw_line", lit(","), checksum.cast("string"), lit("]"))
    parsed_df = compute_once(lines_df, "_json", try_parse_json(wrapped))

    def get_value(path: str, dtype: str) -> Column:
        return try_variant_get("_json", path, dtype)

    def get_json_type(path: str) -> Column:
        return coalesce(schema_of_variant(get_value(path, "variant")), lit("VOID"))

    def get_integer(name: str) -> Column:
        path = f"$[0].{name}"
        return when(get_json_type(path) == "BIGINT", get_value(path, FEED_RECORD[name]))

    def has_parse_error(field: str, column: str) -> Column:
        return col(column).isNull() & (get_json_type(f"$[0].{field}") != "VOID")

    fields = {name: get_value(f"$[0].{name}", "string") for name in FEED_RECORD}
    fields["review_id"], fields["score"] = get_integer("review_id"), get_integer(
        "score"
    )
    fields["posted_at"] = strict_timestamp(get_value("$[0].at", "string"))
    if "fetched_at" in lines_df.columns:
        record_fetched_at = strict_timestamp(get_value("$[0].fetched_at", "string"))
        fields["fetched_at"] = coalesce(record_fetched_at, "fetched_at")
    is_single_value = get_value("$[1]", "bigint").eqNullSafe(checksum)
    is_single_object = is_single_value & col("raw_line").rlike(r"\A\s*\{")
    has_type_mismatch = (
        has_parse_error("review_id", "review_id")
        | has_parse_error("score", "score")
        | has_parse_error("at", "posted_at")
    )
    status = (
        when(is_blank("raw_line"), BLANK)
        .when(~is_single_object | has_type_mismatch, MALFORMED)
        .when(expr("review_id IS NULL OR app_id IS NULL"), INCOMPLETE)
        .otherwise(OK)
    )
    return compute_once(parsed_df.withColumns(fields), "status", status).select(
        *lines_df.columns,
        "status",
        *(when(col("status") == OK, col(name)).alias(name) for name in FEED_RECORD),
    )


def select_valid_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the successfully parsed feed records, including duplicates."""
    return parsed_df.filter(col("status") == OK).select(*FEED_RECORD, *extra_columns)


def is_rejected() -> Column:
    """Return a predicate matching malformed or incomplete lines."""
    return col("status").isin(MALFORMED, INCOMPLETE)


def parse_dumps(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse all dump lines. ``plans.ingest`` routes them to the feed or to quarantine.

    A missing ``fetched_at`` defaults to the dump file's modification time in UTC.
    """
    return _parse_files(spark.read.text(paths, recursiveFileLookup=True))


def stream_dumps(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse dumps as they arrive under ``path``. Streaming equivalent of ``parse_dumps``."""
    return _parse_files(
        file_stream(spark, files_per_batch).text(path, recursiveFileLookup=True)
    )


def _parse_files(text_df: DataFrame) -> DataFrame:
    modified_at_micros = unix_micros("_metadata.file_modification_time")
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("raw_line"),
        timestamp_add("MICROSECOND", modified_at_micros, epoch()).alias("fetched_at"),
    )
    return parse_feed_lines(lines_df)
