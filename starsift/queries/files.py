"""Queries that read and write feed dumps and CSV exports, and cast their fields."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import records
from starsift.plans import ingest
from starsift.queries.sql_parts import COERCED_RATING, is_number, leading_date, number
from starsift.sources import csv_files, exports
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_records, read_table


def ingest_feed_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected dump lines separately and return each line's status and fields."""
    lines = read_table(spark, data_dir, "feed_lines")
    return ingest.ingest_feed_dumps(lines, scratch_path(spark, "ingested-feed"))


def read_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files into one table, mapping columns by each file's header."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.ingest_exports(files, scratch_path(spark, "ingested-exports")).drop(
        "file_name"
    )


def check_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known columns in each export file's header and which stages can process it."""
    return exports.check_export_layouts(read_table(spark, data_dir, "export_files"))


CHECK_EXPORT_LAYOUTS_SQL = r"""
    SELECT file_id, file_name,
           list_filter(['bank', 'app_name', 'bank_name'], lambda n: n IN header)[1]
               AS entity_column,
           list_filter(['review', 'bank', 'rating', 'date', 'sentiment_label', 'sentiment_score',
                        'identified_theme(s)'], lambda n: n IN header) AS output_columns,
           list_has_all(header, ['review', 'bank', 'rating']) AS can_enrich,
           entity_column IS NOT NULL AND list_has_all(header, ['review', 'rating',
               'sentiment_label', 'sentiment_score', 'identified_theme(s)']) AS can_load
    FROM (SELECT *, string_split(replace(regexp_extract(
              csv_text, '^\x{FEFF}?(?:\r?\n)*([^\r\n]*)', 1), '"', ''), ',') AS header
          FROM export_files)"""


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collected reviews as CSV with the clean schema and read them back."""
    path = scratch_path(spark, "clean")
    csv_files.write_clean_csv(read_table(spark, data_dir, "collected_reviews"), path)
    return csv_files.read_reviews_csv(spark, path)


WRITE_CLEAN_CSV_SQL = r"""
    SELECT nullif(COLUMNS(*), '') AS "\0"
    FROM (SELECT review, rating, review_date, bank, source FROM collected_reviews)"""


def select_output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the enriched schema from the staged records."""
    return records.select_output_columns(read_table(spark, data_dir, "staged_reviews"))


SELECT_OUTPUT_COLUMNS_SQL = """
    SELECT review, bank, rating, review_date, sentiment_label, sentiment_score, identified_themes
    FROM staged_reviews"""


def write_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged records as CSV with the enriched schema and read them back."""
    path = scratch_path(spark, "enriched")
    csv_files.write_enriched_csv(read_table(spark, data_dir, "staged_reviews"), path)
    return csv_files.read_reviews_csv(spark, path)


WRITE_ENRICHED_CSV_SQL = rf"""
    SELECT nullif(COLUMNS(*), '') AS "\0" FROM ({SELECT_OUTPUT_COLUMNS_SQL})"""


def pick_entity_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged record's bank identifier from the available entity column."""
    staged = read_records(spark, data_dir, "staged_reviews")
    return records.pick_entity_column(staged).select("row_id", "bank")


PICK_ENTITY_COLUMN_SQL = "SELECT row_id, bank FROM staged_reviews"


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged record's date with the lenient rules used during a load."""
    staged = read_table(spark, data_dir, "staged_reviews")
    return records.parse_date_lenient(staged).select("row_id", "review_date")


PARSE_DATE_LENIENT_SQL = f"""
    SELECT row_id, {leading_date("review_date")} AS review_date FROM staged_reviews"""


def coerce_review_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each collected review's rating to int, defaulting to 0 if it cannot be parsed."""
    return records.coerce_review_types(read_table(spark, data_dir, "collected_reviews"))


COERCE_REVIEW_TYPES_SQL = (
    f"SELECT * REPLACE ({COERCED_RATING} AS rating) FROM collected_reviews"
)


def coerce_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged record's rating, score and date. Invalid values become null."""
    typed = records.coerce_report_types(read_table(spark, data_dir, "staged_reviews"))
    return typed.select("row_id", "rating", "sentiment_score", "review_date")


COERCE_REPORT_TYPES_SQL = rf"""
    SELECT row_id, CASE WHEN stars = trunc(stars) THEN try_cast(stars AS INT) END AS rating,
           CASE WHEN {is_number("sentiment_score")} AND isfinite(score) THEN score END
               AS sentiment_score,
           try_cast(regexp_extract(review_date,
               '^ *(\d{{4}}-\d\d?-\d\d?)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *$', 1) AS DATE)
               AS review_date
    FROM (SELECT *, {number("rating")} AS stars, try_cast(sentiment_score AS DOUBLE) AS score
          FROM staged_reviews)"""
