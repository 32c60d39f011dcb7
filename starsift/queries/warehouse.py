"""Queries that create, load, repair and publish the warehouse.

Jobs that modify stored rows run on a copy of the ``banks`` and ``reviews`` tables in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import aliases, constraints
from starsift.operators.cleaning import LexiconCleaner
from starsift.operators.sentiment import WordCountBackend
from starsift.operators.themes import KeywordMatcher
from starsift.plans import load, publish, repair
from starsift.queries.sql_parts import (
    ALIASES,
    LOAD_CANDIDATES,
    STORED_TEXT_CTES,
    is_number,
    stripped,
    theme_ctes,
)
from starsift.schemas import REVIEWS
from starsift.sources.database import session_database
from starsift.sources.scratch import scratch_path
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import read_records, read_table, read_tables
from starsift.sources.warehouse import Warehouse

_FACT_VALUES = ", ".join(col_name for col_name in REVIEWS if col_name != "review_id")
_ROSTER_FAULT = """CASE WHEN bank_name IS NULL THEN 'null_name'
    WHEN length(bank_name) > 100 OR length(app_name) > 100 THEN 'too_long' END"""


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the bank roster and return each entry's load status."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    return load.init_warehouse(read_table(spark, data_dir, "bank_roster"), warehouse)


INIT_WAREHOUSE_SQL = f"""
    SELECT entry_no, CASE WHEN status = 'inserted'
               THEN row_number() OVER (PARTITION BY status ORDER BY entry_no) END AS bank_id,
           bank_name, app_name, status
    FROM (SELECT *, coalesce(fault,
              CASE row_number() OVER (PARTITION BY bank_name, fault ORDER BY entry_no)
              WHEN 1 THEN 'inserted' ELSE 'repeated_name' END) AS status
          FROM (SELECT *, {_ROSTER_FAULT} AS fault FROM bank_roster))"""


def upsert_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bank roster into the bank dimension, preserving existing bank IDs."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.banks.replace(read_table(spark, data_dir, "banks"))
    return load.upsert_banks(read_table(spark, data_dir, "bank_roster"), warehouse)


UPSERT_BANKS_SQL = f"""
    WITH winners AS (
        SELECT * FROM bank_roster WHERE {_ROSTER_FAULT} IS NULL
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY bank_name))
    SELECT coalesce(b.bank_id, (SELECT coalesce(max(bank_id), 0) FROM banks)
               + row_number() OVER (PARTITION BY b.bank_id ORDER BY entry_no)) AS bank_id,
           bank_name, CASE WHEN entry_no IS NULL THEN b.app_name ELSE w.app_name END AS app_name,
           CASE WHEN b.bank_id IS NULL THEN 'inserted'
                WHEN entry_no IS NOT NULL AND w.app_name IS DISTINCT FROM b.app_name THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM banks b FULL JOIN winners w USING (bank_name)"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table and validate it against its declared schema."""
    return read_table(spark, data_dir, "reviews")


SCAN_TABLE_SQL = "SELECT * FROM reviews"


def build_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each alias to a bank ID and count the banks that share the alias."""
    return aliases.build_alias_map(
        *read_tables(spark, data_dir, "banks", "abbreviations")
    )


BUILD_ALIAS_MAP_SQL = f"WITH {ALIASES} SELECT * FROM aliases"


def resolve_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the bank ID of each staged record that matches a known alias."""
    staged = read_table(spark, data_dir, "staged_reviews").select("row_id", "bank")
    return aliases.resolve_entity(staged, _alias_lookup(spark, data_dir))


RESOLVE_ENTITY_SQL = f"""
    WITH {ALIASES}
    SELECT row_id, bank, bank_id FROM staged_reviews JOIN aliases ON alias = {stripped("bank")}"""


def unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records whose bank matches no known alias."""
    staged = read_table(spark, data_dir, "staged_reviews").select("row_id", "bank")
    return aliases.unmatched_reviews(staged, _alias_lookup(spark, data_dir))


UNMATCHED_REVIEWS_SQL = f"""
    WITH {ALIASES}
    SELECT *, count(*) OVER (PARTITION BY stripped_bank) AS same_bank_rows
    FROM (SELECT row_id, bank, {stripped("bank")} AS stripped_bank FROM staged_reviews)
    ANTI JOIN aliases ON alias = stripped_bank"""


def suggest_alias_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known alias for each unmatched bank identifier."""
    tables = read_tables(spark, data_dir, "staged_reviews", "banks", "abbreviations")
    return aliases.suggest_alias_fixes(*tables)


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid staged records to the fact table's column names and types."""
    staged = read_records(spark, data_dir, "staged_reviews")
    validation_results = constraints.check_records(
        staged, _alias_lookup(spark, data_dir)
    )
    conformed = constraints.conform_reviews(
        validation_results.filter(constraints.is_accepted())
    )
    return conformed.select("row_id", *REVIEWS).drop("review_id")


CONFORM_REVIEWS_SQL = (
    f"WITH {LOAD_CANDIDATES} SELECT row_id, {_FACT_VALUES} FROM offered WHERE valid"
)


def append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid staged records with new surrogate keys and return the full fact table."""
    warehouse = _warehouse_copy(spark, data_dir)
    load.append_reviews(conform_reviews(spark, data_dir), warehouse)
    return warehouse.reviews.read()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all fact table constraint violations for each staged record."""
    validation_results = load.validate_records(
        read_records(spark, data_dir, "staged_reviews"),
        _alias_lookup(spark, data_dir),
        read_table(spark, data_dir, "reviews"),
        scratch_path(spark, "checked"),
    )
    return validation_results.select("row_id", "accepted", "reasons")


CHECK_CONSTRAINTS_SQL = f"""
    WITH {LOAD_CANDIDATES}
    SELECT row_id, len(reasons) = 0 AS accepted, reasons
    FROM (SELECT row_id, list_filter([
              CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'key_exists' END,
              CASE WHEN review_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY review_id)
                   THEN 'key_repeated' END,
              CASE WHEN bank_id IS NULL THEN 'unknown_bank' END,
              CASE WHEN raw_rating IS NULL THEN 'rating_null'
                   WHEN rating IS NULL THEN 'rating_type' END,
              CASE WHEN length(sentiment_label) > 50 THEN 'label_length' END,
              CASE WHEN raw_score != 'nan' AND sentiment_score IS NULL
                   THEN if({is_number("raw_score")}, 'score_precision', 'score_type') END
          ], lambda reason: reason IS NOT NULL) AS reasons FROM offered)"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: append staged records with new surrogate keys and return each one's load status."""
    staged = read_records(spark, data_dir, "staged_reviews")
    abbreviations = read_table(spark, data_dir, "abbreviations")
    return load.load_reviews(
        staged, _warehouse_copy(spark, data_dir), abbreviations
    ).outcomes


# Matches the output of load_warehouse without the generated keys, which can be any unused values.
LOAD_OUTCOMES_SQL = rf"""
    WITH {LOAD_CANDIDATES}
    SELECT row_id, if(valid, 'loaded', if(bank_id IS NULL, 'unmatched', 'rejected')) AS status,
           CASE WHEN valid THEN COLUMNS(* EXCLUDE (row_id, valid)) END AS "\0"
    FROM (SELECT row_id, valid, {_FACT_VALUES} FROM offered)"""


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged records on ``review_id`` and return the fact table with per-row outcomes."""
    staged = read_records(spark, data_dir, "staged_reviews")
    abbreviations = read_table(spark, data_dir, "abbreviations")
    return load.upsert_reviews(staged, _warehouse_copy(spark, data_dir), abbreviations)


UPSERT_REVIEWS_SQL = f"""
    WITH {LOAD_CANDIDATES},
    winners AS (
        SELECT review_id, {_FACT_VALUES} FROM offered WHERE valid AND review_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY review_id))
    SELECT w.* REPLACE (coalesce(r.source, w.source) AS source),
           if(r.review_id IS NULL, 'inserted', 'replaced') AS outcome
    FROM winners w LEFT JOIN reviews r ON r.review_id = w.review_id
    UNION ALL SELECT *, 'kept' FROM reviews ANTI JOIN winners USING (review_id)"""


def rescore_failed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored reviews with a missing, failed or uncertain label by lexicon word counts.

    Returns the sentiment of every review, including those that were not rescored.
    """
    backend = WordCountBackend(read_table(spark, data_dir, "lexicon"))
    repaired = repair.rescore_failed_reviews(_reviews_copy(spark, data_dir), backend)
    return repaired.select(
        "review_id", "sentiment_label", "sentiment_score", "rescored"
    )


RESCORE_FAILED_REVIEWS_SQL = f"""
    WITH {STORED_TEXT_CTES}
    SELECT review_id, if(rescored, new_label, sentiment_label) AS sentiment_label,
           if(rescored, (20000 * (p + 1) + p + n + 2) // (2 * (p + n + 2)) * 0.0001,
              sentiment_score)::DECIMAL(5, 4) AS sentiment_score, rescored
    FROM (SELECT *, coalesce(sentiment_label IN ('nan', 'FAILED', 'UNCERTAIN'), true) AS rescored
          FROM scored)"""


def retag_warehouse_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply ``theme_rules`` to all stored reviews and return those whose themes changed."""
    cleaner = LexiconCleaner(read_table(spark, data_dir, "lexicon"))
    matcher = KeywordMatcher(read_table(spark, data_dir, "theme_rules"))
    return repair.retag_themes(_reviews_copy(spark, data_dir), cleaner, matcher)


RETAG_WAREHOUSE_THEMES_SQL = f"""
    WITH {STORED_TEXT_CTES}, {theme_ctes()}
    SELECT review_id, identified_themes AS old_themes, new_themes
    FROM reviews JOIN tagged USING (review_id) WHERE old_themes IS DISTINCT FROM new_themes"""


def publish_warehouse_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a database's ``banks`` and ``reviews`` tables and read back the report rows.

    The connection is configured by ``spark.starsift.jdbc.url`` (and ``.user``, ``.password``).
    If the URL is unset, a local session falls back to an in-process embedded Derby database.
    """
    banks, reviews = read_tables(spark, data_dir, "banks", "reviews")
    with session_database(spark) as database:
        publish.publish_warehouse(banks, reviews, database)
        return publish.fetch_report_rows(database, scratch_path(spark, "report-rows"))


PUBLISH_WAREHOUSE_DATABASE_SQL = """
    SELECT review_id, bank_name, review_text, rating, review_date, sentiment_label,
           sentiment_score, identified_themes, source
    FROM reviews JOIN banks USING (bank_id)"""


def _alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return aliases.alias_lookup(*read_tables(spark, data_dir, "banks", "abbreviations"))


def _warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    banks, reviews = read_tables(spark, data_dir, "banks", "reviews")
    return Warehouse(spark, scratch_path(spark, "warehouse")).recreate(banks, reviews)


def _reviews_copy(spark: SparkSession, data_dir: str) -> StoredTable:
    reviews_table = Warehouse(spark, scratch_path(spark, "warehouse")).reviews
    reviews_table.replace(read_table(spark, data_dir, "reviews"))
    return reviews_table
