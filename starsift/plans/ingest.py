"""Ingest raw dumps and CSV exports into typed tables, quarantining invalid records."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from starsift.concurrency import run_concurrently
from starsift.operators.scaling import repartition_if_small
from starsift.sources.exports import export_records, refused_files
from starsift.sources.feed_dumps import (
    STATUSES,
    select_valid_records,
    is_rejected,
    parse_dumps,
    parse_feed_lines,
)
from starsift.sources.scratch import checkpoint, materialize
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import write_table

log = logging.getLogger(__name__)

BAD_LINES = {"file_name": "string", "raw_line": "string", "status": "string"}


def bad_lines_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table for malformed or incomplete dump lines."""
    return StoredTable(spark, path, BAD_LINES)


def quarantine_lines(
    rejected: DataFrame, bad_lines: StoredTable, label: str = ""
) -> None:
    """Append rejected lines to the quarantine table and log a warning with the count."""
    if count := bad_lines.append(rejected, label).count():
        log.warning(
            "%d more dump lines hold no record; they are in %s", count, bad_lines.path
        )


def ingest_feed(paths: str | Sequence[str], bad_lines: StoredTable) -> DataFrame:
    """Parse dumps once, log line counts by status, quarantine bad lines and return valid records.

    Re-ingesting a dump does not add duplicate lines to the quarantine table.
    """
    observation = Observation()
    status_counts = (
        count_if(col("status") == status).alias(status) for status in STATUSES
    )
    lines = _nullify_accepted_raw_lines(parse_dumps(bad_lines.spark, paths)).observe(
        observation, *status_counts
    )
    parsed = materialize(lines, "dump-lines")
    log.info(
        "dump lines: %s",
        ", ".join(f"{n} {status}" for status, n in observation.get.items()),
    )
    new_rejects = (
        parsed.filter(is_rejected()).select(*BAD_LINES).exceptAll(bad_lines.read())
    )
    if not new_rejects.isEmpty():
        quarantine_lines(new_rejects, bad_lines)
    return select_valid_records(parsed, "fetched_at")


def ingest_feed_dumps(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``feed`` and ``quarantine`` tables and return each line's status and fields."""
    parsed = checkpoint(
        _nullify_accepted_raw_lines(parse_feed_lines(repartition_if_small(lines)))
    )
    rejected = parsed.filter(is_rejected()).select(*lines.columns, "status")
    run_concurrently(
        lines.sparkSession,
        lambda: write_table(select_valid_records(parsed), f"{output_dir}/feed"),
        lambda: write_table(rejected, f"{output_dir}/quarantine"),
    )
    return parsed.drop("raw_line")


def ingest_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Write ``records``, ``quarantine`` and ``refused_files`` and return the valid records."""
    records = checkpoint(export_records(repartition_if_small(files)))
    valid = records.filter("raw_record IS NULL").drop("raw_record")
    malformed = records.filter("raw_record IS NOT NULL").select(
        *files.drop("csv_text").columns,
        "raw_record",
        lit("too_many_fields").alias("reason"),
    )
    stored, _, rejected_file_count = run_concurrently(
        files.sparkSession,
        lambda: write_table(valid, f"{output_dir}/records"),
        lambda: write_table(malformed, f"{output_dir}/quarantine"),
        lambda: write_table(
            refused_files(files), f"{output_dir}/refused_files"
        ).count(),
    )
    if rejected_file_count:
        log.warning(
            "%d files lack a required column; %s/refused_files names them",
            rejected_file_count,
            output_dir,
        )
    return stored


def _nullify_accepted_raw_lines(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("raw_line", when(is_rejected(), col("raw_line")))
