"""Resumable pipeline that runs the prepare, enrich, load and report stages."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starsift.concurrency import run_concurrently
from starsift.functions.sentiment import POSITIVE
from starsift.operators.insights import MERGED_REVIEWS, sum_by_bank_name
from starsift.operators.scaling import coalesce_if_tiny
from starsift.plans.enrich import Enricher, enrich_reviews
from starsift.plans.load import load_reviews
from starsift.plans.prepare import ALL_REVIEWS, Selection, prepare_reviews
from starsift.plans.report import COUNTS_FOLDER, write_report
from starsift.schemas import single_row
from starsift.sources.csv_files import read_reviews_csv
from starsift.sources.filesystem import Folder
from starsift.sources.stored_table import StoredTable
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE_LOG = {"stage": "string", "rows_in": "bigint", "rows_out": "bigint"}


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run stored in ``folder``. Each stage reads only the previous stage's output.

    A stage is recorded in the stage log once all its output is written. A restart skips completed
    stages and reruns an incomplete stage from scratch, so no row is loaded twice.
    """

    feed: DataFrame
    apps: DataFrame
    enricher: Enricher
    banks: DataFrame
    abbreviations: DataFrame
    folder: str
    selection: Selection = ALL_REVIEWS

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.folder}/warehouse")

    @cached_property
    def stage_log(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/stage_log", STAGE_LOG)

    @property
    def report_folder(self) -> str:
        """Path of the completed report. Each attempt writes to a new numbered folder."""
        return f"{self.folder}/report/{self._report_attempts()[-1]}"

    def run(self) -> DataFrame:
        """Run the pending stages and return each bank's insights and positive review count."""
        stages = {
            "prepare": self._prepare,
            "enrich": self._enrich,
            "load": self._load,
            "report": self._report,
        }
        for stage, run_stage in stages.items():
            if self.stage_log.has(stage):
                log.info("stage %s is finished already", stage)
                continue
            rows_in, rows_out = run_stage()
            entry = single_row(
                self.spark, stage=stage, rows_in=rows_in, rows_out=rows_out
            )
            self.stage_log.append(entry, label=stage)
        log.info("the report is in %s", self.report_folder)
        return self._summary()

    def _prepare(self) -> tuple[int, int]:
        output = f"{self.folder}/clean"
        # Count separately: observing the feed would block pushdown of the locale filter, and a
        # Parquet row count reads no columns.
        input_count, result = run_concurrently(
            self.spark,
            self.feed.count,
            lambda: prepare_reviews(
                self.feed, self.apps, output, self.selection, keep_rows=False
            ),
        )
        return input_count, result.clean_rows

    def _enrich(self) -> tuple[int, int]:
        cleaned = read_reviews_csv(self.spark, f"{self.folder}/clean")
        result = enrich_reviews(cleaned, self.enricher, f"{self.folder}/enriched")
        return result.coverage.review_count, result.coverage.review_count

    def _load(self) -> tuple[int, int]:
        enriched = read_reviews_csv(self.spark, f"{self.folder}/enriched")
        result = load_reviews(
            enriched, self.warehouse.recreate(self.banks), self.abbreviations
        )
        return result.offered_rows, result.inserted_rows

    def _report(self) -> tuple[int, int]:
        reviews = self.warehouse.reviews.read()
        output = f"{self.folder}/report/{len(self._report_attempts()) + 1:03d}"
        result = write_report(reviews, self.warehouse.banks.read(), output)
        return result.review_count, result.bank_count

    def _report_attempts(self) -> list[str]:
        return Folder(self.spark, f"{self.folder}/report").names()

    def _summary(self) -> DataFrame:
        positive = when(
            col("sentiment_label") == POSITIVE, col(MERGED_REVIEWS)
        ).otherwise(0)
        totals = coalesce_if_tiny(
            self.spark.read.parquet(f"{self.report_folder}/{COUNTS_FOLDER}")
        )
        counts = totals.groupBy("bank_id").agg(F.sum(positive).alias("positive_count"))
        summary_cols = [
            "review_count",
            "avg_rating",
            "positive_count",
            "drivers",
            "pain_points",
        ]
        return (
            self.spark.read.parquet(f"{self.report_folder}/insights")
            .join(sum_by_bank_name(counts, self.warehouse.banks.read()), "bank_name")
            .select("bank_name", *summary_cols)
        )
