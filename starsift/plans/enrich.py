"""Stage 2: add sentiment and themes to cleaned reviews and write the enriched CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.concurrency import run_concurrently
from starsift.functions.text import tokenize
from starsift.operators.cleaning import (
    Cleaner,
    LexiconCleaner,
    clean_text,
    tokens_column,
)
from starsift.operators.keywords import vocabulary_size
from starsift.operators.quality import MIN_SCORED_PERCENT, coverage_counts
from starsift.operators.records import coerce_review_types
from starsift.operators.scaling import repartition_if_small
from starsift.operators.sentiment import (
    SentimentBackend,
    WordCountBackend,
    mean_sentiment_by_bank_rating,
    score_sentiment,
)
from starsift.operators.themes import KeywordMatcher, assign_themes, rules_table
from starsift.sources.csv_files import FIGURES_FOLDER, write_enriched_csv
from starsift.sources.scratch import materialize
from starsift.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Enricher:
    """Enriches reviews using a pluggable sentiment backend, text cleaner and theme matcher."""

    backend: SentimentBackend
    cleaner: Cleaner
    matcher: KeywordMatcher

    @classmethod
    def from_lexicon(
        cls, lexicon: DataFrame, rules: DataFrame | None = None
    ) -> "Enricher":
        """Build a lexicon-only enricher, using the built-in themes unless ``rules`` are given."""
        rules = rules_table(lexicon.sparkSession) if rules is None else rules
        return cls(
            WordCountBackend(lexicon), LexiconCleaner(lexicon), KeywordMatcher(rules)
        )

    def enrich(self, reviews: DataFrame) -> DataFrame:
        """Coerce column types, then add sentiment, cleaned ``words`` and ``identified_themes``."""
        return (
            coerce_review_types(reviews)
            .withColumn(tokens_column("review"), tokenize("review"))
            .transform(score_sentiment, self.backend)
            .transform(clean_text, self.cleaner)
            .transform(assign_themes, self.matcher)
            .drop("clean_review", tokens_column("review"))
        )


@dataclass(frozen=True)
class Coverage:
    """Sentiment coverage of a run: total and scored review counts."""

    review_count: int
    scored_count: int

    @property
    def kpi_met(self) -> bool:
        return 0 < self.review_count * MIN_SCORED_PERCENT <= self.scored_count * 100


@dataclass(frozen=True)
class EnrichResult:
    """Enriched reviews and run metrics."""

    reviews: DataFrame
    coverage: Coverage
    vocabulary_size: int
    mean_sentiment: DataFrame


def report_coverage(scored: DataFrame) -> Coverage:
    """Log and return sentiment coverage. Missing the target warns but does not fail the job."""
    coverage = Coverage(*scored.agg(*coverage_counts()).first())
    log.log(
        logging.INFO if coverage.kpi_met else logging.WARNING,
        "%d of %d reviews have a sentiment (target: %d%%)",
        coverage.scored_count,
        coverage.review_count,
        MIN_SCORED_PERCENT,
    )
    return coverage


def score_reviews(
    reviews: DataFrame, backend: SentimentBackend, output: str
) -> DataFrame:
    """Score sentiment only: write the label and score per ``review_id`` and report coverage."""
    scored = score_sentiment(repartition_if_small(reviews), backend)
    stored = write_table(
        scored.select("review_id", "sentiment_label", "sentiment_score"), output
    )
    report_coverage(stored)
    return stored


def enrich_reviews(reviews: DataFrame, enricher: Enricher, output: str) -> EnrichResult:
    """Overwrite the enriched CSV at ``output`` and write the mean sentiment to a subfolder.

    The enriched rows are materialized once, so the metrics do not recompute scoring or cleaning.
    """
    enriched = materialize(enricher.enrich(repartition_if_small(reviews)), "enriched")
    means_path = f"{output}/{FIGURES_FOLDER}/mean_sentiment"

    def write_output() -> DataFrame:
        write_enriched_csv(enriched, output)
        return write_table(mean_sentiment_by_bank_rating(enriched), means_path)

    means, vocab_size, coverage = run_concurrently(
        enriched.sparkSession,
        write_output,
        lambda: vocabulary_size(enriched).first().vocabulary_size,
        lambda: report_coverage(enriched),
    )
    log.info(
        "the vocabulary holds %d terms; mean sentiment is in %s", vocab_size, means_path
    )
    return EnrichResult(enriched.drop("words"), coverage, vocab_size, means)
