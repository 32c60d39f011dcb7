"""CLI command handlers. Each command is named after its function, with hyphens for underscores."""

from collections.abc import Callable

from starsift.cli.options import (
    ENRICHMENT_OPTIONS,
    INPUT_OPTIONS,
    FILTER_OPTIONS,
    STREAMING_OPTIONS,
    Given,
)
from starsift.models.text_classifier import fit_sentiment_model
from starsift.operators.cleaning import clean_text
from starsift.plans import history, ingest, repair, totals
from starsift.plans import load as loading
from starsift.plans.all_stages import PipelineRun
from starsift.plans.enrich import enrich_reviews
from starsift.plans.prepare import NEWEST_REVIEWS, prepare_reviews
from starsift.plans.publish import append_load, publish_warehouse, report_from_database
from starsift.plans.report import export_report_view, write_report
from starsift.plans.vocabulary import StoredVocabulary
from starsift.queries.catalog import all_queries
from starsift.schemas import REVIEWS, conform
from starsift.sources.database import Database
from starsift.sources.exports import read_export_files
from starsift.sources.feed_dumps import read_feed_lines
from starsift.sources.tables import write_table
from starsift.streaming.incidents import ComplaintBursts, PainPointAlerts
from starsift.streaming.ratings import CurrentRatings, DailyRatings, TopThemes
from starsift.streaming.runtime import await_all
from starsift.streaming.stages import EnrichStream, LoadStream, PrepareStream

Command = Callable[[Given], None]

COMMANDS: dict[Command, tuple[tuple[str, ...], dict[str, object]]] = {}

_MAX_DISPLAY_ROWS = 50


def command(*options: str, **defaults: object) -> Callable[[Command], Command]:
    """Register a command with its options and command-specific defaults."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options, defaults
        return handler

    return register


@command(*INPUT_OPTIONS, "apps", "output", *FILTER_OPTIONS, count=NEWEST_REVIEWS.count)
def prepare(given: Given) -> None:
    """Stage 1: filter and clean the feed, and write the cleaned CSV."""
    prepare_reviews(given.feed(), given.apps(), given.output, given.selection())


@command("input", "output", *ENRICHMENT_OPTIONS)
def enrich(given: Given) -> None:
    """Stage 2: add sentiment and themes, and write the enriched CSV."""
    result = enrich_reviews(given.records(), given.enricher(), given.output)
    result.mean_sentiment.orderBy("bank", "rating").show(_MAX_DISPLAY_ROWS)


@command("roster", "warehouse")
def init_warehouse(given: Given) -> None:
    """Initialize or reset a warehouse with the roster's banks and no reviews."""
    loading.init_warehouse(given.roster(), given.warehouse())


@command("input", "warehouse", "abbreviations", "load-id")
def load(given: Given) -> None:
    """Stage 3: append enriched records to the warehouse with new surrogate keys."""
    records = given.records()
    warehouse = given.warehouse()
    loading.load_reviews(records, warehouse, given.abbreviations(), given.args.load_id)


@command("warehouse", "output")
def report(given: Given) -> None:
    """Stage 4: write per-bank insights and chart data."""
    result = write_report(*given.reviews_and_banks(), given.output)
    result.tables["insights"].orderBy("bank_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


@command(
    *INPUT_OPTIONS,
    "apps",
    "banks",
    "abbreviations",
    "output",
    *FILTER_OPTIONS,
    *ENRICHMENT_OPTIONS,
    count="all"
)
def run_all(given: Given) -> None:
    """Run all four stages on the full feed. Rerun to resume after an interruption."""
    inputs = (
        given.feed(),
        given.apps(),
        given.enricher(),
        given.banks(),
        given.abbreviations(),
    )
    PipelineRun(*inputs, given.output, given.selection()).run()


@command("input", "output")
def ingest_dumps(given: Given) -> None:
    """Parse JSON Lines feed dumps into typed records and quarantine invalid lines."""
    ingest.ingest_feed_dumps(
        read_feed_lines(given.spark, given.args.input), given.output
    )


@command("input", "output")
def ingest_exports(given: Given) -> None:
    """Combine CSV files with different schemas into one table."""
    ingest.ingest_exports(
        read_export_files(given.spark, given.args.input), given.output
    )


@command(*INPUT_OPTIONS, "apps", "output", "months")
def backfill(given: Given) -> None:
    """Clean the full feed and backfill the review history, partitioned by month."""
    history.backfill_review_history(
        given.feed(), given.apps(), given.output, given.args.months
    )


@command(*INPUT_OPTIONS, "batch", "output")
def merge_fetches(given: Given) -> None:
    """Merge a feed batch into the table that tracks each review's current state."""
    states = history.review_states_table(given.spark, given.output)
    history.merge_feed_fetches({given.args.batch: given.feed()}, states)


@command("input", "warehouse", "abbreviations", "output")
def check(given: Given) -> None:
    """Split records with a supplied review_id into accepted and rejected, without loading them."""
    warehouse = given.warehouse()
    aliases = loading.warehouse_aliases(warehouse, given.abbreviations())
    loading.validate_records(
        given.records(), aliases, warehouse.reviews.read(), given.output
    )


@command("roster", "warehouse")
def upsert_banks(given: Given) -> None:
    """Upsert an updated roster into the warehouse's banks table."""
    loading.upsert_banks(given.roster(), given.warehouse())


@command("input", "warehouse", "abbreviations", "load-id")
def upsert_reviews(given: Given) -> None:
    """Upsert records into the warehouse by their supplied review_id, keeping the highest row_id."""
    records = given.records()
    warehouse = given.warehouse()
    loading.upsert_reviews(
        records, warehouse, given.abbreviations(), given.args.load_id
    )


@command("warehouse", "lexicon", "sentiment", "on-load-error")
def rescore(given: Given) -> None:
    """Rescore stored reviews with missing or failed sentiment."""
    repair.rescore_failed_reviews(given.existing_warehouse().reviews, given.backend())


@command("warehouse", "lexicon", "rules", "spacy", "on-load-error")
def retag(given: Given) -> None:
    """Apply the current theme rules to all stored reviews."""
    repair.retag_themes(
        given.existing_warehouse().reviews, given.cleaner(), given.matcher()
    )


@command("warehouse")
def compact(given: Given) -> None:
    """Compact loads and corrections into one directory and print the obsolete directories."""
    reviews = given.existing_warehouse().reviews
    reviews.compact()
    print("\n".join(reviews.obsolete_folders()))


@command("input", "batch", "output")
def refresh_summary(given: Given) -> None:
    """Update the per-bank monthly summary with a batch of fact rows."""
    summary = totals.monthly_summary_table(given.spark, given.output)
    totals.refresh_monthly_summary(
        {given.args.batch: conform(given.records(), REVIEWS)}, summary
    )


@command("input", "batch", "output", "lexicon", "spacy", "on-load-error")
def update_vocabulary(given: Given) -> None:
    """Extend a stored TF-IDF vocabulary with a batch of reviews."""
    vocabulary = StoredVocabulary(given.spark, given.output)
    vocabulary.add(clean_text(given.records(), given.cleaner()), given.args.batch)
    vocabulary.refit()


@command("warehouse", "output")
def train(given: Given) -> None:
    """Train a model on the warehouse's sentiment labels, for use as --sentiment trained:FOLDER."""
    fit_sentiment_model(given.existing_warehouse().reviews.read()).save(given.output)


@command("warehouse", "output")
def export(given: Given) -> None:
    """Export all stored reviews with their bank names, sorted by date."""
    export_report_view(*given.reviews_and_banks(), given.output)


@command("warehouse")
def publish(given: Given) -> None:
    """Replace banks and reviews in the database that spark.starsift.jdbc.url names."""
    reviews, banks = given.reviews_and_banks()
    publish_warehouse(banks, reviews, Database.from_session(given.spark))


@command("input", "abbreviations", "output")
def load_database(given: Given) -> None:
    """Append enriched records to the configured database and write rejected rows to --output."""
    database = Database.from_session(given.spark)
    append_load(given.records(), given.abbreviations(), database, given.output)


@command("output")
def report_database(given: Given) -> None:
    """Write the report using only the configured database."""
    result = report_from_database(Database.from_session(given.spark), given.output)
    result.tables["insights"].orderBy("bank_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


@command(
    *STREAMING_OPTIONS, "dumps", "bad-lines", "apps", "output", "language", "country"
)
def stream_prepare(given: Given) -> None:
    """Clean the feed as new files arrive."""
    job = PrepareStream(given.spark, given.output)
    apps, (feed, ingest_queries) = given.apps(), given.feed_stream()
    await_all(ingest_queries + job.start(feed, apps, given.schedule(), *given.locale()))


@command(*STREAMING_OPTIONS, "output", *ENRICHMENT_OPTIONS)
def stream_enrich(given: Given) -> None:
    """Add sentiment and themes to collected reviews streamed from Parquet files."""
    job = EnrichStream(given.spark, given.output)
    await_all(
        job.start(given.stream("collected_reviews"), given.enricher(), given.schedule())
    )


@command(*STREAMING_OPTIONS, "warehouse", "abbreviations")
def stream_load(given: Given) -> None:
    """Stream enriched records from Parquet files into the warehouse."""
    job = LoadStream(given.warehouse())
    await_all(
        job.start(
            given.stream("staged_reviews"), given.abbreviations(), given.schedule()
        )
    )


@command(*STREAMING_OPTIONS, "dumps", "bad-lines", "apps", "output")
def stream_monitor(given: Given) -> None:
    """Update current and daily ratings, alerts and complaint bursts from the feed stream."""
    apps, schedule, (feed, ingest_queries) = (
        given.apps(),
        given.schedule(),
        given.feed_stream(),
    )
    await_all(
        ingest_queries
        + CurrentRatings(given.spark, given.output).start(feed, schedule)
        + DailyRatings(given.spark, given.output).start(feed, apps, schedule)
        + PainPointAlerts(given.spark, given.output).start(feed, schedule)
        + ComplaintBursts(given.spark, given.output).start(feed, schedule)
    )


@command(*STREAMING_OPTIONS, "banks", "output")
def stream_top_themes(given: Given) -> None:
    """Update each bank's drivers and pain points from a Parquet stream of fact rows."""
    job = TopThemes(given.spark, given.output)
    await_all(job.start(given.stream("reviews"), given.banks(), given.schedule()))


@command("name", "tables", "save")
def query(given: Given) -> None:
    """Run a named query on a directory of tables. Use 'list' to see the available queries."""
    result = all_queries()[given.args.name](given.spark, given.args.tables)
    if given.args.save:
        write_table(result, given.args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
