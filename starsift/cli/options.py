"""CLI option definitions and the context that resolves them to tables, models and settings."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.models.inference import ModelBackend, ModelCleaner
from starsift.models.pretrained import SpacyLemmas, resolve_loader
from starsift.models.text_classifier import ToneModel
from starsift.operators.cleaning import Cleaner, LexiconCleaner
from starsift.operators.english import english_lexicon
from starsift.operators.sentiment import (
    SentimentBackend,
    WordCountBackend,
    WordWeightBackend,
)
from starsift.operators.themes import (
    KeywordMatcher,
    require_storable_themes,
    rules_table,
)
from starsift.plans.enrich import Enricher
from starsift.plans.ingest import bad_lines_table, ingest_feed
from starsift.plans.prepare import NEWEST_REVIEWS, Selection
from starsift.queries.catalog import all_queries
from starsift.sources.any_format import file_format, read_any
from starsift.sources.feed_dumps import stream_dumps
from starsift.sources.stored_table import StoredTable
from starsift.sources.warehouse import Warehouse
from starsift.streaming.runtime import Schedule, read_stream
from starsift.streaming.stages import IngestStream


def _optional_type(sentinel: str, convert: Callable = str) -> Callable:
    return lambda value: None if value == sentinel else convert(value)


OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "the folder to write"},
    "warehouse": {"required": True, "help": "the warehouse's folder"},
    "apps": {"required": True, "help": "tracked apps: app_id, bank"},
    "banks": {"required": True, "help": "banks: bank_id, bank_name, app_name"},
    "roster": {
        "required": True,
        "help": "a list of banks: entry_no, bank_name, app_name",
    },
    "abbreviations": {"help": "other names of banks: alias, bank_name"},
    "load-id": {
        "default": "",
        "help": "a name for this load, which makes it safe to repeat",
    },
    "language": {
        "default": NEWEST_REVIEWS.language,
        "type": _optional_type("any"),
        "help": "or 'any'",
    },
    "country": {
        "default": NEWEST_REVIEWS.country,
        "type": _optional_type("any"),
        "help": "or 'any'",
    },
    "stars": {"type": int, "help": "take only this rating"},
    "count": {
        "type": _optional_type("all", int),
        "help": "how many of each app's newest rows to take, or 'all'; default: %(default)s",
    },
    "lexicon": {
        "help": "word, lemma, is_stop, polarity, weight; default: a small English one"
    },
    "rules": {"help": "rule_no, theme, keywords; default: five themes of banking apps"},
    "sentiment": {
        "default": "words",
        "help": "words, weights, trained:FOLDER, onnx:FOLDER, transformers[:NAME] or python:LOADER",
    },
    "spacy": {
        "metavar": "MODEL",
        "help": "clean texts with this spaCy model, not the lexicon",
    },
    "on-load-error": {
        "default": "raise",
        "choices": ["raise", "mark"],
        "help": "if a model does not load: stop, or mark every row as failed",
    },
    "batch": {
        "required": True,
        "help": "a name for the input; a name is taken in only once",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM", "help": "redo only these months"},
    "checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its progress",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when done"
    },
    "dumps": {
        "action": "store_true",
        "help": "the feed lands as JSON Lines, not as Parquet",
    },
    "bad-lines": {
        "help": "where to keep dump lines that are no record; default: OUTPUT-bad-lines"
    },
    "files-per-batch": {"type": int, "help": "the most landed files to take at once"},
    "name": {"required": True, "choices": list(all_queries()), "metavar": "QUERY"},
    "tables": {"required": True, "help": "a folder with one <table>.parquet per table"},
    "save": {
        "help": "write the result as Parquet here instead of showing its first rows"
    },
}
INPUT_OPTIONS = ("input", "bad-lines")
FILTER_OPTIONS = ("language", "country", "stars", "count")
ENRICHMENT_OPTIONS = ("lexicon", "rules", "sentiment", "spacy", "on-load-error")
STREAMING_OPTIONS = ("input", "checkpoint", "every", "files-per-batch")


@dataclass(frozen=True)
class Given:
    """A command's Spark session and parsed arguments. Tables may be CSV, JSON Lines or Parquet."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def output(self) -> str:
        return self.args.output

    def feed(self) -> DataFrame:
        if file_format(self.spark, self.args.input) == "json":
            return ingest_feed(self.args.input, self.bad_lines())
        return self.spark.read.parquet(self.args.input)

    def bad_lines(self) -> StoredTable:
        default_path = f"{self.output.rstrip('/')}-bad-lines"
        return bad_lines_table(self.spark, self.args.bad_lines or default_path)

    def records(self) -> DataFrame:
        return read_any(self.spark, self.args.input)

    def stream(self, table_name: str) -> DataFrame:
        schema = schemas.TABLES[table_name]
        return read_stream(
            self.spark, self.args.input, schema, self.args.files_per_batch
        )

    def feed_stream(self) -> tuple[DataFrame, list[StreamingQuery]]:
        """Return the feed stream and, for dumps, the running query that quarantines bad lines."""
        if not self.args.dumps:
            return self.stream("review_feed"), []
        lines = stream_dumps(self.spark, self.args.input, self.args.files_per_batch)
        job = IngestStream(lines, self.bad_lines())
        return job.feed, job.start(self.schedule())

    def schedule(self) -> Schedule:
        return Schedule(self.args.checkpoint, self.args.every)

    def apps(self) -> DataFrame:
        return read_any(self.spark, self.args.apps, schemas.APPS)

    def banks(self) -> DataFrame:
        return read_any(self.spark, self.args.banks, schemas.BANKS)

    def roster(self) -> DataFrame:
        return read_any(self.spark, self.args.roster, schemas.BANK_ROSTER)

    def abbreviations(self) -> DataFrame:
        if not self.args.abbreviations:
            return schemas.empty_table(self.spark, schemas.ABBREVIATIONS)
        return read_any(self.spark, self.args.abbreviations, schemas.ABBREVIATIONS)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def existing_warehouse(self) -> Warehouse:
        warehouse = self.warehouse()
        if not warehouse.banks.exists():
            raise FileNotFoundError(f"there is no warehouse at {warehouse.path}")
        return warehouse

    def reviews_and_banks(self) -> tuple[DataFrame, DataFrame]:
        warehouse = self.existing_warehouse()
        return warehouse.reviews.read(), warehouse.banks.read()

    def locale(self) -> tuple[str | None, str | None]:
        return self.args.language, self.args.country

    def selection(self) -> Selection:
        return Selection(*self.locale(), self.args.stars, self.args.count)

    def lexicon(self) -> DataFrame:
        if not self.args.lexicon:
            return english_lexicon(self.spark)
        return read_any(self.spark, self.args.lexicon, schemas.LEXICON)

    def enricher(self) -> Enricher:
        return Enricher(self.backend(), self.cleaner(), self.matcher())

    def backend(self) -> SentimentBackend:
        match self.args.sentiment.split(":", 1):
            case ["words"]:
                return WordCountBackend(self.lexicon())
            case ["weights"]:
                return WordWeightBackend(self.lexicon())
            case ["trained", model_dir]:
                return ToneModel.load(model_dir)
            case ["onnx" | "transformers" | "python", *_]:
                loader = resolve_loader(self.args.sentiment)
                return ModelBackend(loader, on_load_error=self.args.on_load_error)
        raise ValueError(f"--sentiment takes {OPTIONS['sentiment']['help']}")

    def cleaner(self) -> Cleaner:
        if self.args.spacy:
            return ModelCleaner(
                SpacyLemmas(self.args.spacy), on_load_error=self.args.on_load_error
            )
        return LexiconCleaner(self.lexicon())

    def matcher(self) -> KeywordMatcher:
        if not self.args.rules:
            return KeywordMatcher(rules_table(self.spark))
        rules = read_any(self.spark, self.args.rules, schemas.THEME_RULES)
        return KeywordMatcher(require_storable_themes(rules))
