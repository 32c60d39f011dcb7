"""Stage 1: clean the raw feed and write it as CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from starsift.functions.numbers import percentage
from starsift.operators import feed as steps
from starsift.operators.quality import (
    MAX_MISSING_PERCENT,
    MISSING_RATE_COLUMNS,
    null_cells,
)
from starsift.schemas import CLEAN_HEADER, FEED_RECORD, column_names, require_columns
from starsift.sources.csv_files import write_clean_csv
from starsift.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """Feed filters. ``None`` disables a filter; ``count`` keeps the latest N rows per app."""

    language: str | None = steps.LANGUAGE
    country: str | None = steps.COUNTRY
    stars: int | None = None
    count: int | None = steps.REVIEWS_PER_APP


NEWEST_REVIEWS = Selection()
ALL_REVIEWS = Selection(count=None)


@dataclass(frozen=True)
class PrepareResult:
    """The cleaned reviews and the metrics collected before incomplete rows were dropped."""

    reviews: DataFrame
    distinct_rows: int
    clean_rows: int
    missing_percent: float | None


def distinct_reviews(
    feed: DataFrame, apps: DataFrame, selection: Selection
) -> DataFrame:
    """Filter, tag and deduplicate the reviews of tracked apps, keeping incomplete rows."""
    require_columns(feed, FEED_RECORD)
    filtered = steps.filter_feed(
        feed, selection.language, selection.country, selection.stars
    )
    if selection.count is not None:
        filtered = steps.latest_per_app(filtered, selection.count)
    return steps.dedup_reviews(steps.tag_reviews(filtered, apps))


def prepare_reviews(
    feed: DataFrame,
    apps: DataFrame,
    output_path: str,
    selection: Selection = NEWEST_REVIEWS,
    keep_rows: bool = True,
) -> PrepareResult:
    """Filter, tag, deduplicate and clean the feed, and overwrite the CSV at ``output_path``.

    Metrics are collected during the write. If ``keep_rows`` is false, the rows are not
    checkpointed, so each action on the result's ``reviews`` recomputes them.
    """
    deduped = distinct_reviews(feed, apps, selection)
    deduped = checkpoint(deduped) if keep_rows else deduped
    observation = Observation()
    cell_count = F.count("*") * len(MISSING_RATE_COLUMNS)
    observed = deduped.observe(
        observation,
        F.count("*").alias("distinct_rows"),
        count_if(steps.is_complete()).alias("clean_rows"),
        percentage(F.sum(null_cells()), cell_count).alias("missing_percent"),
    )
    write_clean_csv(_clean(observed), output_path)
    result = PrepareResult(_clean(deduped), **observation.get)
    log.info(
        "%d rows after de-duplication, %d complete",
        result.distinct_rows,
        result.clean_rows,
    )
    log.info(
        "null cells: %s%% (target: below %s%%)",
        result.missing_percent,
        MAX_MISSING_PERCENT,
    )
    return result


def _clean(deduped: DataFrame) -> DataFrame:
    cleaned = steps.normalize_date(steps.drop_incomplete(deduped))
    return cleaned.select("review_id", *column_names(CLEAN_HEADER))
