"""Tests for batch job outputs, failure recovery and idempotency."""

import logging
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from starsift.operators.constraints import check_constraints
from starsift.operators.scaling import split_by_range
from starsift.plans import all_stages, history, report, totals
from starsift.plans.enrich import Enricher, enrich_reviews
from starsift.plans.prepare import ALL_REVIEWS, Selection, prepare_reviews
from starsift.plans.vocabulary import StoredVocabulary
from starsift.queries import feed, keywords, quality, sentiment, trends
from starsift.queries import warehouse as warehouse_queries
from starsift.queries.catalog import all_queries, statement_of
from starsift.queries.report import RUN_ALL_STAGES_SQL
from starsift.schemas import REVIEW_FEED, REVIEWS, empty_table
from starsift.sources.csv_files import read_reviews_csv
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    collect_column,
    rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def enricher(awkward) -> Enricher:
    return Enricher.from_lexicon(awkward.lexicon, awkward.theme_rules)


def test_prepare_reports_metrics_and_writes_returned_rows(
    spark, awkward, awkward_dir, tmp_path
):
    result = prepare_reviews(
        awkward.review_feed, awkward.apps, str(tmp_path), ALL_REVIEWS
    )
    overall = next(
        r for r in run_sql(quality.MISSING_RATE_SQL, awkward_dir) if r[0] is None
    )
    assert (result.distinct_rows, result.missing_percent) == (overall[1], overall[3])
    assert (
        result.clean_rows
        == result.reviews.count()
        == read_reviews_csv(spark, str(tmp_path)).count()
    )


def test_prepare_selects_latest_rows_before_deduplicating(spark, awkward, tmp_path):
    def make_row(review_id: int, day: int, rating: int = 1) -> tuple:
        return (
            review_id,
            "beta",
            "am",
            "ke",
            "text",
            rating,
            *[datetime(2024, 1, day)] * 2,
        )

    feed_df = table(
        spark,
        REVIEW_FEED,
        [make_row(1, 1), make_row(2, 2), make_row(2, 2), make_row(3, 3, 5)],
    )
    result = prepare_reviews(
        feed_df, awkward.apps, str(tmp_path), Selection("am", "ke", 1, count=2)
    )
    assert collect_column(result.reviews, "review_id") == [2]


def test_enrich_reports_metrics_and_only_warns_on_low_coverage(
    awkward, awkward_dir, enricher, tmp_path, caplog
):
    result = enrich_reviews(awkward.collected_reviews, enricher, f"{tmp_path}/enriched")
    header = next((tmp_path / "enriched").glob("*.csv")).read_text().splitlines()[0]
    assert (
        header
        == "review,bank,rating,date,sentiment_label,sentiment_score,identified_theme(s)"
    )
    assert (
        result.vocabulary_size
        == run_sql(keywords.VOCABULARY_SIZE_SQL, awkward_dir)[0][1]
    )
    means = result.mean_sentiment.toArrow()
    assert_matches_sql(means, sentiment.MEAN_SENTIMENT_BY_BANK_RATING_SQL, awkward_dir)
    assert result.coverage.kpi_met

    null_text_df = awkward.collected_reviews.filter("review IS NULL")
    with caplog.at_level(logging.WARNING):
        assert not enrich_reviews(
            null_text_df, enricher, f"{tmp_path}/enriched"
        ).coverage.kpi_met
    assert "target: 90%" in caplog.text


def test_loaded_records_get_unique_keys_above_existing_max(spark, any_dir):
    outcomes = warehouse_queries.load_warehouse(spark, any_dir)
    without_keys = outcomes.drop("review_id").toArrow()
    assert_matches_sql(without_keys, warehouse_queries.LOAD_OUTCOMES_SQL, any_dir)
    assert outcomes.filter("(status = 'loaded') = (review_id IS NULL)").isEmpty()
    keys = collect_column(outcomes.filter("status = 'loaded'"), "review_id")
    assert len(set(keys)) == len(keys)
    assert keys[0] > run_sql("SELECT max(review_id) FROM reviews", any_dir)[0][0]


def test_appended_rows_get_consecutive_keys_after_existing_max(
    spark, awkward, awkward_dir
):
    before = rows(awkward.reviews)
    after = warehouse_queries.append_reviews(spark, awkward_dir)
    new = after.filter(after.review_id > before[-1][0])
    assert rows(after) == before + rows(new)
    assert collect_column(new, "review_id") == [
        before[-1][0] + 1 + n for n in range(new.count())
    ]
    expected_sql = (
        f"SELECT * EXCLUDE (row_id) FROM ({warehouse_queries.CONFORM_REVIEWS_SQL})"
    )
    assert_matches_sql(new.drop("review_id").toArrow(), expected_sql, awkward_dir)


def test_report_files_are_sorted(awkward, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = report.write_report(awkward.reviews, awkward.banks, str(tmp_path))
    report.export_report_view(awkward.reviews, awkward.banks, f"{tmp_path}/view")
    for name, sort_key in (("insights", "bank_name"), ("view", "row_no")):
        parts = sorted((tmp_path / name).glob("*.parquet"))
        keys = [
            value
            for part in parts
            for value in pq.read_table(part)[sort_key].to_pylist()
        ]
        assert len(keys) > 1 and keys == sorted(keys)
    assert len(list((tmp_path / "view").glob("*.parquet"))) > 1
    ranked_banks = collect_column(
        result.tables["insights"], "bank_name", by="rating_rank"
    )
    assert (result.best_bank, result.worst_bank) == (ranked_banks[0], ranked_banks[-1])


def test_report_scans_reviews_once_and_matches_reference_sql(
    spark, awkward, awkward_dir, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reviews = awkward.reviews.mapInArrow(count_rows, awkward.reviews.schema)
    result = report.write_report(reviews, awkward.banks, str(tmp_path))
    assert rows_read.value == result.review_count == awkward.reviews.count()
    for name in result.tables.keys() - {"insights", "top_themes"}:
        expected_sql = statement_of(all_queries()[name])
        assert_matches_sql(result.tables[name].toArrow(), expected_sql, awkward_dir)


def test_empty_warehouse_produces_empty_report(spark, awkward, tmp_path):
    result = report.write_report(
        empty_table(spark, REVIEWS), awkward.banks, str(tmp_path)
    )
    row_counts = {
        name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in result.tables
    }
    assert row_counts == {
        name: int(name == "best_worst_bank") for name in result.tables
    }
    assert result.best_bank is None


def test_restart_skips_completed_stages_and_loads_no_duplicates(
    awkward, awkward_dir, enricher, tmp_path, stop_before_commit
):
    inputs = (
        awkward.review_feed,
        awkward.apps,
        enricher,
        awkward.banks,
        awkward.abbreviations,
    )
    run = all_stages.PipelineRun(*inputs, str(tmp_path))
    stop_before_commit("stage_log", after=2)
    with pytest.raises(Stopped):
        run.run()
    assert not run.warehouse.reviews.read().isEmpty()

    result = replace(run, apps=None, enricher=None).run()
    assert_matches_sql(result.toArrow(), RUN_ALL_STAGES_SQL, awkward_dir)
    stage_counts = {
        stage: tuple(counts) for stage, *counts in rows(run.stage_log.read())
    }
    clean_count = stage_counts["prepare"][1]
    quarantined_count = run.warehouse.quarantined().count()
    assert quarantined_count > 0
    assert stage_counts == {
        "prepare": (awkward.review_feed.count(), clean_count),
        "enrich": (clean_count, clean_count),
        "load": (clean_count, clean_count - quarantined_count),
        "report": (clean_count - quarantined_count, result.count()),
    }


def test_backfill_overwrites_only_requested_month_partition(spark, awkward, tmp_path):
    full_history = history.backfill_review_history(
        awkward.review_feed, awkward.apps, str(tmp_path)
    )
    retained_count = sum(collect_column(full_history, "copies"))
    assert (
        retained_count + spark.read.parquet(f"{tmp_path}/set_aside").count()
        == awkward.review_feed.count()
    )
    expected = rows(full_history.filter("review_date < '2024-03-01' OR rating = 1"))
    corrected = awkward.review_feed.filter("score = 1")
    actual = history.backfill_review_history(
        corrected, awkward.apps, str(tmp_path), ["2024-03"]
    )
    assert rows(actual) == expected
    assert len(list((tmp_path / "history").glob("posting_month=*"))) == 3


@pytest.mark.parametrize("months", [None, ["2024-03"]])
def test_backfill_overwrites_partition_even_with_empty_result(
    spark, awkward, tmp_path, months
):
    def backfill_and_count(feed_df, apps) -> tuple[int, int]:
        history_df = history.backfill_review_history(
            feed_df, apps, str(tmp_path), months
        )
        excluded_df = spark.read.schema("review_id bigint").parquet(
            f"{tmp_path}/set_aside"
        )
        return history_df.count(), excluded_df.count()

    march = table(
        spark, REVIEW_FEED, [(1, "beta", "en", "et", "text", 5, datetime(2024, 3, 9))]
    )
    empty_apps = awkward.apps.limit(0)
    assert backfill_and_count(march, empty_apps) == (0, 1)
    assert backfill_and_count(march, awkward.apps) == (1, 0)
    assert backfill_and_count(march, empty_apps) == (0, 1)
    assert backfill_and_count(march.limit(0), empty_apps) == (0, 0 if months else 1)


def test_merge_fetches_is_order_independent_idempotent_and_resumable(
    spark, awkward, awkward_dir, tmp_path, stop_before_commit
):
    old, middle, new = split_by_range(awkward.review_feed, "fetched_at", 3)
    batches = {"new": new, "old": old, "middle": middle, "old again": old}
    states = history.review_states_table(spark, f"{tmp_path}/states")
    stop_before_commit("states", after=1)
    with pytest.raises(Stopped):
        history.merge_feed_fetches(batches, states)
    assert states.read().count() == new.select("review_id").distinct().count()
    merged = history.merge_feed_fetches(batches | {"new": None}, states)
    assert_matches_sql(merged.toArrow(), feed.MERGE_FEED_FETCHES_SQL, awkward_dir)


def test_summary_refresh_is_idempotent(
    spark, awkward, awkward_dir, tmp_path, stop_before_commit
):
    batches = dict(zip("abcd", split_by_range(awkward.reviews, "review_id", 4)))
    summary = totals.monthly_summary_table(spark, f"{tmp_path}/summary")
    stop_before_commit("summary", after=2)
    with pytest.raises(Stopped):
        totals.refresh_monthly_summary(batches, summary)
    refreshed = totals.refresh_monthly_summary(batches, summary)
    assert_matches_sql(
        refreshed.toArrow(), trends.REFRESH_MONTHLY_SUMMARY_SQL, awkward_dir
    )
    assert [commit.label for commit in summary.history()] == list(batches)


def test_term_reaches_min_doc_freq_across_batches(spark, tmp_path):
    vocabulary = StoredVocabulary(spark, str(tmp_path))
    documents = table(spark, "words array<string>", [(["slow"],)] * 2)
    for batch_id in ("first", "second", "second"):
        vocabulary.add(documents, batch_id)
    assert vocabulary.refit().isEmpty()
    vocabulary.add(documents, "third")
    vocabulary.refit()
    assert rows(vocabulary.terms.read()) == [("slow", 6, 4, 1.0, True)]
