"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from starsift.plans.enrich import Enricher
from starsift.queries import feed, keywords, report, sentiment, warehouse
from starsift.sources.tables import read_table, table_path
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


def test_enrichment_uses_no_shuffles_or_python_udfs(awkward):
    enricher = Enricher.from_lexicon(awkward.lexicon, awkward.theme_rules)
    plan = get_physical_plan(enricher.enrich(awkward.collected_reviews))
    assert not re.search("Exchange|Python|Pandas", plan)
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    "query",
    [
        sentiment.mean_sentiment_by_bank_rating,
        keywords.vocabulary_size,
        keywords.word_cloud_counts,
        keywords.untagged_frequent_terms,
    ],
)
def test_each_text_is_tokenized_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("lower(") == 1


def test_locale_filter_is_pushed_down_and_window_limit_precedes_each_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(feed.latest_per_app(spark, data_dir))
    assert "EqualTo(lang,en), EqualTo(country,et)" in plan
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == plan.count(
        "Exchange hash"
    )


def test_report_prunes_review_text_column(spark, data_dir):
    assert "review_text" not in get_physical_plan(report.bank_insights(spark, data_dir))


def test_bank_lookup_uses_broadcast_join(spark, data_dir):
    plan = get_physical_plan(warehouse.conform_reviews(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [feed.dedup_reviews, warehouse.conform_reviews])
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, data_dir, tmp_path, setting, query
):
    large_tables = ("review_feed", "staged_reviews")
    for name in (*large_tables, "apps", "banks", "abbreviations"):
        df = read_table(spark, data_dir, name).repartition(
            8 if name in large_tables else 1
        )
        df.write.parquet(table_path(str(tmp_path), name))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    # Lower the AQE skew detection thresholds to suit the small test tables.
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    result = query(spark, str(tmp_path))
    result.collect()
    assert "Join(skew=true)" in get_physical_plan(result)
