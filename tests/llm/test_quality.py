"""Tests for the co-trained quality classifier, including its accuracy on held-out labels."""

from statistics import mean

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.learning import bounded_sample, sigmoid
from starsift.llm.quality import (
    QualityModel,
    extract_content_features,
    drop_low_quality,
    fit_quality_model,
    extract_metadata_features,
    fit_platt_scaling,
    score_quality,
)
from starsift.sources.tables import read_records
from tests.helpers import collect_column, get_physical_plan, rows, table
from tests.llm.corpora import documents, words

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_records(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return read_records(spark, data_dir, "labels")


@pytest.fixture(scope="module")
def model(docs, labels) -> QualityModel:
    return fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))


def test_per_view_and_combined_scores_are_accurate_on_holdout(docs, labels, model):
    holdout = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert mean(row.keep for row in holdout if row.quality) >= 0.99
    assert mean(not row.keep for row in holdout if not row.quality) >= 0.9
    for score_col in ("content_score", "metadata_score", "score"):
        assert mean((row[score_col] - row.quality) ** 2 for row in holdout) < 0.03


def test_both_views_receive_pseudo_labels(model):
    assert all(view.pseudo_labels > 100 for view in model.views.values())


def test_query_scores_every_document(spark, data_dir, corpus, labels):
    scored = {
        row.doc_id: row for row in queries.quality_classifier(spark, data_dir).collect()
    }
    assert sorted(scored) == [row["doc_id"] for row in corpus]
    assert all(row.keep == (row.score >= 0.5) for row in scored.values())
    assert (
        mean(scored[row.doc_id].keep == row.quality for row in labels.collect()) >= 0.99
    )


def test_metadata_features_ignore_word_content():
    first, second = extract_metadata_features(
        [b"abc def", b"uvw xyz"], [[b"source=a"]] * 2
    )
    assert all(map(np.array_equal, first, second))


def test_content_features_are_independent_of_batching():
    texts = [b"a b", b"b b\tc", b"", b" c ", b"d"]
    for text, batched_features in zip(
        texts, extract_content_features(texts), strict=True
    ):
        assert all(
            map(np.array_equal, extract_content_features([text])[0], batched_features)
        )


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    slope, intercept = fit_platt_scaling(
        4 * logits - 2, rng.random(len(logits)) < sigmoid(logits)
    )
    assert (slope, intercept) == pytest.approx((0.25, 0.5), abs=0.05)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 100, seed=0))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    duplicates_df = spark.range(150).selectExpr("if(id < 30, id, 0) AS id")
    assert rows(bounded_sample(duplicates_df, "id", 100, seed=0)) == rows(
        spark.range(30)
    )


def test_filter_drops_blank_texts_without_shuffle(odd_docs, odd_texts, model):
    scored_df = score_quality(odd_docs, model)
    for score, text in zip(
        collect_column(scored_df, "score", by="doc_id"), odd_texts, strict=True
    ):
        assert 0 < score <= 1 if words(text) else score == 0
    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert rows(filtered_df, "doc_id") == rows(scored_df.filter("keep"), "doc_id")
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_training_handles_duplicate_rows_and_conflicting_or_null_labels(spark):
    texts = [
        f"Some plain words, number {n}." if n % 2 else "BUY!! " * (30 + n)
        for n in range(40)
    ]
    docs = documents(
        spark, [*texts, texts[1], None, texts[3]], ids=[*range(40), 1, 40, None]
    )
    label_rows = [(n, n % 2) for n in range(20)] + [
        (0, 1),
        (21, None),
        (None, 0),
        (40, 1),
        (99, 0),
    ]
    trained_model = fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, label_rows), exchanges=1
    )
    retained_ids = collect_column(
        drop_low_quality(docs, trained_model), "doc_id", by="doc_id"
    )
    assert retained_ids == [None, 1, *range(1, 40, 2)]


@pytest.mark.parametrize("given", [[], [(0, 1), (1, 1)]])
def test_keeps_all_non_blank_texts_when_label_class_is_missing(spark, no_docs, given):
    docs = documents(spark, ["a", "b", None])
    untrained = fit_quality_model(docs, table(spark, LABELS_SCHEMA, given))
    assert rows(score_quality(docs, untrained), "score", "keep") == [
        (0, False),
        *[(0.5, True)] * 2,
    ]
    assert score_quality(no_docs, untrained).isEmpty()
