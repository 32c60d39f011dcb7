"""Tests for trained models, using held-out accuracy or brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from starsift.models import text_classifier, theme_classifier
from starsift.models.theme_effects import theme_rating_regression
from starsift.models.topics import fit_topics
from starsift.operators.sentiment import score_sentiment
from starsift.queries.inputs import cleaned_stored
from tests.helpers import collect_column, rows, read_stored_rows, table, texts
from tests.plain_python import is_blank, theme_set

TOPIC_KEYWORDS = [
    ["login", "password", "otp", "pin"],
    ["fee", "charge", "tariff", "price"],
]


def collect_by_key(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_model_scores_in_session_with_observed_metrics(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    train_df = table(
        spark, "review string, tone double", [("awful", 0.0), ("great", 1.0)]
    )
    model = text_classifier.ToneModel.fit(train_df, "review", col("tone"), features=64)
    negative_score, positive_score = collect_column(
        model.with_tone(train_df, "review", "found"), "found", by="review"
    )
    assert negative_score < 0.5 < positive_score


def test_reloaded_model_matches_original_and_is_case_insensitive(
    spark, awkward, tmp_path
):
    model = text_classifier.fit_sentiment_model(
        awkward.reviews, features=256, iterations=3
    )
    model.save(f"{tmp_path}/model")
    loaded_model = text_classifier.ToneModel.load(f"{tmp_path}/model")
    reviews = texts(spark, "not good", "NOT Good", "...", " ", None)
    scores = collect_column(score_sentiment(reviews, loaded_model), "sentiment_score")
    assert scores == collect_column(score_sentiment(reviews, model), "sentiment_score")
    assert scores[0] == scores[1] and 0 < scores[2] < 1 and scores[3:] == [None, None]


def test_rare_themes_and_placeholders_are_not_learned(spark):
    reviews = (
        [("my fee", "Fees, Fees")] * 1000
        + [("my app", "General/Other")] * 1000
        + [("my logo", "Rare")] * 19
        + [("my fee", "NLP_FAILED"), ("my fee", None), (" ", "Rare")] * 1000
    )
    cues = theme_classifier.learn_theme_cues(
        table(spark, "review_text string, identified_themes string", reviews)
    )
    predictions = theme_classifier.predict_themes(
        texts(spark, "FEE!", "my logo app", None), cues
    )
    assert collect_column(predictions, "predicted_themes") == [["Fees"], [], []]


def assert_ridge_solution(actual: list[tuple], data_dir: str) -> None:
    rated_reviews = [
        row for row in read_stored_rows(data_dir, "reviews") if 1 <= row["rating"] <= 5
    ]
    theme_sets = [theme_set(row["identified_themes"]) for row in rated_reviews]
    themes = sorted(set().union(*theme_sets))
    design_matrix = np.array(
        [[theme in row_themes for theme in themes] + [1] for row_themes in theme_sets]
    )
    penalties = np.eye(len(themes), len(themes) + 1)
    targets = [row["rating"] for row in rated_reviews] + [0] * len(themes)
    *coefficients, intercept = np.linalg.lstsq(
        np.vstack([design_matrix, penalties]), targets
    )[0]
    assert [row[:2] for row in actual] == list(zip(themes, design_matrix.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(coefficients, abs=1e-9)
    assert [row[3] for row in actual] == pytest.approx(
        [intercept] * len(themes), abs=1e-9
    )


def test_iterative_solver_matches_ridge_solution(awkward, awkward_dir):
    result = theme_rating_regression(awkward.reviews, direct_themes=2)
    assert_ridge_solution(rows(result), awkward_dir)


def test_solver_raises_on_non_convergence(awkward):
    with pytest.raises(RuntimeError, match="did not converge"):
        theme_rating_regression(awkward.reviews, direct_themes=2, max_steps=1)


def test_unsupervised_topics_align_with_stored_themes(spark, data_dir):
    themes_by_topic = defaultdict(Counter)
    topics_df = fit_topics(cleaned_stored(spark, data_dir))
    for themes, shares in rows(topics_df, "identified_themes", "shares"):
        if len(row_themes := theme_set(themes)) == 1:
            themes_by_topic[np.argmax(shares)].update(row_themes)
    top_themes = [counts.most_common(1)[0] for counts in themes_by_topic.values()]
    assert len(dict(top_themes)) >= 9
    assert sum(n for _, n in top_themes) >= 0.55 * sum(
        c.total() for c in themes_by_topic.values()
    )
