"""Tests for Python model inference backends. All models here are stubs or synthetic."""

import json
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from starsift.models.inference import ModelBackend, ModelLoadError
from starsift.models.pretrained import OnnxSentiment, SpacyLemmas, TransformersSentiment
from starsift.models.tagger import TaggerCleaner
from starsift.operators.cleaning import clean_text
from starsift.operators.sentiment import mean_sentiment_by_bank_rating, score_sentiment
from starsift.plans.enrich import report_coverage
from starsift.queries.sentiment import score_sentiment_pretrained
from starsift.session import register_pickle_by_value
from tests.awkward_tables import FIXED_TABLES, write_tables
from tests.helpers import (
    collect_column,
    get_physical_plan,
    rows,
    read_stored_rows,
    texts,
)
from tests.plain_python import is_blank

register_pickle_by_value(__name__)


def careless_classifier():
    predictions = {
        "fine": ("POSITIVE", 0.75),
        "odd": ("POSITIVE", "n/a"),
        "worse": ("NEGATIVE", 7),
    }
    return lambda batch: [predictions[text] for text in batch]


def make_faulty_lemmatizer():
    lemmas = {"fine": ["fee"], "odd": "fee", "worse": [7]}
    return lambda batch: [lemmas[text] for text in batch]


@pytest.fixture
def three_reviews(spark, tmp_path) -> str:
    reviews = list(enumerate(["fine", "odd", "worse"]))
    return write_tables(tmp_path, FIXED_TABLES | {"collected_reviews": reviews})


def make_stub_model():
    outputs = {
        "fine": ("POSITIVE", 0.98),
        "poor": ("NEGATIVE", 0.75),
        "so-so": ("POSITIVE", 0.5),
    }
    return lambda: lambda batch: [outputs[text] for text in batch]


def test_inference_errors_are_isolated_per_row_and_blank_texts_get_nulls(spark):
    reviews = texts(
        spark, "fine", "poor", "so-so", "breaks the model", "\t", None, "fine"
    )
    scored = score_sentiment(reviews.coalesce(1), ModelBackend(make_stub_model()))
    assert [row[2:] for row in rows(scored)] == [
        ("POSITIVE", 0.98),
        ("NEGATIVE", 0.25),
        ("POSITIVE", 0.5),
        ("UNCERTAIN", 0.5),
        (None, None),
        (None, None),
        ("POSITIVE", 0.98),
    ]
    assert report_coverage(scored).scored_count == 5


def test_model_udf_is_evaluated_once_when_scores_are_filtered(spark):
    reviews = texts(spark, "fine", "poor", "so-so").selectExpr(
        "*", "'ALP' bank", "5 rating"
    )
    means = mean_sentiment_by_bank_rating(
        score_sentiment(reviews, ModelBackend(make_stub_model()))
    )
    assert get_physical_plan(means).count("ArrowEvalPython") == 1
    assert rows(means) == [("ALP", 5, 2, 0.615)]


def test_sentiment_model_load_error_raises_or_marks_all_rows_failed(spark, tmp_path):
    missing_model = OnnxSentiment(str(tmp_path))
    reviews = texts(spark, "fine", None)
    with pytest.raises(ModelLoadError, match="FileNotFoundError"):
        score_sentiment(reviews, ModelBackend(missing_model))
    failed = score_sentiment(reviews, ModelBackend(missing_model, on_load_error="mark"))
    assert rows(failed, "sentiment_label", "sentiment_score") == [("FAILED", 0.5)] * 2
    assert report_coverage(failed).scored_count == 0


def test_batched_onnx_scores_match_single_text_inference(
    spark, data_dir, tmp_path, setting
):
    for file in read_stored_rows(data_dir, "sentiment_model_files"):
        (tmp_path / file["file_name"]).write_bytes(file["content"])
    session = pytest.importorskip("onnxruntime").InferenceSession(
        tmp_path / "model.onnx"
    )
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(
        f"{tmp_path}/tokenizer.json"
    )
    scored = rows(score_sentiment_pretrained(spark, data_dir))
    reviews = {
        r["review_id"]: r["review"]
        for r in read_stored_rows(data_dir, "collected_reviews")
    }
    assert len(scored) == len(reviews)
    for review_id, label, score in scored:
        if is_blank(reviews[review_id]):
            assert (label, score) == (None, None)
            continue
        *ids, end_token_id = tokenizer.encode(reviews[review_id]).ids
        ids = np.array([[*ids[:511], end_token_id]])
        ((neg, pos),) = session.run(
            None, {"input_ids": ids, "attention_mask": 0 * ids + 1}
        )[0]
        assert score == pytest.approx(1 / (1 + np.exp(neg - pos)), abs=1e-4)
        assert label == ("POSITIVE" if pos > neg else "NEGATIVE")
    setting("spark.starsift.sentimentModel", f"onnx:{tmp_path}")
    assert rows(score_sentiment_pretrained(spark, data_dir)) == scored


def test_sentiment_query_handles_custom_model_errors(spark, three_reviews, setting):
    setting("spark.starsift.sentimentModel", f"python:{__name__}:careless_classifier")
    scored = rows(score_sentiment_pretrained(spark, three_reviews))
    assert scored == [
        (0, "POSITIVE", 0.75),
        (1, "UNCERTAIN", 0.5),
        (2, "UNCERTAIN", 0.5),
    ]
    setting("spark.starsift.sentimentModel", f"onnx:{three_reviews}")
    failed = score_sentiment_pretrained(spark, three_reviews)
    assert collect_column(failed, "sentiment_label") == ["FAILED"] * 3


@pytest.mark.parametrize("inline_entries", [100, 0])
def test_lemmatization_depends_on_context(spark, awkward, inline_entries):
    model = (
        awkward.tagger_weights,
        awkward.lemma_rules,
        awkward.lexicon.filter("is_stop"),
    )
    reviews = texts(
        spark, "It STOPPED working", "the working class's 4g fees, fees", "fees", None
    )
    cleaned = collect_column(
        clean_text(reviews, TaggerCleaner(*model, inline_entries)), "clean_review"
    )
    assert cleaned == ["it halt work", "working class s fees fee", "fees", ""]


def test_onnx_loader_truncates_pads_and_maps_labels(tmp_path, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "good": 1}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {1: "positive", 0: "negative"}})
    )

    def run(outputs, inputs):
        n_good = inputs["input_ids"].sum(axis=1)
        n_tokens = inputs["attention_mask"].sum(axis=1)
        return [np.c_[n_tokens - n_good, n_good]]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    session = SimpleNamespace(run=run, get_inputs=lambda: input_specs)
    runtime = SimpleNamespace(
        SessionOptions=SimpleNamespace, InferenceSession=lambda *_: session
    )
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
    results = OnnxSentiment(str(tmp_path), max_tokens=2)()(
        ["good good bad bad bad", "bad"]
    )
    assert [label for label, _ in results] == ["POSITIVE", "NEGATIVE"]
    assert [confidence for _, confidence in results] == pytest.approx(
        [0.8808, 0.7311], abs=1e-4
    )


def test_transformers_loader_enables_truncation(monkeypatch):
    def predict(batch, truncation, batch_size):
        return [{"label": "negative", "score": 0.9} for _ in batch if truncation]

    transformers_stub = SimpleNamespace(pipeline=lambda task, name, device: predict)
    monkeypatch.setitem(sys.modules, "transformers", transformers_stub)
    assert TransformersSentiment()()(["slow"]) == [("NEGATIVE", 0.9)]


def test_spacy_loader_lemmatizes_and_drops_stop_words_and_non_alpha_tokens(monkeypatch):
    def parse(text: str) -> list:
        return [
            SimpleNamespace(
                lemma_=word.rstrip("s"), is_alpha=word.isalpha(), is_stop=word == "the"
            )
            for word in text.split()
        ]

    nlp = SimpleNamespace(pipe=lambda batch: map(parse, batch))
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda name, exclude: nlp)
    )
    assert SpacyLemmas()()(["the 2 bugs !"]) == [["bug"]]
