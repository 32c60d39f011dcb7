"""Distributed batch inference with any Python model.

Models are supplied as loaders: picklable, zero-argument callables that return the model. A model is
a callable that maps a list of texts to one prediction per text. Each task loads the model once.
``starsift.models.pretrained`` provides loaders for ONNX, Transformers and spaCy models.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Literal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, lower, pandas_udf, when

from starsift.functions.sentiment import FAILED, FALLBACK_SCORE
from starsift.functions.text import is_blank
from starsift.operators.cleaning import mark_as_failed
from starsift.operators.scaling import compute_once
from starsift.operators.sentiment import normalize_sentiment
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

Model = Callable[[list[str]], Sequence[Any]]
Loader = Callable[[], Model]
# Converts one prediction to the type Spark expects, or raises if it is invalid.
OutputValidator = Callable[[Any], Any]
OnLoadError = Literal["raise", "mark"]


class ModelLoadError(RuntimeError):
    """A model could not be loaded on an executor."""


class ModelBackend:
    """A sentiment backend for a model that predicts ``(label, confidence)`` for each text.

    If inference fails on a text, or does not return a label and a confidence between 0 and 1, that
    text is labeled ``UNCERTAIN`` with a score of 0.5; other texts are unaffected. A model load
    error fails the job or, with ``on_load_error="mark"``, labels every row ``FAILED`` with a score
    of 0.5.
    """

    def __init__(
        self, load: Loader, batch_size: int = 64, on_load_error: OnLoadError = "raise"
    ):
        self._runner = _InferenceRunner(
            load, _validate_sentiment, batch_size, on_load_error
        )

    def with_sentiment(self, reviews: DataFrame, text_col: str) -> DataFrame:
        if not self._runner.loads(reviews.sparkSession):
            fallback_cols = {
                "sentiment_label": lit(FAILED),
                "sentiment_score": lit(FALLBACK_SCORE),
            }
            return reviews.withColumns(fallback_cols)
        runner = self._runner

        @pandas_udf("label string, confidence double")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for predictions in runner.answer(batches):
                rows = [prediction or (None, None) for prediction in predictions]
                yield pd.DataFrame(rows, columns=["label", "confidence"])

        scored = compute_once(
            reviews, "_answer", classify(_null_if_blank(text_col))
        ).withColumns(
            {
                "sentiment_label": col("_answer.label"),
                "confidence": col("_answer.confidence"),
            }
        )
        return normalize_sentiment(scored).drop("_answer", "confidence")


class ModelCleaner:
    """A text cleaner backed by a language model that returns tokens for each lowercased text.

    If the model fails on a text, ``words`` is null and the review is later tagged ``NLP_FAILED``.
    The same applies to every row if the model fails to load (unless ``on_load_error="raise"``).
    """

    def __init__(
        self, load: Loader, batch_size: int = 256, on_load_error: OnLoadError = "mark"
    ):
        self._runner = _InferenceRunner(
            load, _validate_words, batch_size, on_load_error
        )

    def with_words(self, reviews: DataFrame, text_col: str) -> DataFrame:
        if not self._runner.loads(reviews.sparkSession):
            return mark_as_failed(reviews)
        runner = self._runner

        @pandas_udf("array<string>")
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for predictions in runner.answer(batches):
                yield pd.Series(predictions, dtype=object)

        words = when(is_blank(text_col), array()).otherwise(
            clean(lower(_null_if_blank(text_col)))
        )
        return compute_once(reviews, "words", words)


class _InferenceRunner:
    def __init__(
        self,
        load: Loader,
        validator: OutputValidator,
        batch_size: int,
        on_load_error: OnLoadError,
    ):
        if on_load_error not in ("raise", "mark"):
            raise ValueError(
                f"on_load_error is 'raise' or 'mark', not {on_load_error!r}"
            )
        self._load = load
        self._check = validator
        self._batch_size = batch_size
        self._on_load_error = on_load_error
        self._has_loaded = False

    def loads(self, spark: SparkSession) -> bool:
        """Check in a single task that the model loads, so a load error marks all rows or none.

        After this check passes, a task that cannot load the model fails and is retried by Spark.
        """
        if self._has_loaded:
            return True
        errors = (
            spark.range(0, 1, 1, 1)
            .mapInPandas(self._load_errors, "error string")
            .collect()
        )
        if errors and self._on_load_error == "raise":
            raise ModelLoadError(errors[0].error)
        if errors:
            log.error(
                "the model did not load, so every row is marked: %s", errors[0].error
            )
        self._has_loaded = not errors
        return self._has_loaded

    def answer(self, batches: Iterator[pd.Series]) -> Iterator[list[Any]]:
        """Yield each batch's predictions, one per text, with ``None`` for null or failed texts."""
        model = self._load()
        for batch in batches:
            # Deduplicate, since many short reviews repeat, and sort by length to minimize padding.
            texts = sorted(set(batch.dropna()), key=lambda text: (len(text), text))
            predictions = {}
            for start in range(0, len(texts), self._batch_size):
                predictions.update(
                    _predict_batch(
                        model, self._check, texts[start : start + self._batch_size]
                    )
                )
            yield [predictions.get(text) for text in batch]

    def _load_errors(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            try:
                self._load()
            except Exception as error:
                yield pd.DataFrame({"error": [repr(error)]})


def _predict_batch(
    model: Model, validator: OutputValidator, texts: list[str]
) -> dict[str, Any]:
    """Return predictions keyed by text, bisecting failed batches to isolate and skip bad inputs."""
    try:
        return dict(zip(texts, map(validator, model(texts)), strict=True))
    except Exception as error:
        if len(texts) == 1:
            log.warning("the model raised %s on a text", type(error).__name__)
            return {}
    mid = len(texts) // 2
    return _predict_batch(model, validator, texts[:mid]) | _predict_batch(
        model, validator, texts[mid:]
    )


def _validate_sentiment(answer: Any) -> tuple[str, float]:
    label, confidence = answer
    if not isinstance(label, str) or not 0 <= confidence <= 1:
        raise ValueError("expected a label and a confidence from 0 to 1")
    return label, float(confidence)


def _validate_words(answer: Any) -> list[str]:
    words = list(answer)
    if isinstance(answer, str) or not all(isinstance(word, str) for word in words):
        raise ValueError("expected a list of words")
    return words


def _null_if_blank(text_col: str) -> Column:
    return when(~is_blank(text_col), col(text_col))
