"""Pretrained model loaders for use with ``ModelBackend`` or ``ModelCleaner``.

Loaders run on the executors, so the model's library and files must be available there, either on a
shared mount or shipped with ``spark-submit --archives``.
"""

import json
import pkgutil
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from starsift.models.inference import Loader, Model
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Public English models that suit short reviews.
ENGLISH_SENTIMENT_MODEL = "distilbert-base-uncased-finetuned-sst-2-english"
ENGLISH_LANGUAGE_MODEL = "en_core_web_sm"

# Session config keys that select custom models for the queries.
SENTIMENT_MODEL_CONFIG_KEY = "spark.starsift.sentimentModel"
LANGUAGE_MODEL_CONFIG_KEY = "spark.starsift.languageModel"

_ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")
# Maps each ONNX model input name to the corresponding attribute of the tokenizer's encoding.
_NETWORK_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def load_onnx_classifier(
    onnx_model: str | bytes,
    tokenizer_json: bytes,
    config_json: bytes,
    max_tokens: int | None = None,
) -> Model:
    """Load a classifier from an ONNX model (path or bytes) that outputs one logit per label.

    Texts are truncated to ``max_tokens``, which defaults to the limit in the model config.
    Inference is single-threaded, because Spark already runs a task on every core.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    config = json.loads(config_json)
    labels = {
        int(label_id): name.upper() for label_id, name in config["id2label"].items()
    }
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.enable_truncation(
        max_tokens or config.get("max_position_embeddings", 512)
    )
    padding = tokenizer.padding or {"pad_id": config.get("pad_token_id", 0)}
    tokenizer.enable_padding(**{**padding, "length": None})
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(onnx_model, options)
    input_attrs = {
        model_input.name: _NETWORK_INPUTS[model_input.name]
        for model_input in session.get_inputs()
    }

    def classify(texts: list[str]) -> list[tuple[str, float]]:
        encodings = tokenizer.encode_batch(texts)
        inputs = {
            name: np.array(
                [getattr(encoding, attr) for encoding in encodings], np.int64
            )
            for name, attr in input_attrs.items()
        }
        logits = session.run(None, inputs)[0].astype(np.float64)
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (labels[label_id], float(c))
            for label_id, c in zip(logits.argmax(axis=1), confidences)
        ]

    return classify


@dataclass(frozen=True)
class OnnxSentiment:
    """A classifier exported to a folder as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    ``max_tokens`` overrides the configuration's limit on the tokens of a text.
    """

    folder: str
    max_tokens: int | None = None

    def __call__(self) -> Model:
        model_path, *config_paths = (Path(self.folder, name) for name in _ONNX_FILES)
        return load_onnx_classifier(
            str(model_path), *map(Path.read_bytes, config_paths), self.max_tokens
        )


class StoredOnnxSentiment:
    """Loads an ONNX classifier from a table with ``file_name`` and ``content`` columns.

    Expects the same three files as ``OnnxSentiment`` and serializes them with the tasks. Store
    models larger than ``max_bytes`` in a directory that the executors can read instead.
    """

    def __init__(self, files: DataFrame, max_bytes: int = 512 * 1024 * 1024):
        files = files.filter(col("file_name").isin(*_ONNX_FILES))
        if (files.agg(F.sum(length("content"))).first()[0] or 0) > max_bytes:
            raise ValueError(
                "the model is too large to send with the tasks; use onnx:FOLDER"
            )
        self._files = {row.file_name: bytes(row.content) for row in files.collect()}

    def __call__(self) -> Model:
        return load_onnx_classifier(*(self._files[name] for name in _ONNX_FILES))


@dataclass(frozen=True)
class TransformersSentiment:
    """Loads a Hugging Face classifier by name or path. Texts are truncated to the model's limit."""

    name: str = ENGLISH_SENTIMENT_MODEL
    device: str = "cpu"

    def __call__(self) -> Model:
        import transformers

        pipeline = transformers.pipeline(
            "text-classification", self.name, device=self.device
        )

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            predictions = pipeline(texts, truncation=True, batch_size=len(texts))
            return [
                (prediction["label"].upper(), prediction["score"])
                for prediction in predictions
            ]

        return classify


@dataclass(frozen=True)
class SpacyLemmas:
    """Loads a trained spaCy model by name or path for context-aware lemmatization."""

    name: str = ENGLISH_LANGUAGE_MODEL

    def __call__(self) -> Model:
        import spacy

        nlp = spacy.load(self.name, exclude=["parser", "ner"])

        def lemmatize(texts: list[str]) -> list[list[str]]:
            return [
                [token.lemma_ for token in doc if token.is_alpha and not token.is_stop]
                for doc in nlp.pipe(texts)
            ]

        return lemmatize


def resolve_loader(model_spec: str) -> Loader:
    """Return the loader for ``onnx:FOLDER``, ``transformers[:NAME]`` or ``spacy[:NAME]``.

    Use ``python:MODULE:FUNCTION`` to specify a custom loader.
    """
    match model_spec.split(":", 1):
        case ["onnx", model_dir]:
            return OnnxSentiment(model_dir)
        case ["transformers", *args]:
            return TransformersSentiment(*args)
        case ["spacy", *args]:
            return SpacyLemmas(*args)
        case ["python", import_path]:
            return pkgutil.resolve_name(import_path)
    raise ValueError(
        f"{model_spec!r} names no model: expected onnx:, transformers, spacy or python:"
    )
