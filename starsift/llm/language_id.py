"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier over byte n-grams predicts each of its bits.
A text is assigned the language whose codeword is nearest under loss-weighted decoding (Escalera,
Pujol and Radeva, 2008): each bit contributes its logistic loss, weighted by that bit classifier's
accuracy on the language. The Hamming distance between codewords is large, so a few bit errors do
not change the prediction.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from starsift.llm import learning
from starsift.llm.learning import Features
from starsift.llm.texts import (
    sliced_udf,
    slice_by_size,
    text_or_empty,
    with_struct_fields,
)
from starsift.operators.scaling import top_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_EXCERPT_WORDS = (2, 5, 12)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_MIN_HADAMARD_ORDER = 16
# Digits and punctuation carry little language signal, so treat them as word separators.
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` (1 or -1) and ``reliability`` have one row per language and one column per bit.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities; the nearest codeword scores highest."""
        bit_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (bit_weights * (self.code == bit)).T
            for bit in (1, -1)
        )
        # Rescale: two codewords differ in about half of their bits, which all use the same evidence.
        distances /= (margins.shape[1] + 1) / 2
        similarities = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return similarities / similarities.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or a Hadamard code for many."""
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 2 ** max(num_languages - 1, 1)) >> row_indices
    else:
        order = max(_MIN_HADAMARD_ORDER, 2 ** (num_languages - 1).bit_length())
        bits = np.bitwise_count(np.arange(1, order) & row_indices)
    return np.where(bits & 1, 1, -1)


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 3000,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the bit classifiers on at most ``max_documents`` full texts, stratified by language.

    Training also uses short excerpts of those texts to improve accuracy on short documents. Rows
    with a null language or no letters are ignored; if no rows remain, the model has no languages.
    Sampling is based on a hash of the text, so duplicates count once and row order does not matter.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter(col("lang").isNotNull())
    examples = (
        _balanced_sample(labelled_df, max_documents, seed)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_generate_training_examples, seed),
            f"lang string, place int, excerpt long, features {learning.FEATURES_TYPE}",
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("lang", "place", "excerpt")])
    )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    features = learning.features_from_arrow(examples["features"])
    code = build_codewords(len(languages))
    weights = learning.fit_logistic(features, code[labels] > 0, seed, epochs=2)

    correct_counts = np.ones(code.shape)
    np.add.at(
        correct_counts,
        labels,
        learning.compute_margins(weights, features) * code[labels] > 0,
    )
    reliability = correct_counts / (np.bincount(labels)[:, None] + 2)
    return LanguageModel(languages.tolist(), code, reliability, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score_gap: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are
    broken by language name. Predictions use the full text and no other column. Text that is null
    or has no letters is labelled ``und`` with score 0 and flagged as ambiguous, as is every text if
    the model has no languages. All rows are preserved, and existing columns with these three names
    are overwritten.
    """
    fields = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}

    def predict(texts: pa.Array) -> pa.Array:
        # The last column represents "undetermined".
        probs = np.zeros((len(texts), len(model.languages) + 1))
        is_scorable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        if is_scorable.any():
            features = [
                _extract_ngram_features(_words(text))
                for text in texts.filter(is_scorable).to_pylist()
            ]
            probs[is_scorable, :-1] = model.probabilities(
                learning.compute_margins(model.weights, features)
            )
        best_indices = np.where(is_scorable, probs.argmax(axis=1), len(model.languages))
        scores = probs.max(axis=1)
        probs[np.arange(len(texts)), best_indices] = 0
        is_ambiguous = (scores - probs.max(axis=1) < min_score_gap) | ~is_scorable
        predictions = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores, is_ambiguous], list(fields)
        )

    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, sliced_udf(predict, result_type)(text_or_empty(text_col)), list(fields)
    )


def _balanced_sample(
    labelled_df: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    docs_per_lang = max(1, max_documents // max(len(counts), 1))
    fractions = create_map(
        *(
            lit(x)
            for lang, count in counts
            for x in (lang, learning.compute_sample_fraction(docs_per_lang, count))
        )
    ).cast("map<string, double>")
    sampled_df = labelled_df.withColumn("lot", learning.lot(seed, "text")).filter(
        (col("lot") < fractions[col("lang")]) & col("text").rlike(_LETTER_PATTERN)
    )
    sampled_df = sampled_df.dropDuplicates(["lang", "lot"])
    return top_rows(sampled_df, ["lang"], ["lot"], docs_per_lang, "place").select(
        "lang", "place", "text"
    )


def _generate_training_examples(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in slice_by_size(batch, pc.binary_length(batch["text"])):
            texts = [_words(text) for text in sub_batch["text"].to_pylist()]
            for length in (0, *_EXCERPT_WORDS):
                features = [
                    _extract_ngram_features(
                        _sample_excerpt(words, length or len(words), seed)
                    )
                    for words in texts
                ]
                yield pa.record_batch(
                    {
                        "lang": sub_batch["lang"],
                        "place": sub_batch["place"],
                        "excerpt": np.full(len(features), length),
                        "features": learning.features_to_arrow(features),
                    }
                )


def _sample_excerpt(words: list[bytes], length: int, seed: int) -> list[bytes]:
    start = random.Random(f"{seed} {length} {len(words)}").randrange(
        max(len(words) - length, 1)
    )
    return words[start : start + length]


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, _LETTER_PATTERN)


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()


def _extract_ngram_features(words: list[bytes]) -> Features:
    """Return hashed features for all byte n-grams of length 2 to 4, each packed into an integer."""
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    ngrams = [data]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length:])
    return learning.hash_features(np.concatenate(ngrams[1:]))
