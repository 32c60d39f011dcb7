"""Tests for language identification, measured by accuracy on held-out texts."""

import random
import string
import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, desc, lit, when

from starsift.llm import queries
from starsift.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from starsift.sources.tables import read_records
from tests.helpers import collect_column, rows, table
from tests.llm.corpora import documents, save_tables


@pytest.fixture(scope="module")
def predictions(spark, data_dir) -> list[tuple]:
    return rows(queries.language_id(spark, data_dir))


@pytest.fixture(scope="module")
def model(spark, data_dir) -> LanguageModel:
    return fit_language_model(
        read_records(spark, data_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_predicts_language_of_held_out_documents(predictions, corpus):
    is_correct = []
    for (doc_id, held_out, language, score, _), row in zip(
        predictions, corpus, strict=True
    ):
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        )
        is_correct += [language == row["lang"]] * held_out
    assert len(is_correct) > 200 and mean(is_correct) >= 0.99


def test_predictions_ignore_held_out_labels_and_row_order(
    spark, data_dir, tmp_path, predictions
):
    masked_lang = when(crc32(col("doc_id").cast("string")) % 3 == 1, "xx").otherwise(
        col("lang")
    )
    docs = read_records(spark, data_dir, "documents").orderBy(desc("doc_id"))
    folder = save_tables(
        tmp_path, documents=docs.withColumn("lang", masked_lang).drop("source")
    )
    actual = rows(queries.language_id(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in predictions]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in predictions])


def test_identifies_short_texts_and_flags_mixed_languages_more_often(
    spark, model, corpus
):
    held_out = [row for row in corpus if row["doc_id"] % 2]
    excerpts = [" ".join(row["text"].split()[-8:]) for row in held_out]
    monolingual_df = identify_languages(documents(spark, excerpts), model)
    predicted = collect_column(monolingual_df, "lang_pred", by="doc_id")
    assert (
        mean(language == row["lang"] for language, row in zip(predicted, held_out))
        >= 0.95
    )
    pair_starts = [
        n
        for n in range(len(held_out) - 1)
        if held_out[n]["lang"] != held_out[n + 1]["lang"]
    ]
    mixed_texts = [" ".join(excerpts[n : n + 2]) for n in pair_starts]
    mixed_df = identify_languages(documents(spark, mixed_texts), model)
    ambiguity_rates = [
        mean(collect_column(df, "ambiguous", by="doc_id"))
        for df in (monolingual_df, mixed_df)
    ]
    assert ambiguity_rates[0] < 0.05 < 0.15 < ambiguity_rates[1]


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (3, 2), (4, 4), (5, 8), (6, 8), (40, 32)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[~np.eye(languages, dtype=bool)].min() >= distance


def test_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    model = LanguageModel(
        list("abcd"), codewords, np.ones(codewords.shape), np.empty(0)
    )
    single_bit_errors = 3.0 * codewords[2] * (1 - 2 * np.eye(7))
    assert model.probabilities(single_bit_errors).argmax(axis=1).tolist() == [2] * 7

    equidistant = codewords[[0]].astype(float)
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    equidistant[0, flipped_bits] *= -1
    assert model.probabilities(equidistant)[0, 0] == pytest.approx(
        model.probabilities(equidistant)[0, 1]
    )
    model.reliability[0, flipped_bits] = 0.5
    assert (
        model.probabilities(equidistant)[0, 0] > model.probabilities(equidistant)[0, 1]
    )


def test_learns_many_imbalanced_languages_from_bounded_sample(spark):
    rng = random.Random(0)
    # Synthetic languages, each with its own syllables.
    syllables = [
        ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(12)]
        for _ in range(9)
    ]

    def make_text(language: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables[language], k=3)) for _ in range(30)
        )

    labels = [0] * 900 + list(range(1, 8)) * 20 + [8] * 4
    train_df = table(
        spark, "lang string, text string", [(str(n), make_text(n)) for n in labels]
    )
    model = fit_language_model(train_df, max_documents=90)
    result_df = identify_languages(
        documents(spark, [make_text(n) for n in range(9)]), model
    )
    assert collect_column(result_df, "lang_pred", by="doc_id") == [
        str(n) for n in range(9)
    ]


def test_texts_without_letters_are_undetermined(odd_docs, odd_texts, model):
    duplicated_df = identify_languages(odd_docs.union(odd_docs), model)
    actual = rows(duplicated_df, "doc_id", "lang_pred", "score")
    assert [row[:2] for row in actual[::2]] == [row[:2] for row in actual[1::2]]
    for (_, language, score), text in zip(actual[::2], odd_texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_handles_models_with_zero_or_one_language(spark, odd_docs, no_docs):
    docs = documents(spark, ["hello"])
    columns = ("lang_pred", "score", "ambiguous")
    empty_model = fit_language_model(odd_docs)
    assert rows(identify_languages(docs, empty_model), *columns) == [("und", 0, True)]
    english_model = fit_language_model(docs.withColumn("lang", lit("en")))
    assert rows(identify_languages(docs, english_model), *columns) == [("en", 1, False)]
    assert identify_languages(no_docs, fit_language_model(no_docs)).isEmpty()
