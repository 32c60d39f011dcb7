"""Tests for substring deduplication against a brute-force reference."""

import random

import pytest

from starsift.llm import queries
from starsift.llm.substring_dedup import factorize, remove_repeated_passages
from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import assert_matches_table_sql, documents, sha256, words

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, tokens in enumerate(map(words, texts)):
        removed = set()
        for start in range(len(tokens) - window + 1):
            if (ngram := b" ".join(tokens[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        results.append((doc_id, len(tokens), len(removed), kept_text.decode()))
    return results


def make_overlapping_texts(vocab_size: int, count: int) -> list[str]:
    """Generate texts from random words, runs of a single word, and slices of existing texts."""
    rng, texts = random.Random(vocab_size), [["0"]]
    for _ in range(count):
        text = []
        for _ in range(rng.randrange(6)):
            source, length = rng.choice([*texts, text]), rng.choice(
                [1, 7, 19, 20, 21, 45, 300]
            )
            start = rng.randrange(len(source) + 1)
            random_words = [str(rng.randrange(vocab_size)) for _ in range(length)]
            text += rng.choice(
                [
                    random_words,
                    random_words[:1] * length,
                    *[source[start : start + length]] * 3,
                ]
            )
        texts.append(text)
    return [" ".join(text) for text in rng.sample(texts, count)]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.substring_dedup(spark, data_dir)
    assert_matches_table_sql(result, queries.SUBSTRING_DEDUP_SQL, data_dir, "documents")


@pytest.mark.parametrize(
    "alphabet, window, anchor", [(2, 20, None), (50, 20, None), (3, 6, 1), (9, 3, 3)]
)
def test_overlapping_and_periodic_repeats_match_brute_force(
    spark, alphabet, window, anchor
):
    texts = make_overlapping_texts(alphabet, 150)
    docs = documents(spark, texts).repartition(5)
    result = remove_repeated_passages(docs, window=window, anchor_words=anchor)
    assert rows(result, *RESULT_COLUMNS) == reference_substring_dedup(texts, window)


def test_edge_case_texts_match_brute_force(odd_docs, odd_texts):
    assert rows(
        remove_repeated_passages(odd_docs), *RESULT_COLUMNS
    ) == reference_substring_dedup(odd_texts, 20)


def test_factorize_returns_longest_earlier_matches_and_allows_overlap():
    references = {1: "a b c", 2: "a b c d", 3: "c d e f", 9: "e f g"}
    blocks = [(doc_id, 0, words(text)) for doc_id, text in references.items()]
    factors = factorize(5, words("a b c d e f g"), range(5), blocks, window=3)
    assert list(factors) == [(0, 4, 2), (2, 6, 3), (4, 7, None)]


def test_duplicate_rows_do_not_self_match_and_spans_include_source_id(spark):
    texts = ["a b c d", "a b c d", "x a b c y", "x a b c y", "x a b"]
    docs = documents(spark, texts, ids=[-4, -4, 2**40, 2**40, None]).repartition(3)
    actual = rows(
        remove_repeated_passages(docs, window=3), "doc_id", "kept_text", "spans"
    )
    assert actual == [(-4, "a b c d", [])] * 2 + [(2**40, "x y", [(1, 4, -4)])] * 2


def test_distinct_texts_with_same_id_are_treated_as_separate_documents(spark):
    distinct = {
        (n // 4 - 3, text) for n, text in enumerate(make_overlapping_texts(50, 60))
    }
    ids, texts = zip(*sorted(distinct, key=lambda entry: (entry[0], sha256(entry[1]))))
    expected = [
        (ids[index], *result) for index, *result in reference_substring_dedup(texts, 20)
    ]
    docs = documents(spark, texts + texts[-2:], ids + ids[-2:]).repartition(3)
    actual = rows(remove_repeated_passages(docs))
    assert [row[:-1] for row in actual] == sorted(expected + expected[-2:])
    assert all(ids[0] <= span.source_id <= row[0] for row in actual for span in row[-1])


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    result = remove_repeated_passages(documents(spark, texts))
    assert rows(result, *RESULT_COLUMNS) == reference_substring_dedup(texts, 20)


def test_texts_are_shuffled_once(spark, data_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = queries.substring_dedup(spark, data_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("struct<doc_id:bigint,text:string>") == 1
