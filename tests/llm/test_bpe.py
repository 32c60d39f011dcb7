"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import string
import sys
import unicodedata
from itertools import batched

import pytest
import regex
import tiktoken

from starsift.llm import bpe, queries
from tests.helpers import collect_column, get_physical_plan, rows, table
from tests.llm.corpora import documents, sha256

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(queries.RANK_FILE)


def reference_token_ids(
    ranks: dict[bytes, int], texts: list[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_round_trip(docs, texts: list[str | None], ranks: dict[bytes, int]) -> None:
    for result_df in (
        bpe.decode(bpe.encode(docs, ranks), ranks),
        bpe.round_trip(docs, ranks),
    ):
        actual = result_df.toArrow().sort_by("doc_id")
        assert actual["token_ids"].to_pylist() == reference_token_ids(ranks, texts)
        assert actual["decoded"].to_pylist() == [
            (text or "").encode() for text in texts
        ]


def test_query_matches_tiktoken(spark, data_dir, corpus, ranks):
    expected_ids = reference_token_ids(ranks, [row["text"] for row in corpus])
    assert rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            row["doc_id"],
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(row["text"]),
        )
        for row, token_ids in zip(corpus, expected_ids)
    ]


def test_edge_case_texts_match_tiktoken(odd_docs, odd_texts, ranks):
    assert_round_trip(odd_docs.coalesce(2), odd_texts, ranks)


def test_whitespace_apostrophes_and_long_words_match_tiktoken_across_batches(
    spark, ranks, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    rng = random.Random(0)
    fragments = [*"   \n\t\r\x0b\x1c\x85\u00a0 \u2003\u3000''stm1½éя日あ—![Z"]
    fragments += ["'ll", "'re", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=k))
        for k in (511, 512, 513, 20_000)
    ]
    texts += ["a" * 511, "a" * 513, " " * 700 + "x", "日本語" * 400, texts[0]]
    assert_round_trip(documents(spark, texts).coalesce(1), texts, ranks)


def test_merges_leftmost_lowest_rank_pair_first(spark):
    # "aba" has a lower rank than its sub-pairs, so a merge can create a higher-priority pair.
    ranks = SINGLE_BYTE_RANKS | {
        b"aba": 256,
        b"aa": 257,
        b"ab": 258,
        b"ba": 259,
        b"abab": 260,
    }
    rng = random.Random(0)
    texts = ["aaa", *("".join(rng.choices("ab", k=k)) for k in [*range(40), 600])]
    assert reference_token_ids(ranks, texts)[0] == [257, ord("a")]
    assert_round_trip(documents(spark, texts).coalesce(1), texts, ranks)


def test_vocabulary_word_is_one_token_even_if_unreachable_by_merges(spark):
    ranks = SINGLE_BYTE_RANKS | {b"bc": 256, b"abcd": 257}
    texts = ["abcd", "abcde", "abcd,abcd"]
    assert reference_token_ids(ranks, texts)[0] == [257]
    assert_round_trip(documents(spark, texts).coalesce(1), texts, ranks)


def test_splits_new_unicode_letters_and_numbers_like_tiktoken(spark, ranks):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    newly_assigned = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    texts = [
        "".join(f" {char}'s" for char in batch)
        for batch in batched(newly_assigned, 500)
    ]
    assert_round_trip(documents(spark, texts).coalesce(1), texts, ranks)


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(spark):
    token_ids = [None, [], [104, 105], [104, 999], [104, None], [0xC3]]
    encoded = table(
        spark, "doc_id bigint, token_ids array<int>", enumerate(token_ids)
    ).coalesce(1)
    decoded = collect_column(
        bpe.decode(encoded, SINGLE_BYTE_RANKS), "decoded", by="doc_id"
    )
    assert decoded == [b"", b"", b"hi", None, None, b"\xc3"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_empty_and_null_input(spark, texts):
    assert_round_trip(documents(spark, texts), texts, SINGLE_BYTE_RANKS)


def test_encode_and_decode_each_run_once_without_shuffle(odd_docs):
    decoded = bpe.decode(bpe.encode(odd_docs, SINGLE_BYTE_RANKS), SINGLE_BYTE_RANKS)
    plan = get_physical_plan(queries.compute_token_digests(decoded))
    assert plan.count("run(") == 2 and "Exchange" not in plan


def test_rejects_vocabulary_with_missing_bytes(no_docs):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(no_docs, {b"a": 0})
