"""Edge-case and property-based tests for column expressions."""

import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsift.functions import dates, numbers, sentiment, text, themes
from tests import plain_python
from tests.awkward_tables import ACCENT, NO_BREAK
from tests.helpers import collect_column, table

few_examples = settings(max_examples=5, deadline=None, database=None)
counts = st.integers(1, 10**12)


def evaluate(spark, function, values, data_type="string") -> list:
    inputs = table(spark, f"n int, value {data_type}", enumerate(values))
    return collect_column(
        inputs.withColumn("result", function(col("value"))), "result", by="n"
    )


CASES = {
    numbers.to_truncated_int: {
        "5": 5,
        " 4.7 ": 4,
        "-1.5": -1,
        "25e-1": 2,
        "4.9999999999999999999": 4,
        "2147483647.9": 2147483647,
        "1e-999999999": 0,
        "0e999": 0,
        **dict.fromkeys(
            ["2147483648", "3,5", "nan", "Infinity", "4d", "\t4", "4\n", "", None]
        ),
    },
    numbers.to_whole_int: {
        "4.0": 4,
        "9": 9,
        "1e1": 10,
        "4.7": None,
        "1e-30": None,
        "x": None,
    },
    numbers.to_float: {" -0.25": -0.25, "4e-05": 0.00004, "1e999": None, "NaN": None},
    numbers.to_stored_score: {
        "0.99996": Decimal("1"),
        "-0.00005": Decimal("-0.0001"),
        "9.99994": Decimal("9.9999"),
        **dict.fromkeys(["9.99995", "12.0", "1e999", "nan"]),
    },
    dates.leading_date: {
        **dict.fromkeys(["2024-1-5", f"{NO_BREAK}2024-01-05 junk"], date(2024, 1, 5)),
        **dict.fromkeys(
            ["2024-01-05T10:00:00", "2024-02-30", "0000-01-01", "2024", "", None]
        ),
    },
    dates.whole_text_date: {
        **dict.fromkeys([" 2024-1-5 ", "2024-01-05T23:59:59"], date(2024, 1, 5)),
        **dict.fromkeys(["2024-01-05 24:00:00", "2024-01-05 junk", "2024-01-05 10:00"]),
    },
    dates.strict_timestamp: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2024-3-10 02:30:00", "2023-02-29 00:00:00", "2024-03-10 02:30:00Z"]
        ),
    },
    text.tokenize: {
        "Can't use 4G, v2 or e-mail!": ["can", "t", "use", "or", "e", "mail"],
        f"cafe{ACCENT}s👍ΟΔΟΣ": ["cafe", "s", "οδος"],
        None: [],
    },
    text.words_and_symbols: {"Top👍👍 4G!": ["top", "👍", "👍", "4g"]},
    text.term_length: {"slow": 1, "ሰላም slow app": 3},
    themes.theme_set: {
        "B, A ,B,,nan,General/Other": ["B", "A"],
        "NLP_FAILED": [],
        None: [],
    },
    sentiment.is_labelled: {
        "UNCERTAIN": True,
        "FAILED": False,
        "nan": False,
        None: False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, setting, function, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected = CASES[function]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_whitespace_chars_match_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(text.WHITESPACE_CHARS) == regex.findall(r"\p{White_Space}", all_chars)


@few_examples
@given(st.lists(st.text(text.WHITESPACE_CHARS + "aé👍\0\x1c"), min_size=40))
def test_strip_and_is_blank_match_python_reference(spark, values):
    assert evaluate(spark, text.strip, values) == list(map(plain_python.strip, values))
    assert evaluate(spark, text.is_blank, values) == list(
        map(plain_python.is_blank, values)
    )


def test_ngrams_are_empty_for_fewer_than_n_words(spark):
    arrays = [[], ["a"], ["a", "b"], ["a", "b", "c", "d"]]
    actual = evaluate(
        spark, lambda words: text.ngrams(words, 3), arrays, "array<string>"
    )
    assert actual == [[], [], [], ["a b c", "b c d"]]


def test_is_answer_rejects_placeholder_nan_and_null_scores(spark):
    scores = [0.25, 0.5, float("nan"), None]
    assert evaluate(spark, sentiment.is_answer, scores, "double") == [
        True,
        False,
        False,
        False,
    ]


@few_examples
@given(st.lists(st.tuples(counts, counts).map(sorted), min_size=40))
def test_percentage_rounds_half_to_even(spark, pairs):
    pairs += [(1, 32), (3, 32), (1, 20_000), (0, 5)]
    actual = evaluate(
        spark, lambda p: numbers.percentage(p[0], p[1]), pairs, "array<bigint>"
    )
    assert actual == [
        float(round(Fraction(100 * count, total), 2)) for count, total in pairs
    ]


@few_examples
@given(st.lists(st.tuples(counts, counts), min_size=40))
def test_ratio_sort_is_exact_beyond_double_precision(spark, pairs):
    pairs += [(10**12 + offset + 1, 10**12 + offset) for offset in (2, 0, 1)]
    sort_keys = numbers.ratio_desc_sort_keys(col("a"), col("b"))
    actual = table(spark, "a bigint, b bigint", pairs).orderBy(*sort_keys).collect()
    assert [Fraction(*r) for r in actual] == sorted(
        (Fraction(*p) for p in pairs), reverse=True
    )
