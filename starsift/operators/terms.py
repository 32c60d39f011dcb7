"""Extraction of terms (n-grams of one to three words) from a review's ``words``.

Terms that are only counted are built row by row as the words are exploded. This stays within
whole-stage codegen and takes a third of the time of building an array of terms first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from starsift.functions.text import ngrams
from starsift.operators.scaling import compute_once

MAX_TERM_LENGTH = 3

# Sentinel term emitted once per review. Its frequency is the corpus size, which therefore needs
# no second pass over the texts and stays additive when counts are merged.
CORPUS_SIZE_TERM = ""


def drop_short_words(cleaned: DataFrame) -> DataFrame:
    """Remove single-character ``words`` so that n-grams skip over them."""
    long_words = F.filter("_all_words", lambda word: F.length(word) > 1)
    renamed = cleaned.withColumnRenamed("words", "_all_words")
    return compute_once(renamed, "words", long_words).drop("_all_words")


def extract_ngrams(cleaned: DataFrame, max_length: int = MAX_TERM_LENGTH) -> DataFrame:
    """Add ``terms``, an array of n-grams built from words of two or more characters."""
    return drop_short_words(cleaned).withColumn("terms", _all_terms(max_length))


def term_occurrences(
    reviews: DataFrame, *columns: str, max_length: int = MAX_TERM_LENGTH
) -> DataFrame:
    """Return one row with ``columns`` and ``term`` for each occurrence of a term."""
    exploded = reviews.select(
        *columns, "words", posexplode("words").alias("_at", "_start")
    )
    terms = explode(array(*_ngrams_at_position(max_length))).alias("term")
    return exploded.select(*columns, terms).filter("term IS NOT NULL")


def explode_terms(
    reviews: DataFrame, *columns: str, max_length: int = MAX_TERM_LENGTH
) -> DataFrame:
    """Return ``term_occurrences`` plus one ``CORPUS_SIZE_TERM`` row per review.

    ``is_first`` is true once per review and term, so counting it gives the document frequency
    without the extra shuffle of a distinct count. Only a review with duplicate words can have
    duplicate terms; its terms are built as an array and sorted to detect them.
    """
    has_duplicates = col("_repeats")
    pos = col("_at")
    sentinel = when(coalesce(pos, lit(0)) == 0, CORPUS_SIZE_TERM)
    differs_from_previous = get("_listed", pos - 1) != col("_start")
    return (
        _with_term_list(reviews, max_length)
        .select(
            *columns,
            has_duplicates,
            "_listed",
            posexplode_outer("_listed").alias("_at", "_start")
        )
        .withColumn("words", when(~has_duplicates, col("_listed")))
        .withColumn("is_first", coalesce(differs_from_previous, lit(True)))
        .withColumn("term", explode(array(sentinel, *_ngrams_at_position(max_length))))
        .filter("term IS NOT NULL")
        .select(*columns, "term", "is_first")
    )


def term_counts(
    reviews: DataFrame, *columns: str, max_length: int = MAX_TERM_LENGTH
) -> DataFrame:
    """Return ``columns``, ``term`` and ``term_count`` per review and term, without a shuffle.

    For reviews with duplicate words, terms are sorted and counted by run length.
    """
    with_terms = _with_term_list(reviews, max_length)
    run_starts = (
        "transform(_listed, (term, at) -> if(term <=> get(_listed, at - 1), -1, at))"
    )
    runs = compute_once(with_terms, "_runs", array_remove(expr(run_starts), -1))
    run_length = coalesce(get("_runs", col("_run") + 1), size("_listed")) - col("_at")
    return (
        runs.select("*", posexplode("_runs").alias("_run", "_at"))
        .withColumn("words", when(~col("_repeats"), col("_listed")))
        .withColumns(
            {"_start": get("_listed", "_at"), "term_count": run_length.cast("long")}
        )
        .withColumn("term", explode(array(*_ngrams_at_position(max_length))))
        .filter("term IS NOT NULL")
        .select(*columns, "term", "term_count")
    )


def _with_term_list(reviews: DataFrame, max_length: int) -> DataFrame:
    """Add ``_listed``: sorted terms if ``_repeats`` flags duplicate words, else just the words."""
    has_duplicates = size(array_distinct("words")) < size("words")
    sorted_terms = sort_array(_all_terms(max_length))
    term_list = when(col("_repeats"), sorted_terms).otherwise(col("words"))
    return compute_once(reviews, "_repeats", has_duplicates).withColumn(
        "_listed", term_list
    )


def _all_terms(max_length: int) -> Column:
    return concat(
        *(ngrams(col("words"), length) for length in range(1, max_length + 1))
    )


def _ngrams_at_position(max_length: int) -> list[Column]:
    """Build the n-grams starting with ``_start`` at index ``_at``; null past the last word."""
    terms = [col("_start")]
    for offset in range(1, max_length):
        terms.append(concat(terms[-1], lit(" "), get("words", col("_at") + offset)))
    return terms
