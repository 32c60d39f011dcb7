"""Clean review text into lowercase lemmas, removing stop words, punctuation and numbers."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    nullif,
    size,
    when,
)

from starsift.functions.text import tokenize
from starsift.operators.lookup import MAX_INLINE_ENTRIES, WordLookup


class Cleaner(Protocol):
    """Text cleaning interface. See ``LexiconCleaner``, ``TaggerCleaner`` and ``ModelCleaner``."""

    def with_words(self, reviews: DataFrame, text: str) -> DataFrame:
        """Add ``words``, the cleaned words in text order; null only if the model failed to load."""


class LexiconCleaner:
    """Cleans text in the JVM using a lookup table of ``word``, ``lemma`` and ``is_stop``.

    Stop words are matched before lemmatization, and lemmas are not looked up again. Unknown words
    and those in the ``word`` column of ``keep_words`` are left unchanged.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        keep_words: DataFrame | None = None,
        inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        if keep_words is not None:
            lexicon = lexicon.join(keep_words, "word", "left_anti")
        # Stop words map to an empty string, which is removed after the lookup.
        replacement = when(col("is_stop"), "").otherwise(nullif("lemma", lit("")))
        entries = lexicon.select("word", replacement.alias("value")).filter(
            "value != word"
        )
        self._replacements = WordLookup(entries, inline_entries)

    def with_words(self, reviews: DataFrame, text: str) -> DataFrame:
        return self._replacements.apply(
            reviews,
            tokens_of(reviews, text),
            "words",
            each=lambda word, replacement: coalesce(replacement, word),
            then=lambda words: array_remove(words, ""),
        )


def mark_as_failed(reviews: DataFrame) -> DataFrame:
    """Set ``words`` to null on every row to signal that the cleaner's model failed to load."""
    return reviews.withColumn("words", lit(None).cast("array<string>"))


def tokens_column(text: str) -> str:
    """Return the name of the ``tokenize(text)`` column shared by sentiment and cleaning."""
    return f"_{text}_tokens"


def tokens_of(reviews: DataFrame, text: str) -> Column:
    """Return the precomputed tokens column if ``reviews`` has it, otherwise tokenize ``text``."""
    tokens_col = tokens_column(text)
    return col(tokens_col) if tokens_col in reviews.columns else tokenize(text)


def lemmatize_tokens(
    reviews: DataFrame, cleaner: Cleaner, text: str = "review"
) -> DataFrame:
    """Add ``words``: the lemmas of the text's tokens, excluding stop words."""
    return cleaner.with_words(reviews, text)


def clean_text(reviews: DataFrame, cleaner: Cleaner, text: str = "review") -> DataFrame:
    """Add ``words`` and ``clean_review``, which joins them with spaces; empty for blank text."""
    cleaned = lemmatize_tokens(reviews, cleaner, text)
    return cleaned.withColumn("clean_review", array_join("words", " "))


def filter_nonempty_text(cleaned: DataFrame) -> DataFrame:
    """Keep reviews that have at least one word after cleaning."""
    return cleaned.filter(size("words") > 0)
