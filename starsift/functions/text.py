"""Whitespace handling, tokenization and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    size,
    transform,
    unhex,
    when,
)

# Code points with the Unicode White_Space property. By default, Spark's trim removes only U+0020.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ALPHANUMERIC_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_ALPHABETIC_TOKEN_PATTERN = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return coalesce(ltrim(text, lit(WHITESPACE_CHARS)) == "", lit(True))


def tokenize_alphanumeric(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens. Returns an empty array for null."""
    return regexp_extract_all(
        _lower_or_empty(text), lit(_ALPHANUMERIC_TOKEN_PATTERN), 0
    )


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens that contain only letters: ``"Can't use 4G"`` gives can, t, use."""
    return regexp_extract_all(_lower_or_empty(text), lit(_ALPHABETIC_TOKEN_PATTERN), 0)


def words_and_symbols(text: Column | str) -> Column:
    """Extract alphanumeric tokens, plus one token for each emoji or other symbol."""
    return regexp_extract_all(
        _lower_or_empty(text), lit(_ALPHANUMERIC_TOKEN_PATTERN + r"|\p{So}"), 0
    )


def tokenize_with_punctuation(text: Column | str) -> Column:
    """Extract alphanumeric tokens, plus one token for each remaining non-whitespace character."""
    return regexp_extract_all(
        _lower_or_empty(text),
        lit(_ALPHANUMERIC_TOKEN_PATTERN + r"|\P{IsWhite_Space}"),
        0,
    )


def ngrams(tokens: Column, n: int) -> Column:
    """Return all space-joined sequences of ``n`` consecutive tokens, in order.

    ``tokens`` is evaluated for each n-gram, so pass a column rather than an expensive expression.
    """
    if n == 1:
        return tokens
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
    return transform(
        start_tokens,
        lambda token, i: concat_ws(
            " ", token, *(tokens[i + offset] for offset in range(1, n))
        ),
    )


def term_length(term: Column | str) -> Column:
    """Count the words in a space-separated term."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1


def contains_phrase(text: Column, phrase: Column) -> Column:
    """Check whether text contains ``phrase`` delimited by spaces or string boundaries."""
    space = lit(" ")
    return concat(space, text, space).contains(concat(space, phrase, space))


def fingerprint(text: Column) -> Column:
    """Return a binary key of at most 32 bytes for equality comparisons. Preserves nulls."""
    digest = unhex(sha2(text, 256))
    return when(octet_length(text) < 32, text.cast("binary")).otherwise(digest)


def _lower_or_empty(text: Column | str) -> Column:
    return lower(coalesce(text, lit("")))
