"""Parse stored theme strings and classify theme mentions by star rating."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_except, coalesce, lit, split, transform, when

from starsift.functions.sentiment import NAN_TEXT
from starsift.functions.text import strip

# Placeholders stored when no rule matches and when the language model fails to load, respectively.
NO_THEME = "General/Other"
TAGGING_FAILED = "NLP_FAILED"
THEME_SEPARATOR = ", "

# Theme mention categories, based on the review's star rating.
DRIVER = "Driver"
NEUTRAL = "Neutral"
PAIN_POINT = "Pain Point"

PLACEHOLDERS = ("", NAN_TEXT, TAGGING_FAILED)


def is_high_rating(rating: Column) -> Column:
    """Check whether the rating is four stars or more."""
    return rating >= 4


def is_low_rating(rating: Column) -> Column:
    """Check whether the rating is two stars or fewer, including 0 for unparseable ratings."""
    return rating <= 2


def is_star_rating(rating: Column) -> Column:
    """Check whether the rating is in the app store's valid range of 1 to 5."""
    return rating.between(1, 5)


def theme_type(rating: Column) -> Column:
    """Map high ratings to ``Driver``, low ratings to ``Pain Point`` and the rest to ``Neutral``."""
    return (
        when(is_high_rating(rating), DRIVER)
        .when(is_low_rating(rating), PAIN_POINT)
        .otherwise(NEUTRAL)
    )


def theme_set(
    themes: Column, ignore: Sequence[str] = (*PLACEHOLDERS, NO_THEME)
) -> Column:
    """Split a stored theme string into distinct, trimmed themes, excluding those in ``ignore``.

    Returns an empty array for null.
    """
    theme_names = transform(split(coalesce(themes, lit("")), ","), strip)
    return array_except(theme_names, lit(list(ignore)))
