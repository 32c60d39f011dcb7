"""Numeric parsing and ratio calculations that avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    signum,
    when,
)

# Spark's casts also accept "NaN", "Infinity", "4d" and hexadecimal, so validate the format first.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Matches through the 19th significant digit if that digit or any later one is nonzero.
_EXCESS_DIGITS_PATTERN = r"\A( *+[+-]?+[0.]*+(?:\.?[0-9]){18}\.?)(?=[0.]*+[1-9])[0-9]"
_DECIMAL_TYPE = "decimal(38,24)"
_SMALLEST, _LARGEST = 1e-24, 1e13


def is_number(text: Column) -> Column:
    """Check for a decimal number with optional surrounding spaces, sign, point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def to_float(text: Column) -> Column:
    """Parse text as a finite double, or return null if invalid."""
    number = text.try_cast("double")
    return when(is_number(text) & (F.abs(number) < float("inf")), number)


def to_truncated_int(text: Column) -> Column:
    """Parse as int, truncating toward zero (``4.7`` becomes 4); null if invalid or out of range."""
    return _with_single_digit_fast_path(
        text, _to_decimal(text).cast("bigint").try_cast("int")
    )


def to_whole_int(text: Column) -> Column:
    """Parse a whole number (``4.0`` but not ``4.7``) as int; null if invalid or out of range."""
    number = _to_decimal(text)
    return _with_single_digit_fast_path(
        text, when(number % 1 == 0, number.cast("bigint").try_cast("int"))
    )


def to_stored_score(text: Column) -> Column:
    """Parse as ``decimal(5,4)``, rounding half away from zero.

    Returns null if the text is invalid or the rounded magnitude is 10 or more.
    """
    return _to_decimal(text).try_cast("decimal(5,4)")


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half to even to two places; null if ``total`` is 0."""
    total = nullif(total, lit(0))
    scaled = count * 10_000
    hundredths = _integer_divide(scaled, total)
    twice_remainder = scaled % total * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (hundredths % 2 == 1)
    )
    return (hundredths + round_up.cast("int")) / 100


def ratio_desc_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that put ratios of positive counts in exact descending order.

    Doubles cannot distinguish all ratios of counts above 2**26. The keys hold the integer part and
    36 decimal places from long division, enough to distinguish ratios of counts below 10**18.
    """
    keys = [_integer_divide(numerator, denominator)]
    dividend = numerator
    for _ in range(2):
        dividend = (dividend % denominator).cast("decimal(18,0)") * lit(10**18).cast(
            "decimal(19,0)"
        )
        keys.append(_integer_divide(dividend, denominator))
    return [key.desc() for key in keys]


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return call_function("div", numerator, denominator)


def _with_single_digit_fast_path(text: Column, fallback: Column) -> Column:
    """Cast single digits directly, skipping regex and decimal arithmetic for nearly all ratings."""
    return when(
        (octet_length(text) == 1) & text.between("0", "9"), text.cast("int")
    ).otherwise(fallback)


def _to_decimal(text: Column) -> Column:
    """Parse text as a decimal with scale 24.

    Extreme exponents are handled before the cast, which would otherwise expand them. Because the
    cast rounds, the first digit of any nonzero excess is replaced with 1, so the excess neither
    carries into the preceding digits nor rounds to zero.
    """
    capped_text = when(
        octet_length(text) > 18, regexp_replace(text, _EXCESS_DIGITS_PATTERN, r"$1\1")
    )
    as_double = text.try_cast("double")
    as_decimal = when(
        F.abs(as_double) < _SMALLEST,
        (signum(as_double) * _SMALLEST).cast(_DECIMAL_TYPE),
    ).when(
        F.abs(as_double) < _LARGEST, capped_text.otherwise(text).try_cast(_DECIMAL_TYPE)
    )
    return when(is_number(text), as_decimal)
