"""Parse manually entered text without failing the job on malformed values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ltrim, when

# Missing-value placeholders found in manual data entry and spreadsheet exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Sentinel for a missing or unparseable number.
UNKNOWN = -1

# Stricter than Spark's cast, which accepts "3d" and "0x1p3" as numbers.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def present(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_missing(text: Column) -> Column:
    """Return whether the text is null or a missing-value token. A single space is not missing."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def integer(text: Column) -> Column:
    """Parse a decimal number, truncating toward zero; return null if invalid or outside int32."""
    # Fast path: nearly all values are plain digits and can skip the regex and the cast to double.
    is_digits = (text != "") & (ltrim(text, lit(string.digits)) == "")
    return when(is_digits, text.try_cast("int")).when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int")
    )


def fill_unknown(number: Column) -> Column:
    """Replace null with ``UNKNOWN`` (-1)."""
    return coalesce(number, lit(UNKNOWN))


def parse_code(text: Column) -> Column:
    """Parse an integer code, returning -1 if it is missing or unparseable."""
    return fill_unknown(integer(text))


def null_outside_domain(code: Column, domain: tuple[int, ...]) -> Column:
    """Return the code if it is in ``domain``, otherwise null."""
    return when(code.isin(*domain), code)


def format_for_report(value: Column) -> Column:
    """Cast a value to string for reporting, rendering null as ``(none)``."""
    return coalesce(value.cast("string"), lit("(none)"))
