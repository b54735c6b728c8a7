"""Parse individual fields of the exam records and call log into typed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from screenreach.functions.text import UNKNOWN, parse_code, integer, is_missing
from screenreach.settings import RULES, Rules

# Source data uses the Republic of China (ROC) calendar: ROC year = Gregorian year - offset.
ROC_YEAR_OFFSET = 1911


def district(address: Column, rules: Rules = RULES) -> Column:
    """Extract the district from an address within the city; return null otherwise."""
    # The "d" (UNIX_LINES) flag makes line feed the only line terminator.
    return get(regexp_extract_all(address, lit(f"(?d){rules.district_pattern}"), 1), 0)


def leading_year(date: Column) -> Column:
    """Parse the year from a date's first three characters. Years below 100 must be zero-padded."""
    return integer(substring(date, 1, 3))


def valid_year_or_null(year: Column, rules: Rules = RULES) -> Column:
    """Null out years outside the plausible range, treating them as data entry errors."""
    return when(year.between(*rules.plausible_years), year)


def year_status(year: Column) -> Column:
    """Label a :func:`valid_year_or_null` result as plausible or implausible for reporting."""
    return (
        when(year.isNull(), "implausible year")
        .otherwise("plausible")
        .alias("year_status")
    )


def to_roc_year(date: Column) -> Column:
    """Return the ROC year of a Gregorian date."""
    return F.year(date) - ROC_YEAR_OFFSET


def date_number(date: Column) -> Column:
    """Convert a date to a sortable YYYMMDD integer. Unparseable dates become -1 and sort first."""
    return parse_code(replace(replace(date, lit("/")), lit("-")))


def _null_if_year_out_of_range(year: Column, rules: Rules) -> Column:
    # Unlike CASE WHEN, this references the year expression once, so it is parsed only once.
    sentinel = lit(rules.min_call_year - 1)
    return nullif(greatest(year, sentinel), sentinel)


def call_year(trace_time: Column, rules: Rules = RULES) -> Column:
    """Parse the call year from a full date or bare year; return null below ``min_call_year``."""
    digits = when(length(trace_time) > 5, substring(trace_time, 1, 3)).otherwise(
        trace_time
    )
    return _null_if_year_out_of_range(integer(digits), rules)


def logged_year(trace_time: Column, rules: Rules = RULES) -> Column:
    """Parse the year that a raw call, valid or not, contributes to the log's year range."""
    return _null_if_year_out_of_range(leading_year(trace_time), rules)


def call_item(invite_items: Column, rules: Rules = RULES) -> Column:
    """Extract this programme's item from the offered screenings, preferring the repeat item."""
    return when(invite_items.contains(str(rules.repeat_item)), rules.repeat_item).when(
        invite_items.contains(str(rules.first_item)), rules.first_item
    )


def call_state(state: Column) -> Column:
    """Parse a call's outcome code, returning -1 if missing and null if unparseable."""
    return when(is_missing(state), UNKNOWN).otherwise(integer(state))
