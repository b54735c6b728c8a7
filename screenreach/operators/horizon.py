"""Dataset-wide reference years used by the rules."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from screenreach.functions import fields
from screenreach.settings import RULES, Rules


def year_literal(year: int | None) -> Column:
    """Return a year as a nullable integer literal."""
    return lit(year).cast("int")


def is_recent(call_year: Column, recent_from: Column) -> Column:
    """Check whether a year is in the lookback window. Always true if ``recent_from`` is null."""
    return recent_from.isNull() | (call_year >= recent_from)


@dataclass(frozen=True)
class Horizon:
    """The latest exam year, treated as the current year, and the call log's year range."""

    latest_year: int | None = None
    first_call_year: int | None = None
    last_call_year: int | None = None

    @property
    def log_years(self) -> int | None:
        """The number of years the call log spans, inclusive."""
        if self.first_call_year is None or self.last_call_year is None:
            return None
        return self.last_call_year - self.first_call_year + 1

    def including(self, other: "Horizon") -> "Horizon":
        """Return a horizon that covers both this one and ``other``."""

        def agg_non_null(agg_fn: Callable, *years: int | None) -> int | None:
            return agg_fn((year for year in years if year is not None), default=None)

        return Horizon(
            agg_non_null(max, self.latest_year, other.latest_year),
            agg_non_null(min, self.first_call_year, other.first_call_year),
            agg_non_null(max, self.last_call_year, other.last_call_year),
        )

    def lookback_start(self, lookback_years: int) -> int | None:
        """Return the first year of the lookback window ending at ``latest_year``."""
        return (
            None if self.latest_year is None else self.latest_year - lookback_years + 1
        )

    def recent_from(self, lookback_years: int) -> int | None:
        """Return the first recent call year, or None (no cutoff) if the call log is too short."""
        if self.log_years is None or self.log_years < lookback_years:
            return None
        return self.lookback_start(lookback_years)


def get_latest_exam_year(exams: DataFrame) -> int | None:
    """Return the latest parseable year across all raw exams."""
    return exams.agg(F.max(fields.leading_year(col("exam_date")))).first()[0]


def find_horizon(exams: DataFrame, calls: DataFrame, rules: Rules = RULES) -> Horizon:
    """Compute the horizon over all raw rows in one job that reads one column of each table."""
    years = exams.select(
        fields.leading_year(col("exam_date")).alias("exam_year")
    ).unionByName(
        calls.select(fields.logged_year(col("trace_time"), rules).alias("call_year")),
        allowMissingColumns=True,
    )
    return Horizon(
        *years.agg(F.max("exam_year"), F.min("call_year"), F.max("call_year")).first()
    )
