"""Clean the call log and aggregate it to one outcome per person and year.

A call without an area is only valid if the person has a home district. To avoid a lookup per
call, each aggregate is computed twice, over all calls and over calls with an area (``noted_*``),
and one is selected after the join. A skewed id therefore reaches the profile join as a few
pre-aggregated rows instead of millions of calls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    struct,
    transform,
    when,
)

from screenreach.functions import fields
from screenreach.functions.text import is_missing, present
from screenreach.operators.joins import salted_join
from screenreach.settings import RULES, Rules

CLEAN_CALL_COLUMNS = ("row_seq", "id", "area", "item", "call_year", "state")
CALL_YEAR_COLUMNS = ("id", "call_year", "state", "item", "area", "call_count")


def identify_calls(calls: DataFrame) -> DataFrame:
    """Extract each call's ``id`` and ``area`` (null if missing), keeping the row as ``raw``."""
    return calls.select(
        "row_seq",
        present(col("id")).alias("id"),
        present(col("area")).alias("area"),
        struct("*").alias("raw"),
    )


def parse_calls(calls: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Identify each call and parse its ``item``, ``call_year`` and ``state`` (null if invalid)."""
    parsed_fields = struct(
        fields.call_item(col("raw.invite_items"), rules).alias("item"),
        fields.call_year(col("raw.trace_time"), rules).alias("call_year"),
        fields.call_state(col("raw.state")).alias("state"),
    )
    # Block predicate pushdown: with a plain projection, Spark would parse every field twice.
    return identify_calls(calls).select("*", inline(array(parsed_fields)))


def backfill_areas(calls: DataFrame, home_districts: DataFrame) -> DataFrame:
    """Fill missing areas with the person's home district and record the ``area_source``.

    Most calls have an area and bypass the join, so only the remainder is shuffled.
    """
    area, home = col("area"), col("home")
    needs_lookup = area.isNull() & col("id").isNotNull()
    joined_df = salted_join(
        calls.filter(needs_lookup), home_districts, "id", spread_by=["row_seq"]
    )
    source = (
        when(area.isNotNull(), "call").when(home.isNotNull(), "exam").otherwise("none")
    )
    return (
        calls.filter(~needs_lookup)
        .unionByName(joined_df, allowMissingColumns=True)
        .withColumns({"area": coalesce(area, home), "area_source": source})
    )


def validate_calls(
    calls: DataFrame, home_districts: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Parse and backfill raw calls, recording the first failed check in ``reject_reason``."""
    reject_reason = (
        when(col("state").isNull(), "bad_state")
        .when(col("item").isNull(), "other_item")
        .when(col("area").isNull(), "no_area")
        .when(col("call_year").isNull(), "bad_year")
    )
    backfilled_df = backfill_areas(parse_calls(calls, rules), home_districts)
    return backfilled_df.withColumn("reject_reason", reject_reason)


def get_accepted_calls(validated_df: DataFrame) -> DataFrame:
    """Return the parsed calls that passed validation."""
    return validated_df.filter(col("reject_reason").isNull()).select(
        *CLEAN_CALL_COLUMNS
    )


def get_rejected_calls(validated_df: DataFrame) -> DataFrame:
    """Return the raw calls that failed validation, with their ``reject_reason``."""
    return validated_df.filter(col("reject_reason").isNotNull()).select(
        "raw.*", "reject_reason"
    )


def is_usable_call() -> Column:
    """Check whether a parsed call belongs to the programme and has a valid state and year."""
    return (
        col("item").isNotNull()
        & col("state").isNotNull()
        & col("call_year").isNotNull()
    )


def build_max_aggregates(**metrics: Column) -> list[Column]:
    """Build each metric's maximum over all calls and, as ``noted_<name>``, those with an area."""
    has_area = col("area").isNotNull()
    metrics |= {
        f"noted_{name}": when(has_area, value) for name, value in metrics.items()
    }
    return [F.max(value).alias(name) for name, value in metrics.items()]


def _choose_aggregate(all_calls_agg: Column, with_area_agg: Column) -> Column:
    return when(col("home").isNotNull(), all_calls_agg).otherwise(with_area_agg)


def resolve_aggregates(tallies: DataFrame, *metrics: str) -> DataFrame:
    """Keep each metric's all-calls value if ``home`` is set, otherwise its ``noted_*`` value."""
    noted_cols = {name: f"noted_{name}" for name in metrics}
    resolved = {
        name: _choose_aggregate(col(name), col(noted_cols[name])) for name in metrics
    }
    return tallies.withColumns(resolved).drop(*noted_cols.values())


def logged_year_bounds(rules: Rules = RULES) -> list[Column]:
    """Build ``first_logged`` and ``last_logged`` year aggregates for parsed calls, valid or not."""
    year = fields.logged_year(col("raw.trace_time"), rules)
    return [F.min(year).alias("first_logged"), F.max(year).alias("last_logged")]


def aggregate_calls(calls: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Aggregate raw calls by person and year, with both all-calls and ``noted_*`` metrics."""
    last_call = struct("row_seq", "area")
    return (
        parse_calls(calls.filter(~is_missing(col("id"))), rules)
        .filter(is_usable_call())
        .groupBy("id", "call_year")
        .agg(
            *build_max_aggregates(
                state=col("state"), item=col("item"), last_call=last_call
            ),
            count("*").alias("call_count"),
            count("area").alias("noted_call_count"),
        )
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates by person and year: sum counts and take the maximum of the rest."""
    metrics = [name for name in tallies.columns if name not in ("id", "call_year")]
    aggs = [
        (F.sum if name.endswith("_count") else F.max)(name).alias(name)
        for name in metrics
    ]
    return tallies.groupBy("id", "call_year").agg(*aggs)


def resolve_person_years(tallies: DataFrame, people: DataFrame) -> DataFrame:
    """Resolve call aggregates to person-years, using ``people`` (one row per id, with ``home``).

    Each person-year takes the highest state, the highest item and the area of the last call,
    selected independently. Other columns of ``people`` are passed through.
    """
    return (
        resolve_aggregates(
            tallies.join(people, "id", "left"),
            "state",
            "item",
            "call_count",
            "last_call",
        )
        .filter(col("state").isNotNull())
        .withColumns(
            {
                "area": coalesce("last_call.area", "home"),
                "last_seq": col("last_call.row_seq"),
            }
        )
        .drop("last_call")
    )


def build_person_years(
    calls: DataFrame, people: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Build one outcome per person and year with a usable call, joined to ``people``."""
    return resolve_person_years(aggregate_calls(calls, rules), people)


def with_call_years(
    people: DataFrame, calls: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add yearly outcomes as a ``call_years`` array, including people who only appear in calls.

    The array has one small entry per distinct year, and a year has at most five characters, so
    its length is bounded regardless of call volume. Each row also gets the
    :func:`logged_year_bounds` of its calls; unusable or unidentified calls go under a null id.
    """
    is_valid = is_usable_call() & col("id").isNotNull()
    year_struct = struct("call_year", "state", "item", "noted_state", "noted_item")
    tallies = (
        parse_calls(calls, rules)
        .groupBy(*[when(is_valid, col(key)).alias(key) for key in ("id", "call_year")])
        .agg(
            *build_max_aggregates(state=col("state"), item=col("item")),
            *logged_year_bounds(rules),
        )
        .groupBy("id")
        .agg(
            collect_list(year_struct).alias("call_years"),
            F.min("first_logged").alias("first_logged"),
            F.max("last_logged").alias("last_logged"),
        )
    )

    def resolve_outcome(year: Column) -> Column:
        return struct(
            year["call_year"].alias("call_year"),
            _choose_aggregate(year["state"], year["noted_state"]).alias("state"),
            _choose_aggregate(year["item"], year["noted_item"]).alias("item"),
        )

    outcomes = F.filter(
        transform("call_years", resolve_outcome), lambda year: year["state"].isNotNull()
    )
    return people.join(tallies, "id", "full").withColumn("call_years", outcomes)
