"""Rule-based triage of the invitation list.

Every rule except the first-screening flag depends only on the person. Rules are therefore
evaluated once per person and joined to the list once, even if it contains duplicate ids.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, count, lit, struct, when

from screenreach.functions.rules import (
    block_reason,
    is_first_time,
    is_regular,
    regularity_threshold,
)
from screenreach.functions.text import is_missing, present
from screenreach.operators.history import History
from screenreach.operators.horizon import is_recent, year_literal
from screenreach.operators.joins import Lookup, salted_join
from screenreach.operators.training import get_training_districts
from screenreach.session import materialise
from screenreach.settings import RULES, Rules


def with_threshold(profiles: DataFrame, latest_year: int | None) -> DataFrame:
    """Add ``span`` (years since the first exam) and ``threshold`` (exams expected in that time)."""
    span = year_literal(latest_year) - col("first_year")
    return profiles.withColumns({"span": span, "threshold": regularity_threshold(span)})


def recent_state(recent_from: Column) -> Column:
    """Return the highest state (not the latest) among a person's recent ``call_years``."""
    recent_years = F.filter(
        "call_years", lambda year: is_recent(year["call_year"], recent_from)
    )
    return array_max(recent_years["state"])


def attendance_reason() -> Column:
    """Return the triage reason from a profile and its threshold, or null if it depends on calls."""
    return (
        when(col("first_year").isNull(), "no_history")
        .when(col("district").isNull(), "no_address")
        .when(is_regular(col("exam_count"), col("threshold")), "regular")
    )


def person_reason(state: Column, rules: Rules = RULES) -> Column:
    """Return the first matching rule for a person with the given recent state, else ``scored``."""
    district_reason = when(col("seen"), "scored").otherwise("unseen_district")
    return coalesce(attendance_reason(), block_reason(state, rules), district_reason)


def is_scoring_candidate(reason: Column) -> Column:
    """Check whether a person passed every rule before the district check."""
    return reason.isin("scored", "unseen_district")


def assign_triage_reasons(
    history: History, vocabulary: Lookup | None = None
) -> DataFrame:
    """Add ``threshold``, ``recent_state``, ``seen`` and ``reason`` to each person in the history.

    A district is ``seen`` if the history has training rows for it. To score with a model, pass
    that model's ``vocabulary`` instead; its other columns are then added too.
    """
    rules, horizon = history.rules, history.horizon
    if vocabulary is None:
        districts = materialise(get_training_districts(history.training_rows()))
        vocabulary = Lookup.measure(districts, "district")
    district_lookup = replace(
        vocabulary, table=vocabulary.table.withColumn("seen", lit(True))
    )
    people = with_threshold(history.people, horizon.latest_year).withColumn(
        "recent_state",
        recent_state(year_literal(horizon.recent_from(rules.lookback_years))),
    )
    return (
        district_lookup.attach(people, spread_by=["id"])
        .fillna(False, "seen")
        .withColumn("reason", person_reason(col("recent_state"), rules))
    )


def prepare_list_entries(invitees: DataFrame) -> DataFrame:
    """Select the columns needed for triage, keeping the original row as the ``entry`` struct."""
    return invitees.select("row_seq", "id", "first_flag", struct("*").alias("entry"))


def triage_entries(
    entries: DataFrame, decisions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Join each entry to its person's triage decision. A first-screening flag takes precedence."""
    cleaned_df = entries.withColumn("id", present(col("id")))
    reason = when(is_first_time(col("first_flag"), rules), "first_time").otherwise(
        coalesce("reason", lit("no_history"))
    )
    joined_df = salted_join(cleaned_df, decisions, "id", spread_by=["row_seq"])
    return joined_df.withColumn("reason", reason)


def get_returning_entries(invitees: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the list entries that have an ``id`` and are not flagged as a first screening."""
    return invitees.filter(
        ~is_first_time(col("first_flag"), rules) & ~is_missing(col("id"))
    )


def get_returning_people(invitees: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per person in :func:`get_returning_entries`, with a count of ``entries``."""
    return (
        get_returning_entries(invitees, rules)
        .groupBy("id")
        .agg(count("*").alias("entries"))
    )


def get_scoring_candidates(
    history: History, invitees: DataFrame, vocabulary: Lookup | None = None
) -> DataFrame:
    """Return the triage decisions for returning invitees who match no exam or call rule.

    Each person appears once and is eligible for scoring if their district is ``seen``.
    """
    candidates = assign_triage_reasons(history, vocabulary).filter(
        is_scoring_candidate(col("reason"))
    )
    return candidates.join(get_returning_people(invitees, history.rules), "id")
