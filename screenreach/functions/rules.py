"""The programme's business rules as column expressions over a person, call or list entry."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, when

from screenreach.settings import RULES, Rules

ANSWERS = ("receptive", "unreceptive", "refused", "unreachable", "unknown")

# Triage reasons that determine the route without model scoring.
REASONS_BY_ROUTE = {
    "first_time": ("first_time",),
    "sms": ("regular", "refused"),
    "unreachable": ("unreachable",),
    "unprocessable": ("no_history", "no_address", "unseen_district"),
}

# Triage reasons by office workload category. Scored invitees are called regardless of score.
REASONS_BY_WORKLOAD = {
    "call": ("first_time", "scored"),
    "sms": REASONS_BY_ROUTE["sms"],
    "unreachable": REASONS_BY_ROUTE["unreachable"],
    "unprocessable": REASONS_BY_ROUTE["unprocessable"],
}

ROUTES_BY_CHANNEL = {
    "call": ("first_time", "high_potential", "low_potential"),
    "sms": ("sms",),
    "none": ("unreachable", "unprocessable"),
}


def _map_to_group(value: Column, groups: Mapping[str | int, tuple]) -> Column:
    return coalesce(
        *[when(value.isin(*members), name) for name, members in groups.items()]
    )


def regularity_threshold(span: Column) -> Column:
    """Return the expected count of biennial exams ``span`` years after a person's first exam."""
    return floor((span - 1) / 2).cast("int")


def is_regular(exam_count: Column, threshold: Column) -> Column:
    """Return whether the exam count meets the threshold, or false if either is null."""
    return coalesce(exam_count >= threshold, lit(False))


def is_first_time(first_flag: Column, rules: Rules = RULES) -> Column:
    """Return whether a list entry's flag exactly matches the first-screening flag (null-safe)."""
    return first_flag.eqNullSafe(rules.first_time_flag)


def block_reason(state: Column, rules: Rules = RULES) -> Column:
    """Map a call state to its do-not-call reason: ``unreachable``, ``refused``, or null if none."""
    return _map_to_group(
        state,
        {"unreachable": rules.unreachable_states, "refused": rules.refused_states},
    )


def answer(state: Column, rules: Rules = RULES) -> Column:
    """Map a call state to one of the five ``ANSWERS`` categories."""
    states_by_answer = {
        "receptive": rules.receptive_states,
        "unreceptive": rules.unreceptive_states,
        "refused": rules.refused_states,
        "unreachable": rules.unreachable_states,
    }
    return coalesce(_map_to_group(state, states_by_answer), lit("unknown"))


def label(state: Column, rules: Rules = RULES) -> Column:
    """Map a call state to a training label: 1 if receptive, 0 if unreceptive, otherwise null."""
    return _map_to_group(
        state, {1: rules.receptive_states, 0: rules.unreceptive_states}
    )


def is_high_potential(prob: Column, rules: Rules = RULES) -> Column:
    """Whether a probability lies strictly above the programme's cut."""
    return prob > rules.high_potential_cut


def derive_route(reason: Column, prob: Column, rules: Rules = RULES) -> Column:
    """Derive an entry's route from its triage reason, falling back to its model score."""
    by_score = when(is_high_potential(prob, rules), "high_potential").otherwise(
        "low_potential"
    )
    return coalesce(_map_to_group(reason, REASONS_BY_ROUTE), by_score)


def derive_workload(reason: Column) -> Column:
    """Map a triage reason to its workload category."""
    return _map_to_group(reason, REASONS_BY_WORKLOAD)


def derive_channel(route_name: Column) -> Column:
    """Map a route to its contact channel: ``call``, ``sms`` or ``none``."""
    return _map_to_group(route_name, ROUTES_BY_CHANNEL)
