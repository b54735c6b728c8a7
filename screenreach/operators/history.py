"""Build the per-person history in a single pass over each raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from screenreach.operators.calls import with_call_years
from screenreach.operators.exams import (
    PROFILE_COLUMNS,
    summaries_to_profiles,
    clean_exams,
    summarise_exams,
)
from screenreach.operators.horizon import Horizon
from screenreach.operators.socio import with_socio_codes
from screenreach.operators.training import training_rows
from screenreach.scratch import store
from screenreach.settings import RULES, Rules

PERSON_COLUMNS = ("id", *PROFILE_COLUMNS, "first_year", "last_year", "call_years")


@dataclass(frozen=True)
class History:
    """Materialised profiles and yearly outcomes, one row per person with an exam or a call.

    Training rows, the district vocabulary and the triage rules all read this table instead of
    the raw records, which avoids repeating the join between exams and calls.
    """

    people: DataFrame
    horizon: Horizon
    rules: Rules

    @classmethod
    def of(cls, summaries: DataFrame, rules: Rules = RULES) -> "History":
        """Create a history from the materialised output of :func:`summarise_records`."""
        year_bounds = summaries.agg(
            F.max("last_year"), F.min("first_logged"), F.max("last_logged")
        ).first()
        return cls(
            summaries.dropna(subset="id").select(*PERSON_COLUMNS),
            Horizon(*year_bounds),
            rules,
        )

    def training_rows(self) -> DataFrame:
        """Return the labelled person-years used to train the model."""
        return training_rows(self.people.select("*", inline("call_years")), self.rules)


def summarise_records(
    exams: DataFrame,
    calls: DataFrame,
    socio: DataFrame | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Aggregate the raw tables to one row per person.

    Records not attributed to a person are kept in null-id rows, as they count toward the horizon.
    """
    profiles = with_socio_codes(
        summaries_to_profiles(summarise_exams(clean_exams(exams, rules), ["id"])), socio
    )
    people = with_call_years(profiles, calls, rules)
    return people.select(*PERSON_COLUMNS, "first_logged", "last_logged")


def build_history(
    exams: DataFrame,
    calls: DataFrame,
    socio: DataFrame | None = None,
    rules: Rules = RULES,
) -> History:
    """Build the history from the raw tables. Only the model needs ``socio``; the rules do not."""
    return History.of(store(summarise_records(exams, calls, socio, rules)), rules)
