"""The programme's full history, updated incrementally from batches that may arrive out of order.

Each record type is aggregated independently. Call aggregates are stored both with and without the
calls that lack an area, and are joined to home districts only at read time. A refusal with no area
therefore takes effect as soon as the person's exam is merged.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, max_by, struct, zeroifnull

from screenreach.errors import InputError
from screenreach.incremental.merges import merge_socio
from screenreach.operators.calls import (
    CALL_YEAR_COLUMNS,
    identify_calls,
    logged_year_bounds,
    resolve_person_years,
    aggregate_calls,
)
from screenreach.operators.exams import (
    summaries_to_profiles,
    get_identified_exams,
    summarise_exams,
)
from screenreach.operators.history import History
from screenreach.operators.horizon import Horizon, get_latest_exam_year
from screenreach.operators.socio import fill_missing_codes
from screenreach.operators.triage import (
    assign_triage_reasons,
    prepare_list_entries,
    triage_entries,
)
from screenreach.session import materialise
from screenreach.settings import RULES, Rules
from screenreach.sources.folders import exists
from screenreach.sources.keyed_table import KeyedTable
from screenreach.sources.tables import read_table


@dataclass(frozen=True)
class RecordStore:
    """A directory of summary tables. Batches are numbered per record type and applied only once."""

    spark: SparkSession
    folder: str
    rules: Rules = RULES

    @property
    def _exams(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/exam_summaries", ("id",))

    @property
    def _calls(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/call_tallies", ("id", "call_year")
        )

    def merge_exams(self, exams: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw exams. Rows without an id can still advance the latest exam year."""
        if not self._exams.has_applied(batch_no):
            horizon = Horizon(get_latest_exam_year(exams)).including(
                Horizon(**self._exams.facts())
            )
            summaries = summarise_exams(get_identified_exams(exams, self.rules), ["id"])
            self._exams.merge(batch_no, summaries, "exam_summaries", asdict(horizon))

    def merge_socio(self, socio: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw socioeconomic statements."""
        merge_socio(socio, batch_no, self.folder)

    def merge_calls(self, calls: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw calls. Invalid calls can still extend the log's year range."""
        if not self._calls.has_applied(batch_no):
            year_bounds = (
                identify_calls(calls).agg(*logged_year_bounds(self.rules)).first()
            )
            horizon = Horizon(None, *year_bounds).including(
                Horizon(**self._calls.facts())
            )
            aggregates = aggregate_calls(calls, self.rules)
            self._calls.merge(batch_no, aggregates, "call_tallies", asdict(horizon))

    def merge_folder(self, data_dir: str, batch_no: int) -> None:
        """Merge whichever raw exams, socio and calls tables exist in a batch directory."""
        merges = {
            "exams": self.merge_exams,
            "socio": self.merge_socio,
            "calls": self.merge_calls,
        }
        found_kinds = [
            kind for kind in merges if exists(self.spark, f"{data_dir}/{kind}.parquet")
        ]
        if not found_kinds:
            raise InputError(
                f"{data_dir} holds none of these tables: {', '.join(merges)}."
            )
        for kind in found_kinds:
            merges[kind](read_table(self.spark, data_dir, kind), batch_no)

    def call_years(self) -> DataFrame:
        """Return one call outcome per person and year, based on the exams merged so far."""
        homes = summaries_to_profiles(self._exams.read()).select("id", "home")
        return resolve_person_years(self._calls.read(), homes).select(
            *CALL_YEAR_COLUMNS
        )

    def history(self) -> History:
        """Build the history used by the rules and model. Requires a merged batch of each type.

        Also includes each person's ``call_count`` and the ``last_area`` of their latest call year.
        """
        codes = KeyedTable(self.spark, f"{self.folder}/socio_codes", ("id",)).read()
        profiles = summaries_to_profiles(self._exams.read()).join(
            codes["id", "edu", "eco"], "id", "left"
        )
        call_history = (
            self.call_years()
            .groupBy("id")
            .agg(
                collect_list(struct("call_year", "state", "item")).alias("call_years"),
                F.sum("call_count").alias("call_count"),
                max_by("area", "call_year").alias("last_area"),
            )
        )
        horizon = Horizon(**self._exams.facts()).including(
            Horizon(**self._calls.facts())
        )
        people = materialise(
            fill_missing_codes(profiles).join(call_history, "id", "full")
        )
        return History(people, horizon, self.rules)

    def triage(self, invitees: DataFrame) -> DataFrame:
        """Assign each invitee a triage reason from stored history, with context for call staff."""
        reasons = assign_triage_reasons(self.history()).drop("call_years")
        return triage_entries(
            prepare_list_entries(invitees), reasons, self.rules
        ).select(
            *[
                "row_seq",
                "id",
                "district",
                "exam_count",
                "threshold",
                "recent_state",
                "reason",
            ],
            *["edu", "eco", zeroifnull("call_count").alias("call_count"), "last_area"],
        )
