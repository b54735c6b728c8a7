"""Streaming jobs that process calls against a static exams table."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from screenreach.functions.rules import block_reason
from screenreach.functions.text import is_missing, present
from screenreach.operators.calls import (
    CALL_YEAR_COLUMNS,
    get_accepted_calls,
    build_max_aggregates,
    is_usable_call,
    logged_year_bounds,
    parse_calls,
    build_person_years,
    get_rejected_calls,
    validate_calls,
    resolve_aggregates,
)
from screenreach.operators.combiners import SEQUENCE
from screenreach.operators.exams import get_home_districts
from screenreach.operators.horizon import (
    Horizon,
    is_recent,
    get_latest_exam_year,
    year_literal,
)
from screenreach.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from screenreach.streaming.job import TOTALS_IN_TABLES, StreamJob, cached


class _CallJob(StreamJob):
    def _homes(self, exams: DataFrame, *settings: object) -> KeyedTable:
        addresses_df = exams.select("row_seq", "id", "address", "exam_date")
        self._require_unchanged(*settings, exams=addresses_df)
        return self._lookup("homes", lambda: get_home_districts(exams, self.rules))


class CallCleaning(_CallJob):
    """Appends valid calls to ``clean_calls`` and rejected ones, with a reason, to ``quarantine``."""

    def writer(self, calls: DataFrame, exams: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw calls."""
        district_lookup = self._homes(exams)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            districts_df = district_lookup.read(
                batch_df.filter(is_missing(col("area")))
            )
            with cached(
                validate_calls(batch_df, districts_df, self.rules)
            ) as validated_df:
                self._append(
                    batch_id,
                    clean_calls=get_accepted_calls(validated_df),
                    quarantine=get_rejected_calls(validated_df),
                )

        return self._each_batch(calls, process_batch)

    def clean_calls(self) -> DataFrame:
        """Return the valid calls processed so far, with typed columns."""
        return self._appended("clean_calls")

    def quarantined(self) -> DataFrame:
        """Return the calls rejected so far, with their raw values and ``reject_reason``."""
        return self._appended("quarantine")

    def ledger(self) -> DataFrame:
        """Return every processed call with either its typed values or its ``reject_reason``."""
        rejected_df = self.quarantined().select(
            "row_seq", present(col("id")).alias("id"), "reject_reason"
        )
        return self.clean_calls().unionByName(rejected_df, allowMissingColumns=True)


class CallYears(_CallJob):
    """Maintains ``call_years``, with one outcome per person and year.

    The output table is the only state. Each micro-batch merges its person-years into it.
    """

    @property
    def table(self) -> KeyedTable:
        """The output table of person-years."""
        return self._keyed("call_years", "id", "call_year")

    def writer(self, calls: DataFrame, exams: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw calls."""
        district_lookup = self._homes(exams, TOTALS_IN_TABLES)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            districts_df = district_lookup.read(
                batch_df.filter(is_missing(col("area")))
            )
            person_years_df = build_person_years(batch_df, districts_df, self.rules)
            updates_df = person_years_df.select(
                *CALL_YEAR_COLUMNS, col("last_seq").alias(SEQUENCE)
            )
            self.table.merge(batch_id, updates_df, "call_years")

        return self._each_batch(calls, merge_batch)


class DoNotCall(_CallJob):
    """Maintains ``do_not_call``: people whose highest recent call state is refused or unreachable.

    While the call log is shorter than the lookback window, every call counts as recent. The job
    therefore stores two maxima per person: over all calls and over the lookback window. A batch
    normally re-evaluates only the people it contains, but the batch that makes the log long
    enough for the window to apply re-evaluates everyone.
    """

    @property
    def table(self) -> KeyedTable:
        """The output table, with each blocked person's ``state`` and ``block_reason``."""
        return self._keyed("do_not_call", "id")

    def writer(self, calls: DataFrame, exams: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw calls."""
        district_lookup = self._homes(exams, TOTALS_IN_TABLES)
        initial_horizon = Horizon(get_latest_exam_year(exams))
        max_states_table = self._keyed("standings", "id")

        def is_lookback_active(horizon: Horizon) -> bool:
            return horizon.recent_from(self.rules.lookback_years) is not None

        def upsert_batch(summary_df: DataFrame, batch_id: int) -> None:
            old_horizon = initial_horizon.including(Horizon(**self.table.facts()))
            year_bounds = summary_df.agg(
                F.min("first_logged"), F.max("last_logged")
            ).first()
            new_horizon = old_horizon.including(Horizon(None, *year_bounds))
            max_states_table.merge(
                batch_id, self._standings(summary_df, district_lookup), "maxima"
            )
            people_df = max_states_table.read(
                summary_df
                if is_lookback_active(new_horizon) == is_lookback_active(old_horizon)
                else None
            )
            state = col("in_lookback" if is_lookback_active(new_horizon) else "ever")
            block_status_df = people_df.select(
                "id",
                state.alias("state"),
                block_reason(state, self.rules).alias("block_reason"),
            )
            with cached(block_status_df):
                self.table.upsert(
                    batch_id, self._list_changes(block_status_df), asdict(new_horizon)
                )

        return self._each_summary(
            calls, partial(self._highest_states, horizon=initial_horizon), upsert_batch
        )

    def _highest_states(self, calls: DataFrame, horizon: Horizon) -> DataFrame:
        """Aggregate max states and logged year bounds per id. Bounds include invalid calls."""
        lookback_start = year_literal(horizon.lookback_start(self.rules.lookback_years))
        valid_state = when(is_usable_call(), col("state"))
        recent_state = when(is_recent(col("call_year"), lookback_start), valid_state)
        return (
            parse_calls(calls, self.rules)
            .groupBy("id")
            .agg(
                *build_max_aggregates(ever=valid_state, in_lookback=recent_state),
                *logged_year_bounds(self.rules)
            )
        )

    def _standings(
        self, summary_df: DataFrame, district_lookup: KeyedTable
    ) -> DataFrame:
        """Resolve each person's max states.

        The home district is looked up only when a call with no area has the highest state.
        """
        people_df = summary_df.dropna(subset="id")
        unresolved_df = people_df.filter(
            "NOT (ever <=> noted_ever AND in_lookback <=> noted_in_lookback)"
        )
        people_df = people_df.join(district_lookup.read(unresolved_df), "id", "left")
        return resolve_aggregates(people_df, "ever", "in_lookback").select(
            "id", "ever", "in_lookback"
        )

    def _list_changes(self, block_status_df: DataFrame) -> DataFrame:
        """Return upserts for blocked people and tombstones for listed people now unblocked."""
        flagged_df = block_status_df.withColumn(
            TOMBSTONE_COLUMN, col("block_reason").isNull()
        )
        blocked_df = flagged_df.filter(~col(TOMBSTONE_COLUMN))
        if not self.table.exists():
            return blocked_df
        unblocked_df = self.table.read(flagged_df.filter(TOMBSTONE_COLUMN))
        return blocked_df.union(unblocked_df.withColumn(TOMBSTONE_COLUMN, lit(True)))
