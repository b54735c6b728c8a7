"""Incrementally update person profiles from a stream of exams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from screenreach.functions.rules import is_regular, regularity_threshold
from screenreach.operators.exams import (
    PROFILE_COLUMNS,
    summaries_to_profiles,
    clean_exams,
    summarise_exams,
)
from screenreach.operators.horizon import Horizon, year_literal
from screenreach.operators.socio import get_latest_codes, fill_missing_codes
from screenreach.sources.keyed_table import KeyedTable
from screenreach.streaming.job import TOTALS_IN_TABLES, StreamJob


class PersonProfiles(StreamJob):
    """Maintains ``profiles``: each person's screening profile and ``is_regular`` flag.

    A state table stores one fixed-size exam summary per id. Regularity depends on the latest exam
    year overall, so a batch that advances that year also updates anyone who is no longer regular.
    """

    @property
    def table(self) -> KeyedTable:
        """The output table of profiles."""
        return self._keyed("profiles", "id")

    def writer(self, exams: DataFrame, socio: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw exams and a static socioeconomic table."""
        self._require_unchanged(TOTALS_IN_TABLES, socio=socio)
        code_lookup = self._lookup("codes", lambda: get_latest_codes(socio))
        summary_table = self._keyed("summaries", "id")

        def summarise_batch(batch_df: DataFrame) -> DataFrame:
            # Keep the null-id group, because its exams can advance the latest year.
            return summarise_exams(clean_exams(batch_df, self.rules), ["id"])

        def upsert_batch(summary_df: DataFrame, batch_id: int) -> None:
            old_horizon = Horizon(**self.table.facts())
            new_horizon = old_horizon.including(
                Horizon(summary_df.agg(F.max("last_year")).first()[0])
            )
            year_span = year_literal(new_horizon.latest_year) - col("first_year")
            regular_flag = is_regular(
                col("exam_count"), regularity_threshold(year_span)
            )

            summary_table.merge(
                batch_id, summary_df.dropna(subset="id"), "exam_summaries"
            )
            people_df = summaries_to_profiles(summary_table.read(summary_df))
            people_df = people_df.join(code_lookup.read(summary_df), "id", "left")
            profiles_df = fill_missing_codes(people_df).select(
                "id", *PROFILE_COLUMNS, "first_year"
            )
            if new_horizon != old_horizon and self.table.exists():
                lapsed_df = (
                    self.table.read()
                    .filter(col("is_regular") != regular_flag)
                    .drop("is_regular")
                )
                profiles_df = profiles_df.unionByName(
                    lapsed_df.join(summary_df, "id", "left_anti")
                )
            metadata = {"latest_year": new_horizon.latest_year}
            self.table.upsert(
                batch_id, profiles_df.withColumn("is_regular", regular_flag), metadata
            )

        return self._each_summary(exams, summarise_batch, upsert_batch)
