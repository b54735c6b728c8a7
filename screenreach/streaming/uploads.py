"""Ingest uploaded CSV files as they arrive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from screenreach.sources.layouts import KINDS
from screenreach.sources.uploads import (
    inspect_uploads,
    extract_invitee_cells,
    extract_upload_records,
)
from screenreach.streaming.job import StreamJob, cached


class UploadIntake(StreamJob):
    """Loads valid files into one table per kind and writes invalid files intact to ``quarantine``.

    Every file is also logged in ``receipts``, because a valid file may contain no records.
    """

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream with ``upload_id``, ``kind`` and ``body`` columns."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(inspect_uploads(batch_df)) as inspected_df:
                invalid_df = inspected_df.filter(col("status") != "ok")
                self._append(
                    batch_id,
                    **{kind: self._records(inspected_df, kind) for kind in KINDS},
                    quarantine=invalid_df.select(*batch_df.columns, "status"),
                    receipts=inspected_df.select("upload_id", "kind", "status"),
                )

        return self._each_batch(uploads, process_batch)

    def _records(self, inspected_df: DataFrame, kind: str) -> DataFrame:
        if kind == "invitees":
            return extract_invitee_cells(inspected_df, self.rules)
        return extract_upload_records(inspected_df, kind)

    def loaded(self, kind: str) -> DataFrame:
        """Return the records loaded for ``kind``. Invitation lists have one row per cell."""
        return self._appended(kind)

    def quarantined(self) -> DataFrame:
        """Return the files that failed validation, with their ``status``."""
        return self._appended("quarantine")

    def summary(self) -> DataFrame:
        """Count the files received and the records in the loaded tables, by kind and status."""
        status = col("status")
        kind = when(status == "unknown_kind", "(unknown)").otherwise(col("kind"))
        dfs = [self._appended("receipts").select(kind, status, lit(True))]
        for name in KINDS:
            records_df = self.loaded(name)
            if name == "invitees":
                records_df = records_df.filter(col("column_no") == 1)
            dfs.append(records_df.select(lit(name), lit("ok"), lit(False)))
        is_file = col("is_file")
        return (
            reduce(DataFrame.union, dfs)
            .toDF("kind", "status", "is_file")
            .groupBy("kind", "status")
            .agg(
                count_if(is_file).alias("file_count"),
                count_if(~is_file).alias("record_count"),
            )
        )
