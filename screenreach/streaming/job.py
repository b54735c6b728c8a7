"""Shared streaming job infrastructure: output directory, checkpointing and idempotent sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from screenreach.errors import SetupError
from screenreach.session import run_in_parallel
from screenreach.settings import RULES, Rules
from screenreach.sources.folders import exists, read_json, write_json_atomic
from screenreach.sources.keyed_table import KeyedTable
from screenreach.sources.tables import store_table

# Saved with a job's settings to reject checkpoints that keep running totals in Spark's state store.
TOTALS_IN_TABLES = "running totals in tables"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class StreamJob:
    """Base class that manages a streaming job's output directory and sinks."""

    spark: SparkSession
    output: str
    rules: Rules = RULES

    def _each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a checkpointed writer that calls ``handler`` with each micro-batch and its id."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.output}/_progress"
        )
        return writer.foreachBatch(handler)

    def _each_summary(
        self,
        stream_df: DataFrame,
        summarise: Callable[[DataFrame], DataFrame],
        handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Return a writer that calls ``handler`` with each micro-batch's summary, cached for reuse.

        Running totals have a row for every person ever seen, so ``handler`` merges the summary
        into a stored table and executors hold no state between batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(summarise(batch_df)) as summary_df:
                handler(summary_df, batch_id)

        return self._each_batch(stream_df, process_batch)

    def _lookup(self, name: str, build: Callable[[], DataFrame]) -> KeyedTable:
        """Return a static lookup table, written on the first run, that batches read by ``id``."""
        table = self._keyed(f"lookups/{name}", "id")
        if not table.exists():
            table.upsert(0, build())
        return table

    def _require_unchanged(self, *settings: object, **tables: DataFrame) -> None:
        """Fingerprint the settings and static tables, and reject a restart if they have changed."""
        checksums = [
            df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20)"))).first()[0]
            for df in tables.values()
        ]
        fingerprint = dict(zip(tables, map(str, checksums))) | {
            "settings": repr((self.rules, *settings))
        }
        fingerprint_path = f"{self.output}/_basis.json"
        if not exists(self.spark, fingerprint_path):
            write_json_atomic(self.spark, fingerprint_path, fingerprint)
        elif changed := dict(
            fingerprint.items() ^ read_json(self.spark, fingerprint_path).items()
        ):
            raise SetupError(
                f"The stream in {self.output} was started with other {', '.join(sorted(changed))}. "
                "Give it a new output folder, in which it will work off its whole inbox again."
            )

    def _keyed(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", keys)

    def _append(self, batch_id: int, **tables: DataFrame) -> None:
        """Write a batch to its own partition of each table. A replay overwrites that partition."""
        writes = [
            partial(store_table, df, f"{self.output}/{name}", f"batch={batch_id}")
            for name, df in tables.items()
        ]
        run_in_parallel(self.spark, *writes)

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/{name}").drop("batch")
