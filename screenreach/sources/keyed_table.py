"""A merge-on-read Parquet table with one row per key, updated by batch upserts."""

import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from screenreach.errors import InputError, SetupError
from screenreach.operators.combiners import COMBINERS, SEQUENCE
from screenreach.operators.joins import filter_by_batch_keys
from screenreach.session import get_shuffle_partitions
from screenreach.sources.folders import (
    exists,
    list_matching_names,
    read_json,
    write_json_atomic,
)

# Optional boolean column in an update; true marks the key as deleted.
TOMBSTONE_COLUMN = "_removed"

# Maximum fraction of the buckets that one batch compacts.
COMPACTION_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table, hash-bucketed by its first key, with a snapshot and deltas per bucket.

    An update writes only the changed rows to a new folder, then commits a manifest that lists each
    bucket's active folders. Readers use the latest manifest, so an interrupted write leaves the
    previous version readable, and no batch is applied twice. A batch reads only the buckets that
    it affects, and compacts some of those with ``max_updates`` deltas into a new snapshot. The
    bucket count is the first writer's shuffle partition count. Files are never deleted: folders
    missing from the latest manifest are left to the storage retention policy.

    A merged batch is stored as is, and combined with earlier rows for the same keys on read or
    compaction. The manifest records the combiner, so every reader gets one current row per key.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    max_updates: int = 16

    def _note(self, version: int) -> str:
        return f"{self.folder}/_commits/{version}.json"

    def _head(self) -> dict:
        """Return the latest manifest, or an empty one if nothing has been committed.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._note(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if (
            latest_version := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            return read_json(self.spark, self._note(latest_version))
        buckets = [[] for _ in range(get_shuffle_partitions(self.spark))]
        return {"version": 0, "applied": [], "buckets": buckets, "facts": {}}

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return exists(self.spark, self._note(1))

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the given batch has been applied."""
        return any(first <= batch_id <= last for first, last in self._head()["applied"])

    def facts(self) -> dict:
        """Return the table-level metadata committed with the latest update."""
        return self._head()["facts"]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        manifest = self._head()
        if not manifest["version"]:
            raise InputError(f"No batch has been applied to {self.folder} yet.")
        bucket_ids = (
            range(len(manifest["buckets"]))
            if keys_df is None
            else self._touched(manifest, keys_df)
        )
        return self._current(manifest, bucket_ids, keys_df).drop(
            TOMBSTONE_COLUMN, "_version", SEQUENCE
        )

    def _bucket(self, manifest: dict) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(len(manifest["buckets"])))

    def _touched(self, manifest: dict, df: DataFrame) -> set[int]:
        return set(df.agg(collect_set(self._bucket(manifest))).first()[0])

    def _current(
        self, manifest: dict, bucket_ids: Iterable[int], keys_df: DataFrame | None
    ) -> DataFrame:
        """Apply each bucket's deltas to its snapshot. Small deltas do not shuffle the snapshot."""
        upsert_paths, merge_paths = {}, {}
        for bucket_id in bucket_ids:
            parts = manifest["buckets"][bucket_id]
            folders = [f"{self.folder}/{part}/_bucket={bucket_id}" for part in parts]
            merge_start = sum(
                int(part.split("-")[0]) < manifest.get("merged_from", math.inf)
                for part in parts
            )
            upsert_paths[bucket_id], merge_paths[bucket_id] = (
                folders[:merge_start],
                folders[merge_start:],
            )

        def flatten_paths(
            by_bucket: dict[int, list[str]], part_slice: slice = slice(None)
        ) -> list[str]:
            return [
                folder
                for folders in by_bucket.values()
                for folder in folders[part_slice]
            ]

        def scan(folders: list[str]) -> DataFrame:
            df = self.spark.read.schema(
                StructType.fromJson(manifest["schema"])
            ).parquet(*folders)
            return (
                df
                if keys_df is None
                else filter_by_batch_keys(df, keys_df, list(self.keys))
            )

        if delta_paths := flatten_paths(upsert_paths, slice(1, None)):
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            df, deltas_df = scan(flatten_paths(upsert_paths, slice(1))), scan(
                delta_paths
            )
            latest_df = (
                deltas_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
            df = latest_df.unionByName(df.join(deltas_df, list(self.keys), "left_anti"))
            if all_merge_paths := flatten_paths(merge_paths):
                df = df.unionByName(scan(all_merge_paths))
        else:
            df = scan(flatten_paths(upsert_paths) + flatten_paths(merge_paths))
        df = df.filter(~col(TOMBSTONE_COLUMN))
        if any(
            folders and len(manifest["buckets"][bucket_id]) > 1
            for bucket_id, folders in merge_paths.items()
        ):
            # Keys are unique within a file, so map-side aggregation would not reduce the shuffle.
            df = self._combined(
                manifest, df.repartition(self.keys[0]) if keys_df is None else df
            )
        return df

    def _combined(self, manifest: dict, df: DataFrame) -> DataFrame:
        combined_df = COMBINERS[manifest["combiner"]](
            df.drop(TOMBSTONE_COLUMN, "_version")
        )
        metadata_columns = {
            TOMBSTONE_COLUMN: lit(False),
            "_version": lit(manifest["version"]),
        }
        return combined_df.withColumns(metadata_columns).select(*df.columns)

    def _to_compact(self, manifest: dict, df: DataFrame) -> set[int]:
        buckets = manifest["buckets"]
        eligible_ids = {
            bucket_id
            for bucket_id, parts in enumerate(buckets)
            if len(parts) > self.max_updates
        }
        ranked_ids = sorted(
            eligible_ids and eligible_ids & self._touched(manifest, df),
            key=lambda bucket_id: -len(buckets[bucket_id]),
        )
        return set(ranked_ids[: math.ceil(COMPACTION_THRESHOLD * len(buckets))])

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        facts: dict | None = None,
        combiner: str | None = None,
    ) -> None:
        """Upsert or delete the given rows, one per key, unless the batch was already applied.

        With a ``combiner`` the rows are merged instead, and all later batches must use it too.
        """
        if self.has_applied(batch_id):
            return
        manifest = self._head()
        version = manifest["version"] + 1
        if combiner and "combiner" not in manifest:
            manifest |= {"combiner": combiner, "merged_from": version}
        if combiner != manifest.get("combiner"):
            raise SetupError(
                f"Batches of {self.folder} must be merged as {manifest['combiner']}."
            )
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        df = df.withColumn("_version", lit(version))
        if buckets_to_compact := self._to_compact(manifest, df):
            existing_df = self._current(manifest, buckets_to_compact, None)
            if combiner:
                df = self._combined(manifest, df.unionByName(existing_df))
            else:
                df = df.unionByName(existing_df.join(df, list(self.keys), "left_anti"))

        part = f"{version}-{uuid.uuid4().hex[:12]}"
        bucketed_df = df.withColumn("_bucket", self._bucket(manifest)).hint(
            "rebalance", "_bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("_bucket", *self.keys)
        sorted_df.write.parquet(f"{self.folder}/{part}", partitionBy="_bucket")

        for bucket_id in buckets_to_compact:
            manifest["buckets"][bucket_id] = []
        for name in list_matching_names(self.spark, f"{self.folder}/{part}/_bucket=*"):
            manifest["buckets"][int(name.removeprefix("_bucket="))].append(part)
        applied_ranges = manifest["applied"]
        is_contiguous = applied_ranges and applied_ranges[-1][1] == batch_id - 1
        applied_ranges.append(
            [applied_ranges.pop()[0] if is_contiguous else batch_id, batch_id]
        )
        manifest |= {
            "version": version,
            "schema": df.schema.jsonValue(),
            "facts": facts or {},
        }
        write_json_atomic(self.spark, self._note(version), manifest)

    def merge(
        self, batch_id: int, df: DataFrame, combiner: str, facts: dict | None = None
    ) -> None:
        """Merge the given rows, one per key, into the table, unless the batch was already applied.

        ``combiner`` is a key of ``COMBINERS``. Existing rows are read only to compact a bucket.
        """
        self.upsert(batch_id, df, facts, combiner)
