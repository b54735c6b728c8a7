"""Joins for skewed data, where one key, such as a placeholder id, dominates a table."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from screenreach.session import get_shuffle_partitions

# Approximate minimum row count for salting a key. Counts are estimated from a sample, which only
# affects partitioning: the join result is the same whichever keys are salted.
HOT_KEY_ROWS = 500
HOT_KEY_SAMPLE = 0.01

# Hot keys are split into salt buckets (slices), sized so this many fill an average partition.
SLICES_PER_PARTITION = 8

BROADCAST_BYTES = 8 * 1024 * 1024

Columns = list[Column | str]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed join keys, grouped by the number of salt buckets they need."""

    key: str
    by_slices: dict[int, list[int]]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys and allocate salt buckets by each key's share of a sample.

        There are always fewer hot keys than total buckets, which bounds the rows collected.
        """
        total_buckets = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        sample = rows.select(key).sample(HOT_KEY_SAMPLE, seed=0)
        key_counts = (
            sample.select(xxhash64(key).alias("key_hash")).rollup("key_hash").count()
        )
        frequent_keys = key_counts.filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        counts = dict(frequent_keys.orderBy(desc("count")).take(total_buckets + 1))
        sample_size = counts.pop(None, 0)
        by_slices: dict[int, list[int]] = {}
        for key_hash, count in counts.items():
            if count * total_buckets > sample_size:
                num_buckets = 2 ** math.ceil(
                    math.log2(count * total_buckets / sample_size)
                )
                by_slices.setdefault(num_buckets, []).append(key_hash)
        return cls(key, by_slices)

    def slices(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless it is hot."""
        cases = [
            when(xxhash64(self.key).isin(keys), n) for n, keys in self.by_slices.items()
        ]
        return coalesce(*cases, lit(1)).cast("long")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: list[str],
        spread_by: Columns,
        how: str,
    ) -> DataFrame:
        """Join on columns that include the key, salting hot values. Reusable without resampling."""
        if not self.by_slices:
            return rows.join(lookup, on, how)
        return skew_join(rows, lookup, on, spread_by, self.slices(), how)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: Columns,
    num_buckets: Column,
    how: str,
) -> DataFrame:
    """Join with each key salted into ``num_buckets``, replicating its lookup rows per bucket.

    The salt is a hash of the ``spread_by`` columns rather than a random number, so partitioning
    is deterministic across task retries.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*spread_by), num_buckets))
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets.cast("long") - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Columns, how: str = "left"
) -> DataFrame:
    """Left-, inner- or anti-join ``rows`` to a ``lookup`` of any size with few rows per key."""
    return HotKeys.find(rows, key).join(rows, lookup, [key], spread_by, how)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter a large table to the rows whose keys occur in a batch.

    An outer join cannot broadcast its preserved side, so looking up even a tiny batch would
    shuffle the whole table. A semi join lets Spark broadcast the keys if there are few of them.
    """
    return table.join(batch.select(*keys).distinct(), keys, "left_semi")


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table, usually small and with few rows per key, and its size."""

    table: DataFrame
    key: str
    row_count: int
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> "Lookup":
        """Compute the row count and estimated size of an already materialised table."""
        row_bytes = octet_length(to_json(struct("*")))
        row_count, size_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
        return cls(table, key, row_count, size_bytes or 0)

    def attach(self, rows: DataFrame, spread_by: list[str]) -> DataFrame:
        """Left-join the table to ``rows``, broadcasting it if small and salting otherwise."""
        if self.size_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.key, "left")
        return salted_join(rows, self.table, self.key, spread_by)
