"""Handle data skew from hot ids and heavily duplicated rows that would overload a task.

Operators hash-partition rows by id and text. This distributes duplicate texts and texts that share
a placeholder id, but not an identical row that a faulty export wrote millions of times.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from screenreach.operators.joins import HotKeys


@dataclass(frozen=True)
class Crowding:
    """Hot keys of the id column and of the ``row`` column, which is a hash of id and text."""

    ids: HotKeys
    rows: HotKeys

    @classmethod
    def find(cls, df: DataFrame, id_column: str) -> "Crowding":
        """Detect hot keys. A hot row implies a hot id, so texts are read only if an id is hot."""
        hot_ids = HotKeys.find(df, id_column)
        return cls(
            hot_ids,
            HotKeys.find(df, "row") if hot_ids.by_slices else HotKeys("row", {}),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot rows. Map-side aggregation drops local duplicates before the shuffle."""
        if not self.rows.by_slices:
            return df
        is_hot = self.rows.slices() > 1
        return df.filter(~is_hot).union(df.filter(is_hot).distinct())

    def unfold(self, results: DataFrame, source: DataFrame) -> DataFrame:
        """Replicate each deduplicated row's fixed-size result once per occurrence in ``source``.

        The broadcast is small: one row per hot key, with at most a few hot keys per partition.
        """
        if not self.rows.by_slices:
            return results
        is_hot = self.rows.slices() > 1
        join_key = struct(self.ids.key, "row").alias("folded")
        hot_results = broadcast(results.filter(is_hot).select(join_key, "*"))
        expanded = (
            source.filter(is_hot)
            .select(join_key)
            .join(hot_results, "folded")
            .drop("folded")
        )
        return results.filter(~is_hot).unionByName(expanded)
