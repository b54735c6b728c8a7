"""Class balancing with synthetic minority rows.

The method is SMOTE: Chawla, Bowyer, Hall and Kegelmeyer, "SMOTE: Synthetic Minority
Over-sampling Technique", Journal of Artificial Intelligence Research 16, 2002. Every random draw
is a seeded hash of the synthetic row's index, so task retries produce the same rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    map_zip_with,
    pmod,
    size,
    xxhash64,
)

from screenreach.model.features import FeatureLayout, deduplicate_with_weights
from screenreach.model.folds import ROW_KEY
from screenreach.model.neighbours import with_neighbours
from screenreach.model.sorted_search import with_near_neighbours
from screenreach.operators.joins import SLICES_PER_PARTITION, skew_join
from screenreach.operators.ranking import number_rows
from screenreach.session import get_shuffle_partitions
from screenreach.settings import MODEL_SETTINGS, ModelSettings

_DOUBLE_PRECISION_BITS = 53


@dataclass(frozen=True)
class LabelCounts:
    """Row counts for label 0 and label 1."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> "LabelCounts":
        """Count the rows with each label."""
        return cls(
            *df.agg(*[count_if(col("label") == label) for label in (0, 1)]).first()
        )

    @property
    def total(self) -> int:
        """The number of rows."""
        return self.negatives + self.positives

    @property
    def minority_label(self) -> int:
        """The label of the minority class; 1 if the classes are balanced."""
        return int(self.positives <= self.negatives)

    @property
    def minority(self) -> int:
        """The number of rows in the minority class."""
        return min(self.negatives, self.positives)

    @property
    def shortfall(self) -> int:
        """The number of rows that oversampling adds; 0 if the minority class is empty."""
        return self.total - 2 * self.minority if self.minority else 0


def filter_minority_rows(df: DataFrame, counts: LabelCounts) -> DataFrame:
    """Return the rows in the minority class."""
    return df.filter(col("label") == counts.minority_label)


def _interpolate(base: Column, neighbour: Column, fraction: Column) -> Column:
    def interpolate_slot(_slot: Column, start: Column, end: Column) -> Column:
        start = coalesce(start, lit(0.0))
        end = coalesce(end, lit(0.0))
        return start + fraction * (end - start)

    return map_zip_with(base, neighbour, interpolate_slot)


def generate_synthetic_rows(
    indexed: DataFrame,
    counts: LabelCounts,
    layout: FeatureLayout,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Generate the synthetic rows needed to balance the classes.

    Each row is interpolated between a random minority row, identified by ``id`` and ``call_year``,
    and a random one of its nearest minority neighbours, at a uniformly sampled fraction ``gap``.
    """

    def random_int(stream: str, upper_bound: Column | int) -> Column:
        hash_value = xxhash64(lit(settings.oversampling_seed), lit(stream), "draw_no")
        return pmod(hash_value, lit(upper_bound))

    minority = number_rows(filter_minority_rows(indexed, counts), ROW_KEY, "row_no")
    search_fn = with_neighbours if settings.exact_neighbours else with_near_neighbours
    base_rows = search_fn(minority, settings.neighbours).withColumn(
        "row_no", col("row.row_no")
    )
    draws = indexed.sparkSession.range(counts.shortfall).toDF("draw_no")
    draws = draws.withColumn("row_no", random_int("base", max(counts.minority, 1)))

    # Draws are uniform, so the join is skewed only with too few base rows to fill the partitions.
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(indexed.sparkSession)
    salts_per_key = lit(math.ceil(num_slices / max(counts.minority, 1)))

    # If there is only one minority row, it is used as its own neighbour.
    neighbour_index = random_int(
        "neighbour", greatest(size("neighbours"), lit(1))
    ).cast("int")
    pairs = skew_join(
        draws, base_rows, ["row_no"], ["draw_no"], salts_per_key, "inner"
    ).select(
        "row",
        coalesce(get("neighbours", neighbour_index)["neighbour"], "row").alias(
            "neighbour"
        ),
        (
            random_int("gap", 2**_DOUBLE_PRECISION_BITS) / 2**_DOUBLE_PRECISION_BITS
        ).alias("gap"),
    )
    features = _interpolate(
        layout.features("row"), layout.features("neighbour"), col("gap")
    )
    return pairs.select(
        "row.id",
        "row.call_year",
        "row.district_no",
        "row.label",
        features.alias("features"),
        col("neighbour.id").alias("neighbour_id"),
        col("neighbour.call_year").alias("neighbour_year"),
        "gap",
    )


def balance_classes(
    indexed: DataFrame,
    counts: LabelCounts,
    layout: FeatureLayout,
    settings: ModelSettings = MODEL_SETTINGS,
    merge_real: bool = False,
) -> DataFrame:
    """Encode the real rows, and add ``synthetic`` rows if oversampling is enabled.

    With ``merge_real``, real rows are deduplicated first and have a ``weight`` instead of a key.
    """
    real = (deduplicate_with_weights(indexed) if merge_real else indexed).select(
        *(["weight"] if merge_real else ROW_KEY),
        "district_no",
        "label",
        layout.features().alias("features"),
        lit(False).alias("synthetic"),
    )
    if not settings.oversample:
        return real
    synthetic = generate_synthetic_rows(indexed, counts, layout, settings).withColumn(
        "synthetic", lit(True)
    )
    return real.unionByName(synthetic, allowMissingColumns=True)
