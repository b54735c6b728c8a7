"""The feature layout shared by training and scoring.

Features are stored as a sparse map from slot (vector index) to non-zero value, so rows stay small
regardless of the number of districts. They are converted to a vector only as input to the trees.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from screenreach.operators.joins import Lookup
from screenreach.operators.ranking import number_rows
from screenreach.operators.training import get_training_districts
from screenreach.settings import RULES, Rules

# Measures are unscaled integer features; categories are one-hot encoded.
MEASURES = ("age", "exam_count", "latest_result", "threshold")
CATEGORIES = ("district", "edu", "eco")
INDICATOR_PREFIXES = {"district": "a_", "edu": "e_", "eco": "eco_"}


def build_district_vocabulary(training: DataFrame) -> DataFrame:
    """Index the districts in the training data from 0, in code point order."""
    indexed = number_rows(get_training_districts(training), ["district"], "district_no")
    return indexed.withColumn("district_no", col("district_no").cast("int"))


def deduplicate_with_weights(indexed: DataFrame) -> DataFrame:
    """Deduplicate rows by features and label, storing each group's row count as ``weight``."""
    grouped = indexed.groupBy(*MEASURES, "district_no", "edu", "eco", "label")
    return grouped.agg(F.count("*").alias("weight"))


@dataclass(frozen=True)
class FeatureLayout:
    """Four numeric features, then one indicator per district, education code and economic code."""

    vocabulary: Lookup
    rules: Rules = RULES

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, rules: Rules = RULES
    ) -> "FeatureLayout":
        """Build the layout from a stored vocabulary."""
        return cls(Lookup.measure(vocabulary, "district"), rules)

    @classmethod
    def from_training(
        cls, training: DataFrame, rules: Rules = RULES
    ) -> "FeatureLayout":
        """Build the layout from the districts in the training data."""
        return cls.from_vocabulary(build_district_vocabulary(training), rules)

    @property
    def code_slots(self) -> dict[tuple[str, int], int]:
        """The slot of each education and economic indicator, keyed by column and code."""
        codes = [("edu", code) for code in self.rules.edu_codes]
        codes += [("eco", code) for code in self.rules.eco_codes]
        first_slot = len(MEASURES) + self.vocabulary.row_count
        return {code: slot for slot, code in enumerate(codes, first_slot)}

    @property
    def width(self) -> int:
        """The number of features."""
        return len(MEASURES) + self.vocabulary.row_count + len(self.code_slots)

    def _fixed_features(self) -> list[tuple[int, str, str]]:
        """Return the slot, name and group of every non-district feature."""
        measures = [(slot, name, name) for slot, name in enumerate(MEASURES)]
        return measures + [
            (slot, f"{INDICATOR_PREFIXES[column]}{code}", column)
            for (column, code), slot in self.code_slots.items()
        ]

    def slots(self) -> DataFrame:
        """Return one row per feature, with ``slot``, ``feature`` (name) and ``feature_group``."""
        districts = self.vocabulary.table.select(
            (col("district_no") + len(MEASURES)).alias("slot"),
            concat(lit(INDICATOR_PREFIXES["district"]), "district").alias("feature"),
            lit("district").alias("feature_group"),
        )
        literals = array(
            *[struct(*map(lit, feature)) for feature in self._fixed_features()]
        )
        return districts.union(districts.sparkSession.range(1).select(inline(literals)))

    def locate(self, df: DataFrame, salt_columns: list[str]) -> DataFrame:
        """Add the district index ``district_no``, which is null for out-of-vocabulary districts."""
        return self.vocabulary.attach(df, salt_columns)

    def features(self, struct_name: str = "") -> Column:
        """Build the feature map of a district-indexed row, read from ``struct_name`` if given."""

        def get_field(name: str) -> Column:
            return col(f"{struct_name}.{name}" if struct_name else name)

        def get_code_slot(category: str) -> Column:
            slots = {
                code: slot
                for (column, code), slot in self.code_slots.items()
                if column == category
            }
            slot_by_code = map_from_arrays(lit(list(slots)), lit(list(slots.values())))
            return try_element_at(slot_by_code, get_field(category))

        indicator_slots = [
            get_field("district_no") + len(MEASURES),
            get_code_slot("edu"),
            get_code_slot("eco"),
        ]
        values = [(lit(slot), get_field(name)) for slot, name in enumerate(MEASURES)]
        values += [(slot, lit(1)) for slot in indicator_slots]
        entries = array(
            *[
                struct(slot.alias("slot"), x.cast("double").alias("x"))
                for slot, x in values
            ]
        )
        return map_from_entries(
            F.filter(
                entries, lambda entry: entry["slot"].isNotNull() & (entry["x"] != 0)
            )
        )

    def vector(self, entries: Column) -> Column:
        """Convert feature map entries to a ``pyspark.ml`` vector in slot order."""

        def to_dense(features: Column) -> Column:
            slots = sequence(lit(0), lit(self.width - 1))
            return transform(slots, lambda slot: coalesce(features[slot], lit(0.0)))

        # Pass the map as a function argument so it is built once per row, not once per slot.
        return array_to_vector(transform(array(map_from_entries(entries)), to_dense)[0])

    def row_vector(self) -> Column:
        """Vectorise a district-indexed row's :meth:`features` with codegen-friendly expressions."""

        def zeros(count: Column | int) -> Column:
            return array_repeat(lit(0.0), count)

        district_no = col("district_no")
        num_districts = self.vocabulary.row_count
        one_hot = concat(
            zeros(district_no), lit([1.0]), zeros(num_districts - district_no - 1)
        )
        measures = [coalesce(col(name).cast("double"), lit(0.0)) for name in MEASURES]
        codes = [
            col(name).eqNullSafe(code).cast("double") for name, code in self.code_slots
        ]
        return array_to_vector(
            concat(
                array(*measures), coalesce(one_hot, zeros(num_districts)), array(*codes)
            )
        )

    def feature_rows(self, indexed: DataFrame, *id_columns: str) -> DataFrame:
        """Explode the features to ``id_columns``, ``slot``, ``feature`` and ``feature_value``."""
        slot = col("slot")
        names = {index: name for index, name, _ in self._fixed_features()}
        name_by_slot = map_from_arrays(lit(list(names)), lit(list(names.values())))
        name = coalesce(
            try_element_at(name_by_slot, slot),
            concat(lit(INDICATOR_PREFIXES["district"]), "district"),
        )
        exploded = indexed.select(
            "*", explode(self.features()).alias("slot", "feature_value")
        )
        return exploded.select(
            *id_columns, slot, name.alias("feature"), "feature_value"
        )
