"""Folds for cross-validation: stratified by label, or grouped by person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from screenreach.operators.ranking import number_rows
from screenreach.session import materialise
from screenreach.settings import MODEL_SETTINGS, ModelSettings

# Unique key of a training row.
ROW_KEY = ["id", "call_year"]


def assign_folds(
    training: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Assign stratified folds round-robin, ordering each label's rows by a seeded key hash.

    Fold sizes within a label differ by at most one. The assignment depends only on the rows and
    the seed, not on input order or partitioning.
    """
    order_by = ["label", xxhash64(lit(settings.seed), *ROW_KEY), *ROW_KEY]
    numbered = number_rows(training, order_by, "fold")
    return numbered.withColumn("fold", (col("fold") % settings.folds).cast("int"))


def assign_person_folds(
    training: DataFrame, settings: ModelSettings = MODEL_SETTINGS
) -> DataFrame:
    """Assign all of a person's rows to one fold, round-robin in order of a seeded id hash."""
    order_by = [xxhash64(lit(settings.seed), "id"), "id"]
    people = number_rows(training.select("id").distinct(), order_by, "fold")
    person_folds = people.withColumn("fold", (col("fold") % settings.folds).cast("int"))
    return materialise(training.join(person_folds, "id"))
