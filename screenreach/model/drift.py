"""Feature drift between a model's training data and scoring data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when, zeroifnull

from screenreach.model.features import CATEGORIES, MEASURES
from screenreach.session import materialise
from screenreach.sources.tables import create_small_dataframe

FEATURES = (*MEASURES, *CATEGORIES)


def _unpivot_features(df: DataFrame, is_training: bool) -> DataFrame:
    string_df = df.select(*[col(name).cast("string") for name in FEATURES])
    long_df = string_df.unpivot([], list(FEATURES), "feature", "value")
    return long_df.withColumn("is_training", lit(is_training))


def compute_feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute drift per feature, treating each distinct value (including null) as a category.

    ``drift`` is the total variation distance between the two datasets: 0 for identical
    distributions, 1 if they share no value, and null if either is empty. ``novel_rows`` counts
    the scoring rows whose value does not occur in the training data.
    """
    training_count = col("trained")
    scoring_count = col("scored")
    counts = materialise(
        _unpivot_features(training, True)
        .union(_unpivot_features(scoring, False))
        .groupBy("feature", "value")
        .agg(
            count_if("is_training").alias("trained"),
            count_if(~col("is_training")).alias("scored"),
        )
    )
    sizes = (
        counts.filter(col("feature") == FEATURES[0])
        .agg(F.sum(training_count), F.sum(scoring_count))
        .first()
    )
    training_rows, scoring_rows = (lit(size or 0).cast("long") for size in sizes)

    difference = try_divide(training_count, training_rows) - try_divide(
        scoring_count, scoring_rows
    )
    per_feature = counts.groupBy("feature").agg(
        (F.sum(F.abs(difference)) / 2).alias("drift"),
        F.sum(when(training_count == 0, scoring_count)).alias("novel_rows"),
    )
    features = create_small_dataframe(
        counts.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return features.join(per_feature, "feature", "left").select(
        "feature",
        training_rows.alias("training_rows"),
        scoring_rows.alias("scoring_rows"),
        "drift",
        zeroifnull("novel_rows").alias("novel_rows"),
    )
