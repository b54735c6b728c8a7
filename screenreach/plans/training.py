"""Jobs that build the model's training data: rows, features, folds and class balancing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from screenreach.model.features import (
    MEASURES,
    FeatureLayout,
    build_district_vocabulary,
)
from screenreach.model.folds import ROW_KEY, assign_folds
from screenreach.model.neighbours import explode_neighbour_pairs, with_neighbours
from screenreach.model.oversampling import (
    LabelCounts,
    balance_classes,
    filter_minority_rows,
)
from screenreach.model.sorted_search import with_near_neighbours
from screenreach.operators.exams import PROFILE_COLUMNS
from screenreach.operators.training import (
    label_person_years,
    build_point_in_time_person_years,
    training_rows,
)
from screenreach.plans.loading import load_person_years, load_training_rows
from screenreach.session import generate_folder_path
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.tables import read_tables, store_table

EXCLUSIONS = (
    "no_history",
    "first_invite",
    "regular",
    "unreachable",
    "refused",
    "unlabelled",
)


def training_profile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return called person-years with the person's profile and the training filter outcome."""
    person_years = load_person_years(spark, data_dir, rules, codes=True).dropna(
        subset="first_year"
    )
    return label_person_years(person_years, rules).select(
        *ROW_KEY, "state", "item", *PROFILE_COLUMNS, "span", "threshold", "outcome"
    )


def profile_at_call(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Build point-in-time profiles from exams before each call year, and count later exams."""
    person_years = build_point_in_time_person_years(
        *read_tables(spark, data_dir, "exams", "calls", "socio"), rules
    )
    return label_person_years(person_years.dropna(subset="first_year"), rules).select(
        *ROW_KEY, "state", "item", *PROFILE_COLUMNS, "threshold", "later_exams"
    )


def training_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count each call year's person-years by exclusion reason or, if kept, by label."""
    outcome, label = col("outcome"), col("label")
    return (
        label_person_years(load_person_years(spark, data_dir, rules), rules)
        .groupBy("call_year")
        .agg(
            count("*").alias("person_years"),
            *[count_if(outcome == name).alias(name) for name in EXCLUSIONS],
            *[
                count_if((outcome == "kept") & (label == n)).alias(f"label_{n}")
                for n in (0, 1)
            ],
        )
    )


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Store the labelled person-years as ``training_set``, and their ``district_vocabulary``."""
    output = output or generate_folder_path(spark, "output")
    person_years = load_person_years(spark, data_dir, rules, codes=True)
    training_df = store_table(
        training_rows(person_years, rules), output, "training_set"
    )
    store_table(build_district_vocabulary(training_df), output, "district_vocabulary")
    return training_df


def district_vocabulary(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Index the districts in the training data, in one-hot encoding order."""
    return build_district_vocabulary(
        training_rows(load_person_years(spark, data_dir, rules), rules)
    )


def training_features(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Encode the training rows in long format, with one row per non-zero feature."""
    training_df = load_training_rows(spark, data_dir, rules, codes=True)
    layout = FeatureLayout.from_training(training_df, rules)
    features_df = layout.feature_rows(
        layout.locate(training_df, ROW_KEY), *ROW_KEY, "label"
    )
    return features_df.select(*ROW_KEY, "slot", "feature", "feature_value", "label")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Assign the training rows to random, reproducible folds stratified by label."""
    folds_df = assign_folds(load_training_rows(spark, data_dir, rules), settings)
    return folds_df.select(*ROW_KEY, "label", "fold")


def fold_overlap(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Measure leakage by counting each fold's rows whose person also appears in another fold.

    The higher the ``shared_rate``, the more cross-validation overestimates model performance.
    """
    folds_per_person = count("*").over(Window.partitionBy("id"))
    return (
        stratified_folds(spark, data_dir, rules, settings)
        .groupBy("id", "fold")
        .agg(count("*").alias("years"))
        .withColumn("shared", when(folds_per_person > 1, col("years")).otherwise(0))
        .groupBy("fold")
        .agg(F.sum("years").alias("valid_rows"), F.sum("shared").alias("shared_rows"))
        .withColumn("shared_rate", col("shared_rows") / col("valid_rows"))
    )


def _load_minority_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    training_df = load_training_rows(spark, data_dir, rules, codes=True)
    return filter_minority_rows(training_df, LabelCounts.of(training_df))


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Find the exact nearest neighbours of each minority-class training row."""
    return explode_neighbour_pairs(
        with_neighbours(
            _load_minority_rows(spark, data_dir, rules), settings.neighbours
        )
    )


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Find approximate nearest neighbours of each minority-class training row.

    The sort-based search is cheaper than the exact search but misses some neighbours.
    """
    minority_df = _load_minority_rows(spark, data_dir, rules)
    return explode_neighbour_pairs(
        with_near_neighbours(minority_df, settings.neighbours)
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Oversample the minority class, and write the real and synthetic rows as ``balanced_set``.

    In the stored table, ``features`` is a sparse map of slot to value (missing slots are zero).
    The accompanying ``feature_order`` table maps slots to feature names. Returns the synthetic
    rows with their parent keys, numeric features and value for the base row's district indicator.
    """
    output = output or generate_folder_path(spark, "output")
    training_df = load_training_rows(spark, data_dir, rules, codes=True)
    layout = FeatureLayout.from_training(training_df, rules)
    balanced_df = balance_classes(
        layout.locate(training_df, ROW_KEY),
        LabelCounts.of(training_df),
        layout,
        settings,
    )
    stored_df = store_table(balanced_df, output, "balanced_set")
    store_table(layout.slots(), output, "feature_order")

    def get_feature_value(slot: Column) -> Column:
        return try_element_at("features", slot)

    return stored_df.filter("synthetic").select(
        *ROW_KEY,
        "neighbour_id",
        "neighbour_year",
        "gap",
        *[
            zeroifnull(get_feature_value(lit(slot))).alias(name)
            for slot, name in enumerate(MEASURES)
        ],
        get_feature_value(col("district_no") + len(MEASURES)).alias(
            "base_district_value"
        ),
        "label",
    )
