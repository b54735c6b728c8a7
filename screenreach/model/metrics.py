"""Model evaluation metrics for DataFrames with ``label`` and ``prob`` columns."""

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from screenreach.functions.rules import is_high_potential
from screenreach.model.boosting import ReceptivenessModel
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.tables import create_small_dataframe

CALIBRATION_BANDS = 10


def prediction(prob: Column, settings: ModelSettings = MODEL_SETTINGS) -> Column:
    """Return the predicted label: 1 if ``prob`` is strictly above the accuracy cutoff."""
    return (prob > settings.accuracy_cut).cast("int")


@dataclass(frozen=True)
class QualityMetrics:
    """Counts and rates for scored rows. The rates are None if there are no rows."""

    rows: int
    positives: int
    accuracy: float | None
    high_share: float | None


def _weight(scored: DataFrame) -> Column:
    return col("weight") if "weight" in scored.columns else lit(1)


def measure_quality(
    scored: DataFrame, rules: Rules = RULES, settings: ModelSettings = MODEL_SETTINGS
) -> QualityMetrics:
    """Compute the row counts, accuracy and fraction of rows rated high potential.

    Here and in :func:`area_under_roc`, an optional ``weight`` column is a frequency weight.
    """
    prob = col("prob")
    label = col("label")
    weight = _weight(scored)

    def weighted_rate(condition: Column) -> Column:
        return F.sum(weight * condition.cast("int")) / F.sum(
            when(condition.isNotNull(), weight)
        )

    totals = scored.agg(
        zeroifnull(F.sum(weight)),
        zeroifnull(F.sum(when(label == 1, weight))),
        weighted_rate(prediction(prob, settings) == label),
        weighted_rate(is_high_potential(prob, rules)),
    )
    return QualityMetrics(*totals.first())


def area_under_roc(scored: DataFrame, metrics: QualityMetrics) -> float | None:
    """Return the exact ROC AUC, or None unless both classes are present."""
    if not 0 < metrics.positives < metrics.rows:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prob", weightCol="weight", numBins=0
    )
    return evaluator.evaluate(scored.withColumn("weight", _weight(scored)))


def _build_histogram(scored: DataFrame, bucket: Column, num_buckets: int) -> DataFrame:
    """Aggregate rows into buckets 0 to ``num_buckets - 1``, including empty buckets."""
    all_buckets = scored.sparkSession.range(num_buckets, numPartitions=1).toDF("bucket")
    return (
        scored.select(bucket.alias("bucket"), "label", "prob")
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy(col("bucket").cast("int").alias("bucket"))
        .agg(
            count("label").alias("rows"),
            count_if(col("label") == 1).alias("positives"),
            avg("prob").alias("mean_prob"),
        )
    )


def sweep_cutoffs(scored: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute call volume, hit rate, recall and accuracy at each whole-percent cutoff.

    Each row is counted once, in the bucket of the highest cutoff it exceeds. Cumulative sums are
    then taken over those 100 buckets.
    """
    prob = col("prob")
    percent = floor(prob * 100 + 0.5)
    bucket = greatest(
        when(prob > percent / 100, percent).otherwise(percent - 1), lit(0)
    )
    cumulative_window = Window.orderBy(desc("bucket"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = _build_histogram(scored, bucket, 100).select(
        col("bucket").alias("cut_percent"),
        (col("bucket") / 100 == rules.high_potential_cut).alias("in_use"),
        F.sum("rows").over(full_window).alias("valid_rows"),
        F.sum("positives").over(full_window).alias("positives"),
        F.sum("rows").over(cumulative_window).alias("call_rows"),
        F.sum("positives").over(cumulative_window).alias("hits"),
    )
    errors = col("call_rows") + col("positives") - 2 * col("hits")
    return totals.filter(col("cut_percent") > 0).withColumns(
        {
            "hit_rate": try_divide("hits", "call_rows"),
            "recall": try_divide("hits", "positives"),
            "accuracy": try_divide(col("valid_rows") - errors, "valid_rows"),
        }
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate in ten bands."""
    band = least(floor(col("prob") * CALIBRATION_BANDS), lit(CALIBRATION_BANDS - 1))
    return _build_histogram(scored, band, CALIBRATION_BANDS).select(
        col("bucket").alias("band"),
        col("rows").alias("valid_rows"),
        "positives",
        "mean_prob",
        try_divide("positives", "rows").alias("observed_rate"),
    )


def loss_by_tree_count(model: ReceptivenessModel, indexed: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting iteration in a single pass."""
    vectorised = model.vectorise(indexed).withColumn("weight", lit(1.0))
    # Spark's logistic loss is twice the negative log likelihood.
    return [loss / 2 for loss in model.trees.evaluateEachIteration(vectorised)]


def get_feature_importances(model: ReceptivenessModel) -> DataFrame:
    """Return the normalised impurity-based importance of every feature in the model's layout."""
    slots = model.layout.slots()
    importances = list(enumerate(model.trees.featureImportances.toArray().tolist()))
    importance_df = create_small_dataframe(
        slots.sparkSession, importances, "slot int, importance double"
    )
    return slots.join(importance_df, "slot")
