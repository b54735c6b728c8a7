"""Training, persistence and scoring for the gradient-boosted tree model."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, map_entries, sort_array

from screenreach.errors import ModelError
from screenreach.model.features import FeatureLayout
from screenreach.model.oversampling import LabelCounts, balance_classes
from screenreach.session import run_in_parallel, materialise
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.folders import exists
from screenreach.sources.tables import store_table

# Each level of each tree runs a Spark job with one task per partition, so partitions scale in size
# (up to a cap) as well as in number. Partitioning depends only on the data, so training is
# reproducible on any cluster.
ROWS_OF_ONE_PARTITION = 4_000
MAX_PARTITION_ROWS = 250_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingMatrix:
    """Distinct (``features``, ``label``) pairs, each with its row count as ``weight``."""

    vectors: DataFrame
    total_weight: int
    layout: FeatureLayout


def build_matrix(
    train_df: DataFrame, layout: FeatureLayout, settings: ModelSettings = MODEL_SETTINGS
) -> TrainingMatrix:
    """Balance and encode training rows, and aggregate duplicates into weighted rows.

    The features are a few low-cardinality numbers and codes, so large datasets have many duplicate
    vectors. Aggregating them means the hundreds of training passes scan only the distinct vectors.
    """
    counts = LabelCounts.of(train_df)
    if not counts.minority:
        raise ModelError(
            "The model needs training rows of both labels, but there are "
            f"{counts.positives} receptive and {counts.negatives} unreceptive ones to fit."
        )
    entries = sort_array(map_entries("features")).alias("entries")
    balanced_df = balance_classes(train_df, counts, layout, settings, merge_real=True)
    weight = F.sum(coalesce("weight", lit(1))).alias("weight")
    weighted_df = materialise(balanced_df.groupBy(entries, "label").agg(weight))
    row_count, total_weight = weighted_df.agg(count("*"), F.sum("weight")).first()

    rows_per_partition = min(
        math.sqrt(row_count * ROWS_OF_ONE_PARTITION), MAX_PARTITION_ROWS
    )
    vectors_df = (
        weighted_df.repartition(math.ceil(row_count / rows_per_partition), "entries")
        .sortWithinPartitions("entries", "label")
        .select(layout.vector(col("entries")).alias("features"), "label", "weight")
    )
    return TrainingMatrix(materialise(vectors_df), total_weight, layout)


@dataclass(frozen=True)
class ReceptivenessModel:
    """A fitted GBT model and the feature layout it was trained on."""

    trees: GBTClassificationModel
    layout: FeatureLayout

    def __post_init__(self) -> None:
        if self.trees.numFeatures != self.layout.width:
            raise ModelError(
                f"The trees take {self.trees.numFeatures} features, "
                f"but the layout has {self.layout.width}."
            )

    def vectorise(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. The input must have a ``district_no`` column."""
        return df.withColumn("features", self.layout.row_vector())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob``, the predicted probability of a receptive answer, without a shuffle."""
        scored_df = self.trees.transform(self.vectorise(df))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("prob")
        )

    def save(self, folder: str) -> None:
        """Save the trees, district vocabulary and feature order under ``folder``."""
        vocabulary_df = self.layout.vocabulary.table
        run_in_parallel(
            vocabulary_df.sparkSession,
            lambda: self.trees.write().overwrite().save(f"{folder}/trees"),
            lambda: store_table(vocabulary_df, folder, "district_vocabulary"),
            lambda: store_table(self.layout.slots(), folder, "feature_order"),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, rules: Rules = RULES
    ) -> "ReceptivenessModel":
        """Load a saved model and validate that ``rules`` reproduce its training feature order."""
        if not exists(spark, f"{folder}/trees"):
            raise ModelError(f"There is no saved model in {folder}.")

        def load_and_validate_layout() -> FeatureLayout:
            vocabulary_df = spark.read.parquet(f"{folder}/district_vocabulary")
            layout = FeatureLayout.from_vocabulary(vocabulary_df, rules)
            saved_order_df = spark.read.parquet(f"{folder}/feature_order")
            if not layout.slots().exceptAll(saved_order_df).isEmpty():
                raise ModelError(
                    f"The model in {folder} was fitted on another feature order."
                )
            return layout

        return cls(
            *run_in_parallel(
                spark,
                lambda: GBTClassificationModel.load(f"{folder}/trees"),
                load_and_validate_layout,
            )
        )


def fit_trees(
    matrix: TrainingMatrix, settings: ModelSettings = MODEL_SETTINGS
) -> ReceptivenessModel:
    """Fit gradient-boosted trees with log loss on a weighted training matrix."""
    # Convert the minimum leaf size from rows to a weight fraction; half a row allows for rounding.
    can_split = matrix.total_weight >= 2 * settings.min_leaf_rows
    min_leaf_fraction = (settings.min_leaf_rows - 0.5) / matrix.total_weight
    classifier = GBTClassifier(
        weightCol="weight",
        lossType="logistic",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth if can_split else 0,
        minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
        featureSubsetStrategy=str(
            max(1, int(matrix.layout.width * settings.feature_share))
        ),
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    log.info("Fitting %d trees to %d rows.", settings.trees, matrix.total_weight)
    return ReceptivenessModel(classifier.fit(matrix.vectors), matrix.layout)


def fit_model(
    train_df: DataFrame, layout: FeatureLayout, settings: ModelSettings = MODEL_SETTINGS
) -> ReceptivenessModel:
    """Balance the classes in the training data and fit the model."""
    return fit_trees(build_matrix(train_df, layout, settings), settings)
