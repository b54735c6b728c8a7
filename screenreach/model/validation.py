"""Cross-validation with one model per held-out fold. The last fold's model scores the invitees.

Two sources of data leakage inflate these metrics: a training row's profile includes exams after
the call, and one person's years can fall in different folds. An out-of-time test has neither.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from screenreach.errors import ModelError
from screenreach.model.boosting import ReceptivenessModel, fit_model
from screenreach.model.features import FeatureLayout, deduplicate_with_weights
from screenreach.model.folds import ROW_KEY, assign_folds, assign_person_folds
from screenreach.model.metrics import area_under_roc, measure_quality
from screenreach.operators.history import History
from screenreach.session import run_in_parallel
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules


class FoldReport(NamedTuple):
    """Row counts and metrics for one fold's model. Undefined metrics are None."""

    train_rows: int
    valid_rows: int
    train_accuracy: float | None
    valid_accuracy: float | None
    valid_auc: float | None


@dataclass(frozen=True)
class CrossValidation:
    """Training rows with folds and district indices, and the layout shared by all fold models."""

    rows: DataFrame
    layout: FeatureLayout
    settings: ModelSettings

    @classmethod
    def over(
        cls,
        training: DataFrame,
        rules: Rules = RULES,
        settings: ModelSettings = MODEL_SETTINGS,
    ) -> "CrossValidation":
        """Assign folds and build the feature layout for the given training rows."""
        with_folds, layout = run_in_parallel(
            training.sparkSession,
            partial(assign_folds, training, settings),
            partial(FeatureLayout.from_training, training, rules),
        )
        return cls(layout.locate(with_folds, ROW_KEY), layout, settings)

    def by_person(self) -> "CrossValidation":
        """Return a copy with folds reassigned so that each person is in only one fold."""
        return replace(
            self, rows=assign_person_folds(self.rows.drop("fold"), self.settings)
        )

    def held_out(self, fold: int) -> DataFrame:
        """Return the fold's validation rows."""
        return self.rows.filter(col("fold") == fold)

    def learned_from(self, fold: int) -> DataFrame:
        """Return the fold's training rows: all other folds, before oversampling."""
        return self.rows.filter(col("fold") != fold)

    def fit(self, fold: int) -> ReceptivenessModel:
        """Fit a model with the fold held out from both training and oversampling."""
        return fit_model(self.learned_from(fold), self.layout, self.settings)

    def kept_model(self, model_dir: str | None = None) -> ReceptivenessModel:
        """Fit the model that scores invitees, or load it from ``model_dir`` if given."""
        if model_dir is None:
            return self.fit(self.settings.kept_fold)
        model = ReceptivenessModel.load(
            self.rows.sparkSession, model_dir, self.layout.rules
        )
        if not self.layout.slots().exceptAll(model.layout.slots()).isEmpty():
            raise ModelError(f"The model in {model_dir} was fitted on other records.")
        return model

    def fit_all(self) -> list[ReceptivenessModel]:
        """Fit all fold models concurrently, since each fit is a long sequence of short jobs."""
        fit_tasks = [partial(self.fit, fold) for fold in range(self.settings.folds)]
        return run_in_parallel(self.rows.sparkSession, *fit_tasks)

    def assess(self, fold: int, model: ReceptivenessModel) -> FoldReport:
        """Evaluate a fold's model on its non-synthetic training rows and its validation rows."""
        rules = self.layout.rules
        valid_scored = model.score(deduplicate_with_weights(self.held_out(fold)))
        train_scored = model.score(deduplicate_with_weights(self.learned_from(fold)))
        train_metrics = measure_quality(train_scored, rules, self.settings)
        valid_metrics = measure_quality(valid_scored, rules, self.settings)
        auc = area_under_roc(valid_scored, valid_metrics)
        return FoldReport(
            train_metrics.rows,
            valid_metrics.rows,
            train_metrics.accuracy,
            valid_metrics.accuracy,
            auc,
        )


def fit_scoring_model(
    history: History, settings: ModelSettings = MODEL_SETTINGS
) -> ReceptivenessModel:
    """Fit the invitee scoring model on the training rows from ``history``."""
    return CrossValidation.over(
        history.training_rows(), history.rules, settings
    ).kept_model()
