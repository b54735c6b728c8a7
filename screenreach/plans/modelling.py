"""Jobs that train the receptiveness model and use it to score invitees.

``train_model`` saves the model to ``<output>/model``. Pass that path to the scoring jobs as
``model_dir``; otherwise they refit the same model.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from screenreach.model.boosting import ReceptivenessModel
from screenreach.model.explanation import explain
from screenreach.model.features import FeatureLayout
from screenreach.model.scoring import score_candidates
from screenreach.model.validation import fit_scoring_model
from screenreach.operators.exams import PROFILE_COLUMNS
from screenreach.operators.history import History
from screenreach.operators.ranking import top_n_per_group
from screenreach.operators.triage import get_scoring_candidates
from screenreach.plans.loading import kept_model, load_folds, load_history
from screenreach.session import run_in_parallel, materialise, generate_folder_path
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.tables import read_table, create_small_dataframe

FOLD_REPORT = (
    "fold int, train_rows bigint, valid_rows bigint, train_accuracy double, "
    "valid_accuracy double, valid_auc double, kept boolean"
)


def train_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Cross-validate the model, save the last fold's model and return per-fold metrics.

    Synthetic rows are not evaluated. Data leakage makes the metrics optimistic: profiles include
    exams after the call, and a person can be in several folds. ``forward_backtest`` avoids both.
    """
    folds = load_folds(spark, data_dir, rules, settings)
    models = folds.fit_all()
    output = output or generate_folder_path(spark, "output")

    def evaluate_fold(fold: int) -> tuple:
        return fold, *folds.assess(fold, models[fold]), fold == settings.kept_fold

    _, *fold_metrics = run_in_parallel(
        spark,
        partial(models[settings.kept_fold].save, f"{output}/model"),
        *[partial(evaluate_fold, fold) for fold in range(settings.folds)],
    )
    return create_small_dataframe(spark, fold_metrics, FOLD_REPORT)


def scoring_features(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Encode scoring candidates with the training feature layout, one row per non-zero feature."""
    invitees = read_table(spark, data_dir, "invitees")
    history = load_history(spark, data_dir, rules, codes=True)
    layout = FeatureLayout.from_training(history.training_rows(), rules)
    return layout.feature_rows(
        get_scoring_candidates(history, invitees, layout.vocabulary).filter("seen"),
        "id",
    )


def _fit_and_save(history: History, settings: ModelSettings) -> str:
    model_dir = generate_folder_path(history.people.sparkSession, "model")
    fit_scoring_model(history, settings).save(model_dir)
    return model_dir


def score_invitees(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Predict the probability of a receptive answer for each invitee not routed by a rule.

    Uses the model saved in ``model_dir``. If omitted, a model is fitted, saved and reloaded.
    """
    invitees = read_table(spark, data_dir, "invitees")
    history = load_history(spark, data_dir, rules, codes=True)
    model = ReceptivenessModel.load(
        spark, model_dir or _fit_and_save(history, settings), rules
    )
    scored = score_candidates(history, invitees, model)
    return scored.select("id", *PROFILE_COLUMNS, "threshold", "prob", "high_potential")


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Break each person's score into feature contributions for call staff, strongest first.

    A ``contribution`` is the part of the log-odds attributed to the saved model's splits on that
    feature. The seven contributions and ``base`` sum to the log-odds of ``prob``.
    """
    invitees = read_table(spark, data_dir, "invitees")
    history = load_history(spark, data_dir, rules, codes=True)
    model_dir = model_dir or _fit_and_save(history, settings)
    model = ReceptivenessModel.load(spark, model_dir, rules)
    return explain(score_candidates(history, invitees, model), model, model_dir)


def district_call_queue(
    spark: SparkSession,
    data_dir: str,
    length: int = 50,
    model_dir: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Rank the top ``length`` candidates in each district by score, to prioritise calls."""
    invitees = read_table(spark, data_dir, "invitees")
    history = load_history(spark, data_dir, rules, codes=True)
    scored = score_candidates(
        history, invitees, kept_model(history, settings, model_dir)
    )
    scored = materialise(scored.select("district", "id", "prob", "high_potential"))
    candidate_counts = scored.groupBy("district").agg(count("*").alias("candidates"))
    return (
        top_n_per_group(scored, "district", [desc("prob"), "id"], length, "queue_no")
        .join(candidate_counts, "district")
        .select("district", "queue_no", "id", "prob", "high_potential", "candidates")
    )
