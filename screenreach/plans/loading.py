"""Shared loaders that build intermediate tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from screenreach.model.boosting import ReceptivenessModel
from screenreach.model.validation import CrossValidation, fit_scoring_model
from screenreach.operators.calls import build_person_years, validate_calls
from screenreach.operators.exams import get_home_districts, build_person_profiles
from screenreach.operators.history import History, build_history
from screenreach.operators.training import training_rows
from screenreach.operators.triage import (
    assign_triage_reasons,
    prepare_list_entries,
    triage_entries,
)
from screenreach.session import materialise
from screenreach.settings import ModelSettings, Rules
from screenreach.sources.tables import read_table, read_tables


def _records(spark: SparkSession, data_dir: str, codes: bool) -> list[DataFrame | None]:
    """Read the raw exams, calls and socio tables; socio is ``None`` unless ``codes`` is set."""
    if codes:
        return read_tables(spark, data_dir, "exams", "calls", "socio")
    return [*read_tables(spark, data_dir, "exams", "calls"), None]


def load_validated_calls(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Load all calls, parsed and backfilled, with a reject reason for invalid rows."""
    calls, exams = read_tables(spark, data_dir, "calls", "exams")
    return validate_calls(calls, get_home_districts(exams, rules), rules)


def load_person_years(
    spark: SparkSession, data_dir: str, rules: Rules, codes: bool = False
) -> DataFrame:
    """Load called person-years joined to profiles; ``codes`` also reads ``edu`` and ``eco``."""
    exams, calls, socio = _records(spark, data_dir, codes)
    return build_person_years(calls, build_person_profiles(exams, socio, rules), rules)


def load_training_rows(
    spark: SparkSession, data_dir: str, rules: Rules, codes: bool = False
) -> DataFrame:
    """Load the labelled training rows, materialised because every caller reads them repeatedly."""
    return materialise(
        training_rows(load_person_years(spark, data_dir, rules, codes), rules)
    )


def load_folds(
    spark: SparkSession, data_dir: str, rules: Rules, settings: ModelSettings
) -> CrossValidation:
    """Load the training rows and prepare them for cross-validation."""
    training = load_training_rows(spark, data_dir, rules, codes=True)
    return CrossValidation.over(training, rules, settings)


def load_history(
    spark: SparkSession, data_dir: str, rules: Rules, codes: bool = False
) -> History:
    """Load person profiles and yearly call outcomes; ``codes`` also reads ``edu`` and ``eco``."""
    return build_history(*_records(spark, data_dir, codes), rules)


def load_triaged_entries(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Load each invitation list entry with its ``reason`` and the person's triage result."""
    entries = prepare_list_entries(read_table(spark, data_dir, "invitees"))
    return triage_entries(
        entries, assign_triage_reasons(load_history(spark, data_dir, rules)), rules
    )


def kept_model(
    history: History, settings: ModelSettings, model_dir: str | None
) -> ReceptivenessModel:
    """Load the model from ``model_dir``, or fit one on ``history`` if no directory is given."""
    if model_dir is None:
        return fit_scoring_model(history, settings)
    return ReceptivenessModel.load(
        history.people.sparkSession, model_dir, history.rules
    )
