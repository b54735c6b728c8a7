"""Select and label the person-years used to train the model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from screenreach.functions.rules import (
    block_reason,
    is_regular,
    label,
    regularity_threshold,
)
from screenreach.functions.text import null_outside_domain
from screenreach.operators.calls import resolve_aggregates, aggregate_calls
from screenreach.operators.exams import (
    PROFILE_COLUMNS,
    SUMMARY_MERGES,
    summaries_to_profiles,
    get_identified_exams,
    summarise_exams,
)
from screenreach.operators.socio import with_socio_codes
from screenreach.settings import RULES, Rules

TRAINING_COLUMNS = ("id", "call_year", *PROFILE_COLUMNS, "threshold", "label")


def label_person_years(person_years: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``span``, ``threshold``, ``label`` and ``outcome`` to person-years with a profile.

    The model only scores people who match no triage rule, so it is trained on that population.
    ``outcome`` is the first rule that excludes the row, or ``kept`` if none does.
    """
    state = col("state")
    outcome = coalesce(
        when(col("first_year").isNull(), "no_history")
        .when(col("item") == rules.first_item, "first_invite")
        .when(is_regular(col("exam_count"), col("threshold")), "regular"),
        block_reason(state, rules),
        when(col("label").isNull(), "unlabelled").otherwise("kept"),
    )
    span = col("call_year") - col("first_year")
    return person_years.withColumns(
        {
            "span": span,
            "threshold": regularity_threshold(span),
            "label": label(state, rules),
        }
    ).withColumn("outcome", outcome)


def nullify_unknown_codes(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Set ``edu`` and ``eco`` to null where they are not among the programme's codes."""
    return df.withColumns(
        {
            "edu": null_outside_domain(col("edu"), rules.edu_codes),
            "eco": null_outside_domain(col("eco"), rules.eco_codes),
        }
    )


def training_rows(person_years: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Label person-years with a profile and return those eligible for training."""
    eligible_df = label_person_years(person_years, rules).filter(
        col("outcome") == "kept"
    )
    return nullify_unknown_codes(eligible_df, rules).select(*TRAINING_COLUMNS)


def get_training_districts(training_df: DataFrame) -> DataFrame:
    """Return the distinct non-null districts in the training data."""
    return training_df.select("district").dropna().distinct()


def build_point_in_time_person_years(
    exams: DataFrame, calls: DataFrame, socio: DataFrame | None, rules: Rules = RULES
) -> DataFrame:
    """Build person-years with profiles from earlier years' exams only, and count ``later_exams``.

    The profile is null for anyone who had not been screened yet.

    Yearly exam summaries and call outcomes are unioned into one timeline per person, and the
    summaries are merged over a running window. This avoids joining every call to every exam, and
    a window partition holds at most two rows per year, regardless of the number of raw records.
    """
    exam_years = summarise_exams(
        get_identified_exams(exams, rules), ["id", "exam_year"]
    )
    call_years = aggregate_calls(calls, rules).drop("last_call", "noted_last_call")
    timeline = call_years.unionByName(exam_years, allowMissingColumns=True)

    # Within a year, calls sort before exams. Exams with a null year sort after all calls.
    person_window = Window.partitionBy("id").orderBy(
        coalesce("call_year", "exam_year").asc_nulls_last(),
        col("exam_year").asc_nulls_first(),
    )
    running_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dated_exam_count = F.sum(
        when(col("exam_year").isNotNull(), col("exam_count"))
    ).over(full_window)
    aggs = {
        name: agg_fn(name).over(running_window)
        for name, agg_fn in SUMMARY_MERGES.items()
    }
    aggs["later_exams"] = dated_exam_count - aggs["exam_count"]
    # The home district is only used to validate calls, so it may come from a later exam.
    aggs["newest_located"] = F.max("newest_located").over(full_window)

    as_of_df = timeline.select(
        *call_years.columns, *[expr.alias(name) for name, expr in aggs.items()]
    )
    person_years = resolve_aggregates(
        summaries_to_profiles(as_of_df), "state", "item", "call_count"
    ).dropna(subset="state")
    return with_socio_codes(person_years, socio)
