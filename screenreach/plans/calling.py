"""Reports on call volume, call outcomes and conversion to exams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from screenreach.functions.rules import ANSWERS, answer
from screenreach.functions.text import format_for_report
from screenreach.model.oversampling import LabelCounts
from screenreach.operators.calls import (
    get_accepted_calls,
    build_max_aggregates,
    is_usable_call,
    parse_calls,
    build_person_years,
    resolve_aggregates,
)
from screenreach.operators.exams import get_home_districts, build_person_profiles
from screenreach.operators.horizon import (
    find_horizon,
    is_recent,
    get_latest_exam_year,
    year_literal,
)
from screenreach.operators.transitions import count_transitions, forecast_answers
from screenreach.plans.loading import (
    load_person_years,
    load_validated_calls,
    load_training_rows,
)
from screenreach.settings import RULES, Rules
from screenreach.sources.tables import read_tables

AGE_BAND_YEARS = 5

# 2 ** 14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def call_outcome_rates(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count calls, people and answers per year and area, with the prior year's receptive rate."""
    aliases = {name: "unknown_state" if name == "unknown" else name for name in ANSWERS}
    area_window = Window.partitionBy("area").orderBy("call_year")
    has_prior_year = lag("call_year").over(area_window) == col("call_year") - 1
    return (
        get_accepted_calls(load_validated_calls(spark, data_dir, rules))
        .withColumn("answer", answer(col("state"), rules))
        .groupBy("call_year", "area")
        .agg(
            count("*").alias("call_count"),
            count_distinct("id").alias("people"),
            *[
                count_if(col("answer") == name).alias(alias)
                for name, alias in aliases.items()
            ],
        )
        .withColumn("receptive_rate", col("receptive") / col("call_count"))
        .withColumn(
            "prior_rate", when(has_prior_year, lag("receptive_rate").over(area_window))
        )
    )


def approx_people_called(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct people called in each area.

    Builds a HyperLogLog sketch per area and year. The cumulative count uses their running union.
    """
    running_union = hll_union_agg("sketch").over(
        Window.partitionBy("area").orderBy("call_year")
    )
    return (
        get_accepted_calls(load_validated_calls(spark, data_dir, rules))
        .dropna(subset="id")
        .groupBy("area", "call_year")
        .agg(
            count("*").alias("call_count"),
            hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
        )
        .select(
            "area",
            "call_year",
            "call_count",
            hll_sketch_estimate("sketch").alias("people"),
            hll_sketch_estimate(running_union).alias("people_to_date"),
        )
    )


def call_to_exam_conversion(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Measure how many called people had an exam that year or the next, by item and answer.

    A call year is ``fully_observed`` if it is earlier than the latest exam year.
    """
    calls, exams = read_tables(spark, data_dir, "calls", "exams")
    year = col("call_year")
    attended = arrays_overlap("exam_years", array(year, year + 1))
    observed = coalesce(year < year_literal(get_latest_exam_year(exams)), lit(False))
    return (
        build_person_years(calls, build_person_profiles(exams, rules=rules), rules)
        .groupBy("call_year", "item", answer(col("state"), rules).alias("answer"))
        .agg(count("*").alias("person_years"), count_if(attended).alias("attended"))
        .withColumns(
            {
                "attend_rate": col("attended") / col("person_years"),
                "fully_observed": observed,
            }
        )
    )


def masked_call_states(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find people whose highest recent call state masks a refusal or their latest answer."""
    calls, exams = read_tables(spark, data_dir, "calls", "exams")
    recent_from = find_horizon(exams, calls, rules).recent_from(rules.lookback_years)
    in_lookback = is_recent(col("call_year"), year_literal(recent_from))
    highest_state = col("highest_state")
    latest_state = col("latest.state")

    def is_refusal(state: Column) -> Column:
        return state.isin(*rules.refused_states)

    agg_columns = {
        "highest_state": col("state"),
        "latest": struct("call_year", "row_seq", "state"),
        "refused": is_refusal(col("state")),
    }
    aggregated = (
        parse_calls(calls, rules)
        .filter(col("id").isNotNull() & is_usable_call() & in_lookback)
        .groupBy("id")
        .agg(*build_max_aggregates(**agg_columns))
    )
    return (
        resolve_aggregates(
            aggregated.join(get_home_districts(exams, rules), "id", "left"),
            *agg_columns,
        )
        .select(
            "id",
            highest_state,
            latest_state.alias("latest_state"),
            col("latest.call_year").alias("latest_call_year"),
            (col("refused") & ~is_refusal(highest_state)).alias("refusal_hidden"),
            (answer(highest_state, rules) != answer(latest_state, rules)).alias(
                "answer_differs"
            ),
        )
        .filter(col("refusal_hidden") | col("answer_differs"))
    )


def receptivity_by_segment(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute receptive rate and lift by district, socioeconomic code, latest result and age."""
    training = load_training_rows(spark, data_dir, rules, codes=True)
    label_counts = LabelCounts.of(training)
    overall_rate = try_divide(lit(label_counts.positives), lit(label_counts.total))
    age = col("age")
    dimensions = {
        name: col(name) for name in ("district", "edu", "eco", "latest_result")
    }
    dimensions["age_band"] = when(age >= 0, age - age % AGE_BAND_YEARS)
    return (
        training.withColumns(
            {name: format_for_report(value) for name, value in dimensions.items()}
        )
        .unpivot(["id", "label"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("person_years"),
            count_distinct("id").alias("people"),
            F.sum("label").alias("positives"),
        )
        .withColumn("receptive_rate", col("positives") / col("person_years"))
        .withColumn("lift", try_divide("receptive_rate", overall_rate))
    )


def outcome_transitions(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count answer transitions between consecutive years for each area."""
    return count_transitions(load_person_years(spark, data_dir, rules), rules)


def outcome_forecast(
    spark: SparkSession, data_dir: str, years_ahead: int = 10, rules: Rules = RULES
) -> DataFrame:
    """Forecast each area's answer distribution if the latest year's cohort is called every year."""
    calls, exams = read_tables(spark, data_dir, "calls", "exams")
    person_years = build_person_years(calls, get_home_districts(exams, rules), rules)
    return forecast_answers(
        person_years, get_latest_exam_year(exams), years_ahead, rules
    )
