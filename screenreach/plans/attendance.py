"""Reports on screening attendance and frequency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    percentile_approx,
    posexplode,
    size,
    transform,
    when,
)

from screenreach.functions.fields import valid_year_or_null, year_status
from screenreach.functions.text import format_for_report
from screenreach.operators.exams import clean_exams, build_person_profiles
from screenreach.operators.horizon import get_latest_exam_year, year_literal
from screenreach.operators.triage import (
    attendance_reason,
    get_returning_people,
    with_threshold,
)
from screenreach.settings import RULES, Rules
from screenreach.sources.tables import read_table, read_tables

AGE_PERCENTILES = (10, 50, 90)

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def screening_intervals(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report the distribution of gaps between people's successive screening years, by district."""
    years = col("exam_years")
    next_years = F.slice(years, 2, size(years))
    gaps = transform(next_years, lambda year, index: year - get(years, index))
    running_window = Window.partitionBy("district").orderBy("gap_years")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("intervals").over(running_window) / F.sum("intervals").over(
        full_window
    )

    # Count each person only at the first occurrence of a gap length to avoid a distinct count.
    is_first = array_position("gaps", col("gap_years")) == col("index") + 1
    return (
        build_person_profiles(read_table(spark, data_dir, "exams"), rules=rules)
        .select(
            format_for_report(col("district")).alias("district"), gaps.alias("gaps")
        )
        .select("*", posexplode("gaps").alias("index", "gap_years"))
        .groupBy("district", "gap_years")
        .agg(count("*").alias("intervals"), count_if(is_first).alias("people"))
        .withColumn("cumulative_share", share)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report retention for cohorts defined by first exam year.

    ``people`` counts those screened ``years_on`` years after their first exam, and ``last_seen``
    counts those of them who have not returned since. Invalid years are excluded from cohorts; a
    separate labelled row counts the people who have such an exam.
    """
    year = col("exam_year")
    years = array_distinct(
        transform("exam_years", lambda x: valid_year_or_null(x, rules))
    )
    first_year = when(year.isNotNull(), array_min("years"))
    # Every member is counted in the cohort's first year, so the maximum is the cohort size.
    cohort_size = F.max("people").over(Window.partitionBy("first_year"))
    return (
        build_person_profiles(read_table(spark, data_dir, "exams"), rules=rules)
        .select(years.alias("years"))
        .withColumn("exam_year", explode("years"))
        .groupBy(first_year.alias("first_year"), (year - first_year).alias("years_on"))
        .agg(
            count("*").alias("people"),
            count_if(year == array_max("years")).alias("last_seen"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("attend_rate", col("people") / col("cohort_size"))
        .select("*", year_status(col("first_year")))
    )


def lapsing_regulars(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """List the invitees who will lose their regular status next year unless they attend."""
    exams, invitees = read_tables(spark, data_dir, "exams", "invitees")
    latest_year = get_latest_exam_year(exams)
    next_year = year_literal(latest_year) + 1
    # The first year in which the threshold exceeds the current exam count.
    lapse_year = col("first_year") + 2 * col("exam_count") + 3
    return (
        with_threshold(build_person_profiles(exams, rules=rules), latest_year)
        .filter((attendance_reason() == "regular") & (lapse_year == next_year))
        .join(get_returning_people(invitees, rules), "id")
        .select("id", "district", "first_year", "last_year", "exam_count")
        .withColumn("lapse_year", next_year)
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age at exam, per district and year."""
    probabilities = [percentile / 100 for percentile in AGE_PERCENTILES]
    age_cols = [
        get("ages", i).alias(f"age_p{p}") for i, p in enumerate(AGE_PERCENTILES)
    ]
    return (
        clean_exams(read_table(spark, data_dir, "exams"), rules)
        .dropna(subset=["district", "exam_year"])
        .filter(col("age") >= 0)
        .groupBy("district", "exam_year")
        .agg(
            count("*").alias("exam_count"),
            percentile_approx("age", probabilities, QUANTILE_ACCURACY).alias("ages"),
        )
        .select("district", "exam_year", "exam_count", *age_cols)
    )
