"""Clean screening exams and summarise them per person.

Summaries are fixed-size and mergeable, so map-side aggregation reduces even a skewed id to one
row per task before the shuffle. The same merge is used for full tables, late-arriving data,
streaming state and running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct, when

from screenreach.functions import fields
from screenreach.functions.text import parse_code, present
from screenreach.operators.joins import salted_join
from screenreach.operators.socio import (
    get_latest_codes,
    fill_missing_codes,
    with_socio_codes,
)
from screenreach.settings import RULES, Rules

# Profile columns shared by training and scoring.
PROFILE_COLUMNS = ("age", "exam_count", "latest_result", "district", "edu", "eco")

# Merge function for each summary column. Both structs start with exam_date and row_seq, so their
# maximum is the latest exam.
SUMMARY_MERGES = {
    "age": F.max,
    "exam_count": F.sum,
    "first_year": F.min,
    "last_year": F.max,
    "newest": F.max,
    "newest_located": F.max,
}


def clean_exams(exams: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse raw exams and derive their district and year. No rows are dropped."""
    return exams.select(
        "row_seq",
        present(col("id")).alias("id"),
        parse_code(col("age")).alias("age"),
        fields.district(col("address"), rules).alias("district"),
        fields.date_number(col("exam_date")).alias("exam_date"),
        fields.leading_year(col("exam_date")).alias("exam_year"),
        parse_code(col("result")).alias("result"),
    )


def enrich_exams(cleaned_df: DataFrame, socio: DataFrame) -> DataFrame:
    """Add the person's latest ``edu`` and ``eco`` codes to each cleaned exam."""
    enriched_df = salted_join(
        cleaned_df, get_latest_codes(socio), "id", spread_by=["row_seq"]
    )
    return fill_missing_codes(enriched_df).select(*cleaned_df.columns, "edu", "eco")


def get_identified_exams(exams: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the cleaned exams with a non-null ``id``."""
    return clean_exams(exams, rules).filter(col("id").isNotNull())


def merge_summaries(summaries: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    """Merge summaries by ``keys``, computing any ``extra`` aggregates in the same pass."""
    aggs = [agg_fn(name).alias(name) for name, agg_fn in SUMMARY_MERGES.items()]
    return summaries.groupBy(*keys).agg(*aggs, *extra)


def summarise_exams(
    cleaned_df: DataFrame, keys: list[str], *extra: Column
) -> DataFrame:
    """Aggregate cleaned exams into one summary per value of ``keys``."""
    has_district = col("district").isNotNull()
    row_summaries = cleaned_df.withColumns(
        {
            "exam_count": lit(1),
            "first_year": col("exam_year"),
            "last_year": col("exam_year"),
            "newest": struct("exam_date", "row_seq", "district", "result"),
            "newest_located": when(
                has_district, struct("exam_date", "row_seq", "district")
            ),
        }
    )
    return merge_summaries(row_summaries, keys, *extra)


def summaries_to_profiles(summaries: DataFrame) -> DataFrame:
    """Flatten the summary structs into profile columns.

    ``district`` and ``latest_result`` come from the latest exam, even if they are missing there.
    ``home`` is the latest non-null district.
    """
    return summaries.withColumns(
        {
            "latest_result": col("newest.result"),
            "district": col("newest.district"),
            "home": col("newest_located.district"),
        }
    ).drop("newest", "newest_located")


def build_person_profiles(
    exams: DataFrame, socio: DataFrame | None = None, rules: Rules = RULES
) -> DataFrame:
    """Build one profile per person with an exam from the raw tables.

    ``exam_years`` holds the person's sorted distinct years. A year has three characters, so the
    array stays small even for a skewed id. Column pruning skips it in jobs that do not use it.
    """
    exam_years = sort_array(collect_set("exam_year")).alias("exam_years")
    summaries = summarise_exams(get_identified_exams(exams, rules), ["id"], exam_years)
    return with_socio_codes(summaries_to_profiles(summaries), socio)


def get_home_districts(exams: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the last known district as ``home`` for each person who has one."""
    return build_person_profiles(exams, rules=rules).select("id", "home").dropna()
