"""Jobs that report data quality issues in the raw tables and their impact on the results."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from screenreach.functions import fields
from screenreach.functions.rules import answer, is_regular
from screenreach.functions.text import UNKNOWN, integer, is_missing, null_outside_domain
from screenreach.operators.exams import get_identified_exams
from screenreach.operators.horizon import get_latest_exam_year
from screenreach.operators.triage import with_threshold
from screenreach.session import get_shuffle_partitions
from screenreach.settings import RULES, Rules
from screenreach.sources.layouts import KINDS, require_columns
from screenreach.sources.tables import read_table, read_tables


def _cleaned_columns_by_table(rules: Rules) -> dict[str, dict[str, Column]]:
    """Return cleaning expressions by table and column; a null result means cleaning failed."""
    column = col
    return {
        "exams": {
            "id": column("id"),
            "age": integer(column("age")),
            "address": fields.district(column("address"), rules),
            "exam_date": fields.leading_year(column("exam_date")),
            "result": integer(column("result")),
        },
        "socio": {
            "id": column("id"),
            "edu": null_outside_domain(integer(column("edu")), rules.edu_codes),
            "eco": null_outside_domain(integer(column("eco")), rules.eco_codes),
        },
        "calls": {
            "id": column("id"),
            "area": column("area"),
            "invite_items": fields.call_item(column("invite_items"), rules),
            "trace_time": fields.call_year(column("trace_time"), rules),
            "state": nullif(answer(integer(column("state")), rules), lit("unknown")),
        },
        "invitees": {"id": column("id")},
    }


def field_quality(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count missing and invalid values in the columns the pipeline uses, in one pass per table."""

    def build_column_stats(name: str, cleaned: Column) -> Column:
        missing = is_missing(col(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(missing).alias("missing_rows"),
            count_if(~missing & cleaned.isNull()).alias("invalid_rows"),
        )

    def profile_table(kind: str, table: DataFrame) -> DataFrame:
        stats = array(
            *[build_column_stats(*item) for item in cleaned_columns[kind].items()]
        )
        totals = table.agg(stats.alias("columns"))
        return totals.select(lit(kind).alias("table_name"), inline("columns"))

    cleaned_columns = _cleaned_columns_by_table(rules)
    return reduce(
        DataFrame.union, map(profile_table, KINDS, read_tables(spark, data_dir, *KINDS))
    )


def _ids_by_table(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return a DataFrame of ``table_name`` and ``id`` per raw table, excluding missing ids."""
    return [
        table.filter(~is_missing(col("id"))).select(lit(kind).alias("table_name"), "id")
        for kind, table in zip(KINDS, read_tables(spark, data_dir, *KINDS))
    ]


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join key coverage by counting the ids in each combination of the four raw tables."""
    flags = {f"in_{kind}": bool_or(col("table_name") == kind) for kind in KINDS}
    return (
        reduce(DataFrame.union, _ids_by_table(spark, data_dir))
        .groupBy("id")
        .agg(*[flag.alias(name) for name, flag in flags.items()])
        .groupBy(*flags)
        .agg(count("*").alias("people"))
    )


def _find_frequent_ids(ids: DataFrame, min_share: float) -> DataFrame:
    # A sketch holds at most 1 / support ids, including every id whose share exceeds the support.
    # One task merges the sketches, so coalesce to bound their count by cluster size, not data size.
    coalesced_ids = ids.coalesce(get_shuffle_partitions(ids.sparkSession))
    sketch = coalesced_ids.freqItems(["id"], support=0.75 * min_share)
    candidates = broadcast(sketch.select(explode("id_freqItems").alias("candidate")))
    return (
        ids.join(candidates, col("id") == col("candidate"), "left")
        .groupBy("table_name", col("candidate").alias("id"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("table_name"))
        )
        .filter(col("id").isNotNull())
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )


def approx_overused_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot ids, such as data entry placeholders, with at least ``min_share`` of a table's rows.

    A frequent-items sketch yields a bounded set of candidates, and a second pass counts only
    those. The remaining ids are never shuffled, regardless of their cardinality.
    """
    frequent_ids = [
        _find_frequent_ids(ids, min_share) for ids in _ids_by_table(spark, data_dir)
    ]
    return reduce(DataFrame.union, frequent_ids)


def repeated_exam_impact(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find people with duplicate exam records and flag those wrongly classified as regular."""
    exams = read_table(spark, data_dir, "exams")
    exam_count = col("exam_count")
    visit_count = col("visit_count")
    threshold = col("threshold")
    # Undated records cannot be deduplicated, so each counts as a separate visit.
    visits_per_date = when(col("exam_date") == UNKNOWN, exam_count).otherwise(1)
    people_with_duplicates = (
        get_identified_exams(exams, rules)
        .groupBy("id", "exam_date")
        .agg(count("*").alias("exam_count"), F.min("exam_year").alias("first_year"))
        .groupBy("id")
        .agg(
            F.sum(exam_count).alias("exam_count"),
            F.sum(visits_per_date).alias("visit_count"),
            F.min("first_year").alias("first_year"),
        )
        .filter(visit_count < exam_count)
    )
    falsely_regular = is_regular(exam_count, threshold) & ~is_regular(
        visit_count, threshold
    )
    return with_threshold(people_with_duplicates, get_latest_exam_year(exams)).select(
        "id",
        exam_count,
        visit_count,
        threshold,
        falsely_regular.alias("falsely_regular"),
    )


def delivery_delays(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report the ingestion lag of exams and calls in years, to assess when a year is complete.

    ``delivered_share`` is the cumulative share of a year's rows received at each lag. Rows with
    an unparseable year or no ``load_date`` are excluded. Rows with an out-of-range year are
    grouped into one labelled row per table.
    """
    event_years = {
        "exams": fields.leading_year(col("exam_date")),
        "calls": fields.call_year(col("trace_time"), rules),
    }
    events = [
        require_columns(table, ["load_date"], kind).select(
            lit(kind).alias("table_name"),
            event_years[kind].alias("event_year"),
            "load_date",
        )
        for kind, table in zip(event_years, read_tables(spark, data_dir, *event_years))
    ]
    years_late = fields.to_roc_year(col("load_date")) - col("event_year")
    year_window = Window.partitionBy("table_name", "event_year")
    cumulative_rows = F.sum("row_count").over(year_window.orderBy("years_late"))
    return (
        reduce(DataFrame.union, events)
        .dropna()
        .withColumn("event_year", fields.valid_year_or_null(col("event_year"), rules))
        .groupBy("table_name", "event_year", years_late.alias("years_late"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "delivered_share", cumulative_rows / F.sum("row_count").over(year_window)
        )
        .select("*", fields.year_status(col("event_year")))
    )
