"""Reports on the cost-effectiveness of calls, based on the call history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from screenreach.functions.rules import block_reason
from screenreach.operators.joins import salted_join
from screenreach.operators.training import (
    label_person_years,
    build_point_in_time_person_years,
)
from screenreach.operators.triage import attendance_reason
from screenreach.plans.loading import load_validated_calls
from screenreach.session import materialise
from screenreach.settings import RULES, Rules
from screenreach.sources.tables import read_tables


def avoidable_calls(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Backtest the routing rules to measure calls saved and receptive answers lost.

    Each called person-year is assigned a ``reason`` from the exams and calls of earlier years,
    or ``open`` if no rule matches. Calls to ``regular``, ``refused`` and ``unreachable`` people
    would have been skipped; ``receptive`` counts the person-years that nevertheless had a
    receptive outcome.
    """
    exams, calls = read_tables(spark, data_dir, "exams", "calls")
    person_years = label_person_years(
        build_point_in_time_person_years(exams, calls, None, rules), rules
    )
    person_window = Window.partitionBy("id").orderBy("call_year")
    recent_state = F.max("state").over(
        person_window.rangeBetween(-rules.lookback_years, -1)
    )
    reason = coalesce(
        when(col("item") == rules.first_item, "first_time"),
        attendance_reason(),
        block_reason(col("recent_state"), rules),
        lit("open"),
    )
    yearly_call_count = F.sum("calls").over(Window.partitionBy("call_year"))
    return (
        person_years.withColumn("recent_state", recent_state)
        .groupBy("call_year", reason.alias("reason"))
        .agg(
            count("*").alias("person_years"),
            count_if(col("label") == 1).alias("receptive"),
            F.sum("call_count").alias("calls"),
        )
        .withColumn("call_share", col("calls") / yearly_call_count)
    )


def call_attempt_yield(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute the success rate by year and attempt number, to help decide when to stop calling.

    A person's attempts in a year are their valid calls in log order, up to and including the
    first receptive one. ``tried`` counts the people who reached an attempt; ``won`` and
    ``given_up`` count those for whom it was the last. Attempts where both are zero are included.
    """
    is_receptive = col("state").isin(*rules.receptive_states)
    calls = materialise(
        load_validated_calls(spark, data_dir, rules)
        .filter(col("id").isNotNull() & col("reject_reason").isNull())
        .select(
            concat_ws("/", "id", "call_year").alias("person_year"),
            "call_year",
            "row_seq",
            when(is_receptive, col("row_seq")).alias("win"),
        )
    )
    # Aggregate to find the first receptive call, avoiding an ordered window over skewed ids.
    first_success = (
        calls.dropna(subset="win").groupBy("person_year").agg(F.min("win").alias("end"))
    )
    desc_attempt_window = Window.partitionBy("call_year").orderBy(desc("attempt_no"))
    is_last_attempt = col("attempt") == col("attempt_no")
    return (
        salted_join(calls, first_success, "person_year", spread_by=["row_seq"])
        .filter(col("end").isNull() | (col("row_seq") <= col("end")))
        .groupBy("person_year", "call_year")
        .agg(count("*").alias("attempt_no"), (count("win") > 0).alias("is_won"))
        .groupBy("call_year", "attempt_no")
        .agg(
            count_if("is_won").alias("won"), count_if(~col("is_won")).alias("given_up")
        )
        .withColumn(
            "tried", F.sum(col("won") + col("given_up")).over(desc_attempt_window)
        )
        .withColumn("after", lead("attempt_no", default=0).over(desc_attempt_window))
        .withColumn("attempt", explode(sequence(col("after") + 1, "attempt_no")))
        .select(
            "call_year",
            col("attempt").alias("attempt_no"),
            when(is_last_attempt, col("won")).otherwise(0).alias("won"),
            when(is_last_attempt, col("given_up")).otherwise(0).alias("given_up"),
            "tried",
        )
        .withColumn("win_rate", col("won") / col("tried"))
    )
