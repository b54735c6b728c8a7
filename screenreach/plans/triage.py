"""Jobs that apply the routing rules to the invitation list. None of them needs the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from screenreach.functions.rules import REASONS_BY_WORKLOAD, derive_workload
from screenreach.functions.text import format_for_report
from screenreach.operators.exams import PROFILE_COLUMNS, build_person_profiles
from screenreach.operators.horizon import get_latest_exam_year
from screenreach.operators.triage import (
    get_scoring_candidates,
    get_returning_people,
    with_threshold,
)
from screenreach.plans.loading import load_history, load_triaged_entries
from screenreach.settings import RULES, Rules
from screenreach.sources.tables import read_table, read_tables

ALL_DISTRICTS = "(all)"


def triage_invitees(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Assign each list entry a reason from the first matching rule, or route it to the model.

    In priority order, the reasons are ``first_time``, ``no_history``, ``no_address``, ``regular``,
    ``unreachable``, ``refused``, ``unseen_district`` and, for everyone else, ``scored``.
    """
    return load_triaged_entries(spark, data_dir, rules).select(
        "row_seq", "id", "district", "exam_count", "threshold", "recent_state", "reason"
    )


def scoring_profile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Profile everyone invited to a repeat screening, including those without an exam."""
    exams, socio, invitees = read_tables(spark, data_dir, "exams", "socio", "invitees")
    profiles = with_threshold(
        build_person_profiles(exams, socio, rules), get_latest_exam_year(exams)
    )
    return (
        get_returning_people(invitees, rules)
        .join(profiles, "id", "left")
        .select("id", *PROFILE_COLUMNS, "span", "threshold")
        .fillna(0, "exam_count")
    )


def _load_scoring_candidates(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    invitees = read_table(spark, data_dir, "invitees")
    return get_scoring_candidates(load_history(spark, data_dir, rules), invitees)


def unseen_districts(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count scoring candidates per district, and flag whether it was seen in training."""
    return (
        _load_scoring_candidates(spark, data_dir, rules)
        .groupBy("district", "seen")
        .agg(F.sum("entries").alias("invitee_rows"), count("*").alias("people"))
    )


def uncalled_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """List scoring candidates who had no recent call, with their latest call outcome, if any."""
    last_call = array_max("call_years")
    uncalled_df = _load_scoring_candidates(spark, data_dir, rules).filter(
        col("recent_state").isNull()
    )
    return uncalled_df.select(
        "id",
        "district",
        "reason",
        last_call["call_year"].alias("last_call_year"),
        last_call["state"].alias("last_state"),
    )


def channel_workload(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count call, SMS and unreachable entries per district and overall, for staff planning.

    ``saved_share`` is the share of entries that need no call, because they get an SMS or cannot
    be reached.
    """
    workload = derive_workload(col("reason"))
    count_exprs = {
        "invitee_rows": count("*"),
        "people": count_distinct("id"),
        **{f"{kind}_rows": count_if(workload == kind) for kind in REASONS_BY_WORKLOAD},
    }
    district_counts = (
        load_triaged_entries(spark, data_dir, rules)
        .groupBy(format_for_report(col("district")).alias("district"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    # Each person belongs to one district, so even the distinct counts are additive. The
    # placeholder row ensures that an empty list still produces a total.
    total_placeholder = spark.range(1, numPartitions=1).select(
        lit(ALL_DISTRICTS).alias("district")
    )
    saved_calls = col("sms_rows") + col("unreachable_rows")
    return (
        district_counts.withColumn(
            "district", explode(array("district", lit(ALL_DISTRICTS)))
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("district")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_exprs])
        .withColumn("saved_share", try_divide(saved_calls, "invitee_rows"))
    )
