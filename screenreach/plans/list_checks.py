"""Data quality checks on the invitation list, to run before the outreach lists are sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, trim, upper

from screenreach.functions.rules import is_first_time, derive_workload
from screenreach.functions.text import is_missing, present
from screenreach.operators.joins import salted_join
from screenreach.operators.triage import (
    is_scoring_candidate,
    assign_triage_reasons,
    get_returning_people,
)
from screenreach.plans.loading import load_history
from screenreach.session import materialise
from screenreach.settings import RULES, Rules
from screenreach.sources.layouts import require_columns
from screenreach.sources.tables import read_table, read_tables


def doubtful_first_timers(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find people flagged for a first screening who already have an exam on record.

    The flag overrides all other rules, so a wrong flag triggers a call even to regular attendees
    and people who refused. ``reason`` is the triage result without the flag, and ``call_saved``
    indicates whether that result avoids the call.
    """
    invitees = read_table(spark, data_dir, "invitees")
    flagged_entries = invitees.filter(is_first_time(col("first_flag"), rules))
    return (
        assign_triage_reasons(load_history(spark, data_dir, rules))
        .dropna(subset="exam_count")
        .join(
            flagged_entries.groupBy("id").agg(count("*").alias("marked_entries")), "id"
        )
        .select("id", "marked_entries", "exam_count", "first_year", "reason")
        .withColumn(
            "call_saved", derive_workload(col("reason")).isin("sms", "unreachable")
        )
    )


def repeated_invitations(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find people with duplicate entries, who would be contacted once per entry.

    ``mixed_marks`` indicates conflicting first-time flags, which route the entries to different
    lists. ``phones`` counts the distinct phone numbers.
    """
    invitees = require_columns(
        read_table(spark, data_dir, "invitees"), ["phone"], "invitees"
    )
    has_first_flag = is_first_time(col("first_flag"), rules)
    return (
        invitees.filter(~is_missing(col("id")))
        .groupBy("id")
        .agg(
            count("*").alias("entries"),
            count_distinct(present(col("phone"))).alias("phones"),
            (bool_or(has_first_flag) & bool_or(~has_first_flag)).alias("mixed_marks"),
        )
        .filter(col("entries") > 1)
    )


def mistyped_invitee_ids(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find invitees whose id matches an exam record only after trimming and uppercasing.

    Ids are joined on exact equality, so these people are routed to manual review. ``likely_id``
    is the normalised id under which their exams are recorded.
    """
    exams, invitees = read_tables(spark, data_dir, "exams", "invitees")
    exams_with_id = exams.filter(~is_missing(col("id")))
    exam_counts = exams_with_id.groupBy("id").agg(count("*").alias("exam_count"))
    unmatched_invitees = materialise(
        get_returning_people(invitees, rules)
        .withColumn("likely_id", upper(trim("id")))
        .filter(col("likely_id") != col("id"))
        .join(exam_counts, "id", "left_anti")
    )
    exam_lookup = exam_counts.withColumnRenamed("id", "likely_id")
    matches = salted_join(unmatched_invitees, exam_lookup, "likely_id", ["id"], "inner")
    return matches.select("id", "likely_id", "entries", "exam_count")


def overdue_uninvited(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find people who are overdue for screening but missing from the invitation list.

    Only includes people in a known district who have not recently refused or been unreachable.
    """
    invited_ids = read_table(spark, data_dir, "invitees").select("id").distinct()
    return (
        assign_triage_reasons(load_history(spark, data_dir, rules))
        .filter(is_scoring_candidate(col("reason")))
        .join(invited_ids, "id", "left_anti")
        .select(
            "id", "district", "exam_count", "threshold", "last_year", "recent_state"
        )
    )


def findings_without_call(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Find invitees whose latest exam had a finding but who are not routed to a call.

    The rules only consider attendance and past answers, so staff may want to override them here.
    """
    invitees = read_table(spark, data_dir, "invitees")
    has_finding = col("latest_result") > rules.clear_result
    return (
        assign_triage_reasons(load_history(spark, data_dir, rules))
        .filter(has_finding & (derive_workload(col("reason")) != "call"))
        .join(get_returning_people(invitees, rules), "id")
        .select("id", "district", "latest_result", "last_year", "reason")
    )
