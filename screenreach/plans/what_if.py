"""Jobs that rerun triage with different records or settings to measure how the results change."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    when,
)

from screenreach.functions import fields
from screenreach.functions.rules import derive_workload
from screenreach.operators.deliveries import extract_new_rows
from screenreach.operators.history import build_history
from screenreach.operators.horizon import get_latest_exam_year, year_literal
from screenreach.operators.joins import salted_join
from screenreach.operators.triage import (
    assign_triage_reasons,
    person_reason,
    recent_state,
    get_returning_entries,
    triage_entries,
)
from screenreach.plans.loading import load_history
from screenreach.session import run_in_parallel
from screenreach.settings import RULES, Rules
from screenreach.sources.layouts import require_columns
from screenreach.sources.tables import read_table, read_tables


def _compute_triage_reasons(
    exams: DataFrame, calls: DataFrame, rules: Rules
) -> DataFrame:
    """Return the triage reason for each person with an exam, using only the given records."""
    reasons_df = assign_triage_reasons(build_history(exams, calls, rules=rules))
    return reasons_df.filter(col("exam_count").isNotNull()).select("id", "reason")


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, longest: int = 8, rules: Rules = RULES
) -> DataFrame:
    """Count total and changed entries per reason for look-backs of 1 to ``longest`` years."""
    invitees = read_table(spark, data_dir, "invitees").select(
        "row_seq", "id", "first_flag"
    )
    history = load_history(spark, data_dir, rules)
    start_years = [
        year_literal(history.horizon.recent_from(n)) for n in range(1, longest + 1)
    ]
    reasons = transform(
        array(*start_years), lambda start: person_reason(recent_state(start), rules)
    )
    reasons_df = assign_triage_reasons(history).select(
        "id", "reason", reasons.alias("reasons")
    )

    # First screenings and people without records keep their reason under every look-back.
    baseline = col("reason")
    is_fixed = (baseline == "first_time") | col("reasons").isNull()
    reasons_by_lookback = when(is_fixed, array_repeat(baseline, longest)).otherwise(
        col("reasons")
    )
    return (
        triage_entries(invitees, reasons_df, rules)
        .select(
            baseline.alias("usual"),
            posexplode(reasons_by_lookback).alias("index", "reason"),
        )
        .groupBy((col("index") + 1).alias("lookback_years"), "reason")
        .agg(
            count("*").alias("invitee_rows"),
            count_if(col("reason") != col("usual")).alias("changed_rows"),
        )
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, years_back: int = 2, rules: Rules = RULES
) -> DataFrame:
    """Run triage as of a past cutoff year, and report the later attendance rate per reason."""
    exams, calls = read_tables(spark, data_dir, "exams", "calls")
    cutoff_year = year_literal(get_latest_exam_year(exams)) - years_back
    exam_year = fields.leading_year(col("exam_date"))
    call_year = fields.call_year(col("trace_time"), rules)
    reasons_at_cutoff = _compute_triage_reasons(
        exams.filter(exam_year <= cutoff_year),
        calls.filter(call_year <= cutoff_year),
        rules,
    )
    later_exam_counts = (
        exams.filter(exam_year > cutoff_year)
        .groupBy("id")
        .agg(count("*").alias("later_exams"))
    )
    return (
        reasons_at_cutoff.join(later_exam_counts, "id", "left")
        .groupBy("reason", cutoff_year.alias("cut_year"))
        .agg(count("*").alias("people"), count("later_exams").alias("attended"))
        .withColumn("attend_rate", col("attended") / col("people"))
    )


def _compute_reasons_in_parallel(
    rules: Rules, *datasets: dict[str, DataFrame]
) -> list[DataFrame]:
    tasks = [
        partial(_compute_triage_reasons, tables["exams"], tables["calls"], rules)
        for tables in datasets
    ]
    return run_in_parallel(datasets[0]["exams"].sparkSession, *tasks)


def _find_changed_entries(
    invitees: DataFrame, old_df: DataFrame, new_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return the entries whose reason differs between two triage results.

    ``new_df`` must be computed from a superset of the records used for ``old_df``.
    """
    old_reason = col("old_reason")
    new_reason = col("new_reason")
    changed_df = (
        new_df.toDF("id", "new_reason")
        .join(old_df.toDF("id", "old_reason"), "id", "left")
        .fillna("no_history", "old_reason")
        .filter(old_reason != new_reason)
    )
    entries = get_returning_entries(invitees, rules).select("row_seq", "id")
    return salted_join(entries, changed_df, "id", ["row_seq"], "inner").select(
        "row_seq",
        "id",
        old_reason,
        new_reason,
        (derive_workload(old_reason) != derive_workload(new_reason)).alias(
            "channel_changed"
        ),
    )


def route_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime.date = datetime.date(2023, 1, 1),
    rules: Rules = RULES,
) -> DataFrame:
    """List the entries whose reason is changed by records delivered on or after ``since``.

    Offices can then amend lists already distributed; ``channel_changed`` flags required updates.
    """
    exams, calls, invitees = read_tables(spark, data_dir, "exams", "calls", "invitees")
    is_before_cutoff = col("load_date").isNull() | (col("load_date") < since)
    tables_after = {"exams": exams, "calls": calls}
    tables_before = {
        kind: require_columns(table, ["load_date"], kind).filter(is_before_cutoff)
        for kind, table in tables_after.items()
    }
    return _find_changed_entries(
        invitees,
        *_compute_reasons_in_parallel(rules, tables_before, tables_after),
        rules
    )


def pending_upload_changes(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """List the entries whose reason would change if the pending uploads were loaded.

    Check this before loading: a single exam dated in a new year shifts every person's threshold.
    Entries that the uploads would add to the list are included with a null ``old_reason``.
    """
    kinds = ("exams", "calls", "invitees")
    uploads, *tables = read_tables(spark, data_dir, "uploads", *kinds)
    tables_before = dict(zip(kinds, tables))
    pending_rows = extract_new_rows(uploads, **tables_before)
    tables_after = {
        kind: tables_before[kind].unionByName(
            pending_rows[kind], allowMissingColumns=True
        )
        for kind in ("exams", "calls")
    }
    old_df, new_df = _compute_reasons_in_parallel(rules, tables_before, tables_after)
    added_df = triage_entries(
        pending_rows["invitees"].select("row_seq", "id", "first_flag"), new_df, rules
    )
    return _find_changed_entries(
        tables_before["invitees"], old_df, new_df, rules
    ).union(added_df.select("row_seq", "id", lit(None), "reason", lit(True)))
