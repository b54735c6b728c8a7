"""Merge a batch of socioeconomic statements, calls or exams into its summary table.

Each batch is pre-aggregated to one row per key before it is joined to the target table. The table
stores the ``row_seq`` of every "last" value, so late-arriving rows are ordered correctly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from screenreach.functions.text import is_missing
from screenreach.operators.calls import CALL_YEAR_COLUMNS, build_person_years
from screenreach.operators.exams import (
    PROFILE_COLUMNS,
    summaries_to_profiles,
    get_home_districts,
    get_identified_exams,
    summarise_exams,
)
from screenreach.operators.socio import (
    clean_statements,
    fill_missing_codes,
    last_statements,
)
from screenreach.settings import RULES, Rules
from screenreach.sources.keyed_table import KeyedTable


def merge_socio(socio: DataFrame, batch_no: int, output: str) -> KeyedTable:
    """Upsert raw statements into ``socio_codes``, tracking each person's codes and source row."""
    table = KeyedTable(socio.sparkSession, f"{output}/socio_codes", ("id",))
    updates = last_statements(clean_statements(socio)).withColumn(
        "batch_no", lit(batch_no)
    )
    table.merge(batch_no, updates, "statements")
    return table


def store_homes(exams: DataFrame, output: str, rules: Rules = RULES) -> KeyedTable:
    """Write home districts from a complete exams table to ``homes``, unless already written."""
    table = KeyedTable(exams.sparkSession, f"{output}/homes", ("id",))
    table.upsert(0, get_home_districts(exams, rules))
    return table


def merge_calls(
    calls: DataFrame,
    homes: KeyedTable,
    batch_no: int,
    output: str,
    rules: Rules = RULES,
) -> KeyedTable:
    """Merge raw calls into ``call_years``, filling missing areas from :func:`store_homes`.

    Outcomes are not recomputed for later exams, so the exam data must be complete. Use a
    ``RecordStore`` while exams are still arriving. An already applied batch is not read again.
    """
    table = KeyedTable(calls.sparkSession, f"{output}/call_years", ("id", "call_year"))
    if table.has_applied(batch_no):
        return table
    years = build_person_years(
        calls, homes.read(calls.filter(is_missing(col("area")))), rules
    )
    batch_columns = [
        lit(batch_no).alias(name) for name in ("first_batch", "last_batch")
    ]
    updates = years.select(*CALL_YEAR_COLUMNS, "last_seq", *batch_columns)
    table.merge(batch_no, updates, "stamped_call_years")
    return table


def merge_exams(
    exams: DataFrame, socio: DataFrame, batch_no: int, output: str, rules: Rules = RULES
) -> KeyedTable:
    """Merge raw exams and statements into ``people`` in a single commit.

    People with a statement but no exam are also stored, so their codes apply once an exam arrives.
    """
    table = KeyedTable(exams.sparkSession, f"{output}/people", ("id",))
    statements = last_statements(clean_statements(socio)).select(
        "id", struct("row_seq", "edu", "eco").alias("statement")
    )
    people = summarise_exams(get_identified_exams(exams, rules), ["id"]).join(
        statements, "id", "full"
    )
    table.merge(batch_no, people.withColumn("last_batch", lit(batch_no)), "people")
    return table


def stored_profiles(people: KeyedTable) -> DataFrame:
    """Read the profiles of people with at least one exam from a :func:`merge_exams` table."""
    profiles = summaries_to_profiles(people.read().dropna(subset="exam_count")).select(
        "*", "statement.*"
    )
    return fill_missing_codes(profiles).select(
        "id", *PROFILE_COLUMNS, "first_year", "last_batch"
    )
