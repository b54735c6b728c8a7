"""Jobs that clean the raw records and aggregate them by person and person-year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from screenreach.operators.calls import (
    CALL_YEAR_COLUMNS,
    get_accepted_calls,
    backfill_areas,
    identify_calls,
    build_person_years,
    get_rejected_calls,
)
from screenreach.operators.exams import (
    PROFILE_COLUMNS,
    clean_exams,
    enrich_exams,
    get_home_districts,
    build_person_profiles,
)
from screenreach.operators.horizon import find_horizon, is_recent, year_literal
from screenreach.operators.socio import get_latest_codes
from screenreach.plans.loading import load_person_years, load_validated_calls
from screenreach.settings import RULES, Rules
from screenreach.sources.tables import read_table, read_tables, store_table


def latest_socio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education and economic codes from each person's latest record."""
    return get_latest_codes(read_table(spark, data_dir, "socio"))


def prepare_exams(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write all exams, parsed and with district, year and socioeconomic codes, to ``exams``."""
    exams, socio = read_tables(spark, data_dir, "exams", "socio")
    return store_table(enrich_exams(clean_exams(exams, rules), socio), output, "exams")


def person_profile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Aggregate each person's exams into the profile used for both training and scoring.

    The profile holds the maximum age, the record count, the first exam year, the latest exam's
    result and district, and the current socioeconomic codes.
    """
    exams, socio = read_tables(spark, data_dir, "exams", "socio")
    return build_person_profiles(exams, socio, rules).select(
        "id", *PROFILE_COLUMNS, "first_year"
    )


def backfill_call_area(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each call's area, backfilling missing values from the person's last known district."""
    calls, exams = read_tables(spark, data_dir, "calls", "exams")
    backfilled = backfill_areas(identify_calls(calls), get_home_districts(exams, rules))
    return backfilled.select("row_seq", "id", "area", "area_source")


def clean_calls(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return this programme's calls that have a parseable state, an area and a valid year."""
    return get_accepted_calls(load_validated_calls(spark, data_dir, rules))


def rejected_calls(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write rejected calls to ``quarantine`` with all their columns and the reject reason."""
    rejected = store_table(
        get_rejected_calls(load_validated_calls(spark, data_dir, rules)),
        output,
        "quarantine",
    )
    return rejected.select(
        "row_seq", "id", "area", "invite_items", "trace_time", "state", "reject_reason"
    )


def prepare_call_years(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Aggregate valid calls to one outcome per person and year, and write to ``call_years``."""
    person_years = load_person_years(spark, data_dir, rules).select(*CALL_YEAR_COLUMNS)
    return store_table(person_years, output, "call_years")


def record_horizon(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Report the latest exam year, the call log's year range and the lookback window's start."""
    horizon = find_horizon(*read_tables(spark, data_dir, "exams", "calls"), rules)
    years = {
        "latest_year": horizon.latest_year,
        "first_call_year": horizon.first_call_year,
        "last_call_year": horizon.last_call_year,
        "log_years": horizon.log_years,
        "recent_from": horizon.recent_from(rules.lookback_years),
    }
    columns = [year_literal(year).alias(name) for name, year in years.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def recent_call_state(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each called person's highest call state within the lookback window."""
    exams, calls = read_tables(spark, data_dir, "exams", "calls")
    recent_from = find_horizon(exams, calls, rules).recent_from(rules.lookback_years)
    return (
        build_person_years(calls, get_home_districts(exams, rules), rules)
        .filter(is_recent(col("call_year"), year_literal(recent_from)))
        .groupBy("id")
        .agg(F.max("state").alias("state"))
    )
