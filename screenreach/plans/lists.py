"""Jobs that write individual outreach lists from the raw tables.

Each job writes a folder of UTF-8 CSV files under ``output``, overwriting any previous version,
and returns the entries along with the columns that explain their routing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from screenreach.functions.rules import REASONS_BY_ROUTE, is_first_time
from screenreach.model.scoring import route_entries, scored_verdicts
from screenreach.operators.triage import prepare_list_entries
from screenreach.plans.loading import kept_model, load_history, load_triaged_entries
from screenreach.session import materialise, generate_folder_path
from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.lists import OutreachLists
from screenreach.sources.tables import read_table


def _write_route_lists(
    routed: DataFrame, output: str | None, *routes: str
) -> DataFrame:
    spark = routed.sparkSession
    header = routed.schema["entry"].dataType.names
    outreach_lists = OutreachLists(
        spark, output or generate_folder_path(spark, "output"), header
    )
    for route in routes:
        outreach_lists.write(routed, route)
    return routed


def _write_rule_based_list(
    spark: SparkSession, data_dir: str, output: str | None, rules: Rules, route: str
) -> DataFrame:
    routed = (
        load_triaged_entries(spark, data_dir, rules)
        .filter(col("reason").isin(*REASONS_BY_ROUTE[route]))
        .select("entry", "reason", "recent_state", lit(route).alias("route"))
    )
    return _write_route_lists(materialise(routed), output, route)


def first_time_list(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write the call list for entries flagged as a first screening."""
    entries = prepare_list_entries(read_table(spark, data_dir, "invitees"))
    flagged_entries = entries.filter(is_first_time(col("first_flag"), rules))
    routed = flagged_entries.withColumn("route", lit("first_time"))
    return _write_route_lists(routed, output, "first_time").select("entry.*")


def sms_list(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write the SMS list of regular attendees and people who have firmly refused a call."""
    return _write_rule_based_list(spark, data_dir, output, rules, "sms").select(
        "entry.*", "reason"
    )


def unreachable_list(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write the list of people unreachable by phone and return it with their recent call state."""
    routed = _write_rule_based_list(spark, data_dir, output, rules, "unreachable")
    return routed.select("entry.*", col("recent_state").alias("state"))


def unprocessable_list(
    spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Write the manual review list: entries with no exams, or a missing or unknown district."""
    routed = _write_rule_based_list(spark, data_dir, output, rules, "unprocessable")
    return routed.select("entry.*", "reason")


def potential_call_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> DataFrame:
    """Write the high-potential and low-potential call lists, scored with the same model."""
    entries = prepare_list_entries(read_table(spark, data_dir, "invitees"))
    history = load_history(spark, data_dir, rules, codes=True)
    triaged = scored_verdicts(
        history, kept_model(history, settings, model_dir), entries
    )
    scored = materialise(
        route_entries(entries, triaged, rules).filter(col("reason") == "scored")
    )
    routed = _write_route_lists(scored, output, "high_potential", "low_potential")
    return routed.select("entry.*", "prob", "route")
