"""Launch a streaming job on a directory of incoming Parquet files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from screenreach.settings import MODEL_SETTINGS, RULES, ModelSettings, Rules
from screenreach.sources.tables import read_table_stream, read_tables
from screenreach.streaming.calls import CallCleaning, CallYears, DoNotCall
from screenreach.streaming.exams import PersonProfiles
from screenreach.streaming.invitees import InviteeRouting
from screenreach.streaming.uploads import UploadIntake

# Job name -> (job class, streaming source table, static tables).
STREAMS = {
    "upload_intake": (UploadIntake, "uploads", ()),
    "clean_calls": (CallCleaning, "calls", ("exams",)),
    "call_years": (CallYears, "calls", ("exams",)),
    "do_not_call": (DoNotCall, "calls", ("exams",)),
    "person_profile": (PersonProfiles, "exams", ("socio",)),
    "route_invitees": (InviteeRouting, "invitees", ("exams", "socio", "calls")),
}


def start_stream(
    spark: SparkSession,
    job_name: str,
    input_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    model_dir: str | None = None,
    rules: Rules = RULES,
    settings: ModelSettings = MODEL_SETTINGS,
) -> StreamingQuery:
    """Start a job that processes available data and stops, unless ``every`` sets a trigger interval.

    ``model_dir`` and ``settings`` apply only to invitee routing, the one job that uses a model.
    """
    job_class, source_table, static_tables = STREAMS[job_name]
    inputs = read_table_stream(spark, input_dir, source_table), *read_tables(
        spark, data_dir, *static_tables
    )
    model_kwargs = (
        {"model_dir": model_dir, "settings": settings}
        if job_class is InviteeRouting
        else {}
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        job_class(spark, output_dir, rules)
        .writer(*inputs, **model_kwargs)
        .trigger(**trigger)
        .start()
    )
