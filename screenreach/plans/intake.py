"""Jobs that validate, parse and ingest the CSV files uploaded by district offices."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from screenreach.operators.deliveries import extract_new_rows, find_duplicate_files
from screenreach.session import generate_folder_path
from screenreach.settings import RULES, Rules
from screenreach.sources.layouts import KINDS
from screenreach.sources.tables import read_table, read_tables, store_table
from screenreach.sources.uploads import (
    inspect_uploads,
    extract_invitee_cells,
    extract_upload_records,
)


def _load_inspected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_uploads(read_table(spark, data_dir, "uploads"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each uploaded file.

    The status is the first of ``unknown_kind``, ``empty``, ``missing_columns`` and
    ``too_many_fields`` that applies, otherwise ``ok``. Only valid files have a record count.
    """
    uploads = _load_inspected_uploads(spark, data_dir)
    return uploads.select("upload_id", "status", "missing_count", "record_count")


def read_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from valid exam files, accepting either spelling of the address header."""
    return extract_upload_records(_load_inspected_uploads(spark, data_dir), "exams")


def read_socio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from valid education and economic code files, numbered in file order."""
    return extract_upload_records(_load_inspected_uploads(spark, data_dir), "socio")


def read_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from valid call logs, numbered in file order."""
    return extract_upload_records(_load_inspected_uploads(spark, data_dir), "calls")


def read_invitee_files(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Read valid invitation lists as one row per cell, to preserve any extra columns."""
    return extract_invitee_cells(_load_inspected_uploads(spark, data_dir), rules)


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a different upload id, which would double-count visits."""
    return find_duplicate_files(read_table(spark, data_dir, "uploads"))


def load_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_date: str | None = None,
) -> DataFrame:
    """Ingest all four kinds of upload as one batch of raw tables in the ``delivery`` folder.

    Invalid, duplicate and previously ingested files are skipped. Rows are stamped with
    ``load_date`` (an ISO date such as 2024-03-31), which defaults to today. The batch can then be
    merged or appended to the raw tables. Returns a manifest with the target table and
    ``row_seq`` of each loaded record.
    """
    batch_dir = f"{output or generate_folder_path(spark, 'output')}/delivery"
    batch_date = datetime.date.fromisoformat(load_date) if load_date else None
    uploads, *tables = read_tables(spark, data_dir, "uploads", *KINDS)
    manifests = [
        store_table(new_rows, batch_dir, f"{kind}.parquet").select(
            "upload_id", "record_no", lit(kind).alias("table_name"), "row_seq"
        )
        for kind, new_rows in extract_new_rows(
            uploads, batch_date, **dict(zip(KINDS, tables))
        ).items()
    ]
    return reduce(DataFrame.union, manifests)
