"""Convert uploaded files into rows that can be appended to the raw tables."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json

from screenreach.operators.joins import salted_join
from screenreach.operators.ranking import number_rows
from screenreach.session import run_in_parallel, materialise
from screenreach.sources.layouts import TABLE_COLUMNS
from screenreach.sources.uploads import inspect_uploads, extract_full_records

# Columns added to each record during ingestion.
_INGESTION_COLUMNS = ("other_fields", "upload_id", "record_no", "load_date")


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find files with the same kind and content as an earlier upload (``first_upload_id``).

    Files are compared by digest to avoid shuffling their content. Empty files are ignored.
    """
    digest = sha2(to_json(struct("kind", "body")), 256).alias("digest")
    files = materialise(
        uploads.filter(col("body") != "").select("upload_id", "kind", digest)
    )
    first_uploads = files.groupBy("digest").agg(
        F.min("upload_id").alias("first_upload_id")
    )
    return (
        salted_join(files, first_uploads, "digest", ["upload_id"], "inner")
        .filter(col("upload_id") > col("first_upload_id"))
        .drop("digest")
    )


def extract_new_rows(
    uploads: DataFrame, load_date: datetime.date | None = None, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Extract the rows of new, valid files for each raw table, keyed by kind.

    A file is skipped if it is a duplicate or its ``upload_id`` is already in the table.
    ``row_seq`` continues from the table's maximum in upload order, so a new row takes precedence
    over an otherwise equal existing row. ``load_date`` defaults to today.
    """
    duplicate_ids = find_duplicate_files(uploads).select("upload_id")
    inspected_df = inspect_uploads(uploads)
    load_date_col = lit(load_date or datetime.date.today()).alias("load_date")

    def extract_for_table(kind: str, table: DataFrame) -> DataFrame:
        skip_ids = duplicate_ids
        if "upload_id" in table.columns:
            skip_ids = duplicate_ids.union(
                table.select("upload_id").dropna().distinct()
            )
        optional_cols = [
            name
            for name in table.columns
            if name not in (*TABLE_COLUMNS[kind], *_INGESTION_COLUMNS)
        ]
        records = extract_full_records(inspected_df, kind, optional_cols).select(
            struct("*").alias("record")
        )
        new_records = records.join(
            skip_ids, col("record.upload_id") == col("upload_id"), "left_anti"
        )
        numbered_df = number_rows(
            new_records, ["record.upload_id", "record.record_no"], "place"
        )
        next_seq = (table.agg(F.max("row_seq")).first()[0] or 0) + 1
        return numbered_df.select(
            (col("place") + next_seq).alias("row_seq"), "record.*", load_date_col
        )

    tasks = [partial(extract_for_table, kind, table) for kind, table in tables.items()]
    return dict(zip(tables, run_in_parallel(uploads.sparkSession, *tasks)))
