"""Parse CSV uploads from district offices, stored as one row of text per file.

Each file has its own column order, so Spark's CSV reader, which applies one header to all files
in a scan, cannot be used. The text is parsed with built-in expressions instead. All
transformations are stateless and shuffle-free, so they work on batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    nullif,
    nullifzero,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from screenreach.functions.rules import is_first_time
from screenreach.functions.text import present
from screenreach.settings import RULES, Rules
from screenreach.sources.layouts import HEADERS, KINDS

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# Stray quotes, unclosed quotes and lone carriage returns are treated as literal text.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def _split_record(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _split_body(body: Column) -> Column:
    text = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")
    return transform(records, _split_record)


def _count_missing_columns(kind: str) -> Column:
    return sum(
        (~arrays_overlap("header", lit(list(aliases)))).cast("int")
        for aliases in HEADERS[kind].values()
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each file into ``lines`` of fields, with the first as ``header``, and validate it.

    Adds a ``status``, the ``missing_count`` of required columns and, for valid files, a
    ``record_count``.
    """
    kind = col("kind")
    header = col("header")
    lines = col("lines")
    missing_count = coalesce(
        *[when(kind == name, _count_missing_columns(name)) for name in KINDS]
    )
    status = (
        when(kind.isNull() | ~kind.isin(*KINDS), "unknown_kind")
        .when(header.isNull(), "empty")
        .when(col("missing_count") > 0, "missing_columns")
        .when(
            exists(lines, lambda fields: size(fields) > size(header)), "too_many_fields"
        )
        .otherwise("ok")
    )
    return (
        uploads.withColumn("lines", _split_body(col("body")))
        .withColumn("header", get(lines, 0))
        .withColumn("missing_count", missing_count)
        .withColumn("status", status)
        .withColumn(
            "record_count", when(col("status") == "ok", size(lines) - 1).cast("long")
        )
    )


def _explode_records(inspected_df: DataFrame, kind: str) -> DataFrame:
    """Explode valid files of ``kind`` into one row per record, with raw required columns."""
    positions = {
        column: coalesce(
            *[nullifzero(array_position("header", name)) for name in aliases]
        )
        for column, aliases in HEADERS[kind].items()
    }
    files_df = inspected_df.filter(col("kind") == kind).withColumns(positions)
    # A status filter would be pushed down to the scan and parse each file multiple times.
    records = when(col("status") == "ok", F.slice("lines", 2, size("lines")))
    return files_df.select(
        "upload_id", "header", *positions, posexplode(records).alias("index", "fields")
    ).select(
        "upload_id",
        (col("index") + 1).cast("long").alias("record_no"),
        "header",
        "fields",
        *[
            try_element_at("fields", col(name).cast("int")).alias(name)
            for name in positions
        ],
    )


def extract_upload_records(inspected_df: DataFrame, kind: str) -> DataFrame:
    """Return each record's required columns as strings, with missing values as null."""
    columns = [present(col(name)).alias(name) for name in HEADERS[kind]]
    return _explode_records(inspected_df, kind).select(
        "upload_id", "record_no", *columns
    )


def extract_full_records(
    inspected_df: DataFrame, kind: str, optional_columns: list[str]
) -> DataFrame:
    """Return each record's raw required and optional columns, with empty strings as null.

    Any other non-empty fields are preserved in ``other_fields`` as a JSON list of name/value pairs.
    """
    known_columns = [
        *optional_columns,
        *[name for aliases in HEADERS[kind].values() for name in aliases],
    ]
    named_fields = zip_with(
        "header",
        "fields",
        lambda name, value: struct(name.alias("name"), value.alias("value")),
    )
    other_fields = F.filter(
        named_fields,
        lambda cell: ~cell["name"].isin(known_columns) & (cell["value"] != ""),
    )
    values = {name: col(name) for name in HEADERS[kind]} | {
        name: get("fields", array_position("header", name).cast("int") - 1)
        for name in optional_columns
    }
    return _explode_records(inspected_df, kind).select(
        *[nullif(value, lit("")).alias(name) for name, value in values.items()],
        nullif(to_json(other_fields), lit("[]")).alias("other_fields"),
        "upload_id",
        "record_no",
    )


def extract_invitee_cells(inspected_df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Unpivot invitation lists to one row per cell, preserving any columns the sender added."""
    records_df = _explode_records(inspected_df, "invitees").withColumns(
        {
            "id": present(col("id")),
            "first_time": is_first_time(col("first_flag"), rules),
        }
    )
    # The header is never empty here; posexplode_outer just avoids an inferred non-empty filter.
    return records_df.select(
        "*", posexplode_outer("header").alias("index", "column_name")
    ).select(
        "upload_id",
        "record_no",
        (col("index") + 1).alias("column_no"),
        "column_name",
        nullif(get("fields", "index"), lit("")).alias("cell"),
        "id",
        "first_time",
    )
