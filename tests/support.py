"""Test helpers for building small raw tables and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from screenreach.plans.sql import build_sql_statement
from screenreach.settings import ModelSettings

# String columns of each raw table, in the order used by test records.
FIELDS = {
    "exams": ("id", "age", "address", "exam_date", "result"),
    "socio": ("id", "edu", "eco"),
    "calls": ("id", "area", "invite_items", "trace_time", "state", "memo"),
    "invitees": ("id", "first_flag", "full_name", "phone", "note"),
    "uploads": ("kind", "body", "file_name"),
}

# Load dates, assigned to rows round-robin.
LOAD_DATES = (
    date(2021, 5, 1),
    date(2022, 12, 31),
    None,
    date(2023, 1, 1),
    date(2024, 2, 29),
)

# A small model for tests that do not check model quality.
SMALL_MODEL = ModelSettings(trees=3, min_leaf_rows=5, feature_share=0.5)


def create_arrow_table(
    table_name: str, records: Iterable[tuple], first: int = 1
) -> pyarrow.Table:
    """Build a raw table with rows numbered from `first`. Omitted trailing values are null."""
    key_column = "upload_id" if table_name == "uploads" else "row_seq"
    string_fields = [(name, pyarrow.string()) for name in FIELDS[table_name]]
    schema = pyarrow.schema([(key_column, pyarrow.int64()), *string_fields])
    rows = [
        dict(zip(schema.names, (row_number, *record)))
        for row_number, record in enumerate(records, first)
    ]
    table = pyarrow.Table.from_pylist(rows, schema)
    if table_name in ("invitees", "uploads"):
        return table
    load_dates = [LOAD_DATES[row[key_column] % len(LOAD_DATES)] for row in rows]
    return table.append_column("load_date", pyarrow.array(load_dates, pyarrow.date32()))


def create_raw_df(
    spark: SparkSession, table_name: str, records: Iterable[tuple], first: int = 1
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, records, first))


def write_tables(folder: Path, **records: Iterable[tuple]) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are written empty."""
    for table_name in FIELDS:
        table = create_arrow_table(table_name, records.get(table_name, ()))
        pyarrow.parquet.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def write_file(
    path: Path, rows: list, encoding: str = "utf-8", line_terminator: str = "\n"
) -> str:
    """Write a CSV file with the standard library writer and return its path."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )


def connect_duckdb(data_dir: str, **filters: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per raw table, applying any per-table filters."""
    connection = duckdb.connect()
    for table_name in FIELDS:
        query = f"SELECT * FROM '{data_dir}/{table_name}.parquet' WHERE {filters.get(table_name, 'true')}"
        connection.execute(f"CREATE VIEW {table_name} AS {query}")
    return connection


def run_reference_sql(query_name: str, data_dir: str, **filters: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir, **filters)
        .sql(build_sql_statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_initial_plan(df: DataFrame) -> str:
    """Return the initial physical plan, which determines what Spark shuffles first."""
    return df._jdf.queryExecution().sparkPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
