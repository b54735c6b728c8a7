"""Read raw Parquet tables and write job results."""

import uuid
from collections.abc import Callable
from functools import partial

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenreach.errors import InputError
from screenreach.session import run_in_parallel, generate_folder_path
from screenreach.sources.folders import exists, read_json, write_json_atomic
from screenreach.sources.layouts import TABLE_COLUMNS, require_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet`` and validate its required columns."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise InputError(f"The {name} input is absent: {path}.")
    # Merge schemas because appended deliveries have columns that the original files lack.
    return require_columns(
        spark.read.parquet(path, mergeSchema=True), TABLE_COLUMNS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables from one folder, listing their files in parallel."""
    return run_in_parallel(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream raw rows from the existing and newly arriving Parquet files in ``input_dir``."""
    if not exists(spark, input_dir):
        raise InputError(f"The {name} input is absent: {input_dir}.")
    schema = require_columns(
        spark.read.parquet(input_dir), TABLE_COLUMNS[name], name
    ).schema
    return spark.readStream.schema(schema).parquet(input_dir)


def store_table(
    rows: DataFrame, output: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``<output>/<name>``, and return a DataFrame that reads the written files.

    Without an ``output``, the table is written to a new folder under the shared working folder.
    """
    spark = rows.sparkSession
    path = f"{output or generate_folder_path(spark, 'output')}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def read_or_build_table(
    spark: SparkSession,
    output: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: str | None = None,
) -> DataFrame:
    """Read a table under ``output``, building it first unless an earlier run committed it."""
    manifest_path = f"{output}/{name}.json"
    if exists(spark, manifest_path):
        manifest = read_json(spark, manifest_path)
        schema = (
            StructType.fromJson(manifest["schema"]) if "schema" in manifest else None
        )
        return spark.read.load(f"{output}/{manifest['folder']}", "parquet", schema)
    attempt_folder = f"{name}-{uuid.uuid4().hex}"
    table = store_table(build(), output, attempt_folder, partition_by)
    write_json_atomic(
        spark,
        manifest_path,
        {"folder": attempt_folder, "schema": table.schema.jsonValue()},
    )
    return table


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), struct_type)
