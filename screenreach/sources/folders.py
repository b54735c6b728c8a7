"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from screenreach.errors import SetupError


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    # A dotted lookup would search the classpath once for each part of the name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_encodable_path(spark: SparkSession, path: str) -> None:
    """Raise ``SetupError`` if the JVM cannot encode a local path, e.g. in a non-UTF-8 locale."""
    file_system, _ = locate(spark, path)
    try:
        if file_system.getScheme() == "file":
            spark._jvm.java.io.File(path).toPath()
    except IllegalArgumentException as error:
        raise SetupError(
            f"To write {path}, start Spark with LC_ALL=C.UTF-8."
        ) from error


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files or folders that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    file_system, hadoop_path = locate(spark, path)
    _, temp_path = locate(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise SetupError(
            f"Could not create {path}. Is another job writing to the same folder?"
        )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json_atomic`."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
