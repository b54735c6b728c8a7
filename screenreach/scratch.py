"""Temporary tables and worker files in the shared folder, with automatic cleanup."""

import io
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from screenreach.session import generate_folder_path
from screenreach.sources.folders import locate

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parent
_configured_contexts = weakref.WeakSet()
_worker_setup_lock = Lock()


def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def configure_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers, unless it was submitted as an archive.

    Sending an Arrow batch to a worker holds several copies of it off-heap, so batches are also
    limited to 4 MiB, unless the session already configures a size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")
    with _worker_setup_lock:
        if spark.sparkContext in _configured_contexts or not _PACKAGE.is_dir():
            return
        file_system, hadoop_path = locate(
            spark, f"{generate_folder_path(spark, 'library')}.zip"
        )
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(_build_library_archive())
        finally:
            stream.close()
        file_system.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _configured_contexts.add(spark.sparkContext)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as the query finishes."""
    with ExitStack() as exit_stack:
        if spark.conf.get(SHUFFLE_CLEANUP) != "true":
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            exit_stack.callback(spark.conf.set, SHUFFLE_CLEANUP, "false")
        yield


class Scratch:
    """Manage a job's intermediate Parquet tables, each in a new folder on shared storage.

    A stored table survives executor loss, so its shuffle files are deleted immediately. The table
    itself is deleted when it is released, the ``with`` block exits, or the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: dict[DataFrame, tuple] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet, and return a DataFrame that reads the written files."""
        spark = self._spark
        path = generate_folder_path(spark, "scratch")
        with _enable_shuffle_cleanup(df.sparkSession):
            df.write.parquet(path, compression="zstd")
        table = spark.read.schema(df.schema).parquet(path)
        file_system, hadoop_path = self._made[table] = locate(spark, path)
        file_system.deleteOnExit(hadoop_path)
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table stored by this instance. This is a no-op for any other DataFrame."""
        if table in self._made:
            file_system, hadoop_path = self._made.pop(table)
            file_system.delete(hadoop_path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for table in list(self._made):
            self.release(table)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and keep it until the application ends, so lazy results can read it."""
    return Scratch(df.sparkSession).store(df)
