"""Spark session setup, the shared working folder, and checkpointing and concurrency helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from screenreach.errors import SetupError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has a row per person, so keep it on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Folds and micro-batches repeat the same stages; a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Training makes thousands of tiny broadcasts, each allocating a full block (4 MiB by default).
    "spark.broadcast.blockSize": "256k",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master, memory and partitions are left to the submitter."""
    builder = SparkSession.builder.appName("screenreach")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def _create_temp_folder() -> str:
    """Create a temporary folder, deleted at interpreter exit because it holds personal data."""
    temp_folder = tempfile.mkdtemp(prefix="screenreach-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the working folder shared by all executors, and default checkpoints to it.

    The folder must be configured on a cluster. Only local mode falls back to a temporary one.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise SetupError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = _create_temp_folder()
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique folder path under the shared working folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark work in concurrent threads, and return the results in input order."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
