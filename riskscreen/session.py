"""SparkSession setup, shared scratch space and concurrent job submission."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Boosting checkpoints every few iterations to truncate lineage, and only reads the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

T = TypeVar("T")


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("riskscreen").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    if master and master.startswith("local") and os.name == "posix":
        # Loopback TCP adds latency to every Python task, which slows jobs with hundreds of short passes.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=spark_conf or {}).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskscreen-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_directory(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory in the shared scratch space and delete it when the ``with`` block exits."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        new_scratch_path(spark, purpose)
    )
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {hadoop_path}")
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
