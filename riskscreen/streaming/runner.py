"""Utilities for running streaming jobs with durable, disk-backed state.

None of the jobs sets a watermark: duplicates and late rows may arrive months later, and each record
must still be counted exactly once. State therefore retains every key, so it is stored in RocksDB
rather than on the executor heap.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskscreen.schema import TABLE_SCHEMAS

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    With ``available_now``, the job processes all available data and stops. ``state_partitions`` defaults
    to the session's shuffle partition count and cannot change after the job's first run.
    """

    available_now: bool = False
    state_partitions: int | None = None


def read_input_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the declared schema of a standard table."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def drain(batch_df: DataFrame) -> None:
    """Write a replayed, already stored micro-batch to the noop sink. Spark only commits state if the batch runs."""
    batch_df.write.format("noop").mode("overwrite").save()


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob:
    """Base class for streaming jobs that store their outputs and checkpoints under one folder.

    Restarting a job with the same folder resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""
        raise NotImplementedError

    def start(
        self, stream_df: DataFrame, options: StreamOptions = StreamOptions()
    ) -> list[StreamingQuery]:
        """Start the job's queries on ``stream_df``. The session's state store settings override the defaults."""
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        queries = []
        # Each query copies the session config at startup, so the overrides can be reverted afterwards.
        with _override_session_conf(self.spark, settings):
            for name, writer in self.writers(stream_df).items():
                writer = (
                    writer.trigger(availableNow=True)
                    if options.available_now
                    else writer
                )
                queries.append(
                    writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
                )
        return queries
