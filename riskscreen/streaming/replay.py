"""Replay a stored table through a streaming job to backfill a new deployment."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscreen.session import new_scratch_path
from riskscreen.sources import files
from riskscreen.sources.tables import read_output
from riskscreen.streaming.runner import StreamJob, StreamOptions

DEFAULT_NUM_BATCHES = 3


def assign_round_robin(num_batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Assign batch IDs round-robin, regardless of row content or timestamps."""
    return F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))


class ReplayBatches:
    """Stages all rows of a table, unchanged, in partitions ``0 .. num_batches - 1`` given by ``batch_id_col``."""

    def __init__(
        self,
        df: DataFrame,
        num_batches: int = DEFAULT_NUM_BATCHES,
        batch_id_col: Column | None = None,
    ):
        self.table = df
        self.count = num_batches
        self._root = new_scratch_path(df.sparkSession, "deliveries")
        batched_df = df.withColumn(
            "delivery",
            assign_round_robin(num_batches) if batch_id_col is None else batch_id_col,
        )
        batched_df.write.partitionBy("delivery").parquet(self._root)

    def folder(self, batch_id: int) -> str:
        """Return a batch's staging directory. The directory does not exist for an empty batch."""
        return f"{self._root}/delivery={batch_id}"

    def read(self, batch_id: int) -> DataFrame:
        """Read a staged batch that has not been replayed yet."""
        return read_output(
            self.table.sparkSession, self.folder(batch_id), self.table.schema
        )


class Replay:
    """Context manager that runs a streaming job and feeds it staged batches, one per micro-batch."""

    def __init__(self, job: StreamJob, batches: ReplayBatches):
        self._job = job
        self._deliveries = batches
        self._inbox = new_scratch_path(job.spark, "inbox")
        # State is about as large as the table, so use one state partition per scan task and at least one per core.
        num_partitions = max(
            batches.table.rdd.getNumPartitions(),
            job.spark.sparkContext.defaultParallelism,
        )
        self._options = StreamOptions(state_partitions=num_partitions)
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "Replay":
        files.make_directory(self._job.spark, self._inbox)
        self.restart()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._stop()

    def restart(self) -> None:
        """Stop the job if it is running, then start it from its checkpoints."""
        self._stop()
        reader = self._job.spark.readStream.schema(self._deliveries.table.schema)
        self._queries = self._job.start(
            reader.parquet(self._inbox, recursiveFileLookup=True), self._options
        )

    def deliver(self, batch_id: int) -> None:
        """Move a batch into the input directory and block until the job has processed it."""
        spark = self._job.spark
        staging_dir = self._deliveries.folder(batch_id)
        if files.exists(spark, staging_dir):
            files.move(spark, staging_dir, f"{self._inbox}/{batch_id}")
        for query in self._queries:
            # The first call can return early if a poll listed the input directory just before the batch arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def _stop(self) -> None:
        for query in self._queries:
            query.stop()


def replay(
    job: StreamJob, batches: ReplayBatches, restart_before: Collection[int] = ()
) -> None:
    """Replay all batches through a job, restarting it before each batch ID in ``restart_before``."""
    with Replay(job, batches) as runner:
        for batch_id in range(batches.count):
            if batch_id in restart_before:
                runner.restart()
            runner.deliver(batch_id)
