"""Parquet tables with atomic, idempotent commits.

Each commit is a regular Spark write to a new directory, and readers only load directories that contain
Spark's ``_SUCCESS`` marker. Partial writes are therefore never visible, on either HDFS or object
stores, and committed data is immutable. Only one job may write to a table at a time.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskscreen.operators.relational import (
    to_nullable_schema,
    get_latest_by_key,
    create_local_df,
)
from riskscreen.sources import files

SNAPSHOT_COMMIT_NAME = "~snapshot"


class Commit(NamedTuple):
    """The sequence number, name and data directory of a completed write."""

    number: int
    name: str
    folder: str


class CommitLog:
    """An append-only table that uses the commit name as an idempotency key.

    Each commit is stored in ``<path>/name=<name>/<number>-<attempt>``, so appending never lists other commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)

    def commits(self, *names: str) -> list[Commit]:
        """List completed commits in sequence order, optionally filtered by name."""
        name_glob = (
            "{" + ",".join(quote(name, safe="") for name in names) + "}"
            if names
            else "*"
        )
        commits = []
        for marker_path in files.glob(
            self.spark, f"{self.path}/name={name_glob}/*/_SUCCESS"
        ):
            commit_dir, name, sequence_number = re.fullmatch(
                r"(.*/name=([^/]*)/(\d+)-\w+)/_SUCCESS", marker_path
            ).groups()
            commits.append(Commit(int(sequence_number), unquote(name), commit_dir))
        return sorted(commits)

    def has(self, name: str) -> bool:
        """Return whether a completed commit with this name exists."""
        return bool(self.commits(name))

    def append(self, name: str, df: DataFrame, sequence_number: int = 0) -> bool:
        """Append ``df`` atomically. Skip the write and return False if ``name`` is already committed."""
        if self.has(name):
            return False
        writer = df.to(self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/name={quote(name, safe='')}/{sequence_number}-{uuid.uuid4().hex[:8]}"
        )
        return True

    def read(self, *names: str) -> DataFrame:
        """Read the committed rows, optionally filtered by commit name."""
        return self.scan(self.commits(*names))

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        if not commits:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(commit.folder for commit in commits)
        )


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``order_by`` values for each key.

    An upsert writes only its deduplicated input, so its cost scales with the delta rather than the table.
    Reads merge the deltas with older rows. Once there are enough commits and the deltas reach the size of
    the base commit, they are compacted into a snapshot, keeping total rewrites proportional to the data ingested.

    Each snapshot starts a new log, ``<path>/generation=<number>``, and only the latest log is listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_commits_to_fold: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = to_nullable_schema(schema)
        self._keys = keys
        self._order = order_by
        self._min_commits_to_fold = min_commits_to_fold

    def upsert(self, name: str, df: DataFrame) -> bool:
        """Upsert ``df`` atomically. Skip it and return False if ``name`` was committed since the last snapshot.

        Commits replayed from before the snapshot are merged again, which leaves the result unchanged.
        """
        _, commit_log = self._newest()
        n_commits = len(commit_log.commits())
        is_new = commit_log.append(
            name, get_latest_by_key(df, self._keys, self._order), n_commits
        )
        if n_commits + 1 >= self._min_commits_to_fold:
            base_size, *delta_sizes = (
                files.get_size_in_bytes(self._spark, commit.folder)
                for commit in commit_log.commits()
            )
            if sum(delta_sizes) >= base_size:
                self.fold()
        return is_new

    def fold(self) -> None:
        """Compact the current state into a snapshot that can be read without a shuffle."""
        self._generation(self._newest()[0] + 1).append(
            SNAPSHOT_COMMIT_NAME, self.read()
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        _, commit_log = self._newest()
        commits = commit_log.commits()
        return (
            get_latest_by_key(commit_log.scan(commits), self._keys, self._order)
            if len(commits) > 1
            else commit_log.scan(commits)
        )

    def _generation(self, generation: int) -> CommitLog:
        return CommitLog(
            self._spark, f"{self._path}/generation={generation}", self._schema
        )

    def _newest(self) -> tuple[int, CommitLog]:
        """Return the latest generation with a committed snapshot, and its log. Generation 0 needs no snapshot."""
        generations = (
            int(path.rpartition("=")[2])
            for path in files.glob(self._spark, f"{self._path}/generation=*")
        )
        latest = next(
            (
                n
                for n in sorted(generations, reverse=True)
                if self._generation(n).has(SNAPSHOT_COMMIT_NAME)
            ),
            0,
        )
        return latest, self._generation(latest)
