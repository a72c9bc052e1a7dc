"""Table-backed model registry: runs, versions, stage events and stored models."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskscreen.operators.versions import (
    VERSION_KEY,
    assign_new_versions,
    with_current_stage,
    with_run_metadata,
)
from riskscreen.schema import PRODUCTION, TABLE_SCHEMAS
from riskscreen.session import run_concurrently
from riskscreen.sources import files
from riskscreen.sources.commits import CommitLog
from riskscreen.sources.tables import read_table

RUNS_TABLE = "model_runs"
VERSIONS_TABLE = "model_versions"
STAGE_EVENTS_TABLE = "stage_events"
TREE_NODES_TABLE = "tree_nodes"


class Registry:
    """A read-only registry backed by a directory of plain Parquet tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a registry table."""
        return read_table(self.spark, self.folder, name)

    @property
    def runs(self) -> DataFrame:
        """One row per training run."""
        return self.table(RUNS_TABLE)

    @property
    def versions(self) -> DataFrame:
        """One row per registered version."""
        return self.table(VERSIONS_TABLE)

    @property
    def events(self) -> DataFrame:
        """One row per stage transition of a model version."""
        return self.table(STAGE_EVENTS_TABLE)

    @property
    def tree_nodes(self) -> DataFrame:
        """Tree nodes of externally trained forests, by run."""
        return self.table(TREE_NODES_TABLE)

    def model_path(self, run_id: str) -> str:
        """Return the directory of a run's saved model."""
        return f"{self.folder}/models/{quote(run_id, safe='')}"

    def staged(self, model_name: str | None = None) -> DataFrame:
        """Return model versions with their current stages, optionally filtered by model name."""
        versions_df = with_current_stage(self.versions, self.events)
        return (
            versions_df
            if model_name is None
            else versions_df.filter(F.col("model_name") == model_name)
        )

    def catalog(self, model_name: str | None = None) -> DataFrame:
        """Return the versions from :meth:`staged` joined with their run metadata."""
        return with_run_metadata(self.staged(model_name), self.runs)


class ManagedRegistry(Registry):
    """A writable registry backed by append-only tables.

    Every write is atomic and takes a ``job_id`` as its idempotency key, so an
    interrupted job is safe to rerun.
    """

    def log(self, name: str, schema: StructType | str | None = None) -> CommitLog:
        """Return the commit log for a standard table, or for a custom table with the given schema."""
        return CommitLog(
            self.spark, f"{self.folder}/{name}", schema or TABLE_SCHEMAS[name]
        )

    def table(self, name: str) -> DataFrame:
        return self.log(name).read()

    def import_from(
        self,
        source: Registry,
        tables: Sequence[str] = (RUNS_TABLE, VERSIONS_TABLE, STAGE_EVENTS_TABLE),
    ) -> "ManagedRegistry":
        """Seed this registry with a copy of another registry's tables. Each table is imported only once."""
        copy_actions = [
            partial(self.log(name).append, "import", source.table(name))
            for name in tables
        ]
        run_concurrently(self.spark, copy_actions)
        return self

    def register(self, job_id: str, runs_df: DataFrame) -> DataFrame:
        """Register each finished, unregistered run as its model's next version and return the new versions."""
        commit_log = self.log(VERSIONS_TABLE)
        commit_log.append(job_id, assign_new_versions(runs_df, self.versions))
        return commit_log.read(job_id)

    def change_stages(self, job_id: str, transitions_df: DataFrame) -> None:
        """Append ``(model_name, version, stage)`` transitions as the latest events. Event numbers may have gaps."""
        max_event_no = self.events.agg(F.max("event_no")).scalar()
        sort_keys = ["model_name", F.col("stage") == PRODUCTION, "version"]
        sorted_df = transitions_df.repartition("model_name").sortWithinPartitions(
            sort_keys
        )
        event_no = F.zeroifnull(max_event_no) + 1 + F.monotonically_increasing_id()
        events_df = sorted_df.select(
            event_no.alias("event_no"),
            *VERSION_KEY,
            "stage",
            F.localtimestamp().alias("changed_at"),
        )
        self.log(STAGE_EVENTS_TABLE).append(job_id, events_df)


def open_registry(spark: SparkSession, base_dir: str) -> Registry:
    """Open a directory as a read-only registry if it holds plain Parquet tables, or as a managed one otherwise."""
    registry_cls = (
        Registry
        if files.exists(spark, f"{base_dir}/{VERSIONS_TABLE}.parquet")
        else ManagedRegistry
    )
    return registry_cls(spark, base_dir)
