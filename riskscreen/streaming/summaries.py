"""Streaming jobs that incrementally maintain summary tables.

Running aggregates are held in Spark's checkpointed state. Each micro-batch upserts the summary rows
it changed, so late data updates the corresponding day or hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskscreen.operators import drift, validation
from riskscreen.operators.drift import Baseline, DriftThresholds
from riskscreen.operators.prediction_log import PREDICTION_ID
from riskscreen.operators.validation import REQUEST_ID
from riskscreen.operators.versions import get_latest_events, build_serving_table
from riskscreen.sources.commits import KeyedTable
from riskscreen.streaming.runner import StreamJob, drain


class _SummaryJob(StreamJob):
    """Aggregates a stream and upserts the results by ``key``; the latest batch takes precedence."""

    key: str
    schema: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark,
            f"{folder}/table",
            f"{self.schema}, batch bigint",
            [self.key],
            ["batch"],
        )

    def read(self) -> DataFrame:
        """Read the summary table."""
        return self._table.read().drop("batch")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "summary": self._totals(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store)
        }

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _store(self, totals_df: DataFrame, batch_id: int) -> None:
        if not self._table.upsert(
            f"batch-{batch_id}",
            self._finish(totals_df).withColumn("batch", F.lit(batch_id)),
        ):
            drain(totals_df)


class DailyDrift(_SummaryJob):
    """Computes drift statistics and alerts per serving date from deduplicated predictions."""

    key = "day"
    schema = "day date, n bigint, imc_mean double, prop_clase2 double, alerta_imc boolean, alerta_clases boolean"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline = Baseline(),
        thresholds: DriftThresholds = DriftThresholds(),
    ):
        super().__init__(spark, folder)
        self._baseline = baseline
        self._thresholds = thresholds

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        deduplicated_df = stream_df.filter(F.isnotnull("served_at")).dropDuplicates(
            [PREDICTION_ID]
        )
        return drift.compute_population_statistics(
            deduplicated_df, [F.col("served_at").cast("date").alias("day")]
        )

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        alerts_df = drift.with_drift_alerts(
            drift.with_baseline(totals_df, self._baseline), self._thresholds
        )
        return alerts_df.withColumnRenamed("n_registros", "n")


class RejectionRates(_SummaryJob):
    """Counts deduplicated requests, rejections and violations of each validation rule by hour received."""

    key = "hour_start"
    schema = """
        hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, n_missing bigint, n_range bigint,
        n_fraction bigint, rejected_share double"""

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        # date_trunc would convert through the session time zone and shift hours in the spring DST gap.
        hour = F.expr(
            "cast(date(received_at) AS timestamp_ntz) + make_dt_interval(0, hour(received_at))"
        )
        requests_df = stream_df.select(
            REQUEST_ID,
            hour.alias("hour_start"),
            validation.violation_text().alias("faults"),
        )
        return (
            validation.deduplicate_requests(requests_df)
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(F.col("faults") != "").alias("n_rejected"),
                *(
                    F.count_if(F.col("faults").contains(f":{rule}")).alias(f"n_{rule}")
                    for rule in validation.RULES
                ),
            )
        )

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "rejected_share", F.col("n_rejected") / F.col("n_requests")
        )


class ServingVersions(_SummaryJob):
    """Tracks each model's production and staging versions from stage events that may arrive out of order."""

    key = "model_name"
    schema = """
        model_name string, production_version bigint, staging_version bigint, n_archived bigint,
        last_event_no bigint"""
    # Archiving one version can put an unchanged version back in service, so every batch needs all versions.
    output_mode = "complete"

    def _totals(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_events(stream_df)

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        return build_serving_table(totals_df)
