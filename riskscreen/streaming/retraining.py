"""Drift-triggered model retraining on streaming survey data."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskscreen.functions.classes import class_count
from riskscreen.functions.numeric import total
from riskscreen.operators import drift
from riskscreen.operators.drift import DriftThresholds
from riskscreen.operators.preparation import prepare_features
from riskscreen.operators.relational import collect_small, create_local_df
from riskscreen.plans.monitor import refresh_baselines
from riskscreen.plans.promote import DECISION_SCHEMA
from riskscreen.plans.train import RunTags, record_models
from riskscreen.plans.yearly import (
    MIN_CLASS_ROWS,
    RefreshSettings,
    register_and_promote,
)
from riskscreen.schema import CLASSES, FEATURE_TABLE_SCHEMA, HIGH_RISK, YEAR
from riskscreen.session import persisted
from riskscreen.sources.commits import CommitLog
from riskscreen.sources.registry import ManagedRegistry
from riskscreen.sources.yearly_stores import BaselineStore
from riskscreen.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

CLASS_COUNT_COLUMNS = tuple(f"n{k}" for k in CLASSES)
TOTALS_SCHEMA = f"{YEAR} int, imc_sum double, n0 bigint, n1 bigint, n2 bigint"
DRIFT_CHECK_SCHEMA = f"""
    batch bigint, {YEAR} int, n_rows bigint, imc_baseline double, imc_mean double, prop_baseline double,
    prop_clase2 double, alerta_imc boolean, alerta_clases boolean, retrained boolean"""


class DriftRetraining(StreamJob):
    """Prepares features and, on a drift alert, retrains, evaluates promotion and refreshes the baseline.

    After each micro-batch, all rows received for the latest survey year are compared with the latest
    baseline; late rows for earlier years are stored but do not trigger retraining. The drift check
    uses running totals, and retraining reads only the affected year. Retraining is deferred until
    there are at least ``min_rows`` rows. Each check is committed before retraining starts, so a batch
    replayed after a restart resumes the same retraining job instead of starting a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ManagedRegistry,
        baselines: BaselineStore,
        settings: RefreshSettings = RefreshSettings(),
        thresholds: DriftThresholds = DriftThresholds(),
        min_rows: int = 100,
    ):
        super().__init__(spark, folder)
        self._registry = registry
        self._baselines = baselines
        self._settings = settings
        self._thresholds = thresholds
        self._min_rows = min_rows
        self._totals = CommitLog(spark, f"{folder}/totals", TOTALS_SCHEMA)
        self._check_log = CommitLog(spark, f"{folder}/checks", DRIFT_CHECK_SCHEMA)
        self._decisions = CommitLog(
            spark, f"{folder}/decisions", f"batch bigint, {DECISION_SCHEMA}"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "retraining": prepare_features(stream_df).writeStream.foreachBatch(
                self._watch
            )
        }

    def history(self) -> DataFrame:
        """Return one row per drift check, with the promotion decision if it triggered retraining."""
        return self._check_log.read().join(self._decisions.read(), "batch", "left")

    def _features(self, year: int) -> CommitLog:
        return CommitLog(
            self.spark, f"{self.folder}/features/{year}", FEATURE_TABLE_SCHEMA
        )

    def _store(
        self, commit_name: str, batch_df: DataFrame, previous_totals_df: DataFrame
    ) -> None:
        """Append a batch to the per-year feature tables and commit the updated running totals."""
        class_counts = (class_count(k).alias(CLASS_COUNT_COLUMNS[k]) for k in CLASSES)
        with persisted(batch_df):
            batch_totals_df = batch_df.groupBy(YEAR).agg(
                F.sum("imc").alias("imc_sum"), *class_counts
            )
            yearly_totals = [row.asDict() for row in collect_small(batch_totals_df)]
            for year in (totals[YEAR] for totals in yearly_totals):
                self._features(year).append(
                    commit_name, batch_df.filter(F.col(YEAR) == year)
                )
        union_df = previous_totals_df.union(
            create_local_df(self.spark, yearly_totals, TOTALS_SCHEMA)
        )
        self._totals.append(
            commit_name,
            union_df.groupBy(YEAR).agg(
                *(F.sum(c).alias(c) for c in union_df.columns[1:])
            ),
        )

    def _watch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        self._store(commit_name, batch_df, self._totals.read(f"batch-{batch_id - 1}"))
        self._check_log.append(
            commit_name,
            self._check(self._totals.read(commit_name)).withColumn(
                "batch", F.lit(batch_id)
            ),
        )
        drift_check = self._check_log.read(commit_name).first()
        if drift_check and drift_check.retrained:
            logger.info(
                "drift in %d after batch %d; retraining", drift_check[YEAR], batch_id
            )
            self._retrain(commit_name, drift_check)

    def _check(self, totals_df: DataFrame) -> DataFrame:
        n_rows = total(map(F.col, CLASS_COUNT_COLUMNS))
        latest_df = (
            totals_df.orderBy(F.desc(YEAR))
            .limit(1)
            .withColumn("n_rows", n_rows)
            .withColumn("imc_mean", F.col("imc_sum") / n_rows)
            .withColumn("prop_clase2", F.col(CLASS_COUNT_COLUMNS[HIGH_RISK]) / n_rows)
        )
        alerts_df = drift.with_drift_alerts(
            drift.with_baseline(latest_df, self._baselines.newest()), self._thresholds
        )
        can_train = (n_rows >= self._min_rows) & (
            F.least(*CLASS_COUNT_COLUMNS) >= MIN_CLASS_ROWS
        )
        return alerts_df.withColumn("retrained", F.col("hay_alertas") & can_train)

    def _retrain(self, commit_name: str, drift_check: Row) -> None:
        feature_log = self._features(drift_check[YEAR])
        features_df = feature_log.read()
        tags = RunTags(drift_check[YEAR], feature_log.path, self._settings.family)
        job_id = f"drift-{drift_check[YEAR]}-{drift_check.n_rows}"
        record_models(
            features_df, self._registry, tags, self._settings.training, job_id
        )
        _, decision_df = register_and_promote(self._registry, self._settings, job_id)
        self._decisions.append(
            commit_name, decision_df.withColumn("batch", F.lit(drift_check.batch))
        )
        if not self._settings.baseline_needs_promotion or decision_df.first().promoted:
            refresh_baselines(features_df, self._baselines)
