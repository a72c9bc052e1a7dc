"""Drift monitoring and prediction log queries."""

from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators import drift
from riskscreen.operators.prediction_log import audit_daily_predictions
from riskscreen.operators.relational import collect_small, create_local_df
from riskscreen.operators.validation import get_valid_requests
from riskscreen.operators.versions import VERSION_KEY
from riskscreen.plans import monitor
from riskscreen.schema import YEAR
from riskscreen.session import new_scratch_path
from riskscreen.sources.tables import read_table
from riskscreen.sources.yearly_stores import BaselineStore

ARCHIVE_TABLE = "feature_archive"
PREDICTION_LOG_TABLE = "prediction_log"


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived year's drift from the training baseline, as published in its JSON report."""
    results = monitor.report_yearly_drift(
        read_table(spark, data_dir, ARCHIVE_TABLE), new_scratch_path(spark, "reports")
    )
    return drift.round_drift_results(results).drop(
        "distribucion", "imc_baseline", "prop_baseline"
    )


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each year's baseline in order, repeat the latest upsert, and return the stored baselines."""
    archive = read_table(spark, data_dir, ARCHIVE_TABLE)
    store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    baselines = drift.baselines(drift.compute_population_statistics(archive, [YEAR]))
    sorted_baselines = sorted(collect_small(baselines))
    for baseline in sorted_baselines + sorted_baselines[-1:]:
        store.upsert(create_local_df(spark, [baseline.asDict()], baselines.schema))
    return store.read()


def drift_against_previous_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived year with the previous year's stored baseline."""
    store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    results = monitor.monitor_year_over_year(
        read_table(spark, data_dir, ARCHIVE_TABLE), store
    )
    imc_drift_columns = ("imc_baseline", "imc_mean", "cambio_pct", "alerta_imc")
    return results.select(
        YEAR,
        "baseline_year",
        *imc_drift_columns,
        "prop_baseline",
        "prop_clase2",
        "alerta_clases"
    )


def prediction_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift tests on the predictions served by each model version."""
    results = monitor.report_served_drift(
        read_table(spark, data_dir, PREDICTION_LOG_TABLE),
        new_scratch_path(spark, "reports"),
    )
    drift_columns = (
        "prop_clase2",
        "cambio_pct",
        "alerta_imc",
        "cambio_absoluto",
        "alerta_clases",
        "n_alertas",
    )
    return results.select(
        *VERSION_KEY, "n_registros", *drift.STATISTICS, *drift_columns
    )


def department_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return weekly alerts for departments whose scored population drifted from their own baseline."""
    prediction_log = read_table(spark, data_dir, PREDICTION_LOG_TABLE)
    archive = read_table(spark, data_dir, ARCHIVE_TABLE)
    return monitor.record_department_alerts(
        prediction_log, archive, new_scratch_path(spark, "alerts")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean over valid requests with its mean in the archive."""
    requests = get_valid_requests(read_table(spark, data_dir, "score_requests"))
    return drift.compute_feature_drift(
        requests, read_table(spark, data_dir, ARCHIVE_TABLE)
    )


def imc_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the BMI distributions of consecutive archived years."""
    return drift.compute_ks_distance(read_table(spark, data_dir, ARCHIVE_TABLE))


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, late-arriving rows and invalid predictions in the prediction log per day."""
    return audit_daily_predictions(read_table(spark, data_dir, PREDICTION_LOG_TABLE))
