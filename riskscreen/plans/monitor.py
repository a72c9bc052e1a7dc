"""Jobs that maintain baselines and publish drift reports and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskscreen.operators import drift, prediction_log
from riskscreen.operators.drift import Baseline, DriftThresholds
from riskscreen.operators.versions import VERSION_KEY
from riskscreen.schema import CONTINUOUS_FEATURES, TARGET, YEAR
from riskscreen.session import materialize
from riskscreen.sources.sinks import replace_partitions, write_json
from riskscreen.sources.tables import read_output
from riskscreen.sources.yearly_stores import BaselineStore


def _compute_drift_results(
    df: DataFrame,
    by: Sequence[str],
    baseline: Baseline | BaselineStore,
    thresholds: DriftThresholds,
) -> DataFrame:
    """Compute drift results per group and materialize them for reuse by the report and the caller."""
    # Only a full outer join adds no null filter to either side, so both can reuse any shuffle in ``df``.
    stats_df = drift.compute_population_statistics(df, by).join(
        drift.class_share_map(df, by), list(by), "full"
    )
    if isinstance(baseline, BaselineStore):
        comparison_df = drift.with_previous_baseline(stats_df, baseline.read())
    else:
        comparison_df = drift.with_baseline(stats_df, baseline)
    return materialize(drift.with_drift_alerts(comparison_df, thresholds), "drift")


def report_yearly_drift(
    df: DataFrame,
    output_path: str,
    baseline: Baseline | BaselineStore = Baseline(),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Write one JSON drift report per survey year in ``df`` and return the unrounded results.

    If ``baseline`` is a store, each year is compared with the latest baseline from an earlier year, never its own.
    """
    results_df = _compute_drift_results(df, [YEAR], baseline, thresholds)
    replace_partitions(
        drift.build_report_documents(results_df, [YEAR], thresholds),
        output_path,
        YEAR,
        file_format="json",
    )
    return results_df


def report_served_drift(
    log_df: DataFrame,
    output_path: str,
    baseline: Baseline = Baseline(),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Write JSON ``reports``, one per model version in the prediction log, and return the unrounded results."""
    predictions_df = prediction_log.deduplicate_predictions(
        log_df, *VERSION_KEY, *CONTINUOUS_FEATURES, TARGET
    )
    results_df = _compute_drift_results(
        predictions_df, VERSION_KEY, baseline, thresholds
    )
    write_json(
        drift.build_report_documents(results_df, VERSION_KEY, thresholds),
        f"{output_path}/reports",
    )
    return results_df


def refresh_baselines(df: DataFrame, store: BaselineStore) -> None:
    """Upsert the baseline for each survey year in ``df``."""
    store.upsert(drift.baselines(drift.compute_population_statistics(df, [YEAR])))


def monitor_year_over_year(
    df: DataFrame, store: BaselineStore, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Upsert each year's baseline and check for drift against the previous stored baseline, in a single pass."""
    stats_df = materialize(
        drift.compute_population_statistics(df, [YEAR]), "statistics"
    )
    store.upsert(drift.baselines(stats_df))
    return drift.with_drift_alerts(
        drift.with_previous_baseline(stats_df, store.read()), thresholds
    )


def record_department_alerts(
    log_df: DataFrame,
    training_df: DataFrame,
    output_path: str,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Overwrite the alert partitions for the weeks in ``log_df`` and return the full alert table."""
    alerts_df = prediction_log.compute_department_alerts(
        log_df, training_df, thresholds
    )
    replace_partitions(
        alerts_df,
        output_path,
        "week_start",
        scope=prediction_log.with_week_start(log_df),
    )
    return read_output(log_df.sparkSession, output_path, alerts_df.schema)
