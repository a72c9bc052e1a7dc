"""Check the results of end-to-end job queries against reference values that DuckDB derives from the prepared rows."""

from statistics import fmean

import pytest

from riskscreen.operators.drift import Baseline
from riskscreen.queries import (
    preparation_sql,
    registry,
    registry_sql,
    scoring_sql,
    streams,
    training,
)
from riskscreen.schema import DEFAULT_MODEL, MODEL_TYPES
from tests.support import assert_same_rows, classify_by_imc, macro_f1, run_sql, values


def count_prepared_rows_by_year(data_dir):
    sql = f"SELECT survey_year, list([imc, clase]) FROM ({preparation_sql.PREPARED_FEATURES}) GROUP BY 1 ORDER BY 1"
    return dict(run_sql(sql, data_dir)[1])


def get_serving_forest(data_dir):
    sql = f"SELECT version, f1_macro FROM ({registry_sql.PRODUCTION_MODELS}) WHERE model_name = '{DEFAULT_MODEL}'"
    return run_sql(sql, data_dir)[1][0]


def passes_promotion_policy(f1, production_f1):
    return f1 >= 0.65 and (production_f1 is None or f1 >= production_f1 - 0.05)


def assert_summary_matches_rows(summary, rows):
    assert summary.n_rows == len(rows)
    assert summary.imc_mean == pytest.approx(fmean(imc for imc, _ in rows), abs=1e-4)
    assert summary.proporcion_clase2 == pytest.approx(
        fmean(label == 2 for _, label in rows), abs=1e-4
    )


def test_yearly_refresh_trains_on_latest_year_and_compares_with_production(
    spark, sample_dir
):
    (summary,) = training.yearly_refresh(spark, sample_dir).collect()
    year, rows = max(count_prepared_rows_by_year(sample_dir).items())
    assert_summary_matches_rows(summary, rows)
    assert summary.survey_year == year
    assert (summary.production_version, summary.f1_production) == get_serving_forest(
        sample_dir
    )
    assert summary.best_model in MODEL_TYPES and summary.best_f1 >= summary.f1_new
    assert summary.version > summary.production_version
    assert summary.promoted == passes_promotion_policy(
        summary.f1_new, summary.f1_production
    )


def test_yearly_backfill_applies_promotion_policy_in_year_order(
    spark, larger_sample_dir
):
    rows_by_year = count_prepared_rows_by_year(larger_sample_dir)
    production_version = None
    production_f1 = None
    summaries = sorted(training.yearly_backfill(spark, larger_sample_dir).collect())
    assert [(row.version, row.survey_year) for row in summaries] == list(
        enumerate(rows_by_year, 1)
    )
    for summary, rows in zip(summaries, rows_by_year.values()):
        assert_summary_matches_rows(summary, rows)
        assert (
            summary.f1_new
            > macro_f1([(label, classify_by_imc(imc)) for imc, label in rows]) - 0.25
        )
        assert (summary.production_version, summary.promoted) == (
            production_version,
            passes_promotion_policy(summary.f1_new, production_f1),
        )
        if summary.promoted:
            production_version = summary.version
            production_f1 = summary.f1_new


def test_drift_checks_use_baseline_updated_by_retraining(spark, sample_dir):
    checks = sorted(streams.drift_triggered_retraining(spark, sample_dir).collect())
    baseline = Baseline().imc_mean
    for check in checks:
        assert check.imc_baseline == pytest.approx(baseline, abs=1e-4)
        assert check.alerta_imc == (abs(check.imc_mean / check.imc_baseline - 1) > 0.1)
        assert check.alerta_clases == (
            abs(check.prop_clase2 - check.prop_baseline) > 0.15
        )
        assert check.retrained == (
            (check.alerta_imc or check.alerta_clases) and check.n_rows >= 100
        )
        assert check.promoted == (
            passes_promotion_policy(check.f1_new, check.f1_production)
            if check.retrained
            else None
        )
        baseline = check.imc_mean if check.retrained else baseline
    year, rows = max(count_prepared_rows_by_year(sample_dir).items())
    assert (checks[-1].survey_year, checks[-1].n_rows) == (year, len(rows)) and any(
        row.retrained for row in checks
    )


def test_faulty_version_recall_lists_production_forest_predictions(spark, sample_dir):
    faulty_version, _ = get_serving_forest(sample_dir)
    sql = f"SELECT request_id, version, clase, riesgo_alto FROM ({scoring_sql.PREDICTIONS_AS_OF}) WHERE version = {faulty_version}"
    corrected_df = registry.faulty_version_recall(spark, sample_dir)
    old_predictions = values(
        corrected_df, "request_id", "faulty_version", "old_clase", "old_riesgo_alto"
    )
    assert_same_rows(old_predictions, run_sql(sql, sample_dir)[1])
    assert old_predictions and all(
        row.restored_version < faulty_version and row.clase is not None
        for row in corrected_df.collect()
    )
