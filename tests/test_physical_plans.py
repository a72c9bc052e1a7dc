"""Check the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from riskscreen.operators.preparation import prepare_features
from riskscreen.queries import evaluation, monitoring, population, preparation, training
from riskscreen.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        preparation.survey_features,
        training.stratified_split,
        training.network_training_rows,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, plan_of, query):
    assert count("Exchange", plan_of(query(spark, sample_dir))) == 0


@pytest.mark.parametrize(
    "query",
    [
        preparation.missing_value_profile,
        preparation.distinct_counts_approx,
        evaluation.confusion_matrix,
        evaluation.auc_per_class,
        evaluation.metrics_by_zone,
        evaluation.paired_run_comparison,
        monitoring.prediction_log_audit,
        population.weighted_prevalence,
    ],
)
def test_reports_use_single_scan_and_no_joins(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert count("Scan", plan) == 1
    assert (
        "Join" not in plan
        and "CartesianProduct" not in plan
        and "SinglePartition" not in plan
    )


def test_preparation_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(prepare_features(read_table(spark, sample_dir, "survey_responses")))
    assert "notes" not in plan and "LessThanOrEqual(hs05_0097,999.0)" in plan
    assert count("Exchange", plan) == 1
