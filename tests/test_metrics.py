from random import Random

import numpy as np
import pytest

from riskscreen.operators import metrics, risk_factors
from riskscreen.schema import CLASSES, BINARY_FEATURES, PROBABILITY_COLUMNS
from riskscreen.sources.tables import read_table
from tests.support import table


def compute_pairwise_auc(cases, label):
    scores = np.array([case[PROBABILITY_COLUMNS[label]] for case in cases])
    is_positive = np.array([case.clase == label for case in cases])
    outcomes = np.sign(scores[is_positive, None] - scores[~is_positive])
    return (outcomes.mean() + 1) / 2 if outcomes.size else None


@pytest.fixture(scope="module")
def cases(spark):
    """Build evaluation runs with dispersed, heavily tied and nearly identical scores, plus a single-class run."""
    rng = Random(3)
    score_transforms = {
        "spread": lambda x: x,
        "tied": lambda x: round(x * 3) / 3,
        "sliver": lambda x: 0.3 + x * 1e-12,
    }
    rows = [{"run_id": "one class", "case_id": 0}]
    for run_id, transform in score_transforms.items():
        for case_id in range(3000):
            label = rng.choices(CLASSES, [60, 39, 1])[0]
            scores = {
                name: transform(rng.random() ** (1 if k == label else 2))
                for k, name in enumerate(PROBABILITY_COLUMNS)
            }
            rows.append(
                {"run_id": run_id, "case_id": case_id, "clase": label, **scores}
            )
    return metrics.prepare_evaluation_cases(
        table(spark, "eval_scores", rows + rows[5:6] * 4000)
    )


def fit_newton_raphson(pdf, predictors):
    x = np.column_stack([np.ones(len(pdf)), pdf[predictors]])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ ((pdf.clase == 2) - p))
    return dict(zip(["intercept", *predictors], beta))


@pytest.mark.parametrize(
    ("condition", "constant"), [("true", []), ("anemia = 0", ["anemia"])]
)
def test_regression_converges_to_maximum_likelihood_estimate(
    spark, sample_dir, condition, constant
):
    df = read_table(spark, sample_dir, "feature_archive").where(condition)
    expected = fit_newton_raphson(
        df.toPandas(),
        [name for name in ("imc", *BINARY_FEATURES) if name not in constant],
    )
    fit = risk_factors.compute_adjusted_odds_ratios(df)
    estimates = dict(fit.terms.select("term", "coefficient").collect())
    assert fit.converged
    assert estimates == pytest.approx(expected | dict.fromkeys(constant), abs=1e-5)


def test_regression_handles_collinear_predictors(spark, sample_dir):
    df = read_table(spark, sample_dir, "feature_archive")
    assert (
        risk_factors.compute_adjusted_odds_ratios(
            df.withColumn("anemia", df.area_urbana)
        ).terms.count()
        == 6
    )


def test_regression_fits_intercept_only_model(spark):
    fit = risk_factors.compute_adjusted_odds_ratios(
        table(spark, "feature_archive", [{"clase": k} for k in (0, 1, 1, 2)])
    )
    assert fit.terms.where(
        "coefficient IS NOT NULL"
    ).first().odds_ratio == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    "classes",
    [[0, 0, 2, 2], [0, 0, 1, 1], []],
    ids=["separable", "no cases", "no rows"],
)
def test_regression_reports_non_convergence_when_no_mle_exists(spark, classes):
    df = table(
        spark,
        "feature_archive",
        [{"imc": 20.0 + i, "clase": k} for i, k in enumerate(classes)],
    )
    fit = risk_factors.compute_adjusted_odds_ratios(df)
    assert not fit.converged and fit.terms.count() == 6
