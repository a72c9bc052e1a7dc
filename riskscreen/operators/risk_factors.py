"""Unadjusted and adjusted odds ratios between risk factors and the high-risk class."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.numeric import total
from riskscreen.functions.reshape import explode_records
from riskscreen.operators.relational import create_local_df
from riskscreen.schema import BINARY_FEATURES, HIGH_RISK, TARGET, YEAR
from riskscreen.session import persisted

logger = logging.getLogger(__name__)

Z_95 = 1.96

# Cells of a 2x2 contingency table, as (is exposed, is a case).
CONTINGENCY_CELLS = {
    "exposed_cases": (True, True),
    "exposed_others": (True, False),
    "unexposed_cases": (False, True),
    "unexposed_others": (False, False),
}


def compute_odds_ratios(
    df: DataFrame, factors: Sequence[str] = BINARY_FEATURES
) -> DataFrame:
    """Compute the high-risk contingency table, odds ratio and 95% confidence interval per year and binary factor."""
    counts_df = df.groupBy(YEAR).agg(
        *(
            F.expr(
                f"count_if(({factor} = 1) = {is_exposed} AND ({TARGET} = {HIGH_RISK}) = {is_case})"
            ).alias(f"{factor}_{cell}")
            for factor in factors
            for cell, (is_exposed, is_case) in CONTINGENCY_CELLS.items()
        )
    )
    contingency_tables = explode_records(
        {
            "factor": factor,
            **{cell: F.col(f"{factor}_{cell}") for cell in CONTINGENCY_CELLS},
        }
        for factor in factors
    )
    a, b, c, d = cells = [
        F.nullifzero(cell).cast("double") for cell in CONTINGENCY_CELLS
    ]
    odds_ratio = (a * d) / (b * c)
    ci_factor = F.exp(Z_95 * F.sqrt(total(1 / cell for cell in cells)))
    return counts_df.select(YEAR, contingency_tables).withColumns(
        {
            "odds_ratio": odds_ratio,
            "ci_low": odds_ratio / ci_factor,
            "ci_high": odds_ratio * ci_factor,
        }
    )


@dataclass(frozen=True)
class RegressionResult:
    """Logistic regression estimates (one row per term) and convergence status."""

    terms: DataFrame
    converged: bool


def _fit_logistic_regression(
    weighted_df: DataFrame, predictors: list[str], max_iterations: int
) -> tuple[dict[str, float], bool]:
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", maxIter=max_iterations
    )
    model = estimator.fit(
        VectorAssembler(inputCols=predictors, outputCol="features").transform(
            weighted_df
        )
    )
    estimates = dict(
        zip(predictors, model.coefficients.toArray().tolist()),
        intercept=model.intercept,
    )
    return estimates, model.summary.numIterations < max_iterations


def compute_adjusted_odds_ratios(
    df: DataFrame,
    predictors: Sequence[str] = ("imc", *BINARY_FEATURES),
    max_iterations: int = 25,
) -> RegressionResult:
    """Fit an unpenalised logistic regression of high risk on the unscaled ``predictors``.

    Rows with identical predictors and label are pre-aggregated and weighted by count. The likelihood is
    unchanged, and each iteration scans the aggregate instead of the full dataset. Estimates are null for
    constant predictors, and for all terms if the label is constant.
    """
    label = (F.col(TARGET) == HIGH_RISK).cast("double").alias("label")
    with persisted(df.groupBy(*predictors, label).count()) as weighted_df:
        stats = weighted_df.agg(
            F.sum("count").alias("n"),
            *((F.min(c) < F.max(c)).alias(c) for c in (*predictors, "label")),
        ).first()
        varying_predictors = [name for name in predictors if stats[name]]
        estimates, converged = (
            _fit_logistic_regression(weighted_df, varying_predictors, max_iterations)
            if stats["label"]
            else ({}, False)
        )

    logger.log(
        logging.INFO if converged else logging.WARNING,
        "logistic regression converged: %s",
        converged,
    )
    n_rows = stats["n"] or 0
    records = [
        {"term": term, "n": n_rows, "coefficient": estimates.get(term)}
        for term in ("intercept", *predictors)
    ]
    terms_df = create_local_df(
        df.sparkSession, records, "term string, n bigint, coefficient double"
    )
    return RegressionResult(
        terms_df.withColumn("odds_ratio", F.exp("coefficient")), converged
    )
