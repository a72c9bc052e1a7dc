"""Gaussian naive Bayes in closed form: one aggregation to fit, column expressions to score.

Spark ML's implementation does not expose variance smoothing, the only hyperparameter tuned here.
Coefficients are passed as columns rather than as literals in the scoring expression, so any number of
models can be scored in a single pass with the same generated code.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.functions.classes import argmax_class, with_softmax
from riskscreen.models.base import RiskModel, TrainingData
from riskscreen.models.selection import Trial, choose
from riskscreen.operators.metrics import compute_classification_metrics
from riskscreen.operators.relational import (
    SkewSafeLookup,
    collect_small,
    create_local_df,
)
from riskscreen.operators.scaling import Scaler, compute_feature_moments
from riskscreen.schema import CLASSES, FEATURES, TARGET, YEAR, ddl
from riskscreen.sources import files

SMOOTHINGS = (1e-11, 1e-9, 1e-7, 1e-5, 1e-3)
DEFAULT_SMOOTHING = 1e-9

# Per class: an offset, then a centre and a precision for each feature.
COEFFICIENTS = [
    name
    for k in CLASSES
    for name in (
        f"_offset{k}",
        *(f"_{kind}{k}_{f}" for kind in ("centre", "precision") for f in FEATURES),
    )
]


def _log_scores(input_cols: Sequence[str]) -> list[Column]:
    """Return each class's joint log-likelihood, up to a constant, from the :data:`COEFFICIENTS` columns."""

    def log_score(k: int) -> Column:
        terms = (
            f"_precision{k}_{f} * pow({x} - _centre{k}_{f}, 2)"
            for x, f in zip(input_cols, FEATURES)
        )
        return F.expr(f"_offset{k} - ({' + '.join(terms)})")

    return [log_score(k) for k in CLASSES]


def _with_prediction(df: DataFrame) -> DataFrame:
    scores = {f"score{k}": score for k, score in enumerate(_log_scores(FEATURES))}
    return df.withColumns(scores).withColumn("predicted", argmax_class(list(scores)))


def _replicate_per_model(
    df: DataFrame, coefficients: Sequence[list[float]]
) -> DataFrame:
    """Replicate each row once per model, adding that model's ``_index`` and coefficients."""
    model_literals = (
        ", ".join(f"double('{value}')" for value in values) for values in coefficients
    )
    model_structs = ", ".join(
        f"struct({index}, {literals})" for index, literals in enumerate(model_literals)
    )
    return df.selectExpr(
        "*", f"inline(array({model_structs})) AS (_index, {', '.join(COEFFICIENTS)})"
    )


@dataclass(frozen=True)
class GaussianClasses:
    """Row counts, feature means and smoothed feature variances for each class seen in training.

    Features for which ``varies`` is false were constant in training and do not affect predictions.
    """

    classes: list[int]
    counts: list[int]
    means: list[list[float]]
    variances: list[list[float]]
    varies: list[bool]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GaussianClasses":
        """Load a classifier written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{path}/classes.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as JSON."""
        files.create_json(spark, f"{path}/classes.json", asdict(self))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per class and feature."""
        records = [
            {
                TARGET: k,
                "feature": name,
                "n": n,
                "prior": n / sum(self.counts),
                "mean": mean,
                "variance": variance,
            }
            for k, n, means, variances in zip(
                self.classes, self.counts, self.means, self.variances
            )
            for name, mean, variance in zip(FEATURES, means, variances)
        ]
        schema = f"{TARGET} int, feature string, n bigint, prior double, mean double, variance double"
        return create_local_df(spark, records, schema)

    def coefficients(self, scaler: Scaler | None = None) -> list[float]:
        """Return the :data:`COEFFICIENTS` values for standardised features, or for raw ones if ``scaler`` is given.

        A class that was not seen in training has the offset -inf.
        """
        shift, scale = (
            (np.array(scaler.means), np.array(scaler.scales)) if scaler else (0, 1)
        )
        variances = np.where(self.varies, self.variances, 1)
        coef_matrix = np.zeros((len(CLASSES), 1 + 2 * len(FEATURES)))
        coef_matrix[:, 0] = -math.inf
        coef_matrix[self.classes] = np.column_stack(
            [
                np.log(self.counts) - np.log(variances).sum(axis=1) / 2,
                shift + scale * np.array(self.means),
                np.where(self.varies, 0.5 / variances / scale**2, 0),
            ]
        )
        return coef_matrix.ravel().tolist()

    def add_probabilities(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add the class probability columns ``p0``..``p2``."""
        return with_softmax(
            _replicate_per_model(df, [self.coefficients()]), _log_scores(input_cols)
        ).drop("_index", *COEFFICIENTS)


def _model_from_moments(moments: Sequence[Row], smoothing: float) -> RiskModel:
    """Build a model from per-class feature moments, pooling them to derive the scaler without another pass."""
    if not moments:
        raise InvalidDataError("there are no rows to fit naive Bayes on")
    lookup = {(row[TARGET], row.feature): row for row in moments}
    classes = sorted({label for label, _ in lookup})
    counts = [lookup[k, FEATURES[0]].n for k in classes]
    means, variances = (
        np.array([[lookup[k, f][m] for f in FEATURES] for k in classes])
        for m in ("mean", "variance")
    )

    varies = (variances.max(axis=0) > 0) | (np.ptp(means, axis=0) > 0)
    centre = np.where(varies, np.average(means, axis=0, weights=counts), means[0])
    scale = np.where(
        varies,
        np.sqrt(np.average(variances + (means - centre) ** 2, axis=0, weights=counts)),
        1,
    )
    # Smoothing is relative to the largest standardised variance, which is 1 unless all features are constant.
    smoothed_variances = variances / scale**2 + smoothing * varies.any()
    scaled_means = (means - centre) / scale
    classifier = GaussianClasses(
        classes,
        counts,
        scaled_means.tolist(),
        smoothed_variances.tolist(),
        varies.tolist(),
    )
    return RiskModel(
        "NaiveBayes",
        {"var_smoothing": smoothing},
        classifier,
        Scaler(centre.tolist(), scale.tolist()),
    )


def fit_naive_bayes(df: DataFrame, smoothing: float = DEFAULT_SMOOTHING) -> RiskModel:
    """Fit an unweighted model and its scaler on all rows."""
    return _model_from_moments(
        collect_small(compute_feature_moments(df, [TARGET])), smoothing
    )


def search_naive_bayes(
    data: TrainingData, smoothings: Sequence[float] = SMOOTHINGS
) -> list[Trial]:
    """Grid-search the smoothing values in one pass over the training set and one over the validation set."""
    moments = collect_small(compute_feature_moments(data.train, [TARGET]))
    models = [_model_from_moments(moments, smoothing) for smoothing in smoothings]
    replicated_df = _replicate_per_model(
        data.val, [model.classifier.coefficients(model.scaler) for model in models]
    )
    return choose(
        models, _with_prediction(replicated_df), var_smoothing=DEFAULT_SMOOTHING
    )


def backtest_by_year(df: DataFrame, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Fit a model on each year and test it on every later year, in two passes regardless of the number of years.

    The yearly models form a small lookup table that is joined to the data on the test year.
    """
    moments_by_year = defaultdict(list)
    for row in collect_small(compute_feature_moments(df, [YEAR, TARGET])):
        moments_by_year[row[YEAR]].append(row)
    models = {
        year: _model_from_moments(moments, smoothing)
        for year, moments in moments_by_year.items()
    }
    records = [
        {
            "fit_year": year,
            "later": [test_year for test_year in models if test_year > year],
            **dict(zip(COEFFICIENTS, model.classifier.coefficients(model.scaler))),
        }
        for year, model in models.items()
    ]
    schema = f"fit_year int, later array<int>, {ddl(COEFFICIENTS, 'double')}"
    models_df = (
        create_local_df(df.sparkSession, records, schema)
        .withColumn(YEAR, F.explode("later"))
        .drop("later")
    )
    predictions_df = _with_prediction(SkewSafeLookup(models_df).join_to(df, [YEAR]))
    return compute_classification_metrics(
        predictions_df, ["fit_year", YEAR]
    ).withColumnsRenamed({YEAR: "test_year", "n": "n_test"})
