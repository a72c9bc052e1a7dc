import json
import subprocess
import sys
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.models import boosting, naive_bayes, network
from riskscreen.models.base import prepare_training_data
from riskscreen.queries import training
from riskscreen.schema import FEATURES, PROBABILITY_COLUMNS
from riskscreen.sources.tables import read_table
from tests.support import macro_f1, table, values, write_tables


@pytest.fixture(scope="module")
def data(spark, larger_sample_dir):
    with prepare_training_data(
        read_table(spark, larger_sample_dir, "feature_archive")
    ) as splits:
        yield splits


def evaluate_macro_f1(df, model):
    return macro_f1(values(model.predict(df), "clase", "predicted"))


def test_training_fails_when_train_split_is_missing_a_class(spark):
    df = table(
        spark,
        "feature_archive",
        [{"imc": float(n), "clase": n % 2} for n in range(20)] + [{"clase": 2}],
    )
    with pytest.raises(InvalidDataError, match="class 2"), prepare_training_data(df):
        pass


def fit_reference_boosting(x, y, learning_rate, n_steps, depth):
    """Fit softmax boosting sequentially with an exhaustive split search and return the class probabilities."""

    def compute_newton_step(node_mask, residual, hessian, remaining_depth):
        def score_node(mask):
            return residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        if not remaining_depth:
            return (
                node_mask * residual[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in x.T
            for threshold in np.unique(column)
        ]
        best_split = max(
            splits, key=lambda split: score_node(split[0]) + score_node(split[1])
        )
        return sum(
            compute_newton_step(child_mask, residual, hessian, remaining_depth - 1)
            for child_mask in best_split
        )

    margins = np.tile(np.log(np.bincount(y) / len(y)), (len(y), 1))
    for _ in range(n_steps):
        p = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for k in range(3):
            step = compute_newton_step(
                np.full(len(y), True),
                (y == k) - p[:, k],
                p[:, k] * (1 - p[:, k]),
                depth,
            )
            margins[:, k] += learning_rate * 2 / 3 * step
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("n_steps", "depth"), [(12, 1), (11, 4)], ids=["stumps", "deep trees"]
)
def test_boosting_matches_brute_force_fit(data, n_steps, depth):
    binned_df = data.train.withColumns(
        {
            name: F.least(F.floor(F.col(name) / 5), F.lit(20)) % 3
            for name in FEATURES[:3]
        }
    )
    binned_df = binned_df.withColumn("departamento", F.pmod("departamento", F.lit(4)))
    models = boosting.fit_boosting_models(
        replace(data, train=binned_df), [0.5, 0.1], n_steps, depth, subsample=1.0
    )
    for model in models:
        pdf = model.predict(binned_df).toPandas()
        x = pdf[list(FEATURES)].to_numpy()
        y = pdf.clase.to_numpy()
        expected = fit_reference_boosting(
            x, y, model.params["learning_rate"], n_steps, depth
        )
        assert pdf[list(PROBABILITY_COLUMNS)].to_numpy() == pytest.approx(
            expected, abs=1e-5
        )


RARE_CLASS_IMCS = {
    "thin tail": np.unique(
        np.round(np.random.default_rng(0).normal(21.5, 3.6, 20_000), 4)
    ),
    "narrow end": np.linspace(20, 30.7, 10_000),
}


def test_out_of_bag_accuracy_is_chance_level_for_random_labels(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        {"imc": rng.random(), "peso": rng.random(), "clase": n % 3} for n in range(3000)
    ]
    oob_df = training.forest_out_of_bag_score(
        spark, write_tables(spark, tmp_path, feature_archive=rows)
    )
    n_rows, mean_oob_trees, accuracy = oob_df.agg(
        F.count("*"), F.avg("n_trees_out"), F.max("oob_accuracy")
    ).first()
    assert n_rows == 2100 and 36 < mean_oob_trees < 38 and accuracy < 0.38


def test_balance_classes_limits_sample_size_per_class(spark):
    class_sizes = [5000, 400, 70]
    df = table(
        spark,
        "feature_archive",
        [
            {"imc": float(i), "clase": k}
            for k in range(3)
            for i in range(class_sizes[k])
        ],
    )
    sampled_counts = Counter(
        values(
            network.balance_classes(df, class_sizes, 42, rows_per_class=500), "clase"
        )
    )
    assert list(sampled_counts.values()) == pytest.approx([500] * 3, rel=0.15)


def test_balance_classes_oversamples_without_dropping_rows(spark):
    class_sizes = [900, 400, 70]
    df = table(
        spark,
        "feature_archive",
        [
            {"imc": float(i), "clase": k}
            for k in range(3)
            for i in range(class_sizes[k])
        ],
    )
    balanced_rows = values(
        network.balance_classes(df, class_sizes, seed=42), "clase", "imc"
    )
    assert set(balanced_rows) == set(values(df, "clase", "imc"))
    assert list(Counter(label for label, _ in balanced_rows).values()) == pytest.approx(
        [900] * 3, rel=0.03
    )


def test_naive_bayes_scores_outliers_and_assigns_zero_probability_to_absent_classes(
    spark,
):
    train_df = table(
        spark, "feature_archive", [{"imc": 20.0, "clase": 0}, {"imc": 21.0, "clase": 2}]
    )
    outlier_df = table(spark, "score_requests", [{"imc": 80, "peso": 200}])
    assert values(
        naive_bayes.fit_naive_bayes(train_df).predict(outlier_df), *PROBABILITY_COLUMNS
    ) == [(0, 0, 1)]


def test_search_query_reports_every_candidate(spark, sample_dir):
    rows = training.naive_bayes_search(spark, sample_dir).orderBy("candidate").collect()
    assert [row.smoothing for row in rows] == list(naive_bayes.SMOOTHINGS)
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.f1_val)
    ]
