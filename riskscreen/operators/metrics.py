"""Classification metrics, computed for any number of runs or groups at once.

Inputs are evaluation cases: rows with the true ``clase``, the ``predicted`` class and ``p0``..``p2``.
They are aggregated into nine confusion counts per group, from which the metrics are derived.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.classes import argmax_class
from riskscreen.functions.numeric import all_of, round_scaled, total
from riskscreen.functions.reshape import explode_records
from riskscreen.operators.auc import auc_per_class, macro_auc
from riskscreen.schema import CLASSES, HIGH_RISK, PROBABILITY_COLUMNS, TARGET

RUN_METRICS = (
    "accuracy",
    "f1_macro",
    "f1_weighted",
    "auc_roc_macro",
    "f1_clase0",
    "f1_clase1",
    "f1_clase2",
)
METRIC_DECIMALS = 4
CONFUSION_CELLS = {
    f"n_{actual}_{predicted}": (actual, predicted)
    for actual in CLASSES
    for predicted in CLASSES
}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep evaluation rows with a known class and all three probabilities in [0, 1]."""
    in_range = all_of(F.col(name).between(0, 1) for name in PROBABILITY_COLUMNS)
    return scores.filter(F.col(TARGET).isin(*CLASSES) & in_range)


def prepare_evaluation_cases(scores: DataFrame) -> DataFrame:
    """Deduplicate valid scores by run and case, and add the ``predicted`` class."""
    cases = filter_valid_scores(scores).dropDuplicates(["run_id", "case_id"])
    return cases.withColumn("predicted", argmax_class())


def compute_confusion_counts(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group, with an ``n_<actual>_<predicted>`` count per confusion matrix cell."""
    return cases.groupBy(*by).agg(
        *(
            F.expr(
                f"count_if({TARGET} = {actual} AND predicted = {predicted}) AS {name}"
            )
            for name, (actual, predicted) in CONFUSION_CELLS.items()
        )
    )


def _true_positives(clase: int) -> Column:
    return F.col(f"n_{clase}_{clase}")


def _support(clase: int) -> Column:
    return F.expr(" + ".join(f"n_{clase}_{predicted}" for predicted in CLASSES))


def _predicted_count(clase: int) -> Column:
    return F.expr(" + ".join(f"n_{actual}_{clase}" for actual in CLASSES))


def _f1(clase: int) -> Column:
    """Return the F1 score of a class, or null if the group has no actual or predicted cases of it."""
    return F.try_divide(
        2 * _true_positives(clase), _support(clase) + _predicted_count(clase)
    )


def _with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy`` and the per-class, macro and weighted F1 to confusion counts."""
    n = F.col("n")
    f1 = [F.col(f"f1_clase{k}") for k in CLASSES]
    per_class = {
        "n": total(map(_support, CLASSES)),
        **{f"f1_clase{k}": _f1(k) for k in CLASSES},
    }
    overall = {
        "accuracy": total(map(_true_positives, CLASSES)) / n,
        "f1_macro": total(map(F.zeroifnull, f1))
        / total(value.isNotNull().cast("int") for value in f1),
        "f1_weighted": total(F.zeroifnull(f1[k]) * _support(k) for k in CLASSES) / n,
    }
    return counts.withColumns(per_class).withColumns(overall)


def compute_classification_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the case count ``n`` and the unrounded ``accuracy`` and ``f1_macro`` per group."""
    return _with_classification_metrics(compute_confusion_counts(cases, by)).select(
        *by, "n", "accuracy", "f1_macro"
    )


def compute_run_metrics(
    cases: DataFrame, by: Sequence[str], boundaries: Sequence[float] | None = None
) -> DataFrame:
    """Compute the case count ``n`` and :data:`RUN_METRICS` per group. ``boundaries`` define the AUC buckets."""
    auc_df = macro_auc(auc_per_class(cases, by, boundaries), by).withColumnRenamed(
        "auc_macro", "auc_roc_macro"
    )
    metrics = _with_classification_metrics(compute_confusion_counts(cases, by)).join(
        auc_df, list(by)
    )
    return metrics.select(
        *by,
        "n",
        *(round_scaled(name, METRIC_DECIMALS).alias(name) for name in RUN_METRICS),
    )


def compute_confusion_matrix(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and confusion matrix cell, with its count and share of the true class."""
    cells = explode_records(
        {
            TARGET: actual,
            "predicted": predicted,
            "n": F.col(name),
            "class_share": F.try_divide(name, _support(actual)),
        }
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return compute_confusion_counts(cases, by).select(*by, cells)


def compute_precision_recall(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and class."""
    per_class = explode_records(
        {
            TARGET: k,
            "support": _support(k),
            "n_predicted": _predicted_count(k),
            "n_correct": _true_positives(k),
            "precision": F.try_divide(_true_positives(k), _predicted_count(k)),
            "recall": F.try_divide(_true_positives(k), _support(k)),
            "f1": _f1(k),
        }
        for k in CLASSES
    )
    return compute_confusion_counts(cases, by).select(*by, per_class)


def compute_metrics_by_segment(
    cases: DataFrame, by: Sequence[str], segment: str
) -> DataFrame:
    """Compute accuracy, macro F1 and high-risk recall per segment, plus the group's overall macro F1."""
    group_window = Window.partitionBy(*by)
    segment_metrics = F.struct(
        "n",
        "accuracy",
        "f1_macro",
        F.try_divide(_true_positives(HIGH_RISK), _support(HIGH_RISK)).alias(
            "recall_clase2"
        ),
    )
    segments = _with_classification_metrics(
        compute_confusion_counts(cases, [*by, segment])
    ).select(
        *by,
        segment,
        segment_metrics.alias("own"),
        *(F.sum(c).over(group_window).alias(c) for c in CONFUSION_CELLS),
    )
    return _with_classification_metrics(segments).select(
        *by, segment, "own.*", F.col("f1_macro").alias("f1_macro_run")
    )


def sweep_thresholds(
    cases: DataFrame, by: Sequence[str], percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute binary confusion counts, sensitivity, specificity and precision per high-risk probability threshold."""
    score_col = PROBABILITY_COLUMNS[HIGH_RISK]
    is_positive = f"{TARGET} = {HIGH_RISK}"
    threshold_counts = (
        F.expr(
            f"""named_struct('threshold_pct', {percent},
                'tp', count_if({score_col} >= {percent / 100}d AND {is_positive}),
                'fp', count_if({score_col} >= {percent / 100}d AND NOT {is_positive}))"""
        )
        for percent in percents
    )
    counts = cases.groupBy(*by).agg(
        F.expr(f"count_if({is_positive}) AS positives"),
        F.expr(f"count_if(NOT {is_positive}) AS negatives"),
        F.array(*threshold_counts).alias("flagged"),
    )
    return counts.select("*", F.inline("flagged")).selectExpr(
        *by,
        "threshold_pct",
        "tp",
        "fp",
        "positives - tp AS fn",
        "negatives - fp AS tn",
        "try_divide(tp, positives) AS sensitivity",
        "try_divide(negatives - fp, negatives) AS specificity",
        "try_divide(tp, tp + fp) AS precision",
    )


def compare_run_pairs(scores: DataFrame) -> DataFrame:
    """Compute agreement and correctness counts for each pair of runs on their shared cases.

    A self-join would emit a row per case and pair of runs. Instead, each case becomes one row of a
    cases-by-runs indicator matrix. Tasks compute runs-by-runs matrix products per batch, and Spark
    sums them. Duplicate predictions are removed, so each case holds one entry per run.
    """
    count_cols = (
        "n_common",
        "n_agree",
        "both_right",
        "only_a_right",
        "only_b_right",
        "both_wrong",
    )

    def compute_pair_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = batch["answers"].flatten()
            runs = predictions.field("run_id").dictionary_encode()
            indices = (
                batch["answers"].value_parent_indices().to_numpy(),
                runs.indices.to_numpy(),
            )
            predicted, actual = np.full(
                (2, batch.num_rows, len(runs.dictionary)), -1, np.int8
            )
            predicted[indices], actual[indices] = predictions.field(
                "predicted"
            ), predictions.field(TARGET)
            has_prediction = 1.0 * (predicted >= 0)
            correct = has_prediction * (predicted == actual)
            wrong = has_prediction - correct
            n_common = has_prediction.T @ has_prediction
            n_agree = sum(
                mask.T @ mask for mask in (1.0 * (predicted == k) for k in CLASSES)
            )
            products = [
                n_common,
                n_agree,
                correct.T @ correct,
                correct.T @ wrong,
                wrong.T @ correct,
                wrong.T @ wrong,
            ]
            idx_a, idx_b = np.nonzero(n_common)
            run_ids = [runs.dictionary.take(idx_a), runs.dictionary.take(idx_b)]
            pair_counts = [
                pa.array(product[idx_a, idx_b].astype(np.int64)) for product in products
            ]
            yield pa.record_batch(
                run_ids + pair_counts, names=["run_a", "run_b", *count_cols]
            )

    prediction = F.struct("run_id", TARGET, argmax_class().alias("predicted"))
    return (
        filter_valid_scores(scores)
        .groupBy("case_id")
        .agg(F.collect_set(prediction).alias("answers"))
        .mapInArrow(
            compute_pair_counts,
            f"run_a string, run_b string, {', '.join(f'{c} bigint' for c in count_cols)}",
        )
        .filter(F.col("run_a") < F.col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
