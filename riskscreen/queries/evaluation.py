"""Model evaluation queries."""

from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators import auc, metrics
from riskscreen.operators.preparation import prepare_features
from riskscreen.operators.relational import estimate_bucket_boundaries
from riskscreen.plans import review
from riskscreen.schema import PROBABILITY_COLUMNS
from riskscreen.sources.registry import Registry
from riskscreen.sources.tables import read_table

SCORES_TABLE = "eval_scores"
RUN_KEY = ("run_id",)


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prepare_evaluation_cases(read_table(spark, data_dir, SCORES_TABLE))


def _score_bucket_boundaries(spark: SparkSession, data_dir: str) -> list[float]:
    """Estimate bucket boundaries from the raw table to avoid the deduplication shuffle."""
    return estimate_bucket_boundaries(
        read_table(spark, data_dir, SCORES_TABLE), PROBABILITY_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each evaluated run."""
    return metrics.compute_confusion_matrix(_load_cases(spark, data_dir), RUN_KEY)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven tracked evaluation metrics for each run."""
    return metrics.compute_run_metrics(
        _load_cases(spark, data_dir), RUN_KEY, _score_bucket_boundaries(spark, data_dir)
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class."""
    return metrics.compute_precision_recall(_load_cases(spark, data_dir), RUN_KEY)


def auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and class."""
    return auc.auc_per_class(
        _load_cases(spark, data_dir), RUN_KEY, _score_bucket_boundaries(spark, data_dir)
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's macro AUC to within 0.003, without ranking the cases."""
    return auc.approximate_macro_auc(_load_cases(spark, data_dir), RUN_KEY)


def metrics_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics segmented by altitude zone."""
    return metrics.compute_metrics_by_segment(
        _load_cases(spark, data_dir), RUN_KEY, "zona"
    )


def screening_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, sensitivity, specificity and precision at each high-risk probability threshold."""
    return metrics.sweep_thresholds(_load_cases(spark, data_dir), RUN_KEY)


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of each pair of runs on their shared cases."""
    return metrics.compare_run_pairs(read_table(spark, data_dir, SCORES_TABLE))


def production_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production forest on each newly prepared year and compare with its recorded macro F1."""
    features = prepare_features(read_table(spark, data_dir, "survey_responses"))
    return review.revalidate_production_model(features, Registry(spark, data_dir))
