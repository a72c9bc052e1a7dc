"""Data quality and drift checks for the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.classes import value_for_class, class_share
from riskscreen.functions.numeric import all_of, finite_or_null, is_true, total
from riskscreen.functions.reshape import explode_records
from riskscreen.operators.drift import DriftThresholds, relative_change
from riskscreen.schema import RESPONSE_PROBABILITY_COLUMNS, CLASSES, HIGH_RISK, TARGET

PREDICTION_ID = "prediction_id"
LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
PROBABILITY_SUM_TOLERANCE = 0.01


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select the prediction ID and ``columns``, then deduplicate. Rows sharing an ID are assumed to be duplicates."""
    return log_df.select(PREDICTION_ID, *columns).distinct()


def audit_daily_predictions(log_df: DataFrame) -> DataFrame:
    """Count total rows and distinct, undated, late and invalid predictions per arrival date."""
    probabilities = [
        F.col("probabilidades")[name] for name in RESPONSE_PROBABILITY_COLUMNS
    ]
    sums_to_one = F.abs(total(probabilities) - 1) < PROBABILITY_SUM_TOLERANCE
    valid_probabilities = is_true(
        all_of(p.between(0, 1) for p in probabilities) & sums_to_one
    )
    valid_class = is_true(F.col(TARGET).isin(*CLASSES))
    quality_flags = {
        "n_undated": F.isnull("served_at"),
        "n_late": F.col("logged_at")
        > F.col("served_at") + F.expr(LATE_ARRIVAL_THRESHOLD),
        "n_bad_class": ~valid_class,
        "n_bad_probabilities": ~valid_probabilities,
        "n_mismatch": valid_class
        & valid_probabilities
        & (F.greatest(*probabilities) > value_for_class(probabilities)),
    }
    return (
        log_df.withColumns({"day": F.col("logged_at").cast("date"), **quality_flags})
        .groupBy(PREDICTION_ID, "day", *quality_flags)
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_predictions"),
            *(F.count_if(name).alias(name) for name in quality_flags),
        )
    )


def compute_served_imc_means(log_df: DataFrame) -> DataFrame:
    """Compute the mean BMI (``imc_mean``) of served predictions per model, across all versions."""
    predictions = deduplicate_predictions(log_df, "model_name", "imc")
    return predictions.groupBy("model_name").agg(
        F.avg(finite_or_null("imc")).alias("imc_mean")
    )


def with_week_start(log_df: DataFrame) -> DataFrame:
    """Drop undated predictions and add ``week_start``, the Monday of the ``served_at`` week."""
    week_start = F.trunc(F.col("served_at").cast("date"), "week")
    return log_df.filter(F.isnotnull("served_at")).withColumn("week_start", week_start)


def compute_department_alerts(
    log_df: DataFrame,
    training_df: DataFrame,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Return an alert per week, department and variable that drifted from the department's training baseline."""
    baselines = training_df.groupBy("departamento").agg(
        F.avg("imc").alias("imc_baseline"),
        class_share(HIGH_RISK).alias("share_baseline"),
    )
    weekly_stats = (
        deduplicate_predictions(
            with_week_start(log_df), "week_start", "departamento", "imc", TARGET
        )
        .groupBy("week_start", "departamento")
        .agg(
            F.count(finite_or_null("imc")).alias("n_imc"),
            F.avg(finite_or_null("imc")).alias("imc_mean"),
            F.count(TARGET).alias("n_classes"),
            class_share(HIGH_RISK).alias("share"),
        )
    )
    drift_checks = [
        {
            "variable": "imc",
            "n": F.col("n_imc"),
            "baseline": F.col("imc_baseline"),
            "actual": F.col("imc_mean"),
            "change": relative_change(F.col("imc_mean"), F.col("imc_baseline")),
            "threshold": thresholds.imc,
        },
        {
            "variable": TARGET,
            "n": F.col("n_classes"),
            "baseline": F.col("share_baseline"),
            "actual": F.col("share"),
            "change": F.abs(F.col("share") - F.col("share_baseline")),
            "threshold": thresholds.high_risk_share,
        },
    ]
    return (
        weekly_stats.join(baselines, "departamento")
        .select("week_start", "departamento", explode_records(drift_checks))
        .filter((F.col("n") > 0) & (F.col("change") > F.col("threshold")))
        .drop("threshold")
    )
