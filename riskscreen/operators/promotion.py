"""Promotion and retirement rules for model versions.

A *catalog* is the table of versions with their stages and runs; see ``Registry.catalog``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.numeric import is_true
from riskscreen.functions.reshape import explode_records
from riskscreen.operators.drift import Baseline, DriftThresholds, relative_change
from riskscreen.operators.relational import get_latest_by_key
from riskscreen.operators.versions import (
    VERSION_KEY,
    version_if_in_stage,
    metric_value,
    with_run_metadata,
)
from riskscreen.schema import ARCHIVED, PRODUCTION, STAGING, UNSTAGED

COMPARED_METRICS = ("f1_macro", "f1_clase1", "auc_roc_macro", "accuracy")
REJECTION_REASONS = ("below_minimum", "dropped")


@dataclass(frozen=True)
class PromotionPolicy:
    """Promotion thresholds: the minimum macro F1 and the maximum drop from the version being replaced.

    ``max_drop`` is an absolute F1 difference, or a fraction of the previous F1 if ``relative_drop`` is set.
    """

    min_f1: float = 0.65
    max_drop: float = 0.05
    relative_drop: bool = False

    def dropped(self, f1: Column, previous_f1: Column) -> Column:
        """Return whether ``f1`` dropped by more than the tolerance, or false if either value is null."""
        tolerance = previous_f1 * self.max_drop if self.relative_drop else self.max_drop
        return is_true(f1 < previous_f1 - tolerance)

    def reason(self, f1: Column, production_f1: Column) -> Column:
        """Return the reason code for a promotion decision. Codes in :data:`REJECTION_REASONS` block promotion."""
        return (
            F.when(f1 < self.min_f1, "below_minimum")
            .when(production_f1.isNull(), "first_version")
            .when(self.dropped(f1, production_f1), "dropped")
            .when(f1 >= production_f1, "improved")
            .otherwise("within_threshold")
        )


def _latest_version_entry(version: Column) -> Column:
    """Aggregate to the catalog entry with the highest ``version``, or null if all versions are null."""
    return F.max_by(
        F.struct("version", "run_id", "year_tag", "metrics", "has_run"), version
    )


def _recorded_metric(entry_col: str, name: str) -> Column:
    """Return a catalog entry's metric: 0 if its run lacks the metric, null if there is no run."""
    return F.when(
        F.col(f"{entry_col}.has_run"),
        F.zeroifnull(metric_value(name, f"{entry_col}.metrics")),
    )


def select_candidates_for_year(catalog: DataFrame, year: str) -> DataFrame:
    """Select each model's ``production`` entry and its ``candidate`` for ``year``; either may be null.

    Only the latest unstaged and latest staged versions are eligible for promotion. The candidate is
    the latest eligible version whose run is tagged with the year.
    """
    unstaged, staged = (
        F.when(F.col(f"{name}.year_tag") == year, F.col(name))
        for name in ("unstaged", "staged")
    )
    candidate = F.when(staged["version"] > unstaged["version"], staged).otherwise(
        F.coalesce(unstaged, staged)
    )
    return (
        catalog.groupBy("model_name")
        .agg(
            _latest_version_entry(version_if_in_stage(UNSTAGED)).alias("unstaged"),
            _latest_version_entry(version_if_in_stage(STAGING)).alias("staged"),
            _latest_version_entry(version_if_in_stage(PRODUCTION)).alias("production"),
        )
        .withColumn("candidate", candidate)
    )


def select_candidate_for_run(catalog: DataFrame, run_id: str) -> DataFrame:
    """Select the run's version as the ``candidate``, along with its model's ``production`` entry."""
    is_candidate = F.col("run_id").eqNullSafe(run_id)
    candidates = catalog.groupBy("model_name").agg(
        _latest_version_entry(F.when(is_candidate, F.col("version"))).alias(
            "candidate"
        ),
        _latest_version_entry(
            F.when(~is_candidate, version_if_in_stage(PRODUCTION))
        ).alias("production"),
    )
    return candidates.filter(F.isnotnull("candidate"))


def build_candidate_report(candidates: DataFrame) -> DataFrame:
    """Report each model's candidate from :func:`select_candidates_for_year`, or the reason it has none."""
    status = (
        F.when(F.isnotnull("candidate"), "found")
        .when(F.isnull("unstaged") & F.isnull("staged"), "no_open_version")
        .otherwise("other_year")
    )
    return candidates.select(
        "model_name",
        F.col("unstaged.version").alias("latest_none"),
        F.col("staged.version").alias("latest_staging"),
        "candidate.version",
        "candidate.run_id",
        status.alias("status"),
    )


def compare_metrics(candidates: DataFrame) -> DataFrame:
    """Compare each candidate with the production version on :data:`COMPARED_METRICS`."""
    metric_pairs = explode_records(
        {
            "metric": name,
            "version": F.col("candidate.version"),
            "new_value": _recorded_metric("candidate", name),
            "production_value": _recorded_metric("production", name),
        }
        for name in COMPARED_METRICS
    )
    difference = F.col("new_value") - F.col("production_value")
    direction = F.when(difference > 0, "↑").when(difference <= 0, "↓")
    comparison_df = candidates.filter(F.isnotnull("candidate")).select(
        "model_name", metric_pairs
    )
    return comparison_df.withColumns({"difference": difference, "direction": direction})


def decide_promotions(
    candidates: DataFrame,
    policy: PromotionPolicy = PromotionPolicy(),
    force: bool = False,
) -> DataFrame:
    """Return one decision per candidate. ``force`` promotes all of them; ``reason`` still shows the policy result."""
    return (
        candidates.filter(F.isnotnull("candidate"))
        .select(
            "model_name",
            "candidate.version",
            F.col("production.version").alias("production_version"),
            _recorded_metric("candidate", "f1_macro").alias("f1_new"),
            _recorded_metric("production", "f1_macro").alias("f1_production"),
        )
        .withColumn("reason", policy.reason(F.col("f1_new"), F.col("f1_production")))
        .withColumn(
            "promoted", ~F.col("reason").isin(*REJECTION_REASONS) | F.lit(force)
        )
    )


def build_promotion_changes(decisions: DataFrame) -> DataFrame:
    """Build the stage changes that promote approved candidates and archive the versions they replace."""
    changes = explode_records(
        [
            {"version": F.col("production_version"), "stage": ARCHIVED},
            {"version": F.col("version"), "stage": PRODUCTION},
        ]
    )
    return (
        decisions.filter("promoted")
        .select("model_name", changes)
        .filter(F.isnotnull("version"))
    )


def build_release_changes(versions: DataFrame) -> DataFrame:
    """Build the stage changes that make each model's latest staged version its only production version."""
    successor = F.max(version_if_in_stage(STAGING)).over(
        Window.partitionBy("model_name")
    )
    stage = F.when(F.col("version") == F.col("successor"), PRODUCTION).when(
        F.col("stage") == PRODUCTION, ARCHIVED
    )
    with_successor = versions.withColumn("successor", successor).filter(
        F.isnotnull("successor")
    )
    return with_successor.select(*VERSION_KEY, stage.alias("stage")).filter(
        F.isnotnull("stage")
    )


def decide_retirements(
    catalog: DataFrame,
    served_means: DataFrame,
    baseline: Baseline = Baseline(),
    policy: PromotionPolicy = PromotionPolicy(),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Flag production models for retirement if F1 regressed from the previous release or mean BMI drifted."""
    release_window = Window.partitionBy("model_name").orderBy("version")
    production_df = (
        catalog.filter("was_released")
        .select(
            *VERSION_KEY,
            "stage",
            F.lag("version").over(release_window).alias("previous_version"),
            metric_value("f1_macro").alias("f1_current"),
            F.lag(metric_value("f1_macro")).over(release_window).alias("f1_previous"),
        )
        .filter(F.col("stage") == PRODUCTION)
        .drop("stage")
    )
    imc_change = relative_change(F.col("imc_mean"), F.lit(baseline.imc_mean))
    return (
        get_latest_by_key(production_df, ["model_name"], ["version"])
        .withColumn(
            "f1_dropped", policy.dropped(F.col("f1_current"), F.col("f1_previous"))
        )
        .join(served_means, "model_name", "left")
        .withColumn("imc_drifted", is_true(imc_change > thresholds.imc))
        .withColumn("retire", F.col("f1_dropped") | F.col("imc_drifted"))
    )


def replay_promotions(
    runs: DataFrame, versions: DataFrame, policy: PromotionPolicy = PromotionPolicy()
) -> DataFrame:
    """Replay the policy over each model's versions in order, ignoring their recorded stages.

    Each decision depends on the previous one, which a window function cannot express, so each model's
    versions are collected into an array and folded. The array holds one small entry per training run.
    """

    def append_if_promoted(acc: Column, candidate: Column) -> Column:
        incumbent = F.try_element_at(acc, F.lit(-1))
        is_rejected = policy.reason(candidate["f1"], incumbent["f1"]).isin(
            *REJECTION_REASONS
        )
        return F.when(is_rejected, acc).otherwise(F.array_append(acc, candidate))

    entry = F.struct("version", F.zeroifnull(metric_value("f1_macro")).alias("f1"))
    empty_array = F.array().cast("array<struct<version: bigint, f1: double>>")
    version_window = Window.partitionBy("model_name").orderBy("version")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    is_promoted = F.col("promoted")
    return (
        with_run_metadata(versions, runs)
        .groupBy("model_name")
        .agg(F.sort_array(F.collect_list(entry)).alias("history"))
        .withColumn("winners", F.aggregate("history", empty_array, append_if_promoted))
        .select(
            "model_name", F.inline("history"), F.col("winners.version").alias("winners")
        )
        .select(
            *VERSION_KEY,
            "f1",
            F.array_contains("winners", F.col("version")).alias("promoted"),
        )
        .select(
            *VERSION_KEY,
            "f1",
            F.max(F.when(is_promoted, F.col("version")))
            .over(preceding_window)
            .alias("incumbent_version"),
            is_promoted,
            F.last(F.when(is_promoted, F.col("f1")), ignorenulls=True)
            .over(version_window)
            .alias("serving_f1"),
        )
        .withColumn("peak_f1", F.max("serving_f1").over(version_window))
    )
