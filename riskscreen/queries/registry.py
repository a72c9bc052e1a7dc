"""Model registry queries. Queries that modify the registry run against a scratch copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.numeric import is_true
from riskscreen.operators import promotion, versions
from riskscreen.operators.preparation import prepare_features
from riskscreen.operators.versions import VERSION_KEY
from riskscreen.plans.promote import (
    promote_candidates,
    promote_head_to_head,
    retire_versions,
)
from riskscreen.plans.recall import roll_back_version
from riskscreen.schema import YEAR
from riskscreen.session import materialize, new_scratch_path
from riskscreen.sources.registry import (
    STAGE_EVENTS_TABLE,
    RUNS_TABLE,
    TREE_NODES_TABLE,
    VERSIONS_TABLE,
    ManagedRegistry,
    Registry,
)
from riskscreen.sources.tables import read_table

PROMOTION_YEAR = "2024"


def copy_registry(
    spark: SparkSession,
    data_dir: str,
    tables=(RUNS_TABLE, VERSIONS_TABLE, STAGE_EVENTS_TABLE),
) -> ManagedRegistry:
    """Create a writable copy of the given registry tables in a new scratch directory."""
    return ManagedRegistry(spark, new_scratch_path(spark, "registry")).import_from(
        Registry(spark, data_dir), tables
    )


def current_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's current stage, flagging the latest version per model and stage."""
    return versions.flag_latest_in_stage(Registry(spark, data_dir).staged())


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's production version with its promotion time and logged metrics."""
    return versions.get_production_models(Registry(spark, data_dir).catalog())


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's promotion candidate, or the reason it has none."""
    candidates_df = promotion.select_candidates_for_year(
        Registry(spark, data_dir).catalog(), PROMOTION_YEAR
    )
    return promotion.build_candidate_report(candidates_df)


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate with the production version on the four main metrics."""
    candidates_df = promotion.select_candidates_for_year(
        Registry(spark, data_dir).catalog(), PROMOTION_YEAR
    )
    return promotion.compare_metrics(candidates_df)


def evaluate_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote candidates that pass evaluation and return the decision for every candidate."""
    return promote_candidates(copy_registry(spark, data_dir), PROMOTION_YEAR)


def forced_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote all candidates regardless of metrics and return each version's stage before and after."""
    registry = copy_registry(spark, data_dir)
    before_df = registry.staged().select(
        *VERSION_KEY, F.col("stage").alias("stage_before")
    )
    decisions_df = promote_candidates(registry, PROMOTION_YEAR, force=True)
    after_df = registry.staged().select(
        *VERSION_KEY, F.col("stage").alias("stage_after")
    )
    is_overridden = is_true(F.col("reason").isin(*promotion.REJECTION_REASONS)).alias(
        "overridden"
    )
    stages_df = before_df.join(after_df, VERSION_KEY).join(
        decisions_df, VERSION_KEY, "left"
    )
    return stages_df.select(*VERSION_KEY, "stage_before", "stage_after", is_overridden)


def head_to_head_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staging and production forests on the latest prepared year and apply the promotion decision."""
    features_df = prepare_features(read_table(spark, data_dir, "survey_responses"))
    latest_year = F.lit(features_df.agg(F.max(YEAR)).first()[0]).cast("int")
    latest_year_df = materialize(
        features_df.filter(F.col(YEAR) == latest_year), "newest-year"
    )
    comparison_df = promote_head_to_head(
        latest_year_df,
        copy_registry(
            spark, data_dir, (VERSIONS_TABLE, STAGE_EVENTS_TABLE, TREE_NODES_TABLE)
        ),
    )
    return comparison_df.select(
        "metric", latest_year.alias(YEAR), *comparison_df.columns[1:]
    )


def faulty_version_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the production forest and return the original and corrected predictions for its requests."""
    registry = copy_registry(
        spark, data_dir, (VERSIONS_TABLE, STAGE_EVENTS_TABLE, TREE_NODES_TABLE)
    )
    requests_df = read_table(spark, data_dir, "score_requests")
    return roll_back_version(
        requests_df, registry, new_scratch_path(spark, "recall")
    ).drop("advertencia")


def run_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register finished runs that have no version and return the updated versions table."""
    registry = copy_registry(spark, data_dir, (RUNS_TABLE, VERSIONS_TABLE))
    new_versions_df = registry.register("unregistered-runs", registry.runs).select(
        *VERSION_KEY, F.lit(True).alias("is_new")
    )
    versions_df = registry.versions.join(new_versions_df, VERSION_KEY, "left").fillna(
        {"is_new": False}
    )
    return versions_df.select(*VERSION_KEY, "run_id", "is_new")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model types by macro F1 within each family and year."""
    return versions.build_leaderboard(Registry(spark, data_dir).runs)


def metric_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model's logged metrics between successive survey years."""
    return versions.build_metric_history(Registry(spark, data_dir).runs)


def version_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's numbered releases with the times they entered and left production."""
    registry = Registry(spark, data_dir)
    return versions.build_release_history(
        registry.runs, registry.versions, registry.events
    )


def retirement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions that meet the retirement criteria and return the decision for each production version."""
    prediction_log_df = read_table(spark, data_dir, "prediction_log")
    return retire_versions(
        copy_registry(spark, data_dir), prediction_log_df, "retirement"
    )


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rules over each model's history to show how small F1 regressions accumulate."""
    registry = Registry(spark, data_dir)
    return promotion.replay_promotions(registry.runs, registry.versions)
