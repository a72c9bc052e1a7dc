"""Jobs that promote model versions to production and retire them.

Each job commits its decisions first and then the resulting stage transitions, both under its job id.
This makes restarts idempotent: a restarted job reuses its stored decisions instead of recomputing them
against a registry it has already modified.
"""

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskscreen.errors import ModelUnavailableError
from riskscreen.functions.numeric import round_scaled
from riskscreen.models.serving import load_stage
from riskscreen.operators import promotion
from riskscreen.operators.answers import PROBABILITY_DECIMALS
from riskscreen.operators.drift import Baseline, DriftThresholds
from riskscreen.operators.metrics import RUN_METRICS, compute_run_metrics
from riskscreen.operators.prediction_log import compute_served_imc_means
from riskscreen.operators.promotion import PromotionPolicy
from riskscreen.operators.relational import create_local_df
from riskscreen.operators.versions import VERSION_KEY, version_if_in_stage
from riskscreen.schema import (
    ARCHIVED,
    DEFAULT_MODEL,
    FEATURES,
    PROBABILITY_COLUMNS,
    PRODUCTION,
    STAGING,
    TARGET,
)
from riskscreen.session import materialize, persisted, run_concurrently
from riskscreen.sources.commits import CommitLog
from riskscreen.sources.registry import (
    STAGE_EVENTS_TABLE,
    VERSIONS_TABLE,
    ManagedRegistry,
)

logger = logging.getLogger(__name__)

DECISION_SCHEMA = """
    model_name string, version bigint, production_version bigint, f1_new double, f1_production double,
    reason string, promoted boolean"""
COMPARISON_SCHEMA = """
    model_name string, metric string, version bigint, new_value double, production_value double, difference double,
    direction string"""
CANDIDATE_SCHEMA = """
    model_name string, latest_none bigint, latest_staging bigint, version bigint, run_id string, status string"""
CATALOG_ENTRY_TYPE = (
    "struct<version: bigint, has_run: boolean, metrics: map<string, double>>"
)
CANDIDATE_PAIR_SCHEMA = f"model_name string, candidate {CATALOG_ENTRY_TYPE}, production {CATALOG_ENTRY_TYPE}"


def promotion_log(registry: ManagedRegistry) -> CommitLog:
    """Return the log of all promotion decisions for this registry, keyed by job id."""
    return registry.log("promotions", DECISION_SCHEMA)


def comparison_log(registry: ManagedRegistry) -> CommitLog:
    """Return the log comparing the main candidate and production metrics for each decision, keyed by job id."""
    return registry.log("comparisons", COMPARISON_SCHEMA)


def candidate_log(registry: ManagedRegistry) -> CommitLog:
    """Return the log of each model's candidate, or the reason it had none, keyed by job id."""
    return registry.log("candidates", CANDIDATE_SCHEMA)


def _derive_job_id(registry: ManagedRegistry, job_type: str, *job_args: object) -> str:
    """Derive a job id that is stable for the same arguments until a version is registered or another job changes a stage."""
    prefix = f"{job_type}-{hashlib.sha256(repr(job_args).encode()).hexdigest()[:16]}-"
    event_log = registry.log(STAGE_EVENTS_TABLE)
    other_job_events_df = event_log.scan(
        [commit for commit in event_log.commits() if not commit.name.startswith(prefix)]
    )
    return f"{prefix}{len(registry.log(VERSIONS_TABLE).commits())}-{other_job_events_df.count()}"


def promotion_job_id(
    registry: ManagedRegistry,
    year: int | str,
    model_name: str | None,
    policy: PromotionPolicy,
    force: bool,
) -> str:
    """Return the default job id for :func:`promote_candidates`."""
    return _derive_job_id(registry, "promote", str(year), model_name, policy, force)


def _apply_promotions(
    registry: ManagedRegistry,
    job_id: str,
    candidates_df: DataFrame,
    policy: PromotionPolicy,
    force: bool,
) -> DataFrame:
    decision_log = promotion_log(registry)
    write_comparison = partial(
        comparison_log(registry).append,
        job_id,
        promotion.compare_metrics(candidates_df),
    )
    write_decisions = partial(
        decision_log.append,
        job_id,
        promotion.decide_promotions(candidates_df, policy, force),
    )
    run_concurrently(registry.spark, [write_comparison, write_decisions])
    committed_df = decision_log.read(job_id)
    registry.change_stages(job_id, promotion.build_promotion_changes(committed_df))
    return committed_df


def promote_candidates(
    registry: ManagedRegistry,
    year: int | str,
    model_name: str | None = None,
    policy: PromotionPolicy = PromotionPolicy(),
    force: bool = False,
    job_id: str | None = None,
) -> DataFrame:
    """Evaluate the year's candidates for one model or all models, and promote those that pass.

    Also records the metric comparison and any models without a candidate. Raises ``ModelUnavailableError`` if
    ``model_name`` is given and has no candidate. If ``job_id`` is omitted, identical calls share a job id until
    a version is registered or another job changes a stage.
    """
    job_id = job_id or promotion_job_id(registry, year, model_name, policy, force)
    with persisted(
        promotion.select_candidates_for_year(registry.catalog(model_name), str(year))
    ) as candidates_df:
        if not candidate_log(registry).has(job_id):
            report_df = promotion.build_candidate_report(candidates_df)
            n_models, n_candidates = report_df.agg(
                F.count("*"), F.count("version")
            ).first()
            if model_name and not n_candidates:
                raise ModelUnavailableError(
                    f"{model_name} has no open version of {year}"
                )
            candidate_log(registry).append(job_id, report_df)
            if n_candidates < n_models:
                logger.warning(
                    "no candidate for %s in %d of %d models",
                    year,
                    n_models - n_candidates,
                    n_models,
                )
        return _apply_promotions(registry, job_id, candidates_df, policy, force)


def promote_head_to_head(
    labelled_df: DataFrame,
    registry: ManagedRegistry,
    model_name: str = DEFAULT_MODEL,
    policy: PromotionPolicy = PromotionPolicy(),
    force: bool = False,
    job_id: str | None = None,
) -> DataFrame:
    """Evaluate the staging and production versions on ``labelled_df`` and decide promotion from the results.

    This is fairer than comparing logged metrics, which come from different years' data. Returns one row per
    compared metric, with the decision and the resulting ``serving_version``. The result is empty if the input is
    empty or there is no staging version. Fails without making changes if either version has no saved model.
    Job ids work as in :func:`promote_candidates`.
    """
    spark = registry.spark
    n_rows, content_hash = labelled_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*FEATURES, TARGET))
    ).first()
    job_id = job_id or _derive_job_id(
        registry, "contest", n_rows, content_hash, model_name, policy, force
    )

    def evaluate_stage(stage: str) -> dict:
        loaded_version = load_stage(registry, model_name, stage)
        rounded_cols = {
            name: round_scaled(name, PROBABILITY_DECIMALS)
            for name in PROBABILITY_COLUMNS
        }
        predictions_df = (
            loaded_version.model.predict(labelled_df)
            .select(TARGET, "predicted", *PROBABILITY_COLUMNS)
            .withColumns(rounded_cols)
        )
        metrics = compute_run_metrics(
            materialize(predictions_df.withColumn("stage", F.lit(stage)), "contest"),
            ["stage"],
        ).first()
        loaded_version.model.release()
        return {
            "version": loaded_version.version,
            "has_run": True,
            "metrics": [(name, metrics[name]) for name in RUN_METRICS],
        }

    def get_stage_versions() -> Row:
        return (
            registry.staged(model_name)
            .agg(
                F.max(version_if_in_stage(STAGING)),
                F.max(version_if_in_stage(PRODUCTION)),
            )
            .first()
        )

    if not registry.log(STAGE_EVENTS_TABLE).has(job_id):
        staging_version, production_version = get_stage_versions()
        if n_rows and staging_version is not None:
            stages = [STAGING] if production_version is None else [STAGING, PRODUCTION]
            evaluations = run_concurrently(
                spark, [partial(evaluate_stage, stage) for stage in stages]
            )
            candidate_pair = {
                "model_name": model_name,
                **dict(zip(("candidate", "production"), evaluations)),
            }
            _apply_promotions(
                registry,
                job_id,
                create_local_df(spark, [candidate_pair], CANDIDATE_PAIR_SCHEMA),
                policy,
                force,
            )

    return (
        comparison_log(registry)
        .read(job_id)
        .join(promotion_log(registry).read(job_id), VERSION_KEY)
        .select(
            "metric",
            F.lit(n_rows).cast("bigint").alias("n"),
            *(
                "version",
                "production_version",
                "new_value",
                "production_value",
                "difference",
                "direction",
            ),
            *("reason", "promoted"),
            F.lit(get_stage_versions()[1]).cast("bigint").alias("serving_version"),
        )
    )


def promote_run(
    registry: ManagedRegistry,
    run_id: str,
    policy: PromotionPolicy = PromotionPolicy(),
    force: bool = False,
) -> DataFrame:
    """Evaluate a run's model version and promote it if it passes. Repeated calls reuse the stored decision."""
    candidate_df = promotion.select_candidate_for_run(registry.catalog(), run_id)
    return _apply_promotions(
        registry,
        f"{'force' if force else 'promote'}-run-{run_id}",
        candidate_df,
        policy,
        force,
    )


def release_staged(registry: ManagedRegistry, model_name: str, job_id: str) -> None:
    """Make a model's highest staging version, if any, its only production version."""
    registry.change_stages(
        job_id, promotion.build_release_changes(registry.staged(model_name))
    )


def retire_versions(
    registry: ManagedRegistry,
    prediction_log_df: DataFrame,
    job_id: str,
    baseline: Baseline = Baseline(),
    policy: PromotionPolicy = PromotionPolicy(),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Archive production versions whose F1 has degraded beyond the policy limit or whose scored population has drifted."""
    imc_means_df = compute_served_imc_means(prediction_log_df)
    decisions_df = promotion.decide_retirements(
        registry.catalog(), imc_means_df, baseline, policy, thresholds
    )
    retirement_log = registry.log("retirements", decisions_df.schema)
    retirement_log.append(job_id, decisions_df)
    committed_df = retirement_log.read(job_id)
    registry.change_stages(
        job_id,
        committed_df.filter("retire").select(
            *VERSION_KEY, F.lit(ARCHIVED).alias("stage")
        ),
    )
    return committed_df
