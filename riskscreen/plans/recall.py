"""Roll back a faulty production version and rescore the requests it served."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.errors import ModelUnavailableError
from riskscreen.models.serving import ServedModel, load_run
from riskscreen.operators.relational import collect_small, create_local_df
from riskscreen.plans.review import predict_as_of
from riskscreen.schema import (
    RESPONSE_PROBABILITY_COLUMNS,
    ARCHIVED,
    DEFAULT_MODEL,
    FEATURES,
    PRODUCTION,
    ddl,
)
from riskscreen.sources.commits import CommitLog
from riskscreen.sources.registry import ManagedRegistry

ROLLBACK_SCHEMA = "job_id string, faulty_version bigint, restored_version bigint, run_id string, last_event_no bigint"
CORRECTION_SCHEMA = f"""
    request_id bigint, site_id bigint, received_at timestamp_ntz, faulty_version bigint, restored_version bigint,
    old_clase int, old_riesgo_alto double, clase int, {ddl(RESPONSE_PROBABILITY_COLUMNS, 'double')}, modelo_version string,
    changed boolean, advertencia string"""


def _plan_rollback(
    registry: ManagedRegistry, model_name: str, faulty_version: int | None
) -> list[dict]:
    """Return the plan as a single ``ROLLBACK_SCHEMA`` record, or an empty list if no version is in production."""
    versions = sorted(
        collect_small(registry.staged(model_name)), key=lambda row: -row.version
    )
    production_versions = [row.version for row in versions if row.stage == PRODUCTION]
    if faulty_version is not None and faulty_version not in production_versions:
        raise ModelUnavailableError(
            f"version {faulty_version} of {model_name} is not in production"
        )
    if not production_versions:
        return []
    version_to_archive = (
        production_versions[0] if faulty_version is None else faulty_version
    )
    previous_releases = (
        row for row in versions if row.version < version_to_archive and row.was_released
    )
    rollback_target = next(
        (row for row in previous_releases if load_run(registry, row.run_id)), None
    )
    return [
        {
            "job_id": f"recall-{uuid.uuid4().hex}",
            "faulty_version": version_to_archive,
            "restored_version": rollback_target and rollback_target.version,
            "run_id": rollback_target and rollback_target.run_id,
            "last_event_no": max(row.event_no for row in versions if row.n_events),
        }
    ]


def roll_back_version(
    requests: DataFrame,
    registry: ManagedRegistry,
    output_path: str,
    model_name: str = DEFAULT_MODEL,
    faulty_version: int | None = None,
) -> DataFrame:
    """Archive a production version (the highest by default) and restore the latest loadable earlier release.

    Every valid request served by the faulty version is written to ``output_path/answers`` with its original
    prediction and the restored version's prediction, which is null if no version can be restored. The rollback
    plan is persisted under ``output_path`` first, so the job is idempotent: rerunning it with the same path
    completes this rollback without archiving another version.
    """
    spark = registry.spark
    commit_name = (
        f"{model_name}-{'serving' if faulty_version is None else faulty_version}"
    )
    plan_log = CommitLog(spark, f"{output_path}/recalls", ROLLBACK_SCHEMA)
    correction_log = CommitLog(spark, f"{output_path}/answers", CORRECTION_SCHEMA)
    if not plan_log.has(commit_name):
        plan_log.append(
            commit_name,
            create_local_df(
                spark,
                _plan_rollback(registry, model_name, faulty_version),
                ROLLBACK_SCHEMA,
            ),
        )
    plan = plan_log.read(commit_name).first()
    if plan is None or correction_log.has(commit_name):
        return correction_log.read(commit_name)

    target_stages = {plan.faulty_version: ARCHIVED, plan.restored_version: PRODUCTION}
    transitions = [
        {"model_name": model_name, "version": version, "stage": stage}
        for version, stage in target_stages.items()
        if version is not None
    ]
    registry.change_stages(
        plan.job_id,
        create_local_df(
            spark, transitions, "model_name string, version bigint, stage string"
        ),
    )

    pre_rollback_events = registry.events.filter(
        F.col("event_no") <= plan.last_event_no
    )
    predictions = predict_as_of(
        requests, registry, model_name, pre_rollback_events, only=plan.faulty_version
    ).selectExpr(
        *("request_id", "site_id", "received_at", *FEATURES),
        *(
            "version AS faulty_version",
            "clase AS old_clase",
            "riesgo_alto AS old_riesgo_alto",
        ),
    )
    if plan.restored_version is not None:
        restored_model = ServedModel(
            plan.restored_version, plan.run_id, load_run(registry, plan.run_id)
        )
        correction_columns = {
            "restored_version": F.col("version"),
            "changed": F.col("clase") != F.col("old_clase"),
        }
        predictions = restored_model.answer(predictions).withColumns(correction_columns)
    correction_log.append(
        commit_name,
        correction_log.scan([]).unionByName(predictions, allowMissingColumns=True),
    )
    return correction_log.read(commit_name)
