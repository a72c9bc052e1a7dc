"""Read-only analyses that score stored data with registered models."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.errors import ModelUnavailableError
from riskscreen.functions.numeric import is_true
from riskscreen.functions.reshape import explode_records
from riskscreen.models.base import RiskModel
from riskscreen.models.serving import load_run, load_stage
from riskscreen.models.storage import is_saved
from riskscreen.models.tree_table import Forest
from riskscreen.operators import prevalence
from riskscreen.operators.answers import OUTCOME, as_answers
from riskscreen.operators.metrics import CONFUSION_CELLS, compute_classification_metrics
from riskscreen.operators.preparation import derive_features
from riskscreen.operators.promotion import PromotionPolicy
from riskscreen.operators.relational import collect_small, create_local_df
from riskscreen.operators.validation import REQUEST_ID, get_valid_requests
from riskscreen.operators.versions import (
    VERSION_KEY,
    metric_value,
    compute_production_periods,
)
from riskscreen.schema import (
    DEFAULT_MODEL,
    FEATURES,
    HIGH_RISK,
    PROBABILITY_COLUMNS,
    STAGING,
    TARGET,
    YEAR,
)
from riskscreen.session import materialize
from riskscreen.sources.registry import Registry

SHADOW_SCHEMA = """
    production_class int, staging_class int, production_version bigint, staging_version bigint,
    n bigint, mean_shift double"""


def revalidate_production_model(
    features: DataFrame,
    registry: Registry,
    model_name: str = DEFAULT_MODEL,
    policy: PromotionPolicy = PromotionPolicy(),
) -> DataFrame:
    """Evaluate the production model per year and flag degradation relative to its recorded macro F1."""
    production = load_stage(registry, model_name)
    recorded_f1 = (
        registry.runs.filter(F.col("run_id") == production.run_id)
        .agg(F.max(metric_value("f1_macro")))
        .scalar()
    )
    return (
        compute_classification_metrics(production.model.predict(features), [YEAR])
        .withColumn("f1_recorded", F.zeroifnull(recorded_f1))
        .withColumn("degraded", policy.dropped(F.col("f1_macro"), F.col("f1_recorded")))
    )


def shadow_score(
    requests: DataFrame, registry: Registry, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Cross-tabulate the classes predicted by the production and staging models for valid requests.

    ``mean_shift`` is the mean absolute difference between their high-risk probabilities. Returns an empty
    DataFrame if no staging model is available.
    """
    try:
        staging = load_stage(registry, model_name, STAGING)
    except ModelUnavailableError:
        return create_local_df(requests.sparkSession, [], SHADOW_SCHEMA)
    production = load_stage(registry, model_name)

    high_risk_column = PROBABILITY_COLUMNS[HIGH_RISK]
    production_predictions = production.model.predict(
        get_valid_requests(requests)
    ).select(
        *FEATURES,
        F.col("predicted").alias("served"),
        F.col(high_risk_column).alias("served_risk"),
    )
    shift_exprs = {
        name: F.expr(
            f"if(served = {production_class} AND predicted = {staging_class}, abs({high_risk_column} - served_risk), null)"
        )
        for name, (production_class, staging_class) in CONFUSION_CELLS.items()
    }
    cell_stats = staging.model.predict(production_predictions).agg(
        *(
            F.struct(F.count(expr).alias("n"), F.avg(expr).alias("shift")).alias(name)
            for name, expr in shift_exprs.items()
        )
    )
    return cell_stats.select(
        explode_records(
            {
                "production_class": production_class,
                "staging_class": staging_class,
                "production_version": F.lit(production.version).cast("bigint"),
                "staging_version": F.lit(staging.version).cast("bigint"),
                "n": F.col(f"{name}.n"),
                "mean_shift": F.col(f"{name}.shift"),
            }
            for name, (production_class, staging_class) in CONFUSION_CELLS.items()
        )
    )


def predict_as_of(
    requests: DataFrame,
    registry: Registry,
    model_name: str,
    events: DataFrame,
    only: int | None = None,
) -> DataFrame:
    """Return each valid request with the ``version`` in production when it was received, and its prediction.

    Production periods are derived from ``events``. A model has few of them, so the lookup uses a ``CASE``
    expression on ``received_at`` instead of a range join. Requests outside every period, or whose version has
    no stored model, get null predictions. If ``only`` is set, the result is filtered to that version's requests.
    """
    versions = registry.versions.filter(F.col("model_name") == model_name)
    periods = compute_production_periods(versions, events).join(versions, VERSION_KEY)
    periods = collect_small(
        periods.selectExpr("version", "run_id", "string(since)", "string(until)")
    )
    periods.sort(key=lambda period: period.version, reverse=True)

    received_at = F.col("received_at")
    version_expr = F.when(F.lit(False), None)
    for version, _, since, until in periods:
        is_before_end = (
            F.lit(True)
            if until is None
            else received_at < F.lit(until).cast("timestamp_ntz")
        )
        version_expr = version_expr.when(
            (received_at >= F.lit(since).cast("timestamp_ntz")) & is_before_end, version
        )

    versioned_requests = get_valid_requests(requests).withColumn(
        "version", version_expr.cast("bigint")
    )
    versioned_requests = (
        versioned_requests
        if only is None
        else versioned_requests.filter(F.col("version") == only)
    )
    run_ids = {
        period.version: period.run_id
        for period in periods
        if period.run_id and only in (None, period.version)
    }
    saved_versions = [
        version
        for version, run_id in run_ids.items()
        if is_saved(registry.spark, registry.model_path(run_id))
    ]
    versioned_requests = (
        materialize(versioned_requests, "dated-requests")
        if saved_versions
        else versioned_requests
    )

    # Score with all node-table forests in a single pass. Each saved model artifact scores its requests separately.
    node_table_versions = versions.filter(
        F.col("version").isin(
            [version for version in run_ids if version not in saved_versions]
        )
    )
    forests = RiskModel(
        "RandomForest",
        {},
        Forest(registry.tree_nodes.join(node_table_versions, "run_id"), key="version"),
    )
    forest_predictions = forests.predict(
        versioned_requests.filter(~is_true(F.col("version").isin(saved_versions)))
    )
    saved_model_predictions = (
        load_run(registry, run_ids[version]).predict(
            versioned_requests.filter(F.col("version") == version)
        )
        for version in saved_versions
    )
    return as_answers(
        reduce(DataFrame.unionByName, saved_model_predictions, forest_predictions)
    )


def score_as_of(
    requests: DataFrame, registry: Registry, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Score each valid request with the version that was in production when it was received."""
    return predict_as_of(requests, registry, model_name, registry.events).select(
        REQUEST_ID, "version", *OUTCOME
    )


def screen_unmeasured(
    raw_survey: DataFrame, registry: Registry, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute prevalence with and without predicted classes for women who have no waist measurement.

    Only those unlabeled rows are scored by the model.
    """
    production = load_stage(registry, model_name)
    features = derive_features(raw_survey).dropna(subset=list(FEATURES))
    predictions = production.model.predict(features.filter(F.isnull(TARGET)))
    return prevalence.compute_screened_prevalence(
        features.filter(F.isnotnull(TARGET)), predictions
    )
