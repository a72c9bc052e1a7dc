"""Views over the model registry: training runs, model versions and the stage transition log.

These tables grow with the number of training runs, not with data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.numeric import finite_or_null, flag, is_finite
from riskscreen.schema import ARCHIVED, MODEL_TYPES, PRODUCTION, STAGING, UNSTAGED, YEAR

VERSION_KEY = ["model_name", "version"]
FINISHED = "FINISHED"


def metric_value(name: str, metrics: Column | str = "metrics") -> Column:
    """Return a logged metric, or null if it is missing or not finite."""
    return finite_or_null(F.try_element_at(metrics, F.lit(name)))


def version_if_in_stage(stage: str) -> Column:
    """Return the row's version if it is in ``stage``, otherwise null."""
    return F.when(F.col("stage") == stage, F.col("version"))


def get_latest_events(events_df: DataFrame) -> DataFrame:
    """Aggregate the event log to each version's latest state, ordering by event number rather than timestamp."""
    return events_df.groupBy(*VERSION_KEY).agg(
        F.max_by("stage", "event_no").alias("stage"),
        F.max_by("changed_at", "event_no").alias("changed_at"),
        F.max("event_no").alias("event_no"),
        F.count("*").alias("n_events"),
        F.bool_or(F.col("stage") == PRODUCTION).alias("was_released"),
    )


def with_current_stage(versions_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add the current ``stage`` to every registered version. Events for unregistered versions are ignored."""
    version_stages_df = versions_df.join(
        get_latest_events(events_df), VERSION_KEY, "left"
    )
    return version_stages_df.fillna(
        {"stage": UNSTAGED, "n_events": 0, "was_released": False}
    )


def with_run_metadata(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add ``model_type``, ``year_tag`` and ``metrics`` from each version's run, plus a ``has_run`` flag."""
    metadata_df = runs_df.select(
        "run_id", "model_type", "year_tag", "metrics", F.lit(True).alias("has_run")
    )
    return versions_df.join(metadata_df, "run_id", "left").fillna({"has_run": False})


def flag_latest_in_stage(version_stages_df: DataFrame) -> DataFrame:
    """Return each version's stage, flagging the highest version per model and stage."""
    max_version = F.max("version").over(Window.partitionBy("model_name", "stage"))
    is_latest = (F.col("version") == max_version).alias("latest_in_stage")
    return version_stages_df.select(
        *VERSION_KEY, "stage", "changed_at", "n_events", is_latest
    )


def build_serving_table(version_stages_df: DataFrame) -> DataFrame:
    """Return each model's latest production and staging versions, archived version count and last event number."""
    return version_stages_df.groupBy("model_name").agg(
        F.max(version_if_in_stage(PRODUCTION)).alias("production_version"),
        F.max(version_if_in_stage(STAGING)).alias("staging_version"),
        F.count(version_if_in_stage(ARCHIVED)).alias("n_archived"),
        F.max("event_no").alias("last_event_no"),
    )


def get_production_models(catalog_df: DataFrame) -> DataFrame:
    """Return the served version, promotion time and logged metrics of each model in production.

    ``catalog_df`` is the output of :func:`with_current_stage` passed through :func:`with_run_metadata`.
    """
    model_window = Window.partitionBy("model_name")
    return (
        catalog_df.filter(F.col("stage") == PRODUCTION)
        .withColumn("n_in_production", F.count("*").over(model_window))
        .withColumn("served", F.max("version").over(model_window))
        .filter(F.col("version") == F.col("served"))
        .select(
            *VERSION_KEY,
            "n_in_production",
            F.col("changed_at").alias("since"),
            "run_id",
            "model_type",
            "year_tag",
            *(
                metric_value(name).alias(name)
                for name in ("f1_macro", "accuracy", "auc_roc_macro")
            ),
            F.concat(F.lit("v"), "version", F.lit("_"), "model_type").alias(
                "modelo_version"
            ),
        )
    )


def assign_new_versions(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Create version rows for unregistered finished runs, incrementing from each model's highest version."""
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("version").alias("highest")
    )
    version_offset = F.row_number().over(
        Window.partitionBy("model_name").orderBy("started_at", "run_id")
    )
    return (
        runs_df.filter((F.col("status") == FINISHED) & F.isnotnull("model_type"))
        .join(versions_df, "run_id", "left_anti")
        .withColumn("model_name", F.concat_ws("_", "family", "model_type"))
        .join(max_versions_df, "model_name", "left")
        .select(
            "model_name",
            (F.zeroifnull("highest") + version_offset).alias("version"),
            "run_id",
            F.localtimestamp().alias("created_at"),
        )
    )


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest finished run for each family, year tag and model type."""
    group_keys = ["family", "year_tag", "model_type"]
    latest_run = F.max_by(
        F.struct("run_id", "metrics"), F.struct("started_at", "run_id")
    )
    finished_df = runs_df.filter(F.col("status") == FINISHED).dropna(subset=group_keys)
    return (
        finished_df.groupBy(*group_keys)
        .agg(latest_run.alias("run"))
        .select(*group_keys, "run.*")
    )


def build_leaderboard(runs_df: DataFrame) -> DataFrame:
    """Rank model types by macro F1 within each family and year, breaking ties by training order."""
    training_order = F.nullifzero(
        F.array_position(F.lit(list(MODEL_TYPES)), F.col("model_type"))
    )
    rank_window = Window.partitionBy("family", "year_tag").orderBy(
        F.desc("f1_macro"), training_order.asc_nulls_last(), "model_type"
    )
    return (
        get_latest_runs(runs_df)
        .withColumns(
            {
                "f1_macro": F.zeroifnull(metric_value("f1_macro")),
                "auc_roc_macro": metric_value("auc_roc_macro"),
            }
        )
        .drop("metrics")
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn("best", F.col("position") == 1)
    )


def build_metric_history(runs_df: DataFrame) -> DataFrame:
    """Return each model's yearly metrics, comparing each with its most recent value from an earlier year."""
    history_window = Window.partitionBy("family", "model_type", "metric").orderBy(YEAR)
    return (
        get_latest_runs(runs_df.filter(F.col("year_tag").rlike(r"\A[0-9]{4}\z")))
        .withColumn(YEAR, F.col("year_tag").try_cast("int"))
        .select(
            "family", "model_type", YEAR, F.explode("metrics").alias("metric", "value")
        )
        .filter(is_finite("value"))
        .withColumn("previous_year", F.lag(YEAR).over(history_window))
        .withColumn("previous_value", F.lag("value").over(history_window))
        .withColumn("change", F.col("value") - F.col("previous_value"))
    )


def build_release_history(
    runs_df: DataFrame, versions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Number each model's releases, bumping the major version when the survey year changes and the minor otherwise."""
    next_change = F.lead("changed_at").over(
        Window.partitionBy(*VERSION_KEY).orderBy("event_no")
    )
    releases_df = (
        events_df.withColumn("next_change", next_change)
        .filter(F.col("stage") == PRODUCTION)
        .groupBy(*VERSION_KEY)
        .agg(
            F.min("event_no").alias("release_no"),
            F.min_by("changed_at", "event_no").alias("released_at"),
            F.max_by("next_change", "event_no").alias("retired_at"),
        )
    )
    release_window = Window.partitionBy("model_name").orderBy("release_no")
    major_window = Window.partitionBy("model_name", "major").orderBy("release_no")
    is_same_year = F.col("year_tag").eqNullSafe(F.lag("year_tag").over(release_window))
    release_tag = F.format_string(
        "v%d.%d", "major", F.row_number().over(major_window) - 1
    )
    return (
        with_run_metadata(versions_df, runs_df)
        .join(releases_df, VERSION_KEY)
        .withColumn(
            "is_major", flag((F.row_number().over(release_window) == 1) | ~is_same_year)
        )
        .withColumn("major", F.sum("is_major").over(release_window))
        .select(
            *VERSION_KEY,
            "year_tag",
            release_tag.alias("release"),
            "released_at",
            "retired_at",
        )
    )


def compute_production_periods(
    versions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Compute each version's production intervals as ``[since, until)``, with a null ``until`` if still open.

    A version's stage at a given time comes from its highest-numbered event at or before that time.
    """
    event_time_window = Window.partitionBy(*VERSION_KEY).orderBy("changed_at")
    return (
        events_df.join(versions_df, VERSION_KEY, "left_semi")
        .select(
            *VERSION_KEY,
            F.max_by("stage", "event_no").over(event_time_window).alias("stage"),
            F.col("changed_at").alias("since"),
            F.lead("changed_at").over(event_time_window).alias("until"),
        )
        .filter(
            (F.col("stage") == PRODUCTION) & ~F.col("since").eqNullSafe(F.col("until"))
        )
        .drop("stage")
    )
