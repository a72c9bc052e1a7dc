"""Queries that replay a full table through a streaming job and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.models.trees import DEFAULT_FOREST_DEPTH, DEFAULT_FOREST_SIZE
from riskscreen.models.tuning import Grids
from riskscreen.operators.answers import LABELLED_OUTCOME, OUTCOME
from riskscreen.operators.relational import collect_small
from riskscreen.operators.validation import REQUEST_ID
from riskscreen.plans.promote import release_staged
from riskscreen.plans.train import TrainingSettings
from riskscreen.plans.yearly import RefreshSettings
from riskscreen.queries.registry import copy_registry
from riskscreen.schema import DEFAULT_MODEL
from riskscreen.session import new_scratch_path
from riskscreen.sources.registry import (
    STAGE_EVENTS_TABLE,
    TREE_NODES_TABLE,
    VERSIONS_TABLE,
    Registry,
)
from riskscreen.sources.tables import read_table
from riskscreen.sources.yearly_stores import BaselineStore
from riskscreen.streaming.intake import SurveyPreparation, UploadIngestion
from riskscreen.streaming.replay import ReplayBatches, Replay, replay
from riskscreen.streaming.retraining import DriftRetraining
from riskscreen.streaming.scoring import RequestScoring
from riskscreen.streaming.summaries import DailyDrift, RejectionRates, ServingVersions

RELEASE_TIME = "2025-04-01 00:00:00"


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring stream's predictions, written exactly once across a restart."""
    job = RequestScoring(
        spark, new_scratch_path(spark, "scoring"), Registry(spark, data_dir)
    )
    replay(
        job,
        ReplayBatches(read_table(spark, data_dir, "score_requests")),
        restart_before={2},
    )
    return job.predictions.read().select(REQUEST_ID, *LABELLED_OUTCOME)


def stream_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staging forest while the scoring stream is running and return the predictions."""
    registry = copy_registry(
        spark, data_dir, (VERSIONS_TABLE, STAGE_EVENTS_TABLE, TREE_NODES_TABLE)
    )
    job = RequestScoring(spark, new_scratch_path(spark, "scoring"), registry)
    is_post_release = F.col("received_at") >= F.lit(RELEASE_TIME).cast("timestamp_ntz")
    batches = ReplayBatches(
        read_table(spark, data_dir, "score_requests"), 2, is_post_release.cast("int")
    )
    with Replay(job, batches) as stream:
        stream.deliver(0)
        release_staged(registry, DEFAULT_MODEL, "release")
        stream.deliver(1)
    return job.predictions.read().select(REQUEST_ID, "version", *OUTCOME)


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift metrics from the prediction log stream."""
    job = DailyDrift(spark, new_scratch_path(spark, "daily-drift"))
    replay(job, ReplayBatches(read_table(spark, data_dir, "prediction_log")))
    return job.read()


def stream_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request counts and rejection rates from the request stream."""
    job = RejectionRates(spark, new_scratch_path(spark, "rejections"))
    replay(job, ReplayBatches(read_table(spark, data_dir, "score_requests")))
    return job.read()


def stream_survey_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the response stream, restarting the job partway through."""
    job = SurveyPreparation(spark, new_scratch_path(spark, "prepared"))
    replay(
        job,
        ReplayBatches(read_table(spark, data_dir, "survey_responses")),
        restart_before={2},
    )
    return job.features()


def stream_upload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed uploads and return a summary of the latest file for each path."""
    job = UploadIngestion(spark, new_scratch_path(spark, "uploads"))
    replay(job, ReplayBatches(read_table(spark, data_dir, "survey_uploads")))
    return job.summary()


def stream_production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving versions table from the stream of stage transitions."""
    job = ServingVersions(spark, new_scratch_path(spark, "serving"))
    replay(job, ReplayBatches(read_table(spark, data_dir, "stage_events")))
    return job.read()


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay responses batched by year received and return the history of drift checks and retraining runs.

    A drift alert retrains the forest with default hyperparameters; tuning is left to the yearly job.
    """
    raw_df = read_table(spark, data_dir, "survey_responses")
    received_year = F.year("received_at")
    years = sorted(
        year for (year,) in collect_small(raw_df.select(received_year).distinct())
    )
    batches = ReplayBatches(
        raw_df,
        len(years),
        F.array_position(F.lit(years).cast("array<int>"), received_year) - 1,
    )

    grids = Grids(
        forest_sizes=[DEFAULT_FOREST_SIZE], forest_depths=[DEFAULT_FOREST_DEPTH]
    )
    settings = RefreshSettings(TrainingSettings(["RandomForest"], grids))
    baseline_store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    job = DriftRetraining(
        spark,
        new_scratch_path(spark, "watch"),
        copy_registry(spark, data_dir),
        baseline_store,
        settings,
    )
    replay(job, batches)
    return job.history()
