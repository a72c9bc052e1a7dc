"""Command-line interface with one subcommand per job. Handler docstrings are used as the ``--help`` text."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError, ModelUnavailableError
from riskscreen.models.tuning import Grids
from riskscreen.operators import drift
from riskscreen.operators.drift import Baseline, DriftThresholds
from riskscreen.operators.profiling import compute_class_distribution
from riskscreen.operators.promotion import PromotionPolicy
from riskscreen.operators.split import SplitSpec
from riskscreen.operators.versions import VERSION_KEY, get_production_models
from riskscreen.plans import monitor, prepare, promote, recall, score, train
from riskscreen.plans.yearly import BEST, RefreshSettings, YearlyJob
from riskscreen.schema import DEFAULT_FAMILY, DEFAULT_MODEL, MODEL_TYPES, YEAR
from riskscreen.session import build_session
from riskscreen.sources import survey_csv
from riskscreen.sources.exports import read_survey_export
from riskscreen.sources.registry import ManagedRegistry, open_registry
from riskscreen.sources.yearly_stores import BaselineStore
from riskscreen.streaming.intake import SurveyPreparation, UploadIngestion
from riskscreen.streaming.retraining import DriftRetraining
from riskscreen.streaming.runner import StreamJob, StreamOptions, read_input_stream
from riskscreen.streaming.scoring import RequestScoring
from riskscreen.streaming.summaries import DailyDrift, RejectionRates, ServingVersions

MAX_DISPLAY_ROWS = 50

# Streaming jobs that depend only on an input stream, mapped to (job class, input table name).
SIMPLE_STREAM_JOBS = {
    "responses": (SurveyPreparation, "survey_responses"),
    "uploads": (UploadIngestion, "survey_uploads"),
    "daily-drift": (DailyDrift, "prediction_log"),
    "rejections": (RejectionRates, "score_requests"),
    "versions": (ServingVersions, "stage_events"),
}


def _read_input(
    spark: SparkSession,
    args: Namespace,
    read_csv: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Read ``--input``, filtered by ``--year`` if given. CSV has no year column, so ``--year`` supplies it."""
    if not args.csv:
        df = spark.read.parquet(args.input)
        return df if args.year is None else df.filter(F.col(YEAR) == args.year)
    if args.year is None:
        raise InvalidDataError("CSV input needs --year")
    return read_csv(spark, args.input).withColumn(YEAR, F.lit(args.year))


def _read_raw_survey(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_input(spark, args, read_survey_export)


def _build_promotion_policy(args: Namespace) -> PromotionPolicy:
    return PromotionPolicy(args.min_f1, args.max_drop, args.relative_drop)


def _thresholds(args: Namespace) -> DriftThresholds:
    return DriftThresholds(args.imc_threshold, args.share_threshold)


def _baseline(spark: SparkSession, args: Namespace) -> Baseline:
    return (
        BaselineStore(spark, args.baselines).newest() if args.baselines else Baseline()
    )


def _build_training_settings(args: Namespace) -> train.TrainingSettings:
    return train.TrainingSettings(
        args.models, Grids(**args.grids), SplitSpec(seed=args.seed)
    )


def _build_yearly_job(spark: SparkSession, args: Namespace) -> YearlyJob:
    settings = RefreshSettings(
        _build_training_settings(args),
        args.promote,
        _build_promotion_policy(args),
        args.family,
    )
    return YearlyJob(spark, args.workspace, settings, args.edition)


def _run_until_terminated(job: StreamJob, table_name: str, args: Namespace) -> None:
    queries = job.start(
        read_input_stream(job.spark, args.input, table_name),
        StreamOptions(args.available_now),
    )
    while not all([query.awaitTermination(1) for query in queries]):
        pass


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn raw responses into the yearly feature table."""
    return compute_class_distribution(
        prepare.prepare_survey(_read_raw_survey(spark, args), args.output, args.strict)
    )


def _prepare_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn one large CSV export into processed CSV, named by the year in the file's name."""
    return prepare.prepare_export(spark, args.input, args.output)


def _ingest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a folder of CSV uploads into one typed table and list the refused files."""
    return prepare.ingest_uploads(
        survey_csv.read_upload_folder(spark, args.input), args.output
    ).refused


def _prepare_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a folder of CSV uploads into processed CSV, by the year in each file's name."""
    return compute_class_distribution(
        prepare.prepare_upload_folder(spark, args.input, args.output),
        survey_csv.FILE_YEAR,
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, fit, test and register models on a feature table."""
    features_df = _read_input(spark, args, survey_csv.read_processed_csv)
    tags = train.RunTags(
        args.year or train.newest_year(features_df), args.input, args.family
    )
    return train.train_models(
        features_df,
        ManagedRegistry(spark, args.registry),
        tags,
        _build_training_settings(args),
    )


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a year's candidates with production and promote those that pass."""
    registry = ManagedRegistry(spark, args.registry)
    promotion_args = (
        registry,
        args.year,
        args.model,
        _build_promotion_policy(args),
        args.force,
    )
    job_id = args.job_id or promote.promotion_job_id(*promotion_args)
    decisions_df = promote.promote_candidates(*promotion_args, job_id).drop(
        "f1_new", "f1_production"
    )
    return decisions_df.join(promote.comparison_log(registry).read(job_id), VERSION_KEY)


def _compare_and_promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test the staged and the production version on the same feature table, and promote by the result."""
    features_df = _read_input(spark, args, survey_csv.read_processed_csv)
    registry = ManagedRegistry(spark, args.registry)
    return promote.promote_head_to_head(
        features_df,
        registry,
        args.model,
        _build_promotion_policy(args),
        args.force,
        args.job_id,
    )


def _rollback_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Withdraw a faulty production version, restore its predecessor and answer its requests anew."""
    requests_df = spark.read.parquet(args.input)
    registry = ManagedRegistry(spark, args.registry)
    rescored_df = recall.roll_back_version(
        requests_df, registry, args.output, args.model, args.version
    )
    return rescored_df.groupBy("faulty_version", "restored_version", "changed").count()


def _archive_degraded_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive production versions whose quality fell or whose prediction log has drifted."""
    registry = ManagedRegistry(spark, args.registry)
    prediction_log_df = spark.read.parquet(args.input)
    criteria = _baseline(spark, args), _build_promotion_policy(args), _thresholds(args)
    return promote.retire_versions(registry, prediction_log_df, args.job_id, *criteria)


def _list_production_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the versions in production."""
    return get_production_models(open_registry(spark, args.registry).catalog())


def _report_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a drift report for each year of a feature table."""
    if args.update_baseline and not args.baselines:
        raise InvalidDataError("--update-baseline needs --baselines")
    features_df = _read_input(spark, args, survey_csv.read_processed_csv)
    baselines = BaselineStore(spark, args.baselines) if args.baselines else Baseline()
    drift_df = monitor.report_yearly_drift(
        features_df, args.output, baselines, _thresholds(args)
    )
    if args.update_baseline:
        baselines.upsert(drift.baselines(drift_df))
    return drift_df.select(YEAR, "n_registros", "mensaje_imc", "mensaje_clases")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and score a table of requests with the model in production."""
    requests_df = spark.read.parquet(args.input)
    registry = open_registry(spark, args.registry)
    result = score.score_requests(
        requests_df, registry, args.output, args.model, args.strict
    )
    return result.passed.groupBy("modelo_version", "etiqueta").count()


def _score_batch_calls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of batch calls with the model in production."""
    calls_df = spark.read.parquet(args.input)
    registry = open_registry(spark, args.registry)
    result = score.score_batch_calls(calls_df, registry, args.output, args.model)
    return result.passed.groupBy("modelo_version", "etiqueta").count()


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the yearly job for one year, by default the newest."""
    raw_df = _read_raw_survey(spark, args)
    return _build_yearly_job(spark, args).refresh(
        raw_df, args.year or train.newest_year(raw_df)
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the yearly job for all years in order."""
    return _build_yearly_job(spark, args).backfill(
        _read_raw_survey(spark, args), args.max_steps
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from Parquet files that arrive in a folder."""
    job_cls, table_name = SIMPLE_STREAM_JOBS[args.job]
    _run_until_terminated(job_cls(spark, args.output), table_name, args)


def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score requests as they arrive, following promotions in the registry."""
    job = RequestScoring(
        spark, args.output, open_registry(spark, args.registry), args.model
    )
    _run_until_terminated(job, "score_requests", args)


def _monitor_drift_stream(spark: SparkSession, args: Namespace) -> None:
    """Watch arriving responses and retrain a workspace's models when they drift."""
    yearly_job = _build_yearly_job(spark, args)
    retraining_args = (
        yearly_job.registry,
        yearly_job.baselines,
        yearly_job.settings,
        _thresholds(args),
    )
    _run_until_terminated(
        DriftRetraining(spark, f"{args.workspace}/watch", *retraining_args),
        "survey_responses",
        args,
    )


def _option(name: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return name, {"help": help_text, **kwargs}


INPUT_OPTION = _option("--input", "table, file or folder to read", required=True)
OUTPUT_OPTION = _option("--output", "folder to write", required=True)
REGISTRY_OPTION = _option("--registry", "folder of the model registry", required=True)
STRICT_OPTION = _option(
    "--strict", "fail instead of quarantining rows", action="store_true"
)
MODEL_OPTION = _option("--model", "registered model to serve", default=DEFAULT_MODEL)
AVAILABLE_NOW_OPTION = _option(
    "--available-now", "handle what has arrived, then stop", action="store_true"
)
TABLE_INPUT_OPTIONS = [
    INPUT_OPTION,
    _option("--year", "survey year to use", type=int),
    _option("--csv", "the input is CSV and not Parquet", action="store_true"),
]
TRAINING_OPTIONS = [
    _option(
        "--models",
        "model types to train",
        nargs="+",
        choices=MODEL_TYPES,
        default=MODEL_TYPES,
    ),
    _option("--family", "model family to register in", default=DEFAULT_FAMILY),
    _option(
        "--grids",
        'settings to try, as JSON such as {"tree_depths": [4, 6]}',
        type=json.loads,
        default={},
    ),
    _option(
        "--seed", "seed of the split and the fits", type=int, default=SplitSpec.seed
    ),
]
POLICY_OPTIONS = [
    _option(
        "--min-f1",
        "least macro F1 for promotion",
        type=float,
        default=PromotionPolicy.min_f1,
    ),
    _option(
        "--max-drop",
        "greatest allowed fall in macro F1",
        type=float,
        default=PromotionPolicy.max_drop,
    ),
    _option(
        "--relative-drop",
        "read --max-drop as a fraction of the earlier F1",
        action="store_true",
    ),
]
PROMOTION_OPTIONS = [
    _option("--force", "promote whatever the metrics", action="store_true"),
    _option("--job-id", "a repeated id finishes that job and decides nothing anew"),
    *POLICY_OPTIONS,
]
THRESHOLD_OPTIONS = [
    _option(
        "--imc-threshold",
        "relative change of mean imc",
        type=float,
        default=DriftThresholds.imc,
    ),
    _option(
        "--share-threshold",
        "change of high-risk share",
        type=float,
        default=DriftThresholds.high_risk_share,
    ),
]
BASELINES_OPTION = _option("--baselines", "folder of stored baselines")
YEARLY_JOB_OPTIONS = [
    _option(
        "--workspace", "folder that holds all state of the yearly job", required=True
    ),
    _option(
        "--promote",
        "model type put up for promotion",
        choices=(*MODEL_TYPES, BEST),
        default="RandomForest",
    ),
    _option(
        "--edition", "raise it to redo years that are finished", type=int, default=1
    ),
    *TRAINING_OPTIONS,
    *POLICY_OPTIONS,
]

COMMANDS = {
    "prepare": (_prepare, [*TABLE_INPUT_OPTIONS, OUTPUT_OPTION, STRICT_OPTION]),
    "prepare-export": (
        _prepare_export,
        [
            INPUT_OPTION,
            _option("--output", "folder to write; default processed beside it"),
        ],
    ),
    "ingest-files": (_ingest_files, [INPUT_OPTION, OUTPUT_OPTION]),
    "prepare-files": (
        _prepare_files,
        [
            INPUT_OPTION,
            _option("--output", "folder to write; default <input>_processed"),
        ],
    ),
    "train": (_train, [*TABLE_INPUT_OPTIONS, REGISTRY_OPTION, *TRAINING_OPTIONS]),
    "promote": (
        _promote,
        [
            REGISTRY_OPTION,
            _option("--year", "year tag of the candidates", required=True),
            _option("--model", "registered model; default all"),
            *PROMOTION_OPTIONS,
        ],
    ),
    "contest": (
        _compare_and_promote,
        [*TABLE_INPUT_OPTIONS, REGISTRY_OPTION, MODEL_OPTION, *PROMOTION_OPTIONS],
    ),
    "recall": (
        _rollback_model,
        [
            INPUT_OPTION,
            REGISTRY_OPTION,
            OUTPUT_OPTION,
            MODEL_OPTION,
            _option("--version", "default the one serving", type=int),
        ],
    ),
    "retire": (
        _archive_degraded_models,
        [
            INPUT_OPTION,
            REGISTRY_OPTION,
            _option("--job-id", "a repeated id does nothing", required=True),
            BASELINES_OPTION,
        ]
        + POLICY_OPTIONS
        + THRESHOLD_OPTIONS,
    ),
    "models": (_list_production_models, [REGISTRY_OPTION]),
    "monitor": (
        _report_drift,
        [*TABLE_INPUT_OPTIONS, OUTPUT_OPTION, BASELINES_OPTION, *THRESHOLD_OPTIONS]
        + [
            _option(
                "--update-baseline",
                "store the new baselines after reporting",
                action="store_true",
            )
        ],
    ),
    "score": (
        _score,
        [INPUT_OPTION, REGISTRY_OPTION, OUTPUT_OPTION, MODEL_OPTION, STRICT_OPTION],
    ),
    "score-calls": (
        _score_batch_calls,
        [INPUT_OPTION, REGISTRY_OPTION, OUTPUT_OPTION, MODEL_OPTION],
    ),
    "refresh": (_refresh, [*TABLE_INPUT_OPTIONS, *YEARLY_JOB_OPTIONS]),
    "backfill": (
        _backfill,
        [
            *TABLE_INPUT_OPTIONS,
            *YEARLY_JOB_OPTIONS,
            _option("--max-steps", "pause after so many stages", type=int),
        ],
    ),
    "stream": (
        _stream,
        [
            _option("job", "table to keep", choices=SIMPLE_STREAM_JOBS),
            INPUT_OPTION,
            OUTPUT_OPTION,
            AVAILABLE_NOW_OPTION,
        ],
    ),
    "stream-scores": (
        _stream_scores,
        [
            INPUT_OPTION,
            REGISTRY_OPTION,
            OUTPUT_OPTION,
            MODEL_OPTION,
            AVAILABLE_NOW_OPTION,
        ],
    ),
    "watch-drift": (
        _monitor_drift_stream,
        [INPUT_OPTION, *YEARLY_JOB_OPTIONS, *THRESHOLD_OPTIONS, AVAILABLE_NOW_OPTION],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskscreen", description="Risk screening jobs on Spark."
    )
    parser.add_argument(
        "--master", help="for example local[*]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskscreen").setLevel(logging.INFO)
    try:
        summary_df = args.run(build_session(args.master), args)
    except (InvalidDataError, ModelUnavailableError) as error:
        raise SystemExit(f"riskscreen: {error}") from error
    if summary_df is not None:
        summary_df.orderBy(*summary_df.columns[:2]).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
