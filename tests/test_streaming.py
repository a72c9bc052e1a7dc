from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from riskscreen.schema import DEFAULT_MODEL, RAW_COLUMNS, YEAR
from riskscreen.sources.registry import (
    STAGE_EVENTS_TABLE,
    TREE_NODES_TABLE,
    VERSIONS_TABLE,
    ManagedRegistry,
)
from riskscreen.streaming.intake import SurveyPreparation, UploadIngestion
from riskscreen.streaming.runner import StreamOptions, read_input_stream
from riskscreen.streaming.scoring import RequestScoring
from riskscreen.streaming.summaries import DailyDrift, RejectionRates, ServingVersions
from tests.support import NOON, table, values


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends input rows, starts a job from its checkpoint and processes all available data."""

    def append_and_run(job, table_name, rows):
        if rows:
            table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
        options = StreamOptions(available_now=True, state_partitions=2)
        for query in job.start(
            read_input_stream(spark, str(tmp_path / "inbox"), table_name), options
        ):
            query.awaitTermination()

    return append_and_run


def simulate_crash_before_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    (commits_dir,) = job_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in commits_dir.iterdir():
        if entry.name.strip(".").split(".")[0] == str(last_batch_id):
            entry.unlink()


def test_scoring_is_exactly_once_across_restarts_and_fails_on_an_unloadable_version(
    spark, tmp_path, feed
):
    registry = ManagedRegistry(spark, str(tmp_path / "registry"))
    registry.log(VERSIONS_TABLE).append(
        "given",
        table(
            spark, VERSIONS_TABLE, [{"version": n, "run_id": f"r{n}"} for n in (1, 2)]
        ),
    )
    registry.log(TREE_NODES_TABLE).append(
        "r1", table(spark, TREE_NODES_TABLE, [{"run_id": "r1", "p1": 1.0}])
    )
    registry.change_stages(
        "first",
        table(spark, STAGE_EVENTS_TABLE, [{"version": 1, "stage": "Production"}]),
    )
    job = RequestScoring(spark, str(tmp_path / "job"), registry)
    valid_request = {"request_id": 1}
    invalid_request = {"request_id": 2, "imc": 5}

    feed(job, "score_requests", [valid_request, invalid_request, valid_request])
    simulate_crash_before_commit(tmp_path / "job")
    feed(
        job,
        "score_requests",
        [
            valid_request,
            invalid_request,
            {"request_id": 3, "received_at": NOON - timedelta(days=900)},
        ],
    )

    registry.change_stages(
        "second",
        table(spark, STAGE_EVENTS_TABLE, [{"version": 2, "stage": "Production"}]),
    )
    with pytest.raises(StreamingQueryException, match="no stored model"):
        feed(job, "score_requests", [{"request_id": 4}])
    registry.log(TREE_NODES_TABLE).append(
        "r2", table(spark, TREE_NODES_TABLE, [{"run_id": "r2", "p2": 1.0}])
    )
    feed(job, "score_requests", [])

    assert values(job.predictions.read(), "request_id", "version", "clase") == [
        (1, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
    ]
    assert values(job.quarantine.read(), "request_id", "violations") == [
        (2, ["imc:range"])
    ]


def test_daily_aggregates_include_late_rows_and_are_idempotent_on_replay(
    spark, tmp_path, feed
):
    job = DailyDrift(spark, str(tmp_path / "job"))
    feed(
        job,
        "prediction_log",
        [{}, {"prediction_id": 2, "served_at": NOON + timedelta(days=300)}],
    )
    simulate_crash_before_commit(tmp_path / "job")
    feed(job, "prediction_log", [{}, {"prediction_id": 3, "imc": 35.0, "clase": 2}])
    assert values(job.read(), "day", "n", "imc_mean", "prop_clase2", "alerta_imc") == [
        (NOON.date(), 2, 30, 0.5, True),
        (NOON.date() + timedelta(days=300), 1, 25, 0, False),
    ]


def test_hourly_counts_persist_across_restarts_and_ignore_session_time_zone(
    spark, tmp_path, feed
):
    job = RejectionRates(spark, str(tmp_path / "job"))
    dst_gap_request = {"received_at": datetime(2025, 3, 9, 2, 30)}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feed(job, "score_requests", [dst_gap_request])
        feed(
            job,
            "score_requests",
            [
                dst_gap_request,
                {**dst_gap_request, "request_id": 2, "imc": None, "zona": 1.5},
            ],
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert values(job.read()) == [(datetime(2025, 3, 9, 2), 2, 1, 1, 0, 1, 0.5)]


def test_serving_falls_back_to_earlier_version_and_ignores_stale_events(
    spark, tmp_path, feed
):
    job = ServingVersions(spark, str(tmp_path / "job"))
    for events in (
        [(1, 1, "Production"), (3, 2, "Production")],
        [(5, 2, "Archived")],
        [(4, 2, "Production")],
    ):
        feed(
            job,
            STAGE_EVENTS_TABLE,
            [dict(zip(("event_no", "version", "stage"), event)) for event in events],
        )
    assert values(job.read()) == [(DEFAULT_MODEL, 1, None, 1, 5)]


def test_feature_rows_are_deduplicated_and_invalid_rows_are_quarantined(
    spark, tmp_path, feed
):
    job = SurveyPreparation(spark, str(tmp_path / "job"))
    feed(job, "survey_responses", [{}, {"response_id": 2, "altitud": None}])
    feed(
        job, "survey_responses", [{"response_id": 3, "hs05_0095": 60.01}, {YEAR: 2001}]
    )
    assert values(job.features(), YEAR, "peso") == [(2001, 60), (2024, 60)]
    assert values(job.quarantine(), "response_id", "violations") == [
        (2, ["altitud_missing"])
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_only_newer_upload_overwrites_records_for_same_path(spark, tmp_path, feed):
    def create_upload(upload_id, *imcs):
        lines = [",".join(RAW_COLUMNS), *(f"1,1,1,{imc}" for imc in imcs)]
        return {
            "upload_id": upload_id,
            "received_at": NOON + timedelta(upload_id),
            "content": "\n".join(lines),
        }

    job = UploadIngestion(spark, str(tmp_path / "job"))
    feed(job, "survey_uploads", [create_upload(2, 20, 30)])
    simulate_crash_before_commit(tmp_path / "job")
    feed(job, "survey_uploads", [create_upload(1, 99)])
    assert values(job.records(), "upload_id", "imc_m") == [(2, 20), (2, 30)]
    feed(job, "survey_uploads", [{**create_upload(3), "content": ""}])
    assert job.records().isEmpty()
    assert values(job.summary(), "upload_id", "usable", "n_records", "imc_mean") == [
        (3, False, 0, None)
    ]
