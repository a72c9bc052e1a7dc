"""The yearly job: prepare a survey, train, decide on promotion and refresh the baseline.

All outputs are stored under one workspace directory::

    prepared/    feature table, quarantine and row counts, partitioned by year
    registry/    runs, versions, stage events, decisions and saved models
    baselines/   monitoring baselines
    journal/     one small file per completed stage and year

A stage is recorded in the journal after its outputs are written, and every stage is idempotent. A job
interrupted at any point can therefore be resumed by rerunning it.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskscreen.operators.promotion import PromotionPolicy
from riskscreen.operators.relational import collect_small, create_local_df
from riskscreen.operators.versions import build_leaderboard
from riskscreen.plans.monitor import refresh_baselines
from riskscreen.plans.prepare import prepare_survey, read_features
from riskscreen.plans.promote import promote_run
from riskscreen.plans.train import RunTags, TrainingSettings, record_models, runs_of_job
from riskscreen.schema import CLASSES, DEFAULT_FAMILY, TARGET, YEAR
from riskscreen.session import run_concurrently
from riskscreen.sources import files
from riskscreen.sources.registry import ManagedRegistry
from riskscreen.sources.yearly_stores import BaselineStore

logger = logging.getLogger(__name__)

BEST = "best"

# Minimum number of rows a class needs to appear in all three dataset splits.
MIN_CLASS_ROWS = 4

SUMMARY_SCHEMA = f"""
    {YEAR} int, n_rows bigint, best_model string, best_f1 double, version bigint, f1_new double,
    production_version bigint, f1_production double, reason string, promoted boolean"""


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for training a year's models and selecting the promotion candidate.

    ``promote`` is one of the trained model types, or ``"best"`` for the one with the highest macro F1.
    A backfill trains ``concurrent_years`` years concurrently; promotions always run in year order.
    """

    training: TrainingSettings = TrainingSettings()
    promote: str = "RandomForest"
    policy: PromotionPolicy = PromotionPolicy()
    family: str = DEFAULT_FAMILY
    baseline_needs_promotion: bool = False
    concurrent_years: int = 1

    def __post_init__(self):
        if self.promote not in (BEST, *self.training.model_types):
            raise ValueError(f"{self.promote} is to be promoted but is not trained")


def register_and_promote(
    registry: ManagedRegistry, settings: RefreshSettings, job_id: str
) -> tuple[Row, DataFrame]:
    """Register a job's runs and promote its candidate if the policy allows. Return the best run and the decision."""
    runs = runs_of_job(registry, job_id)
    leaderboard, _ = run_concurrently(
        registry.spark,
        [build_leaderboard(runs).collect, partial(registry.register, job_id, runs)],
    )
    leaderboard.sort(key=lambda run: run.position)
    candidate = next(
        run for run in leaderboard if settings.promote in (BEST, run.model_type)
    )
    return leaderboard[0], promote_run(registry, candidate.run_id, settings.policy)


class YearlyJob:
    """Resumable yearly training pipeline for a single workspace.

    Each year is processed once per ``edition``. Use a new edition to reprocess years whose data was corrected.
    """

    def __init__(
        self,
        spark: SparkSession,
        workspace: str,
        settings: RefreshSettings = RefreshSettings(),
        edition: int = 1,
    ):
        self.spark = spark
        self.workspace = workspace
        self.settings = settings
        self.edition = edition
        self.registry = ManagedRegistry(spark, f"{workspace}/registry")
        self.baselines = BaselineStore(spark, f"{workspace}/baselines")
        self._prepared = f"{workspace}/prepared"

    def refresh(self, raw_survey: DataFrame, year: int) -> DataFrame:
        """Run the pending stages for one year and return its summary. Raises if the year cannot be trained."""
        self._prepare(raw_survey, [year])
        self._advance([year])
        return self.summary([year])

    def backfill(
        self, raw_survey: DataFrame, max_steps: int | None = None
    ) -> DataFrame:
        """Process every year in ``raw_survey`` in ascending order and return a summary of the completed years.

        All years are prepared in one pass first. Years with too few rows to split are then logged and skipped.
        ``max_steps`` pauses the job after that many further stages, so a run can fit into a batch window.
        """
        years = sorted(
            row[YEAR] for row in collect_small(raw_survey.select(YEAR).distinct())
        )
        self._prepare(raw_survey, years)
        skipped_years = [
            year
            for year in years
            if min(self._entry(year, "prepare")["class_rows"]) < MIN_CLASS_ROWS
        ]
        if skipped_years:
            logger.warning(
                "skipping years with fewer than %d rows of a class: %s",
                MIN_CLASS_ROWS,
                skipped_years,
            )
        self._advance([year for year in years if year not in skipped_years], max_steps)
        return self.summary(years)

    def summary(self, years: Sequence[int]) -> DataFrame:
        """Return one row per completed year in ``years``, joined with its stored baseline."""
        records = [
            {YEAR: year, **self._entry(year, "prepare"), **self._entry(year, "promote")}
            for year in years
            if self.is_finished(year, "baseline")
        ]
        stored_baselines = self.baselines.read().select(
            YEAR, "imc_mean", "proporcion_clase2"
        )
        return create_local_df(self.spark, records, SUMMARY_SCHEMA).join(
            stored_baselines, YEAR, "left"
        )

    def is_finished(self, year: int, stage: str) -> bool:
        """Return whether the journal records ``stage``: ``prepare``, ``train``, ``promote`` or ``baseline``."""
        return files.exists(self.spark, self._entry_path(year, stage))

    def _job_id(self, year: int) -> str:
        return f"year-{year}-edition-{self.edition}"

    def _entry_path(self, year: int, stage: str) -> str:
        return f"{self.workspace}/journal/{self._job_id(year)}/{stage}.json"

    def _entry(self, year: int, stage: str) -> dict:
        return files.read_json(self.spark, self._entry_path(year, stage))

    def _finish(self, year: int, stage: str, result: dict) -> None:
        files.create_json(self.spark, self._entry_path(year, stage), result)
        logger.info("%d: %s finished with %s", year, stage, result)

    def _features(self, year: int) -> DataFrame:
        return read_features(self.spark, self._prepared).filter(F.col(YEAR) == year)

    def _prepare(self, raw_survey: DataFrame, years: Sequence[int]) -> None:
        pending_years = [
            year for year in years if not self.is_finished(year, "prepare")
        ]
        if not pending_years:
            return
        is_pending = F.col(YEAR).isin(pending_years)
        features = prepare_survey(raw_survey.filter(is_pending), self._prepared).filter(
            is_pending
        )
        row_counts = Counter(
            {
                (year, label): count
                for year, label, count in collect_small(
                    features.groupBy(YEAR, TARGET).count()
                )
            }
        )
        for year in pending_years:
            class_counts = [row_counts[year, label] for label in CLASSES]
            self._finish(
                year,
                "prepare",
                {"n_rows": sum(class_counts), "class_rows": class_counts},
            )

    def _advance(self, years: Sequence[int], max_steps: int | None = None) -> None:
        """Run the pending stages for prepared years. Training a batch of years concurrently counts as one step."""
        steps = []
        for offset in range(0, len(years), self.settings.concurrent_years):
            batch = years[offset : offset + self.settings.concurrent_years]
            steps += [
                ("train", batch),
                *(
                    (stage, [year])
                    for year in batch
                    for stage in ("promote", "baseline")
                ),
            ]
        pending_steps = [
            [
                partial(self._run, year, stage)
                for year in batch
                if not self.is_finished(year, stage)
            ]
            for stage, batch in steps
        ]
        for step in [step for step in pending_steps if step][:max_steps]:
            run_concurrently(self.spark, step)

    def _run(self, year: int, stage: str) -> None:
        run_stage = {
            "train": self._train,
            "promote": self._promote,
            "baseline": self._baseline,
        }[stage]
        self._finish(year, stage, run_stage(year))

    def _train(self, year: int) -> dict:
        tags = RunTags(
            year, f"{self._prepared}/features/{YEAR}={year}", self.settings.family
        )
        return record_models(
            self._features(year),
            self.registry,
            tags,
            self.settings.training,
            self._job_id(year),
        )

    def _promote(self, year: int) -> dict:
        best_run, decision = register_and_promote(
            self.registry, self.settings, self._job_id(year)
        )
        return {
            "best_model": best_run.model_type,
            "best_f1": best_run.f1_macro,
            **decision.first().asDict(),
        }

    def _baseline(self, year: int) -> dict:
        should_refresh = (
            self._entry(year, "promote")["promoted"]
            or not self.settings.baseline_needs_promotion
        )
        if should_refresh:
            refresh_baselines(self._features(year), self.baselines)
        return {"refreshed": should_refresh}
