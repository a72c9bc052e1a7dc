"""Streaming validation and scoring of requests."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskscreen.models.serving import ServedModel, load_stage
from riskscreen.operators import validation
from riskscreen.operators.answers import ANSWER
from riskscreen.operators.validation import REQUEST_ID
from riskscreen.schema import (
    RESPONSE_PROBABILITY_COLUMNS,
    DEFAULT_MODEL,
    TABLE_SCHEMAS,
    ddl,
)
from riskscreen.session import persisted, run_concurrently
from riskscreen.sources.commits import CommitLog
from riskscreen.sources.registry import Registry
from riskscreen.streaming.runner import StreamJob, drain

logger = logging.getLogger(__name__)

PREDICTION_SCHEMA = f"""
    request_id bigint, clase int, etiqueta string, {ddl(RESPONSE_PROBABILITY_COLUMNS, 'double')},
    modelo_version string, advertencia string, scored_at timestamp, version bigint"""
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['score_requests']}, violations array<string>"


class RequestScoring(StreamJob):
    """Scores valid requests and quarantines invalid ones, with exactly-once semantics.

    The registry is checked before every micro-batch, so a promotion takes effect without a restart.
    If the production version cannot be loaded, the query fails instead of falling back to an older one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        model_name: str = DEFAULT_MODEL,
    ):
        super().__init__(spark, folder)
        self.predictions = CommitLog(spark, f"{folder}/predictions", PREDICTION_SCHEMA)
        self.quarantine = CommitLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._registry = registry
        self._model_name = model_name
        self._served: ServedModel | None = None

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "scoring": validation.deduplicate_requests(
                stream_df
            ).writeStream.foreachBatch(self._score)
        }

    def _score(self, requests_df: DataFrame, batch_id: int) -> None:
        model = load_stage(self._registry, self._model_name, loaded=self._served)
        if model is not self._served:
            logger.info(
                "serving version %d of %s from batch %d",
                model.version,
                self._model_name,
                batch_id,
            )
            self._served = model
        with persisted(requests_df):
            scored_df = model.answer(validation.filter_valid_rows(requests_df)).select(
                REQUEST_ID, *ANSWER, "version"
            )
            write_tasks = [
                partial(self.predictions.append, f"batch-{batch_id}", scored_df),
                partial(
                    self.quarantine.append,
                    f"batch-{batch_id}",
                    validation.get_rejected_rows(requests_df),
                ),
            ]
            if not any(run_concurrently(self.spark, write_tasks)):
                drain(requests_df)
