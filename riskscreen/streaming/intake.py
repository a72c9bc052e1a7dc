"""Streaming jobs that ingest raw survey data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskscreen.operators.preparation import prepare_features, find_invalid_rows
from riskscreen.schema import RAW_COLUMNS, RAW_IMC, TABLE_SCHEMAS, YEAR, ddl
from riskscreen.sources.commits import KeyedTable
from riskscreen.sources.survey_csv import FILE_YEAR, parsed_uploads
from riskscreen.sources.tables import read_output
from riskscreen.streaming.runner import StreamJob

UPLOAD_SCHEMA = f"""
    path string, upload_id bigint, received_at timestamp_ntz, {FILE_YEAR} string, refusal string,
    records array<struct<{ddl(RAW_COLUMNS, 'double')}>>"""


class SurveyPreparation(StreamJob):
    """Appends deduplicated feature rows, partitioned by year, and quarantines rows that cannot be encoded."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        outputs = {
            "features": prepare_features(stream_df),
            "quarantine": find_invalid_rows(stream_df),
        }
        return {
            name: df.writeStream.format("parquet")
            .partitionBy(YEAR)
            .option("path", f"{self.folder}/{name}")
            for name, df in outputs.items()
        }

    def features(self) -> DataFrame:
        """Read the stored feature table."""
        return read_output(
            self.spark, f"{self.folder}/features", TABLE_SCHEMAS["feature_archive"]
        )

    def quarantine(self) -> DataFrame:
        """Read the raw rows quarantined for a missing department, zone or class, with their violations."""
        schema = f"{TABLE_SCHEMAS['survey_responses']}, violations array<string>"
        return read_output(self.spark, f"{self.folder}/quarantine", schema)


class UploadIngestion(StreamJob):
    """Keeps the parsed records of the latest upload for each path, even when uploads arrive out of order.

    Each path's records are stored in a single row, no larger than the source upload, so they update atomically.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._table = KeyedTable(
            spark,
            f"{base_dir}/table",
            UPLOAD_SCHEMA,
            ["path"],
            ["received_at", "upload_id"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"uploads": stream_df.writeStream.foreachBatch(self._store)}

    def records(self) -> DataFrame:
        """Explode the stored uploads into one row per record."""
        return self._table.read().select(
            "path", "upload_id", FILE_YEAR, F.inline("records")
        )

    def summary(self) -> DataFrame:
        """Summarise the latest upload for each path: validity, record counts and mean body-mass index."""
        imc_values = F.array_compact(F.col("records")[RAW_IMC])
        imc_sum = F.aggregate(imc_values, F.lit(0.0), lambda acc, imc: acc + imc)
        return self._table.read().select(
            "path",
            "upload_id",
            FILE_YEAR,
            F.isnull("refusal").alias("usable"),
            F.zeroifnull(F.array_size("records")).cast("bigint").alias("n_records"),
            F.zeroifnull(F.array_size(imc_values)).cast("bigint").alias("n_measured"),
            F.try_divide(imc_sum, F.array_size(imc_values)).alias("imc_mean"),
        )

    def _store(self, uploads_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(f"batch-{batch_id}", parsed_uploads(uploads_df))
