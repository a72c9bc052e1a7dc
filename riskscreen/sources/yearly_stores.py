"""Small tables of monitoring baselines and scalers, partitioned by survey year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.numeric import nullify_non_finite
from riskscreen.operators.drift import BASELINE_COLUMNS, Baseline
from riskscreen.operators.scaling import Scaler
from riskscreen.schema import FEATURES, YEAR, ddl
from riskscreen.sources.sinks import replace_partitions, write_json
from riskscreen.sources.tables import read_output


class BaselineStore:
    """Stores baselines under ``by_year`` and publishes the latest one as JSON under ``newest``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def read(self) -> DataFrame:
        """Read all stored baselines, one row per year."""
        return read_output(
            self.spark,
            f"{self.folder}/by_year",
            f"{YEAR} int, {ddl(BASELINE_COLUMNS, 'double')}",
        )

    def upsert(self, baselines_df: DataFrame) -> None:
        """Upsert baselines by year, leaving other years unchanged."""
        replace_partitions(baselines_df, f"{self.folder}/by_year", YEAR)
        write_json(nullify_non_finite(self._newest()), f"{self.folder}/newest")

    def newest(self) -> Baseline:
        """Return the latest year's baseline, or the default baseline if the store is empty."""
        row = self._newest().drop(YEAR).first()
        return Baseline(**row.asDict()) if row else Baseline()

    def _newest(self) -> DataFrame:
        return self.read().orderBy(F.desc(YEAR)).limit(1)


class ScalerStore:
    """Stores standard scaler parameters, one row per year and feature."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def read(self) -> DataFrame:
        """Read all stored scalers."""
        schema = f"{YEAR} int, feature string, n bigint, mean double, std double, scale double"
        return read_output(self.spark, self.folder, schema)

    def upsert(self, scalers_df: DataFrame) -> None:
        """Upsert scalers by year, leaving other years unchanged."""
        replace_partitions(scalers_df, self.folder, YEAR)

    def newest(self) -> tuple[int, Scaler]:
        """Return the latest stored year and its scaler."""
        rows = self.read().orderBy(F.desc(YEAR)).take(len(FEATURES))
        scaler = Scaler.from_rows(rows)
        return rows[0][YEAR], scaler
