"""Parquet readers that use explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskscreen.operators.relational import to_nullable_schema, create_local_df
from riskscreen.schema import TABLE_SCHEMAS
from riskscreen.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    schema = to_nullable_schema(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
