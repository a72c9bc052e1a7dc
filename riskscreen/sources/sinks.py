"""Batch sinks that overwrite their output on rerun instead of appending."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.sources import files
from riskscreen.sources.tables import read_output

EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}


def _build_writer(df: DataFrame, file_format: str):
    return (
        df.write.mode("overwrite")
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _build_writer(df, "parquet").save(path)
    return read_output(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header."""
    _build_writer(df, "csv").save(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, preserving null fields."""
    _build_writer(df, "json").save(path)


def _list_partition_dirs_in_scope(
    path: str, partition_col: str, scope: DataFrame
) -> list[str]:
    """Return the existing partition directories whose values appear in ``scope``, using a single listing."""
    dirs_by_value = {
        unquote(partition_dir.rpartition(f"/{partition_col}=")[2]).replace(
            EMPTY_PARTITION_VALUE, ""
        ): partition_dir
        for partition_dir in files.glob(scope.sparkSession, f"{path}/{partition_col}=*")
    }
    if not dirs_by_value:
        return []
    value_col = F.col(partition_col).cast("string")
    return [
        dirs_by_value[value]
        for (value,) in scope.filter(value_col.isin(*dirs_by_value))
        .select(value_col)
        .distinct()
        .collect()
    ]


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    *,
    scope: DataFrame | None = None,
    file_format: str = "parquet",
) -> None:
    """Replace only the partitions present in ``df``, using dynamic partition overwrite.

    ``scope`` contains every value of ``partition_col`` that this run covers. An in-scope partition
    that receives no rows is truncated, so a year whose errors were all corrected does not retain
    stale quarantined rows. Partitions outside the scope are never opened.
    """
    spark = df.sparkSession
    existing_dirs = (
        _list_partition_dirs_in_scope(path, partition_col, scope)
        if scope is not None
        else []
    )
    old_file_by_dir = {
        partition_dir: files.find_data_file(spark, partition_dir)
        for partition_dir in existing_dirs
    }
    _build_writer(df, file_format).option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_col).save(path)
    for partition_dir, old_file in old_file_by_dir.items():
        if old_file and files.exists(spark, old_file):
            _build_writer(df.drop(partition_col).limit(0), file_format).save(
                partition_dir
            )
