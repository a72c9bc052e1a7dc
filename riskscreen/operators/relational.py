"""Skew-safe DataFrame utilities: size-checked lookups, latest row per key and range bucketing."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskscreen.errors import TooManyRowsError
from riskscreen.functions.numeric import approx_midpoint_quantiles, finite_or_null

SMALL_TABLE_ROWS = 100_000
LOOKUP_SALT_BUCKETS = 64
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 100


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a ``StructType`` or DDL string to a schema with every field nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = to_nullable_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a DataFrame to the driver, raising ``TooManyRowsError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(
            f"expected at most {max_rows} rows of {', '.join(df.columns)}"
        )
    return rows


class SkewSafeLookup:
    """A lookup table for joining per-group values to a large, possibly skewed DataFrame.

    ``values`` is evaluated eagerly. A lookup of up to ``max_rows`` rows is broadcast to avoid shuffling
    the large table. Larger lookups use a salted join to spread hot keys across tasks.
    """

    def __init__(self, values: DataFrame, max_rows: int = SMALL_TABLE_ROWS):
        head = [row.asDict(recursive=True) for row in values.take(max_rows + 1)]
        self._is_small = len(head) <= max_rows
        self.values = (
            create_local_df(values.sparkSession, head, values.schema)
            if self._is_small
            else values
        )

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup values to ``df`` using an inner or left join."""
        if self._is_small:
            return df.join(F.broadcast(self.values), list(on), how)
        # Include the partition ID in the hash so duplicate rows are also spread across salt buckets.
        salted_df = df.withColumn(
            "_salt",
            F.pmod(
                F.hash(F.spark_partition_id(), *df.columns), F.lit(LOOKUP_SALT_BUCKETS)
            ),
        )
        salted_lookup = self.values.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
        )
        return salted_df.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of
    a window lets each task reduce a hot key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has too few partitions to use every core."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def estimate_bucket_boundaries(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Estimate boundaries that split each of ``columns`` into roughly equal-sized buckets, a few per task.

    As in Spark's range partitioning, boundaries are estimated from a sample and only affect load
    balancing. Results computed with :func:`with_bucket` use every row and are exact for any boundaries.
    """
    spark = df.sparkSession
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = BUCKETS_PER_TASK * n_tasks
    sample_df = df.select(*columns).sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(df.count(), 1)), seed=0
    )
    quantiles_row = sample_df.agg(
        *(approx_midpoint_quantiles(finite_or_null(c), n_buckets) for c in columns)
    ).first()
    return [boundary for quantiles in quantiles_row for boundary in quantiles or []]


def with_bucket(df: DataFrame, column: str, boundaries: Iterable[float]) -> DataFrame:
    """Add a ``bucket`` index that is monotonically non-decreasing in ``column``.

    A running total over a large group can then be computed as the running total within each bucket
    plus the totals of the preceding buckets, so no task sorts more than a bucket.
    """
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    return Bucketizer(splits=splits, inputCol=column, outputCol="bucket").transform(df)


def exclusive_running_sum(
    value: Column | str, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Sum ``value`` over the preceding rows of each window partition, returning 0 for the first row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
