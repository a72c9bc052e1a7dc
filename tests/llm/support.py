"""Small corpora and helpers for the corpus tests. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.queries import TABLES
from riskscreen.operators.relational import to_nullable_schema, create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "salt",
    "node",
    "id",
    "draw",
    "leader",
    "col",
    "term",
    "segments",
    "a.b `c`",
)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples."""
    column_names = to_nullable_schema(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant column for each internal column name and each name in ``extra_names``."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
        ),
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    """Return whether the ``INTERNAL_COLUMN_NAMES`` columns from :func:`add_conflicting_columns` are unchanged."""
    return all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table with PyArrow, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_as_multiset(sql: str, data_dir: str) -> Counter:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return Counter(connection.execute(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_shuffle_exchanges(df: DataFrame) -> Iterator:
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            yield node


def count_shuffles_by_column(df: DataFrame) -> Counter:
    """Count the shuffle exchanges that include each column. Requires AQE to be disabled."""
    return Counter(
        name
        for exchange in _iter_shuffle_exchanges(df)
        for name in exchange.schema().fieldNames()
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return its uncompressed shuffle size in bytes. Requires AQE to be disabled."""
    df.collect()
    return sum(
        exchange.metrics().apply("dataSize").value()
        for exchange in _iter_shuffle_exchanges(df)
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a very low probability of duplicates."""
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]
