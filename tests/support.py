"""Shared test helpers for building tables, comparing results and computing reference metrics in Python."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators.relational import create_local_df
from riskscreen.schema import CLASSES, DEFAULT_MODEL, TABLE_SCHEMAS

NOON = datetime(2025, 3, 1, 12)

VALID_FEATURES = {
    "imc": 27.3,
    "peso": 66.0,
    "talla": 155.5,
    "anemia": 0,
    "area_urbana": 1,
    "altitud_alta": 0,
    "embarazada": 0,
    "departamento": 4,
    "zona": 2,
}

# Typical synthetic values for each table, so tests only need to specify the relevant columns.
ROW_DEFAULTS = {
    "survey_responses": {
        "response_id": 1,
        "survey_year": 2024,
        "cluster_id": 1,
        "estrato": 201,
        "area": 1,
        "altitud": 300.0,
        "imc_m": 24.0,
        "hs05_0095": 60.0,
        "hs05_0096": 158.0,
        "hs05_0097": 78.0,
        "sample_weight": 1.0,
        "received_at": NOON,
    },
    "survey_uploads": {
        "upload_id": 1,
        "path": "inbox/lote_2024.csv",
        "received_at": NOON,
    },
    "feature_archive": {"survey_year": 2020, **VALID_FEATURES, "clase": 0},
    "score_requests": {
        "request_id": 1,
        "site_id": 1,
        "received_at": NOON,
        **VALID_FEATURES,
    },
    "batch_requests": {"batch_id": 1, "received_at": NOON},
    "prediction_log": {
        "prediction_id": 1,
        "served_at": NOON,
        "logged_at": NOON,
        "model_name": DEFAULT_MODEL,
        "version": 1,
        "imc": 25.0,
        "departamento": 4,
        "clase": 0,
    },
    "eval_scores": {
        "case_id": 1,
        "run_id": "a",
        "zona": 1,
        "clase": 0,
        "p0": 1.0,
        "p1": 0.0,
        "p2": 0.0,
    },
    "model_runs": {
        "run_name": "run",
        "family": "screening",
        "year_tag": "2024",
        "model_type": "RandomForest",
        "status": "FINISHED",
        "started_at": NOON,
    },
    "model_versions": {"model_name": DEFAULT_MODEL, "created_at": NOON},
    "stage_events": {"model_name": DEFAULT_MODEL, "changed_at": NOON},
    "tree_nodes": {"tree_no": 0, "node_no": 1, "p0": 0.0, "p1": 0.0, "p2": 0.0},
    "departments": {"nombre": "Somewhere"},
}


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling in partial rows from ROW_DEFAULTS."""
    return create_local_df(
        spark,
        [{**ROW_DEFAULTS[table_name], **row} for row in rows],
        TABLE_SCHEMAS[table_name],
    )


def write_tables(spark: SparkSession, data_dir: Path, **tables: Iterable[dict]) -> str:
    """Build each table from partial rows, write it as Parquet and return the data directory."""
    for table_name, rows in tables.items():
        table(spark, table_name, rows).coalesce(2).write.parquet(
            str(data_dir / f"{table_name}.parquet")
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def read_json_documents(data_dir: Path) -> list[dict]:
    """Read all JSON Lines part files under a directory. Fail on NaN or Infinity, quoted or unquoted."""
    lines = [
        line
        for part_file in sorted(data_dir.rglob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert not [line for line in lines if "NaN" in line or "Infinity" in line]
    return [json.loads(line) for line in lines]


def _sort_key(row: Sequence) -> list:
    return [(v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs hold the same multiset of rows, with a 1e-9 relative tolerance for floats."""
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if not all(_values_match(*pair) for pair in zip(a, e, strict=True))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0][0]}, expected {mismatches[0][1]}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL query."""
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns, f"{result_df.columns}, expected {columns}"
    assert_same_rows(result_df.collect(), expected)


def macro_f1(pairs: Sequence[tuple[int, int]]) -> float:
    """Compute the macro F1 score from (true, predicted) label pairs."""
    observed_classes = [k for k in CLASSES if any(k in pair for pair in pairs)]
    return sum(
        2 * pairs.count((k, k)) / sum(pair.count(k) for pair in pairs)
        for k in observed_classes
    ) / len(observed_classes)


def classify_by_imc(imc: float) -> int:
    """Predict the class from body mass index alone, as a baseline that any useful model must match."""
    return (imc >= 25) + (imc >= 30)
