"""Tests for request validation and scoring. All request payloads, including malformed ones, are synthetic."""

import json
from math import inf, nan

import pytest
from riskscreen.operators import validation
from riskscreen.plans import review
from riskscreen.sources.registry import Registry
from riskscreen.sources.tables import read_table
from tests.support import table, values, write_tables

STUMP = [
    {"run_id": "r", "node_no": 1, "feature": "imc", "threshold": 27.3},
    {"run_id": "r", "node_no": 2, "p0": 0.5, "p1": 0.5},
    {"run_id": "r", "node_no": 3, "p1": 0.25, "p2": 0.75},
]


def create_registry(spark, registry_dir, stage="Production", run_id="r"):
    versions = [{"version": 3, "run_id": run_id}]
    events = [{"event_no": 1, "version": 3, "stage": stage}]
    return Registry(
        spark,
        write_tables(
            spark,
            registry_dir,
            model_versions=versions,
            stage_events=events,
            tree_nodes=STUMP,
        ),
    )


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return create_registry(spark, tmp_path_factory.mktemp("registry"))


def test_validation_reports_every_violation(spark):
    cases = [
        ({"imc": 500}, ["imc:range"]),
        ({"imc": 80.00004}, ["imc:range"]),
        ({"imc": None}, ["imc:missing"]),
        ({"departamento": 10}, ["departamento:range"]),
        ({"anemia": 5}, ["anemia:range"]),
        ({"anemia": 1.5}, ["anemia:range"]),
        (
            {"zona": 1.5, "peso": nan, "talla": inf},
            ["peso:missing", "talla:range", "zona:fraction"],
        ),
    ]
    requests_df = table(
        spark,
        "score_requests",
        [{"request_id": n, **payload} for n, (payload, _) in enumerate(cases)],
    )
    violations_by_id = dict(
        validation.get_invalid_requests(requests_df)
        .select("request_id", "violations")
        .collect()
    )
    assert violations_by_id == {n: expected for n, (_, expected) in enumerate(cases)}
    assert validation.get_valid_requests(requests_df).isEmpty()


def test_feature_bounds_are_inclusive(spark):
    boundary_rows = [
        {name: bound}
        for name, bounds in validation.FEATURE_BOUNDS.items()
        for bound in bounds
    ]
    assert (
        validation.filter_valid_rows(
            table(spark, "score_requests", boundary_rows)
        ).count()
        == 18
    )


def test_shadow_scoring_is_empty_without_a_staged_version(spark, registry):
    assert review.shadow_score(table(spark, "score_requests", [{}]), registry).isEmpty()
