from math import inf, nan
from random import Random

import numpy as np
import pytest
from riskscreen.functions.numeric import format_fixed, round_scaled
from riskscreen.operators import preparation
from riskscreen.operators.relational import create_local_df
from riskscreen.schema import RAW_COLUMNS
from riskscreen.sources.tables import read_table
from tests.support import table, values

# estrato, area, altitud, imc, weight, height, waist, anemia code, pregnancy code -> features and class.
EDGE_CASE_ROWS = [
    (
        (201, 1, 2500, 21.00005, 62.65, 155.25, 80, 2, 1),
        (21.0001, 62.6, 155.2, 1, 1, 1, 1, 2, 2, 0),
    ),
    (
        (999, 2, 500, 22.123456, 62.75, 155.35, 80.5, 1, 2),
        (22.1235, 62.8, 155.4, 0, 0, 0, 0, 9, 1, 1),
    ),
    (
        (101, None, 501, 30, 90.04, 150, 88, nan, None),
        (30, 90, 150, 0, 0, 0, 0, 1, 2, 1),
    ),
    ((-101, 1, 9999, 31, 90.05, 150, 88.1, 9, 1), (31, 90, 150, 1, 1, 1, 1, -2, 3, 2)),
    (
        (None, 1, nan, 32, inf, None, 999.9, inf, 8),
        (32, None, None, 0, 1, 0, 0, None, None, None),
    ),
]


def test_derive_features_handles_bin_edges_and_rounding_ties(spark):
    raw_df = table(
        spark,
        "survey_responses",
        [dict(zip(RAW_COLUMNS, raw_values)) for raw_values, _ in EDGE_CASE_ROWS],
    )
    feature_rows = preparation.derive_features(raw_df, keep=[]).orderBy("imc").collect()
    assert [tuple(row) for row in feature_rows] == [
        expected for _, expected in EDGE_CASE_ROWS
    ]


def test_rounding_and_formatting_match_numpy_and_python(spark):
    rng = Random(1)
    numbers = [rng.randrange(10**7) / 10**5 for _ in range(3000)] + [
        0.25,
        0.35,
        1234.25,
    ]
    df = create_local_df(spark, [{"x": x} for x in numbers], "x double")
    for x, rounded, formatted in df.select(
        "x", round_scaled("x", 4), format_fixed("x", 1)
    ).collect():
        assert (rounded, formatted) == (np.round(x, 4), f"{x:.1f}")


def test_prepare_features_deduplicates_after_rounding(spark):
    raw_df = table(
        spark,
        "survey_responses",
        [{"hs05_0095": 60.01}, {"response_id": 2, "hs05_0095": 60.04}],
    )
    assert preparation.prepare_features(raw_df).count() == 1
