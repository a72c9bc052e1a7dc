"""Generators for small versions of all standard tables with a high rate of edge cases.

All data is synthetic, including the malformed CSV and JSON payloads.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from riskscreen.operators.validation import FEATURE_BOUNDS
from riskscreen.schema import (
    RESPONSE_PROBABILITY_COLUMNS,
    DEFAULT_MODEL,
    FEATURES,
    BINARY_FEATURES,
    CONTINUOUS_FEATURES,
    RAW_COLUMNS,
)

MISSING_VALUES = [None, nan, inf, -inf]
START_TIME = datetime(2025, 3, 1)


class RandomDataGenerator(Random):
    def mostly(self, default, edge_cases, rate=0.2):
        return self.choice(edge_cases) if self.random() < rate else default

    def time(self, days=60):
        # 02:30 on 2025-03-09 falls in the North American DST gap.
        timestamp = START_TIME + timedelta(
            days=self.randrange(days), minutes=30 * self.randrange(3)
        )
        return self.mostly(
            timestamp, [datetime(2025, 3, 9, 2, 30), datetime(2025, 4, 1)], 0.1
        )

    def with_copies(self, rows):
        """Return the rows in random order with duplicates added; one row makes up about a third of the result."""
        rows_with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def features(self):
        measurements = {
            "imc": round(self.uniform(16, 40), 5),
            "peso": self.randint(80, 200) / 2,
        }
        codes = {"departamento": self.randint(1, 4), "zona": self.randint(1, 3)}
        return {
            **measurements,
            "talla": 140.0 + self.randrange(30),
            **{f: self.randrange(2) for f in BINARY_FEATURES},
            **codes,
        }


def _generate_responses(rng):
    rows = [
        {
            "response_id": rng.randrange(300),
            "survey_year": rng.choice([2020, 2022, 2023]),
            "household_id": rng.mostly(rng.randrange(90), [None]),
            "cluster_id": rng.mostly(rng.randrange(6), [None], 0.05),
            "estrato": rng.mostly(
                rng.choice([101, 201, 202, 399]),
                [None, -101, -100, 0, 1000, 2**31 - 1],
                0.1,
            ),
            "area": rng.choice([1, 2, 9, None]),
            "altitud": rng.mostly(
                rng.choice([0.0, 500.0, 500.5, 2500.0, 9999.0]),
                [*MISSING_VALUES, -1.0, 1e4],
                0.1,
            ),
            "imc_m": rng.mostly(
                rng.choice([21.00005, 21.0001, 24.12345, 31.5, 99.98]), MISSING_VALUES
            ),
            "hs05_0095": rng.mostly(
                rng.choice([62.65, 62.6, 62.75, 999.9, -0.04, 0.0]), MISSING_VALUES, 0.1
            ),
            "hs05_0096": rng.mostly(
                rng.choice([155.25, 155.35, 1.55]), MISSING_VALUES, 0.1
            ),
            "hs05_0097": rng.mostly(
                rng.choice([-0.5, 80.0, 80.5, 88.0, 88.1, 999.0]),
                [*MISSING_VALUES, -1.0, 999.9],
            ),
            "tip_anemia_m": rng.choice([*MISSING_VALUES, 1.0, 2.0, 9.0]),
            "hs06_0121": rng.choice([*MISSING_VALUES, 1.0, 2.0, 8.0]),
            "sample_weight": rng.mostly(
                rng.uniform(0.1, 50), [*MISSING_VALUES, 0.0, -2.0], 0.1
            ),
            "received_at": rng.time(2),
        }
        for _ in range(500)
    ]
    unmeasured_response = {"response_id": 900, "survey_year": 2018, "imc_m": None}
    return [*rng.with_copies(rows), unmeasured_response]


def _generate_upload_text(rng):
    header = rng.sample([*RAW_COLUMNS, "notes", "imc_m"], len(RAW_COLUMNS) + 2)
    defaults = dict(
        zip(
            RAW_COLUMNS,
            ["201", "1", "2500", "24.12345", "62.65", "155", "88", "2", "1"],
        )
    )
    edge_cases = ["", "NA", "NaN", "inf", "1e999", "1d", "0x1p3"]
    edge_cases += [" 7 ", "\t7", '"8.5"', '"9,5"', '""', "+.5", "5.", "-1E2", "3e11"]
    notes = [
        '"a, ""b""\nc"',
        '"\r\n,\r\n"',
        '""""',
        "plain",
        '"' + "long, " * 5000 + '"',
    ]
    lines = [",".join(rng.mostly(name, [f'"{name}"'], 0.1) for name in header)]
    for _ in range(rng.randrange(8)):
        fields = [
            (
                rng.choice(notes)
                if name == "notes"
                else rng.mostly(defaults[name], edge_cases, 0.12)
            )
            for name in header
        ]
        lines.append(
            ",".join(
                rng.mostly(fields, [fields[:4], [*fields, "9"], [], [" "], ['""']])
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\N{BYTE ORDER MARK}", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return rng.mostly(
        text, [None, "", "\n", text.upper(), text.replace("area", "region"), "a;b\n1;2"]
    )


def _generate_uploads(rng):
    filenames = [
        "a_2021.csv",
        "b_2021.csv",
        "b_02021.csv",
        "c.v2_2022.CSV",
        "x_y/2023.csv",
        "d_.csv",
        "Año 50%.csv",
        "e_7",
    ]
    filenames.append("ñ" * 100 + ".csv")
    return [
        {
            "upload_id": upload_id,
            "path": f"in.box/team_{rng.randrange(4)}/{rng.choice(filenames)}",
            "received_at": rng.time(1),
            "content": _generate_upload_text(rng),
        }
        for upload_id in range(70)
    ]


def _generate_feature_archive(rng):
    def make_row(year, **overrides):
        features = {**rng.features(), "imc": rng.randint(32, 80) / 2}
        label = rng.mostly((features["imc"] >= 25) + (features["imc"] >= 30), [0, 1, 2])
        edge_cases = {
            "departamento": rng.mostly(features["departamento"], [-2, 10], 0.05)
        }
        return {
            "survey_year": year,
            **features,
            **edge_cases,
            "clase": label,
            **overrides,
        }

    rows = [make_row(2016, anemia=0, talla=150.1) for _ in range(90)]
    rows += [make_row(2018, clase=rng.choice([0, 2])) for _ in range(60)]
    rows += [make_row(2020) for _ in range(150)]
    return [*rows, *rows[:5], make_row(2019, imc=0.0)]


def _generate_edge_case_features(rng, missing_values):
    return {
        name: rng.mostly(
            value,
            [
                *missing_values,
                *FEATURE_BOUNDS[name],
                FEATURE_BOUNDS[name][1] + 4e-5,
                FEATURE_BOUNDS[name][0] + 0.5,
                -3,
            ],
            0.06,
        )
        for name, value in rng.features().items()
    }


def _generate_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "site_id": rng.choice([None, 1, 2, 100 + request_id]),
            "received_at": rng.time(),
            **_generate_edge_case_features(rng, MISSING_VALUES),
        }
        for request_id in range(300)
    ]
    return rng.with_copies(rows)


def _generate_probabilities(rng):
    weights = rng.choice(
        [(1, 2, 7), (4, 4, 2), (0, 5, 5), (10, 0, 0), (3, 4, 3), (3, 3, 3)]
    )
    return [
        rng.mostly(
            weight / 10, [*MISSING_VALUES, -0.0, 1.5, rng.random(), rng.random()], 0.1
        )
        for weight in weights
    ]


def _generate_prediction_log(rng):
    rows = []
    for prediction_id in range(300):
        served_at = rng.time(15)
        log_delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(days=5),
            ]
        )
        rows.append(
            {
                "prediction_id": prediction_id,
                "served_at": rng.mostly(served_at, [None], 0.1),
                "logged_at": served_at + log_delay,
                "model_name": rng.choice([DEFAULT_MODEL, "f1_MLP", "f2_MLP"]),
                "version": rng.mostly(1, range(2, 30)),
                **{
                    name: rng.mostly(rng.features()[name], MISSING_VALUES)
                    for name in CONTINUOUS_FEATURES
                },
                "departamento": rng.choice([None, 1, 2, 3, 77]),
                "clase": rng.mostly(rng.randrange(3), [None, None, -1, 7], 0.3),
                "probabilidades": rng.mostly(
                    dict(
                        zip(RESPONSE_PROBABILITY_COLUMNS, _generate_probabilities(rng))
                    ),
                    [None],
                    0.05,
                ),
            }
        )
    return rng.with_copies(rows)


def _generate_scores(rng):
    rows = [
        {
            "case_id": case_id,
            "run_id": run_id,
            "zona": rng.choice([1, 2, None]),
            "clase": rng.mostly(rng.randrange(3), [None, 5], 0.1),
            **dict(zip(("p0", "p1", "p2"), _generate_probabilities(rng))),
        }
        for run_id in ("a", "B", "é")
        for case_id in rng.sample(range(120), 100)
    ]
    single_case_runs = [
        {"case_id": 500, "run_id": "lonely"},
        {"case_id": 1, "run_id": "unusable", "p1": nan},
    ]
    return rng.with_copies(rows) + single_case_runs


def _registry(rng):
    def generate_metrics():
        edge_cases = [*MISSING_VALUES, 0.65, 0.6499, 0.7]
        names = rng.sample(
            ["f1_macro", "f1_clase1", "auc_roc_macro", "accuracy", "other"], 4
        )
        return rng.mostly(
            [
                (name, rng.mostly(rng.randint(60, 85) / 100, edge_cases))
                for name in names
            ],
            [None],
            0.05,
        )

    runs, versions, events = [], [], []
    for run_no in range(260):
        family = f"f{rng.randrange(9)}"
        model_type = rng.choice(["MLP", "NaiveBayes", "DecisionTree", "Ada", "Svm"])
        runs.append(
            {
                "run_id": f"run{run_no}",
                "family": family,
                "model_type": rng.mostly(model_type, [None], 0.05),
                "year_tag": rng.mostly(
                    "2024", [None, "2021", "2023", "2024 ", "2024\n", "２０２４"], 0.5
                ),
                "status": rng.mostly("FINISHED", ["FAILED", "finished"], 0.1),
                "started_at": rng.time(2),
                "metrics": generate_metrics(),
            }
        )
        version_key = {"model_name": f"{family}_{model_type}", "version": run_no}
        if rng.random() < 0.8:
            versions.append(
                {
                    **version_key,
                    "run_id": rng.mostly(f"run{run_no}", [None, "deleted"], 0.15),
                }
            )
        stages = rng.choices(
            ["None", "Staging", "Production", "Archived"],
            [1, 2, 4, 1],
            k=rng.randrange(4),
        )
        events += [
            {**version_key, "stage": stage, "changed_at": rng.time()}
            for stage in stages
        ]
    rng.shuffle(events)

    # Version 2 has no trees, version 9 is not registered, and version 3's archive event predates its promotion.
    history = [
        (1, "Production", 5),
        (2, "Production", 12),
        (2, "Archived", 15),
        (1, "Archived", 20),
    ]
    history += [
        (3, "Production", 26),
        (3, "Archived", 24),
        (4, "Production", 30),
        (5, "Production", 40),
    ]
    history += [(5, "Production", 40), (6, "Staging", 41), (9, "Production", 2)]
    events += [
        {"version": v, "stage": stage, "changed_at": START_TIME + timedelta(day)}
        for v, stage, day in history
    ]
    versions += [
        {"version": version, "run_id": f"forest{version}"} for version in range(1, 7)
    ]
    runs.append({"run_id": "forest5", "metrics": [("f1_macro", 0.33)]})
    events = [{**event, "event_no": 2 * i} for i, event in enumerate(events)]
    return {"model_runs": runs, "model_versions": versions, "stage_events": events}


def _generate_tree_nodes(rng):
    rows = []
    for run_no in (1, 3, 4, 5, 6):
        for tree in range(4):
            for node in [1, *rng.sample(range(2, 32), 24)]:
                feature = rng.choice(FEATURES)
                split = {
                    "feature": rng.mostly(feature, [None, "edad", "IMC"], 0.1),
                    "threshold": rng.mostly(
                        float(rng.features()[feature]), MISSING_VALUES, 0.1
                    ),
                }
                probabilities = {
                    name: rng.randrange(9) / 8 for name in ("p0", "p1", "p2")
                }
                rows.append(
                    {
                        "run_id": f"forest{run_no}",
                        "tree_no": 10 * tree,
                        "node_no": node,
                        **split,
                        **probabilities,
                    }
                )
    return rows
