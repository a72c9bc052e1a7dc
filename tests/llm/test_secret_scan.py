"""Secret scanning tests. All credentials are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscreen.llm import queries
from riskscreen.llm.secret_scan import RULES, SecretRule, find_secrets
from riskscreen.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    read_sample_rows,
    add_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
EDGE_CASE_PATTERNS = [
    "(?i)mask",
    "(?i)été",
    "ab(cd)*ef",
    "a(bc|)de+f",
    "x[^y]zzz",
    "(ab){2,5}c",
    "ab{0}c[de]f?g",
    "né.e",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams()).search(query).tolist()


def collect_spans(spark, texts, **options):
    return [
        row.spans
        for row in sorted(
            find_secrets(create_df(spark, enumerate(texts)), **options).collect()
        )
    ]


@pytest.mark.parametrize(
    "pattern", [rule.pattern for rule in RULES] + EDGE_CASE_PATTERNS
)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_index_has_no_false_negatives(pattern, data):
    assert 1 in find_candidates(
        pattern, ["", data.draw(st.from_regex(pattern, fullmatch=True)), "other"]
    )


def test_search_intersects_and_unions_posting_lists():
    texts = ["API_KEY", "apikey", "api and key", "ap", "ikey", "token"]
    assert find_candidates("(?ai)api_?key", texts) == [0, 1]
    assert find_candidates("apikey|token", texts) == [1, 5]
    assert find_candidates("(?i)token", ["to\u212aen"]) == [0]


def test_only_rules_without_required_trigrams_use_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert find_candidates("abc|x+", ["", "q"]) == [0, 1]


def test_spans_match_full_scan(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "=",
        ":",
        " ",
        '"',
    ]
    fragments += ["AKIA", "ABCDEFG", "0123abcd", "é", "😀", "\n"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4000)]
    actual = collect_spans(spark, texts)
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span.kind for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_supports_additional_formats_and_custom_rules(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
        "url_password": "db://user:madeup@host",
        "github_token": "ghp_" + "Z" * 36,
        "jwt": ".".join(["eyJ" + "z" * 10] * 3),
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, texts.values())
    ] == [[kind] for kind in texts]
    assert collect_spans(
        spark, ["pin 12 pin 1234"], rules=[SecretRule("pin", r"pin (\d+)", 1, 4)]
    ) == [[("pin", 7, 15)]]


def test_handles_edge_case_rows(spark):
    long_text = "z" * 5_000_000 + "f" * 16
    docs = add_conflicting_columns(
        create_df(spark, [(1, None), (2, ""), (None, long_text), (None, long_text)]),
        "spans",
    ).coalesce(1)
    rows = find_secrets(docs).drop("text").collect()
    assert [row.spans for row in rows] == [
        [],
        [],
        *[[("hex", 5_000_000, 5_000_016)]] * 2,
    ] and preserves_conflicting_columns(rows)
    assert collect_spans(spark, [None]) == [[]] and collect_spans(spark, []) == []


def test_query_matches_reference_without_shuffle(spark, larger_sample_dir):
    report_df = queries.secret_report(spark, larger_sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    expected = []
    for doc in read_sample_rows(larger_sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(report_df.collect()) == sorted(expected)
