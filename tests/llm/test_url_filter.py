import re

import pytest

from riskscreen.llm import queries
from riskscreen.llm.url_filter import TemplateSpec, classify_urls
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    read_sample_rows,
    add_conflicting_columns,
)

PAGE_SCHEMA = "url string, is_bad boolean"


def compute_reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule.host + longest_rule.path,
        longest_rule and longest_rule.verdict,
    )


def extract_verdict(row):
    return row.host, row.path, row.rule, row.rule and row.verdict


def test_templates_generalise_merge_and_classify_unlabelled_urls(spark):
    def generate_url_rows(pattern, bad_interval):
        urls = [pattern.format(n, chr(97 + n % 26) * (1 + n // 26)) for n in range(80)]
        return [
            (url, n % bad_interval == 0 if n < 60 else None)
            for n, url in enumerate(urls)
        ]

    rows = (
        generate_url_rows("http://a.test/news/{}", 30)
        + generate_url_rows("http://a.test/blog/{}", 20)
        + generate_url_rows("http://a.test/tag/{1}", 1)
    )
    rows += generate_url_rows("http://a.test/u/{1}/shop", 1) + generate_url_rows(
        "http://a.test/u/{1}/diary", 30
    )
    rows += generate_url_rows("http://b.test/tag/{1}", 30)
    unlabelled_df = classify_urls(create_df(spark, rows, PAGE_SCHEMA)).filter(
        "is_bad IS NULL"
    )
    assert sorted(
        unlabelled_df.groupBy("host", "template", "verdict").count().collect()
    ) == [
        ("a.test", "/blog/*", "allow", 20),
        ("a.test", "/news/*", "allow", 20),
        ("a.test", "/tag/*", "block", 20),
        ("a.test", "/u/*/diary", "allow", 20),
        ("a.test", "/u/*/shop", "block", 20),
        ("b.test", "/*/*", "allow", 20),
    ]


def test_sparse_labels_are_smoothed_towards_parent_rate(spark):
    rows = [(f"http://big.test/{n}", False) for n in range(38)] + [
        ("http://small.test/1", True)
    ] * 2
    classified_df = classify_urls(
        create_df(spark, [*rows, ("http://new.test/", None)], PAGE_SCHEMA)
    )
    results_by_host = {
        row.host: (row.bad_share, row.verdict) for row in classified_df.collect()
    }
    assert results_by_host["small.test"] == (
        pytest.approx((2 + 10 * 0.05) / 12),
        "allow",
    )
    assert results_by_host["new.test"] == (pytest.approx(0.05), "allow")


def test_rules_match_reference_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "no scheme/org/",
        "http://",
        "HTTP://WWW.Example.ORG/es/",
        "http://example.org/en/12?x=/es/",
    ]
    urls += ["http://example.org", "http://notexample.org/es/", "http://É.com/fr/#x"]
    urls += ["http://com/de/", "a://b://c.org/"]
    urls += [
        "http://a.com?q=/de/",
        "http://a.org:80/",
        "http://a.net" + "/x" * 50_000,
        "http://a.com/DE/",
        None,
    ]
    pages = add_conflicting_columns(
        create_df(spark, [(url, None) for url in urls], PAGE_SCHEMA),
        "host",
        "verdict",
        "ruled",
    )
    rows = classify_urls(pages, queries.URL_RULES, spec=TemplateSpec(depth=2)).collect()
    assert len(rows) == len(urls) and preserves_conflicting_columns(rows)
    assert [extract_verdict(row) for row in rows] == [
        compute_reference_verdict(row.url) for row in rows
    ]
    assert {row.verdict for row in rows if row.rule is None} == {"allow"}


def test_allows_urls_with_tied_labels_and_handles_empty_input(spark):
    tied_df = create_df(
        spark, [("http://a.test", True), ("http://a.test", False)], PAGE_SCHEMA
    )
    assert [row.verdict for row in classify_urls(tied_df).collect()] == [
        "allow",
        "allow",
    ]
    assert classify_urls(create_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_query_classifies_every_page(spark, larger_sample_dir):
    rows = queries.url_verdicts(spark, larger_sample_dir).collect()
    expected = {
        page["page_id"]: compute_reference_verdict(page["url"])
        for page in read_sample_rows(larger_sample_dir, "pages")
    }
    assert (
        len(rows) == len(expected)
        and {row.page_id: extract_verdict(row) for row in rows} == expected
    )
    assert all(
        0 < row.bad_share < 1 and row.verdict in ("allow", "block") for row in rows
    )
