"""Tests for URL rules against a Python reference, and for URL templates. All URLs are synthetic."""

import re
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rallyline.llm import queries
from rallyline.llm.urls import filter_urls
from tests.compare import records, values
from tests.llm.corpus import stored

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://EXAMPLE.com/en/",
    "https://example.com/EN/",
    "https://notexample.com/en/x",
    "https://a.www.example.com/en/?next=ftp://b.net/es/",
    "https://example.com:8080/en/",
    "https://Étude.NET/es/#top",
    "https://a.net?/es/",
    "://net/fr/\nline",
    "https://deep.org" + "/down" * 3000,
]


def pages(spark, urls, **columns):
    ids = pa.array([None if n == 1 else n // 2 for n in range(len(urls))], pa.int64())
    table = pa.table({"page_id": ids, "url": pa.array(urls, pa.string())} | columns)
    return spark.createDataFrame(table).coalesce(2)


def ruling(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def assert_verdict_matches_rule(row, url):
    host, path, rule = ruling(url)
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule.name)
    assert row["verdict"] in ([rule.verdict] if rule else ["allow", "block"])


def test_edge_case_urls_are_parsed_and_matched_to_rules(spark):
    urls = EDGE_CASE_URLS * 2
    conflicting_columns = dict.fromkeys(
        ["host", "template", "_ruling", "key", "shape"], ["own"] * len(urls)
    )
    rows = records(
        filter_urls(pages(spark, urls, **conflicting_columns), queries.URL_RULES)
    )
    assert sorted(str(row["url"]) for row in rows) == sorted(map(str, urls))
    for row in rows:
        assert_verdict_matches_rule(row, row["url"])
        assert row["_ruling"] == row["key"] == row["shape"] == "own"


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), []).isEmpty()


def test_labels_propagate_to_urls_with_same_template(spark):
    def make_labelled_urls(pattern, n_blocked, n_allowed, n_unlabelled):
        labels = [True] * n_blocked + [False] * n_allowed + [None] * n_unlabelled
        names = string.ascii_lowercase[: len(labels)]
        urls = (pattern.format(n=n, name=name) for n, name in enumerate(names))
        return list(zip(urls, labels, strict=True))

    labelled_urls = [
        *make_labelled_urls("http://a.org/casino/{n}", 2, 0, 2),
        *make_labelled_urls("http://a.org/pills/{n}", 2, 0, 2),
        *make_labelled_urls("http://a.org/news/{n}", 1, 9, 2),
        *make_labelled_urls("http://a.org/new/{n}", 0, 0, 4),
        *make_labelled_urls("http://b.org/casino/{n}", 1, 0, 3),
        *make_labelled_urls("http://c.org/u/{name}/feed", 6, 0, 2),
        *make_labelled_urls("http://c.org/u/{name}/posts", 0, 6, 2),
    ]
    urls, spam_labels = zip(*labelled_urls, strict=True)
    verdicts_df = filter_urls(
        pages(spark, urls, spam=spam_labels), [], is_unwanted=col("spam")
    )
    assert sorted(
        set(values(verdicts_df, "host", "template", "verdict", "purity"))
    ) == [
        ("a.org", "/new/{n}", "allow", 0.5),
        ("a.org", "/news/{n}", "allow", pytest.approx(2 / 12)),
        ("a.org", "/{casino|pills}/{n}", "block", pytest.approx(5 / 6)),
        ("b.org", "/casino/{n}", "allow", pytest.approx(2 / 3)),
        ("c.org", "/u/*/feed", "block", 7 / 8),
        ("c.org", "/u/*/posts", "allow", 1 / 8),
    ]


def test_url_verdicts_query_covers_every_page(spark, medium_dir):
    rows = sorted(
        records(queries.url_verdicts(spark, medium_dir)), key=lambda row: row["page_id"]
    )
    for row, page in zip(rows, stored(medium_dir, "pages"), strict=True):
        assert_verdict_matches_rule(row, page["url"])
