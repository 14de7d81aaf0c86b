"""Tests for URL rule matching and block propagation to URL aliases."""

from itertools import product

import pytest

from jobatlas.llm.recipe import URL_RULES
from jobatlas.llm.url_filter import RULE_SCHEMA, classify_urls, extract_page_links
from jobatlas.operators import groups
from tests.helpers import frame, rows
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string, html string"
REDIRECTS = "url string, target string"


def canonical(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rules = [
        *URL_RULES,
        ("example.com", "/de/", "allow"),
        ("a.example.net", "", "block"),
    ]
    hosts = [
        "net",
        "A.Example.NET",
        "badexample.net",
        "example.com",
        "x.org",
        "planet",
        "x.net:80",
        "x.net.",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?a=/",
        "/EN/",
        "/de/#x",
        "/fr/a://b",
        "?/en/",
        "/en/\n",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        "",
        "example.net/",
        "://net/",
    ]
    classified_df = classify_urls(
        frame(spark, PAGES, enumerate(urls)), frame(spark, RULE_SCHEMA, rules)
    )
    for (_, *actual, verdict), url in zip(
        rows(classified_df, "page_id", "host", "path", "rule", "verdict"),
        urls,
        strict=True,
    ):
        *expected, rule_verdict = plain.match_url_rule(url, rules)
        assert actual == expected and verdict == (rule_verdict or verdict)


def test_blocks_propagate_through_links_unless_an_alias_is_allowed(spark):
    cases = [
        ("http://a.com/1", canonical("http://spam.net/x"), "block"),
        ("https://www.a.com/1/?utm_source=feed#top", None, "block"),
        ("http://a.com/1?page=2", None, "allow"),
        (
            "http://a.com/dir/2",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../1'>",
            "block",
        ),
        ("http://hop.com/0", "", "block"),
        ("http://b.com/", canonical("//spam.net/y"), "allow"),
        ("http://spam.net/y", None, "block"),
        ("http://example.net/en/", canonical("http://b.com"), "allow"),
        ("http://c.com/", f"<!-- {canonical('http://spam.net/x')} -->", "allow"),
        (None, canonical("http://spam.net/x"), "allow"),
    ]
    hops = [(f"http://hop.com/{hop}", f"http://hop.com/{hop + 1}") for hop in range(40)]
    redirects_df = frame(
        spark, REDIRECTS, [*hops, ("http://hop.com/40", "http://a.com/1"), (None, None)]
    )
    pages_df = frame(
        spark,
        PAGES,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
    )
    rules_df = frame(spark, RULE_SCHEMA, URL_RULES)
    classified_rows = rows(
        classify_urls(pages_df, rules_df, redirects_df),
        "page_id",
        "verdict",
        "blocked_alias",
    )
    assert [row[1] for row in classified_rows] == [verdict for *_, verdict in cases]
    assert classified_rows[4][2] == "http://spam.net/x"


def test_extracts_links_from_malformed_and_very_long_html(spark):
    html_docs = [
        "<script>"
        + "x" * 500_000
        + canonical("/hidden")
        + "</script><link href=/b?x=1&amp;y=2 rel='CANONICAL'>",
        canonical("http://[broken")
        + '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh">',
    ]
    links_df = extract_page_links(
        frame(spark, PAGES, [(0, "http://a.com/a", html) for html in html_docs])
    )
    assert rows(links_df.dropna(), "target") == [("http://a.com/b?x=1&y=2",)]


def test_handles_duplicate_rows_invalid_rules_and_empty_tables(spark):
    pages_df = with_conflicting_columns(
        frame(spark, PAGES, [(None, "http://x.net/")] * 2)
    ).selectExpr("*", "1 AS host", "2 AS rule")
    rules_df = frame(
        spark,
        RULE_SCHEMA,
        [(None, "/", "allow"), ("x.net", "/", None), *[("NET", None, "block")] * 2],
    )
    assert (
        rows(classify_urls(pages_df, rules_df), "page_id", "rule", "verdict")
        == [(None, "net", "block")] * 2
    )
    assert (
        rows(classify_urls(pages_df, rules_df.limit(0)), "verdict") == [("allow",)] * 2
    )
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
