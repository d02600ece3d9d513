"""Test URL rule matching, link resolution and block propagation on synthetic pages."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tests.llm import corpus
from tillworks.llm import url_filter
from tillworks.operators.tabulation import create_local_table

pytestmark = pytest.mark.background

RULES = [
    ("block", "bad.example/"),
    ("allow", "bad.example/ok/"),
    ("allow", "good.example/"),
]


def canonical_link_html(url: str) -> str:
    return f"<head><LINK href='{url}' rel=canonical></head>"


def meta_refresh_html(url: str) -> str:
    return f'<meta content="0; URL={url}" http-equiv="Refresh">'


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(at_scale):
    cases = [
        (
            "https://www.bad.example/1",
            canonical_link_html("//mirror.example/1"),
            "bad.example/",
            "block",
            None,
        ),
        ("http://MIRROR.example/1#top", "", None, "block", "www.bad.example/1"),
        (
            "http://mirror.example/a/b",
            meta_refresh_html("../1"),
            None,
            "block",
            "www.bad.example/1",
        ),
        ("http://short.example/x", None, None, "block", "www.bad.example/1"),
        (
            "http://good.example/1",
            canonical_link_html("http://mirror.example/1"),
            "good.example/",
            "allow",
            None,
        ),
        ("http://mirror.example/1?other", "", None, "allow", None),
        (
            "http://a.example/",
            meta_refresh_html("http://bad.example/?a&amp;b"),
            None,
            "block",
            "bad.example/?a&b",
        ),
        (
            "http://b.example/",
            canonical_link_html("http://bad.example/ok/1"),
            None,
            "allow",
            None,
        ),
        (
            "http://c.example/",
            f"<!-- {canonical_link_html('http://bad.example/')} -->",
            None,
            "allow",
            None,
        ),
        (
            "http://notbad.example/",
            '<link rel="icon" href="http://bad.example/">',
            None,
            "allow",
            None,
        ),
        (None, canonical_link_html("http://bad.example/"), None, "allow", None),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)]
    pages = corpus.with_conflicting_columns(
        create_local_table(at_scale, rows, "page_id bigint, url string, html string")
    )
    hops = [
        ("http://short.example/x", "http://hop.example/"),
        ("http://hop.example/", "http://mirror.example/a/b"),
    ]
    redirects = create_local_table(
        at_scale,
        [*hops, hops[0][::-1], (None, "http://bad.example/")],
        "a string, b string",
    )

    result_df = url_filter.classify_urls(
        pages, url_filter.create_rule_table(at_scale, RULES), redirects
    )
    assert_rows(
        result_df.drop("host", "path"),
        [(page_id, *case[2:]) for page_id, case in enumerate(cases)],
    )


@pytest.mark.parametrize(
    "rules, rule",
    [([], None), ([("block", "example/"), ("allow", "example/")], "example/")],
)
def test_allows_url_when_rules_are_empty_or_tied(spark, rules, rule):
    pages = create_local_table(
        spark, [(1, "http://a.example/")], "page_id bigint, url string"
    )
    result_df = url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, rules), html=None
    )
    assert_rows(result_df.select("rule", "verdict"), [(rule, "allow")])


def test_resolve_url_matches_browser_behaviour(spark):
    base_urls = [
        "https://a.example/b/c/d?q=1/2",
        "http://a.example",
        "http://a.example/b/",
    ]
    links = ["e", "./e/", "../e?x=../y", "../../../e", "/e/./f/../g", "?z", "..", "."]
    links += ["//f.example/e", "http://g.example/"]
    rows = [
        (base_url, link, urljoin(base_url, link))
        for base_url in base_urls
        for link in links
    ]
    rows += [(base_urls[0], link, None) for link in ("", "#top", "javascript:go()")]
    df = create_local_table(spark, rows, "base string, link string, resolved string")
    assert_rows(
        df.withColumn("resolved", url_filter.resolve_url(col("base"), col("link"))),
        rows,
    )
