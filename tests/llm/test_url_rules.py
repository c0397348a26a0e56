import random

import pytest

from halfstar.llm.filters.url_rules import apply_url_rules, create_rules_df
from halfstar.llm.filters.urls import extract_alias_links
from halfstar.llm.queries.filters import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    with_conflicting_columns,
)


# All URLs and pages in this file are synthetic test data.
def evaluate_urls(spark, urls, rules, links=()):
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url STRING")
    )
    links = create_small_df(spark, links, "url STRING, target STRING")
    rows = apply_url_rules(pages_df, create_rules_df(spark, rules), links).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(urls)
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "ftp://ÄB.internet/": ("Äb.internet", "/", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, ("block", "example.net/en/"), ("block", None)]
    rows = evaluate_urls(spark, [*expected, *expected], rules)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_block_propagates_to_aliases_unless_allow_takes_precedence(spark):
    links = [
        ("http://short.test/1", "http://hop.test/"),
        ("https://hop.test:443?utm_source=x", "http://bad.test/not-crawled"),
        ("http://mirror.test/a", "http://short.test/1#top"),
        ("http://bad.test/copy", "http://good.test/story"),
        ("http://feed.test/story", "http://good.test/story"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        ("no scheme", "http://bad.test/x"),
        (None, "http://bad.test/x"),
    ]
    expected = {
        "http://short.test/1": ("block", "alias"),
        "https://mirror.test/a": ("block", "alias"),
        "http://mirror.test/a?page=2": ("allow", "default"),
        "http://bad.test/copy": ("block", "rule"),
        "http://good.test/story": ("allow", "rule"),
        "http://feed.test/story": ("allow", "alias"),
        "http://loop.test/a": ("allow", "default"),
        "no scheme": ("allow", "default"),
    }
    rows = evaluate_urls(
        spark, expected, [("block", "bad.test/"), ("allow", "good.test/")], links
    )
    assert {row.url: (row.verdict, row.decided_by) for row in rows} == expected


def test_verdicts_on_random_link_graph_match_union_find(spark):
    rng = random.Random(0)
    actions = {"bad": "block", "good": "allow"}
    hosts = rng.choices(["bad", "good", "plain"], [3, 1, 16], k=400)
    action_by_url = {
        f"http://{host}.test/{n}": actions.get(host) for n, host in enumerate(hosts)
    }
    links = [rng.sample(list(action_by_url), 2) for _ in range(190)]
    parent = {}

    def find_root(url):
        return find_root(parent[url]) if url in parent else url

    for source, target in links:
        if find_root(source) != find_root(target):
            parent[find_root(source)] = find_root(target)

    def get_expected_verdict(url):
        component_actions = {
            action
            for other, action in action_by_url.items()
            if find_root(other) == find_root(url)
        }
        return action_by_url[url] or (
            "block" if component_actions == {None, "block"} else "allow"
        )

    urls = list(action_by_url)[:300]
    rules = [(action, f"{host}.test/") for host, action in actions.items()]
    actual = {row.url: row.verdict for row in evaluate_urls(spark, urls, rules, links)}
    assert actual == {url: get_expected_verdict(url) for url in urls}


def test_accepts_empty_tables_and_rejects_unknown_actions(spark):
    assert evaluate_urls(spark, [], []) == []
    with pytest.raises(ValueError, match="allow or block"):
        evaluate_urls(spark, [], [("deny", "net/")])


def test_extracts_and_resolves_canonical_and_meta_refresh_links(spark):
    expected = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK HREF='//b.test/y' REL=Canonical />": "http://b.test/y",
        "<link rel=canonical href=/top>": "http://a.test/top",
        '<link rel="canonical" href="../up/./z">': "http://a.test/one/up/z",
        '<link rel="canonical" href="?p=2">': "http://a.test/one/two/page?p=2",
        """<meta http-equiv="Refresh" content="0; URL='next'">""": "http://a.test/one/two/next",
    }
    html_without_links = [
        None,
        '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">',
        '<!-- <link rel="canonical" href="/old"> -->',
        "<script>s = '<link rel=canonical href=/js>'</script>"
        + "<p>text</p>" * 100_000,
    ]
    rows = [
        ("http://a.test/one/two/page?p=1", html)
        for html in [*expected, *html_without_links]
    ]
    links_df = extract_alias_links(
        create_small_df(spark, rows, "url STRING, html STRING")
    )
    assert_same_rows(
        links_df.select("target"), [(target,) for target in expected.values()]
    )


def test_verdicts_on_sample_pages_match_sql(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    assert_matches_sql(url_verdicts(spark, data_dir), data_dir, URL_VERDICTS_SQL)
