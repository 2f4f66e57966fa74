"""Page verdicts: rules alone against a plain loop, and aliases worked by hand. All pages are made up for the tests."""

from __future__ import annotations

import re

import pytest

from motionlens.llm.addresses import judge_pages, target
from motionlens.llm.queries import PAGE_RULES

SCHEMA = "page_id long, url string, html string"


def by_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [(len(h + p), h + p, v) for v, h, p in PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fit) if fit else (0, None, "allow")
    return host, path, rule, verdict


def test_rules_against_a_plain_loop(spark):
    hosts = ["a.Example.org", "example.org", "notexample.org", "x.com", "com", "b.net", "ÄB.org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12?q=1", "/en/2#es", "/fr/", "/de/x://y", "?a=/de/", "#top"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://", "https://", "x://com/de/a\nb"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)] + [(0, urls[0], "")], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, PAGE_RULES).collect()}
    assert got == {i: by_rule(u) for i, u in enumerate(urls)}


def test_blocks_reach_aliases_and_an_explicit_allow_goes_first(spark):
    link = lambda href: f"<html><link rel='canonical' href='{href}'></html>"
    rows = [
        (1, "https://bad.com/x", link("https://mirror.net/y?a=1&amp;b=2")),
        (2, "http://mirror.net/y?a=1&b=2#part", ""),  # an alias of a blocked page
        (3, "http://third.net/a/b", '<META HTTP-EQUIV=refresh content="0; URL=//mirror.net/y?a=1&b=2">'),  # by way of another
        (4, "http://free.net/", "<!-- " + link("http://bad.com/x") + " --><script>'" + link("http://bad.com/x") + "'</script>"),
        (5, "http://both.net/p", link("http://good.org/")),
        (6, "http://bad.com/z", link("http://both.net/p")),  # its own rule stands
        (7, "http://old.net/page", None),  # by a redirect that no page shows
        (8, None, link("http://bad.com/x")),
    ]
    pages = spark.createDataFrame(rows + rows[:1], SCHEMA).selectExpr("*", "'x' AS host", "'x' AS address", "'x' AS own").repartition(3)
    redirects = spark.createDataFrame([("http://old.net/page", "http://bad.com/new"), (None, "http://bad.com/")], "source string, target string")
    rules = [("block", "bad.com", "/"), ("allow", "good.org", "/")]
    got = judge_pages(pages, rules, redirects).collect()
    assert len(got) == 9
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "block", 8: "allow"}
    assert judge_pages(pages.limit(0), rules).collect() == []


@pytest.mark.parametrize(
    "link,want",
    [("/q", "h.net/q"), ("q?x", "h.net/a/q?x"), ("?x", "h.net/a/b?x"), ("HTTPS://I.net", "i.net/"), ("//i.net/z#t", "i.net/z"), ("#t", None), ("mailto:me", None), ("../q", None)],
)
def test_links_are_read_as_from_their_page(spark, link, want):
    row = spark.createDataFrame([("http://h.net/a/b?c#d", link)], "url string, link string")
    assert row.select(target(row.url, row.link)).first()[0] == want
