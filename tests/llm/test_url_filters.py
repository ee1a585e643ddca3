"""URL verdicts against a plain search, on URLs made up for the tests."""

import re

from trendlens.llm import url_filters

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "bad.test/"), ("allow", "bad.test/"), ("block", "spam.test/a")]


def plain_rule(url):
    """Host, path and rule of a URL."""
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for verdict, rule in RULES:
        domain, _, start = rule.partition("/")
        if found and (host == domain or host.endswith(f".{domain}")) and path.startswith(f"/{start}"):
            fitting.append((len(rule), verdict == "allow", rule, verdict))
    return host, path, *(max(fitting)[2:] if fitting else (None, None))


def judge(spark, urls, links=()):
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, rule string, address string")
    aliases = spark.createDataFrame(list(links), "source string, target string")
    found = url_filters.judge_urls(pages, url_filters.rule_table(spark, RULES), aliases).orderBy("page_id").collect()
    return [tuple(row)[1:] for row in found]


def test_rules_match_a_plain_search(spark):
    urls = [
        None, "", "no url", "http://", "HTTP://WWW.Example.ORG/es/1?x=/en/1#y", "https://example.org/en/12", "https://example.org/en/2", "http://notexample.org/es/", "http://org",
        "http://org?/", "x://a..org//://b", "http://ÉX.org/É", "http://bad.test/", "http://spam.test/ab", "http://spam.test/b\n", "http://example.org:80/es/", "http://h.test/?u=http://bad.test/",
        "http://spam.test/a" + "b" * 100_000, "http://" + "a." * 5_000 + "org/", "http://other.test/", "http://other.test/",
    ]
    expected = [(host, path, rule, verdict or "allow") for host, path, rule, verdict in map(plain_rule, urls)]
    assert judge(spark, urls) == expected


def test_blocks_reach_aliases_but_no_allowed_page(spark):
    urls = ["https://a.test/1#top", "http://b.test/?q=2", "http://b.test/?q=3", "http://good.org/", "http://spam.test/a", "http://c.test/"]
    chain = [("http://a.test/1", "http://b.test/?q=2"), ("http://b.test/?q=2", "http://good.org/"), ("http://good.org/", "http://spam.test/a9"), ("http://c.test/", "http://c.test/"), (None, "http://c.test/")]
    assert [row[3] for row in judge(spark, urls, chain)] == ["block", "block", "allow", "allow", "block", "allow"]
    assert judge(spark, []) == []


def test_declared_aliases(spark):
    # made-up markup
    pages = [
        ("http://a.test/x/y?z", '<p><LINK href="/p?a=1&amp;b=2" rel="canonical"><link rel=next href=no>'), ("http://a.test/x/y", "<meta http-equiv='Refresh' content='0; URL=//b.test/'>"),
        ("http://a.test/x/y", "<link rel=canonical href=q.html>"), ("http://a.test", "<link rel='canonical' href='q'>"), ("http://a.test", "<link rel=canonical href=HTTPS://c.test/q>"),
        ("http://a.test", "<link rel=canonical>" + "<link " * 10_000), (None, "<link rel=canonical href=q>"), ("http://a.test", None),
    ]
    found = url_filters.declared_aliases(spark.createDataFrame(pages, "url string, html string"))
    assert sorted(r["target"] for r in found.collect()) == ["HTTPS://c.test/q", "http://a.test/p?a=1&b=2", "http://a.test/q", "http://a.test/x/q.html", "http://b.test/"]
