"""URL verdicts against a direct reading of the rules."""

from __future__ import annotations

from qalens.llm.url_filter import judged_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/")]


def _expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "?#":
            rest = rest.split(mark, 1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1]) + len(r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_longest_rule_wins(spark):
    urls = [None, "", "no scheme.org/", "http://", "http://A.Example.ORG/es/x?y=/en/1", "http://example.org/es", "http://xexample.org/es/",
            "https://example.org/en/123", "http://org/", "http://org", "http://a.com/de/", "http://a.com/DE/", "http://a.com?x=/de/",
            "http://a.com/fr/#://b.org/", "x://y://z.org/", "http://com/de/\nz", "http://a.com/de/" + "x" * 100_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r[0]: tuple(r)[1:] for r in judged_urls(pages, rules).collect()}
    assert got == {i: _expected(u) for i, u in enumerate(urls * 2)}
    assert judged_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls) * 2
    assert judged_urls(pages.limit(0), rules).count() == 0
