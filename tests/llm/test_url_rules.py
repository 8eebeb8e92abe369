"""URL verdicts against a plain loop over the rules."""

from __future__ import annotations

import re

from paneldash.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("Shop.org", "/fr/x", "block"), (None, "/", "block"),
         ("a.b.c", "/", "allow"), ("b.c", "/d/", "block")]
URLS = ["http://example.net/en/1", "https://A.Example.NET/de/1?x=/en/", "http://net", "http://net/",
        "x.net/en/", None, "", "://", "http://notexample.com/de/", "http://m.example.com/de/a#b",
        "http://shop.org/fr/xyz", "http://shop.org/fr/y", "http://org/fr", "http://org//fr/",
        "http://" + "a." * 3000 + "net/" + "b/" * 3000, "http://user@example.net:80/en/",
        "http://a.b.c/d/", "http://x/\n/y", "a://b.example.net/en/://c", "http://net?q=/a#b",
        "http://example.net/en/1", "http://net/en/", "http://.net/", "http://net./"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = [(len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES if h and path.startswith(p)
            and (host == h.lower() or host.endswith("." + h.lower()))]
    best = max(fits, default=(0, 0, "allow", None))
    return url, host, path, best[3], best[2]


def test_verdicts_equal_a_plain_loop(spark):
    urls = spark.createDataFrame([(u, "old", 1) for u in URLS], "url string, path string, rule int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in judge_urls(urls, rules)
           .select("url", "host", "path", "rule", "verdict").collect()]
    assert sorted(got, key=str) == sorted(map(expected, URLS), key=str)
    none = judge_urls(urls, rules.limit(0)).select("verdict").distinct().collect()
    assert [r.verdict for r in none] == ["allow"]
    assert judge_urls(urls.limit(0), rules).count() == 0
