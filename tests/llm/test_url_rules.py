"""URL verdicts against rules tried one by one."""

from __future__ import annotations

import re

from ledgerloom.llm.url_rules import judge_urls, phrase_rule, site_rule

# Made-up addresses.
URLS = ["http://a.org", "http://A.oRg/", "https://x.example.org/es/1", "https://example.org/en/1", "https://example.org/en/123?q",
        "https://example.org/en/2", "http://notexample.org/es/", "http://b.com/fr/x", "http://b.com/de/x#y", "http://com/de/", "b.com/fr/",
        "http://b.com/FR/", "http://b.com:80/fr/", "http://www.cheap-pills.net/a", "http://cheappills.net/", "http://c.net/cheap/pills",
        "http://c.org/x/cheap_pills", "", None, "://", "http://é.org/é?://b.com/fr/", "http://b.com?x=/fr/", "http://b.com/fr/\nx"]
SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _expected(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    pills = re.search(r"(?<![a-z0-9])cheap[^a-z0-9/]pills(?![a-z0-9])", host + path)
    _, rule, verdict = max(fits) if fits else (0, None, "block" if pills else "allow")
    return host, path, rule, verdict


def test_verdicts(spark):
    rows = [(i % 20, u, 1) for i, u in enumerate(URLS * 3)]
    df = spark.createDataFrame(rows, "page_id long, url string, host int")
    got = judge_urls(df, [*(site_rule(*s) for s in SITES), phrase_rule("block", "cheap pills")]).collect()
    assert sorted(map(str, ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got))) == sorted(str((i, *_expected(u))) for i, u, _ in rows)


def test_phrases_in_capitals(spark):
    # Made-up addresses.
    df = spark.createDataFrame([(1, "http://b.com/Cheap-Pills"), (2, "http://b.com/x/CHEAP_pills"), (3, "http://b.com/FR/")], "page_id long, url string")
    got = judge_urls(df, [phrase_rule("block", "cheap pills"), site_rule("block", "com", "/fr/")]).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow"}


def test_empty(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [site_rule("allow", "org", "/")]).collect() == []
