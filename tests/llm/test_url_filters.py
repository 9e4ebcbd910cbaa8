"""Verdicts are checked against a plain search through the rules."""

from __future__ import annotations

import random

import pytest

from keelson.llm.url_filters import filter_cascade, judge_urls

BLOCKED, ALLOWED = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def judged(url):
    rest = (url or "").partition("://")[2]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0] if rest[end:end + 1] == "/" else ""
    fitting = [r for r in BLOCKED + ALLOWED if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, "block" if rule in BLOCKED else "allow"


def test_same_verdicts_as_trying_every_rule(spark):
    rng = random.Random(2)
    urls = [None, "", "no scheme", "http://", "http:///path", "http://net", "http://net/", "HTTP://A.Example.COM/de/x?y#z", "http://x.org?/fr/",
            "http://x.org#/fr/", "http://x.org/fr/#/", "a://b://net/", "http://notexample.com/de/", "http://ÄÖ.net/ü", "http://line.net/a\nb", "http://.net/"]
    urls += [f"https://{rng.choice(['', 'www.', 'a.b.'])}example.{rng.choice(['net', 'com', 'org'])}/{rng.choice(['en', 'de', 'fr', 'EN'])}{rng.choice(['', '/', '/1'])}"
             for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, BLOCKED, ALLOWED).collect()}
    assert found == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), BLOCKED, ALLOWED).collect() == []


def test_cascade_is_exact_for_all_known_keys(spark):
    listed = {f"key{i}" for i in range(0, 6000, 7)}
    universe = spark.range(6000).selectExpr("concat('key', id) as key")
    is_listed = filter_cascade(universe, sorted(listed))
    assert {r.key for r in universe.where(is_listed(universe["key"])).collect()} == listed


def test_lists_beyond_the_bound_are_refused(spark):
    with pytest.raises(ValueError, match="split the lists"):
        filter_cascade(spark.range(1000).selectExpr("cast(id as string) as key"), [str(i) for i in range(500)], max_bits=256)
