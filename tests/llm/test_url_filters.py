"""Url verdicts against a plain scan of all rules."""

import itertools
import re

from shipflow.llm.bloom import build_cascade
from shipflow.llm.url_filters import PAGE_RULES, judge_urls, rules

URLS = [None, "", "no scheme", "http://", "://", "HTTP://Example.ORG/en/1", "https://a.example.org/en/12?x=/es/", "http://example.org/es/",
        "http://notexample.org/es/", "http://org/x", "http://org", "http://x.com/fr/#a", "http://x.com/fr", "http://com/de/",
        "http://x.com:80/de/", "http://a/b://c.org/", "http://x.org?/es/", "http://u\n.org/es/a\nb"]


def judged(url, listed):
    """Host, path, rule and verdict by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in listed if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(spark, urls, listed, **options):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, keys string")
    got = judge_urls(pages, rules(spark, listed), **options).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (i, *judged(u, listed)) for i, u in enumerate(urls)]


def test_odd_urls(spark):
    check(spark, URLS + URLS[:3], PAGE_RULES)


def test_long_list_in_several_passes(spark):
    hosts = [f"h{i}.example.net" for i in range(60)]
    listed = [("block" if i % 3 else "allow", h, "/") for i, h in enumerate(hosts)]
    check(spark, [f"http://www.{h}/a" for h in hosts] + ["http://h60.example.net/"], listed, max_filter_bytes=32)


def test_no_pages(spark):
    check(spark, [], PAGE_RULES)


def test_cascade_is_exact_with_overfull_filters(spark):
    """Sixteen bytes a level let many other keys through, which later levels take back."""
    key = lambda names: spark.createDataFrame([(n,) for n in names], "key string")
    names = ["".join(p) for p in itertools.product("abcdefgh", repeat=3)]
    listed, universe = names[::2], key(names)
    cascade = build_cascade(key(listed), universe, len(names), 128)
    assert len(cascade.levels) > 1
    assert sorted(r.key for r in universe.filter(cascade.contains(universe["key"])).collect()) == sorted(listed)
