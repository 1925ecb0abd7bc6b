"""Rules decide by their length, and templates by what rules say about their host's other paths."""

import re

from corpora import frame
from profitlens.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string"
ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
URLS = [None, "", "no-scheme.org/x", "http://A.Example.ORG/es/1?x=/fr/#y", "https://example.org/en/12", "http://org/",
        "http://org", "ftp://x.com/de/1", "http://x.com/fr/1/", "http://notexample.org/es/", "http://x.com?a=/de/",
        "http://x.com/de", "https://É.com/DE/1", "http://a.net/://b.org/", "http://a.net/a/b/c/d/e/f/g"]


def rule_of(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in ALLOW + BLOCK if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    got = {r["page_id"]: r for r in judge_urls(frame(spark, list(enumerate(URLS)), SCHEMA), ALLOW, BLOCK).collect()}
    for i, url in enumerate(URLS):
        host, path, rule = rule_of(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        if rule:
            assert got[i]["verdict"] == ("allow" if rule in ALLOW else "block")
        else:
            assert got[i]["verdict"] in ("allow", "block")


def test_rejects_templates_that_are_mostly_blocked(spark):
    urls = [f"http://x.net/bad/{i}" for i in range(60)] + [f"http://x.net/good/{i}" for i in range(60)]
    urls += [f"http://y.net/page/{i}" for i in range(60)]
    rules = [f"x.net/bad/{i}" for i in range(1, 6)]
    got = judge_urls(frame(spark, list(enumerate(urls)), SCHEMA), ["x.net/good/1", "y.net/"], rules).collect()
    blocked = {r["url"] for r in got if r["verdict"] == "block"}
    assert blocked == set(urls[:60])


def test_odd_tables(spark):
    assert judge_urls(frame(spark, [], SCHEMA), ALLOW, BLOCK).count() == 0
    clash = frame(spark, [("http://a.org/", 1, "x"), ("http://a.org/", 1, "x")], "url string, host int, rule string")
    assert [r["verdict"] for r in judge_urls(clash, ALLOW, BLOCK).collect()] == ["allow", "allow"]


def test_merges_branches_below_the_first_segment(spark):
    urls = [f"http://s.net/{path}/sale/{i}" for path in ("shop/red", "shop/blue", "info/red") for i in range(60)]
    docs = frame(spark, list(enumerate(urls)), SCHEMA)
    got = judge_urls(docs, ["s.net/info/"], ["s.net/shop/red/"]).collect()
    assert {r["url"] for r in got if r["verdict"] == "block"} == set(urls[:120])
