"""Verdicts on urls against plain loops over rules and links."""

from __future__ import annotations

import re

import pytest

from cinelake.llm.url_filters import PASSED_ON, RULES, STEPS, host_distrust, judge_urls, page_links

PAGES = "page_id long, url string, html string, host string"


def parts(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    return "".join(c.lower() if c.isascii() else c for c in host), path


def rule_of(host, path):
    fitting = [(len(rule), rule, verdict) for verdict, rule in RULES
               if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return max(fitting)[1:] if fitting else (None, None)


def test_rules_and_odd_urls(spark):
    urls = ["http://a.net/x", "http://a.net", "https://EXAMPLE.net/en/1?q=/de/", "http://b.example.net/en", "net",
            "http://net/", "http://badexample.com/de/", "http://www.Example.com/de/#x", "http://x.org/fr/a b\nc", None,
            "", "://", "http://", "x?u=http://a.net/y", "http://ÄÉ.org/fr/", "http://u@a.net:80/", "http:///de/",
            "a\nb://k.net/", "http://x.org/fr?/", "http://a.net/x"]
    rows = [(i, u, None, "clash") for i, u in enumerate(urls)]
    for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect():
        host, path = parts(urls[r.page_id])
        rule, verdict = rule_of(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_links_of_pages(spark):
    html = """<a href="http://b.org/x">1</a><A HREF = '//C.org'>2</a><a href=/own>3</a><a href=https://d.org>4</a>"""
    df = spark.createDataFrame([(1, "http://a.org", html, ""), (2, None, None, ""), (3, "x", "", "")], PAGES)
    assert [tuple(r) for r in page_links(df).collect()] == [
        ("http://a.org", "http://b.org/x"), ("http://a.org", "http://C.org"), ("http://a.org", "https://d.org")]


def test_distrust_equals_plain_propagation(spark):
    hosts = {"good": (3, 0), "bad": (0, 2), "mixed": (1, 1)}
    pairs = [("good", "p"), ("good", "q"), ("p", "r"), ("s", "bad"), ("q", "bad"), ("t", "s"), ("r", "mixed"),
             ("mixed", "good"), ("good", "p"), ("t", "t"), ("far", "away")]
    links = spark.createDataFrame([(f"http://{a}/1", f"http://{b}/2") for a, b in pairs], "url string, target_url string")
    edges = {p for p in pairs if p[0] != p[1]}
    reached = []
    for kind, ways in enumerate((edges, {(b, a) for a, b in edges})):
        total = sum(h[kind] for h in hosts.values())
        seed = {h: (1 - PASSED_ON) * n[kind] / total for h, n in hosts.items()}
        score = dict(seed)
        for _ in range(STEPS):
            new = dict(seed)
            for a, b in ways:
                new[b] = new.get(b, 0) + PASSED_ON * score.get(a, 0) / sum(a == x for x, _ in ways)
            score = new
        reached.append(score)
    found = {r.host: r.distrust for r in host_distrust(
        spark.createDataFrame([(h, *n) for h, n in hosts.items()], "host string, allowed long, blocked long"),
        links).collect()}
    shares = {h: reached[1].get(h, 0) / (reached[0].get(h, 0) + reached[1].get(h, 0))
              for h in reached[0].keys() | reached[1].keys() if reached[0].get(h, 0) + reached[1].get(h, 0)}
    assert found == pytest.approx(shares)
    assert found["s"] == 1 and "far" not in found


def test_verdicts_follow_links(spark):
    rows = [(1, "http://x.org/fr/", '<a href="http://friend.com/">', ""), (2, "http://y.net/", "", ""),
            (3, "http://fan.com/", "<a href='http://y.net/'>", ""), (4, "http://friend.com/", "", ""),
            (5, "http://alone.com/", None, "")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], PAGES)).collect() == []
