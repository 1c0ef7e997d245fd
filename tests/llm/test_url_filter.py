"""URL rules against a plain reading of them, and the model on held-out URLs."""

from __future__ import annotations

import math
import random
from collections import Counter

from clickloom.llm.url_filter import MARKS, SMOOTHING, SYMBOLS, _learn, _score, judge_urls

# Made-up sites and rules.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))


def plain(url: str | None) -> tuple:
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(rule), rule, verdict) for rule, verdict in RULES
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_rules(spark):
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en/17?x=/es/", "http://example.org/en/2#a/b",
            "http://notexample.org/es/", "http://org", "http://com/de/", "x://y.com/fr/a://b.org/", "org/", "",
            None, "://", "http://a.com?u=/de/", "http://a.com#/de/", "http://b.net/\n?", "HTTP://ÉCOLE.COM/fr/é"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, RULES).orderBy("page_id").collect()
    for url, row in zip(urls, rows):
        host, path, rule, verdict = plain(url)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_the_model_tells_unseen_hosts_apart(spark):
    draw = random.Random(1)
    def word(letters):
        return "".join(draw.choice(letters) for _ in range(6))
    good = [(True, f"http://{word('abcde')}-garden.{zone}/{word('abcde')}") for zone in ("org", "net") for _ in range(300)]
    bad = [(False, f"http://{word('vwxyz')}-casino.{zone}/{word('vwxyz')}") for zone in ("biz", "net") for _ in range(300)]
    pages = spark.createDataFrame(good + bad, "good boolean, url string")
    rows = judge_urls(pages, [("org/", "allow"), ("biz/", "block")]).where("rule is null").collect()
    assert len(rows) == 600
    assert sum((r.verdict == "allow") == r.good for r in rows) > 590


def spelled(url: str) -> str:
    """The URL in the model's alphabet: uppercase marks stand for shared symbols."""
    known = "abcdefghijklmnopqrstuvwxyz0123456789" + MARKS
    return "".join(c.lower() if c.isascii() and c.lower() in known else "A" if c.isascii() else "U" * len(c.encode())
                   for c in url)


def plain_counts(examples: list) -> tuple[dict, dict]:
    """How often each text of one to four characters, and each context, was seen."""
    seen = {label: Counter() for label in (True, False)}
    contexts = {label: Counter() for label in (True, False)}
    for text, label in examples:
        text = "^^^" + spelled(text)
        for i in range(3, len(text)):
            for order in range(4):
                seen[label][text[i - order:i + 1]] += 1
                contexts[label][order, text[i - order:i]] += 1
    return seen, contexts


def plain_score(seen: dict, contexts: dict, url: str) -> float:
    """Mixes the orders one by one."""
    text, total = "^^^" + spelled(url), 0.0
    for i in range(3, len(text)):
        chance = {True: 1 / SYMBOLS, False: 1 / SYMBOLS}
        for order in range(4):
            for label in chance:
                chance[label] = ((seen[label][text[i - order:i + 1]] + SMOOTHING * chance[label])
                                 / (contexts[label][order, text[i - order:i]] + SMOOTHING))
        total += math.log(chance[True] / chance[False])
    return total / max(len(text) - 3, 1)


def test_scores_equal_plain_counts_on_varied_urls(spark):
    draw = random.Random(3)
    letters = "abcXYZ019/.-_?=&%:#~+ é漢\n"
    examples = [("http://" + "".join(draw.choices(letters, k=draw.randrange(60))), draw.random() < 0.4)
                for _ in range(3000)]
    ratios = _learn(spark.createDataFrame(examples, "url string, accepted boolean").repartition(5))
    asked = ["", None, "h", "http://new.example/é?", *(url for url, _ in examples[:60])]
    rows = _score(spark.createDataFrame([(u,) for u in asked], "url string"), ratios).collect()
    assert [r.url for r in rows] == asked
    counts = plain_counts(examples)
    for row in rows:
        assert abs(row.score - plain_score(*counts, row.url or "")) < 1e-5


def test_empty_tables_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, []).first().verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).count() == 0
