import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quanta.llm.urls import grams, judge_urls, log_ratios, score_limit

RULES = [("block", "net/"), ("allow", "good.net/en/"), ("allow", "org/")]
SCHEMA = "page_id long, url string, host string, key string"


def test_rules_fit_hosts_subdomains_and_paths(spark):
    cases = {"http://A.Good.NET/en/1?x=/": ("a.good.net", "/en/1", "good.net/en/", "allow"),
             "https://good.net/EN/": ("good.net", "/EN/", "net/", "block"), "http://x.org": ("x.org", "", None, "allow"),
             "http://x.org/?a": ("x.org", "/", "org/", "allow"), "http://notgood.net/en/#b/c": ("notgood.net", "/en/", "net/", "block"),
             "good.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "ftp://borg/a": ("borg", "/a", None, "allow"),
             "a://net/b://c": ("net", "/b://c", "net/", "block")}
    rows = [(i, url, "clash", "clash") for i, url in enumerate(cases)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), [r for r in RULES if r[0] == "allow"] + RULES[:1])
    found = {r["page_id"]: tuple(r)[1:4] for r in got.collect()}
    assert found == {i: want[:3] for i, want in enumerate(cases.values())}
    only_blocked = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES[:1]).collect()
    assert {r["verdict"] for r in only_blocked if r["rule"] is None} == {"allow"}


def plain_ratio(texts, order):
    """The same model with a dictionary for each kind, asked for one character at a time."""
    seen = {kind: defaultdict(Counter) for kind in texts}
    for kind, urls in texts.items():
        for url in urls:
            padded = "\x02" * order + url
            for i in range(order, len(padded)):
                for length in range(order + 1):
                    seen[kind][padded[i - length:i]][padded[i]] += 1

    def likelihood(kind, context, char):
        shorter = likelihood(kind, context[1:], char) if context else 1 / 256
        after = seen[kind].get(context)
        return (after[char] + len(after) * shorter) / (sum(after.values()) + len(after)) if after else shorter

    return lambda gram: math.log(likelihood("allow", gram[:-1], gram[-1]) / likelihood("block", gram[:-1], gram[-1]))


def test_ratios_equal_a_plain_model(spark):
    texts = {"allow": ["news.org/en/a", "news.org/en/b", "é.org/"], "block": ["spam.net/buy", "spam.net/buy/now"]}
    rows = [("x://" + u, int(k == "allow"), int(k == "block")) for k, urls in texts.items() for u in urls] + [("x://new.com/", 0, 0)]
    split = grams(spark.createDataFrame(rows, "url string, allow int, block int"), 3)
    counts = split.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    want = plain_ratio(texts, 3)
    got = log_ratios(counts, 3).collect()
    assert len(got) == counts.count()
    for r in got:
        assert r["ratio"] == pytest.approx(want(r["gram"]))


def test_limit_separates_the_kinds(spark):
    scores = [(x / 10, "block") for x in range(-20, 1)] + [(x / 10, "allow") for x in range(5, 30)]
    assert 0.0 < score_limit(spark.createDataFrame(scores, "score double, verdict string")) < 0.5
    assert score_limit(spark.createDataFrame(scores[:3], "score double, verdict string")) == 0.0


def test_addresses_without_a_rule_follow_their_characters(spark):
    """Made-up shops and encyclopedias; the held-out ones lie on a domain without a rule."""
    rng = random.Random(5)
    kinds = {"shop": ["buy", "cheap", "sale", "deal"], "wiki": ["history", "science", "article", "people"]}
    rows, truth = [], {}
    for i in range(1200):
        kind = rng.choice(list(kinds))
        domain = "com" if i % 3 == 0 else {"shop": "net", "wiki": "org"}[kind]
        rows.append((i, f"https://site{rng.randrange(50)}.{domain}/{rng.choice(kinds[kind])}/{rng.randrange(999)}", None, None))
        truth[i] = "block" if kind == "shop" else "allow"
    rows += [(5000, "http://site.com/" + "cheap/" * 20_000, None, None), (5001, rows[0][1], None, None)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert len(got) == len(rows) and got[5000]["verdict"] == "block" and got[5001]["score"] == got[0]["score"]
    assert sum(got[i]["verdict"] == truth[i] for i in range(0, 1200, 3)) > 0.97 * 400


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
