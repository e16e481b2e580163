import random

import numpy as np
import pytest

from cohortmart.llm.url_filter import build_filter, judge_urls, may_contain

#: Made-up rules; some are parts of others, one is listed twice, some lack a field.
RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/e", "block"), ("b.a.net", "", "allow"), ("org", "/x?", "block"),
         ("a.net", "/en/", "block"), ("é.org", "/É", "block"), ("", "/", "block"), ("com", None, "block"), (None, "/", "block"), ("com", "/", None)]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    stop = min([i for i in (rest.find(c, end) for c in "?#") if i >= 0], default=len(rest))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:stop]


def expected(url):
    host, path = split(url)
    fits = [(len(h + p), len(h), h + p) for h, p, v in RULES if h and p is not None and v and f".{host}".endswith(f".{h}") and path.startswith(p)]
    rule = max(fits)[2] if fits else None
    return host, path, rule, min((v for h, p, v in RULES if v and p is not None and h and h + p == rule), default="allow")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_match_a_search_through_all_rules(spark, rules):
    rng = random.Random(3)
    part = lambda choices, n: "".join(rng.choices(choices, k=rng.randrange(n)))
    urls = ["http" + rng.choice(["://", "s://", ":/"]) + part(["a.", "b.", "B.A.", "xa."], 4) + rng.choice(["net", "org", "NET", "a.net", "é.org", ""])
            + part(["/en/", "/e", "/", "x?", "#", "?", "/É", "\n", "://"], 5) for _ in range(600)]
    urls += [None, "", "://", "http://" + "a." * 3000 + "net/" + "e" * 9000, urls[0], urls[0]]
    got = judge_urls(spark.createDataFrame([(u, i, "mine") for i, u in enumerate(urls)], "url string, rule long, key string").withColumnRenamed("rule", "n"), rules)
    assert {r.n: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: expected(u) for i, u in enumerate(urls)}
    assert {r.key for r in got.collect()} == {"mine"}


def test_filter_holds_all_its_keys_and_few_others(spark):
    blocks = build_filter(spark.range(20_000).selectExpr("concat('site', id, '.org/é') AS key"))
    assert may_contain(blocks, [f"site{i}.org/é" for i in range(20_000)]).all()
    assert may_contain(blocks, [f"other{i}.org/" for i in range(20_000)]).mean() < 0.02
    assert not may_contain(np.zeros((1, 8), np.uint64), ["a"]).any()


def test_empty_tables(spark, rules):
    urls = spark.createDataFrame([("http://a.net/en/",)], "url string")
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert judge_urls(urls, rules.limit(0)).first()[1:] == ("a.net", "/en/", None, "allow")
