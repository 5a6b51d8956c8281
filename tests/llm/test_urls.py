import random
import re

import pytest

from labelwatch.llm import urls
from labelwatch.llm.urls import SPAM_SITES, judge_urls

RULES = "pattern string, verdict string, rank int"


def fits(pattern: str, place: str) -> bool:
    """Try the pattern at the beginning of the host and after each of its dots."""
    host = place.partition("/")[0]
    starts = [0] + [at + 1 for at, c in enumerate(host) if c == "."]
    expression = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.S)
    return any(expression.match(place, at) for at in starts)


def expected(url: str | None, rules: list[tuple]) -> tuple:
    """Try every rule on the address."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    found = max(((rank, len(p), verdict, p) for p, verdict, rank in rules if p and fits(p, host + path)), default=None)
    return host, path, found and found[3], found and found[0], found[2] if found else "allow"


@pytest.mark.parametrize("seed,small", [(0, urls.SMALL_RULES), (1, urls.SMALL_RULES), (2, 0)])
def test_matches_trying_every_rule(spark, monkeypatch, seed, small):
    monkeypatch.setattr(urls, "SMALL_RULES", small)
    r = random.Random(seed)
    names = ["shop", "ads", "ads-x", "my-casino", "news", "é", "a1"]
    ends = ["com", "org", "co.uk", "org:80"]
    steps = ["en", "de", "1", "12", "Ads", "", "casino.html", "a b"]
    host = lambda: ".".join(r.choices(names, k=r.randrange(3)) + [r.choice(ends)])
    path = lambda: "/" + "/".join(r.choices(steps, k=r.randrange(4)))
    pages = [r.choice(["http://", "HTTPS://", "", "ftp://x://"]) + r.choice([str, str.upper])(host()) + path() + r.choice(["", "?q=/org/", "#a?b"]) for _ in range(300)]
    pages += [None, "", "://", "no address", "http://org", "http://org/", "http:///org/", "http://a\nb.org/x"] + ["http://hot.org/en"] * 100
    rules = [(host() + path(), r.choice(["allow", "block"]), r.randrange(2)) for _ in range(60)]
    rules += [(p, "block", 0) for p in SPAM_SITES] + [("*", "block", -1), ("*.html", "allow", 0), ("", "block", 9), ("[a.(", "block", 9), ("org/", "allow", 0), ("org/", "allow", 0)]
    table = spark.createDataFrame([(n, u, "x") for n, u in enumerate(pages)], "id long, url string, host string").repartition(4)
    got = judge_urls(table, spark.createDataFrame(rules + [(None, "block", 9)], RULES))
    assert got.columns == ["id", "url", "host", "path", "rule", "rank", "verdict"]
    assert {row.id: tuple(row[2:]) for row in got.collect()} == {n: expected(u, rules) for n, u in enumerate(pages)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "id long, url string")
    rules = spark.createDataFrame([], RULES)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [row.verdict for row in judge_urls(pages, rules, default="block").collect()] == ["block"]
