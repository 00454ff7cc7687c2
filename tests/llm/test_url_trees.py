"""The trees that judge URLs, on labelled URLs that they have not seen."""

from __future__ import annotations

import random

from lexidex.llm import url_filter


def labelled_urls(seed: int, n: int) -> list[tuple[str, str]]:
    """Made-up URLs, each with a domain of its own. The blocked ones have many digits and parameters."""
    rng, found = random.Random(seed), []
    for _ in range(n):
        word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9)))
        bad = rng.random() < 0.5
        path = f"{rng.randint(10 ** 7, 10 ** 9)}?a={rng.randint(100, 999)}&b={word()}" if bad else f"{word()}/{word()}"
        found.append((f"https://www.{word()}{rng.randint(0, 9)}.{rng.choice(('org', 'com'))}/{path}", "block" if bad else "allow"))
    return found


def test_unseen_urls_of_unseen_hosts(spark):
    """A rate that held a URL's own label would be all that the trees look at here."""
    known = spark.createDataFrame(labelled_urls(1, 800), "url string, verdict string")
    unseen = dict(labelled_urls(2, 300))
    urls = spark.createDataFrame([(u,) for u in unseen], "url string")
    found = {r["url"]: r["verdict"] for r in url_filter.judge(urls, [], known).collect()}
    assert found.keys() == unseen.keys()
    assert sum(found[u] == v for u, v in unseen.items()) >= 0.95 * len(unseen)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "url string")
    rules = [url_filter.Rule("block", "net", "/")]
    assert url_filter.judge(none, rules).isEmpty()
    known = spark.createDataFrame(labelled_urls(1, 1), "url string, verdict string")
    assert url_filter.judge(none, rules, known).isEmpty()
    unlabelled = spark.createDataFrame([("http://a.org/x",)], "url string")
    assert [r["verdict"] for r in url_filter.judge(unlabelled, rules).collect()] == ["allow"]
