"""Reports for operation and search quality against plain Python over the tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lexidex.operators import reports
from tests import brute


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(odd):
    names = ("book_fetches", "catalogue_pages", "selected_books", "search_log", "lexicon_lines")
    return {name: brute.rows(odd, name) for name in names}


@pytest.fixture(scope="module")
def answered(tables):
    """Hits and report of the whole log."""
    return brute.search(tables["search_log"], brute.docs(tables["book_fetches"]),
                        brute.vocabulary(tables["lexicon_lines"]))


def worklist(fetches, pages, selected) -> list[tuple]:
    latest, last_page, tries = brute.latest_fetches(fetches), {}, defaultdict(set)
    for r in fetches:
        tries[r["book_id"]].add((r["fetch_id"], r["fetched_at"]))
    for p in sorted(pages, key=lambda p: p["html"], reverse=True):
        if p["book_id"] not in last_page or p["fetched_at"] >= last_page[p["book_id"]]["fetched_at"]:
            last_page[p["book_id"]] = p
    chosen, found = {r["book_id"] for r in selected}, []
    for book in {*tries, *last_page, *chosen}:
        body = "never_fetched" if book not in tries else "failed"
        if book in latest:
            text = brute.decode(latest[book]["content"])
            body = "invalid_utf8" if text is None else "ok" if text else "empty"
        title = "no_page"
        if book in last_page:
            title = "ok" if brute.title_of(last_page[book]["html"]) else "no_title"
        if (body, title) != ("ok", "ok"):
            last = max((at for _, at in tries[book]), default=None)
            found.append((book, body, title, len({i for i, _ in tries[book]}), last, book in chosen))
    return found


def plain_times(found):
    return sorted(((*r[:4], r[4] and r[4].replace(tzinfo=None), r[5]) for r in found), key=repr)


def test_crawl_worklist_states(spark):
    """Bodies and pages made up for the test, one book for each state."""
    at = datetime(2026, 1, 1)
    fetches = spark.createDataFrame(
        [(1, 1, at, 200, b"text"), (2, 2, at, 404, None), (3, 3, at, 200, b"\xff"), (4, 4, at, 200, b"\xef\xbb\xbf"),
         (5, 5, at, 200, b"\xff"), (5, 6, at, 200, b"later id"), (5, 7, at + timedelta(1), 503, None)],
        "book_id long, fetch_id long, fetched_at timestamp, http_status int, content binary")
    page = '<h1 itemprop="name">A</h1>'
    pages = spark.createDataFrame([(b, at, page) for b in (1, 2, 3, 4)] + [(5, at, "<h2>A</h2>")],
                                  "book_id long, fetched_at timestamp, html string")
    selected = spark.createDataFrame([(6, at), (6, at), (1, at)], "book_id long, selected_at timestamp")
    found = {r[0]: (*r[1:4], r[5]) for r in reports.crawl_worklist(fetches, pages, selected).collect()}
    assert found == {2: ("failed", "ok", 1, False), 3: ("invalid_utf8", "ok", 1, False), 4: ("empty", "ok", 1, False),
                     5: ("ok", "no_title", 3, False), 6: ("never_fetched", "no_page", 0, True)}


def retries(searches: list[tuple], n_hits: dict[str, int]) -> list[tuple]:
    """From (query_id, session_id, submitted_at, term) and the hits of each term."""
    sessions, found = defaultdict(list), defaultdict(list)
    for query_id, session, at, term in searches:
        sessions[session].append((at, query_id, term))
    for session, asked in sessions.items():
        terms = [term for *_, term in sorted(asked)]
        for i, term in enumerate(terms):
            if not n_hits[term]:
                found[term, next((t for t in terms[i:] if t != term), None)].append(session)
    return [(a, b, n_hits.get(b), len(s), len(set(s))) for (a, b), s in found.items()]


def test_retries_in_a_session_longer_than_a_task(spark):
    """One session holds most searches and repeats terms across many slices."""
    rng = random.Random(3)
    terms = [t for t in rng.choices("abcd", k=60) for _ in range(rng.choice((1, 2, 40)))]
    start = datetime(2026, 1, 1)
    searches = [(i, 1 if i % 9 else i, start + timedelta(seconds=i // 3), t) for i, t in enumerate(terms)]
    n_hits = {"a": 0, "b": 2, "c": 0, "d": 1}
    queries = spark.createDataFrame(searches, "query_id long, session_id long, submitted_at timestamp, term string")
    report = spark.createDataFrame([(i, n_hits[t]) for i, *_, t in searches], "query_id long, n_hits long")
    found = reports.search_retries(queries.selectExpr("*", "true as valid"), report)
    assert rows(found) == sorted(retries(searches, n_hits), key=repr)
    assert reports.search_retries(queries.selectExpr("*", "false as valid"), report).collect() == []


def test_book_reach_needs_no_hit_numbers(spark):
    """The first book of a word is the one with the lowest place."""
    queries = spark.createDataFrame([(1, "a", True), (2, "a", True), (3, "bb", True), (4, "c", True), (5, "a", False)],
                                    "query_id long, term string, valid boolean")
    resolved = spark.createDataFrame([("a", "a"), ("bb", "b"), ("c", None)], "query_term string, term string")
    hits = spark.createDataFrame([("a", 7, -0.5), ("a", 8, -0.7), ("b", 7, -0.1), ("z", 9, -1.0)],
                                 "term string, doc_id long, place double")
    books = spark.createDataFrame([(7,), (8,), (9,)], "doc_id long")
    found = sorted(map(tuple, reports.book_reach(books, queries, resolved, hits).collect()))
    assert found == [(7, 3, 1, 2, "a"), (8, 2, 2, 1, "a"), (9, 0, 0, 0, None)]
