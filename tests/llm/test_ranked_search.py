"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from lexidex.llm import ranked_search

TERM = re.compile("[0-9A-Za-z\u0080-\U0010FFFF]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def all_scores(docs: list[tuple], wanted: set[str]) -> list[tuple[int, int]]:
    """(score, doc_id) of every document that scores, best first."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for doc_id, held in counts:
        score = 0
        for t in wanted & set(held):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            m = 100 - 90 + 90 * held.total() * n_docs // n_words
            score += weight * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m))
        if score > 0 and doc_id is not None:
            found.append((score, doc_id))
    return sorted(found, key=lambda x: (-x[0], x[1]))


def test_best_documents_equal_all_scores(spark):
    chosen = random.Random(3)
    common = ["the", "OF", "And", "Ünï", "x9"] + [f"w{i}" for i in range(60)]
    docs = [(i, "".join(chosen.choice(common[:5 + i % 60]) + chosen.choice([" ", "\n", "_", "'", "\x00"])
                        for _ in range(chosen.randrange(1, 80)))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 930)]  # ties
    docs += [(930, None), (931, ""), (932, "?! _"), (None, "w1 w2 w3"), (933, "w5 " * 30_000), (-4, docs[7][1])]
    items = [(i, " ".join(chosen.sample(common, 6))) for i in range(40)]
    items += [(40, docs[7][1]), (41, None), (42, "..."), (43, "absent"), (None, "w1"), (44, "W7"), (44, "w8"), (45, "w5")]
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    expected = [(item, rank, doc_id, score) for item, some in wanted.items()
                for rank, (score, doc_id) in enumerate(all_scores(docs, some)[:10], 1)]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, doc_id string")
    assert sorted(map(tuple, ranked_search.best_documents(docs, items).collect())) == sorted(expected)
    assert ranked_search.best_documents(docs.where("false"), items).collect() == []
    assert ranked_search.best_documents(docs, items.where("false")).collect() == []


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 11} c{i % 3}") for i in range(200)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i % 7} c{i % 3} d") for i in range(30)], "item_id long, text string")
    whole = sorted(ranked_search.best_documents(docs, items, 4).collect())
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)
    assert sorted(ranked_search.best_documents(docs, items, 4).collect()) == whole and len(whole) == 120


def test_reading_ends_before_the_lists_do():
    """Five documents stand far above 100,000 others, so most rows stay unread."""
    size = 100_000
    impacts = np.tile(np.arange(size)[:, None] + 1, (1, 2))
    impacts[:5] += 10 * size
    lists = ranked_search.ImpactLists(np.full(size, 2), np.tile([0, 1], size), impacts.ravel(), 2)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.read += len(key)
            return super().__getitem__(key)

    lists.sorted_docs = lists.sorted_docs.view(Counted)
    nothing = np.empty(0, np.int64)
    scores, ids = lists.best(np.array([0, 1]), 5, np.arange(size), (nothing, nothing))
    assert ids.tolist() == [4, 3, 2, 1, 0] and scores[0] == 2 * (10 * size + 5)
    assert Counted.read < 100
