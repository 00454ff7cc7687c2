"""Cut byte strings against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lexidex.llm import repeated_bytes


def plain_cut(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    """(kept, n_bytes, n_removed, n_spans) by document, from a count of all strings of ``size`` bytes."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[s:s + size] for b in data.values() for s in range(len(b) - size + 1))
    found = {}
    for doc_id, b in data.items():
        gone = [False] * len(b)
        for s in range(len(b) - size + 1):
            if counts[b[s:s + size]] > 1:
                gone[s:s + size] = [True] * size
        spans = sum(x and not before for x, before in zip(gone, [False] + gone))
        found[doc_id] = (bytes(x for x, cut in zip(b, gone) if not cut), len(b), sum(gone), spans)
    return found


def cut(docs, size: int) -> dict[int, tuple]:
    rows = repeated_bytes.cut_repeated_bytes(docs, size).collect()
    return {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, a hot passage in other surroundings, overlapping repeats, odd rows."""
    chosen = random.Random(11)

    def some(n: int) -> str:
        return "".join(chosen.choice("abcdeü ") for _ in range(n))

    hot, other = some(90), some(70)
    texts = {i: some(chosen.randrange(60)) + hot + some(chosen.randrange(60)) for i in range(40)}
    texts |= {i: some(30) + hot[i % 30:] + other[:i] + some(9) for i in range(40, 60)}
    texts |= {60 + i: texts[3] for i in range(5)}
    texts |= {70: "x" * 500, 71: "xy" * 30, 72: None, 73: "", 74: hot, 75: hot[:33], 76: some(40_000), 77: some(200), -1: other}
    return texts


@pytest.mark.parametrize("size", [20, 33])
def test_cuts_equal_a_count_of_all_strings(spark, texts, size):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    assert cut(docs, size) == plain_cut(texts, size)


def test_small_parts_give_the_same_cuts(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "_GROUP", 300)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    assert cut(docs, 20) == plain_cut(texts, 20)
    segments = [[np.array(x, k) for x, k in zip(part, (np.uint64, np.uint64, np.int64, np.int32, np.int32))]
                for part in (([5, 5, 6], [1, 2, 1], [1, 2, 3], [0, 0, 0], [4, 4, 4]), ([6, 7], [1, 1], [4, 4], [9, 0], [9, 9]))]
    kinds = Counter(repeated_bytes._settled(segments)["kind"].tolist())
    assert kinds == {repeated_bytes._ALONE: 1, repeated_bytes._SEVERAL: 1, repeated_bytes._SORT: 2,
                     repeated_bytes._COPIED: 1, repeated_bytes._REPEATS: 1}


def test_repeated_rows_and_clashing_columns(spark):
    once, shared = "abcdefghijklmnopqrstuvwxyz", "0123456789" * 3
    rows = [(1, once, 7), (1, once, 7), (2, "a" + shared, 7), (3, shared + "b", 7), (None, shared, 7), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_bytes int").repartition(3)
    found = repeated_bytes.cut_repeated_bytes(docs, 25)
    assert found.columns == ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found.collect())
    assert kept == [(0, ""), (0, shared), (1, once), (1, once), (2, "a"), (3, "b")]
    assert repeated_bytes.cut_repeated_bytes(docs.where("false")).collect() == []


def test_stretches_join_what_they_cover():
    places = [(1, 0, 9), (1, 2, 3), (1, 14, 14), (1, 20, 21), (2, 0, 1), (2, 0, 0)]
    docs, starts, lasts = (np.array(x, k) for x, k in zip(zip(*places[::-1]), (np.int64, np.int32, np.int32)))
    joined = list(zip(*(x.tolist() for x in repeated_bytes._stretches(docs, starts, lasts, 5))))
    assert joined == [(1, 0, 14), (1, 20, 21), (2, 0, 1)]


def test_groups_agree_in_every_digit():
    chosen = np.random.default_rng(2)
    digits = chosen.integers(0, 12, (3, 500)).astype(np.uint64)
    rows, new = repeated_bytes.equal_groups(*digits)
    counts = Counter(map(tuple, digits.T.tolist()))
    assert sorted(rows.tolist()) == [i for i, d in enumerate(digits.T.tolist()) if counts[tuple(d)] > 1]
    assert new.sum() == sum(n > 1 for n in counts.values())
