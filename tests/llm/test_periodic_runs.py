"""Periodic runs against a word-by-word search for every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lexidex.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, trying each period from the smallest."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) + 1):
            if at < len(words) and (at - period < start or words[at] == words[at - period]):
                continue
            if at - start >= max(6, 4 * period):
                found.setdefault((start, at - start), period)
            start = max(start, at - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_the_plain_search():
    chosen = random.Random(1)
    texts = [[chosen.randrange(kinds) for _ in range(chosen.randrange(60))] for kinds in (1, 2, 3) for _ in range(150)]
    for _ in range(100):  # made periodic, with another end
        root = [chosen.randrange(4) for _ in range(chosen.randrange(1, 12))]
        texts.append([9] * chosen.randrange(3) + root * chosen.randrange(3, 9) + root[:3] + [8])
    codes = np.array([w for t in texts for w in t], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    offsets = np.cumsum([0] + [len(t) for t in texts])
    found = [[] for _ in texts]
    for period, start, end in zip(*map(np.ndarray.tolist, periodic_runs.find_runs(codes, owner))):
        found[owner[start]].append((start - int(offsets[owner[start]]), end - start, period))
    assert [sorted(f) for f in found] == [plain_runs(t) for t in texts]
    with pytest.raises(ValueError):
        periodic_runs.find_runs(codes, owner, min_repeats=3)


def test_texts_keep_one_period(spark):
    rows = [(1, "a  b\nend", 5), (2, "x\ta b\n" + "a b\n" * 9 + "end", 5), (2, "x\ta b\n" + "a b\n" * 9 + "end", 5),
            (3, None, 5), (4, "", 5), (5, " \n", 5), (6, "no " * 5, 5), (None, "no " * 6, None), (7, "ü. " * 70_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(((r["doc_id"] or 0, r["text"], [tuple(x) for x in r["runs"]])
                    for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, "a  b\nend", []), (2, "x\ta b\nend", [(1, 20, 2)]), (2, "x\ta b\nend", [(1, 20, 2)]), (3, None, []),
        (4, "", []), (5, " \n", []), (6, "no " * 5, []), (0, "no ", [(0, 6, 1)]), (7, "ü. ", [(0, 70_000, 1)])], key=str)
    assert periodic_runs.collapse_runs(docs.where("false")).collect() == []


def test_report_names_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "a " * 7 + "b " * 8 + "c " * 8), (2, None)], "doc_id long, text string")
    first, none = sorted(periodic_runs.run_report(docs).collect())
    assert first[1:6] == (3, 7, 8, 1, 8000)
    assert none[1:6] == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of nothing
    assert none[6:] == (empty, empty)
    assert periodic_runs.run_report(docs.where("false")).collect() == []
