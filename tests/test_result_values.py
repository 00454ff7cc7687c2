"""Whole results of jobs compared with plain Python on a table with nulls and repeated rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timezone

import pytest
from lexidex.operators import spelling

from . import brute


@pytest.fixture(scope="module")
def raw(odd):
    return {name: brute.rows(odd, name) for name in
            ("book_fetches", "catalogue_pages", "search_log", "lexicon_lines", "legacy_index_lines",
             "term_patterns", "word_senses", "synset_lemmas")}


@pytest.fixture(scope="module")
def corpus(raw):
    return brute.docs(raw["book_fetches"])


@pytest.fixture(scope="module")
def vocab(raw):
    return brute.vocabulary(raw["lexicon_lines"])


@pytest.fixture(scope="module")
def postings(corpus, vocab):
    return brute.postings(corpus, vocab)


@pytest.fixture(scope="module")
def asked(raw):
    """query_id to (log row, term) of the valid searches."""
    found = {q: (r, brute.normalized(r["query"])) for q, r in brute.searches(raw["search_log"]).items()}
    return {q: (r, t) for q, (r, t) in found.items() if t is not None and 1 <= len(t) <= 200}


@pytest.fixture(scope="module")
def answered(raw, corpus, vocab):
    return brute.search(raw["search_log"], corpus, vocab)


def same(df, expected) -> None:
    """Equal rows, doubles to nine digits."""
    def plain(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value
    expected = list(expected)
    assert expected
    assert sorted((plain(r) for r in df.collect()), key=repr) == sorted((plain(r) for r in expected), key=repr)


def micros(at) -> int:
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return round(at.timestamp() * 1e6)


def test_speller_check(spark):
    """Made-up words; "tall" and "tell" lose a letter to the same string, "on" and "no" are swaps."""
    words = ["tall", "tell", "tale", "on", "no", "a", "noon", "late", "\U0001F600bc", "letter"]
    tests = set()
    for w in words:
        tests |= {("lost", w, w[:i] + w[i + 1:]) for i in range(len(w)) if len(w) > 1}
        tests |= {("swapped", w, w[:i] + w[i + 1] + w[i] + w[i + 2:]) for i in range(len(w) - 1)}
    counts = defaultdict(lambda: [0, 0, 0])
    for kind, word, wrong in tests:
        if wrong not in words:
            best = [w for w, _ in brute.suggest(wrong, sorted(words))]
            row = counts[kind, len(word)]
            row[0] += 1
            row[1] += best[:1] == [word]
            row[2] += word in best
    vocab = spark.createDataFrame([(w,) for w in words], "term string")
    same(spelling.speller_check(vocab), [(*key, *row) for key, row in counts.items()])
    assert spelling.speller_check(vocab.limit(0)).collect() == []
