"""The bounded search for corrections against the ratio of every pair."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd

from lexidex.operators import spelling
from lexidex.operators.spelling import nearest
from tests import brute


def test_nearest_words_equal_all_pairs_and_skip_hopeless_lengths():
    chosen = random.Random(4)

    def word():
        return "".join(chosen.choice("aaabcdeé𝄞") for _ in range(chosen.randrange(1, 15)))

    words = sorted({word() for _ in range(3000)})
    terms = [word() for _ in range(200)] + ["zzz", "zza", "", "a" * 200]
    for k in (1, 3):
        term, found, ratio, scored = nearest(terms, words, k)
        got = {}
        for t, w, r in zip(term.tolist(), found, ratio.tolist()):
            got.setdefault(t, []).append((w, r))
        assert got == {i: s for i, t in enumerate(terms) if (s := brute.suggest(t, words, k))}
        assert scored < 0.7 * len(terms) * len(words)
    assert nearest(["ab"], ["a"], 3)[1].tolist() == ["a"] and nearest(["ab"], ["c"], 3)[1].tolist() == []


def test_scored_pairs_leave_in_small_frames(monkeypatch):
    """All pairs of two blocks at once would fill the memory of a task."""
    monkeypatch.setattr(spelling, "FRAME_ROWS", 50)
    terms, words = [f"a{i}" for i in range(40)], [f"a{i}b" for i in range(30)]
    frames = list(spelling._score_pairs([pd.DataFrame({"terms": [terms], "words": [words]})]))
    assert max(map(len, frames)) < 50 + len(words)
    pairs = {(r.term, r.candidate) for frame in frames for r in frame.itertuples()}
    assert len(pairs) == sum(map(len, frames)) == len(terms) * len(words)


def test_letter_tables_count_shared_letters():
    words = np.array(["whale", "", "aaa", "naïve", "a😀😀", "lawhea"], dtype=object)
    places = np.unique(spelling._letters(words)[1])
    shared = spelling._letter_table(words, places) @ spelling._letter_table(words, places).T
    assert shared.tolist() == [[(Counter(a) & Counter(b)).total() for b in words] for a in words]
