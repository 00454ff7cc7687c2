"""Stretches of text that repeat one period over and over, found and shortened.

A run is a stretch of words in which words ``q`` apart are always equal, for the smallest
such ``q``, and that no neighbouring word extends. It counts when it holds at least
``min_repeats`` periods and ``min_length`` words. Stuck generators, padded tables and
copied menus leave such runs.

The runs come from a dictionary of basic factors: every stretch of 1, 2, 4, 8, ... words has
a number, equal for equal stretches of one text. At each length, an occurrence whose next
two successors lie at equal distances and within twice that length proposes the distance as a
period. Proposals of one period that share a whole period are parts of one run; joined over
all lengths they extend to the full run, once. A stretch that occurs only once in its text
can't begin a longer repeated one and is left out from then on, so ordinary prose
costs a few sorts.

Texts are handled where they lie: nothing is shuffled, and memory is bounded by one slice of
rows or one text, whichever is longer.

Defined cases: a null text has no runs and stays null; an empty one stays empty; rows that
share a ``doc_id`` are judged separately; an empty table gives an empty result; other columns
pass through, but for one that is called ``runs``, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexidex.llm.arrays import coded, row_slices, words

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_WORD_AND_GAP = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _joined(period: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Stretches of equal period that share at least one whole period, joined."""
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    shift = period * (2 * n + 1)  # sets the periods apart
    reached = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reached[:-1] - period[1:]])[:len(order)])
    return period[first], start[first], np.maximum.reduceat(end, first) if len(first) else end


def find_runs(codes: np.ndarray, text: np.ndarray, min_repeats: int = 4,
              min_length: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, start and end of every run. ``codes`` numbers the words of several texts laid
    end to end, ``text`` tells to which of them each word belongs."""
    if min_repeats < 4:
        raise ValueError("three equal distances are only certain in runs of four periods or more")
    n, size = len(codes), 1
    at = np.arange(n)
    name = np.unique(text * (int(codes.max(initial=0)) + 1) + codes, return_inverse=True)[1]
    found = [(np.empty(0, np.int64),) * 3]
    while len(at):
        order = np.argsort(name, kind="stable")
        place, same = at[order], np.diff(name[order]) == 0
        gap = np.where(same, np.diff(place), 0)
        even = np.flatnonzero((gap[:-1] == gap[1:]) & (gap[1:] > 0) & (gap[1:] <= size))
        found.append(_joined(gap[even], place[even], place[even] + 2 * gap[even] + size, n))

        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, name = at[again], name[again]
        names = np.full(n + size, -1)
        names[at] = name
        whole = (names[at + size] >= 0) & (text[at] == text[np.minimum(at + size, n - 1)])
        at, name = at[whole], name[whole] * n + names[at + size][whole]
        name = np.unique(name, return_inverse=True)[1]
        size *= 2
    period, start, end = _joined(*map(np.concatenate, zip(*found)), n)
    long = end - start >= np.maximum(min_length, min_repeats * period)
    return period[long], start[long], end[long]


def collapse_runs(docs: DataFrame, min_repeats: int = 4, min_length: int = 6) -> DataFrame:
    """``docs`` with every run in ``text`` cut down to its first period, and the column
    ``runs``: start and length in words and the period, by start. White space after a kept
    word is kept with it; a text without runs is not touched."""
    kept = docs.drop("runs")
    names = kept.columns

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            flat, offsets = words(rows.column("text"))
            text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
            period, start, end = find_runs(coded(flat)[0].astype(np.int64), text, min_repeats, min_length)
            order = np.lexsort((period, start))
            period, start, end = period[order], start[order], end[order]
            owner = text[start]
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            texts = rows.column("text")
            if len(owner):
                texts = texts.to_pylist()
                for row in np.unique(owner).tolist():
                    drop = gone[offsets[row]:offsets[row + 1]].tolist()
                    texts[row] = "".join(w for w, x in zip(_WORD_AND_GAP.findall(texts[row]), drop) if not x)
                texts = pa.array(texts, pa.string())
            bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(start - offsets[owner]), pa.array(end - start), pa.array(period)],
                ["start", "length", "period"])
            out = {c: texts if c == "text" else rows.column(c) for c in names}
            yield pa.record_batch(out | {"runs": pa.ListArray.from_arrays(pa.array(bounds), runs)})

    return kept.mapInArrow(collapsed, T.StructType([*kept.schema, T.StructField("runs", RUNS)]))


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs`` (doc_id, text): the number of runs, the longest one (the
    first of several), and digests of all runs and of the shortened text's words."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    kept = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return collapse_runs(docs.select("doc_id", "text")).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        "_longest.length", (-F.col("_longest.period")).alias("period"),
        F.floor(-1000 * F.col("_longest.length") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(kept, " "), 256).alias("collapsed_sha256"))
