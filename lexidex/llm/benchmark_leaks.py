"""Documents that contain benchmark items, exact or paraphrased.

Every document is read in overlapping windows. The words around a window are compared with
the whole item: their longest common subsequence must hold most of the item's words; half is
enough when the item's ending, where its answer stands, occurs word for word. An item of fewer
than ``MIN_WORDS`` words must occur word for word.

Two searches choose what to compare. Neither can miss a window that the comparison accepts,
so the outcome does not depend on the size of the corpus:

1. Runs of words, by hash: whole short items, and the endings of the others.
2. The rarest words of each item. A window that lacks few of the item's words holds several
   of these. Document frequencies over the whole corpus tell which are rare; they decide how
   much is compared, not what is found.

Items are broadcast in groups of bounded size, and the corpus is read once for each group.

Defined cases: null texts hold nothing and match nothing; items with equal text are all
reported; rows that share a ``doc_id`` give one row for each item; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.llm.arrays import coded, row_slices, string_hashes, window_hashes, words
from lexidex.session import materialize

WINDOW, STRIDE = 24, 8
ITEMS_AT_ONCE = 2048
MIN_WORDS, ENDING = 8, 5
RARE_WORDS = 4  # rare words that must meet before a window is compared
_MARKS = ".,;:!?\"'()"


class Keys(NamedTuple):
    """Sorted hashes and the number of the item that each belongs to."""
    hashes: np.ndarray
    items: np.ndarray


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without case and outer punctuation: numbers, offsets of texts, distinct hashes."""
    flat, offsets = words(texts, lower=True)
    codes, distinct = coded(flat)
    return codes, offsets, string_hashes(pc.ascii_trim(distinct, _MARKS))


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id and the hashes of its words, without items that have none."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            codes, offsets, hashes = _hashed_words(rows.column("text"))
            yield pa.record_batch({"item_id": rows.column("item_id"), "words": pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(hashes[codes].view(np.int64)))})

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        hashed, "item_id long, words array<long>").where("size(words) > 0")


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many ``docs`` each word of the sorted ``vocabulary`` occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        total = np.zeros(len(known), np.int64)
        for rows in row_slices(batches):
            codes, offsets, hashes = _hashed_words(rows.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            place[known[place] != hashes] = -1
            word = place[codes]
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[word >= 0]
            pairs = np.unique(doc * len(known) + word[word >= 0])
            total += np.bincount(pairs % len(known), minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(some), "n": pa.array(total[some])})

    found = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[found["word"].to_numpy()] = found["n"].to_numpy()
    return frequencies


def _keys(found: list[tuple[int, int]]) -> Keys:
    hashes, items = np.array([h for h, _ in found], np.uint64), np.array([i for _, i in found], np.int64)
    order = np.argsort(hashes, kind="stable")
    return Keys(hashes[order], items[order])


def _run_keys(items: list[np.ndarray]) -> dict[int, Keys]:
    """By length, the word runs that must occur: short items whole, endings of the others."""
    runs = {}
    for number, item in enumerate(items):
        run = item if len(item) < MIN_WORDS else item[-ENDING:]
        runs.setdefault(len(run), []).append((int(window_hashes(run, len(run))[0]), number))
    return {size: _keys(found) for size, found in runs.items()}


def _rare_keys(items: list[np.ndarray], vocabulary: np.ndarray, frequencies: np.ndarray, exact: float) -> tuple[Keys, np.ndarray]:
    """The rarest words of each item, and how many places of them any text has that holds the
    share ``exact`` of the item's words."""
    found, meet = [], np.ones(len(items), np.int64)
    for number, item in enumerate(items):
        if len(item) < MIN_WORDS:
            continue
        shares = np.arange(len(item) + 1) / len(item)
        needed = max(int(np.searchsorted(shares, exact)), 1)
        meet[number] = min(RARE_WORDS, needed)
        order = np.argsort(frequencies[np.searchsorted(vocabulary, item)], kind="stable")
        rare = np.unique(item[order[:len(item) - needed + meet[number]]])
        found += [(word, number) for word in rare.tolist()]
    return _keys(found), meet


def _matches(values: np.ndarray, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``values`` that are among ``keys``, once for each item, and the items."""
    if not len(keys.hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.minimum(np.searchsorted(keys.hashes, values), len(keys.hashes) - 1)
    some = np.flatnonzero(keys.hashes[first] == values)
    first = first[some]
    count = np.searchsorted(keys.hashes, values[some], "right") - first
    return np.repeat(some, count), keys.items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]


def common_words(region: list[int], places: dict[int, int], size: int) -> int:
    """Length of the longest common subsequence of ``region`` and an item of ``size`` words,
    whose ``places`` hold a bit for each occurrence of a word."""
    full = (1 << size) - 1
    row = full
    for word in region:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return size - row.bit_count()


def _holds(region: list[int], run: list[int]) -> bool:
    return any(region[i:i + len(run)] == run for i, w in enumerate(region) if w == run[0])


def find_leaks(docs: DataFrame, benchmark: DataFrame, exact: float = 0.8, paraphrase: float = 0.5) -> DataFrame:
    """The benchmark items (item_id, text) that ``docs`` (doc_id, text) contain: doc_id,
    item_id and the share of the item's words found in order."""
    spark = docs.sparkSession
    items = _items(benchmark).transform(materialize)
    groups = -(-items.count() // ITEMS_AT_ONCE)
    numbered = items.withColumn("group", F.pmod(F.xxhash64("item_id", "words"), F.lit(max(groups, 1))))
    found = spark.createDataFrame([], "doc_id long, item_id long, share double")

    def candidates(flat: np.ndarray, codes: np.ndarray, hashes: np.ndarray, runs: dict[int, Keys], rare: Keys,
                   meet: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and end of all that a window must hold to be compared."""
        met = []
        for size, keys in runs.items():
            start, item = _matches(window_hashes(flat, size), keys)
            met.append((item, start, start + size))
        place = np.flatnonzero(np.isin(hashes, rare.hashes)[codes])
        at, item = _matches(flat[place], rare)
        order = np.argsort(item, kind="stable")
        at, item = place[at[order]], item[order]
        last = np.arange(len(item)) + meet[item] - 1
        some = np.flatnonzero(last < len(item))
        some = some[item[last[some]] == item[some]]
        met.append((item[some], at[some], at[last[some]] + 1))
        return tuple(np.concatenate(x) for x in zip(*met))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, sizes, runs, rare, meet = sent.value
        for rows in row_slices(batches):
            codes, offsets, hashes = _hashed_words(rows.column("text"))
            if not len(codes):
                continue
            flat, counts = hashes[codes], np.diff(offsets)
            item, start, stop = candidates(flat, codes, hashes, runs, rare, meet)
            doc = np.searchsorted(offsets, start, "right") - 1
            inside = stop <= offsets[doc + 1]
            item, doc, start, stop = item[inside], doc[inside], (start - offsets[doc])[inside], (stop - offsets[doc])[inside]
            short = sizes[item] < MIN_WORDS
            best = {(d, i): 1.0 for d, i in np.unique(np.stack([doc[short], item[short]], axis=1), axis=0).tolist()}
            # The windows around which all of the candidate's words lie.
            last_turn = np.maximum(-(-(counts[doc] - WINDOW) // STRIDE), 0)
            first = np.maximum(-(-(stop - WINDOW - sizes[item]) // STRIDE), 0)
            last = np.minimum((start + sizes[item]) // STRIDE, last_turn)
            some = ~short & (first <= last)
            done = set()
            for d, i, a, b in np.unique(np.stack([doc, item, first, last], axis=1)[some], axis=0).tolist():
                words_of, places = listed[i][1:]
                size = len(words_of)

                def compared(a: int, b: int) -> float:
                    """The share of the item around windows ``a`` to ``b``, or 0 if it is no leak."""
                    region = flat[offsets[d] + max(a * STRIDE - size, 0):
                                  offsets[d] + min(min(b * STRIDE + WINDOW, counts[d]) + size, counts[d])].tolist()
                    share = common_words(region, places, size) / size
                    return share if share >= exact or share >= paraphrase and _holds(region, words_of[-ENDING:]) else 0.0

                if compared(a, b) <= best.get((d, i), 0):
                    continue
                for turn in range(a, b + 1):
                    if (d, i, turn) not in done and best.get((d, i), 0) < 1:
                        done.add((d, i, turn))
                        share = compared(turn, turn)
                        if share > best.get((d, i), 0):
                            best[d, i] = share
            if best:
                ids = rows.column("doc_id").to_pylist()
                yield pa.record_batch({"doc_id": pa.array([ids[d] for d, _ in best], pa.int64()),
                                       "item_id": pa.array([listed[i][0] for _, i in best], pa.int64()),
                                       "share": pa.array(list(best.values()), pa.float64())})

    for group in range(groups):
        held = numbered.where(F.col("group") == group).select("item_id", "words").toArrow().to_pylist()
        if not held:
            continue
        own = [np.array(item["words"], np.int64).view(np.uint64) for item in held]
        vocabulary = np.unique(np.concatenate(own))
        listed = []
        for item, hashes in zip(held, own):
            places = {}
            for bit, word in enumerate(hashes.tolist()):
                places[word] = places.get(word, 0) | 1 << bit
            listed.append((item["item_id"], hashes.tolist(), places))
        rare, meet = _rare_keys(own, vocabulary, document_frequencies(docs, vocabulary), exact)
        sent = spark.sparkContext.broadcast((listed, np.array([len(x) for x in own]), _run_keys(own), rare, meet))
        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            searched, "doc_id long, item_id long, share double").transform(materialize))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaked = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
