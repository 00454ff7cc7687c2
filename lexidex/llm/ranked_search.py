"""The documents that match each item of a query set best, by the Best Position Algorithm.

A document scores the sum of its impacts on the item's terms. Tasks keep the impacts of
their documents as lists, one for each term, highest first. For one item the lists of its
terms are read side by side from the top; every document met is looked up in all of them at
once, which marks its places there as seen. The best position of a list is the last one
before its first unseen place. No unseen document can score more than the impacts at the
best positions together, so reading ends when that sum is strictly below the k-th best
score; at an equal score a smaller ``doc_id`` could still win. The k-th score carries over
from one group of documents to the next within a task. Only each task's best k documents
for each item are shuffled.

The texts are read once for each block of about ``BLOCK_BYTES`` of item texts. What is kept
of a document is its length and its counts of the block's terms.

Scores are whole numbers, so they don't depend on the order of additions. With N documents
that have a term, L terms in all, n terms in the document, df documents holding a term and tf
occurrences in the document, an impact is
``w * (1000000000 * tf div (1000 * tf + 8 * m))`` with ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
and ``m = 10 + 90 * n * N div L``: BM25 with k1 = 0.8 and b = 0.9, rounded.

Defined cases: null and empty texts have no terms; documents without ``doc_id`` count in N, L
and df but are never listed, rows that share one are listed separately; items without
``item_id`` are left out, rows that share one are one item; an item gets fewer than k rows if
fewer documents score above 0; an empty table on either side gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.llm.arrays import coded, row_slices, words
from lexidex.operators.ranking import top_k
from lexidex.session import materialize

BLOCK_BYTES = 8 << 20  # item texts of one block, held by the driver and every task
_HELD = 1 << 21  # impacts that a task searches at once
_FIRST_ROWS = 32  # rows first read from each list; doubled at every turn
# A letter or digit stays, A to Z in lower case; all other ASCII characters separate terms.
_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
_POSTINGS = "doc_ids binary, lengths binary, sizes binary, terms binary, counts binary"
_FOUND = "item_id long, doc_id long, score long"


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all ``texts`` in one array, and the offsets at which each text's begin."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    plain = data[bounds[0]:bounds[-1]].to_pybytes().translate(_LETTERS) if data and len(texts) else b""
    return words(pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(np.ascontiguousarray(bounds - bounds[0])), pa.py_buffer(plain)]))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its stop, one after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ImpactLists:
    """The impacts of some documents: lists by term, highest first, and direct access by document."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.first = np.concatenate([[0], np.cumsum(sizes)])  # each document's entries
        self.terms, self.impacts = terms, impacts
        order = np.lexsort((-impacts, terms))
        self.sorted_impacts = impacts[order]
        self.sorted_docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.empty(len(order), np.int64)  # where each entry stands in the lists
        self.place[order] = np.arange(len(order))
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, wanted: np.ndarray, k: int, ids: np.ndarray,
             known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``known`` (scores, ids) with the documents of these lists that belong among the best ``k`` for the
        terms ``wanted``; the order is by score from the highest, then by id."""
        start, stop = self.lists[wanted], self.lists[wanted + 1]
        start, stop = start[stop > start], stop[stop > start]
        asked = np.zeros(len(self.lists), bool)
        asked[wanted] = True
        met, seen = np.zeros(len(ids), bool), np.zeros(len(self.terms) + 1, bool)
        read, unseen, rows = start, start.copy(), _FIRST_ROWS
        while len(start):
            upto = np.minimum(read + rows, stop)
            docs = np.unique(self.sorted_docs[_ranges(read, upto)])
            docs = docs[~met[docs]]
            met[docs] = True
            entries = _ranges(self.first[docs], self.first[docs + 1])
            hit = asked[self.terms[entries]]
            seen[self.place[entries[hit]]] = True
            sums = np.concatenate([[0], np.cumsum(np.where(hit, self.impacts[entries], 0))])
            ends = np.cumsum(self.first[docs + 1] - self.first[docs])
            scores = np.diff(np.concatenate([[0], sums[ends]]))
            known = _first(np.concatenate([known[0], scores]), np.concatenate([known[1], ids[docs]]), k)

            unseen = np.maximum(unseen, upto)
            moving = np.flatnonzero(unseen < stop)
            while len(moving):  # over the places seen beyond the rows read
                ahead = np.minimum(unseen[moving, None] + np.arange(64), stop[moving, None])
                free = ~seen[ahead] | (ahead == stop[moving, None])
                steps = np.where(free.any(1), free.argmax(1), 63)
                unseen[moving] = ahead[np.arange(len(moving)), steps]
                moving = moving[~free.any(1)]
            most = self.sorted_impacts[unseen[unseen < stop] - 1].sum()
            if most < (known[0][k - 1] if len(known[0]) == k else 1):
                break
            read, rows = upto, 2 * rows
        return known


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    some = scores > 0
    if some.sum() > k:
        some &= scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
    scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _postings(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """How often the documents hold the words of ``vocabulary``, many documents to a row."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            flat, offsets = terms_of(rows.column("text"))
            codes, distinct = coded(flat)
            known = pc.fill_null(pc.index_in(distinct, vocabulary), -1).to_numpy(zero_copy_only=False)[codes]
            doc = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
            pairs, counts = np.unique((doc * len(vocabulary) + known)[known >= 0], return_counts=True)
            sizes = np.bincount(pairs // len(vocabulary), minlength=rows.num_rows)
            ids = pc.fill_null(rows.column("doc_id"), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            parts = [ids, np.diff(offsets), sizes, (pairs % len(vocabulary)).astype(np.int32), counts.astype(np.int32)]
            yield pa.record_batch([pa.array([p.tobytes()]) for p in parts],
                                  ["doc_ids", "lengths", "sizes", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, _POSTINGS).transform(materialize)


def _statistics(postings: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """N, L and every term's df."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for terms, lengths in zip(batch.column("terms"), batch.column("lengths")):
                totals[:-2] += np.bincount(np.frombuffer(terms.as_buffer(), np.int32), minlength=n_terms)
                lengths = np.frombuffer(lengths.as_buffer(), np.int64)
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(some), "total": pa.array(totals[some])})

    found = (postings.select("terms", "lengths").mapInArrow(summed, "place long, total long")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    totals = np.zeros(n_terms + 2, np.int64)
    totals[found["place"].to_numpy()] = found["total"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    flat, offsets = terms_of(items["text"].combine_chunks())
    codes, vocabulary = coded(flat)
    item = np.repeat(items["item_id"].to_numpy(), np.diff(offsets))
    ids, item = np.unique(item, return_inverse=True)
    pairs = np.unique(item * len(vocabulary) + codes)
    wanted = np.split(pairs % len(vocabulary), np.searchsorted(pairs // len(vocabulary), np.arange(1, len(ids))))
    postings = _postings(docs, vocabulary)
    n_docs, n_words, df = _statistics(postings, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((ids, wanted, weights))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, weights = shared.value
        best = [(np.empty(0, np.int64),) * 2] * len(ids)

        def search(held: list[list[np.ndarray]]) -> None:
            doc_ids, lengths, sizes, terms, counts = map(np.concatenate, zip(*held))
            m = np.repeat(10 + 90 * lengths * n_docs // n_words, sizes)
            named = np.repeat(doc_ids > np.iinfo(np.int64).min, sizes)
            impacts = weights[terms] * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * m))
            lists = ImpactLists(sizes, terms, impacts * named, len(weights))
            for i, some in enumerate(wanted):
                best[i] = lists.best(some, k, doc_ids, best[i])

        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
                held.append([np.frombuffer(c.as_buffer(), kind) for c, kind in zip(row, kinds)])
                size += len(held[-1][3])
                if size > _HELD:
                    search(held)
                    held, size = [], 0
        if size:
            search(held)
        sizes = [len(scores) for scores, _ in best]
        scores, docs = (np.concatenate(x) for x in zip(*best))
        yield pa.record_batch({"item_id": pa.array(np.repeat(ids, sizes)), "doc_id": pa.array(docs), "score": pa.array(scores)})

    return postings.mapInArrow(searched, _FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items``
    (item_id, text): item_id, rank from 1, doc_id, score. Equal scores rank by ``doc_id``."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = [docs.sparkSession.createDataFrame([], _FOUND)]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if any(map(len, (terms_of(c)[0] for c in part["text"].chunks))):
            found.append(_search_block(docs, part, k))
    ranked = top_k(reduce(DataFrame.unionByName, found), ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", "score")
