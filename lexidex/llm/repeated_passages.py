"""Passages that repeat earlier text, cut out of every document but the first.

A window is ``size`` consecutive words of one document. A word goes when a window that
covers it also starts earlier: in a document with a smaller ``doc_id``, or earlier in the
same document. All windows are judged on the input, so the outcome does not depend on the
order of the work.

Every window has an anchor, the smallest hash among the half-length word runs inside it,
and equal windows have equal anchors. The work takes three passes:

1. Anchors that occur more than once are marked in a bitmap of fixed size. A mark may be
   false; that costs work in the next pass and changes no result.
2. Windows with a marked anchor are hashed. Each task keeps the first place of each
   window and reports the others at once, so a passage that fills a third of the corpus
   sends one row for each task. The first places meet by the window's hash, so windows that
   share only a phrase spread, and all but the earliest are repeats too.
3. Repeats are joined to their documents and cut out.

Defined cases: a null text has no words and stays null; a text shorter than a window is
never cut; a row without ``doc_id`` has no place in the order and stays whole; rows that
share a ``doc_id`` count as one document, so what is cut at a place in one is cut there in
all, and a row does not repeat its own copies; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.llm.arrays import (coded, mixed, row_slices, string_hashes, whole_windows,
                                window_hashes, words)
from lexidex.session import materialize

_GAP = re.compile(r"([\x20\x09-\x0D]+)")
_HELD = 1 << 21  # values that a task gathers before it sends them on


def _sliding(best: Callable, values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width * 2 <= size:
        values, width = best(values[:-width], values[width:]), width * 2
    return best(values[:len(values) - size + width], values[size - width:]) if size > width else values


def _anchored(texts: pa.Array, size: int):
    """The windows of ``texts``: starts, anchors, hashes of the words, offsets of the
    texts, hashes of the half-length runs."""
    flat, offsets = words(texts)
    codes, distinct = coded(flat)
    hashes = string_hashes(distinct)[codes]
    if len(hashes) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64), hashes, offsets, None
    runs = window_hashes(hashes, size // 2)
    anchors = _sliding(np.minimum, runs, size - size // 2 + 1)
    whole = whole_windows(offsets, size, len(anchors))
    return np.flatnonzero(whole), anchors, hashes, offsets, runs


def _buckets(df: DataFrame) -> int:
    """Groups for the hashes: a power of two that follows the size set for shuffles."""
    return 1 << (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as binary rows."""
    bounds = np.concatenate([[0], ends]).astype(np.int32) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column])


def repeated_anchors(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """A bitmap of 2**``bits`` places in which every repeated anchor is marked."""
    buckets = min(_buckets(docs), 1 << bits - 3)
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def sent(found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        bucket = (values >> shift).astype(np.int32) if buckets > 1 else np.zeros(len(values), np.int32)
        some, counts = np.unique(bucket, return_counts=True)
        return pa.record_batch({"bucket": pa.array(some), "anchors": _blobs(values, np.cumsum(counts))})

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for rows in row_slices(batches):
            starts, least, _, _, runs = _anchored(rows.column("text"), size)
            if not len(starts):
                continue
            reach = size - size // 2
            chosen = np.zeros(len(least) + 2 * reach, np.uint64)
            chosen[starts + reach] = least[starts]
            found.append(runs[runs == _sliding(np.maximum, chosen, reach + 1)])
            held += len(found[-1])
            if held > _HELD:
                yield sent(found)
                found, held = [], 0
        if found:
            yield sent(found)

    def marked(group: pa.Table) -> pa.Table:
        values, counts = np.unique(_joined(group["anchors"], "<u8"), return_counts=True)
        share = np.zeros((1 << bits) // buckets, np.uint8)
        share[(values[counts > 1] >> np.uint64(64 - bits)).astype(np.int64) % len(share)] = 1
        return pa.table({"bucket": group["bucket"].slice(0, 1), "marks": [np.packbits(share).tobytes()]})

    parts = (docs.where("doc_id is not null").select("text").mapInArrow(anchors, "bucket int, anchors binary")
             .groupBy("bucket").applyInArrow(marked, "bucket int, marks binary").toArrow())
    bitmap = np.zeros((buckets, (1 << bits) // 8 // buckets), np.uint8)
    for bucket, marks in zip(parts["bucket"].to_pylist(), parts["marks"]):
        bitmap[bucket] = np.frombuffer(marks.as_buffer(), np.uint8)
    return bitmap.reshape(-1)


def _runs(docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Places as runs of consecutive starts."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(starts) > 1)])[:len(docs)])
    last = np.concatenate([first[1:], [len(docs)]])[:len(first)] - 1
    return pa.record_batch({"doc_id": pa.array(docs[first]), "start": pa.array(starts[first].astype(np.int32)),
                            "last": pa.array(starts[last].astype(np.int32))})


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by window and place, and which of the ordered rows have an earlier twin. Repeated
    rows bring the same place more than once; it is listed once and is no twin of itself."""
    order = np.lexsort((starts, docs, hashes))
    same, listed = np.zeros(len(order), bool), np.zeros(len(order), bool)
    same[1:] = hashes[order][1:] == hashes[order][:-1]
    listed[1:] = same[1:] & (docs[order][1:] == docs[order][:-1]) & (starts[order][1:] == starts[order][:-1])
    return order[~listed], same[~listed]


def repeated_runs(docs: DataFrame, size: int = 20, bits: int = 27) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat earlier text: doc_id and the first and last
    start of consecutive windows that also start earlier."""
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, size, bits))
    buckets = _buckets(docs)

    def sent(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = (np.concatenate(x) for x in zip(*found))
        order, again = _later(hashes, ids, starts)
        known, first = order[again], np.sort(order[~again])
        runs = _runs(ids[known], starts[known])
        nothing = [pa.nulls(runs.num_rows, pa.binary())] * 3
        yield pa.record_batch([pa.nulls(runs.num_rows, pa.int32()), *runs.columns, *nothing], names)
        bucket = (mixed(hashes[first]) % np.uint64(buckets)).astype(np.int32)
        first = first[np.argsort(bucket, kind="stable")]
        some, counts = np.unique(bucket, return_counts=True)
        ends = np.cumsum(counts)
        nothing = [pa.nulls(len(some), t) for t in (pa.int64(), pa.int32(), pa.int32())]
        yield pa.record_batch([pa.array(some), *nothing, _blobs(hashes[first], ends),
                               _blobs(ids[first], ends), _blobs(starts[first], ends)], names)

    names = ["bucket", "doc_id", "start", "last", "hashes", "ids", "starts"]

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, marks = [], 0, bitmap.value
        for rows in row_slices(batches):
            starts, anchors, hashes, offsets, _ = _anchored(rows.column("text"), size)
            place = (anchors[starts] >> np.uint64(64 - bits)).astype(np.int64)
            starts = starts[(marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)]
            if not len(starts):
                continue
            doc = np.searchsorted(offsets, starts, "right") - 1
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            found.append((window_hashes(hashes, size)[starts], ids[doc], (starts - offsets[doc]).astype(np.int32)))
            held += len(starts)
            if held > _HELD // 2:
                yield from sent(found)
                found, held = [], 0
        if found:
            yield from sent(found)

    def compared(group: pa.Table) -> pa.Table:
        ids, starts = _joined(group["ids"], "<i8"), _joined(group["starts"], "<i4")
        order, again = _later(_joined(group["hashes"], "<u8"), ids, starts)
        return pa.Table.from_batches([_runs(ids[order[again]], starts[order[again]])])

    places = "doc_id long, start int, last int"
    found = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(windows, f"bucket int, {places}, hashes binary, ids binary, starts binary")
             .transform(materialize))
    met = (found.where("bucket is not null").select("bucket", "hashes", "ids", "starts")
           .groupBy("bucket").applyInArrow(compared, places))
    return found.where("bucket is null").select("doc_id", "start", "last").unionByName(met)


def cut_repeats(docs: DataFrame, size: int = 20, bits: int = 27) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and two more columns: ``n_words``
    of the input and ``n_removed``. White space after a kept word is kept with it."""
    runs = repeated_runs(docs, size, bits).groupBy("doc_id").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("last").alias("_lasts"))
    kept = docs.drop("n_words", "n_removed", "_starts", "_lasts")
    joined = kept.join(runs.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    names = kept.columns

    def cut(text: str, covered: np.ndarray) -> str:
        parts = _GAP.split(text)
        lead = parts[0] == ""  # the text begins with white space
        found = parts[2 if lead else 0::2]
        gaps = parts[3 if lead else 1::2] + [""]
        return "".join(w + g for w, g, gone in zip(found, gaps, covered.tolist()) if not gone)

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            _, offsets = words(rows.column("text"))
            counts = np.diff(offsets)
            removed, texts = np.zeros(len(counts), np.int64), {}
            for row in np.flatnonzero(rows.column("_starts").is_valid().to_numpy(zero_copy_only=False)).tolist():
                edges = np.zeros(counts[row] + 1, np.int64)
                starts = np.asarray(rows.column("_starts")[row].values)
                ends = np.asarray(rows.column("_lasts")[row].values) + size
                np.add.at(edges, np.minimum(starts, counts[row]), 1)
                np.add.at(edges, np.minimum(ends, counts[row]), -1)
                covered = np.cumsum(edges[:-1]) > 0
                removed[row] = covered.sum()
                if removed[row]:
                    texts[row] = cut(rows.column("text")[row].as_py(), covered)
            text = rows.column("text")
            if texts:
                whole = text.to_pylist()
                for row, new in texts.items():
                    whole[row] = new
                text = pa.array(whole, pa.string())
            out = {n: text if n == "text" else rows.column(n) for n in names}
            yield pa.record_batch(out | {"n_words": pa.array(counts), "n_removed": pa.array(removed)})

    schema = kept.schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cleaned, schema)
