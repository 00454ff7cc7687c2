"""Byte strings that occur more than once, cut out of every place where they stand.

Each start in a text is a suffix, and only its first ``size`` bytes count. A suffix sort that
goes no deeper leaves suffixes together exactly when these bytes are equal, so the groups of
two and more are the repeated strings. The sort goes from the most significant digit, here half of
the bytes, to the next, and drops suffixes that stand alone after each (``equal_groups``).

Most text repeats nowhere, so a first pass finds the suffixes worth sorting. Every string of
``size`` bytes has an anchor, the half-length piece inside it with the smallest hash. Starts with
the same anchor are neighbours and form a segment of about a quarter of ``size``. Equal strings
have equal anchors, so a segment whose anchor is found once holds no repeat, and when all segments
of an anchor are equal, all of them repeat as a whole. Only where an anchor has
different segments, at the edges of copied passages, are single suffixes sorted.

Nothing grows with a hot passage or with the corpus: each task settles what it can by itself and
sends one segment for each anchor, or one suffix for each string; groups are as many as the
segments and suffixes need; and no table of hashes is collected or broadcast. Strings are compared by
64-bit hashes.

Defined cases: a null text counts as empty; a text shorter than ``size`` stays whole; a row without
``doc_id`` has no place to name and stays whole; rows that share a ``doc_id`` count as one
document, so what is cut at a place in one is cut there in all, and a row doesn't repeat its own
copies; an empty table gives an empty result; other columns pass through, but for those
called like new ones, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexidex.llm.arrays import mixed, row_slices, whole_windows, window_hashes
from lexidex.session import materialize

_SLICE = 1 << 19  # bytes hashed at once: arrays of this many numbers stay in the processor's cache
_HELD = 1 << 21  # segments or suffixes that a task settles at once
_GROUP = 1 << 20  # segments or suffixes compared in one group
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
# What a task knows of a segment: nothing; that its anchor has several segments here; that it repeats
# here and stands for all its copies; that it repeats; that its suffixes must be sorted.
_ALONE, _SEVERAL, _COPIED, _REPEATS, _SORT = range(5)
_COUNTS = ("n_bytes", "n_removed", "n_spans")
_SENT = {"key": "<u8", "content": "<u8", "doc_id": "<i8", "first": "<i4", "more": "<i2", "kind": "i1"}
_PLACES = "doc_id long, first int, last int"


def equal_groups(*digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that agree with another one in all digits, group after group, and where groups begin."""
    rows, group = np.arange(len(digits[0])), np.zeros(len(digits[0]), np.int64)
    for digit in digits:
        order = np.lexsort((digit[rows], group)) if group.any() else np.argsort(digit[rows], kind="stable")
        rows, group = rows[order], group[order]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[rows[1:]] != digit[rows[:-1]])
        shared = ~(new[:-1] & new[1:])
        rows, group = rows[shared], np.cumsum(new[:-1])[shared]
    return rows, np.concatenate([[True], group[1:] != group[:-1]])[:len(rows)]


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which each text's begin."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def _segments(texts: pa.Array, ids: np.ndarray, size: int) -> list[np.ndarray]:
    """Anchor, content, document, first and last start of every segment."""
    data, offsets = _laid_out(texts)
    half = (size + 1) // 2
    n = len(data) - size + 1
    starts = np.flatnonzero(whole_windows(offsets, size, n)) if n > 0 else np.empty(0, np.int64)
    if not len(starts):
        return [np.empty(0, k) for k in (np.uint64, np.uint64, np.int64, np.int32, np.int32)]
    pieces = window_hashes(_BYTES[data], half)
    high = np.uint64(0xFFFFFFFF00000000)
    anchor = (_smallest(pieces & high | np.arange(len(pieces), dtype=np.uint64), size - half + 1) & ~high).astype(np.int64)
    new = np.concatenate([[True], np.diff(anchor[starts]) != 0])
    first = starts[new]
    last = starts[np.concatenate([new[1:], [True]])]
    anchor = anchor[first]
    content = (last - first).astype(np.uint64) << np.uint64(32) | (anchor - first).astype(np.uint64)
    for at in (first, first + size - half, last, last + size - half):  # these pieces cover the segment
        content = mixed(content + pieces[at])
    doc = np.searchsorted(offsets, first, "right") - 1
    return [pieces[anchor], content, ids[doc], (first - offsets[doc]).astype(np.int32), (last - offsets[doc]).astype(np.int32)]


def _settled(found: list[list[np.ndarray]]) -> dict[str, np.ndarray]:
    """What one task can tell of its segments, with one row left to compare for each anchor."""
    anchor, content, doc, first, last = map(np.concatenate, zip(*found))
    order = np.lexsort((first, doc, content, anchor))
    changed = np.ones((3, len(order) + 1), bool)  # from the row before: anchor, content, place
    anchor, content, doc, first, last = (x[order] for x in (anchor, content, doc, first, last))
    changed[0, 1:-1] = anchor[1:] != anchor[:-1]
    changed[1, 1:-1] = changed[0, 1:-1] | (content[1:] != content[:-1])
    changed[2, 1:-1] = changed[1, 1:-1] | (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])
    once = changed[2, :-1]  # repeated rows bring a place more than once
    anchor, content, doc, first, last, leads, starts = (
        x[once] for x in (anchor, content, doc, first, last, changed[0, :-1], changed[1, :-1]))
    copied = ~(starts & np.append(starts[1:], True))
    several = (np.bincount(np.cumsum(leads) - 1, starts) > 1)[np.cumsum(leads) - 1]
    told = {_ALONE: leads & ~several & ~copied, _SEVERAL: leads & several, _COPIED: leads & ~several & copied,
            _REPEATS: copied & (several | ~leads), _SORT: starts & several}
    rows = np.concatenate([np.flatnonzero(x) for x in told.values()])
    kind = np.repeat(list(told), [x.sum() for x in told.values()])
    # Settled rows get keys of their own, so that a hot anchor doesn't gather them.
    key = np.where(kind < _REPEATS, anchor[rows], mixed(content[rows] + doc[rows].astype(np.uint64)))
    return dict(zip(_SENT, (key, content[rows], doc[rows], first[rows], (last - first)[rows], kind)))


def _dealt(columns: dict[str, np.ndarray], kinds: dict[str, str], n_groups: int) -> pa.RecordBatch:
    """The columns in one row for each group, dealt by key."""
    bucket = (mixed(columns["key"]) % np.uint64(n_groups)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    some, counts = np.unique(bucket, return_counts=True)
    return pa.record_batch({"bucket": pa.array(some)} | {
        c: _blobs(columns[c][order].astype(kind), np.cumsum(counts)) for c, kind in kinds.items()})


def _gathered(group: pa.Table, kinds: dict[str, str]) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group[c]]) for c, kind in kinds.items()]


def _schema(kinds: dict[str, str]) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in kinds)


def _in_parts(make, send, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``send`` the lists of arrays that ``make`` gives for slices of rows, many at a time."""
    found, held = [], 0
    for rows in row_slices(batches, max_bytes=_SLICE):
        found.append(make(rows))
        held += len(found[-1][0])
        if held > _HELD:
            yield send(found)
            found, held = [], 0
    if held:
        yield send(found)


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], ends]).astype(np.int32) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _stretches(docs: np.ndarray, starts: np.ndarray, lasts: np.ndarray, size: int) -> list[np.ndarray]:
    """Places as document, first and last start of strings that cover the same bytes without a gap."""
    order = np.lexsort((starts, docs))
    docs, starts, lasts = docs[order], starts[order], lasts[order]
    shift = np.cumsum(np.append(0, docs[1:] != docs[:-1])[:len(docs)]) << 33  # sets documents apart
    reached = np.maximum.accumulate(lasts + shift)
    new = np.ones(len(docs) + 1, bool)
    new[1:-1] = (starts + shift)[1:] > reached[:-1] + size
    return [docs[new[:-1]], starts[new[:-1]], (reached - shift)[new[1:]].astype(np.int32)]


def _judged_segments(docs: DataFrame, size: int) -> DataFrame:
    """Where segments repeat as a whole, and those whose suffixes must be sorted (``sort``)."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = 1 + 4 * n_bytes // size // _GROUP  # segments are a quarter of the size apart

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_parts(
            lambda rows: _segments(rows.column("text"), rows.column("doc_id").to_numpy(zero_copy_only=False), size),
            lambda found: _dealt(_settled(found), _SENT, n_groups), batches)

    def judged(group: pa.Table) -> pa.Table:
        key, content, doc, first, more, kind = _gathered(group, _SENT)
        order = np.argsort(key, kind="stable")
        key, content, doc, first, more, kind = (x[order] for x in (key, content, doc, first, more, kind))
        new = np.append(True, key[1:] != key[:-1])
        anchor, lead = np.cumsum(new) - 1, np.flatnonzero(new)
        lead = lead[anchor]
        met = (np.bincount(anchor, (doc != doc[lead]) | (first != first[lead])) > 0)[anchor]
        differ = (np.bincount(anchor, (content != content[lead]) | (kind == _SEVERAL)) > 0)[anchor]
        met &= (kind == _ALONE) | (kind == _COPIED)
        repeats = (kind == _COPIED) | (kind == _REPEATS) | met & ~differ
        sort = (kind == _SORT) | met & differ
        whole = _stretches(doc[repeats], first[repeats], first[repeats] + more[repeats], size)
        parts = [np.concatenate(x) for x in zip(whole, (doc[sort], first[sort], first[sort] + more[sort]))]
        return pa.table([*parts, np.arange(len(parts[0])) >= len(whole[0])], ["doc_id", "first", "last", "sort"])

    return (docs.mapInArrow(segments, _schema(_SENT)).groupBy("bucket")
            .applyInArrow(judged, _PLACES + ", sort boolean"))


def _repeated(digits: tuple[np.ndarray, ...], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``equal_groups`` of the digits that hold more than one place."""
    rows, new = equal_groups(*digits)
    group, lead = np.cumsum(new) - 1, rows[new]
    other = (docs[rows] != docs[lead[group]]) | (starts[rows] != starts[lead[group]])
    several = (np.bincount(group, other) > 0)[group]
    return rows[several], new[several]


def _sorted_suffixes(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Where the ``wanted`` suffixes (doc_id, first, last) of ``docs`` begin with ``size``
    bytes that also begin another of them."""
    half = (size + 1) // 2
    n_groups = 1 + (wanted.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0) // _GROUP
    kinds = {"key": "<u8", "doc_id": "<i8", "first": "<i4", "more": "<i4", "known": "?"}
    places = {"doc_id": "<i8", "first": "<i4", "last": "<i4"}

    def digits(rows: pa.RecordBatch) -> list[np.ndarray]:
        data, offsets = _laid_out(rows.column("text"))
        pieces = window_hashes(_BYTES[data], half)
        row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("_first")).to_numpy(zero_copy_only=False))
        first, last = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("_first", "_last"))
        number = np.maximum(np.minimum(last, np.diff(offsets)[row] - size) - first + 1, 0)
        start = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
        row = np.repeat(row, number)
        at = offsets[row] + start
        ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
        return [pieces[at], pieces[at + size - half], ids[row], start.astype(np.int32)]

    def sent(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        """One suffix for each string that occurs here, and where its copies stand."""
        high, low, ids, starts = map(np.concatenate, zip(*found))
        rows, new = _repeated((high, low), ids, starts)
        known, left = np.zeros(len(high), bool), np.ones(len(high), bool)
        known[rows], left[rows[~new]] = True, False
        doc, first, last = _stretches(ids[~left], starts[~left], starts[~left], size)
        return _dealt({
            "key": np.append(mixed(high + np.uint64(3) * low)[left], mixed(doc.astype(np.uint64) + mixed(first.astype(np.uint64)))),
            "doc_id": np.append(ids[left], doc), "first": np.append(starts[left], first),
            "more": np.append(np.zeros(left.sum(), np.int32), last - first),
            "known": np.append(known[left], np.ones(len(doc), bool))}, kinds, n_groups)

    def compared(group: pa.Table) -> pa.Table:
        key, ids, starts, more, known = _gathered(group, kinds)
        rows, _ = _repeated((key,), ids, starts)
        known = known.copy()
        known[rows] = True
        doc, first, last = _stretches(ids[known], starts[known], (starts + more)[known], size)
        found = {"key": mixed(doc.astype(np.uint64)), "doc_id": doc, "first": first, "last": last}
        return pa.Table.from_batches([_dealt(found, places, n_groups)])

    def joined(group: pa.Table) -> pa.Table:
        """Neighbours were compared apart; here each document's come together again."""
        return pa.table(_stretches(*_gathered(group, places), size), list(places))

    lists = wanted.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
    return (docs.join(lists.hint("merge"), F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "_first", "_last")
            .mapInArrow(lambda batches: _in_parts(digits, sent, batches), _schema(kinds))
            .groupBy("bucket").applyInArrow(compared, _schema(places))
            .groupBy("bucket").applyInArrow(joined, _PLACES))


def repeated_stretches(docs: DataFrame, size: int = 200) -> DataFrame:
    """The repeated strings of ``docs`` (doc_id, text): doc_id and the first and last start
    of neighbouring ones, in bytes from 0. Stretches may overlap."""
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    judged = _judged_segments(named, size).transform(materialize)
    edges = _sorted_suffixes(named, judged.where("sort"), size)
    return judged.where("not sort").select("doc_id", "first", "last").unionByName(edges)


def cut_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` without ``text``, but with ``kept``: its UTF-8 bytes that no repeated string of
    ``size`` bytes covers. A cut can fall inside a character. ``n_bytes`` counts the text's bytes,
    ``n_removed`` those cut and ``n_spans`` the cuts."""
    stretches = repeated_stretches(docs, size).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
    rest = docs.drop("kept", *_COUNTS, "_doc", "_first", "_last")
    names = [c for c in rest.columns if c != "text"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            data, offsets = _laid_out(rows.column("text"))
            row = np.repeat(np.arange(rows.num_rows), pc.fill_null(pc.list_value_length(rows.column("_first")), 0).to_numpy())
            first, last = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("_first", "_last"))
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, np.minimum(offsets[row] + first, offsets[row + 1]), 1)
            np.add.at(edges, np.minimum(offsets[row] + last + size, offsets[row + 1]), -1)
            gone = np.cumsum(edges) > 0
            gone[-1] = False
            removed = np.concatenate([[0], np.cumsum(gone[:-1])])[offsets]
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[offsets] = gone[offsets]
            spans = np.concatenate([[0], np.cumsum(begins[:-1])])[offsets]
            counts = [np.diff(x) for x in (offsets, removed, spans)]
            yield pa.record_batch({c: rows.column(c) for c in names} | {"kept": _blobs(data[~gone[:-1]], (offsets - removed)[1:])}
                                  | {c: pa.array(x) for c, x in zip(_COUNTS, counts)})

    schema = T.StructType([*(f for f in rest.schema if f.name != "text"), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in _COUNTS)])
    return rest.join(stretches.hint("merge"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc").mapInArrow(cut, schema)
