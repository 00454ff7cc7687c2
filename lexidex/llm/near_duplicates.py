"""Groups of near-duplicate documents, found with ProbMinHash signatures.

A document is the set of its runs of five lower-cased words; a text of one to four words
is a single run. A run that occurs n times weighs log2(1 + n). The signature follows
ProbMinHash: each run sends arrivals of a Poisson process, at a rate of its weight, to
random registers, and every register keeps the run that came first. Arrivals stop once
none can come before what the registers hold. The share of equal registers estimates the
probability Jaccard similarity of the weighted sets, which is their plain Jaccard similarity
when no run repeats. At a similarity of 0.8, two documents share one of the 24 buckets with
a probability of 0.9999.

Registers are banded into buckets. Exact copies count once. In each bucket the document
that meets most others is the hub, and every member is compared with the hub only.
Members that stay outside the hub's group then meet a few others of the bucket, and eight
times more in each further turn, until they join its group or met all. One link is enough to
join, so a bucket of n similar documents costs about n comparisons. Outsiders that resemble a
whole bucket without reaching the threshold do not meet all of it: two documents are compared
only if they differ from the hub in common runs, and in enough of them. This rule is exact, so
no link is lost. A link is a Jaccard similarity of at least 0.8 over the sets, computed on 32-bit
hashes of the runs.

Defined cases: a null text counts as empty; a document without words is grouped with its exact
copies only; a row without ``doc_id`` is left out; rows that share a ``doc_id`` give one row,
with the smallest group of any; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidex.llm.arrays import coded, mixed, row_slices, string_hashes, whole_windows, window_hashes, words
from lexidex.session import materialize

FIRST_ASKED, ASKED_GROWTH = 4, 8
# Bits for each id in the bitmap that ``_rows_of`` broadcasts, and the most it may have (32 MB).
BITS_PER_ID, MAX_BITS = 16, 1 << 28
_DOC_BITS = np.uint64(48)


def _runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of each text, sorted: text number, 48-bit hash, occurrences."""
    flat, offsets = words(texts, lower=True)
    codes, distinct = coded(flat)
    hashes = string_hashes(distinct)[codes]
    runs = window_hashes(hashes, size)
    starts = np.flatnonzero(whole_windows(offsets, size, len(runs)))
    doc = np.searchsorted(offsets, starts, "right") - 1
    runs = runs[starts]
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [window_hashes(hashes[offsets[i]:offsets[i + 1]], int(counts[i]))[0] for i in short]
        doc, runs = np.concatenate([doc, short]), np.concatenate([runs, np.array(whole, np.uint64)])
    keys = np.sort(doc.astype(np.uint64) << _DOC_BITS | runs >> np.uint64(16))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    times = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> _DOC_BITS).astype(np.int64), keys & np.uint64((1 << 48) - 1), times


def signatures(doc: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash of ``n`` weighted sets: the run that holds each register, 0 for none."""
    held = np.zeros(n * registers, np.uint64)
    earliest = np.full(n * registers, np.inf)
    times, turn = np.zeros(len(doc)), 0
    with np.errstate(over="ignore"):
        while len(doc):
            turn += 1
            random = mixed(runs + np.uint64(turn) * np.uint64(0x632BE59BD9B4E019))
            times = times - np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / weights
            spread = mixed(random)
            place = doc * registers + ((spread >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(earliest, place, times)
            won = times == earliest[place]
            held[place[won]] = runs[won]
            left = times < earliest.reshape(n, registers).max(axis=1)[doc]
            doc, runs, weights, times = doc[left], runs[left], weights[left], times[left]
    return held.reshape(n, registers)


def _signed(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, digest of the text and the bucket of each band."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            n = batch.num_rows
            doc, runs, times = _runs(batch.column("text"), size)
            held = signatures(doc, runs, np.log2(1.0 + times), n, bands * rows)
            with np.errstate(over="ignore"):
                bucket = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for row in range(rows):
                    bucket = mixed(bucket * np.uint64(0x9E3779B97F4A7C15) + held[:, row::rows])
            ends = np.searchsorted(doc, np.arange(n + 1))
            some = np.where(np.diff(ends) > 0, bands, 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "digest": batch.column("digest"),
                "buckets": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(some)]).astype(np.int32)),
                    pa.array(bucket[some > 0].reshape(-1).view(np.int64)))})

    return (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text")
            .mapInArrow(signed, "doc_id long, digest string, buckets array<long>"))


def _rows_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may have one of ``ids`` (doc_id): all that do, and a few others.

    The ids are hashed into a bitmap that every task reads, so texts are dropped where they are
    read. It has a fixed number of bits for each id up to ``MAX_BITS``. Beyond that more other rows
    pass."""
    bits = min(MAX_BITS, 1 << max(15, (BITS_PER_ID * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (docs.withColumns({"block": block, "bit": bit}).join(F.broadcast(bitmaps), "block")
            .where(F.getbit(byte, F.col("bit") % 8) == 1).select(docs.columns))


def _run_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """doc_id and the sorted 32-bit hashes of the runs, for each of ``ids``."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            doc, runs, _ = _runs(batch.column("text"), size)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "runs": pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                    None, pa.py_buffer((ends * 4).astype(np.int32)),
                    pa.py_buffer((runs >> np.uint64(16)).astype("<u4"))])})

    rows = _rows_of(ids, docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"))
    return (rows.mapInArrow(hashed, "doc_id long, runs binary")
            .join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def _with_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The pairs (a, b) with the runs of both, x and y."""
    return (pairs.join(runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("x")), "a")
            .join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("y")), "b")
            .select("a", "b", "x", "y"))


def similar(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose run sets reach ``threshold``."""

    def reached(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                if min(len(x), len(y)) >= threshold * max(len(x), len(y)) > 0:
                    both = np.sort(np.concatenate([x, y]))
                    common = np.count_nonzero(both[1:] == both[:-1])
                    keep[row] = common >= threshold * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return _with_runs(pairs, runs).mapInArrow(reached, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked document's group: doc, label. Labels move along
    links and along earlier labels until none changes."""
    ends = links.select("a", "b").union(links.select("b", "a")).distinct().transform(materialize)
    labels = ends.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("doc"), F.least("a", "b").alias("label")).transform(materialize)
    while True:
        near = (ends.join(labels, ends["b"] == labels["doc"]).groupBy("a").agg(F.min("label").alias("near")))
        above = labels.select(F.col("doc").alias("label"), F.col("label").alias("above"))
        moved = (labels.join(near, labels["doc"] == near["a"]).join(above, "label", "left")
                 .select("doc", F.least("label", "near", "above").alias("new"), "label")).transform(materialize)
        labels = moved.select("doc", F.col("new").alias("label"))
        if moved.where("new < label").isEmpty():
            return labels


def _differences(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each run that only one of a pair (hub, doc) holds, with the number of such
    runs (``differing``) and of all runs of both."""

    def differing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            only, sizes = [np.empty(0, np.int64)], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), "<u4").astype(np.int64) for v in (x, y))
                only.append(np.concatenate([np.setdiff1d(x, y) + (1 << 32), np.setdiff1d(y, x)]))
                sizes.append((len(x), len(y)))
            ends = np.cumsum([len(runs) for runs in only]).astype(np.int32)
            hub_size, doc_size = np.array(sizes, np.int64).reshape(-1, 2).T
            yield pa.record_batch({
                "hub": batch.column("a"), "doc": batch.column("b"),
                "hub_size": pa.array(hub_size), "doc_size": pa.array(doc_size),
                "runs": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(only)))})

    return (_with_runs(pairs, runs)
            .mapInArrow(differing, "hub long, doc long, hub_size long, doc_size long, runs array<long>")
            .select("hub", "doc", "hub_size", "doc_size", F.size("runs").alias("differing"), F.explode("runs").alias("run")))


def _ranked(differences: DataFrame) -> DataFrame:
    """``differences`` with ``at``, the place of each run among those of its document, rarest
    first. Runs that only one member has keep their place but are left out."""
    holders = differences.groupBy("hub", "run").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("hub", "doc").orderBy("holders", "run")
    return (differences.join(holders, ["hub", "run"]).withColumn("at", F.row_number().over(rarest))
            .where("holders > 1").drop("holders"))


def _meetings(outside: DataFrame, asked: DataFrame, ranked: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of an outsider (hub, doc, label) and an asked member of its hub that may
    be similar.

    An outsider is too far from the hub to be similar to it. So if it is similar to a member,
    the two share about half or more of the runs in which the member differs from the hub.
    They meet by such a run, among the member's rarest. From their first shared run on, both
    must have enough runs left to reach the threshold."""
    slack = (1 - threshold) / (1 + threshold)
    nearest = F.floor((F.col("differing") + slack * (F.col("hub_size") - F.col("doc_size"))) / 2 - 1e-6)
    left = ranked.join(outside, ["hub", "doc"]).alias("o")
    right = ranked.where(F.col("at") <= F.col("differing") - nearest).join(asked, ["hub", "doc"]).alias("m")
    may_link = (f"o.label != m.label and 1 + least(o.differing - o.at, m.differing - m.at) >= "
                f"(o.differing + m.differing - {slack} * (o.doc_size + m.doc_size)) / 2 - 1e-6")
    return (left.join(right, F.expr(f"o.hub = m.hub and o.run = m.run and {may_link}"))
            .select(F.least("o.doc", "m.doc").alias("a"), F.greatest("o.doc", "m.doc").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, size: int = 5,
                          bands: int = 24, rows: int = 5) -> DataFrame:
    """The group of every document in ``docs`` (doc_id, text): doc_id and ``group_id``, the
    smallest doc_id of the group."""
    signed = _signed(docs, size, bands, rows).transform(materialize)
    firsts = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "buckets")).alias("one")).select(
        "digest", "one.*").transform(materialize)
    members = firsts.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("doc"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "bucket").transform(materialize)
    meetings = members.groupBy("doc").agg(F.sum("n").alias("met"))
    place = F.pmod(F.xxhash64("bucket", "doc"), "n")
    members = members.withColumn("place", place).join(meetings, "doc").transform(materialize)
    hubs = members.groupBy("bucket").agg(F.max(F.struct("met", -F.col("doc"))).alias("top")).select(
        "bucket", (-F.col("top.col2")).alias("hub"))
    members = members.join(hubs, "bucket").transform(materialize)
    met = members.select(F.col("doc").alias("doc_id")).distinct().transform(materialize)
    runs = _run_sets(docs, met, size).transform(materialize)

    pairs = members.where("doc != hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    links = similar(pairs, runs, threshold).transform(materialize)
    labels = components(links)
    members = members.where("n > 2 and doc != hub")
    outside, first, last, ranked = members, 0, FIRST_ASKED, None
    while True:
        hub_labels = labels.select(F.col("doc").alias("hub"), F.col("label").alias("main"))
        outside = (outside.select("bucket", "doc", "hub", "n").join(labels, "doc", "left").join(hub_labels, "hub", "left")
                   .withColumn("own", F.coalesce("label", "doc"))
                   .where(F.col("own") != F.coalesce("main", "hub"))).transform(materialize)
        if outside.isEmpty():
            break
        if ranked is None:
            members = members.join(outside.select("bucket").distinct(), "bucket", "left_semi").transform(materialize)
            met = members.select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
            ranked = _ranked(_differences(met, runs).transform(materialize)).transform(materialize)
        asked = (members.where(F.col("place").between(first, last - 1)).select("hub", "doc").distinct()
                 .join(labels, "doc", "left").select("hub", "doc", F.coalesce("label", "doc").alias("label")))
        askers = outside.select("hub", "doc", F.col("own").alias("label")).distinct()
        pairs = _meetings(askers, asked, ranked, threshold)
        found = similar(pairs, runs, threshold).transform(materialize)
        outside = outside.where(F.col("n") > last)
        first, last = last, last * ASKED_GROWTH
        if not found.isEmpty():
            links = links.union(found)
            labels = components(links)

    groups = firsts.join(labels, firsts["doc_id"] == labels["doc"], "left").select(
        "digest", F.coalesce("label", "doc_id").alias("group_id"))
    return (signed.select("doc_id", "digest").join(groups, "digest")
            .groupBy("doc_id").agg(F.min("group_id").alias("group_id")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates of an earlier document. Rows without ``doc_id``
    stay."""
    later = near_duplicate_groups(docs, **options).where("doc_id != group_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
