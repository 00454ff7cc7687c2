"""Documents packed into training sequences by minimum bin slack.

Every document is cut into pieces of the sequence length and a shorter rest. Only the
number of pieces of each length matters for the plan, and there are at most as many
lengths as a sequence has tokens, so the plan is made once from this short histogram,
whatever the size of the corpus. For each sequence the longest remaining piece is taken
and a subset-sum over the remaining lengths, held in the bits of one integer, finds the
multiset that fills the window closest to its capacity. The multiset is used as often as
the counts allow. Pieces are then numbered within their length and looked up in the plan.

Defined cases: a null text counts as empty and holds the end id alone; rows that share a
``doc_id`` are packed separately; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidex.llm.arrays import row_slices
from lexidex.llm.token_ids import encode
from lexidex.session import materialize

PIECES = ("doc_id long, start long, length long, doc_tokens long, "
          "part int, nth long, ids binary")


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and cut it into pieces of
    at most ``capacity`` ids. ``part`` and ``nth`` number the pieces of one length within a
    task; ``ids`` are little-endian unsigned 32-bit integers."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows in row_slices(batches):
            ids, offsets = encode(rows.column("text"), tokenizer_file, end_id)
            tokens = np.diff(offsets)
            number = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), number)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * capacity
            length = np.minimum(tokens[doc] - start, capacity)
            nth = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
            seen += np.bincount(length, minlength=capacity + 1)
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").take(pa.array(doc)),
                "start": pa.array(start), "length": pa.array(length),
                "doc_tokens": pa.array(tokens[doc]),
                "part": pa.array(np.full(len(doc), part, np.int32)), "nth": pa.array(nth),
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum is closest to ``room`` without
    exceeding it. Bit s of ``reach`` is set when some multiset sums to s."""
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Runs of equal sequences, and the number of sequences. A run's row holds: length,
    number of the first piece of that length, pieces in each sequence, first sequence,
    offset of the first piece in its sequence."""
    counts, used, runs, sequence = dict(histogram), {x: 0 for x in histogram}, [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fill({k: n for k, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * repeats
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5), sequence


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (length, part, nth and any others)."""
    pieces = materialize(pieces)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).transform(materialize)
    # At most ``capacity`` rows reach the driver.
    lengths = by_part.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    runs, _ = plan(dict(zip(lengths["length"].tolist(), lengths["n"].tolist())), capacity)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    bases = by_part.select("part", "length", before.alias("before"))
    numbered = (pieces.join(bases, ["part", "length"])
                .withColumn("nth", F.col("nth") + F.col("before")).drop("part", "before"))
    span = 1 << 44
    keys = runs[:, 0] * span + runs[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            nth = batch.column("nth").to_numpy(zero_copy_only=False)
            run = runs[np.searchsorted(keys, length * span + nth, "right") - 1].reshape(-1, 5)
            turn, place_in = np.divmod(nth - run[:, 1], run[:, 2])
            columns = {n: batch.column(n) for n in batch.schema.names if n != "nth"}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(run[:, 3] + turn),
                "offset": pa.array(run[:, 4] + place_in * length)})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "nth"]
    return numbered.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """``docs`` as pieces of training sequences, with their ids."""
    return pack_pieces(cut_pieces(docs, tokenizer_file, end_id, capacity), capacity)
