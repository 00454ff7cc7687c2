"""Token ids stored in as few bits as the vocabulary needs.

``write_token_ids`` tokenizes documents and writes them in ascending ``doc_id`` order as a
Parquet folder of segments. A segment holds the packed ids of consecutive documents:

* ``part``, ``segment``: the write task and the segment's number within it,
* ``tokens_before``: ids that the same task wrote before this segment,
* ``doc_ids``, ``doc_ends``: the documents and where each one's ids end in the segment,
* ``payload``: the packed ids.

A payload starts with a header (magic, bit width, ids per block, number of ids, number of
blocks) and the byte offset of every block, all little-endian. Each block holds the same
number of ids, so any range of ids is read by unpacking the blocks that it touches.

Defined cases: a null text counts as empty and holds the end id alone; rows that share a
``doc_id`` are all kept, ordered by text; a null ``doc_id`` sorts first; an empty table
gives an empty folder; other columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexidex.llm.arrays import row_slices
from lexidex.llm.token_ids import encode, vocabulary_size

BLOCK_IDS = 4096
_HEADER = struct.Struct("<4sBxxxIQI")
_MAGIC = b"TIDS"

SEGMENTS = ("part int, segment int, tokens_before long, doc_ids array<long>, "
            "doc_ends array<long>, payload binary")
DOCUMENTS = "doc_id long, part int, start long, n_tokens long, ids binary"


def bit_width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int, block_ids: int = BLOCK_IDS) -> bytes:
    """Pack ids of at most ``width`` (1 to 32) bits. ``block_ids`` is a multiple of 8."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"an id needs more than {width} bits")
    blocks = -(-len(ids) // block_ids)
    rows = np.zeros((blocks * block_ids // 8, 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(rows), width), np.uint8)
    for i in range(8):  # eight ids fill exactly ``width`` bytes
        byte, shift = divmod(i * width, 8)
        value = rows[:, i] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            packed[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    start = _HEADER.size + 8 * blocks
    offsets = start + np.arange(blocks, dtype="<u8") * (block_ids * width // 8)
    return (_HEADER.pack(_MAGIC, width, block_ids, len(ids), blocks)
            + offsets.astype("<u8").tobytes() + packed.tobytes())


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the blocks that hold them are read."""
    magic, width, block_ids, total, blocks = _HEADER.unpack_from(payload)
    if magic != _MAGIC:
        raise ValueError("not packed token ids")
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.uint32)
    offsets = np.frombuffer(payload, "<u8", blocks, _HEADER.size)
    first, last = start // block_ids, (stop - 1) // block_ids
    size = block_ids * width // 8
    rows = np.frombuffer(payload, np.uint8, (last - first + 1) * size, int(offsets[first]))
    rows = rows.reshape(-1, width)
    ids = np.empty((len(rows), 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(8):
        byte, shift = divmod(i * width, 8)
        value = rows[:, byte].astype(np.uint64)
        for k in range(1, (shift + width + 7) // 8):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        ids[:, i] = (value >> np.uint64(shift)) & mask
    return ids.reshape(-1)[start - first * block_ids:stop - first * block_ids]


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> str:
    """Tokenize ``docs`` (doc_id, text) and write their ids below ``path``, which must not
    exist yet. ``end_id`` closes every document."""

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = bit_width(max(vocabulary_size(tokenizer_file), end_id + 1))
        part, before = TaskContext.get().partitionId(), 0
        for number, rows in enumerate(row_slices(batches)):
            ids, offsets = encode(rows.column("text"), tokenizer_file, end_id)
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()),
                "segment": pa.array([number], pa.int32()),
                "tokens_before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "doc_ends": pa.array([offsets[1:]], pa.list_(pa.int64())),
                "payload": pa.array([pack(ids, width)], pa.binary())})
            before += len(ids)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)
    return path


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ends = np.asarray(batch.column("doc_ends")[row].values, np.int64)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            ids = unpack(batch.column("payload")[row].as_buffer())
            bounds = np.concatenate([starts[:1], ends]).astype(np.int32) * 4
            yield pa.record_batch({
                "doc_id": batch.column("doc_ids")[row].values,
                "part": pa.array(np.full(len(ends), batch.column("part")[row].as_py(), np.int32)),
                "start": pa.array(starts + batch.column("tokens_before")[row].as_py()),
                "n_tokens": pa.array(ends - starts),
                "ids": pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])})


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written folder: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    stored = spark.read.schema(SEGMENTS).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.element_at("doc_ends", -1)).alias("size"))
    # One row for each write task, whatever the size of the table.
    before = F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = sizes.select("part", before.alias("base"))
    return (stored.mapInArrow(_documents, DOCUMENTS)
            .join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"))
