"""Phrases found in texts by blocks.

Frequent words stand next to each other in most documents, so the places where a phrase might
begin are far more rows than both tables. Here phrases and documents are dealt into blocks, and
one task looks up a block of phrases in a block of documents: the phrases form a tree of words,
and all places of a text go down the tree together. Only finished counts leave the task. The
rows moved are the phrases and the texts, once for each block of the other side.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.session import materialize

# The search runs in Python workers; shipping this module by value means the workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most phrases and characters of text in a block, and the fewest characters worth a block of their own.
PHRASES_PER_BLOCK = 2_000_000
TEXT_PER_BLOCK = 64_000_000
LITTLE_TEXT = 1_000_000
# Words that go down the tree at a time, and rows handed on at a time.
WORDS = 1_000_000
ROWS = 1_000_000


class PhraseTree:
    """Phrases (query_id, words) by their first words, then the next, and so on."""

    def __init__(self, phrases: pa.Table):
        listed = phrases["words"].combine_chunks()
        length = pc.list_value_length(listed).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = listed.flatten()
        self.queries, self.words, self.levels = phrases["query_id"].combine_chunks(), pc.unique(flat), []
        word = pc.index_in(flat, value_set=self.words).to_numpy(zero_copy_only=False).astype(np.int64)
        first, node = np.cumsum(length) - length, np.zeros(len(length), np.int64)
        for depth in range(length.max(initial=0)):
            longer = np.flatnonzero(length > depth)
            steps, node[longer] = np.unique(node[longer] * len(self.words) + word[first[longer] + depth], return_inverse=True)
            ended = np.flatnonzero(length == depth + 1)
            ended = ended[np.argsort(node[ended], kind="stable")]
            self.levels.append((steps, np.searchsorted(node[ended], np.arange(len(steps) + 1)), ended))

    def matches(self, docs: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Queries, documents and how often the one's phrase stands in the other."""
        length = pc.list_value_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        word = pc.fill_null(pc.index_in(texts.flatten(), value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        doc, end = np.repeat(np.arange(len(length)), length), np.cumsum(length)
        place, node = np.arange(len(word)), np.zeros(len(word), np.int64)
        for depth, (steps, bounds, ended) in enumerate(self.levels):
            inside = place + depth < end[doc[place]]
            place, node = place[inside], node[inside]
            known = word[place + depth] >= 0
            place, node = place[known], node[known]
            key = node * len(self.words) + word[place + depth]
            node = np.minimum(np.searchsorted(steps, key), len(steps) - 1)
            held = steps[node] == key
            place, node = place[held], node[held]
            asked = np.diff(bounds)
            whole = asked[node] > 0
            pair, n = np.unique(node[whole] * len(length) + doc[place[whole]], return_counts=True)
            found, where = np.divmod(pair, len(length))
            rows = np.cumsum(asked[found])
            cuts = np.searchsorted(rows, np.arange(ROWS, rows[-1], ROWS)) if len(rows) else []
            for start, stop in pairwise(np.unique([0, *cuts, len(pair)])):
                part = slice(start, stop)
                times = asked[found[part]]
                query = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(bounds[found[part]], times)
                yield (self.queries.take(pa.array(ended[query])), docs.take(pa.array(np.repeat(where[part], times))),
                       np.repeat(n[part], times))


def _look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matches of one block, whose phrases come before its texts."""
    phrases, tree = [], None
    for batch in batches:
        n = batch.num_rows - (pc.sum(batch.column("is_text")).as_py() or 0)
        if n:
            phrases.append(batch.slice(0, n))
        texts = batch.slice(n)
        if not phrases or not texts.num_rows:
            continue
        tree = tree or PhraseTree(pa.Table.from_batches(phrases))
        size = np.cumsum(pc.list_value_length(texts.column("words")).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // WORDS)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), texts.num_rows]):
            part = texts.slice(start, stop - start)
            for found in tree.matches(part.column("doc_id"), part.column("words")):
                yield pa.record_batch([*found[:2], pa.array(found[2])], ["query_id", "doc_id", "n_matches"])


def find_phrases(phrases: DataFrame, docs: DataFrame, words: F.Column, size: F.Column) -> DataFrame:
    """(query_id, doc_id, n_matches) for (query_id, terms) phrases: how often the phrase's words,
    lower-cased, follow each other among the ``words`` of each of ``docs``. Empty phrases and phrases
    holding NULL match nothing; overlapping matches count separately.

    ``words`` is an expression over the columns of ``docs``, worked out after the documents have moved, and
    ``size`` about the number of characters in them."""
    spark = docs.sparkSession
    usable = (phrases.where((F.size("terms") > 0) & ~F.exists("terms", lambda t: t.isNull()))
              .select("query_id", F.transform("terms", F.lower).alias("terms")).transform(materialize))
    text = docs.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    by_phrase = max(1, math.ceil(usable.count() / PHRASES_PER_BLOCK))
    by_doc = max(1, math.ceil(text / TEXT_PER_BLOCK),
                 min(3 * spark.sparkContext.defaultParallelism, math.ceil(text / LITTLE_TEXT)))

    def dealt(key: str, n: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = (usable.withColumn("_phrases", dealt("query_id", by_phrase)).withColumn("_docs", every(by_doc))
             .withColumn("is_text", F.lit(False)))
    held = (docs.withColumn("_docs", dealt("doc_id", by_doc)).withColumn("_phrases", every(by_phrase))
            .withColumn("is_text", F.lit(True)))
    types = [f"{c} {t.schema[c].dataType.simpleString()}" for t, c in ((phrases, "query_id"), (docs, "doc_id"))]
    return (asked.unionByName(held, allowMissingColumns=True)
            .repartitionById(by_phrase * by_doc, F.col("_phrases") * by_doc + F.col("_docs"))
            .sortWithinPartitions("is_text")
            .select("is_text", "query_id", "doc_id", F.coalesce(F.when(F.col("is_text"), words).otherwise(F.col("terms")),
                                                                F.array().cast("array<string>")).alias("words"))
            .mapInArrow(_look_up, ", ".join([*types, "n_matches long"])))
