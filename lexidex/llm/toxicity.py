"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, hashed to rows of an embedding table, and its
vector is their average, so an unseen misspelling shares most of its vector with the word.
A window of words averages its words, and a linear softmax judges the window. A text is as
toxic as its worst window; one insult counts as much in a long text as in a short one.

Each n-gram starts from its log odds between the classes, counted over about ``max_counted``
labelled documents at most, so a rare insult is known too. From there, embeddings and softmax are
trained together in numpy on at most ``max_labelled`` labelled documents of up to ``MAX_CHARS``
characters. Both samples hold as many of each class where there are enough, chosen by a hash of
their ids. Only ids and labels of the samples travel to the documents; no text is shuffled.
Every whole text is scored where it lies.

Defined cases: a null or empty text gets the score of a window without evidence; labels other
than 0 and 1 and labels of missing documents are ignored; without labels of both classes
every score is 0; repeated rows are scored alike; other columns but ``text`` pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.llm.arrays import coded, row_slices, whole_windows, window_hashes, words

GRAMS = (3, 4, 5)
ROWS = 1 << 18
HALF_TRUST = 20  # texts that let an n-gram's vector move half as far as a common one's
PRIOR_TEXTS = 2  # texts without evidence that are added to each n-gram's counts
WINDOW = 3
MAX_CHARS = 50_000  # longest text to train on, which bounds what the driver receives


class Model(NamedTuple):
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


def subwords(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all n-grams of all words, word by word, and where each word's begin."""
    marked = pc.binary_join_element_wise(pa.scalar("<"), distinct, pa.scalar(">"), "")
    size = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    word, row = [], []
    for n in GRAMS:
        grams = window_hashes(letters, n)
        starts = np.flatnonzero(whole_windows(offsets, n, len(grams)))
        word.append(np.searchsorted(offsets, starts, "right") - 1)
        row.append((grams[starts] % np.uint64(ROWS)).astype(np.int64))
    word, row = np.concatenate(word), np.concatenate(row)
    order = np.argsort(word, kind="stable")
    return row[order], np.searchsorted(word[order], np.arange(len(size) + 1))


def _windows(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of ``values`` over the window that starts at each word, cut at the text's end, and
    the windows' lengths."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    starts = np.arange(len(values))
    ends = np.minimum(starts + WINDOW, np.repeat(offsets[1:], np.diff(offsets)))
    # A window that the text's end cuts short counts as if ordinary words filled it.
    return (total[ends] - total[starts]) / WINDOW, ends


def train(texts: pa.Array, toxic: np.ndarray, counts: np.ndarray, steps: int = 40, size: int = 8, seed: int = 1) -> Model:
    """Fit embeddings and softmax together; each step moves every text's worst window.
    Table rows start from their ``counts`` in texts of each class (the last column counts all
    texts). Rows of few texts move less, so no text is learnt by heart."""
    flat, offsets = words(texts, lower=True)
    codes, distinct = coded(flat)
    rows, first = subwords(distinct)
    per_word = np.diff(first)
    seen, whole = counts[:, :-1], counts[:, -1:]
    share = (seen + PRIOR_TEXTS * whole / whole.sum()) / whole
    trust = (seen.sum(axis=0) / (seen.sum(axis=0) + HALF_TRUST))[:, None]
    random = np.random.default_rng(seed)
    model = Model(random.normal(0, 0.1, (ROWS, size)) * trust, random.normal(0, 0.1, (size, 2)), np.zeros(2))
    model.embeddings[:, 0] = np.log(share[1] / share[0])
    model.softmax[0] = -0.5, 0.5
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    some = np.flatnonzero(np.diff(offsets))
    truth = np.eye(2)[toxic[some]]
    for step in range(1, steps + 1):
        lean = model.embeddings @ (model.softmax[:, 1] - model.softmax[:, 0])
        means, ends = _windows((np.add.reduceat(lean[rows], first[:-1]) / per_word)[codes], offsets)
        best = np.flatnonzero(means == np.repeat(np.maximum.reduceat(means, offsets[some]), np.diff(offsets)[some]))
        _, only = np.unique(np.searchsorted(offsets, best, "right"), return_index=True)
        start, end = best[only], ends[best[only]]
        place = start[:, None] + np.arange(WINDOW)
        text, turn = np.nonzero(place < end[:, None])
        word = codes[place[text, turn]]
        # The table rows of every word in the chosen windows, and each one's share.
        count = per_word[word]
        row = rows[np.repeat(first[word] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        text, part = np.repeat(text, count), np.repeat(1 / (count * WINDOW), count)
        window = np.stack([np.bincount(text, model.embeddings[row, k] * part, len(some)) for k in range(size)], axis=1)
        logits = window @ model.softmax + model.bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - truth) / len(some)
        back = error @ model.softmax.T
        to_rows = np.stack([np.bincount(row, back[text, k] * part, ROWS) for k in range(size)], axis=1)
        slopes = to_rows, window.T @ error, error.sum(axis=0)
        for value, (mean, square), slope, pace in zip(model, moments, slopes, (trust, 1, 1)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= 0.05 * pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return model


def class_counts(labelled: DataFrame) -> np.ndarray:
    """In how many ``labelled`` texts (text, toxic) of each class each table row occurs, and in
    the last column all texts of the class."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, ROWS + 1), np.int64)
        for batch in row_slices(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            seen[:, ROWS] += np.bincount(toxic, minlength=2)
            flat, offsets = words(batch.column("text"), lower=True)
            if not len(flat):
                continue
            codes, distinct = coded(flat)
            rows, first = subwords(distinct)
            for kind, (start, stop) in zip(toxic.tolist(), pairwise(offsets.tolist())):
                word = np.unique(codes[start:stop])
                count = first[word + 1] - first[word]
                seen[kind, np.unique(rows[np.repeat(first[word] - np.cumsum(count) + count, count) + np.arange(count.sum())])] += 1
        some = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch({"row": pa.array(some), "harmless": pa.array(seen[0, some]), "toxic": pa.array(seen[1, some])})

    found = (labelled.mapInArrow(counted, "row long, harmless long, toxic long")
             .groupBy("row").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, ROWS + 1))
    counts[:, found["row"].to_numpy()] = found["harmless"].to_numpy(), found["toxic"].to_numpy()
    return counts


def score(texts: pa.Array, lean: np.ndarray, bias: float) -> np.ndarray:
    """Toxicity of each text. ``lean`` is how far each table row moves the softmax."""
    flat, offsets = words(texts, lower=True)
    worst = np.zeros(len(offsets) - 1)
    if len(flat):
        codes, distinct = coded(flat)
        rows, first = subwords(distinct)
        word = np.add.reduceat(lean[rows], first[:-1]) / np.diff(first)
        some = np.flatnonzero(np.diff(offsets))
        worst[some] = np.maximum.reduceat(_windows(word[codes], offsets)[0], offsets[some])
    return 1 / (1 + np.exp(-np.clip(worst + bias, -700, 700)))


def _sampled(known: DataFrame, most: int) -> DataFrame:
    """All labelled ids (doc_id, toxic), or about half of ``most`` of each class that has more."""
    place, share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), F.lit(0)
    for r in known.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == r["toxic"], int((1 << 30) * min(1.0, most / 2 / r["count"]))).otherwise(share)
    return known.where(place < share)


def score_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 3000,
                    max_counted: int = 200_000) -> DataFrame:
    """``docs`` (doc_id, text) with ``score``, learnt from ``labels`` (doc_id, toxic)."""
    order = F.xxhash64("doc_id")
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = [known.where(F.col("toxic") == k).orderBy(order).limit(max_labelled // 2) for k in (0, 1)]
    chosen = F.broadcast(sample[0].union(sample[1]))  # at most ``max_labelled`` short rows
    labelled = (docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= MAX_CHARS)
                .join(chosen, "doc_id").select("text", "toxic").toArrow().combine_chunks())
    toxic = labelled["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic.tolist())) < 2:
        return docs.drop("text", "score").withColumn("score", F.lit(0.0))
    counted = F.broadcast(_sampled(known, max_counted))  # about ``max_counted`` short rows at most
    counts = class_counts(docs.select("doc_id", "text").join(counted, "doc_id").select("text", F.col("toxic").cast("long")))
    model = train(labelled["text"].combine_chunks(), toxic, counts)
    lean = model.embeddings @ (model.softmax[:, 1] - model.softmax[:, 0])
    sent = docs.sparkSession.sparkContext.broadcast((lean, float(model.bias[1] - model.bias[0])))
    docs = docs.drop("score")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            found = score(rows.column("text"), *sent.value)
            yield pa.record_batch({n: rows.column(n) for n in rows.schema.names if n != "text"} | {"score": pa.array(found)})

    return docs.mapInArrow(scored, docs.drop("text").schema.add("score", "double"))
