"""Spelling correction with the character-multiset similarity ratio.

ratio(q, w) = 2M / (len(q) + len(w)), where M is the number of characters the two
words share as multisets (order ignored, so anagrams score 1.0); lengths are in code
points.

Scoring is all words against all words, so it is done in blocks: the unknown words and
the vocabulary are each hashed into blocks of bounded size, every pair of blocks is
formed by an equi-join on the vocabulary block number, and a vectorised numpy kernel
scores one pair of blocks at a time inside its task. Only the best few candidates per
pair of blocks leave the kernel (or every pair with ratio > 0, where that is the
result), so no pair row is materialised for the ranking. Two words of lengths a and b reach at
most 2 * min(a, b) / (a + b), so the search for the best few goes from equal lengths outwards
and ends when no other length can still win.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexidex.operators.ranking import top_k
from lexidex.session import materialize

# The kernels below run in Python workers; shipping this module by value means the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM_BLOCK = 1024
VOCAB_BLOCK = 8192
# Rows of scored pairs that a task holds before it hands them on.
FRAME_ROWS = 1 << 17
# A record above this ratio ends the walk of the original speller.
EARLY_EXIT_RATIO = 0.9

SCORE_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("ratio", T.DoubleType()),
])

CHAIN_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("vb", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("ratio", T.DoubleType()),
])


def _code_points(s: str) -> np.ndarray:
    return np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)


class _WordBlock:
    """Character counts of a block of words, one contiguous column per character."""

    def __init__(self, words: list[str]):
        self.words = np.array(words, dtype=object)
        self.lengths = np.fromiter((len(w) for w in words), dtype=np.int64,
                                   count=len(words))
        codes = _code_points("".join(words))
        alphabet, inverse = np.unique(codes, return_inverse=True)
        rows = np.repeat(np.arange(len(words)), self.lengths)
        width = len(alphabet)
        flat = np.bincount(inverse * len(words) + rows, minlength=len(words) * width)
        self.columns = flat.reshape(width, len(words)).astype(np.int32)
        self.index = {chr(c): i for i, c in enumerate(alphabet.tolist())}

    def ratios(self, term: str) -> np.ndarray:
        """ratio of ``term`` against every word of the block (0 where nothing is
        shared)."""
        shared = np.zeros(len(self.words), dtype=np.int32)
        for char, count in Counter(term).items():
            col = self.index.get(char)
            if col is not None:
                shared += np.minimum(self.columns[col], count)
        return 2.0 * shared / (len(term) + self.lengths)


def _letters(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of ``words``: the place of the word, and a number for the letter and how often it came
    before in the word. Two words share as many letters as they have such numbers in common."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.repeat(np.arange(len(words)), lengths) << 21 | _code_points("".join(words)).astype(np.int64)
    letters.sort()
    begins = np.flatnonzero(np.diff(letters, prepend=-1))
    before = np.arange(len(letters)) - np.repeat(begins, np.diff(begins, append=len(letters)))
    return letters >> 21, (letters & (1 << 21) - 1) << 32 | before


def _letter_table(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One row for each word with a 1 at the place in ``places`` of each of its letters (see ``_letters``).
    The product of two rows is then the number of letters that the words share."""
    row, letter = _letters(words)
    found = np.zeros((len(words), len(places)), np.float32)
    known = np.isin(letter, places)
    found[row[known], np.searchsorted(places, letter[known])] = 1
    return found


def nearest(terms: list[str], words: list[str], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` best of ``words`` with ratio > 0 for every one of ``terms``, by ratio descending, then
    word ascending: places in ``terms``, words, ratios, and the number of pairs scored."""
    words = np.array(sorted(words, key=lambda w: (len(w), w)), dtype=object)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places = np.unique(_letters(words)[1])
    table = _letter_table(words, places)
    asked = np.fromiter(map(len, terms), np.int64, len(terms))
    terms, found, scored = np.array(terms, dtype=object), [], 0
    for length in np.unique(asked).tolist():
        group = np.flatnonzero(asked == length)
        letters = _letter_table(terms[group], places)
        best = np.zeros((len(group), k))
        others = sorted(np.unique(lengths).tolist(), key=lambda x: -2 * min(x, length) / (x + length))
        for other in others:
            open_ = np.flatnonzero(best[:, -1] <= 2 * min(other, length) / (other + length))
            if not len(open_):
                break
            first, last = np.searchsorted(lengths, [other, other + 1])
            shared = letters[open_] @ table[first:last].T
            scored += shared.size
            # Most words already have better candidates than this length gives, so they need no ranking.
            able = 2.0 * shared.max(axis=1).astype(np.float64) / (length + other) >= best[open_, -1]
            open_, shared = open_[able], shared[able]
            # Words of one length stand in order, so an earlier one of equal score comes first.
            order = shared * (last - first) - np.arange(last - first)
            top = np.argpartition(-order, min(k, last - first) - 1)[:, :k]
            ratio = 2.0 * np.take_along_axis(shared, top, 1).astype(np.float64) / (length + other)
            best[open_] = -np.sort(-np.hstack([best[open_], ratio]))[:, :k]
            found.append((np.repeat(group[open_], top.shape[1]), first + top.ravel(), ratio.ravel()))
    term, word, ratio = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
    some = ratio > 0
    term, word, ratio = term[some], words[word[some]], ratio[some]
    order = np.lexsort((np.unique(word.astype(str), return_inverse=True)[1], -ratio, term)) if len(term) else term
    term, word, ratio = term[order], word[order], ratio[order]
    rank = np.arange(len(term)) - np.searchsorted(term, term)
    return term[rank < k], word[rank < k], ratio[rank < k], scored


class _Rows:
    """Column buffers of kernel output, turned into one frame."""

    def __init__(self, *names):
        self.names = names
        self.parts = {n: [] for n in names}
        self.size = 0

    def add(self, **cols):
        size = max(len(v) for v in cols.values() if isinstance(v, np.ndarray))
        self.size += size
        for n in self.names:
            v = cols[n]
            self.parts[n].append(v if isinstance(v, np.ndarray) else np.full(size, v, dtype=object))

    def frame(self):
        if not self.parts[self.names[0]]:
            return None
        return pd.DataFrame({n: np.concatenate(self.parts[n]) for n in self.names})


def _score_pairs(batches):
    """Every pair of words that share a letter, in frames of about ``FRAME_ROWS`` rows: a pair of
    blocks has millions."""
    for pdf in batches:
        for terms, words in zip(pdf["terms"], pdf["words"]):
            block = _WordBlock(sorted(words))
            out = _Rows("term", "candidate", "ratio")
            for term in terms:
                ratio = block.ratios(term)
                if ratio.any():
                    out.add(term=term, candidate=block.words[ratio > 0], ratio=ratio[ratio > 0])
                if out.size >= FRAME_ROWS:
                    yield out.frame()
                    out = _Rows("term", "candidate", "ratio")
            frame = out.frame()
            if frame is not None:
                yield frame


def _best_pairs(k: int):
    def run(batches):
        for pdf in batches:
            for terms, words in zip(pdf["terms"], pdf["words"]):
                term, word, ratio, _ = nearest(list(terms), list(words), k)
                yield pd.DataFrame({"term": np.array(terms, dtype=object)[term], "candidate": word, "ratio": ratio})
    return run


def _record_chains(batches):
    """Per term and vocabulary block: the words that beat every earlier word of the
    block in walk order, starting from 0."""
    for pdf in batches:
        out = _Rows("term", "vb", "pos", "candidate", "ratio")
        for vb, terms, entries in zip(pdf["vb"], pdf["terms"], pdf["words"]):
            block = _WordBlock([e["word"] for e in entries])
            for term in terms:
                ratio = block.ratios(term)
                running = np.maximum.accumulate(np.concatenate(([0.0], ratio)))[:-1]
                sel = np.nonzero(ratio > running)[0]
                if len(sel):
                    out.add(term=term, vb=np.full(len(sel), int(vb), dtype=np.int64),
                            pos=sel.astype(np.int64), candidate=block.words[sel],
                            ratio=ratio[sel])
        frame = out.frame()
        if frame is not None:
            yield frame


def _hash_blocks(df: DataFrame, column: str, size: int, name: str,
                 values: F.Column | None = None) -> tuple[DataFrame, int]:
    """Group ``df`` into hash blocks of about ``size`` rows each. The input is written
    to the checkpoint folder first, since it is read to count it and to block it."""
    df = df.transform(materialize)
    n = df.count()
    n_blocks = max(1, math.ceil(n / size))
    block = F.pmod(F.xxhash64(column), F.lit(n_blocks))
    grouped = (df.withColumn(name, block).groupBy(name)
               .agg(F.collect_list(values if values is not None else F.col(column))
                    .alias("items")))
    return grouped, n_blocks


def _paired_blocks(unknown: DataFrame, vocab: DataFrame) -> DataFrame:
    """(tb, vb, terms, words): every pair of an unknown-word block and a vocabulary
    block, formed by an equi-join on the vocabulary block number."""
    terms, n_tb = _hash_blocks(unknown.select("term").distinct(), "term", TERM_BLOCK, "tb")
    words, n_vb = _hash_blocks(vocab.select("term").distinct(), "term", VOCAB_BLOCK, "vb")
    fanned = terms.select("tb", F.col("items").alias("terms"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.lit(n_vb - 1).cast("bigint"))).alias("vb"))
    pairs = fanned.join(words.withColumnRenamed("items", "words"), "vb")
    return _spread(pairs, n_tb * n_vb)


def _spread(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Give every pair of blocks its own task, so tasks grow with the words; the
    rows are few but heavy, so size-based coalescing must not merge them."""
    return pairs.repartition(max(1, n_pairs))


def spell_score(unknown: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, candidate, ratio) for every unknown word and vocabulary word sharing at
    least one character."""
    pairs = _paired_blocks(unknown, vocab).select("terms", "words")
    return pairs.mapInPandas(_score_pairs, SCORE_SCHEMA)


def spell_suggest(unknown: DataFrame, vocab: DataFrame, k: int = 3) -> DataFrame:
    """(term, rank, candidate, ratio): the k best candidates of every unknown word by
    ratio descending, then candidate ascending. Words without any candidate give no
    rows. Each pair of blocks keeps its own best k; a bounded window keeps the best k
    of those per word."""
    pairs = _paired_blocks(unknown, vocab).select("terms", "words")
    scored = pairs.mapInPandas(_best_pairs(k), SCORE_SCHEMA)
    return (top_k(scored, ["term"], [F.desc("ratio"), F.asc("candidate")], k)
            .select("term", F.col("rank").cast("int"), "candidate", "ratio"))


def misspellings(vocab: DataFrame) -> DataFrame:
    """(kind, term, misspelt): every vocabulary word of two or more characters with one character
    ``lost`` or two neighbours ``swapped``. Strings that are words themselves are left out, since
    nobody would correct them."""
    term, length = F.col("term"), F.length("term")

    def lost(i: F.Column) -> F.Column:
        return F.concat(term.substr(F.lit(1), i - 1), term.substr(i + 1, length))

    def swapped(i: F.Column) -> F.Column:
        return F.concat(term.substr(F.lit(1), i - 1), term.substr(i + 1, F.lit(1)), term.substr(i, F.lit(1)),
                        term.substr(i + 2, length))

    words = vocab.select("term").distinct().where(length >= 2)
    made = [words.select(F.lit(kind).alias("kind"), "term", F.explode(F.array_distinct(
                F.transform(F.sequence(F.lit(1), last), error))).alias("misspelt"))
            for kind, last, error in (("lost", length, lost), ("swapped", length - 1, swapped))]
    return made[0].unionByName(made[1]).join(vocab.select(F.col("term").alias("misspelt")), "misspelt", "left_anti")


def speller_check(vocab: DataFrame, k: int = 3) -> DataFrame:
    """(kind, length, n_tests, n_first, n_top3): for every kind of error and length of the original
    word, how many misspellings there are, and for how many the speller puts the original first or
    among its best ``k``. Each distinct misspelling is corrected once."""
    tests = misspellings(vocab).transform(materialize)
    found = (spell_suggest(tests.select(F.col("misspelt").alias("term")), vocab, k)
             .select(F.col("term").alias("misspelt"), F.col("candidate").alias("term"), "rank"))
    return (tests.join(found, ["misspelt", "term"], "left")
            .groupBy("kind", F.length("term").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_tests"), F.count_if(F.col("rank") == 1).alias("n_first"),
                 F.count("rank").alias("n_top3")))


def early_exit_replay(unknown: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, rank, candidate, ratio) as the original speller finds them: it walks the
    vocabulary in set order, keeps each word that beats the best so far, stops after
    the first such word above 0.9, and returns the last record holder (rank 1) and
    the two before it (ranks 2 and 3).

    Set order is modelled as ascending xxhash64 of the word, then the word. The
    vocabulary is cut into contiguous ranges of that order; each range yields its
    local record chain, and a window over the chains of a word (bounded by the number
    of ranges times the chain length) keeps the global records."""
    key = F.xxhash64("term")
    words = vocab.select("term").distinct()
    n = words.count()
    n_vb = max(1, math.ceil(n / VOCAB_BLOCK))
    # xxhash64 is uniform over the longs, so equal-width ranges are balanced.
    vb = F.floor((key.cast("double") / F.lit(2.0 ** 64) + 0.5) * n_vb).cast("bigint")
    vb = F.least(F.greatest(vb, F.lit(0).cast("bigint")), F.lit(n_vb - 1).cast("bigint"))
    ranges = (words.withColumn("vb", vb)
              .groupBy("vb")
              .agg(F.array_sort(F.collect_list(F.struct(key.alias("h"),
                                                        F.col("term").alias("word"))))
                   .alias("words")))
    terms, n_tb = _hash_blocks(unknown.select("term").distinct(), "term", TERM_BLOCK, "tb")
    fanned = terms.select(F.col("items").alias("terms"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.lit(n_vb - 1).cast("bigint"))).alias("vb"))
    chains = (_spread(fanned.join(ranges, "vb"), n_tb * n_vb).select("vb", "terms", "words")
              .mapInPandas(_record_chains, CHAIN_SCHEMA))
    walk = Window.partitionBy("term").orderBy("vb", "pos")
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    records = (chains
               .withColumn("_best_before", F.coalesce(F.max("ratio").over(before), F.lit(0.0)))
               .where(F.col("ratio") > F.col("_best_before"))
               .withColumn("_stopped", F.coalesce(
                   F.max((F.col("ratio") > EARLY_EXIT_RATIO).cast("int")).over(before),
                   F.lit(0)))
               .where(F.col("_stopped") == 0))
    back = Window.partitionBy("term").orderBy(F.desc("vb"), F.desc("pos"))
    return (records.withColumn("rank", F.row_number().over(back))
            .where(F.col("rank") <= 3)
            .select("term", F.col("rank").cast("int"), "candidate", "ratio"))
