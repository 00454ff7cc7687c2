"""Term statistics and weights: counts, TF, document frequency, IDF, TF-IDF, BM25.

Counts come from one aggregation per (term, document). Texts are shuffled by document first, so
all tokens of a document are counted in the task that produces them, and no token or count moves.
The document length travels on each token row as a grouping key, which avoids joining a length
table back. Corpus
totals (N, mean length) are scalar subqueries, planned once and inlined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import ascii_tokens, snippet_words, unicode_words
from lexidex.operators.ranking import split_rank
from lexidex.operators.tokens import (by_document, line_scan, tokenize_ascii, tokenize_words,
                                      with_ascii_length, with_word_length)
from lexidex.session import materialize

BM25_K1 = 1.2
BM25_B = 0.75


def ascii_counts(docs: DataFrame, vocab: DataFrame | None = None,
                 line_lists: bool = False) -> DataFrame:
    """(term, doc_id, doc_len, n, first_line[, line_nos]) over ASCII tokens.

    With ``vocab`` (a one-column ``term`` table) only its words are kept; per-term statistics
    are unaffected by this, and doc_len still counts every token."""
    tokens = tokenize_ascii(_lines_by_document(docs), keep=("doc_len",))
    aggs = [F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")]
    if line_lists:
        aggs.append(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    return _only(tokens.groupBy("term", "doc_id", "doc_len").agg(*aggs), vocab)


def _lines_by_document(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, doc_len) with all lines of a document in one task."""
    return line_scan(with_ascii_length(by_document(docs)), keep=("doc_len",))


def _only(rows: DataFrame, words: DataFrame | None) -> DataFrame:
    return rows if words is None else rows.join(words, "term", "left_semi")


def matched_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``ascii_counts`` of ``words`` (term) with ``matched``: the word's first line shows it as a word
    of its own, in lower case (see ``snippet_words``).

    A line gives one row for each token and one more, which counts as 0, for each word that it
    shows. The smallest of both tells the first line and whether the word is shown there, so
    no line has to be fetched to know which postings are hits."""
    lines = (_lines_by_document(docs).withColumn("found", ascii_tokens(F.col("line")))
             .withColumn("shown", F.array_intersect("found", snippet_words(F.col("line")))))
    rows = F.concat(*(F.transform(column, lambda term: F.struct(term.alias("term"), F.lit(n).alias("n")))
                      for column, n in (("found", 1), ("shown", 0))))
    first = F.min(2 * F.col("line_no").cast("bigint") + F.col("token.n"))
    counts = (lines.select("doc_id", "line_no", "doc_len", F.explode(rows).alias("token"))
              .groupBy("token.term", "doc_id", "doc_len").agg(F.sum("token.n").alias("n"), first.alias("first")))
    return _only(counts, words).select("term", "doc_id", "doc_len", "n", F.shiftright("first", 1).cast("int").alias("first_line"),
                                       (F.col("first") % 2 == 0).alias("matched"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """Adds tf = n / doc_len as a double."""
    return counts.withColumn("tf", F.col("n") / F.col("doc_len"))


def n_docs(docs: DataFrame) -> F.Column:
    """The number of documents, as a scalar subquery column."""
    return docs.select(F.count(F.lit(1))).scalar()


def idf_of(df_col: F.Column, n_col: F.Column) -> F.Column:
    """Unsmoothed base-10 IDF: log10(N / df); 0 for a word in every document."""
    return F.log10(n_col / df_col)


def doc_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): documents holding each word."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("df"))


def idf_table(docs: DataFrame) -> DataFrame:
    """(term, df, n_docs, idf) for every ASCII word of the corpus."""
    counts = ascii_counts(docs)
    n = n_docs(docs)
    return (doc_frequency(counts)
            .select("term", "df", n.cast("bigint").alias("n_docs"))
            .withColumn("idf", idf_of(F.col("df"), F.col("n_docs"))))


def ranked_postings(docs: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """(term, doc_id, n, doc_len, tf, idf, tfidf, first_line, rank).

    N counts every document, token-free ones included. rank orders a word's documents
    by tf descending, then doc_id; IDF is constant within a word, so it is also the
    TF-IDF order. df and rank come from one split ranking, so a word held by every document
    is spread over tasks."""
    counts = term_frequency(ascii_counts(docs, vocab))
    ranked = split_rank(counts, ["term"], [F.desc("tf"), F.asc("doc_id")],
                         group_size="df")
    n = n_docs(docs)
    return (ranked
            .withColumn("idf", idf_of(F.col("df"), n))
            .withColumn("tfidf", F.col("tf") * F.col("idf"))
            .select("term", "doc_id", "n", "doc_len", "tf", "idf", "tfidf",
                    "first_line", F.col("rank").cast("int").alias("rank")))


def weighted_postings(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(term, doc_id, first_line, matched, tf, tfidf) of the given ``words`` (term) only, unranked: all
    that a search needs of the words it asks for. Weights equal those of ``ranked_postings``;
    ``matched`` is that of ``matched_counts``."""
    counts = (term_frequency(matched_counts(docs, words)).select("term", "doc_id", "first_line", "matched", "tf")
              .transform(materialize))
    idf = idf_of(F.col("df"), n_docs(docs))
    return (counts.join(doc_frequency(counts).transform(materialize), "term")
            .select("term", "doc_id", "first_line", "matched", "tf", (F.col("tf") * idf).alias("tfidf")))


def word_counts(docs: DataFrame, stop_words: tuple[str, ...] = (),
                words: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Positions (doc_id, pos, term, doc_len) and counts (term, doc_id, doc_len, n)
    over Unicode words, ``stop_words`` left out of both and of the length. With ``words`` (term),
    both hold only these."""
    positions = tokenize_words(with_word_length(by_document(docs), stop_words), keep=("doc_len",), stop_words=stop_words)
    counts = (positions.groupBy("term", "doc_id", "doc_len")
              .agg(F.count(F.lit(1)).alias("n")))
    return _only(positions, words), _only(counts, words)


def common_words(docs: DataFrame, share: float = 0.5) -> tuple[str, ...]:
    """The Unicode words that more than ``share`` of the documents hold. There are at most
    1 / ``share`` times as many as a document has distinct words on average."""
    held = docs.select(F.explode(F.array_distinct(unicode_words(F.col("text")))).alias("term"))
    found = held.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > share * docs.count())
    return tuple(sorted(r["term"] for r in found.select("term").collect()))


def bm25_scores(docs: DataFrame, k1: float = BM25_K1, b: float = BM25_B,
                stop_words: tuple[str, ...] = (), words: DataFrame | None = None) -> DataFrame:
    """(term, doc_id, n, doc_len, score): BM25 of each word in each document.

    score = ln(1 + (N - df + 0.5) / (df + 0.5)) * n / (n + k1 * (1 - b + b * doc_len /
    avgdl)), where N and avgdl cover documents with at least one word. ``stop_words`` are
    left out before anything is counted. The counts are written once, and N, avgdl and df come
    from them, so texts are split a single time. df is written too: Spark then knows
    its size, broadcasts it when it is small, and a word held by every document moves nowhere.

    With ``words`` (term), only these are counted; their scores are the same. The texts are then split
    once more for the lengths."""
    if words is None:
        counts = word_counts(docs, stop_words)[1].transform(materialize)
        lengths = counts.groupBy("doc_id").agg(F.max("doc_len").alias("doc_len"))
    else:
        counts = word_counts(docs, stop_words, words)[1].transform(materialize)
        lengths = with_word_length(docs, stop_words).select("doc_len").where(F.col("doc_len") > 0)
    n, avgdl = lengths.agg(F.count(F.lit(1)), F.avg("doc_len")).first()
    df = doc_frequency(counts).transform(materialize)
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("n") + k1 * (1 - b + b * F.col("doc_len") / F.lit(avgdl))
    return (counts.join(df, "term")
            .select("term", "doc_id", "n", "doc_len",
                    (idf * F.col("n") / norm).alias("score")))
