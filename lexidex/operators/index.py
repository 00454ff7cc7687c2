"""Vocabularies and index tables: inverted index, line postings, serving index.

The real index is one row per (term, document). Arrays per term are built only for
the published layouts, from rows that are already aggregated per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import ascii_tokens, line_array, vocab_words
from lexidex.operators.ranking import split_rank
from lexidex.operators.scoring import ascii_counts, idf_of, n_docs, term_frequency
from lexidex.operators.tokens import by_document


def wordlist_vocabulary(lexicon: DataFrame) -> DataFrame:
    """(term): distinct lower-cased runs of Unicode word characters of the word list."""
    return (lexicon.select(F.explode(vocab_words(F.col("line"))).alias("term"))
            .distinct())


def corpus_vocabulary(docs: DataFrame) -> DataFrame:
    """(term): the union of each document's set of ASCII words. The per-document set
    is built in place, so only distinct words per document enter the shuffle."""
    return (docs.select(F.explode(F.array_distinct(ascii_tokens(F.col("text"))))
                        .alias("term"))
            .distinct())


def vocab_filter(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rows whose term is a vocabulary word."""
    return rows.join(vocab, "term", "left_semi")


def dropped_terms(doc_freqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, df): corpus words that the vocabulary filter removes from the serving
    postings, with the number of documents holding each. A word list that misses
    frequent corpus words leaves their searches to spelling correction."""
    return doc_freqs.join(vocab, "term", "left_anti").select("term", "df")


def inverted_index(docs: DataFrame) -> DataFrame:
    """(term, doc_ids, df): the ascending distinct documents of every ASCII word."""
    pairs = (docs.select("doc_id",
                         F.explode(F.array_distinct(ascii_tokens(F.col("text"))))
                         .alias("term")))
    return (pairs.groupBy("term")
            .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
            .withColumn("df", F.size("doc_ids").cast("bigint")))


def line_postings(docs: DataFrame) -> DataFrame:
    """(term, doc_id, line_nos, first_line): the line of every occurrence, ascending
    with repeats, and the smallest."""
    return (ascii_counts(docs, line_lists=True)
            .select("term", "doc_id", "line_nos", "first_line"))


def phrase_index(docs: DataFrame) -> DataFrame:
    """(phrase, doc_id, n, tf, idf, tfidf, first_line, rank): two ASCII words that follow each
    other in a document, weighed and ranked like single words. Phrases run across line ends."""
    tokens = F.flatten(F.transform(line_array(F.col("text")), lambda line, i: F.transform(
        ascii_tokens(line), lambda t: F.struct(t.alias("term"), (i + 1).alias("line")))))
    pairs = F.zip_with(F.slice("_tokens", F.lit(1), F.col("doc_len")), F.slice("_tokens", F.lit(2), F.col("doc_len")),
                       lambda a, b: F.struct(F.concat_ws(" ", a["term"], b["term"]).alias("phrase"), a["line"].alias("line")))
    counts = (by_document(docs).select("doc_id", tokens.alias("_tokens"))
              .withColumn("doc_len", F.greatest(F.size("_tokens") - 1, F.lit(0)))
              .select("doc_id", "doc_len", F.explode(pairs).alias("p"))
              .groupBy("p.phrase", "doc_id", "doc_len")
              .agg(F.count(F.lit(1)).alias("n"), F.min("p.line").cast("int").alias("first_line")))
    ranked = split_rank(term_frequency(counts), ["phrase"], [F.desc("tf"), F.asc("doc_id")], group_size="df")
    return (ranked.withColumn("idf", idf_of(F.col("df"), n_docs(docs)))
            .select("phrase", "doc_id", "n", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"),
                    "first_line", "rank"))


def serving_index(postings: DataFrame) -> DataFrame:
    """(term, entries, n_docs, listing): each word's postings in rank order as
    (rank, doc_id, first_line) and as "doc_id first_line" joined by ","."""
    entry = F.struct(F.col("rank").cast("int").alias("rank"),
                     F.col("doc_id").cast("bigint").alias("doc_id"),
                     F.col("first_line").cast("int").alias("first_line"))
    grouped = (postings.groupBy("term")
               .agg(F.sort_array(F.collect_list(entry)).alias("entries")))
    listing = F.array_join(F.transform("entries", lambda e: F.concat_ws(
        " ", e["doc_id"].cast("string"), e["first_line"].cast("string"))), ",")
    return grouped.select("term", "entries",
                          F.size("entries").cast("bigint").alias("n_docs"),
                          listing.alias("listing"))


def first_candidates(fetches: DataFrame, n: int) -> DataFrame:
    """(book_id): the n lowest book ids having a successful, non-empty fetch. The
    order-and-limit is a distributed top-n; it is the point of the subset index."""
    ok = fetches.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    return ok.select("book_id").distinct().orderBy("book_id").limit(n)
