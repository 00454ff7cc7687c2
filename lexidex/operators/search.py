"""Batch search: normalise the log, correct spelling, look up, highlight and number.

Work is done once per distinct word, not once per logged search: a single word can
make up a large share of the log, and every search of it has the same answer. The
per-word results are joined back to the searches at the end, where adaptive execution
splits the partitions of very frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import (MARK_CLOSE, MARK_OPEN, ascii_tokens, bound, highlight, line_array,
                                    normalize_query, snippet_words, valid_query)
from lexidex.operators.ranking import salted_join, split_rank
from lexidex.operators.spelling import spell_suggest
from lexidex.operators.tokens import line_scan
from lexidex.session import materialize

MARKS = (MARK_OPEN, MARK_CLOSE)


def distinct_searches(log: DataFrame) -> DataFrame:
    """One row per query_id (rows logged twice are identical copies)."""
    return log.dropDuplicates(["query_id"])


def query_normalize(log: DataFrame) -> DataFrame:
    """(query_id, term, valid, ...log columns): outer Unicode white space trimmed and
    lower-cased; valid when 1 to 200 code points."""
    term = normalize_query(F.col("query"))
    return (distinct_searches(log).withColumn("term", term)
            .withColumn("valid", valid_query(F.col("term"))))


def vocab_check(queries: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``known``: the whole term is a vocabulary word."""
    flagged = vocab.select("term", F.lit(True).alias("known"))
    return (queries.join(flagged, "term", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def unknown_terms(queries: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct valid terms that are not vocabulary words."""
    return (queries.where("valid").select("term").distinct()
            .join(vocab, "term", "left_anti"))


def resolve_terms(queries: DataFrame, vocab: DataFrame) -> DataFrame:
    """(query_term, term, corrected, alt1, alt2) for every distinct valid term.

    A vocabulary word resolves to itself. Any other word resolves to its best
    candidate (NULL when none has ratio > 0) and carries the next two as
    alternatives."""
    terms = (queries.where("valid").select(F.col("term").alias("query_term")).distinct()
             .transform(materialize))
    known = (terms.join(vocab.withColumnRenamed("term", "query_term"), "query_term",
                        "left_semi")
             .select("query_term", F.col("query_term").alias("term"),
                     F.lit(False).alias("corrected"),
                     F.lit(None).cast("string").alias("alt1"),
                     F.lit(None).cast("string").alias("alt2")))
    unknown = terms.join(vocab.withColumnRenamed("term", "query_term"), "query_term",
                         "left_anti")
    suggestions = spell_suggest(unknown.withColumnRenamed("query_term", "term"), vocab)
    best = (suggestions.groupBy(F.col("term").alias("query_term"))
            .agg(F.max(F.when(F.col("rank") == 1, F.col("candidate"))).alias("term"),
                 F.max(F.when(F.col("rank") == 2, F.col("candidate"))).alias("alt1"),
                 F.max(F.when(F.col("rank") == 3, F.col("candidate"))).alias("alt2")))
    corrected = (unknown.join(best, "query_term", "left")
                 .select("query_term", "term",
                         F.col("term").isNotNull().alias("corrected"), "alt1", "alt2"))
    return known.unionByName(corrected)


def posting_snippets(postings: DataFrame, docs: DataFrame, marks: tuple[str, str] = MARKS) -> DataFrame:
    """(term, doc_id, line_no, matched, snippet, tf, tfidf): the highlighted first line
    of every posting.

    Postings fetch their line by an equi-join (see ``_line_words``)."""
    joined = _line_words(postings.select("term", "doc_id", "first_line", "tf", "tfidf"), docs)
    snippet = highlight(F.col("words"), F.col("term"), *marks)
    return joined.select("term", "doc_id", F.col("first_line").alias("line_no"),
                         F.coalesce(F.array_contains("words", F.col("term")), F.lit(False))
                         .alias("matched"),
                         snippet.alias("snippet"), "tf", "tfidf")


def first_lines(docs: DataFrame) -> DataFrame:
    """(term, doc_id, line_no, line): every ASCII word of every document with its first line. ``line`` is
    the cleaned line, or NULL where the word does not stand in it by itself and in lower case.

    A document holds its own lines, so each word picks its line inside the document's row."""
    tokens = F.flatten(F.transform(line_array(F.col("text")), lambda line, i: F.transform(
        ascii_tokens(line), lambda term: F.struct(term.alias("term"), (i + 1).alias("line_no")))))

    def picked(lines: F.Column) -> F.Column:
        return bound(F.sort_array(tokens), lambda tokens: F.transform(F.filter(
            tokens, lambda token, i: (i == 0) | (token["term"] != F.get(tokens, i - 1)["term"])),
            lambda token: with_line(token, F.get(lines, token["line_no"] - 1))))

    def with_line(token: F.Column, line: F.Column) -> F.Column:
        shown = F.when(F.array_contains(line["words"], token["term"]), line["line"])
        return F.struct(token["term"].alias("term"), token["line_no"].alias("line_no"), shown.alias("line"))

    lines = F.transform(F.transform(line_array(F.col("text")), snippet_words),
                        lambda words: F.struct(words.alias("words"), F.array_join(words, " ").alias("line")))
    return docs.select("doc_id", F.inline(bound(lines, picked))).select("term", "doc_id", "line_no", "line")


def _line_words(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """``postings`` with ``words``, the cleaned words of their ``first_line``.

    Each line is cleaned once, where it is produced, and moves as one string, which takes far less
    space than its words do one by one. Only one line per posting is carried, never the document."""
    lines = line_scan(docs).select("doc_id", F.col("line_no").alias("first_line"),
                                   F.array_join(snippet_words(F.col("line")), " ").alias("_line"))
    return (postings.join(lines.where("_line != ''"), ["doc_id", "first_line"], "left")
            .withColumn("words", F.split("_line", " ")).drop("_line"))


def numbered_hits(postings: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """(term, hit_no, doc_id, tfidf, first_line) of weighted postings: hits numbered as in ``term_hits``."""
    rows = postings if keep_unmatched else postings.where("matched")
    return split_rank(rows.select("term", "doc_id", "first_line", "tf", "tfidf"), ["term"],
                      [F.desc("tf"), F.asc("doc_id")], name="hit_no").drop("tf")


def with_snippets(hits: DataFrame, docs: DataFrame, marks: tuple[str, str] = MARKS) -> DataFrame:
    """``numbered_hits`` as ``term_hits`` gives them. Only hits fetch lines, and after they are
    numbered, so no ranking carries text."""
    return _line_words(hits, docs).select("term", "hit_no", "doc_id", "tfidf", F.col("first_line").alias("line_no"),
                                          highlight(F.col("words"), F.col("term"), *marks).alias("snippet"))


def term_hits(snippets: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """(term, hit_no, doc_id, tfidf, line_no, snippet) per word: hits numbered by tf
    descending, then doc_id, from 1 without gaps."""
    rows = snippets if keep_unmatched else snippets.where("matched")
    return (split_rank(rows, ["term"], [F.desc("tf"), F.asc("doc_id")],
                        name="hit_no")
            .select("term", F.col("hit_no").cast("int"), "doc_id", "tfidf",
                    "line_no", "snippet"))


def hits_for(resolved: DataFrame, postings: DataFrame, docs: DataFrame,
             keep_unmatched: bool = False, marks: tuple[str, str] = MARKS) -> DataFrame:
    """Per-word hits of the resolved words (see ``term_hits``). Postings are narrowed
    to the wanted words before any document line is fetched."""
    wanted = postings.join(resolved.where(F.col("term").isNotNull())
                           .select("term").distinct(), "term", "left_semi")
    return term_hits(posting_snippets(wanted, docs, marks), keep_unmatched=keep_unmatched)


def answered_searches(queries: DataFrame, resolved: DataFrame) -> DataFrame:
    """(query_id, term): every valid search whose query resolved to a word, and that word."""
    return (queries.where("valid").select("query_id", F.col("term").alias("query_term"))
            .join(resolved.where(F.col("term").isNotNull())
                  .select("query_term", "term"), "query_term").select("query_id", "term"))


def hits_of_searches(answered: DataFrame, hits: DataFrame) -> DataFrame:
    """Per-search rows from ``answered_searches`` and per-word hits. The join is salted, since one
    word can be a large share of all searches."""
    return (salted_join(answered, hits, "term", salt_by="query_id")
            .select("query_id", "term", "hit_no", "doc_id", "tfidf", "line_no",
                    "snippet"))


def search_from(queries: DataFrame, resolved: DataFrame, hits: DataFrame) -> DataFrame:
    """Per-search rows from per-word hits: each valid search gets the hits of the word
    its query resolved to."""
    return hits_of_searches(answered_searches(queries, resolved), hits)


def report_from(queries: DataFrame, resolved: DataFrame, hits: DataFrame) -> DataFrame:
    """(query_id, term, status, n_hits, alt1, alt2) for every distinct query_id.

    status is the first that applies: invalid, corrected, found, no_match."""
    counts = hits.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("n_hits"))
    per_term = (resolved.join(counts, "term", "left")
                .withColumn("n_hits", F.coalesce("n_hits", F.lit(0).cast("bigint"))))
    joined = (queries.select("query_id", "valid", F.col("term").alias("query_term"))
              .join(per_term, "query_term", "left"))
    status = (F.when(~F.col("valid"), "invalid")
               .when(F.col("corrected"), "corrected")
               .when(F.col("n_hits") > 0, "found")
               .otherwise("no_match"))
    corrected = F.col("corrected") & F.col("valid")
    return joined.select(
        "query_id",
        F.when(F.col("valid"), F.col("term")).alias("term"),
        status.alias("status"),
        F.when(F.col("valid"), F.col("n_hits")).otherwise(F.lit(0)).cast("bigint")
        .alias("n_hits"),
        F.when(corrected, F.col("alt1")).alias("alt1"),
        F.when(corrected, F.col("alt2")).alias("alt2"))


def resolved_words(resolved: DataFrame) -> DataFrame:
    """(term): the distinct words that searches resolved to."""
    return resolved.where(F.col("term").isNotNull()).select("term").distinct()


def search(log: DataFrame, postings: DataFrame, docs: DataFrame, vocab: DataFrame,
           drop_unmatched: bool = True, marks: tuple[str, str] = MARKS) -> DataFrame:
    """(query_id, term, hit_no, doc_id, tfidf, line_no, snippet) for the whole log, the
    word between ``marks`` in the snippet.

    The normalised searches and the resolution of their words are each read twice,
    so both are written to the checkpoint folder once."""
    queries = query_normalize(log).transform(materialize)
    resolved = resolve_terms(queries, vocab).transform(materialize)
    hits = hits_for(resolved, postings, docs, keep_unmatched=not drop_unmatched, marks=marks)
    return search_from(queries, resolved, hits)


def search_report(log: DataFrame, postings: DataFrame, docs: DataFrame,
                  vocab: DataFrame) -> DataFrame:
    """(query_id, term, status, n_hits, alt1, alt2) for every distinct query_id."""
    queries = query_normalize(log).transform(materialize)
    resolved = resolve_terms(queries, vocab).transform(materialize)
    return report_from(queries, resolved, hits_for(resolved, postings, docs))


def term_lookup(log: DataFrame, postings: DataFrame) -> DataFrame:
    """(query_id, term, doc_id, rank, tf, tfidf, first_line): every posting of each
    valid search's word, with no correction and no limit."""
    queries = query_normalize(log).where("valid").select("query_id", "term")
    return (salted_join(queries, postings, "term", salt_by="query_id")
            .select("query_id", "term", "doc_id", "rank", "tf", "tfidf", "first_line"))
