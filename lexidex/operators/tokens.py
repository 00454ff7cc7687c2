"""Lines and the three tokenizers.

Each document row is exploded where it sits: splitting and tokenizing never move
data between tasks. ``tokenize_ascii`` is the index tokenizer, ``tokenize_strip`` the
probe tokenizer of the top-k index and ``tokenize_words`` the positional tokenizer
behind BM25 and phrase search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import (ascii_tokens, line_array, strip_tokens,
                                    unicode_words)


def by_document(docs: DataFrame) -> DataFrame:
    """``docs`` shuffled by document, so that counts per document need no shuffle of tokens. The number
    of tasks is fixed, since splitting texts takes long for their size."""
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")


def line_scan(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, line_no, line): every line from 1, blank lines included. Columns in
    ``keep`` are carried along from the document row."""
    return docs.select("doc_id", *keep,
                       F.posexplode(line_array(F.col("text"))).alias("_pos", "line")) \
               .select("doc_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
                       "line", *keep)


def tokenize_ascii(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, line_no, term): lower-case runs of a to z, one row per occurrence."""
    return lines.select("doc_id", "line_no", *keep,
                        F.explode(ascii_tokens(F.col("line"))).alias("term"))


def tokenize_strip(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, term): lower-cased, punctuation, symbols and digits deleted,
    split at Unicode white space."""
    return lines.select("doc_id", "line_no",
                        F.explode(strip_tokens(F.col("line"))).alias("term"))


def tokenize_words(docs: DataFrame, keep: tuple[str, ...] = (),
                   stop_words: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, pos, term): Unicode words and numbers numbered from 0 per document.
    ``stop_words`` are left out; the other words keep their positions."""
    words = docs.select("doc_id", *keep,
                       F.posexplode(unicode_words(F.col("text"))).alias("pos", "term")) \
               .select("doc_id", F.col("pos").cast("int").alias("pos"), "term", *keep)
    return words.where(~F.col("term").isin(*stop_words)) if stop_words else words


def word_pairs(docs: DataFrame) -> DataFrame:
    """(doc_id, pos, term, next): every pair of adjacent Unicode words, at the position
    of the first. Built from each document's word array where the document sits, so no
    positions are shuffled."""
    words = unicode_words(F.col("text"))
    pairs = F.arrays_zip(words.alias("term"),
                         F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1)))
                         .alias("next"))
    return (docs.select("doc_id", F.posexplode(pairs).alias("pos", "pair"))
            .where(F.col("pair.next").isNotNull())
            .select("doc_id", F.col("pos").cast("int").alias("pos"),
                    F.col("pair.term").alias("term"), F.col("pair.next").alias("next")))


def doc_length(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_len): ASCII tokens per document, 0 when there are none. Computed
    on each row, with no shuffle."""
    return docs.select("doc_id", F.size(ascii_tokens(F.col("text"))).cast("bigint")
                       .alias("doc_len"))


def with_ascii_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_len",
                           F.size(ascii_tokens(F.col("text"))).cast("bigint"))


def with_word_length(docs: DataFrame, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``doc_len``: the number of Unicode words but ``stop_words``."""
    words = unicode_words(F.col("text"))
    if stop_words:
        words = F.filter(words, lambda w: ~w.isin(*stop_words))
    return docs.withColumn("doc_len", F.size(words).cast("bigint"))
