"""Text layouts of the index files: frequency rows, line rows, both inverted-index
layouts, word lists and top-k entry lines. Writers produce one text line per row;
the matching readers live in ``lexidex.operators.legacy``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _write_lines(df: DataFrame, line: Column, path: str) -> str:
    df.select(line.alias("value")).write.mode("overwrite").text(path)
    return path


def write_term_values(df: DataFrame, value: str, path: str) -> str:
    """Lines 'term doc_id<TAB>value', for example 'whale 17<TAB>0.0005'."""
    line = F.concat(F.col("term"), F.lit(" "), F.col("doc_id").cast("string"),
                    F.lit("\t"), F.col(value).cast("string"))
    return _write_lines(df, line, path)


def write_line_postings(df: DataFrame, path: str) -> str:
    """Lines 'term doc_id<TAB>line line ...'."""
    lines = F.array_join(F.transform("line_nos", lambda x: x.cast("string")), " ")
    line = F.concat(F.col("term"), F.lit(" "), F.col("doc_id").cast("string"),
                    F.lit("\t"), lines)
    return _write_lines(df, line, path)


def write_index_mr(df: DataFrame, path: str) -> str:
    """Lines 'term<TAB>doc  doc  doc': documents separated by two spaces."""
    docs = F.array_join(F.transform("doc_ids", lambda x: x.cast("string")), "  ")
    return _write_lines(df, F.concat(F.col("term"), F.lit("\t"), docs), path)


def write_index_py(df: DataFrame, path: str) -> str:
    """Lines "term  ['doc', 'doc']": two spaces, then a bracketed quoted list."""
    quoted = F.transform("doc_ids", lambda x: F.concat(F.lit("'"), x.cast("string"),
                                                         F.lit("'")))
    listing = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return _write_lines(df, F.concat(F.col("term"), F.lit("  "), listing), path)


def write_word_list(vocab: DataFrame, path: str) -> str:
    """One word per line, in code-point order inside each file."""
    return _write_lines(vocab.sortWithinPartitions("term"), F.col("term"), path)


def write_entries(df: DataFrame, path: str) -> str:
    """The ``entry`` column, one line per row."""
    return _write_lines(df, F.col("entry"), path)


def read_text_lines(spark, path: str, folder: str) -> DataFrame:
    """The lines of the text files below ``path`` as (file_name, line_no, line), with
    ``file_name`` = ``folder`` + the file's name, the layout the legacy readers take.
    Line numbers follow the position in the file, from 1: the start offset of the file
    split that read the line, then the order within the split. The numbering window
    covers one file."""
    from pyspark.sql import Window
    raw = (spark.read.text(path)
           .select(F.concat(F.lit(folder), F.col("_metadata.file_name")).alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_order"),
                   F.col("value").alias("line")))
    w = Window.partitionBy("file_name").orderBy("_block", "_order")
    return raw.select("file_name", F.row_number().over(w).cast("bigint").alias("line_no"),
                      "line")


def read_word_text(spark, path: str) -> DataFrame:
    """The vocabulary of any text below ``path``: the distinct lower-cased runs of
    Unicode word characters of its lines, as a one-column ``term`` table."""
    from lexidex.operators.index import wordlist_vocabulary
    return wordlist_vocabulary(spark.read.text(path).select(F.col("value").alias("line")))
