"""Readers of the text files left by earlier index jobs.

Each layout is parsed with built-in expressions into typed rows; lines that do not fit
the layout are returned separately so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.functions.text import FIELD, find_all
from lexidex.operators.ranking import split_rank

TF_FOLDER = "tf/"
INDEX_FOLDERS = ("index_py/", "index_mr/")
LINES_FOLDER = "lines/"
# A decimal number with an optional exponent, such as 0.05, 5.0E-4 or 12.
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# A positive decimal integer.
UNSIGNED = r"^[0-9]+$"
# Characters deleted from inverted-index lines before splitting into fields.
INDEX_PUNCT = "[]'\","


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", find_all(F.col("line"), FIELD))


def _in_folder(lines: DataFrame, *folders: str) -> DataFrame:
    cond = F.lit(False)
    for folder in folders:
        cond = cond | F.startswith(F.col("file_name"), F.lit(folder))
    return lines.where(cond)


def tf_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) frequency lines 'term doc<TAB>value'. Accepted rows are
    (file_name, line_no, term, doc, value); a line with fewer than three fields or a
    third field that is not a finite decimal number is rejected."""
    parsed = _fields(_in_folder(lines, TF_FOLDER))
    raw = F.get(F.col("fields"), 2)
    value = F.when(F.regexp_like(raw, F.lit(DECIMAL)), raw.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    ok = (F.size("fields") >= 3) & F.coalesce(finite, F.lit(False))
    typed = parsed.withColumn("_ok", ok).withColumn("value", value)
    accepted = typed.where("_ok").select(
        "file_name", "line_no", F.get(F.col("fields"), 0).alias("term"),
        F.get(F.col("fields"), 1).alias("doc"), "value")
    rejected = typed.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return accepted, rejected


def rank_tf(accepted: DataFrame) -> DataFrame:
    """Adds rank within term: value descending numerically, then doc, file_name and
    line_no."""
    return split_rank(accepted, ["term"], [F.desc("value"), F.asc("doc"),
                                            F.asc("file_name"), F.asc("line_no")]).withColumn("rank", F.col("rank").cast("int"))


def index_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) inverted-index lines of both layouts. Accepted rows are
    (file_name, line_no, term, doc_ids) with the documents in their order."""
    cleaned = F.translate(F.col("line"), INDEX_PUNCT, "")
    parsed = (_in_folder(lines, *INDEX_FOLDERS)
              .withColumn("fields", find_all(cleaned, FIELD)))
    ok = F.size("fields") >= 2
    accepted = parsed.where(ok).select(
        "file_name", "line_no", F.get(F.col("fields"), 0).alias("term"),
        F.slice("fields", 2, F.size("fields")).alias("doc_ids"))
    rejected = parsed.where(~ok).select("file_name", "line_no", "line")
    return accepted, rejected


def line_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) line-posting lines 'term doc<TAB>line line'. Accepted rows
    are (file_name, line_no, term, doc, line_nos, first_line); every field after the
    second must be a positive decimal integer."""
    parsed = _fields(_in_folder(lines, LINES_FOLDER))
    rest = F.slice("fields", 3, F.greatest(F.size("fields") - 2, F.lit(1)))
    numbers = F.transform(rest, lambda x: F.when(F.regexp_like(x, F.lit(UNSIGNED)),
                                                 x.try_cast("int")))
    typed = parsed.withColumn("line_nos", numbers)
    ok = (F.size("fields") >= 3) & F.forall("line_nos", lambda x: x.isNotNull() & (x > 0))
    accepted = typed.where(ok).select(
        "file_name", "line_no", F.get(F.col("fields"), 0).alias("term"),
        F.get(F.col("fields"), 1).alias("doc"), "line_nos",
        F.get(F.col("line_nos"), 0).alias("first_line"))
    rejected = typed.where(~ok).select("file_name", "line_no", "line")
    return accepted, rejected


def legacy_serving_index(tf_rows: DataFrame, line_rows: DataFrame,
                         vocab: DataFrame) -> DataFrame:
    """(term, entries, listing): pairs present in both files, vocabulary-filtered,
    with the pair's largest value and smallest first line, ranked numerically."""
    values = (tf_rows.join(vocab, "term", "left_semi")
              .groupBy("term", "doc").agg(F.max("value").alias("value")))
    firsts = (line_rows.join(vocab, "term", "left_semi")
              .groupBy("term", "doc").agg(F.min("first_line").alias("first_line")))
    pairs = values.join(firsts, ["term", "doc"])
    ranked = split_rank(pairs, ["term"], [F.desc("value"), F.asc("doc")])
    entry = F.struct(F.col("rank").cast("int").alias("rank"), F.col("doc"),
                     F.col("first_line").cast("int").alias("first_line"))
    grouped = ranked.groupBy("term").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    listing = F.array_join(F.transform("entries", lambda e: F.concat_ws(
        " ", e["doc"], e["first_line"].cast("string"))), ",")
    return grouped.select("term", "entries", listing.alias("listing"))
