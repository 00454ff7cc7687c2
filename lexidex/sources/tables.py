"""Explicit schemas of the raw input tables and readers for them.

Reading with a declared schema keeps jobs independent of schema inference and lets the
Parquet scan prune columns and push filters from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

CATALOGUE_PAGES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

QUERY_CLAUSES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("occur", T.StringType()),
    T.StructField("boost", T.DoubleType()),
])

PHRASE_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
])

TERM_PATTERNS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("arg1", T.StringType()),
    T.StructField("arg2", T.StringType()),
])

LEGACY_INDEX_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORD_SENSES = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("pos_order", T.IntegerType()),
    T.StructField("pos", T.StringType()),
    T.StructField("sense_no", T.IntegerType()),
    T.StructField("definition", T.StringType()),
])

SELECTED_BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("selected_at", T.TimestampType()),
])

SYNSET_LEMMAS = T.StructType([
    T.StructField("synset_id", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "book_fetches": BOOK_FETCHES,
    "catalogue_pages": CATALOGUE_PAGES,
    "search_log": SEARCH_LOG,
    "query_clauses": QUERY_CLAUSES,
    "phrase_queries": PHRASE_QUERIES,
    "term_patterns": TERM_PATTERNS,
    "legacy_index_lines": LEGACY_INDEX_LINES,
    "word_senses": WORD_SENSES,
    "synset_lemmas": SYNSET_LEMMAS,
    "lexicon_lines": LEXICON_LINES,
    "selected_books": SELECTED_BOOKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of its files, in file order.

    The folder may hold one file named ``<name>.parquet`` or a folder of that name
    with many part files; both are read with the declared schema.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
