"""Jobs over a data folder that prepare training text.

Each takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidex.llm import benchmark_leaks, bit_packing, language_model, near_duplicates, packing, quality_rules, ranked_search, repeated_bytes, repeated_passages, toxicity, url_filter
from lexidex.llm.token_ids import default_tokenizer
from lexidex.session import work_root

END_OF_FILE_ID = 2
END_OF_DOCUMENT_ID = 1
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids and list what the files hold: each
    document's place, number of ids and their checksum."""
    path = bit_packing.write_token_ids(
        _table(spark, data_dir, "documents"), work_root(spark, "token_ids"),
        default_tokenizer(), END_OF_FILE_ID)
    return bit_packing.read_token_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens: one row for each piece, with its
    sequence and the checksum of its ids."""
    pieces = packing.cut_pieces(_table(spark, data_dir, "documents"), default_tokenizer(),
                                END_OF_DOCUMENT_ID)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(narrow).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def passages_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 20 or more words that repeat earlier text from all documents: one
    row for each document, with the words it had and lost and a digest of the kept ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return repeated_passages.cut_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest ``doc_id``."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.quality_verdicts(docs).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow the URL of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Labels of a fifth of the documents, chosen by checksum,
    are never learnt."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_documents(
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document. A seventh of the documents, chosen by checksum, is
    never learnt."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, and which."""
    return benchmark_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def best_documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_bytes_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once from all documents: one row for
    each document, with its bytes, those removed, the cuts and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_bytes.cut_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
