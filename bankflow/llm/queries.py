"""Each job applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import decontamination, jaccard_join, language_id, line_quality, packing, token_archive, toxicity, url_templates, warc_store
from bankflow.llm.store import new_folder
from bankflow.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the token ids of all documents, and describe each from what is read back."""
    path = new_folder(spark, "token-archive")
    token_archive.write_archive(_table(spark, folder, "documents"), path, tokenizer_file(), end_id=0, specials=True)
    stored = token_archive.read_documents(token_archive.read_index(spark, path), path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file(), end_id=1, specials=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def web_record_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web records, each payload once, and describe what is read back."""
    path = new_folder(spark, "warc-store")
    warc_store.write_store(_table(spark, folder, "pages"), path)
    return warc_store.read_store(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc_store.sha1_base32(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.judge(_table(spark, folder, "documents"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page, by rule or by its path template."""
    return url_templates.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.near_copies(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    return language_id.identify(_table(spark, folder, "documents"), host="source", declared="lang")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in the documents, exactly or nearly."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Every fifth label is kept out of training, to test with."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
