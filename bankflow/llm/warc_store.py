"""Content-addressed store of web records.

Payload bytes are kept once, under their SHA-256; the exact header bytes of every record
are kept apart. Joining the two gives back the original WARC 1.1 records. A folder holds
two Parquet tables, ``payloads`` (digest, payload) and ``headers`` (page_id, digest,
header).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """Bare upper-case base32 SHA-1, as in the header WARC-Payload-Digest."""
    digest = F.upper(F.sha1(data))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_store(pages: DataFrame, folder: str, captured_at: str = "2026-07-01T00:00:00Z",
                revisit_bytes: int = 0) -> None:
    """Store a record for each row of ``page_id, url, html``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, that with the
    smallest id is a response and the others revisit it; all others are responses. Null
    html is an empty payload, a null url an empty address; a record without an id is a
    response; repeated rows are stored as repeated records over one payload.
    """
    spark = pages.sparkSession
    records = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                            F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
               .withColumn("digest", F.sha2("payload", 256)))
    second = F.xxhash64("payload")
    # Equal digests must mean equal bytes: a second hash has to agree within each group.
    (records.groupBy("digest")
     .agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"),
          F.min(second).alias("low"), F.max(second).alias("high"))
     .select("digest", "first_page",
             F.when(F.col("low") == F.col("high"), F.col("payload"))
             .otherwise(F.raise_error(F.concat(F.lit("two payloads share the digest "), "digest"))).alias("payload"),
             F.octet_length("payload").alias("bytes"), sha1_base32(F.col("payload")).alias("sha1"))
     .write.parquet(f"{folder}/payloads"))
    stored = spark.read.parquet(f"{folder}/payloads").drop("payload")

    revisits = ((F.col("page_id") != F.col("first_page")) & (F.col("bytes") >= revisit_bytes))
    record_id = lambda c: F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id("page_id"), F.lit("\r\nWARC-Target-URI: "), address,
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisits, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), record_id("first_page")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("bytes"))).cast("string"), F.lit("\r\n\r\n"), http)
    (records.drop("payload").join(stored, "digest")
     .select("page_id", "digest", header.cast("binary").alias("header"))
     .write.parquet(f"{folder}/headers"))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload, record`` of every stored record.

    ``record`` holds the exact bytes of the WARC record and ``payload`` the full page,
    for revisits too. Fails if stored bytes no longer match their digest.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    payloads = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                   .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))))
    text = F.col("header").cast("string")
    named = lambda pattern: F.regexp_extract(text, rf"\r\n{pattern}", 1)
    refers_to = named(r"WARC-Refers-To: <urn:x-page:(-?\d+)>")
    kind = named(r"WARC-Type: (\w+)")
    return (spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
            .select("page_id", kind.alias("record_type"),
                    F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"), "payload",
                    F.concat("header", F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")),
                             F.lit(b"\r\n\r\n")).alias("record")))
