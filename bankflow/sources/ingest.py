"""Ingest of the raw transaction feed into a clean, date-partitioned table of current
versions, with invalid rows quarantined under a reason.

The feed is read with its declared schema; a file whose footer schema differs is
refused before anything is read. Current versions are one aggregation by id (which
also counts the versions), validation is a column expression, and the output is
partitioned by ``event_date`` so daily reports prune to the days they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.sources.store import publish_snapshot
from bankflow.sources.tables import SCHEMAS, table_path

STATUSES = ["success", "failed", "reversed"]
TYPES = ["transfer", "withdrawal", "deposit"]


class SchemaMismatch(ValueError):
    """The feed's files do not carry the declared schema."""


def read_feed_checked(spark: SparkSession, path: str) -> DataFrame:
    """The feed at ``path`` with the declared schema, refusing other schemas."""
    declared = SCHEMAS["card_transactions"]
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in found.fields}
    if want != have:
        raise SchemaMismatch(f"feed schema {have} differs from declared {want}")
    return spark.read.schema(declared).parquet(path)


def invalid_reason() -> F.Column:
    """Why a current version is invalid, or null when it is valid."""
    transfer = F.col("transaction_type") == "transfer"
    return (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount")
            .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "bad_status")
            .when(~F.coalesce(F.col("transaction_type").isin(*TYPES), F.lit(False)), "bad_type")
            .when(transfer & F.col("to_card_id").isNull(), "missing_receiver")
            .when(~transfer & F.col("to_card_id").isNotNull(), "unexpected_receiver"))


def current_with_versions(feed: DataFrame) -> DataFrame:
    """Current version per id with the number of distinct ``recorded_at`` values."""
    others = [c for c in feed.columns if c != "id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("recorded_at"))
    return (feed.groupBy("id")
            .agg(latest.alias("_v"), F.count_distinct("recorded_at").alias("versions"))
            .select("id", *[F.col(f"_v.{c}").alias(c) for c in others], "versions"))


def ingest_card_transactions(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid current versions with event_date and versions, quarantined ones with reason)."""
    judged = (current_with_versions(feed).withColumn("event_date", F.to_date("created_at"))
              .withColumn("reason", invalid_reason()))
    cols = [f.name for f in SCHEMAS["card_transactions"].fields] + ["event_date", "versions"]
    valid = judged.where(F.col("reason").isNull()).select(*cols)
    quarantine = judged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return valid, quarantine


def ingest_job(spark: SparkSession, base: str, out_root: str, version: str) -> DataFrame:
    """Read, validate and publish the feed of ``base`` as a complete snapshot version
    (current table partitioned by event_date, plus the quarantine)."""
    valid, quarantine = ingest_card_transactions(
        read_feed_checked(spark, table_path(base, "card_transactions")))
    return publish_snapshot(spark, {"card_transactions_current": valid,
                                    "card_transactions_quarantine": quarantine},
                            out_root, version,
                            partition_by={"card_transactions_current": ["event_date"]})


INGEST_CARD_TRANSACTIONS_SQL = """
WITH v AS (SELECT id, count(DISTINCT recorded_at) AS versions FROM card_transactions GROUP BY id),
c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) AS rn
        FROM card_transactions) WHERE rn = 1)
SELECT c.*, CAST(c.created_at AS DATE) AS event_date, v.versions
FROM c JOIN v USING (id)
WHERE c.amount IS NOT NULL AND c.amount > 0
  AND c.status IN ('success', 'failed', 'reversed')
  AND c.transaction_type IN ('transfer', 'withdrawal', 'deposit')
  AND NOT (c.transaction_type = 'transfer' AND c.to_card_id IS NULL)
  AND NOT (c.transaction_type <> 'transfer' AND c.to_card_id IS NOT NULL)
"""
