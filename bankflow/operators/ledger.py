"""The shared bookkeeping step of every money operation.

An operation never updates a table in place. It returns a ``Change``: its per-request
result, the next versions of the tables it changed, and the rows it appends. Every
balance change is a signed posting ``(request_id, card_id, delta, kind)``; postings
are summed per card, applied to the cards, and the over-limit rule runs on the
cards they touched. Customer totals and VIP flags follow from the new cards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.sources.tables import CARD_COLUMNS

POSTING_SCHEMA = "request_id long, card_id long, delta long, kind string"


@dataclass(frozen=True)
class Change:
    """What an operation decided: its result, next table versions and new rows."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


def apply_postings(cards: DataFrame, postings: DataFrame | None,
                   block: DataFrame | None = None) -> DataFrame:
    """Cards after adding the summed postings; touched cards over their limit, and
    cards listed in ``block`` (column ``card_id``), become blocked."""
    if postings is None:
        out = cards.withColumn("_delta", F.lit(None).cast("long"))
    else:
        deltas = postings.groupBy("card_id").agg(F.sum("delta").alias("_delta"))
        out = cards.join(deltas.withColumnRenamed("card_id", "id"), "id", "left")
    if block is not None:
        out = out.join(block.select(F.col("card_id").alias("id")).distinct()
                       .withColumn("_force", F.lit(True)), "id", "left")
    else:
        out = out.withColumn("_force", F.lit(None).cast("boolean"))
    balance = F.col("balance") + F.coalesce(F.col("_delta"), F.lit(0))
    touched = F.col("_delta").isNotNull()
    blocked = (F.coalesce(F.col("is_blocked"), F.lit(False))
               | F.coalesce(F.col("_force"), F.lit(False))
               | (touched & F.col("limit_amount").isNotNull() & (balance > F.col("limit_amount"))))
    return (out.withColumns({"balance": F.when(touched, balance).otherwise(F.col("balance")),
                             "is_blocked": F.when(touched | F.col("_force").isNotNull(), blocked)
                             .otherwise(F.col("is_blocked"))})
            .select(*CARD_COLUMNS))


def next_users(users: DataFrame, cards: DataFrame, vip_balance: int) -> DataFrame:
    """Users with totals recomputed from ``cards`` and VIP set at the threshold."""
    sums = (cards.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"))
            .agg(F.sum("balance").alias("_sum")))
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("long")
    return (users.join(sums, "id", "left")
            .withColumn("total_balance", total)
            .withColumn("is_vip", F.coalesce(F.col("is_vip"), F.lit(False))
                        | (total >= vip_balance))
            .drop("_sum").select(*users.columns))


def log_rows(df: DataFrame, id_offset: int, event_code: str, message, created_at,
             transaction_id=None) -> DataFrame:
    """Log rows with ids ``id_offset + request_id`` so a rerun yields the same ids."""
    tx = transaction_id if transaction_id is not None else F.lit(None).cast("long")
    return df.select((F.lit(int(id_offset)) + F.col("request_id")).alias("log_id"),
                     tx.alias("transaction_id"), F.lit(event_code).alias("event_code"),
                     message.alias("message"), created_at.alias("created_at"))

