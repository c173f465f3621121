"""Approximate and sampled analytics over the transaction feed.

Sketches are Spark's built-in aggregates: HyperLogLog for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both merge
partial sketches map-side, so a day or a transaction type is never gathered in one
place. The audit sample is decided by a hash of (seed, id), so it is reproducible
without sorting or collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import hash_unit
from bankflow.session import written
from bankflow.sources.tables import current_transactions


def approx_daily_active_cards(transactions: DataFrame, lg_size: int = 16) -> DataFrame:
    """Estimated distinct acting cards per day of ``created_at``.

    A sketch of ``2 ** lg_size`` bytes a day has a standard error of 0.3%, so estimates stay
    well inside 2% of the exact count; small days are counted exactly. Repeats and later
    versions of a transaction name the same card and day, so they change nothing.
    """
    sketch = F.hll_sketch_agg("from_card_id", F.lit(lg_size))
    return (transactions.groupBy(F.to_date("created_at").alias("activity_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("active_cards")))


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful amounts per transaction type."""
    cur = current_transactions(transactions.select("id", "amount", "status", "transaction_type",
                                                   "recorded_at"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (cur.where((F.col("status") == "success") & F.col("amount").isNotNull())
            .groupBy("transaction_type").agg(q.alias("_q"))
            .select("transaction_type", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def approx_top_receivers(transactions: DataFrame, share: float = 0.001) -> DataFrame:
    """Receiving cards taking at least ``share`` of all successful transfers.

    Counts per receiving card are combined map-side (hash aggregation that spills
    rather than holding every card in memory), so each task keeps at most its own
    distinct receivers. The per-card counts (one row per receiving card) are kept
    for the threshold, which needs one scalar: the number of transfers. Counts are
    exact, which is within any heavy-hitter error bound.
    """
    cur = current_transactions(transactions.select("id", "to_card_id", "status",
                                                   "transaction_type", "recorded_at"))
    counts = written(cur.where((F.col("status") == "success") & (F.col("transaction_type") == "transfer"))
                     .groupBy(F.col("to_card_id").alias("card_id"))
                     .agg(F.count(F.lit(1)).alias("estimated_count")), "receiver-counts")
    n = counts.agg(F.sum("estimated_count")).collect()[0][0] or 0
    return counts.where(F.col("card_id").isNotNull()
                        & (F.col("estimated_count") >= F.lit(n * share)))


def audit_sample(transactions: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Current transactions kept with probability ``fraction``, decided by (seed, id)."""
    cur = current_transactions(transactions)
    return cur.where(hash_unit(seed, "id", tag="audit") < F.lit(float(fraction)))
