"""Replay of the fraud rules at several thresholds, against what investigations found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.rules import CARD_ORDER, ordered_card_rows
from bankflow.operators.sequence import block_window
from bankflow.policy import DEFAULT_POLICY, Policy

THRESHOLDS = {"large_amount": (150_000_000, 300_000_000, 600_000_000), "velocity": (3, 4, 5), "anomaly": (10, 20, 50)}


def tune_fraud_rules(transactions: DataFrame, fraud_detection: DataFrame,
                     thresholds: dict[str, tuple[int, ...]] = THRESHOLDS, policy: Policy = DEFAULT_POLICY,
                     block_rows: int = 1 << 16) -> DataFrame:
    """Per rule and threshold, how many transactions it fires on and how many of them were
    fraud or cleared; ``missed_fraud`` is fraud that it does not fire on.

    All rules are judged in one pass over each card's ordered transactions. A transaction
    is fraud if any of its alerts was confirmed, cleared if one was only dismissed.
    """
    n = policy.anomaly_history
    context = max([n, *(t - 1 for t in thresholds["velocity"])])
    rows = ordered_card_rows(transactions, context, block_rows)
    cards = block_window("from_card_id", CARD_ORDER)
    before = cards.rowsBetween(-n, -1)
    rows = rows.withColumn("_sum", F.sum("amount").over(before)).withColumn("_n", F.count("amount").over(before))
    for t in thresholds["velocity"]:
        rows = rows.withColumn(f"_at{t}", F.lag("created_at", t - 1).over(cards))
    found = fraud_detection.groupBy(F.col("transaction_id").alias("id")).agg(
        F.max(F.col("status") == "confirmed").alias("_fraud"), F.max(F.col("status") == "dismissed").alias("_dismissed"))
    rows = (rows.where(~F.col("_context")).withColumn("_mean", F.when(F.col("_n") > 0, F.expr("_sum div _n")))
            .join(found, "id", "left"))
    fraud = F.coalesce("_fraud", F.lit(False))
    cleared = ~fraud & F.coalesce("_dismissed", F.lit(False))
    window = F.expr(f"INTERVAL {policy.velocity_window_seconds} SECONDS")
    fires = {"large_amount": lambda t: F.col("amount") >= t, "velocity": lambda t: F.col(f"_at{t}") >= F.col("created_at") - window,
             "anomaly": lambda t: (F.col("_mean") > 0) & (F.col("amount") > t * F.col("_mean"))}
    counts = []
    for rule, values in thresholds.items():
        for t in values:
            hit = F.coalesce(fires[rule](t), F.lit(False))
            counts.append(F.struct(F.lit(rule).alias("rule"), F.lit(t).cast("long").alias("threshold"), F.count_if(hit).alias("fired"),
                                   F.count_if(hit & fraud).alias("fired_fraud"), F.count_if(hit & cleared).alias("fired_cleared"),
                                   F.count_if(~hit & fraud).alias("missed_fraud")))
    judged = F.col("fired_fraud") + F.col("fired_cleared")
    return (rows.agg(F.array(*counts).alias("r")).select(F.explode("r").alias("r")).select("r.*")
            .withColumn("precision", F.when(judged > 0, F.col("fired_fraud") / judged)))
