"""Take what the streams decide into the bank.

A stream gives each verdict once, whatever is replayed after a stop. ``take_over`` puts the
verdicts of its finished micro-batches into the bank's next version, which remembers how
far it has come: alerts, log rows, blocked cards, and cards from the change feed together
with the totals and VIP records that follow from them. Run again, it takes only what is new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.ledger import Change, apply_postings
from bankflow.operators.rules import merge_changes
from bankflow.plans.jobs import publish_change
from bankflow.session import written
from bankflow.sources.tables import BankTables, first_versions
from bankflow.streaming.engine import last_committed, new_results, seen_rows

Effect = Callable[[BankTables, DataFrame, str, int], Change]


def _fraud(rule: str | None = None) -> Effect:
    """Alerts for large amounts and bursts, which also block the card; log rows for unusual
    amounts. What the bank has already is left out. Without ``rule``, verdicts name their own."""
    def effect(t: BankTables, news: DataFrame, root: str, last: int) -> Change:
        judged = news.select(F.col("transaction_id").alias("id")).distinct()
        rows = first_versions(seen_rows(t.spark, root, "card_transactions", last)
                              .select("id", "from_card_id", "amount", "created_at", "recorded_at").join(judged, "id", "left_semi"))
        rows = rows.select(F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card"), "amount", "created_at")
        user = F.col("user_id") if "user_id" in news.columns else F.lit(None).cast("long")
        found = written(news.select("transaction_id", (F.lit(rule) if rule else F.col("rule")).alias("reason"), user.alias("user_id"))
                        .join(rows, "transaction_id"), "stream-verdicts")
        burst = F.col("reason") == "velocity"
        alerts = (found.where("reason != 'anomaly'").join(t.fraud_detection, ["transaction_id", "reason"], "left_anti")
                  .select("transaction_id", "user_id", "reason", F.when(burst, "blocked").otherwise("pending").alias("status"),
                          F.col("created_at").alias("raised_at")))
        logs = (found.where("reason = 'anomaly'")
                .join(t.logs.where("event_code = 'anomaly'"), "transaction_id", "left_anti")
                .select("transaction_id", F.lit("anomaly").alias("event_code"),
                        F.format_string("Unusual amount %d on card %d", "amount", "card").alias("message"), "created_at"))
        blocks = found.where(burst).select(F.col("card").alias("card_id"))
        cards = {} if blocks.isEmpty() else {"cards": apply_postings(t.cards, None, blocks)}
        return Change(found, cards, {"fraud_detection": alerts, "logs": logs})
    return effect


def _card_changes(t: BankTables, news: DataFrame, root: str, last: int) -> Change:
    """Cards after their latest change, blocked where that puts them over their limit."""
    latest = news.groupBy("card_id").agg(F.max_by("_c", F.struct("_c.changed_at", "change_id")).alias("_c"),
                                         F.min("_first_at").alias("_first_at"))
    over = F.coalesce(F.col("_c.balance") > F.col("_c.limit_amount"), F.lit(False))
    latest = latest.withColumn("_c", F.col("_c").withField("is_blocked", F.coalesce("_c.is_blocked", F.lit(False)) | over))
    return Change(latest.select("card_id", "_c.*"), {"cards": merge_changes(t.cards, latest)})


EFFECTS: dict[str, Effect] = {
    "stream_large_transactions": _fraud("large_amount"),
    "stream_velocity_alerts": _fraud("velocity"),
    "stream_anomalous_activity": _fraud("anomaly"),
    "fraud_monitor_stream": _fraud(),
    "stream_card_changes": _card_changes,
}


def take_over(t: BankTables, stream: str, root: str, out_root: str, version: str, as_of: str) -> DataFrame:
    """Publish the bank with what ``stream``, which keeps its progress in ``root``, decided
    since ``t`` last took from it. ``as_of`` dates new VIP records. Returns one row per
    table: table_name, row_count. Without a new micro-batch, the version equals ``t``."""
    after, last = int(t.marks.get(root, -1)), last_committed(t.spark, root)
    change = EFFECTS[stream](t, new_results(t.spark, root, after, last), root, last) if last > after else None
    if change is None:
        change = Change(t.spark.createDataFrame([], "transaction_id long"))
    return publish_change(t, change, out_root, version, as_of, {root: str(max(after, last))})
