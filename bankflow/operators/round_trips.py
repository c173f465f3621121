"""Money that travels in a circle: out of a customer and back through two others.

Triangles of customers are found first, on distinct pairs. Each is looked for at its
customer with the fewest partners only, so an account that pays everybody is never the one
whose senders and receivers are combined. Transfers are then looked up for those triangles,
by time slot, so that a busy pair's transfers meet only those close in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import ntz_micros
from bankflow.session import written
from bankflow.sources.tables import CURRENT_TX_SQL, current_transactions


def customer_transfers(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """``id, at, amount, src, dst``: successful transfers between different customers."""
    current = current_transactions(transactions.select("id", "from_card_id", "to_card_id", "amount", "status",
                                                       "transaction_type", "created_at", "recorded_at"))
    owner = lambda card, name: cards.where("user_id is not null").select(F.col("id").alias(card), F.col("user_id").alias(name))
    return (current.where("status = 'success' and transaction_type = 'transfer' and amount > 0")
            .join(owner("from_card_id", "src"), "from_card_id").join(owner("to_card_id", "dst"), "to_card_id").where("src <> dst")
            .select("id", F.col("created_at").alias("at"), "amount", "src", "dst"))


def triangles(pairs: DataFrame) -> DataFrame:
    """``a, b, c`` for pairs ``a -> b -> c -> a`` of ``src, dst``, each in all three rotations."""
    ends = pairs.select(F.col("src").alias("node")).unionAll(pairs.select("dst"))
    partners = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    ranked = (pairs.join(partners.select(F.col("node").alias("src"), F.struct("n", "node").alias("src_rank")), "src")
              .join(partners.select(F.col("node").alias("dst"), F.struct("n", "node").alias("dst_rank")), "dst"))
    ranked = written(ranked, "ranked-pairs")
    into = ranked.where("dst_rank < src_rank").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    out = ranked.where("src_rank < dst_rank").select(F.col("src").alias("b"), F.col("dst").alias("c"))
    closing = pairs.select(F.col("src").alias("c"), F.col("dst").alias("a"))
    found = into.join(out, "b").join(closing, ["c", "a"])
    turn = lambda *names: F.struct(*[F.col(n).alias(to) for n, to in zip(names, "abc")])
    return found.select(F.explode(F.array(turn("a", "b", "c"), turn("b", "c", "a"), turn("c", "a", "b"))).alias("t")).select("t.*")


def round_trip_transfers(transactions: DataFrame, cards: DataFrame, days: int = 7) -> DataFrame:
    """Three transfers in (time, id) order that bring money back to where it left within
    ``days``: ``first_id, second_id, third_id, user_id, returned_amount`` (the least of the
    three amounts). A transfer may be part of several."""
    transfers = written(customer_transfers(transactions, cards), "customer-transfers")
    found = written(triangles(transfers.select("src", "dst").distinct()), "customer-triangles")
    timed = transfers.withColumn("slot", F.floor(ntz_micros("at") / (days * 86_400_000_000)))
    leg = lambda k, src, dst: timed.select(F.col("src").alias(src), F.col("dst").alias(dst), F.struct("at", "id").alias(f"t{k}"),
                                           F.col("amount").alias(f"amount{k}"), F.col("slot").alias(f"slot{k}"))
    near = lambda rows, k: rows.withColumn(f"slot{k}", F.explode(F.array(F.col("slot1"), F.col("slot1") + 1)))
    in_time = lambda k: F.col(f"t{k}.at") <= F.col("t1.at") + F.expr(f"INTERVAL {days} DAYS")
    first = found.join(leg(1, "a", "b"), ["a", "b"])
    second = near(first, 2).join(leg(2, "b", "c"), ["b", "c", "slot2"]).where((F.col("t2") > F.col("t1")) & in_time(2))
    third = near(second, 3).join(leg(3, "c", "a"), ["c", "a", "slot3"]).where((F.col("t3") > F.col("t2")) & in_time(3))
    return third.select(F.col("t1.id").alias("first_id"), F.col("t2.id").alias("second_id"), F.col("t3.id").alias("third_id"),
                        F.col("a").alias("user_id"), F.least("amount1", "amount2", "amount3").alias("returned_amount"))


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH {CURRENT_TX_SQL},
t AS (SELECT x.id, x.created_at AS at, x.amount, f.user_id AS src, r.user_id AS dst
      FROM current_tx x JOIN cards f ON f.id = x.from_card_id JOIN cards r ON r.id = x.to_card_id
      WHERE x.status = 'success' AND x.transaction_type = 'transfer' AND x.amount > 0 AND f.user_id <> r.user_id)
SELECT a.id AS first_id, b.id AS second_id, c.id AS third_id, a.src AS user_id, least(a.amount, b.amount, c.amount) AS returned_amount
FROM t a JOIN t b ON b.src = a.dst AND (b.at, b.id) > (a.at, a.id)
JOIN t c ON c.src = b.dst AND c.dst = a.src AND (c.at, c.id) > (b.at, b.id) AND c.at <= a.at + INTERVAL 7 DAY
"""
