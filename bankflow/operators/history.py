"""What cards looked like in the past: their dated states and monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.sources.tables import code, current_transactions

STATE = ["user_id", "balance", "is_blocked", "card_type", "limit_amount"]


def card_state_history(cards: DataFrame, card_changes: DataFrame) -> DataFrame:
    """Every state of every card with the time it held, from its row in ``cards`` and then
    its changes in (changed_at, change_id) order; repeated deliveries count once.

    The next change ends a state, a delete leaves none, and a state that would end no
    later than it starts is left out. ``valid_to`` is null for states that still hold.
    """
    first = cards.select(F.col("id").alias("card_id"), F.col("created_at").alias("valid_from"),
                         F.lit(None).cast("long").alias("change_id"), F.lit(False).alias("_gone"), *STATE)
    later = card_changes.dropDuplicates(["change_id"]).select(
        "card_id", F.col("changed_at").alias("valid_from"), "change_id",
        F.coalesce(code("op") == "delete", F.lit(False)).alias("_gone"), *STATE)
    order = Window.partitionBy("card_id").orderBy(F.col("change_id").isNotNull(), "valid_from", "change_id")
    return (first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(order))
            .where(~F.col("_gone") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .select("card_id", "valid_from", "valid_to", *STATE))


CARD_STATE_HISTORY_SQL = """
WITH events AS (
    SELECT id AS card_id, created_at AS valid_from, 0 AS step, NULL AS change_id, 'insert' AS op,
           user_id, balance, is_blocked, card_type, limit_amount FROM cards
    UNION ALL
    SELECT card_id, changed_at, 1, change_id, lower(trim(op)), user_id, balance, is_blocked, card_type, limit_amount
    FROM (SELECT DISTINCT ON (change_id) * FROM card_changes)),
dated AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY card_id ORDER BY step, valid_from, change_id) AS valid_to FROM events)
SELECT card_id, valid_from, valid_to, user_id, balance, is_blocked, card_type, limit_amount
FROM dated WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > valid_from)
"""


def monthly_card_statements(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Money in and out per card and month, with balances worked back from today's.

    Movements are summed per card and month before anything is ordered, so a card's
    window holds one row a month.
    """
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "to_card_id", "amount", "status", "transaction_type", "created_at", "recorded_at"))
    kind, amount, none = F.col("transaction_type"), F.col("amount"), F.lit(0).cast("long")
    leg = lambda card, received, paid, n: F.struct(
        F.col(card).alias("card_id"), received.alias("received"), paid.alias("paid"), n.alias("n"))
    one = F.lit(1).cast("long")
    legs = (F.when(kind == "transfer", F.array(
        leg("from_card_id", none, amount, one),
        leg("to_card_id", amount, none, F.when(F.col("from_card_id") == F.col("to_card_id"), 0).otherwise(one))))
        .when(kind == "withdrawal", F.array(leg("from_card_id", none, amount, one)))
        .when(kind == "deposit", F.array(leg("from_card_id", amount, none, one))))
    months = (cur.where((F.col("status") == "success") & (amount > 0))
              .select(F.trunc(F.to_date("created_at"), "month").alias("month"), F.explode(legs).alias("leg"))
              .where("leg.card_id is not null").groupBy("leg.card_id", "month")
              .agg(F.sum("leg.received").alias("money_in"), F.sum("leg.paid").alias("money_out"), F.sum("leg.n").alias("movements")))
    later = Window.partitionBy("card_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("money_in") - F.col("money_out")
    return (months.join(cards.select(F.col("id").alias("card_id"), "balance"), "card_id")
            .withColumn("closing_balance", F.col("balance") - F.coalesce(F.sum(net).over(later), none))
            .select("card_id", "month", (F.col("closing_balance") - net).alias("opening_balance"), "money_in", "money_out",
                    "closing_balance", "movements"))


MONTHLY_CARD_STATEMENTS_SQL = """
WITH moved AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) AS rn FROM card_transactions)
    WHERE rn = 1 AND status = 'success' AND amount > 0),
legs AS (
    SELECT id, from_card_id AS card_id, created_at, CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END AS i,
           CASE WHEN transaction_type = 'deposit' THEN 0 ELSE amount END AS o
    FROM moved WHERE transaction_type IN ('transfer', 'withdrawal', 'deposit')
    UNION ALL
    SELECT id, to_card_id, created_at, amount, 0 FROM moved WHERE transaction_type = 'transfer' AND to_card_id IS NOT NULL),
months AS (
    SELECT card_id, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(sum(i) AS BIGINT) AS money_in,
           CAST(sum(o) AS BIGINT) AS money_out, count(DISTINCT id) AS movements
    FROM legs GROUP BY ALL)
SELECT a.card_id, a.month,
       CAST(c.balance - sum(b.money_in - b.money_out) AS BIGINT) AS opening_balance, a.money_in, a.money_out,
       CAST(c.balance - sum(b.money_in - b.money_out) + a.money_in - a.money_out AS BIGINT) AS closing_balance, a.movements
FROM months a JOIN cards c ON c.id = a.card_id JOIN months b ON b.card_id = a.card_id AND b.month >= a.month
GROUP BY a.card_id, a.month, a.money_in, a.money_out, a.movements, c.balance
"""


def restate_daily_reports(transactions: DataFrame) -> DataFrame:
    """Each day's turnover as known when it closed, at midnight, and as known now.

    A version of a transaction counts in its day's report if it was the latest one recorded
    before the close. ``late_*`` is the part of the current figures whose transactions were
    unknown at the close; ``revised_volume`` is the effect of versions changed since.
    """
    versions = (transactions.select("id", "recorded_at", "created_at", "amount", "status").dropDuplicates(["id", "recorded_at"])
                .withColumn("report_date", F.to_date("created_at")))
    order = Window.partitionBy("id").orderBy("recorded_at")
    close = F.date_add("report_date", 1).cast("timestamp_ntz")
    next_at, first_at = F.lead("recorded_at").over(order), F.first("recorded_at").over(order)
    seen = versions.select(
        "report_date", F.when(F.col("status") == "success", F.col("amount")).alias("volume"),
        ((F.col("recorded_at") < close) & F.coalesce(next_at >= close, F.lit(True))).alias("reported"),
        next_at.isNull().alias("current"), (next_at.isNull() & (first_at >= close)).alias("late"))
    figures = [f(kind).cast("long").alias(f"{kind}_{name}") for kind in ("reported", "current", "late") for name, f in [
        ("count", lambda k: F.count(F.when(F.col(k), 1))), ("volume", lambda k: F.coalesce(F.sum(F.when(F.col(k), F.col("volume"))), F.lit(0)))]]
    return (seen.where("reported or current").groupBy("report_date").agg(*figures)
            .withColumn("revised_volume", F.col("current_volume") - F.col("reported_volume") - F.col("late_volume")))


RESTATE_DAILY_REPORTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM card_transactions),
reported AS (SELECT d, id, arg_max(struct_pack(c := created_at, a := amount, s := status), recorded_at) AS v
             FROM days JOIN card_transactions ON recorded_at < d + INTERVAL 1 DAY GROUP BY d, id),
r AS (SELECT d, count(*) AS n, coalesce(sum(v.a) FILTER (WHERE v.s = 'success'), 0) AS volume
      FROM reported WHERE CAST(v.c AS DATE) = d GROUP BY d),
current AS (SELECT id, arg_max(struct_pack(c := created_at, a := amount, s := status), recorded_at) AS v,
                   min(recorded_at) AS first_at FROM card_transactions GROUP BY id),
k AS (SELECT CAST(v.c AS DATE) AS d, v.s = 'success' AS ok, v.a AS a, first_at >= CAST(v.c AS DATE) + INTERVAL 1 DAY AS late FROM current),
c AS (SELECT d, count(*) AS n, coalesce(sum(a) FILTER (WHERE ok), 0) AS volume, count(*) FILTER (WHERE late) AS late_n,
             coalesce(sum(a) FILTER (WHERE ok AND late), 0) AS late_volume FROM k GROUP BY d)
SELECT d AS report_date, coalesce(r.n, 0) AS reported_count, CAST(coalesce(r.volume, 0) AS BIGINT) AS reported_volume,
       coalesce(c.n, 0) AS current_count, CAST(coalesce(c.volume, 0) AS BIGINT) AS current_volume, coalesce(late_n, 0) AS late_count,
       CAST(coalesce(late_volume, 0) AS BIGINT) AS late_volume,
       CAST(coalesce(c.volume, 0) - coalesce(r.volume, 0) - coalesce(late_volume, 0) AS BIGINT) AS revised_volume
FROM r FULL JOIN c USING (d)
"""
