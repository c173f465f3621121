"""Customer and card activity reports: profiles, per-card activity, trailing turnover,
payment forecasts, debt exposure, dormant money, top receivers, corridors between
customers, rolling spend, daily spend and log event counts.

Transactions are reduced to one row per key (card, card and day, card pair) before
they are joined to cards, so a join never sees the raw feed and the hot cards are
absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import calendar_days, clock
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.sources.tables import CURRENT_TX_SQL, code, current_transactions

def _success() -> F.Column:
    return F.col("status") == "success"


def _transfer() -> F.Column:
    return F.col("transaction_type") == "transfer"


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("long").alias(col)


def customer_360(users: DataFrame, cards: DataFrame, transactions: DataFrame,
                 blocked_users: DataFrame, fraud_detection: DataFrame) -> DataFrame:
    """One profile row per customer: cards, money sent and received, blocks, alerts."""
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
        "recorded_at"))
    sent = cur.select(F.col("from_card_id").alias("card_id"), F.lit(1).alias("s_n"),
                      F.when(_success(), F.col("amount")).alias("s_amt"),
                      F.lit(None).cast("long").alias("r_amt"))
    received = cur.where(_success() & _transfer() & F.col("to_card_id").isNotNull()).select(
        F.col("to_card_id").alias("card_id"), F.lit(0).alias("s_n"),
        F.lit(None).cast("long").alias("s_amt"), F.col("amount").alias("r_amt"))
    per_card = (sent.unionByName(received).groupBy("card_id")
                .agg(F.sum("s_n").alias("s_n"), F.sum("s_amt").alias("s_amt"),
                     F.sum("r_amt").alias("r_amt")))
    per_user = (cards.where(F.col("user_id").isNotNull())
                .select(F.col("id").alias("card_id"), "user_id", "balance")
                .join(per_card, "card_id", "left")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_cards"), F.sum("balance").alias("card_balance"),
                     F.sum("s_n").alias("sent_count"), F.sum("s_amt").alias("sent_amount"),
                     F.sum("r_amt").alias("received_amount")))
    blocks = blocked_users.groupBy("user_id").agg(F.count(F.lit(1)).alias("block_count"))
    alerts = (fraud_detection.distinct().where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("alert_count")))
    u = users.select(F.col("id").alias("user_id"))
    return (u.join(per_user, "user_id", "left").join(blocks, "user_id", "left")
            .join(alerts, "user_id", "left")
            .select(F.col("user_id").alias("id"), _zero("total_cards"), _zero("card_balance"),
                    _zero("sent_count"), _zero("sent_amount"), _zero("received_amount"),
                    _zero("block_count"), _zero("alert_count")))


CUSTOMER_360_SQL = f"""
WITH {CURRENT_TX_SQL},
c AS (SELECT user_id, count(*) AS n, sum(balance) AS b FROM cards
      WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT c.user_id, count(*) AS n,
             sum(CASE WHEN t.status = 'success' THEN t.amount END) AS a
      FROM current_tx t JOIN cards c ON t.from_card_id = c.id GROUP BY c.user_id),
r AS (SELECT c.user_id, sum(t.amount) AS a FROM current_tx t JOIN cards c ON t.to_card_id = c.id
      WHERE t.status = 'success' AND t.transaction_type = 'transfer' GROUP BY c.user_id),
b AS (SELECT user_id, count(*) AS n FROM blocked_users GROUP BY user_id),
f AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM fraud_detection)
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id, CAST(coalesce(c.n, 0) AS BIGINT) AS total_cards,
       CAST(coalesce(c.b, 0) AS BIGINT) AS card_balance,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sent_count,
       CAST(coalesce(s.a, 0) AS BIGINT) AS sent_amount,
       CAST(coalesce(r.a, 0) AS BIGINT) AS received_amount,
       CAST(coalesce(b.n, 0) AS BIGINT) AS block_count,
       CAST(coalesce(f.n, 0) AS BIGINT) AS alert_count
FROM users u LEFT JOIN c ON c.user_id = u.id LEFT JOIN s ON s.user_id = u.id
LEFT JOIN r ON r.user_id = u.id LEFT JOIN b ON b.user_id = u.id LEFT JOIN f ON f.user_id = u.id
"""


def card_activity_summary(transactions: DataFrame) -> DataFrame:
    """Per card seen in the feed: outgoing and incoming counts and successful amounts,
    with first and last activity over both roles."""
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
        "created_at", "recorded_at"))
    out_role = cur.select(F.col("from_card_id").alias("card_id"), F.lit(1).alias("sn"),
                          F.when(_success(), F.col("amount")).alias("sa"),
                          F.lit(0).alias("rn"), F.lit(None).cast("long").alias("ra"),
                          "created_at")
    in_role = cur.where(F.col("to_card_id").isNotNull()).select(
        F.col("to_card_id").alias("card_id"), F.lit(0).alias("sn"),
        F.lit(None).cast("long").alias("sa"),
        F.when(_transfer(), 1).otherwise(0).alias("rn"),
        F.when(_transfer() & _success(), F.col("amount")).alias("ra"), "created_at")
    return (out_role.unionByName(in_role).groupBy("card_id")
            .agg(F.sum("sn").cast("long").alias("sent_count"),
                 F.coalesce(F.sum("sa"), F.lit(0)).cast("long").alias("sent_amount"),
                 F.sum("rn").cast("long").alias("received_count"),
                 F.coalesce(F.sum("ra"), F.lit(0)).cast("long").alias("received_amount"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


CARD_ACTIVITY_SUMMARY_SQL = f"""
WITH {CURRENT_TX_SQL},
roles AS (
  SELECT from_card_id AS card_id, 1 AS sn, CASE WHEN status = 'success' THEN amount END AS sa,
         0 AS rn, NULL::BIGINT AS ra, created_at FROM current_tx
  UNION ALL
  SELECT to_card_id, 0, NULL::BIGINT,
         CASE WHEN transaction_type = 'transfer' THEN 1 ELSE 0 END,
         CASE WHEN transaction_type = 'transfer' AND status = 'success' THEN amount END,
         created_at
  FROM current_tx WHERE to_card_id IS NOT NULL)
SELECT card_id, CAST(sum(sn) AS BIGINT) AS sent_count,
       CAST(coalesce(sum(sa), 0) AS BIGINT) AS sent_amount,
       CAST(sum(rn) AS BIGINT) AS received_count,
       CAST(coalesce(sum(ra), 0) AS BIGINT) AS received_amount,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM roles GROUP BY card_id
"""

REPORT_PERIODS = {"daily": "INTERVAL 1 DAY", "weekly": "INTERVAL 7 DAYS",
                  "monthly": "INTERVAL 1 MONTH"}


def turnover_reports(transactions: DataFrame, as_of, report_types=("daily", "weekly",
                                                                   "monthly")) -> DataFrame:
    """Trailing turnover report rows, one per requested report type, in one scan.

    Each row covers current transactions created at or after ``as_of`` minus the
    period (calendar month for monthly), with no upper bound and any status. An
    unknown type gives no row; the flagged count is null when nothing qualifies.
    """
    kinds = [k for k in dict.fromkeys(report_types) if k in REPORT_PERIODS]
    now = clock(as_of)
    rows = transactions.select("id", "amount", "is_flagged", "created_at", "recorded_at")
    if not kinds:
        return rows.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("report_type"),
            F.lit(None).cast("long").alias("total_amount"),
            F.lit(None).cast("long").alias("total_transactions"),
            F.lit(None).cast("long").alias("flagged_transactions"),
            now.alias("created_at"))
    starts = {k: now - F.expr(REPORT_PERIODS[k]) for k in kinds}
    earliest = starts[kinds[0]]
    for k in kinds[1:]:
        earliest = F.least(earliest, starts[k])
    aggs = []
    for k in kinds:
        inside = F.col("created_at") >= starts[k]
        aggs += [F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).alias(f"{k}_a"),
                 F.count(F.when(inside, 1)).alias(f"{k}_n"),
                 F.count(F.when(inside & F.col("is_flagged"), 1)).alias(f"{k}_f")]
    # Only transactions with a version in the period can have their current one there.
    recent = rows.where(F.col("created_at") >= earliest).select("id").distinct()
    cur = current_transactions(rows.join(recent, "id", "left_semi"))
    totals = cur.where(F.col("created_at") >= earliest).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("report_type"), F.col(f"{k}_a").cast("long").alias("total_amount"),
                 F.col(f"{k}_n").alias("total_transactions"),
                 F.when(F.col(f"{k}_n") > 0, F.col(f"{k}_f")).alias("flagged_transactions"))
        for k in kinds]))
    return totals.select(rows.alias("r")).select("r.*", now.alias("created_at"))


def generate_report(transactions: DataFrame, report_type: str, as_of) -> DataFrame:
    """One trailing turnover row for ``report_type`` ('daily', 'weekly', 'monthly')."""
    return turnover_reports(transactions, as_of, (report_type,))


TURNOVER_REPORT_SQL = f"""
WITH {CURRENT_TX_SQL},
periods AS (SELECT * FROM (VALUES ('daily', TIMESTAMP '{{as_of}}' - INTERVAL 1 DAY),
                                  ('weekly', TIMESTAMP '{{as_of}}' - INTERVAL 7 DAY),
                                  ('monthly', TIMESTAMP '{{as_of}}' - INTERVAL 1 MONTH))
            AS p(report_type, start_at))
SELECT p.report_type, CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS total_amount,
       count(t.id) AS total_transactions,
       CASE WHEN count(t.id) > 0 THEN count(t.id) FILTER (WHERE t.is_flagged) END
           AS flagged_transactions,
       TIMESTAMP '{{as_of}}' AS created_at
FROM periods p LEFT JOIN current_tx t ON t.created_at >= p.start_at
GROUP BY p.report_type
"""


def payment_collection_forecast(scheduled_payments: DataFrame, cards: DataFrame, as_of,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per due date in the coming week: pending payments and how much balances cover."""
    now = clock(as_of)
    due = scheduled_payments.where(
        (F.col("status") == "pending")
        & F.col("payment_date").between(now, now + F.expr(f"INTERVAL {policy.upcoming_days} DAYS")))
    ready = F.col("_bal") >= F.col("amount")
    return (due.join(cards.select(F.col("id").alias("card_id"), F.col("balance").alias("_bal")),
                     "card_id")
            .groupBy(F.to_date("payment_date").alias("due_date"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("long").alias("due_amount"),
                 F.count(F.when(ready, 1)).alias("ready_count"),
                 F.coalesce(F.sum(F.when(ready, F.col("amount"))), F.lit(0)).cast("long")
                 .alias("ready_amount"),
                 F.count(F.when(~ready, 1)).alias("low_balance_count")))


PAYMENT_COLLECTION_FORECAST_SQL = """
SELECT CAST(sp.payment_date AS DATE) AS due_date, count(*) AS payments,
       CAST(sum(sp.amount) AS BIGINT) AS due_amount,
       count(*) FILTER (WHERE c.balance >= sp.amount) AS ready_count,
       CAST(coalesce(sum(sp.amount) FILTER (WHERE c.balance >= sp.amount), 0) AS BIGINT)
           AS ready_amount,
       count(*) FILTER (WHERE NOT (c.balance >= sp.amount)) AS low_balance_count
FROM scheduled_payments sp JOIN cards c ON sp.card_id = c.id
WHERE sp.status = 'pending'
  AND sp.payment_date BETWEEN TIMESTAMP '{as_of}' AND TIMESTAMP '{as_of}' + INTERVAL 7 DAY
GROUP BY 1
"""


def loan_exposure_by_user(scheduled_payments: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Per customer with open (pending or failed) payments: open and overdue debt."""
    now = clock(as_of)
    overdue = F.col("payment_date") < now
    per_user = (scheduled_payments.where(F.col("status").isin("pending", "failed"))
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("open_count"),
                     F.sum("amount").cast("long").alias("open_amount"),
                     F.count(F.when(overdue, 1)).alias("overdue_count"),
                     F.coalesce(F.sum(F.when(overdue, F.col("amount"))), F.lit(0)).cast("long")
                     .alias("overdue_amount")))
    return (per_user.join(users.select(F.col("id").alias("user_id"), "name"), "user_id")
            .select("user_id", "name", "open_count", "open_amount", "overdue_count",
                    "overdue_amount"))


LOAN_EXPOSURE_BY_USER_SQL = """
SELECT u.id AS user_id, u.name, count(*) AS open_count, CAST(sum(sp.amount) AS BIGINT) AS open_amount,
       count(*) FILTER (WHERE sp.payment_date < TIMESTAMP '{as_of}') AS overdue_count,
       CAST(coalesce(sum(sp.amount) FILTER (WHERE sp.payment_date < TIMESTAMP '{as_of}'), 0)
            AS BIGINT) AS overdue_amount
FROM scheduled_payments sp JOIN users u ON sp.user_id = u.id
WHERE sp.status IN ('pending', 'failed')
GROUP BY u.id, u.name
"""


def dormant_balances(users: DataFrame, cards: DataFrame, as_of,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active customers idle for more than sixty days who still hold money on cards."""
    days = calendar_days(F.col("last_active_at"), clock(as_of))
    idle = (users.where((F.col("status") == "active") & F.col("last_active_at").isNotNull())
            .select("id", "name", "total_balance", days.alias("inactive_days"))
            .where(F.col("inactive_days") > policy.retention_high_days))
    sums = (cards.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"))
            .agg(F.sum("balance").alias("card_balance")))
    return (idle.join(sums, "id").where(F.col("card_balance") > 0)
            .select("id", "name", "inactive_days", F.col("card_balance").cast("long"),
                    "total_balance"))


DORMANT_BALANCES_SQL = """
SELECT u.id, u.name,
       CAST(date_diff('day', CAST(u.last_active_at AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE))
            AS INTEGER) AS inactive_days,
       CAST(c.s AS BIGINT) AS card_balance, u.total_balance
FROM users u JOIN (SELECT user_id, sum(balance) AS s FROM cards GROUP BY user_id) c
  ON c.user_id = u.id
WHERE u.status = 'active' AND u.last_active_at IS NOT NULL AND c.s > 0
  AND date_diff('day', CAST(u.last_active_at AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE)) > 60
"""


def received_by_card(transactions: DataFrame) -> DataFrame:
    """Per receiving card: money and number of successful transfers received."""
    cur = current_transactions(transactions.select(
        "id", "to_card_id", "amount", "status", "transaction_type", "recorded_at"))
    return (cur.where(_success() & _transfer() & F.col("to_card_id").isNotNull())
            .groupBy(F.col("to_card_id").alias("card_id"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("received_amount"),
                 F.count(F.lit(1)).alias("transfer_count")))


def top_receivers(transactions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cards receiving the most money through successful transfers.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge of k rows
    per partition, so no task sees more than its own share plus k rows per partition.
    """
    top = (received_by_card(transactions)
           .orderBy(F.col("received_amount").desc(), F.col("card_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("received_amount").desc(),
                                              F.col("card_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "card_id", "received_amount",
                      "transfer_count")


TOP_RECEIVERS_SQL = f"""
WITH {CURRENT_TX_SQL},
r AS (SELECT to_card_id AS card_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS received_amount,
             count(*) AS transfer_count
      FROM current_tx WHERE status = 'success' AND transaction_type = 'transfer'
        AND to_card_id IS NOT NULL GROUP BY to_card_id)
SELECT CAST(row_number() OVER (ORDER BY received_amount DESC, card_id) AS INTEGER) AS rank,
       card_id, received_amount, transfer_count
FROM r QUALIFY row_number() OVER (ORDER BY received_amount DESC, card_id) <= 100
"""


def _owned(cards: DataFrame, key: str, owner: str) -> DataFrame:
    return cards.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias(key), F.col("user_id").alias(owner))


def transfer_corridors(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Count and volume of successful transfers per (sending, receiving) customer pair."""
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
        "recorded_at"))
    per_pair = (cur.where(_success() & _transfer() & F.col("amount").isNotNull())
                .groupBy("from_card_id", "to_card_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")))
    return (per_pair.join(_owned(cards, "from_card_id", "sender_user_id"), "from_card_id")
            .join(_owned(cards, "to_card_id", "receiver_user_id"), "to_card_id")
            .groupBy("sender_user_id", "receiver_user_id")
            .agg(F.sum("n").cast("long").alias("transfer_count"),
                 F.sum("a").cast("long").alias("total_amount")))


TRANSFER_CORRIDORS_SQL = f"""
WITH {CURRENT_TX_SQL}
SELECT s.user_id AS sender_user_id, r.user_id AS receiver_user_id,
       count(*) AS transfer_count, CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM current_tx t JOIN cards s ON t.from_card_id = s.id JOIN cards r ON t.to_card_id = r.id
WHERE t.status = 'success' AND t.transaction_type = 'transfer' AND t.amount IS NOT NULL
  AND s.user_id IS NOT NULL AND r.user_id IS NOT NULL
GROUP BY 1, 2
"""


def _daily_spend(transactions: DataFrame) -> DataFrame:
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "amount", "status", "transaction_type", "created_at",
        "recorded_at"))
    return (cur.where(_success() & F.col("transaction_type").isin("transfer", "withdrawal")
                      & F.col("amount").isNotNull())
            .groupBy(F.col("from_card_id").alias("card_id"),
                     F.to_date("created_at").alias("day"))
            .agg(F.sum("amount").alias("day_amount"), F.count(F.lit(1)).alias("day_tx")))


def rolling_7day_card_spend(transactions: DataFrame) -> DataFrame:
    """Per card and spending day: that day's amount and the trailing seven-day totals.

    The window runs over at most one row per card and day (the daily totals), so a
    card's window partition is bounded by the number of days, not by its activity.
    """
    daily = _daily_spend(transactions)
    w = (Window.partitionBy("card_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("card_id", "day", F.col("day_amount").cast("long"),
                        F.sum("day_amount").over(w).cast("long").alias("spend_7d"),
                        F.sum("day_tx").over(w).cast("long").alias("tx_7d"))


ROLLING_7DAY_CARD_SPEND_SQL = f"""
WITH {CURRENT_TX_SQL},
d AS (SELECT from_card_id AS card_id, CAST(created_at AS DATE) AS day, sum(amount) AS a,
             count(*) AS n
      FROM current_tx WHERE status = 'success'
        AND transaction_type IN ('transfer', 'withdrawal') AND amount IS NOT NULL
      GROUP BY 1, 2)
SELECT x.card_id, x.day, CAST(x.a AS BIGINT) AS day_amount, CAST(sum(y.a) AS BIGINT) AS spend_7d,
       CAST(sum(y.n) AS BIGINT) AS tx_7d
FROM d x JOIN d y ON x.card_id = y.card_id AND y.day BETWEEN x.day - 6 AND x.day
GROUP BY x.card_id, x.day, x.a
"""


def user_daily_spend(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per customer and day: count and amount of successful spending, cards used."""
    daily = _daily_spend(transactions)
    return (daily.join(_owned(cards, "card_id", "user_id"), "card_id")
            .groupBy("user_id", "day")
            .agg(F.sum("day_tx").cast("long").alias("tx_count"),
                 F.sum("day_amount").cast("long").alias("amount"),
                 F.count(F.lit(1)).alias("cards_used")))


USER_DAILY_SPEND_SQL = f"""
WITH {CURRENT_TX_SQL}
SELECT c.user_id, CAST(t.created_at AS DATE) AS day, count(*) AS tx_count,
       CAST(sum(t.amount) AS BIGINT) AS amount, count(DISTINCT t.from_card_id) AS cards_used
FROM current_tx t JOIN cards c ON t.from_card_id = c.id
WHERE t.status = 'success' AND t.transaction_type IN ('transfer', 'withdrawal')
  AND t.amount IS NOT NULL AND c.user_id IS NOT NULL
GROUP BY 1, 2
"""


def log_event_summary(logs: DataFrame) -> DataFrame:
    """Daily counts of log events by normalised event code ('unknown' when missing)."""
    return (logs.groupBy(F.to_date("created_at").alias("log_date"),
                         F.coalesce(code("event_code"), F.lit("unknown")).alias("event_code"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("transaction_id").alias("with_transaction")))


LOG_EVENT_SUMMARY_SQL = """
SELECT CAST(created_at AS DATE) AS log_date, coalesce(lower(trim(event_code)), 'unknown')
       AS event_code, count(*) AS events, count(transaction_id) AS with_transaction
FROM logs GROUP BY 1, 2
"""


def active_cards(cards: DataFrame) -> DataFrame:
    """Every unblocked card with its owner (null owner kept)."""
    return cards.where(~F.col("is_blocked")).select("id", "user_id")


ACTIVE_CARDS_SQL = "SELECT id, user_id FROM cards WHERE NOT is_blocked"


def last_activity(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each customer's last activity: the later of the stored time and the newest
    current transaction touching any of their cards (as sender or receiver)."""
    cur = current_transactions(transactions.select("id", "from_card_id", "to_card_id",
                                                   "created_at", "recorded_at"))
    touches = (cur.select(F.col("from_card_id").alias("card_id"), "created_at")
               .unionByName(cur.where(F.col("to_card_id").isNotNull())
                            .select(F.col("to_card_id").alias("card_id"), "created_at"))
               .groupBy("card_id").agg(F.max("created_at").alias("_last")))
    per_user = (touches.join(_owned(cards, "card_id", "id"), "card_id")
                .groupBy("id").agg(F.max("_last").alias("_last")))
    merged = F.greatest(F.col("last_active_at"), F.col("_last"))
    return (users.select("id", "last_active_at").join(per_user, "id", "left")
            .select("id", merged.alias("new_last_active_at"),
                    (~merged.eqNullSafe(F.col("last_active_at"))).alias("updated")))


def refresh_last_activity(users: DataFrame, cards: DataFrame,
                          transactions: DataFrame) -> DataFrame:
    """The last-activity upsert: id, merged last_active_at, whether it changed."""
    return last_activity(users, cards, transactions).select(
        "id", F.col("new_last_active_at").alias("last_active_at"), "updated")


REFRESH_LAST_ACTIVITY_SQL = f"""
WITH {CURRENT_TX_SQL},
touch AS (SELECT from_card_id AS card_id, created_at FROM current_tx
          UNION ALL SELECT to_card_id, created_at FROM current_tx WHERE to_card_id IS NOT NULL),
per_user AS (SELECT c.user_id, max(t.created_at) AS last_at FROM touch t
             JOIN cards c ON t.card_id = c.id GROUP BY c.user_id)
SELECT u.id, greatest(u.last_active_at, p.last_at) AS last_active_at,
       greatest(u.last_active_at, p.last_at) IS DISTINCT FROM u.last_active_at AS updated
FROM users u LEFT JOIN per_user p ON p.user_id = u.id
"""
