"""State and fraud rules: what the bank's triggers did row by row, as set-based
rules over a table (or a batch) of rows.

Rules return what they decide - alerts, flags, new totals, new blocks - and leave
writing to the jobs, so a nightly run, a stream micro-batch and a test all share them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import percent_of
from bankflow.operators.sequence import block_window, bucketed_prefix, busy_keys, sequence_blocks
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.sources.tables import CARD_COLUMNS, CURRENT_TX_SQL, code, current_transactions


def card_sums(cards: DataFrame) -> DataFrame:
    """Sum of card balances per owner (owner-less cards count for nobody)."""
    return (cards.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("id"))
            .agg(F.sum("balance").alias("_sum"), F.count(F.lit(1)).alias("_cards")))


def refresh_total_balances(users: DataFrame, cards: DataFrame,
                           affected: DataFrame | None = None) -> DataFrame:
    """Each customer's total recomputed from their cards, with the stored value.

    With ``affected`` (a DataFrame of user ids, e.g. owners in a batch of card
    changes before and after) only those customers are recomputed and the others
    keep their stored total, as an incremental refresh.
    """
    sums = card_sums(cards)
    base = users.select("id", F.col("total_balance").alias("previous_total"))
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("long")
    if affected is not None:
        hit = affected.select(F.col(affected.columns[0]).alias("id")).where(
            F.col("id").isNotNull()).distinct().withColumn("_hit", F.lit(True))
        base = base.join(hit, "id", "left")
        total = F.when(F.col("_hit"), total).otherwise(F.col("previous_total"))
    return (base.join(sums, "id", "left")
            .select("id", total.alias("total_balance"), "previous_total")
            .withColumn("changed", ~F.col("total_balance").eqNullSafe(F.col("previous_total"))))


REFRESH_TOTAL_BALANCES_SQL = """
SELECT u.id, CAST(coalesce(c.s, 0) AS BIGINT) AS total_balance, u.total_balance AS previous_total,
       CAST(coalesce(c.s, 0) AS BIGINT) IS DISTINCT FROM u.total_balance AS changed
FROM users u LEFT JOIN (SELECT user_id, sum(balance) AS s FROM cards GROUP BY user_id) c
  ON c.user_id = u.id
"""


def over_limit(balance="balance", limit="limit_amount"):
    """A card is over its limit when the limit is set and the balance exceeds it."""
    return F.col(limit).isNotNull() & (F.col(balance) > F.col(limit))


def block_over_limit(cards: DataFrame) -> DataFrame:
    """Blocks every card over its limit; a block is never lifted."""
    blocked = F.coalesce(F.col("is_blocked"), F.lit(False)) | over_limit()
    return cards.select("id", "balance", "limit_amount", blocked.alias("is_blocked"),
                        (blocked & ~F.coalesce(F.col("is_blocked"), F.lit(False)))
                        .alias("newly_blocked"))


def apply_blocks(cards: DataFrame) -> DataFrame:
    """The cards table with over-limit cards blocked (all columns kept)."""
    return cards.withColumn("is_blocked",
                            F.coalesce(F.col("is_blocked"), F.lit(False)) | over_limit())


BLOCK_OVER_LIMIT_SQL = """
SELECT id, balance, limit_amount,
       coalesce(is_blocked, false) OR coalesce(balance > limit_amount, false) AS is_blocked,
       NOT coalesce(is_blocked, false) AND coalesce(balance > limit_amount, false)
           AS newly_blocked
FROM cards
"""


def large_transactions(transactions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current transactions of at least the large amount, any type or status."""
    return (current_transactions(transactions)
            .where(F.col("amount") >= policy.large_amount))


def flag_large_transactions(transactions: DataFrame, cards: DataFrame,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A pending 'large_amount' alert per large current transaction from a known card."""
    large = large_transactions(transactions.select("id", "from_card_id", "amount",
                                                   "recorded_at"), policy)
    owners = cards.select(F.col("id").alias("from_card_id"), "user_id")
    return (large.join(owners, "from_card_id")
            .select(F.col("id").alias("transaction_id"), "user_id",
                    F.lit("large_amount").alias("reason"), F.lit("pending").alias("status")))


def flagged_transactions(transactions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current transactions with ``is_flagged`` set on every large one."""
    return current_transactions(transactions).withColumn(
        "is_flagged",
        F.when(F.col("amount") >= policy.large_amount, True).otherwise(F.col("is_flagged")))


FLAG_LARGE_TRANSACTIONS_SQL = f"""
WITH {CURRENT_TX_SQL}
SELECT t.id AS transaction_id, c.user_id, 'large_amount' AS reason, 'pending' AS status
FROM current_tx t JOIN cards c ON t.from_card_id = c.id
WHERE t.amount >= 150000000
"""


def promote_vips(users: DataFrame, vip_users: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers whose stored total reaches the VIP balance, and whether each needs a
    new VIP record (none exists yet). VIP status is never removed."""
    have = vip_users.select("user_id").distinct().withColumn("_has", F.lit(True))
    return (users.where(F.col("total_balance") >= policy.vip_balance)
            .select(F.col("id").alias("user_id"), "total_balance")
            .join(have, "user_id", "left")
            .select("user_id", "total_balance", F.lit(True).alias("is_vip"),
                    F.col("_has").isNull().alias("new_vip_row")))


PROMOTE_VIPS_SQL = """
SELECT u.id AS user_id, u.total_balance, true AS is_vip,
       NOT EXISTS (SELECT 1 FROM vip_users v WHERE v.user_id = u.id) AS new_vip_row
FROM users u WHERE u.total_balance >= 900000000
"""


def welcome_logs(new_users: DataFrame) -> DataFrame:
    """One welcome log row per new customer, naming them exactly as stored."""
    return new_users.select(F.col("id").alias("user_id"), F.lit("welcome").alias("event_code"),
                            F.concat(F.lit("Welcome offer prepared for "), F.col("name"))
                            .alias("message"), "created_at")


CARD_ORDER = ["created_at", "id"]
Versions = Callable[[DataFrame], DataFrame]


def _one_each(transactions: DataFrame, versions: Versions | None) -> DataFrame:
    """What the ordered rules need of each transaction, by the version that ``versions``
    picks; None says that there is one row per transaction already."""
    columns = ["id", "from_card_id", "amount", "created_at"]
    return (versions(transactions.select(*columns, "recorded_at")) if versions else transactions).select(*columns)


def ordered_card_rows(transactions: DataFrame, context: int, block_rows: int,
                      versions: Versions | None = current_transactions) -> DataFrame:
    busy = busy_keys(transactions, "from_card_id", block_rows)
    return sequence_blocks(_one_each(transactions, versions), "from_card_id", CARD_ORDER, context, block_rows, busy=busy)


def velocity_hits(transactions: DataFrame, policy: Policy = DEFAULT_POLICY,
                  block_rows: int = 1 << 16, versions: Versions | None = current_transactions) -> DataFrame:
    """Current transactions whose card made ``velocity_count`` transactions (this one
    included) within the window, ordered by (created_at, id): (id, from_card_id)."""
    back = policy.velocity_count - 1
    rows = ordered_card_rows(transactions, back, block_rows, versions)
    earlier = F.lag("created_at", back).over(block_window("from_card_id", CARD_ORDER))
    window = F.expr(f"INTERVAL {policy.velocity_window_seconds} SECONDS")
    return (rows.withColumn("_earlier", earlier)
            .where(~F.col("_context") & (F.col("_earlier") >= F.col("created_at") - window))
            .select("id", "from_card_id"))


def velocity_alerts(transactions: DataFrame, cards: DataFrame,
                    policy: Policy = DEFAULT_POLICY, block_rows: int = 1 << 16,
                    versions: Versions | None = current_transactions) -> DataFrame:
    """A 'velocity' alert with status 'blocked' per transaction that trips the rule."""
    hits = velocity_hits(transactions, policy, block_rows, versions)
    owners = cards.select(F.col("id").alias("from_card_id"), "user_id")
    return (hits.join(owners, "from_card_id", "left")
            .select(F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card_id"),
                    "user_id", F.lit("velocity").alias("reason"),
                    F.lit("blocked").alias("status")))


VELOCITY_ALERTS_SQL = f"""
WITH {CURRENT_TX_SQL},
o AS (SELECT id, from_card_id, created_at,
             lag(created_at, 2) OVER (PARTITION BY from_card_id ORDER BY created_at, id) AS e
      FROM current_tx)
SELECT o.id AS transaction_id, o.from_card_id AS card_id, c.user_id, 'velocity' AS reason,
       'blocked' AS status
FROM o LEFT JOIN cards c ON c.id = o.from_card_id
WHERE o.e >= o.created_at - INTERVAL 5 MINUTE
"""


def anomalous_activity(transactions: DataFrame, policy: Policy = DEFAULT_POLICY,
                       block_rows: int = 1 << 16, versions: Versions | None = current_transactions) -> DataFrame:
    """Transactions above ``anomaly_factor`` times the card's integer mean over its up
    to ``anomaly_history`` previous transactions (non-null amounts)."""
    n = policy.anomaly_history
    rows = ordered_card_rows(transactions, n, block_rows, versions)
    frame = block_window("from_card_id", CARD_ORDER).rowsBetween(-n, -1)
    prior = F.expr("_psum div _pcnt")
    return (rows.withColumn("_psum", F.sum("amount").over(frame))
            .withColumn("_pcnt", F.count("amount").over(frame))
            .where(~F.col("_context"))
            .withColumn("prior_mean", F.when(F.col("_pcnt") > 0, prior))
            .where(F.col("amount").isNotNull() & (F.col("prior_mean") > 0)
                   & (F.col("amount") > F.col("prior_mean") * policy.anomaly_factor))
            .select(F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card_id"),
                    "amount", F.col("prior_mean").cast("long")))


ANOMALOUS_ACTIVITY_SQL = f"""
WITH {CURRENT_TX_SQL},
o AS (SELECT id, from_card_id, amount,
             sum(amount) OVER w AS s, count(amount) OVER w AS n
      FROM current_tx
      WINDOW w AS (PARTITION BY from_card_id ORDER BY created_at, id
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT id AS transaction_id, from_card_id AS card_id, amount,
       CAST(trunc(s / n) AS BIGINT) AS prior_mean
FROM o
WHERE n > 0 AND amount IS NOT NULL AND trunc(s / n) > 0 AND amount > 10 * trunc(s / n)
"""


def savings_cards(cards: DataFrame) -> DataFrame:
    """Each owner's oldest unblocked savings card by (created_at, id)."""
    savings = cards.where((code("card_type") == "savings")
                          & ~F.coalesce(F.col("is_blocked"), F.lit(False))
                          & F.col("user_id").isNotNull())
    return (savings.groupBy("user_id")
            .agg(F.min_by("id", F.struct("created_at", "id")).alias("savings_card_id")))


def savings_sweep(transactions: DataFrame, cards: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The 5% sweep after each successful transfer, to the owner's savings card."""
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "amount", "status", "transaction_type", "recorded_at"))
    transfers = cur.where((F.col("status") == "success") & (F.col("transaction_type") == "transfer")
                          & F.col("amount").isNotNull())
    owners = cards.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("from_card_id"), "user_id")
    return (transfers.join(owners, "from_card_id").join(savings_cards(cards), "user_id")
            .select(F.col("id").alias("transaction_id"), "from_card_id", "savings_card_id",
                    percent_of("amount", policy.sweep_percent).alias("sweep_amount")))


SAVINGS_SWEEP_SQL = f"""
WITH {CURRENT_TX_SQL},
s AS (SELECT user_id, arg_min(id, (created_at, id)) AS savings_card_id FROM cards
      WHERE lower(trim(card_type)) = 'savings' AND NOT coalesce(is_blocked, false)
        AND user_id IS NOT NULL GROUP BY user_id)
SELECT t.id AS transaction_id, t.from_card_id, s.savings_card_id,
       CAST((t.amount * 5) // 100 AS BIGINT) AS sweep_amount
FROM current_tx t JOIN cards c ON t.from_card_id = c.id JOIN s ON s.user_id = c.user_id
WHERE t.status = 'success' AND t.transaction_type = 'transfer' AND t.amount IS NOT NULL
"""


def sweep_postings(sweeps: DataFrame) -> DataFrame:
    """Two signed postings per sweep: debit the sender, credit the savings card."""
    legs = F.explode(F.array(
        F.struct(F.col("from_card_id").alias("card_id"), (-F.col("sweep_amount")).alias("delta")),
        F.struct(F.col("savings_card_id").alias("card_id"), F.col("sweep_amount").alias("delta"))))
    return sweeps.select(F.col("transaction_id").alias("request_id"), legs.alias("_l")).select(
        "request_id", "_l.card_id", "_l.delta", F.lit("sweep").alias("kind"))


def audit_status_changes(transactions: DataFrame) -> DataFrame:
    """Old and new status for every later version of a transaction.

    Versions are distinct (id, recorded_at); a transaction has few, so the window
    per id stays small.
    """
    versions = transactions.select("id", "recorded_at", "status").dropDuplicates(
        ["id", "recorded_at"])
    prev = F.lag("status").over(Window.partitionBy("id").orderBy("recorded_at"))
    n = F.row_number().over(Window.partitionBy("id").orderBy("recorded_at"))
    return (versions.select("id", "status", "recorded_at", prev.alias("_old"), n.alias("_n"))
            .where(F.col("_n") > 1)
            .select(F.col("id").alias("transaction_id"), F.col("_old").alias("old_status"),
                    F.col("status").alias("new_status"), F.col("recorded_at").alias("changed_at")))


AUDIT_STATUS_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (id, recorded_at) id, recorded_at, status FROM card_transactions),
o AS (SELECT id, recorded_at, status,
             lag(status) OVER (PARTITION BY id ORDER BY recorded_at) AS old_status,
             row_number() OVER (PARTITION BY id ORDER BY recorded_at) AS n FROM v)
SELECT id AS transaction_id, old_status, status AS new_status, recorded_at AS changed_at
FROM o WHERE n > 1
"""


def status_change_logs(changes: DataFrame) -> DataFrame:
    """Log rows for status rewrites (event code 'status_changed')."""
    return changes.select("transaction_id", F.lit("status_changed").alias("event_code"),
                          F.concat(F.lit("Transaction status changed: "), F.col("old_status"),
                                   F.lit(" -> "), F.col("new_status")).alias("message"),
                          F.col("changed_at").alias("created_at"))


def latest_changes(card_changes: DataFrame) -> DataFrame:
    """Per card, the change with the greatest (changed_at, change_id), plus the card's
    first change time. Repeated deliveries of one change count once."""
    fields = ["change_id", "op", "changed_at", "user_id", "balance", "is_blocked", "card_type",
              "limit_amount"]
    deduped = card_changes.dropDuplicates(["change_id"])
    return (deduped.groupBy("card_id")
            .agg(F.max_by(F.struct(*fields), F.struct("changed_at", "change_id")).alias("_c"),
                 F.min("changed_at").alias("_first_at")))


def apply_card_changes(cards: DataFrame, card_changes: DataFrame) -> DataFrame:
    """The cards table after the change feed: the latest change per card decides."""
    return merge_changes(cards, latest_changes(card_changes))


def merge_changes(cards: DataFrame, latest: DataFrame) -> DataFrame:
    """The cards table after one change per card, as ``latest_changes`` gives them."""
    joined = cards.join(latest.withColumnRenamed("card_id", "id"), "id", "full_outer")
    changed = F.col("_c").isNotNull()
    out = joined.where(~changed | (code("_c.op") != "delete")).select(
        "id",
        F.when(changed, F.col("_c.user_id")).otherwise(F.col("user_id")).alias("user_id"),
        "card_number",
        F.when(changed, F.col("_c.balance")).otherwise(F.col("balance")).alias("balance"),
        F.when(changed, F.col("_c.is_blocked")).otherwise(F.col("is_blocked")).alias("is_blocked"),
        F.coalesce(F.col("created_at"), F.col("_first_at")).alias("created_at"),
        F.when(changed, F.col("_c.card_type")).otherwise(F.col("card_type")).alias("card_type"),
        F.when(changed, F.col("_c.limit_amount")).otherwise(F.col("limit_amount"))
        .alias("limit_amount"))
    return out.select(*CARD_COLUMNS)


APPLY_CARD_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM card_changes),
l AS (SELECT card_id, arg_max({'op': op, 'user_id': user_id, 'balance': balance,
                               'is_blocked': is_blocked, 'card_type': card_type,
                               'limit_amount': limit_amount}, (changed_at, change_id)) AS c,
             min(changed_at) AS first_at
      FROM d GROUP BY card_id)
SELECT coalesce(k.id, l.card_id) AS id,
       CASE WHEN l.c IS NOT NULL THEN l.c.user_id ELSE k.user_id END AS user_id,
       k.card_number,
       CASE WHEN l.c IS NOT NULL THEN l.c.balance ELSE k.balance END AS balance,
       CASE WHEN l.c IS NOT NULL THEN l.c.is_blocked ELSE k.is_blocked END AS is_blocked,
       coalesce(k.created_at, l.first_at) AS created_at,
       CASE WHEN l.c IS NOT NULL THEN l.c.card_type ELSE k.card_type END AS card_type,
       CASE WHEN l.c IS NOT NULL THEN l.c.limit_amount ELSE k.limit_amount END AS limit_amount
FROM cards k FULL OUTER JOIN l ON l.card_id = k.id
WHERE l.c IS NULL OR lower(trim(l.c.op)) <> 'delete'
"""


def customer_state(users: DataFrame, cards: DataFrame, vip_users: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Derived state brought up to date: over-limit blocks, totals and VIP flags.

    Returns one row per customer: id, total_balance, is_vip, new_vip_row and the
    number of the customer's cards blocked after the over-limit rule.
    """
    blocked = apply_blocks(cards)
    sums = (blocked.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"))
            .agg(F.sum("balance").alias("_sum"),
                 F.count(F.when(F.col("is_blocked"), 1)).alias("_blocked")))
    have = vip_users.select(F.col("user_id").alias("id")).distinct().withColumn("_has", F.lit(True))
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("long")
    reaches = total >= policy.vip_balance
    return (users.select("id", "is_vip").join(sums, "id", "left").join(have, "id", "left")
            .select("id", total.alias("total_balance"),
                    (F.coalesce(F.col("is_vip"), F.lit(False)) | reaches).alias("is_vip"),
                    (reaches & F.col("_has").isNull()).alias("new_vip_row"),
                    F.coalesce(F.col("_blocked"), F.lit(0)).cast("long").alias("blocked_cards")))


REFRESH_CUSTOMER_STATE_SQL = """
WITH c AS (SELECT user_id, sum(balance) AS s,
                  count(*) FILTER (WHERE coalesce(is_blocked, false)
                                   OR coalesce(balance > limit_amount, false)) AS b
           FROM cards WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id, CAST(coalesce(c.s, 0) AS BIGINT) AS total_balance,
       coalesce(u.is_vip, false) OR coalesce(c.s, 0) >= 900000000 AS is_vip,
       coalesce(c.s, 0) >= 900000000
           AND NOT EXISTS (SELECT 1 FROM vip_users v WHERE v.user_id = u.id) AS new_vip_row,
       CAST(coalesce(c.b, 0) AS BIGINT) AS blocked_cards
FROM users u LEFT JOIN c ON c.user_id = u.id
"""



def card_sessions(transactions: DataFrame, policy: Policy = DEFAULT_POLICY,
                  block_rows: int = 1 << 16, versions: Versions | None = None) -> DataFrame:
    """Bursts of each card's activity separated by more than the session gap.

    Takes one row per transaction, unless ``versions`` picks it. Session numbers are a running
    count of session starts. For a card with more than ``block_rows`` rows, they are summed
    per day bucket plus offsets, so no such card is processed in one window partition.
    """
    busy = busy_keys(transactions, "from_card_id", block_rows)
    rows = _one_each(transactions, versions).where(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
    gap = F.expr(f"INTERVAL {policy.session_gap_seconds} SECONDS")

    def starts(rows, window):
        prev = F.lag("created_at").over(window)
        return rows.withColumn("_start", F.when(prev.isNull() | (F.col("created_at") - prev > gap), 1).otherwise(0))

    def sessions(rows, number):
        return (rows.groupBy(F.col("from_card_id").alias("card_id"), number.alias("_s"))
                .agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
                     F.count(F.lit(1)).alias("tx_count"),
                     F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_amount"))
                .drop("_s"))

    card = Window.partitionBy("from_card_id").orderBy(*CARD_ORDER)
    whole = starts(rows.where(~F.col("from_card_id").isin(busy)) if busy else rows, card)
    found = sessions(whole.withColumn("_number", F.sum("_start").over(card)), F.col("_number"))
    if not busy:
        return found
    blocks = sequence_blocks(rows.where(F.col("from_card_id").isin(busy)), "from_card_id", CARD_ORDER, 1, block_rows, busy=busy)
    split = (starts(blocks, block_window("from_card_id", CARD_ORDER)).where(~F.col("_context"))
             .withColumn("_day", F.to_date("created_at")))
    split = bucketed_prefix(split, "from_card_id", CARD_ORDER, "_start", "_day")
    return found.unionByName(sessions(split, F.col("_before") + F.col("_start")))


CARD_SESSIONS_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at) AS rn
             FROM card_transactions) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at - lag(created_at) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END
                   AS st
      FROM f WINDOW w AS (PARTITION BY from_card_id ORDER BY created_at, id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY from_card_id ORDER BY created_at, id
                              ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT from_card_id AS card_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS tx_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM s GROUP BY from_card_id, sn
"""
