"""Bulk money and service operations over tables of requests: emergency card blocks,
loans, estates passed to heirs, cashback requests and the cashback campaign.

A request table replaces one procedure call per row. Each operation validates with
joins, decides every request in one pass and returns a ``Change`` (result, next
tables, appended rows). None of these needs an ordered fold: their outcomes depend
on each other only through a running total (cashback) or through "first accepted
request wins" (estates), both of which are window or aggregate expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import clock, percent_of
from bankflow.operators.ledger import Change, apply_postings, log_rows
from bankflow.operators.sequence import bucketed_prefix, busy_keys
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.session import written
from bankflow.sources.tables import CURRENT_TX_SQL, code, current_transactions


def _service(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(code("request_type") == kind)


def emergency_block(service_requests: DataFrame, cards: DataFrame,
                    log_id_offset: int = 0) -> Change:
    """Block the named card when the customer owns it; always record the request.

    Result per request: request_id, user_id, card_id, card_matched, reason.
    """
    reqs = _service(service_requests, "emergency_block")
    owners = cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("_owner"))
    judged = reqs.join(owners, "card_id", "left").withColumn(
        "card_matched", F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)))
    result = judged.select("request_id", "user_id", "card_id", "card_matched",
                           F.when(~F.col("card_matched"), "no_card_matched").alias("reason"))
    matched = judged.where(F.col("card_matched")).select("card_id")
    next_cards = apply_postings(cards, None, block=matched)
    blocked_rows = reqs.select("user_id", "reason", F.col("requested_at").alias("blocked_at"))
    logs = log_rows(reqs, log_id_offset, "card_blocked",
                    F.concat(F.lit("Card blocked on request. Customer "),
                             F.col("user_id").cast("string")),
                    F.col("requested_at"))
    return Change(result, {"cards": next_cards},
                  {"blocked_users": blocked_rows, "logs": logs})


EMERGENCY_BLOCK_SQL = """
SELECT r.request_id, r.user_id, r.card_id,
       coalesce(c.user_id = r.user_id, false) AS card_matched,
       CASE WHEN coalesce(c.user_id = r.user_id, false) THEN NULL ELSE 'no_card_matched' END
           AS reason
FROM service_requests r LEFT JOIN cards c ON c.id = r.card_id
WHERE lower(trim(r.request_type)) = 'emergency_block'
"""


def apply_loans(service_requests: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY,
                id_offset: int = 0) -> Change:
    """Credit each valid loan to the customer's own card and schedule its repayment.

    Result per request: request_id, accepted, reason, repayment_amount, due_at.
    """
    reqs = _service(service_requests, "loan")
    owners = cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("_owner"))
    judged = reqs.join(owners, "card_id", "left")
    reason = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount")
              .when(~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)), "not_owner"))
    judged = judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    due = F.col("requested_at") + F.expr(f"INTERVAL {policy.loan_term_months} MONTHS")
    ok = F.col("accepted")
    result = judged.select(
        "request_id", "accepted", "reason",
        F.when(ok, percent_of("amount", policy.loan_repay_percent)).alias("repayment_amount"),
        F.when(ok, due).alias("due_at"))
    accepted = judged.where(ok)
    postings = accepted.select("request_id", "card_id", F.col("amount").alias("delta"),
                               F.lit("loan").alias("kind"))
    payments = accepted.select(
        (F.lit(int(id_offset)) + F.col("request_id")).alias("id"), "user_id", "card_id",
        percent_of("amount", policy.loan_repay_percent).alias("amount"),
        due.alias("payment_date"), F.lit("pending").alias("status"),
        F.col("requested_at").alias("created_at"))
    logs = log_rows(accepted, id_offset, "loan_issued",
                    F.concat(F.lit("Loan issued to customer "), F.col("user_id").cast("string"),
                             F.lit(": "), F.col("amount").cast("string")),
                    F.col("requested_at"))
    return Change(result, {"cards": apply_postings(cards, postings)},
                  {"scheduled_payments": payments, "logs": logs, "postings": postings})


APPLY_LOANS_SQL = """
WITH j AS (
  SELECT r.request_id, r.requested_at, r.amount,
         CASE WHEN r.amount IS NULL OR r.amount <= 0 THEN 'bad_amount'
                   WHEN NOT coalesce(c.user_id = r.user_id, false) THEN 'not_owner' END AS reason
  FROM service_requests r LEFT JOIN cards c ON c.id = r.card_id
  WHERE lower(trim(r.request_type)) = 'loan')
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST((amount * 110) // 100 AS BIGINT) END
           AS repayment_amount,
       CASE WHEN reason IS NULL THEN requested_at + INTERVAL 1 MONTH END AS due_at
FROM j
"""


def transfer_to_heirs(service_requests: DataFrame, users: DataFrame, cards: DataFrame,
                      log_id_offset: int = 0) -> Change:
    """Pass each deceased customer's stored wealth to an heir's card, once.

    Result per request: request_id, accepted, reason, amount.
    """
    reqs = _service(service_requests, "estate").select(
        "request_id", "requested_at", F.col("user_id").alias("deceased_id"),
        F.col("card_id").alias("heir_card_id"))
    deceased_all = reqs.select(F.col("deceased_id").alias("_heir_owner")).distinct().withColumn(
        "_heir_is_deceased", F.lit(True))
    wealth = users.select(F.col("id").alias("deceased_id"), F.col("total_balance").alias("_wealth"),
                          F.lit(True).alias("_known"))
    heirs = cards.select(F.col("id").alias("heir_card_id"), F.col("user_id").alias("_heir_owner"),
                         F.lit(True).alias("_heir_known"))
    judged = (reqs.join(wealth, "deceased_id", "left").join(heirs, "heir_card_id", "left")
              .join(deceased_all, "_heir_owner", "left"))
    static = (F.when(F.col("_known").isNull() | F.col("_wealth").isNull() | (F.col("_wealth") <= 0),
                     "empty_estate")
              .when(F.col("_heir_known").isNull()
                    | F.coalesce(F.col("_heir_owner") == F.col("deceased_id"), F.lit(False))
                    | F.coalesce(F.col("_heir_is_deceased"), F.lit(False)), "bad_heir"))
    judged = judged.withColumn("_static", static)
    first = F.row_number().over(Window.partitionBy("deceased_id", F.col("_static").isNull())
                                .orderBy("requested_at", "request_id"))
    judged = judged.withColumn(
        "reason", F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(first > 1, "already_paid"))
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    result = judged.select("request_id", "accepted", "reason",
                           F.when(F.col("accepted"), F.col("_wealth")).alias("amount"))
    accepted = judged.where(F.col("accepted"))
    credits = accepted.select("request_id", F.col("heir_card_id").alias("card_id"),
                              F.col("_wealth").alias("delta"), F.lit("estate_in").alias("kind"))
    dead = accepted.select(F.col("deceased_id").alias("user_id"), "request_id")
    dead_cards = (cards.select(F.col("id").alias("card_id"), "user_id", "balance")
                  .join(dead, "user_id"))
    debits = dead_cards.select("request_id", "card_id", (-F.col("balance")).alias("delta"),
                               F.lit("estate_out").alias("kind"))
    postings = credits.unionByName(debits)
    next_cards = apply_postings(cards, postings, block=dead_cards.select("card_id"))
    dead_ids = dead.select(F.col("user_id").alias("id")).withColumn("_dead", F.lit(True))
    next_users = (users.join(dead_ids, "id", "left")
                  .withColumn("status", F.when(F.col("_dead"), "blocked").otherwise(F.col("status")))
                  .withColumn("total_balance", F.when(F.col("_dead"), F.lit(0).cast("long"))
                              .otherwise(F.col("total_balance")))
                  .drop("_dead"))
    blocked_rows = accepted.select(F.col("deceased_id").alias("user_id"),
                                   F.lit("deceased").alias("reason"),
                                   F.col("requested_at").alias("blocked_at"))
    logs = log_rows(accepted, log_id_offset, "estate_transferred",
                    F.concat(F.lit("Estate of customer "), F.col("deceased_id").cast("string"),
                             F.lit(" transferred to card "), F.col("heir_card_id").cast("string")),
                    F.col("requested_at"))
    return Change(result, {"cards": next_cards, "users": next_users},
                  {"blocked_users": blocked_rows, "logs": logs, "postings": postings})


TRANSFER_TO_HEIRS_SQL = """
WITH r AS (SELECT request_id, requested_at, user_id AS deceased_id, card_id AS heir_card_id
           FROM service_requests WHERE lower(trim(request_type)) = 'estate'),
j AS (
  SELECT r.*, u.total_balance AS wealth,
         CASE WHEN u.id IS NULL OR u.total_balance IS NULL OR u.total_balance <= 0
                   THEN 'empty_estate'
              WHEN c.id IS NULL OR c.user_id IS NOT DISTINCT FROM r.deceased_id
                   OR c.user_id IN (SELECT deceased_id FROM r WHERE deceased_id IS NOT NULL)
                   THEN 'bad_heir' END AS s
  FROM r LEFT JOIN users u ON u.id = r.deceased_id LEFT JOIN cards c ON c.id = r.heir_card_id),
k AS (SELECT *, CASE WHEN s IS NOT NULL THEN s
                     WHEN row_number() OVER (PARTITION BY deceased_id, s IS NULL
                                             ORDER BY requested_at, request_id) > 1
                     THEN 'already_paid' END AS reason FROM j)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN wealth END AS amount
FROM k
"""


def _within_limits(payouts: DataFrame) -> DataFrame:
    """Which payouts are made, and which of them pass their card's limit, from the sums
    that ``bucketed_prefix`` adds."""
    within = F.col("_limit").isNull() | (F.col("_bal") + F.col("_before_max") <= F.col("_limit"))
    passes = F.col("_limit").isNotNull() & (F.col("_bal") + F.col("_before") + F.col("_payout") > F.col("_limit"))
    return payouts.withColumns({"_made": within, "_passes": passes})


def _cashback_core(requests: DataFrame, transactions: DataFrame, cards: DataFrame,
                   logs: DataFrame) -> DataFrame:
    """Decide cashback requests (request_id, transaction_id, percent).

    Requests are judged in (transaction_id, request_id) order. Per card, a payout is
    made while the given balance plus the earlier payouts of the run is within the
    limit; the payout that passes it is made and blocks the card. The per-card
    running total is computed per transaction-id bucket plus bucket offsets, so the
    busiest card is spread over many tasks.
    """
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "amount", "status", "recorded_at")).select(
        F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card_id"),
        "amount", "status", F.lit(True).alias("_tx"))
    paid = (logs.where(code("event_code") == "cashback_paid")
            .where(F.col("transaction_id").isNotNull())
            .select("transaction_id").distinct().withColumn("_paid", F.lit(True)))
    card_state = cards.select(F.col("id").alias("card_id"), F.col("balance").alias("_bal"),
                              F.col("is_blocked").alias("_blocked"),
                              F.col("limit_amount").alias("_limit"), F.lit(True).alias("_card"))
    judged = (requests.join(cur, "transaction_id", "left").join(card_state, "card_id", "left")
              .join(paid, "transaction_id", "left"))
    static = (F.when(F.col("percent").isNull() | (F.col("percent") < 0), "bad_amount")
              .when(F.col("_tx").isNull() | (F.col("status") != "success")
                    | F.col("amount").isNull() | F.col("_card").isNull()
                    | F.coalesce(F.col("_blocked"), F.lit(False)), "not_eligible")
              .when(F.col("_paid"), "already_paid"))
    judged = judged.withColumn("_static", static).withColumn(
        "_payout", percent_of("amount", F.col("percent")))
    attempt_rank = F.row_number().over(Window.partitionBy("transaction_id", F.col("_static").isNull())
                                       .orderBy("request_id"))
    judged = judged.withColumn("_attempt", F.col("_static").isNull() & (attempt_rank == 1))
    attempts = judged.where(F.col("_attempt")).select(
        "request_id", "transaction_id", "card_id", "_bal", "_limit", "_payout",
        F.expr("transaction_id div 1048576").alias("_bucket"))
    ran = _within_limits(bucketed_prefix(attempts, "card_id", ["transaction_id", "request_id"], "_payout", "_bucket"))
    ran = ran.select("request_id", "_made", "_passes")
    out = judged.join(ran, "request_id", "left")
    reason = (F.when(F.col("_static").isNotNull(), F.col("_static"))
              .when(~F.col("_attempt"), "already_paid")
              .when(~F.col("_made"), "not_eligible"))
    first_made = F.max(F.when(F.col("_attempt"), F.col("_made"))).over(
        Window.partitionBy("transaction_id"))
    out = out.withColumn("reason", F.when(
        F.col("_static").isNull() & ~F.col("_attempt") & ~F.coalesce(first_made, F.lit(False)),
        "not_eligible").otherwise(reason))
    return out.select("request_id", "transaction_id", "card_id", "requested_at",
                      F.col("reason").isNull().alias("accepted"), "reason",
                      F.when(F.col("reason").isNull(), F.col("_payout")).alias("payout"),
                      F.coalesce(F.col("_passes") & F.col("reason").isNull(), F.lit(False))
                      .alias("_blocks"))


def _cashback_change(decided: DataFrame, cards: DataFrame, log_id_offset: int) -> tuple:
    made = decided.where(F.col("accepted"))
    postings = made.select("request_id", "card_id", F.col("payout").alias("delta"),
                           F.lit("cashback").alias("kind"))
    next_cards = apply_postings(cards, postings,
                                block=made.where(F.col("_blocks")).select("card_id"))
    logs = log_rows(made, log_id_offset, "cashback_paid",
                    F.concat(F.lit("Cashback paid: "), F.col("payout").cast("string")),
                    F.col("requested_at"), F.col("transaction_id"))
    return postings, next_cards, logs


def apply_cashback(cashback_requests: DataFrame, transactions: DataFrame, cards: DataFrame,
                   logs: DataFrame, log_id_offset: int = 0) -> Change:
    """Pay cashback requests once per transaction until each card passes its limit.

    Result per request: request_id, transaction_id, accepted, reason, payout.
    """
    decided = _cashback_core(cashback_requests.select("request_id", "requested_at",
                                                      "transaction_id", "percent"),
                             transactions, cards, logs)
    postings, next_cards, new_logs = _cashback_change(decided, cards, log_id_offset)
    result = decided.select("request_id", "transaction_id", "accepted", "reason", "payout")
    return Change(result, {"cards": next_cards}, {"logs": new_logs, "postings": postings})


def cashback_campaign(transactions: DataFrame, cards: DataFrame, logs: DataFrame, as_of,
                      policy: Policy = DEFAULT_POLICY, log_id_offset: int = 0) -> Change:
    """Cashback at the campaign percent on every successful, unflagged transaction of
    an unblocked card not yet paid. Result: transaction_id, card_id, payout."""
    cur = current_transactions(transactions.select(
        "id", "from_card_id", "amount", "recorded_at",
        ((F.col("status") == "success") & (F.col("is_flagged") == F.lit(False))).alias("_earns")))
    unblocked = (cards.where(~F.coalesce(F.col("is_blocked"), F.lit(True)))
                 .select(F.col("id").alias("card_id"), F.col("balance").alias("_bal"), F.col("limit_amount").alias("_limit"))
                 .dropDuplicates(["card_id"]))
    paid = (logs.where(code("event_code") == "cashback_paid")
            .select(F.col("transaction_id").alias("id")).where(F.col("id").isNotNull()))
    payouts = (cur.where(F.col("_earns") & F.col("amount").isNotNull()).join(paid, "id", "left_anti")
               .select(F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card_id"),
                       percent_of("amount", F.lit(policy.cashback_percent).cast("decimal(4,2)")).alias("_payout"))
               .join(unblocked, "card_id").withColumn("_bucket", F.expr("transaction_id div 1048576")))
    busy = busy_keys(transactions, "from_card_id", 1 << 16)
    ran = _within_limits(bucketed_prefix(payouts, "card_id", ["transaction_id"], "_payout", "_bucket", busy))
    decided = written(ran.where("_made").select(
        F.col("transaction_id").alias("request_id"), "transaction_id", "card_id", clock(as_of).alias("requested_at"),
        F.lit(True).alias("accepted"), F.col("_payout").alias("payout"), F.col("_passes").alias("_blocks")), "cashback")
    postings, next_cards, new_logs = _cashback_change(decided, cards, log_id_offset)
    result = decided.where(F.col("accepted")).select("transaction_id", "card_id", "payout")
    return Change(result, {"cards": next_cards}, {"logs": new_logs, "postings": postings})


def _cashback_sql(requests_sql: str) -> str:
    return f"""
WITH {CURRENT_TX_SQL},
req AS ({requests_sql}),
paid AS (SELECT DISTINCT transaction_id FROM logs
         WHERE lower(trim(event_code)) = 'cashback_paid' AND transaction_id IS NOT NULL),
j AS (
  SELECT r.request_id, r.transaction_id, t.from_card_id AS card_id, c.balance, c.limit_amount,
         (t.amount * CAST(round(r.percent * 100) AS BIGINT)) // 10000 AS payout,
         CASE WHEN r.percent IS NULL OR r.percent < 0 THEN 'bad_amount'
              WHEN t.id IS NULL OR t.status <> 'success' OR t.amount IS NULL OR c.id IS NULL
                   OR coalesce(c.is_blocked, false) THEN 'not_eligible'
              WHEN p.transaction_id IS NOT NULL THEN 'already_paid' END AS s
  FROM req r LEFT JOIN current_tx t ON t.id = r.transaction_id
  LEFT JOIN cards c ON c.id = t.from_card_id
  LEFT JOIN paid p ON p.transaction_id = r.transaction_id),
a AS (SELECT *, s IS NULL AND row_number() OVER (PARTITION BY transaction_id, s IS NULL
                                                 ORDER BY request_id) = 1 AS attempt FROM j),
b AS (SELECT request_id, card_id, transaction_id, balance, limit_amount, payout,
             coalesce(sum(payout) OVER (PARTITION BY card_id ORDER BY transaction_id, request_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 AS before
      FROM a WHERE attempt),
m AS (SELECT request_id, limit_amount IS NULL OR balance + max(before) OVER (
                 PARTITION BY card_id ORDER BY transaction_id, request_id
                 ROWS UNBOUNDED PRECEDING) <= limit_amount AS made FROM b),
k AS (SELECT a.*, m.made, bool_or(CASE WHEN a.attempt THEN m.made END)
                              OVER (PARTITION BY a.transaction_id) AS first_made
      FROM a LEFT JOIN m USING (request_id)),
o AS (SELECT request_id, transaction_id, card_id, payout,
             CASE WHEN s IS NOT NULL THEN s
                  WHEN NOT attempt AND coalesce(first_made, false) THEN 'already_paid'
                  WHEN NOT attempt THEN 'not_eligible'
                  WHEN NOT made THEN 'not_eligible' END AS reason
      FROM k)"""


APPLY_CASHBACK_SQL = _cashback_sql(
    "SELECT request_id, transaction_id, percent FROM cashback_requests") + """
SELECT request_id, transaction_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN payout END AS payout
FROM o
"""

CASHBACK_CAMPAIGN_SQL = _cashback_sql(
    "SELECT t.id AS request_id, t.id AS transaction_id, CAST(1.00 AS DECIMAL(4,2)) AS percent "
    "FROM current_tx t JOIN cards c ON c.id = t.from_card_id "
    "WHERE t.status = 'success' AND t.is_flagged = false AND t.amount IS NOT NULL "
    "AND c.is_blocked = false AND t.id NOT IN (SELECT transaction_id FROM logs "
    "WHERE lower(trim(event_code)) = 'cashback_paid' AND transaction_id IS NOT NULL)") + """
SELECT transaction_id, card_id, payout FROM o WHERE reason IS NULL
"""
