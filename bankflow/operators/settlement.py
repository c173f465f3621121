"""Ordered settlement of money requests against the card ledger.

Whether a debit succeeds depends on every earlier outcome of the same card: with a
balance of 100, withdrawals of 80, 50 and 20 are accepted, rejected, accepted. No
running sum or window expresses that, so settlement is a fold - the one place the
bank needs per-row Python:

1. Requests are validated with joins first (same card, bad amount, unknown card,
   one-time codes); rejected ones never reach the fold.
2. The rest are keyed by the customer owning the acting card (a card without an
   owner is its own key), because a transfer's savings sweep touches the owner's
   other cards. The owner's cards, with the times of each card's latest
   transactions, are sent along as state rows.
3. ``repartition`` by key and ``sortWithinPartitions`` by (key, state first, order
   time, request id) let ``mapInArrow`` stream every partition in order, keeping
   only the current key's cards in memory. A busy key is processed in Arrow
   batches, never gathered whole.
4. Within a key each request sees the balances and blocks left by the previous
   ones. Credits to another customer's card are posted after the batch and that
   card is judged as given (blocked or not) - money received from someone else
   becomes spendable in the next batch.

The fold emits one event stream (outcomes, postings, final card states, velocity
alerts) that the callers split with filters.
"""

from __future__ import annotations

from collections import namedtuple
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import clock
from bankflow.operators import rules
from bankflow.operators.ledger import Change
from bankflow.operators.sequence import bucketed_prefix
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.session import written
from bankflow.sources.tables import CARD_COLUMNS, TRANSACTION_COLUMNS, code, current_transactions

EVENT_SCHEMA = ("rec string, request_id long, card_id long, accepted boolean, reason string, "
                "balance_after long, delta long, kind string, is_blocked boolean")


@dataclass
class _Card:
    balance: int
    blocked: bool
    limit: int | None
    savings: bool
    created: object
    times: list


def _fold_partition(batches, sweep_percent: int, velocity_count: int, velocity_us: int):
    """Stream one sorted partition: state rows then requests, key by key."""
    key = None
    cards: dict[int, _Card] = {}
    window = timedelta(microseconds=velocity_us)

    def flush(out):
        for cid, c in cards.items():
            out.append(("card", None, cid, None, None, c.balance, None, None, c.blocked))

    def check_limit(c: _Card):
        if c.limit is not None and c.balance > c.limit:
            c.blocked = True

    for batch in batches:
        out: list[tuple] = []
        row_type = namedtuple("Row", batch.schema.names)
        for row in map(row_type._make, zip(*(c.to_pylist() for c in batch.columns))):
            k = (row.owner_key, row.solo_key)
            if k != key:
                flush(out)
                key, cards = k, {}
            if row.row_kind == 0:
                cards[row.card_id] = _Card(row.balance, bool(row.is_blocked), row.limit_amount,
                                           bool(row.is_savings), row.card_created_at,
                                           sorted(row.history or []))
                continue
            rid, amount, to = row.request_id, row.amount, row.to_card_id
            src = cards[row.from_card_id]
            reason = row.refused  # judged before the fold; only the balance is wanted
            op = row.op
            if reason is not None:
                pass
            elif op == "transfer":
                if src.blocked:
                    reason = "card_blocked"
                elif src.balance < amount:
                    reason = "insufficient_funds"
                elif bool(row.recv_own):
                    if cards[to].blocked:
                        reason = "receiver_unavailable"
                elif not bool(row.recv_ok):
                    reason = "receiver_unavailable"
            elif op == "withdrawal":
                if src.blocked:
                    reason = "card_blocked"
                elif amount > src.balance:
                    reason = "insufficient_funds"
            if reason is None:
                frm = row.from_card_id
                if op == "deposit":
                    src.balance += amount
                    out.append(("posting", rid, frm, None, None, None, amount, "deposit", None))
                else:
                    src.balance -= amount
                    out.append(("posting", rid, frm, None, None, None, -amount, op, None))
                check_limit(src)
                if op == "transfer":
                    if bool(row.recv_own):
                        dst = cards[to]
                        dst.balance += amount
                        check_limit(dst)
                        out.append(("posting", rid, to, None, None, None, amount, "transfer", None))
                    else:
                        out.append(("posting", rid, to, None, None, None, amount,
                                    "transfer_deferred", None))
                src.times = sorted(src.times + [row.event_at])[-velocity_count:]
                if (len(src.times) >= velocity_count
                        and src.times[-1] - src.times[0] <= window):
                    src.blocked = True
                    out.append(("alert", rid, frm, None, None, None, None, "velocity", None))
                if op == "transfer":
                    savers = [(c.created, cid) for cid, c in cards.items()
                              if c.savings and not c.blocked]
                    if savers:
                        sv_id = min(savers)[1]
                        sweep = (amount * sweep_percent) // 100
                        sv = cards[sv_id]
                        src.balance -= sweep
                        sv.balance += sweep
                        check_limit(src)
                        check_limit(sv)
                        out.append(("posting", rid, frm, None, None, None, -sweep, "sweep", None))
                        out.append(("posting", rid, sv_id, None, None, None, sweep, "sweep", None))
            out.append(("outcome", rid, row.from_card_id, reason is None, reason,
                        src.balance, None, None, None))
        if out:
            yield _events(out)
    tail: list[tuple] = []
    flush(tail)
    if tail:
        yield _events(tail)


def _events(rows: list[tuple]) -> pa.RecordBatch:
    """Rows with the types of ``EVENT_SCHEMA``; 64-bit values stay exact, also beside nulls."""
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = [f.split() for f in EVENT_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)],
        names=[name for name, _ in fields])


def recent_times(transactions: DataFrame, since, count: int) -> DataFrame:
    """Per acting card, ``history``: the times of its last ``count`` current transactions
    from ``since`` on. They are picked per minute first, so no card's rows meet in one task."""
    cur = current_transactions(transactions.where(F.col("created_at") >= F.lit(since))
                               .select("id", "from_card_id", "created_at", "recorded_at"))
    last = lambda c: F.slice(F.sort_array(c, asc=False), 1, count)
    minutes = (cur.groupBy("from_card_id", F.date_trunc("minute", "created_at").alias("_minute"))
               .agg(last(F.collect_list("created_at")).alias("_times")))
    return (minutes.groupBy(F.col("from_card_id").alias("card_id"))
            .agg(last(F.flatten(F.collect_list("_times"))).alias("history")))


def _settle(requests: DataFrame, cards: DataFrame, transactions: DataFrame,
            policy: Policy, partitions: int | None = None) -> DataFrame:
    """Fold requests (request_id, op, from_card_id, to_card_id, amount, _order, _at, refused).

    Returns the event stream. ``refused`` is null, or why stateless checks reject the
    request; it then changes nothing, but its outcome shows the balance at its turn.
    """
    sender = cards.select(F.col("id").alias("from_card_id"), F.col("user_id").alias("_owner"))
    receiver = cards.select(F.col("id").alias("to_card_id"), F.col("user_id").alias("_r_owner"),
                            F.col("is_blocked").alias("_r_blocked"), F.lit(True).alias("_r_known"))
    reqs = (requests.join(sender, "from_card_id").join(receiver, "to_card_id", "left")
            .withColumn("_solo", F.when(F.col("_owner").isNull(), F.col("from_card_id")))
            .withColumn("recv_own", F.coalesce(F.col("_owner") == F.col("_r_owner"), F.lit(False)))
            .withColumn("recv_ok", F.coalesce(F.col("_r_known") & ~F.col("_r_blocked"), F.lit(False))))
    keys = reqs.select("_owner", "_solo").distinct()
    # Only transactions within the velocity window before the first request can matter.
    first = requests.agg(F.min("_at")).first()[0]
    since = (first or datetime.max) - timedelta(seconds=policy.velocity_window_seconds)
    hist = recent_times(transactions, since, max(policy.velocity_count - 1, 1))
    owned = (cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("_owner"),
                          "balance", "is_blocked", "limit_amount",
                          F.coalesce(code("card_type") == "savings", F.lit(False)).alias("is_savings"),
                          F.col("created_at").alias("card_created_at"))
             .withColumn("_solo", F.when(F.col("_owner").isNull(), F.col("card_id"))))
    state = (owned.join(keys.where(F.col("_owner").isNotNull()).select("_owner"), "_owner",
                        "left_semi")
             .unionByName(owned.join(keys.where(F.col("_owner").isNull()).select("_solo"),
                                     "_solo", "left_semi"))
             .join(hist, "card_id", "left"))
    ts = "timestamp_ntz"
    state_rows = state.select(
        F.col("_owner").alias("owner_key"), F.col("_solo").alias("solo_key"),
        F.lit(0).alias("row_kind"), F.lit(None).cast(ts).alias("order_at"),
        F.lit(None).cast("long").alias("order_id"),
        "card_id", "balance", "is_blocked", "limit_amount", "is_savings", "card_created_at",
        "history",
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("long").alias("from_card_id"), F.lit(None).cast("long").alias("to_card_id"),
        F.lit(None).cast("long").alias("amount"), F.lit(None).cast("boolean").alias("recv_own"),
        F.lit(None).cast("boolean").alias("recv_ok"), F.lit(None).cast(ts).alias("event_at"),
        F.lit(None).cast("string").alias("refused"))
    req_rows = reqs.select(
        F.col("_owner").alias("owner_key"), F.col("_solo").alias("solo_key"),
        F.lit(1).alias("row_kind"), F.col("_order").cast(ts).alias("order_at"),
        F.col("request_id").alias("order_id"),
        F.lit(None).cast("long").alias("card_id"), F.lit(None).cast("long").alias("balance"),
        F.lit(None).cast("boolean").alias("is_blocked"),
        F.lit(None).cast("long").alias("limit_amount"),
        F.lit(None).cast("boolean").alias("is_savings"),
        F.lit(None).cast(ts).alias("card_created_at"), F.lit(None).cast(f"array<{ts}>").alias("history"),
        "request_id", "op", "from_card_id", "to_card_id", "amount", "recv_own", "recv_ok",
        F.col("_at").cast(ts).alias("event_at"), "refused")
    rows = state_rows.unionByName(req_rows)
    rows = (rows.repartition(partitions, "owner_key", "solo_key") if partitions
            else rows.repartition("owner_key", "solo_key"))
    rows = rows.sortWithinPartitions("owner_key", "solo_key", "row_kind", "order_at", "order_id")
    sweep, count = policy.sweep_percent, policy.velocity_count
    us = policy.velocity_window_seconds * 1_000_000
    return rows.mapInArrow(lambda it: _fold_partition(it, sweep, count, us), EVENT_SCHEMA)


def _operation_requests(operation_requests: DataFrame, cards: DataFrame,
                        verify_codes: bool, kinds: tuple[str, ...],
                        policy: Policy) -> tuple[DataFrame, DataFrame]:
    """Split requests into (outcomes of those without a known card, requests for the fold)."""
    reqs = operation_requests.withColumn("op", code("operation"))
    is_transfer = F.coalesce(F.col("op") == "transfer", F.lit(False))
    if kinds == ("transfer",):
        reqs = reqs.where(is_transfer)
    elif kinds == ("atm",):
        reqs = reqs.where(~is_transfer)
    known = cards.select(F.col("id").alias("from_card_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(known, "from_card_id", "left")
    transfer = F.coalesce(F.col("op") == "transfer", F.lit(False))
    bad_amount = F.col("amount").isNull() | (F.col("amount") <= 0)
    otp_bad = ((F.col("amount") >= policy.large_amount)
               & (F.col("otp_code").isNull() | F.col("expected_otp").isNull()
                  | (F.col("otp_code") != F.col("expected_otp"))))
    unknown = F.col("_known").isNull()
    reason = F.when(F.lit(verify_codes) & transfer & F.coalesce(otp_bad, F.lit(False)), "bad_otp")
    reason = (reason.when(transfer & F.coalesce(F.col("from_card_id") == F.col("to_card_id"),
                                                F.lit(False)), "same_card")
              .when(transfer & bad_amount, "bad_amount")
              .when(transfer & unknown, "unknown_card")
              .when(~transfer & bad_amount, "bad_amount")
              .when(~transfer & (F.col("op").isNull() | ~F.col("op").isin("deposit", "withdrawal")),
                    "bad_type")
              .when(~transfer & unknown, "unknown_card"))
    judged = reqs.withColumn("_pre", reason)
    return _without_card(judged), judged.where(F.col("_known")).select(
        "request_id", "op", "from_card_id", "to_card_id", "amount",
        F.col("requested_at").alias("_order"), F.col("requested_at").alias("_at"),
        F.col("_pre").alias("refused"))


def _without_card(judged: DataFrame) -> DataFrame:
    """Outcomes of requests whose acting card does not exist; no balance goes with them."""
    return judged.where(F.col("_known").isNull()).select(
        "request_id", F.lit(False).alias("accepted"), F.col("_pre").alias("reason"),
        F.col("from_card_id").alias("card_id"), F.lit(None).cast("long").alias("balance_after"))


@dataclass(frozen=True)
class Settlement:
    """Settlement outputs, all derived from one fold."""

    outcomes: DataFrame      # request_id, accepted, reason, balance_after
    postings: DataFrame      # request_id, card_id, delta, kind
    cards: DataFrame         # next cards snapshot
    alerts: DataFrame        # request_id, card_id (velocity blocks)


def settle(requests: DataFrame, rejected: DataFrame, cards: DataFrame, transactions: DataFrame,
           policy: Policy = DEFAULT_POLICY, partitions: int | None = None) -> Settlement:
    """Run the fold once, into shared storage, and assemble its outputs."""
    events = written(_settle(requests, cards, transactions, policy, partitions), "settlement")
    outcomes = (events.where(F.col("rec") == "outcome")
                .select("request_id", "accepted", "reason", "card_id", "balance_after")
                .unionByName(rejected))
    postings = events.where(F.col("rec") == "posting").select(
        "request_id", "card_id", "delta",
        F.when(F.col("kind") == "transfer_deferred", "transfer").otherwise(F.col("kind"))
        .alias("kind"))
    final = events.where(F.col("rec") == "card").select(
        F.col("card_id").alias("id"), F.col("balance_after").alias("_fb"),
        F.col("is_blocked").alias("_fblk"))
    deferred = (events.where((F.col("rec") == "posting") & (F.col("kind") == "transfer_deferred"))
                .groupBy(F.col("card_id").alias("id")).agg(F.sum("delta").alias("_credit")))
    merged = cards.join(final, "id", "left").join(deferred, "id", "left")
    balance = F.coalesce(F.col("_fb"), F.col("balance")) + F.coalesce(F.col("_credit"), F.lit(0))
    blocked = (F.coalesce(F.col("_fblk"), F.col("is_blocked"))
               | (F.col("_credit").isNotNull() & F.col("limit_amount").isNotNull()
                  & (balance > F.col("limit_amount"))))
    next_cards = (merged.withColumn("balance", balance).withColumn("is_blocked", blocked)
                  .select(*CARD_COLUMNS))
    alerts = events.where(F.col("rec") == "alert").select("request_id", "card_id")
    return Settlement(outcomes, postings, next_cards, alerts)


def new_transactions(requests: DataFrame, outcomes: DataFrame, id_offset: int,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted requests as successful transactions, flagged when large."""
    ok = outcomes.where(F.col("accepted")).select("request_id")
    return (requests.withColumn("op", code("operation")).join(ok, "request_id")
            .select((F.lit(int(id_offset)) + F.col("request_id")).alias("id"), "from_card_id",
                    F.when(F.col("op") == "transfer", F.col("to_card_id")).alias("to_card_id"),
                    "amount", F.lit("success").alias("status"),
                    F.col("op").alias("transaction_type"),
                    (F.col("amount") >= policy.large_amount).alias("is_flagged"),
                    F.col("requested_at").alias("created_at"),
                    F.col("requested_at").alias("recorded_at")))


def _change(operation_requests, cards, transactions, verify_codes, kinds, policy,
            id_offset) -> tuple[Settlement, DataFrame]:
    rejected, passing = _operation_requests(operation_requests, cards, verify_codes, kinds, policy)
    result = settle(passing, rejected, cards, transactions, policy)
    tx = new_transactions(operation_requests, result.outcomes, id_offset, policy)
    return result, tx


def settle_transfers(operation_requests: DataFrame, cards: DataFrame, transactions: DataFrame,
                     policy: Policy = DEFAULT_POLICY, id_offset: int = 0) -> Change:
    """Transfers in (requested_at, request_id) order. Result: request_id, accepted, reason."""
    s, tx = _change(operation_requests, cards, transactions, False, ("transfer",), policy, id_offset)
    return _as_change(s, tx, transactions, ["request_id", "accepted", "reason"], id_offset, policy)


def verified_transfers(operation_requests: DataFrame, cards: DataFrame, transactions: DataFrame,
                       policy: Policy = DEFAULT_POLICY, id_offset: int = 0) -> Change:
    """Transfers needing a correct one-time code at or above the large amount."""
    s, tx = _change(operation_requests, cards, transactions, True, ("transfer",), policy, id_offset)
    return _as_change(s, tx, transactions, ["request_id", "accepted", "reason"], id_offset, policy)


def settle_atm(operation_requests: DataFrame, cards: DataFrame, transactions: DataFrame,
               policy: Policy = DEFAULT_POLICY, id_offset: int = 0) -> Change:
    """Deposits and withdrawals (every operation that is not a transfer).

    Result: request_id, accepted, reason, balance_after.
    """
    s, tx = _change(operation_requests, cards, transactions, False, ("atm",), policy, id_offset)
    return _as_change(s, tx, transactions, ["request_id", "accepted", "reason", "balance_after"], id_offset, policy)


def settle_operation_requests(operation_requests: DataFrame, cards: DataFrame,
                              transactions: DataFrame, policy: Policy = DEFAULT_POLICY,
                              id_offset: int = 0) -> Change:
    """All requests of the night in one fold: transfers (with one-time codes for large
    amounts), withdrawals and deposits. Result: request_id, operation, accepted,
    reason, balance_after."""
    s, tx = _change(operation_requests, cards, transactions, True, ("transfer", "atm"), policy, id_offset)
    ops = operation_requests.select("request_id", code("operation").alias("operation"))
    change = _as_change(s, tx, transactions, ["request_id", "accepted", "reason", "balance_after"], id_offset, policy)
    result = change.result.join(ops, "request_id").select(
        "request_id", "operation", "accepted", "reason", "balance_after")
    return Change(result, change.tables, change.appends)


def judge_new_transactions(new: DataFrame, transactions: DataFrame, cards: DataFrame,
                           velocity: DataFrame, id_offset: int,
                           policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Rows to append after the fraud rules have seen ``new`` transactions: the
    transactions with their flags, alerts for large amounts and for the velocity blocks in
    ``velocity`` (request_id, card_id), and a log row per unusual amount."""
    columns = ["id", "from_card_id", "amount", "created_at", "recorded_at"]
    history = written(current_transactions(transactions.select(*columns)).join(
        new.select("from_card_id").distinct(), "from_card_id", "left_semi").unionByName(new.select(*columns)), "card-histories")
    unusual = written(rules.anomalous_activity(history, policy)
                      .join(new.select(F.col("id").alias("transaction_id"), "created_at"), "transaction_id"),
                      "unusual-amounts")
    flagged = (new.join(unusual.select(F.col("transaction_id").alias("id"), F.lit(True).alias("_unusual")), "id", "left")
               .withColumn("is_flagged", F.col("is_flagged") | F.coalesce("_unusual", F.lit(False)))
               .select(*TRANSACTION_COLUMNS))
    fast = velocity.select((F.lit(int(id_offset)) + F.col("request_id")).alias("id"),
                           F.lit("velocity").alias("reason"), F.lit("blocked").alias("status"))
    large = new.where(F.col("amount") >= policy.large_amount).select(
        "id", F.lit("large_amount").alias("reason"), F.lit("pending").alias("status"))
    owners = cards.select(F.col("id").alias("from_card_id"), "user_id")
    alerts = (fast.unionByName(large).join(new.select("id", "from_card_id", "created_at"), "id")
              .join(owners, "from_card_id", "left")
              .select(F.col("id").alias("transaction_id"), "user_id", "reason", "status",
                      F.col("created_at").alias("raised_at")))
    logs = unusual.select(
        F.col("transaction_id").alias("log_id"), "transaction_id", F.lit("anomaly").alias("event_code"),
        F.format_string("Unusual amount %d on card %d", "amount", "card_id").alias("message"), "created_at")
    return {"card_transactions": flagged, "fraud_detection": alerts, "logs": logs}


def _as_change(s: Settlement, tx: DataFrame, transactions: DataFrame, columns: list[str],
               id_offset: int, policy: Policy) -> Change:
    judged = judge_new_transactions(tx, transactions, s.cards, s.alerts, id_offset, policy)
    return Change(s.outcomes.select(*columns), {"cards": s.cards}, judged | {"postings": _named(s.postings, id_offset)})


def _named(postings: DataFrame, id_offset: int) -> DataFrame:
    """Postings with the id of the transaction that their request became."""
    return postings.withColumn("transaction_id", F.lit(int(id_offset)) + F.col("request_id"))


def process_scheduled_payments(scheduled_payments: DataFrame, cards: DataFrame,
                               transactions: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                               id_offset: int = 0) -> Change:
    """Pay every pending payment due by ``as_of`` to the collection card.

    Payments are transfers at the run time, taken per paying card in (payment_date, id)
    order. The collection card receives every payment, so its cap is found after a first
    fold: a prefix sum of accepted amounts in that order (per date bucket plus bucket
    offsets) finds the first payment after the card has passed its limit. If there is one,
    the payments are folded again with it and all later ones refused, so they leave no
    trace on balances, blocks or savings. If the collection card is missing or blocked at
    the start, every payment fails.
    Result: payment_id, status ('completed' or 'failed'), reason.
    """
    now = clock(as_of)
    due = scheduled_payments.where((F.col("status") == "pending") & (F.col("payment_date") <= now))
    collector = policy.collector_card_id
    reqs = due.select(F.col("id").alias("request_id"), F.lit("transfer").alias("op"),
                      F.col("card_id").alias("from_card_id"),
                      F.lit(collector).cast("long").alias("to_card_id"), "amount",
                      F.col("payment_date").alias("_order"), now.alias("_at"))
    known = cards.select(F.col("id").alias("from_card_id"), F.lit(True).alias("_known"))
    judged = reqs.join(known, "from_card_id", "left")
    judged = judged.withColumn(
        "_pre", F.when(F.col("from_card_id") == collector, "same_card")
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount")
        .when(F.col("_known").isNull(), "unknown_card"))
    passing = judged.where("_known").drop("_known").withColumnRenamed("_pre", "refused")
    s = settle(passing, _without_card(judged), cards, transactions, policy)
    full = _first_beyond_limit(s.outcomes, due, cards, collector)
    if full is not None:
        late = ((F.col("_order") > F.lit(full[0]))
                | ((F.col("_order") == F.lit(full[0])) & (F.col("request_id") >= F.lit(full[1]))))
        passing = passing.withColumn("refused", F.coalesce("refused", F.when(late, "receiver_unavailable")))
        s = settle(passing, _without_card(judged), cards, transactions, policy)
    status = s.outcomes.select(
        F.col("request_id").alias("payment_id"),
        F.when(F.col("accepted"), "completed").otherwise("failed").alias("status"), "reason")
    judged = status.select(F.col("payment_id").alias("id"), F.col("status").alias("_new"))
    next_payments = (scheduled_payments.join(judged, "id", "left")
                     .withColumn("status", F.coalesce(F.col("_new"), F.col("status")))
                     .drop("_new"))
    paid = (due.join(judged.where(F.col("_new") == "completed"), "id")
            .select((F.lit(int(id_offset)) + F.col("id")).alias("id"),
                    F.col("card_id").alias("from_card_id"),
                    F.lit(collector).cast("long").alias("to_card_id"), "amount",
                    F.lit("success").alias("status"), F.lit("transfer").alias("transaction_type"),
                    (F.col("amount") >= policy.large_amount).alias("is_flagged"),
                    now.alias("created_at"), now.alias("recorded_at")))
    rows = judge_new_transactions(paid, transactions, s.cards, s.alerts, id_offset, policy)
    return Change(status, {"cards": s.cards, "scheduled_payments": next_payments},
                  rows | {"postings": _named(s.postings, id_offset)})


def _first_beyond_limit(outcomes: DataFrame, due: DataFrame, cards: DataFrame, collector: int):
    """(payment_date, id) of the first accepted payment that finds the collection card over
    its limit, or None."""
    card = cards.where(F.col("id") == collector).select("balance", "limit_amount").first()
    if card is None or card.limit_amount is None:
        return None
    paid = (outcomes.where("accepted").select("request_id")
            .join(due.select(F.col("id").alias("request_id"), "payment_date", "amount"), "request_id")
            .withColumn("_one", F.lit(1)).withColumn("_bucket", F.date_trunc("minute", "payment_date")))
    summed = bucketed_prefix(paid, "_one", ["payment_date", "request_id"], "amount", "_bucket")
    return (summed.where(F.lit(card.balance) + F.col("_before_max") > card.limit_amount)
            .agg(F.min(F.struct("payment_date", "request_id"))).first()[0])


def daily_close(scheduled_payments: DataFrame, cards: DataFrame, transactions: DataFrame,
                as_of, policy: Policy = DEFAULT_POLICY, id_offset: int = 0) -> Change:
    """End of day: pay due scheduled payments, then the trailing daily turnover report
    over the transactions including the payments just made. Result: the report row."""
    from bankflow.operators.activity import generate_report

    paid = process_scheduled_payments(scheduled_payments, cards, transactions, as_of, policy, id_offset)
    all_tx = transactions.unionByName(paid.appends["card_transactions"])
    report = written(generate_report(all_tx, "daily", as_of), "daily-report")
    appends = dict(paid.appends)
    appends["reports"] = report
    return Change(report, paid.tables, appends)
