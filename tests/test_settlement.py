import datetime as dt

from pyspark.sql import functions as F

from bankflow.operators import settlement
from bankflow.plans import queries
from bankflow.policy import Policy
from bankflow.sources.tables import SCHEMAS, BankTables

T0 = dt.datetime(2024, 1, 31, 0, 0, 0)
LIMIT = 150_000_000


def _cards(spark, balances=None, blocked=()):
    balances = balances or {}
    rows = [(1, 1, "debit"), (10, 2, "debit"), (11, 2, "savings"), (20, 3, "debit")]
    return spark.createDataFrame(
        [(cid, uid, str(cid), balances.get(cid, {10: 100_000}.get(cid, 0)), cid in blocked,
          T0 - dt.timedelta(days=cid), kind, LIMIT) for cid, uid, kind in rows],
        SCHEMAS["cards"])


def _requests(spark, rows):
    full = [(rid, T0 + off, op, frm, to, amt, None, 0) for rid, off, op, frm, to, amt in rows]
    return spark.createDataFrame(full, SCHEMAS["operation_requests"])


def _no_history(spark):
    return spark.createDataFrame([], SCHEMAS["card_transactions"])


def _run(fn, spark, cards, reqs):
    change = fn(reqs, cards, _no_history(spark))
    out = {r.request_id: (r.accepted, r.reason) for r in change.result.collect()}
    bal = {r.id: r.balance for r in change.tables["cards"].collect()}
    blk = {r.id: r.is_blocked for r in change.tables["cards"].collect()}
    return out, bal, blk, change


HOUR = dt.timedelta(hours=1)


def test_transfer_and_sweep(spark):
    out, bal, _, change = _run(settlement.settle_transfers, spark, _cards(spark),
                               _requests(spark, [(1, HOUR, "transfer", 10, 20, 1999)]))
    assert out == {1: (True, None)}
    assert (bal[10], bal[11], bal[20]) == (97_902, 99, 1_999)
    deltas = change.appends["postings"].agg(F.sum("delta")).collect()[0][0]
    assert deltas == 0


def test_sweep_overdraws(spark):
    _, bal, _, _ = _run(settlement.settle_transfers, spark, _cards(spark),
                        _requests(spark, [(1, HOUR, "transfer", 10, 20, 100_000)]))
    assert (bal[10], bal[11], bal[20]) == (-5_000, 5_000, 100_000)


def test_order_matters(spark):
    reqs = _requests(spark, [(1, 1 * HOUR, "withdrawal", 20, None, 80),
                             (2, 2 * HOUR, "withdrawal", 20, None, 50),
                             (3, 3 * HOUR, "Withdrawal ", 20, None, 20)])
    out, bal, _, change = _run(settlement.settle_atm, spark, _cards(spark, {20: 100}), reqs)
    assert out == {1: (True, None), 2: (False, "insufficient_funds"), 3: (True, None)}
    assert bal[20] == 0
    after = {r.request_id: r.balance_after for r in change.result.collect()}
    assert after == {1: 20, 2: 20, 3: 0}


def test_blocked_card_withdraw_then_deposit(spark):
    reqs = _requests(spark, [(1, HOUR, "withdrawal", 20, None, 1), (2, 2 * HOUR, "deposit", 20, None, 1)])
    out, bal, _, _ = _run(settlement.settle_atm, spark, _cards(spark, blocked={20}), reqs)
    assert out == {1: (False, "card_blocked"), 2: (True, None)}
    assert bal[20] == 1


def test_velocity_edge(spark):
    m = dt.timedelta(minutes=1)
    reqs = _requests(spark, [(1, 0 * m, "deposit", 20, None, 1), (2, 2 * m, "deposit", 20, None, 1),
                             (3, 5 * m, "deposit", 20, None, 1)])
    _, _, blk, change = _run(settlement.settle_atm, spark, _cards(spark), reqs)
    assert blk[20] is True
    assert [r.transaction_id for r in change.appends["fraud_detection"].collect()] == [3]
    late = _requests(spark, [(1, 0 * m, "deposit", 20, None, 1), (2, 2 * m, "deposit", 20, None, 1),
                             (3, 5 * m + dt.timedelta(seconds=1), "deposit", 20, None, 1)])
    _, _, blk, _ = _run(settlement.settle_atm, spark, _cards(spark), late)
    assert blk[20] is False


def test_deferred_credit_between_customers(spark):
    reqs = _requests(spark, [(1, HOUR, "transfer", 10, 20, 500), (2, 2 * HOUR, "transfer", 20, 1, 500)])
    out, bal, _, _ = _run(settlement.settle_transfers, spark, _cards(spark), reqs)
    assert out[1] == (True, None) and out[2] == (False, "insufficient_funds")
    assert bal[20] == 500


def test_stateless_reasons_and_codes(spark):
    reqs = spark.createDataFrame([
        (1, T0, "transfer", 10, 10, 5, None, 1), (2, T0, "transfer", 10, 20, 0, None, 1),
        (3, T0, "transfer", 99, 20, 5, None, 1), (4, T0, "transfer", 10, 77, 5, None, 1),
        (5, T0, "transfer", 10, 20, LIMIT, None, 123), (6, T0, "transfer", 10, 20, LIMIT, 123, 123),
    ], SCHEMAS["operation_requests"])
    cards = _cards(spark, {10: 10 * LIMIT})
    plain = {r.request_id: r.reason for r in
             settlement.settle_transfers(reqs, cards, _no_history(spark)).result.collect()}
    # Card 10 starts above its limit, so its first accepted debit blocks it.
    assert plain == {1: "same_card", 2: "bad_amount", 3: "unknown_card", 4: "receiver_unavailable",
                     5: None, 6: "card_blocked"}
    coded = {r.request_id: r.reason for r in
             settlement.verified_transfers(reqs, cards, _no_history(spark)).result.collect()}
    assert coded[5] == "bad_otp" and coded[6] is None


def test_settlement_on_tables_is_whole_and_conserves_money(spark, sf_mid):
    t = BankTables(spark, sf_mid)
    change = settlement.settle_operation_requests(t.operation_requests, t.cards, t.card_transactions)
    res = change.result
    assert res.count() == t.operation_requests.count()
    assert res.select("request_id").distinct().count() == res.count()
    before = t.cards.agg(F.sum("balance")).collect()[0][0]
    after = change.tables["cards"].agg(F.sum("balance")).collect()[0][0]
    posted = change.appends["postings"].agg(F.sum("delta")).collect()[0][0]
    assert after - before == posted
    transfers = (change.appends["postings"].where(F.col("kind").isin("transfer", "sweep"))
                 .agg(F.sum("delta")).collect()[0][0])
    assert transfers == 0
    assert change.tables["cards"].count() == t.cards.count()
    for name in ("settle_transfers", "settle_atm", "verified_transfers",
                 "process_scheduled_payments"):
        df = getattr(queries, name)(spark, sf_mid)
        assert df.count() > 0


def test_payments_trip_velocity_and_fill_collector(spark):
    # Four due payments of 1,000 on card 10, all paid at the same run time.
    cards = _cards(spark)
    pay = spark.createDataFrame(
        [(i, 2, 10, 1000, T0 - dt.timedelta(hours=5 - i), "pending", T0 - dt.timedelta(days=2))
         for i in range(1, 5)], SCHEMAS["scheduled_payments"])
    change = settlement.process_scheduled_payments(pay, cards, _no_history(spark), T0)
    got = {r.payment_id: r.status for r in change.result.collect()}
    assert sorted(got.values()) == ["completed"] * 3 + ["failed"]
    bal = {r.id: (r.balance, r.is_blocked) for r in change.tables["cards"].collect()}
    assert bal[10] == (96_850, True) and bal[11][0] == 150 and bal[1][0] == 3_000


def test_collector_fills(spark):
    rows = [(1, 1, "debit", 0, 1500), (30, 4, "debit", 5000, LIMIT), (31, 5, "debit", 5000, LIMIT),
            (32, 6, "debit", 5000, LIMIT)]
    cards = spark.createDataFrame([(c, u, str(c), b, False, T0, k, lim) for c, u, k, b, lim in rows],
                                  SCHEMAS["cards"])
    pay = spark.createDataFrame(
        [(i, u, c, 1000, T0 - dt.timedelta(hours=4 - i), "pending", T0)
         for i, (u, c) in enumerate([(4, 30), (5, 31), (6, 32)], start=1)],
        SCHEMAS["scheduled_payments"])
    change = settlement.process_scheduled_payments(pay, cards, _no_history(spark), T0)
    got = {r.payment_id: r.status for r in change.result.collect()}
    assert got == {1: "completed", 2: "completed", 3: "failed"}
    bal = {r.id: (r.balance, r.is_blocked) for r in change.tables["cards"].collect()}
    assert bal[1] == (2000, True) and bal[32] == (5000, False)


def test_unknown_or_missing_operation_is_bad_type(spark):
    reqs = _requests(spark, [(1, HOUR, None, 20, None, 5), (2, HOUR, " Refund", 20, None, 5),
                             (3, HOUR, None, 20, None, None)])
    out, bal, _, _ = _run(settlement.settle_atm, spark, _cards(spark, {20: 100}), reqs)
    assert out == {1: (False, "bad_type"), 2: (False, "bad_type"), 3: (False, "bad_amount")}
    assert bal[20] == 100


def test_large_ids_and_amounts_stay_exact(spark):
    big = 2**60 + 1
    reqs = _requests(spark, [(big, HOUR, "deposit", 20, None, 2**55 + 1), (big + 1, HOUR, "deposit", 20, None, None)])
    change = settlement.settle_atm(reqs, _cards(spark, {20: 2}), _no_history(spark))
    assert {r.request_id: (r.accepted, r.balance_after) for r in change.result.collect()} == {
        big: (True, 2**55 + 3), big + 1: (False, 2**55 + 3)}
    logged = change.appends["fraud_detection"].collect()
    assert [(r.transaction_id, r.reason, r.raised_at) for r in logged] == [(big, "large_amount", T0 + HOUR)]


def test_longer_velocity_rules_see_enough_history(spark):
    minute = dt.timedelta(minutes=1)
    past = spark.createDataFrame([(k, 20, None, 1, "success", "deposit", False, T0 - k * minute, T0) for k in (1, 2, 3)],
                                 SCHEMAS["card_transactions"])
    reqs = _requests(spark, [(9, minute, "deposit", 20, None, 1)])
    for count, blocked in ((4, True), (5, False)):
        change = settlement.settle_atm(reqs, _cards(spark), past, Policy(velocity_count=count))
        assert {r.id: r.is_blocked for r in change.tables["cards"].collect()}[20] is blocked


def test_refused_payments_leave_no_trace(spark):
    cards = _cards(spark, {1: LIMIT + 1, 10: 9000})
    pay = spark.createDataFrame([(i, 2, 10, 1000, T0 - HOUR, "pending", T0) for i in (1, 2, 3)], SCHEMAS["scheduled_payments"])
    change = settlement.process_scheduled_payments(pay, cards, _no_history(spark), T0)
    assert {r.reason for r in change.result.collect()} == {"receiver_unavailable"}
    assert {r.id: (r.balance, r.is_blocked) for r in change.tables["cards"].collect()}[10] == (9000, False)
    assert all(rows.count() == 0 for rows in change.appends.values())
