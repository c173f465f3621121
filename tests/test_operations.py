import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankflow.operators import operations
from bankflow.plans import queries
from bankflow.sources.tables import SCHEMAS, BankTables
from oracle import assert_same, duck, plan_of

CASES = [
    (queries.emergency_block, operations.EMERGENCY_BLOCK_SQL,
     ["request_id", "user_id", "card_id", "card_matched", "reason"]),
    (queries.apply_loans, operations.APPLY_LOANS_SQL,
     ["request_id", "accepted", "reason", "repayment_amount", "due_at"]),
    (queries.transfer_to_heirs, operations.TRANSFER_TO_HEIRS_SQL,
     ["request_id", "accepted", "reason", "amount"]),
    (queries.apply_cashback, operations.APPLY_CASHBACK_SQL,
     ["request_id", "transaction_id", "accepted", "reason", "payout"]),
    (queries.cashback_campaign, operations.CASHBACK_CAMPAIGN_SQL,
     ["transaction_id", "card_id", "payout"]),
]


@pytest.mark.parametrize("run,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_operation_matches_sql(spark, request, which, run, sql, columns):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), duck(base), sql, columns)


T0 = dt.datetime(2024, 1, 31, 12, 0, 0)


def _cards(spark, rows):
    return spark.createDataFrame(
        [(i, u, str(i), b, blk, T0 - dt.timedelta(days=i), t, lim) for i, u, b, blk, t, lim in rows],
        SCHEMAS["cards"])


def test_loan_example(spark):
    cards = _cards(spark, [(10, 2, 0, True, "debit", 150000000)])
    reqs = spark.createDataFrame([(1, T0, "Loan ", 2, 10, 1005, None), (2, T0, "loan", 3, 10, 5, None),
                                  (3, T0, "loan", 2, 10, -1, None)], SCHEMAS["service_requests"])
    change = operations.apply_loans(reqs, cards)
    got = {r.request_id: (r.accepted, r.reason, r.repayment_amount, r.due_at)
           for r in change.result.collect()}
    assert got[1] == (True, None, 1105, dt.datetime(2024, 2, 29, 12, 0, 0))
    assert got[2][1] == "not_owner" and got[3][1] == "bad_amount"
    assert change.tables["cards"].collect()[0].balance == 1005


def test_cashback_meets_the_cap(spark):
    cards = _cards(spark, [(5, 1, 990, False, "debit", 1000)])
    tx = spark.createDataFrame([(i, 5, None, 1000, "success", "deposit", False, T0, T0)
                                for i in (1, 2, 3)], SCHEMAS["card_transactions"])
    logs = spark.createDataFrame([], SCHEMAS["logs"])
    reqs = spark.createDataFrame([(i, T0, i, __import__("decimal").Decimal("1.00")) for i in (1, 2, 3)],
                                 SCHEMAS["cashback_requests"])
    change = operations.apply_cashback(reqs, tx, cards, logs)
    got = sorted((r.transaction_id, r.accepted, r.payout) for r in change.result.collect())
    assert got == [(1, True, 10), (2, True, 10), (3, False, None)]
    card = change.tables["cards"].collect()[0]
    assert (card.balance, card.is_blocked) == (1010, True)


def test_estate_example(spark):
    cards = _cards(spark, [(10, 2, 97902, False, "debit", None), (11, 2, 98, False, "savings", None),
                           (20, 3, 0, False, "debit", None)])
    users = spark.createDataFrame([(2, "n", None, None, T0, None, "active", False, 98000),
                                   (3, "m", None, None, T0, None, "active", False, 0)],
                                  SCHEMAS["users"])
    reqs = spark.createDataFrame([(1, T0, "estate", 2, 20, None, None),
                                  (2, T0 + dt.timedelta(seconds=1), "estate", 2, 20, None, None)],
                                 SCHEMAS["service_requests"])
    change = operations.transfer_to_heirs(reqs, users, cards)
    got = {r.request_id: (r.accepted, r.reason, r.amount) for r in change.result.collect()}
    assert got == {1: (True, None, 98000), 2: (False, "already_paid", None)}
    after = {r.id: (r.balance, r.is_blocked) for r in change.tables["cards"].collect()}
    assert after == {10: (0, True), 11: (0, True), 20: (98000, False)}
    status = {r.id: (r.status, r.total_balance) for r in change.tables["users"].collect()}
    assert status[2] == ("blocked", 0)


def test_campaign_pays_once(spark, sf_mid):
    from bankflow.sources.tables import BankTables
    t = BankTables(spark, sf_mid)
    first = operations.cashback_campaign(t.card_transactions, t.cards, t.logs, T0,
                                         log_id_offset=10**9)
    assert first.result.count() > 0
    logs2 = t.logs.unionByName(first.appends["logs"])
    again = operations.cashback_campaign(t.card_transactions, first.tables["cards"], logs2, T0)
    assert again.result.count() == 0
    total = first.appends["postings"].agg(F.sum("delta")).collect()[0][0]
    before = t.cards.agg(F.sum("balance")).collect()[0][0]
    after = first.tables["cards"].agg(F.sum("balance")).collect()[0][0]
    assert after - before == total


def test_campaign_picks_current_transactions_once(spark, sf_small, monkeypatch):
    t, calls = BankTables(spark, sf_small), []
    real = operations.current_transactions
    monkeypatch.setattr(operations, "current_transactions", lambda rows: calls.append(1) or real(rows))
    change = operations.cashback_campaign(t.card_transactions, t.cards, t.logs, "2026-07-01 00:00:00")
    assert len(calls) == 1
    assert "Exchange" not in plan_of(change.result)
