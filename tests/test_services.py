import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankflow.operators import services
from bankflow.sources.tables import SCHEMAS, BankTables

T0 = dt.datetime(2024, 1, 31, 12)


def one_by_one(requests, cards):
    """Outcomes, balances and blocks when each request is applied in turn."""
    owner = {c.id: c.user_id for c in cards}
    balance, limit = {c.id: c.balance for c in cards}, {c.id: c.limit_amount for c in cards}
    blocked, paid, out = {c.id: c.is_blocked for c in cards}, set(), {}
    held = {}
    for c in cards:
        held.setdefault(c.user_id, []).append(c.id)
    kind = lambda r: r.request_type.strip().lower()
    dying = {r.user_id for r in requests if kind(r) == "estate"} - {None}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        reason, credited, own = None, 0, r.user_id is not None and owner.get(r.card_id) == r.user_id
        if kind(r) == "emergency_block":
            reason = None if own else "no_card_matched"
            if own:
                blocked[r.card_id] = True
        elif kind(r) == "loan":
            reason = "bad_amount" if (r.amount or 0) <= 0 else None if own else "not_owner"
            credited = 0 if reason else r.amount
        elif kind(r) == "estate":
            mine = held.get(r.user_id, []) if r.user_id is not None else []
            wealth = sum(balance[c] for c in mine)
            reason = ("already_paid" if r.user_id in paid else "empty_estate" if wealth <= 0
                      else "bad_heir" if r.card_id not in owner or owner[r.card_id] in dying else None)
            if reason is None:
                paid.add(r.user_id)
                credited = wealth
                balance.update(dict.fromkeys(mine, 0))
                blocked.update(dict.fromkeys(mine, True))
        else:
            reason = "bad_type"
        if credited:
            balance[r.card_id] += credited
            blocked[r.card_id] |= limit[r.card_id] is not None and balance[r.card_id] > limit[r.card_id]
        out[r.request_id] = (kind(r), reason is None or kind(r) == "emergency_block", reason, credited)
    return out, {c: (balance[c], blocked[c]) for c in owner}


def check(requests, users, cards):
    change = services.settle_service_requests(requests, users, cards, id_offset=1000)
    want, state = one_by_one(requests.collect(), cards.collect())
    assert {r[0]: tuple(r[1:]) for r in change.result.collect()} == want
    assert {c.id: (c.balance, c.is_blocked) for c in change.tables["cards"].collect()} == state
    lent = sum(credited for kind, _, _, credited in want.values() if kind == "loan")
    assert (change.appends["postings"].agg(F.sum("delta")).first()[0] or 0) == lent
    return change, want


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_inbox_equals_one_by_one(spark, request, which):
    t = BankTables(spark, request.getfixturevalue(which))
    check(t.service_requests, t.users, t.cards)


def test_estates_loans_and_blocks_see_each_other(spark):
    cards = spark.createDataFrame(
        [(c, u, str(c), b, False, T0, "debit", lim) for c, u, b, lim in [
            (10, 1, 0, None), (11, 1, -5, None), (20, 2, 50, 130), (30, 3, 70, None), (40, 4, 9, 10), (50, None, 8, None)]], SCHEMAS["cards"])
    users = spark.createDataFrame([(u, "x", None, None, T0, T0, "active", False, 0) for u in (1, 2, 3, 4)], SCHEMAS["users"])
    rows = [("estate", 1, 20, None), ("loan", 1, 10, 100), ("estate", 1, 30, None), ("estate", 1, 999, None), (" ESTATE ", 1, 20, None),
            ("loan", 1, 11, 7), ("estate", 1, 20, None), ("estate", 3, 50, None), ("loan", 4, 40, 1), ("emergency_block", 4, 40, None),
            ("emergency_block", 4, 20, None), ("gift", 4, 40, 5), ("loan", 4, 40, None), ("loan", 1, 20, 5), ("estate", 4, 4, None)]
    requests = spark.createDataFrame([(k, T0 + dt.timedelta(minutes=k // 2), kind, u, c, a, "lost") for k, (kind, u, c, a) in enumerate(rows)],
                                     SCHEMAS["service_requests"])
    change, got = check(requests, users, cards)
    assert [got[k][2] for k in (0, 2, 3, 4, 6)] == ["empty_estate", "bad_heir", "bad_heir", None, "already_paid"]
    assert got[4][3] == 95 and got[7][3] == 70
    added = {name: rows.collect() for name, rows in change.appends.items()}
    assert sorted((r.id, r.amount, r.payment_date) for r in added["scheduled_payments"])[0] == (1001, 110, dt.datetime(2024, 2, 29, 12))
    assert sorted((r.user_id, r.reason) for r in added["blocked_users"]) == [(1, "deceased"), (3, "deceased"), (4, "lost"), (4, "lost")]
    assert len(added["logs"]) == sum(accepted for _, accepted, _, _ in got.values())
    assert {u.id: u.status for u in change.tables["users"].collect()} == {1: "blocked", 2: "active", 3: "blocked", 4: "active"}


def test_empty_inbox(spark):
    cards = spark.createDataFrame([(1, 1, "1", 5, False, T0, "debit", 1)], SCHEMAS["cards"])
    none = lambda name: spark.createDataFrame([], SCHEMAS[name])
    change = services.settle_service_requests(none("service_requests"), none("users"), cards)
    assert change.result.count() == 0 and change.tables["cards"].collect() == cards.collect()
