import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankflow.operators import rules
from bankflow.plans import queries
from bankflow.sources.tables import SCHEMAS, BankTables, first_versions
from oracle import assert_same, duck, plan_of, rows_of_spark

CASES = [
    (queries.refresh_total_balances, rules.REFRESH_TOTAL_BALANCES_SQL,
     ["id", "total_balance", "previous_total", "changed"]),
    (queries.block_over_limit, rules.BLOCK_OVER_LIMIT_SQL,
     ["id", "balance", "limit_amount", "is_blocked", "newly_blocked"]),
    (queries.flag_large_transactions, rules.FLAG_LARGE_TRANSACTIONS_SQL,
     ["transaction_id", "user_id", "reason", "status"]),
    (queries.promote_vips, rules.PROMOTE_VIPS_SQL,
     ["user_id", "total_balance", "is_vip", "new_vip_row"]),
    (queries.velocity_alerts, rules.VELOCITY_ALERTS_SQL,
     ["transaction_id", "card_id", "user_id", "reason", "status"]),
    (queries.savings_sweep, rules.SAVINGS_SWEEP_SQL,
     ["transaction_id", "from_card_id", "savings_card_id", "sweep_amount"]),
    (queries.audit_status_changes, rules.AUDIT_STATUS_CHANGES_SQL,
     ["transaction_id", "old_status", "new_status", "changed_at"]),
    (queries.anomalous_activity, rules.ANOMALOUS_ACTIVITY_SQL,
     ["transaction_id", "card_id", "amount", "prior_mean"]),
    (queries.apply_card_changes, rules.APPLY_CARD_CHANGES_SQL,
     ["id", "user_id", "card_number", "balance", "is_blocked", "created_at", "card_type",
      "limit_amount"]),
    (queries.refresh_customer_state, rules.REFRESH_CUSTOMER_STATE_SQL,
     ["id", "total_balance", "is_vip", "new_vip_row", "blocked_cards"]),
]


@pytest.mark.parametrize("run,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_rule_matches_sql(spark, request, which, run, sql, columns):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), duck(base), sql, columns)


def test_block_splitting_does_not_change_results(spark, sf_mid):
    tx = BankTables(spark, sf_mid).card_transactions
    whole_v = {tuple(r) for r in rules.velocity_hits(tx).collect()}
    split_v = {tuple(r) for r in rules.velocity_hits(tx, block_rows=3).collect()}
    assert whole_v == split_v and whole_v
    whole_a = {tuple(r) for r in rules.anomalous_activity(tx).collect()}
    split_a = {tuple(r) for r in rules.anomalous_activity(tx, block_rows=11).collect()}
    assert whole_a == split_a and whole_a


def _tx(spark, rows):
    base = dt.datetime(2024, 1, 31, 0, 0, 0)
    full = [(i, card, None, amt, "success", "deposit", False, base + off, base + off)
            for i, card, amt, off in rows]
    return spark.createDataFrame(full, SCHEMAS["card_transactions"])


def test_velocity_edge(spark):
    m = dt.timedelta(minutes=1)
    hit = _tx(spark, [(1, 5, 1, 0 * m), (2, 5, 1, 2 * m), (3, 5, 1, 5 * m)])
    miss = _tx(spark, [(1, 5, 1, 0 * m), (2, 5, 1, 2 * m), (3, 5, 1, 5 * m + dt.timedelta(seconds=1))])
    assert [r.id for r in rules.velocity_hits(hit).collect()] == [3]
    assert rules.velocity_hits(miss).count() == 0


def test_anomaly_edge(spark):
    s = dt.timedelta(seconds=10)
    base = [(i, 7, 100, i * s) for i in range(10)]
    at_limit = _tx(spark, base + [(10, 7, 1000, 10 * s)])
    above = _tx(spark, base + [(10, 7, 1001, 10 * s)])
    assert rules.anomalous_activity(at_limit).count() == 0
    got = rules.anomalous_activity(above).collect()
    assert [(r.transaction_id, r.prior_mean) for r in got] == [(10, 100)]


def test_sweep_amount_truncates(spark):
    cards = spark.createDataFrame(
        [(10, 2, "1", 100000, False, dt.datetime(2024, 1, 1), "debit", 150000000),
         (11, 2, "2", 0, False, dt.datetime(2024, 1, 2), " Savings", 150000000)],
        SCHEMAS["cards"])
    t = dt.datetime(2024, 1, 31)
    tx = spark.createDataFrame([(1, 10, 20, 1999, "success", "transfer", False, t, t)],
                               SCHEMAS["card_transactions"])
    row = rules.savings_sweep(tx, cards).collect()[0]
    assert (row.savings_card_id, row.sweep_amount) == (11, 99)


def test_welcome_logs_keep_names(spark, odd_dir):
    users = BankTables(spark, odd_dir).users
    bad = (rules.welcome_logs(users).join(users.select(F.col("id").alias("user_id"), "name"),
                                          "user_id")
           .where(~F.col("message").contains(F.col("name"))))
    assert bad.count() == 0
    assert rules.welcome_logs(users).count() == users.count()


def test_ordered_rules_shuffle_by_transaction_and_by_card_only(spark, sf_small):
    tx = BankTables(spark, sf_small).card_transactions
    for found in (rules.velocity_hits(tx), rules.anomalous_activity(tx), rules.card_sessions(tx, versions=first_versions)):
        assert plan_of(found).count("Exchange") == 2


def test_sessions_of_busy_cards_equal_those_in_one_piece(spark, sf_small):
    tx = BankTables(spark, sf_small).card_transactions
    split = rules.card_sessions(tx, block_rows=3, versions=first_versions)
    assert rows_of_spark(split) == rows_of_spark(rules.card_sessions(tx, versions=first_versions))
