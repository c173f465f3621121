import math

from pyspark.sql import functions as F

from bankflow.operators import approx, synthetic
from bankflow.sources.tables import BankTables, current_transactions

AS_OF = "2026-07-01 00:00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_generators_are_deterministic_and_within_shares(spark):
    users = synthetic.generate_users(spark, 12000, 5, AS_OF)
    again = synthetic.generate_users(spark, 12000, 5, AS_OF).repartition(7)
    assert _rows(users.limit(0)) == []
    cards = synthetic.generate_cards(users, 5, AS_OF)
    cards2 = synthetic.generate_cards(again, 5, AS_OF).repartition(3)
    assert _rows(cards) == _rows(cards2)
    stats = cards.agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"),
                      F.countDistinct("card_number").alias("nums"),
                      F.avg(F.col("is_blocked").cast("int")).alias("blocked"),
                      F.min("balance").alias("lo"), F.max("balance").alias("hi")).collect()[0]
    assert stats.n == stats.ids == stats.nums
    assert abs(stats.blocked - 0.1) < 0.02
    assert stats.lo >= 100_000 and stats.hi <= 500_000_000
    per_user = cards.groupBy("user_id").count()
    two = per_user.where("count = 2").count() / per_user.count()
    assert abs(two - 0.5) < 0.03 and per_user.where("count > 2 or count < 1").count() == 0
    shares = {r.card_type: r["count"] / stats.n for r in cards.groupBy("card_type").count().collect()}
    assert set(shares) == {"debit", "credit", "savings"}
    assert all(abs(v - 1 / 3) < 0.03 for v in shares.values())
    assert cards.where(F.length("card_number") != 16).count() == 0
    pays = synthetic.generate_scheduled_payments(cards, 2, 5, AS_OF)
    assert pays.count() == 2 * stats.n
    assert pays.select("id").distinct().count() == pays.count()
    bad = pays.where((F.col("payment_date") < F.lit("2026-06-21").cast("timestamp_ntz"))
                     | (F.col("payment_date") > F.lit("2026-07-11").cast("timestamp_ntz")))
    assert bad.count() == 0
    lead = pays.select(F.datediff("payment_date", "created_at").alias("d"),
                       (F.col("payment_date") - F.col("created_at")).alias("gap"))
    assert lead.where((F.col("d") < 1) | (F.col("d") > 5)).count() == 0
    pending = pays.where("status = 'pending'").count() / pays.count()
    assert abs(pending - 0.5) < 0.03
    u = users.agg(F.countDistinct("email"), F.count("*")).collect()[0]
    assert u[0] == u[1]
    assert users.where(F.col("last_active_at") < F.col("created_at")).count() == 0


def test_approx_distinct_within_two_percent(spark, sf_mid):
    tx = BankTables(spark, sf_mid).card_transactions
    est = {r.activity_date: r.active_cards for r in approx.approx_daily_active_cards(tx).collect()}
    exact = {r.d: r.n for r in current_transactions(tx).groupBy(F.to_date("created_at").alias("d"))
             .agg(F.countDistinct("from_card_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_approx_quantiles_within_two_percent(spark, sf_mid):
    tx = BankTables(spark, sf_mid).card_transactions
    got = {r.transaction_type: r for r in approx.approx_amount_quantiles(tx).collect()}
    vals = (current_transactions(tx).where("status = 'success' and amount is not null")
            .select("transaction_type", "amount").toPandas())
    for ttype, g in vals.groupby("transaction_type"):
        xs = sorted(g.amount)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = xs[max(0, math.ceil(q * len(xs)) - 1)]
            assert abs(getattr(got[ttype], name) - exact) <= 0.02 * abs(exact)


def test_heavy_hitters_and_audit_sample(spark, sf_mid):
    tx = BankTables(spark, sf_mid).card_transactions
    cur = current_transactions(tx).where("status = 'success' and transaction_type = 'transfer'")
    n = cur.count()
    exact = {r.to_card_id: r["count"] for r in cur.groupBy("to_card_id").count().collect()
             if r.to_card_id is not None}
    got = {r.card_id: r.estimated_count for r in approx.approx_top_receivers(tx).collect()}
    assert {c for c, k in exact.items() if k >= n / 1000} <= set(got)
    assert all(exact[c] >= n / 2000 and abs(got[c] - exact[c]) <= n / 2000 for c in got)
    a = approx.audit_sample(tx, 0.05, 3)
    b = approx.audit_sample(tx.repartition(5), 0.05, 3)
    ids = [r.id for r in a.collect()]
    assert sorted(ids) == sorted(r.id for r in b.collect()) and len(ids) == len(set(ids))
    total = current_transactions(tx).count()
    assert abs(len(ids) - total * 0.05) <= 4 * math.sqrt(total * 0.05 * 0.95)
