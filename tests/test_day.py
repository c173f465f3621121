import tempfile

import pytest
from pyspark.sql import functions as F

from bankflow.operators import settlement
from bankflow.plans import day
from bankflow.sources import store
from bankflow.sources.tables import BankTables
from oracle import plan_of

NIGHT = "2026-07-02 00:00:00"


class Stopped(Exception):
    pass


def total(df, column="delta"):
    return df.agg(F.sum(column)).first()[0] or 0


def test_day_is_whole_after_any_stop(spark, sf_small, monkeypatch):
    """Stopped after each step in turn, a run ends with the same version as an unbroken one."""
    broken, whole = (tempfile.mkdtemp(prefix="bankflow-day-") for _ in range(2))
    publish, ran = day.publish_change, []

    def stopping(*args):
        publish(*args)
        ran.append(args[3])
        raise Stopped

    monkeypatch.setattr(day, "publish_change", stopping)
    for _ in day.STEPS:
        with pytest.raises(Stopped):
            day.run_bank_day(spark, sf_small, broken, "d", NIGHT)
        assert "d" not in store.complete_versions(spark, broken)
    assert len(set(ran)) == 4
    day.run_bank_day(spark, sf_small, broken, "d", NIGHT)  # all steps are complete
    monkeypatch.setattr(day, "publish_change", publish)
    got = day.run_bank_day(spark, sf_small, whole, "d", NIGHT)
    a, b = store.snapshot_tables(spark, broken, "d"), store.snapshot_tables(spark, whole, "d")
    assert set(a.parts) == set(b.parts)
    for name in set(a.parts) - {"result"}:
        assert a.table(name).exceptAll(b.table(name)).count() == b.table(name).exceptAll(a.table(name)).count() == 0, name
    check_day(spark, sf_small, whole, got)


def check_day(spark, folder, root, rows):
    before, after = BankTables(spark, folder), store.snapshot_tables(spark, root, "d")
    assert rows.where("opening_balance + operations + services + cashback + payments <> closing_balance").count() == 0
    assert rows.select("card_id", "closing_balance", "is_blocked").exceptAll(after.cards.select("id", "balance", "is_blocked")).count() == 0
    assert rows.count() == before.cards.count()
    assert before.cards.where("is_blocked").join(after.cards.where("not is_blocked"), "id").count() == 0
    kinds = {r.kind: r.s for r in after.postings.groupBy("kind").agg(F.sum("delta").alias("s")).collect()}
    assert total(rows, "operations") == kinds.get("deposit", 0) + kinds.get("withdrawal", 0) and kinds.get("sweep", 0) == 0
    assert total(rows, "services") == kinds.get("loan", 0)
    assert total(rows, "cashback") == kinds.get("cashback", 0) > 0
    assert total(rows, "payments") == 0 and after.reports.count() == 1
    made = after.card_transactions.join(before.card_transactions, "id", "left_anti")
    assert made.count() == made.select("id").distinct().count() > 0
    assert made.agg(F.min("id")).first()[0] > before.card_transactions.agg(F.max("id")).first()[0]
    asked = made.where(F.col("created_at") < NIGHT).orderBy("created_at").select("id").toPandas()["id"]
    assert asked.is_monotonic_increasing
    sums = after.cards.groupBy("user_id").agg(F.sum("balance").alias("s"))
    assert after.users.join(sums, F.col("id") == F.col("user_id"), "left").where("total_balance <> coalesce(s, 0)").count() == 0


def test_close_computes_its_report_once(spark, sf_small):
    t = BankTables(spark, sf_small)
    change = settlement.daily_close(t.scheduled_payments, t.cards, t.card_transactions, "2026-07-01 00:00:00")
    assert "Exchange" not in plan_of(change.result)
