import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankflow.plans import jobs, queries
from bankflow.sources import ingest, store
from bankflow.sources.tables import BankTables
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(queries.ingest_card_transactions(spark, base), duck(base),
                ingest.INGEST_CARD_TRANSACTIONS_SQL,
                ["id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
                 "is_flagged", "created_at", "recorded_at", "event_date", "versions"])


def test_ingest_refuses_other_schema(spark):
    folder = tempfile.mkdtemp(prefix="bankflow-badfeed-")
    path = os.path.join(folder, "card_transactions.parquet")
    pq.write_table(pa.table({"id": [1], "amount": ["12"]}), path)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.read_feed_checked(spark, path)


def test_snapshot_is_whole_and_reruns_replace(spark, sf_small):
    root = tempfile.mkdtemp(prefix="bankflow-snap-")
    counts = {r.table_name: r.row_count for r in
              queries.publish_bank_snapshot(spark, sf_small, "v1", root).collect()}
    t = BankTables(spark, sf_small)
    assert counts == {n: t.table(n).count() for n in counts} and len(counts) == 8
    assert list(store.complete_versions(spark, root)) == ["v1"]
    # An attempt without a completion marker stays invisible.
    os.makedirs(os.path.join(root, "version=v2", "attempt=0-partial", "users"))
    assert "v2" not in store.complete_versions(spark, root)
    first = store.complete_versions(spark, root)["v1"]
    queries.publish_bank_snapshot(spark, sf_small, "v1", root)
    second = store.complete_versions(spark, root)["v1"]
    assert first != second
    assert store.read_snapshot(spark, root, "v1", "cards").count() == t.cards.count()


def test_settlement_job_publishes_consistent_bank(spark, sf_small):
    root = tempfile.mkdtemp(prefix="bankflow-job-")
    jobs.run_job(spark, sf_small, "settle_operation_requests", root, "night-1", "2026-07-02", 10**9)
    cards = store.read_snapshot(spark, root, "night-1", "cards")
    users = store.read_snapshot(spark, root, "night-1", "users")
    sums = {r.user_id: r.s for r in cards.groupBy("user_id").agg({"balance": "sum"})
            .withColumnRenamed("sum(balance)", "s").collect() if r.user_id is not None}
    assert all(r.total_balance == sums.get(r.id, 0) for r in users.collect())
    t = BankTables(spark, sf_small)
    result = store.read_snapshot(spark, root, "night-1", "result")
    tx = store.read_snapshot(spark, root, "night-1", "card_transactions")
    accepted = result.where("accepted").count()
    assert tx.count() == t.card_transactions.count() + accepted
    large = tx.where("id >= 1000000000 and amount >= 150000000")
    alerts = store.read_snapshot(spark, root, "night-1", "fraud_detection")
    raised = alerts.where("transaction_id >= 1000000000")
    assert raised.where("raised_at is null").count() == 0
    assert large.join(raised.where("reason = 'large_amount'"), large.id == raised.transaction_id, "left_anti").count() == 0
    vips = store.read_snapshot(spark, root, "night-1", "vip_users").select("user_id")
    assert users.where("total_balance >= 900000000").join(vips, users.id == vips.user_id, "left_anti").count() == 0


# A table that each job has to write, besides its result.
WRITES = [
    ("emergency_block", "blocked_users"), ("apply_loans", "scheduled_payments"), ("transfer_to_heirs", "logs"),
    ("apply_cashback", "logs"), ("flag_large_transactions", "card_transactions"), ("velocity_alerts", "cards"),
    ("anomalous_activity", "logs"), ("savings_sweep", "postings"), ("audit_status_changes", "logs"),
    ("welcome_logs", "logs"), ("turnover_by_period", "reports"), ("refresh_last_activity", "users"),
    ("refresh_customer_state", "users"), ("apply_card_changes", "cards"), ("daily_close", "reports"),
]


@pytest.mark.parametrize("name,table", WRITES)
def test_jobs_write_their_tables(spark, sf_small, sf_mid, name, table):
    root = tempfile.mkdtemp(prefix="bankflow-job-")
    if name == "transfer_to_heirs":  # the smallest tables hold no estate that can be settled
        sf_small = sf_mid
    jobs.run_job(spark, sf_small, name, root, "v", "2026-07-01", 10**12)
    written = store.read_snapshot(spark, root, "v", table)
    if table in jobs.BANK_TABLES:
        before = BankTables(spark, sf_small).table(table)
        assert written.columns == before.columns
        assert written.exceptAll(before).limit(1).count() == 1
    else:
        assert written.limit(1).count() == 1


def test_generated_bank_is_written(spark):
    root = tempfile.mkdtemp(prefix="bankflow-gen-")
    jobs.generate_bank_job(spark, root, "v", 50, 1, "2026-07-01")
    users, cards = (store.read_snapshot(spark, root, "v", n) for n in ("users", "cards"))
    assert users.count() == 50 and cards.join(users, cards.user_id == users.id, "left_anti").count() == 0


def test_rules_act_once_on_each_arrival(spark, sf_small):
    root, tables = tempfile.mkdtemp(prefix="bankflow-once-"), ["cards", "logs", "postings", "card_transactions"]
    for rule in jobs.ONCE:
        jobs.run_job(spark, sf_small, rule, root, f"{rule}-half", "2026-05-15")
        half = store.snapshot_tables(spark, root, f"{rule}-half")
        jobs.run_job(spark, half, rule, root, f"{rule}-rest", "2026-07-10")
        jobs.run_job(spark, store.snapshot_tables(spark, root, f"{rule}-rest"), rule, root, f"{rule}-again", "2026-07-10")
        jobs.run_job(spark, sf_small, rule, root, f"{rule}-whole", "2026-07-10")
        result = lambda v: store.read_snapshot(spark, root, f"{rule}-{v}", "result")
        parts, whole = result("half").unionByName(result("rest")), result("whole")
        assert result("half").count() and parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0
        assert result("again").count() == 0
        rest, again, whole = (store.snapshot_tables(spark, root, f"{rule}-{v}") for v in ("rest", "again", "whole"))
        for name in tables:
            assert again.table(name).exceptAll(rest.table(name)).count() == 0 and again.table(name).count() == rest.table(name).count()
        assert whole.logs.count() == rest.logs.count() == rest.logs.select("log_id").distinct().count()


def test_only_changes_are_written(spark, sf_small):
    root = tempfile.mkdtemp(prefix="bankflow-parts-")
    jobs.run_job(spark, sf_small, "apply_loans", root, "v1", "2026-07-01")
    assert sorted(os.listdir(store.complete_versions(spark, root)["v1"])) == [
        "cards", "logs", "postings", "result", "scheduled_payments", "users", "vip_users"]
    first = store.snapshot_tables(spark, root, "v1")
    before, after = BankTables(spark, sf_small).scheduled_payments, first.scheduled_payments
    assert before.exceptAll(after).count() == 0 and after.count() == after.select("id").distinct().count() > before.count()
    jobs.run_job(spark, first, "turnover_by_period", root, "v2", "2026-07-01")
    assert sorted(os.listdir(store.complete_versions(spark, root)["v2"])) == ["reports", "result"]
    assert store.read_snapshot(spark, root, "v2", "cards").exceptAll(first.cards).count() == 0
