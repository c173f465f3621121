import os
import tempfile

from bankflow.operators import rules
from bankflow.plans import live
from bankflow.sources import store
from bankflow.sources.tables import BankTables, first_versions
from bankflow.streaming import rules as streams
from oracle import rows_of_spark
from test_streaming import parts

AS_OF = "2026-07-02 00:00:00"


def _forget_last_commit(root):
    """Leave a stream as if it had stopped after a batch's output, before its commit."""
    folder = f"{root}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")


def _added(spark, t, out, version, table):
    now = store.snapshot_tables(spark, out, version)
    return now.table(table).exceptAll(t.table(table))


def test_monitor_effects_reach_the_bank_once(spark, sf_small, parts):
    t = BankTables(spark, sf_small)
    root, out = (tempfile.mkdtemp(prefix=f"bankflow-{name}-") for name in ("live", "bank"))
    run = lambda **how: streams.fraud_monitor_stream(spark, parts, t.cards, root=root, max_files=1, **how)
    take = lambda bank, version: rows_of_spark(live.take_over(bank, "fraud_monitor_stream", root, out, version, AS_OF))
    run(stop_after=2)
    take(t, "1")
    _forget_last_commit(root)
    run()
    take(store.snapshot_tables(spark, out, "1"), "2")
    counts = take(store.snapshot_tables(spark, out, "2"), "3")
    now = store.snapshot_tables(spark, out, "3")
    assert {name: rows for name, rows in counts if name != "result"} == {
        name: now.table(name).count() for name, _ in counts if name != "result"}

    first = first_versions(t.card_transactions)
    found = {(r.transaction_id, r.rule): r for r in streams.monitor_rules(first, t.cards).collect()}
    before = {(r.transaction_id, r.reason) for r in t.fraud_detection.collect()}
    alerts = [(r.transaction_id, r.reason) for r in _added(spark, t, out, "3", "fraud_detection").collect()]
    assert len(alerts) == len(set(alerts)) > 0
    assert set(alerts) == {k for k in found if k[1] != "anomaly"} - before
    logged = {r.transaction_id for r in t.logs.where("event_code = 'anomaly'").collect()}
    logs = [r.transaction_id for r in _added(spark, t, out, "3", "logs").collect()]
    assert len(logs) == len(set(logs))  # a late row may take back a verdict, but not its log row
    assert {k for k, rule in found if rule == "anomaly"} - logged <= set(logs)
    burst = {r.card_id for r in found.values() if r.rule == "velocity"}
    blocked = {r.id for r in t.cards.collect() if r.is_blocked}
    assert {r.id for r in now.cards.collect() if r.is_blocked} == blocked | (burst & {r.id for r in t.cards.collect()})


def test_card_changes_reach_cards_totals_and_vips(spark, sf_small):
    t = BankTables(spark, sf_small)
    root, out = (tempfile.mkdtemp(prefix=f"bankflow-{name}-") for name in ("changes", "bank"))
    want = rows_of_spark(streams.stream_card_changes(spark, sf_small, t.cards, t.users, root=root))
    live.take_over(t, "stream_card_changes", root, out, "1", AS_OF)
    _forget_last_commit(root)
    streams.stream_card_changes(spark, sf_small, t.cards, t.users, root=root)
    live.take_over(store.snapshot_tables(spark, out, "1"), "stream_card_changes", root, out, "2", AS_OF)
    now = store.snapshot_tables(spark, out, "2")
    merged = rules.apply_card_changes(t.cards, t.card_changes)
    assert rows_of_spark(now.cards.drop("is_blocked")) == rows_of_spark(merged.drop("is_blocked"))
    assert rows_of_spark(now.users.select("id", "total_balance", "is_vip")) == want
    records = [r.user_id for r in _added(spark, t, out, "2", "vip_users").collect()]
    vips = {r.id for r in now.users.where("total_balance >= 900000000").collect()}
    assert len(records) == len(set(records))
    assert set(records) == vips - {r.user_id for r in t.vip_users.collect()}
