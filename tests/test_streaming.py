import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankflow.operators import rules
from bankflow.sources.tables import BankTables, current_transactions, first_versions
from bankflow.streaming import rules as streams
from oracle import plan_of, rows_of_spark


@pytest.fixture(scope="module")
def parts(sf_small):
    """The feed split into five files by arrival time, to drive several micro-batches."""
    table = pq.read_table(os.path.join(sf_small, "card_transactions.parquet"))
    table = table.sort_by("recorded_at")
    folder = tempfile.mkdtemp(prefix="bankflow-feed-")
    step = (table.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(table.slice(i * step, step),
                       os.path.join(folder, f"card_transactions-{i:03d}.parquet"))
    return folder


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stream_survives_restart(spark, sf_small, parts):
    t = BankTables(spark, sf_small)
    root = tempfile.mkdtemp(prefix="bankflow-restart-")
    partial = streams.stream_anomalous_activity(spark, parts, root=root, max_files=1, stop_after=2)
    assert partial.count() <= rules.anomalous_activity(first_versions(t.card_transactions)).count()
    resumed = streams.stream_anomalous_activity(spark, parts, root=root, max_files=1)
    _same(resumed, rules.anomalous_activity(first_versions(t.card_transactions)))


def test_card_change_stream_matches_batch_merge(spark, sf_small):
    t = BankTables(spark, sf_small)
    got = streams.stream_card_changes(spark, sf_small, t.cards, t.users)
    final = rules.apply_blocks(rules.apply_card_changes(t.cards, t.card_changes))
    sums = rules.card_sums(final)
    want = (t.users.select("id", "is_vip").join(sums, "id", "left")
            .select("id", F.coalesce("_sum", F.lit(0)).cast("long").alias("total_balance"),
                    (F.col("is_vip") | (F.coalesce("_sum", F.lit(0)) >= 900_000_000)).alias("is_vip")))
    _same(got, want)


def test_feed_may_be_a_folder_of_parts(spark, sf_small):
    """A feed as Spark writes it: one folder named like the table."""
    t = BankTables(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="bankflow-feed-")
    t.card_transactions.repartition(3).write.parquet(f"{folder}/card_transactions.parquet")
    _same(streams.stream_hourly_turnover(spark, folder), streams.hourly_turnover(first_versions(t.card_transactions)))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.stream_hourly_turnover(spark, tempfile.mkdtemp(prefix="bankflow-nothing-"))


def test_monitor_takes_each_transaction_as_it_comes(spark, sf_small):
    t = BankTables(spark, sf_small)
    first = t.card_transactions.dropDuplicates(["id"]).localCheckpoint()
    plan = plan_of(streams.monitor_rules(first, t.cards))
    assert plan.count("Exchange hashpartitioning(from_card_id") == 2  # bursts and unusual amounts


def test_first_batch_is_judged_without_looking_up_its_cards(spark, sf_small, monkeypatch):
    plans = []
    real = rules.card_sessions
    monkeypatch.setattr(rules, "card_sessions", lambda rows, *a, **k: plans.append(plan_of(rows)) or real(rows, *a, **k))
    streams.stream_card_sessions(spark, sf_small)
    assert plans and "Join" not in plans[0]
