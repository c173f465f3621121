"""The bank's whole day, from opening tables and inboxes to one closing version.

Four jobs run one after the other, each on the tables that the one before left: operation
requests, service requests, the cashback campaign and the daily close. Each leaves a version
under ``<root>/steps``. A run that was stopped goes on after the last complete one, so
nothing is paid twice. The closing version names the folders of those steps and copies none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators import operations, services, settlement
from bankflow.operators.ledger import Change
from bankflow.operators.sequence import numbered
from bankflow.plans.jobs import publish_change
from bankflow.session import written
from bankflow.sources.store import complete_versions, publish_snapshot, snapshot_tables
from bankflow.sources.tables import BankTables

STEPS = ["operations", "services", "cashback", "payments"]


def _operations(requests: DataFrame, t: BankTables, last_id: int) -> Change:
    """Settle operation requests, numbered by time so that the ids of their transactions are."""
    turns = written(numbered(requests, "turn", 0, ["requested_at", "request_id"], F.date_trunc("minute", "requested_at")), "request-turns")
    change = settlement.settle_operation_requests(turns.drop("request_id").withColumnRenamed("turn", "request_id"),
                                                  t.cards, t.card_transactions, id_offset=last_id)
    names = turns.select(F.col("turn").alias("_turn"), F.col("request_id").alias("_name"))
    named = lambda rows: (rows.join(names, rows["request_id"] == names["_turn"]).withColumn("request_id", F.col("_name"))
                          .drop("_turn", "_name"))
    return Change(named(change.result), change.tables, change.appends | {"postings": named(change.appends["postings"])})


def _step(name: str, inboxes: BankTables, t: BankTables, as_of: str) -> Change:
    if name == "cashback":
        return operations.cashback_campaign(t.card_transactions, t.cards, t.logs, as_of)
    ids = t.scheduled_payments if name == "services" else t.card_transactions
    last = ids.agg(F.max("id")).first()[0] or 0
    if name == "operations":
        return _operations(inboxes.operation_requests, t, last)
    if name == "services":
        return services.settle_service_requests(inboxes.service_requests, t.users, t.cards, id_offset=last)
    return settlement.daily_close(t.scheduled_payments, t.cards, t.card_transactions, as_of, id_offset=last)


def balance_changes(states: list[DataFrame]) -> DataFrame:
    """Each card's opening balance, its change in each step, its closing balance and block,
    from the ``cards`` tables before the first step and after each."""
    balances = [cards.select(F.col("id").alias("card_id"), F.col("balance").alias(f"_{k}"), F.col("is_blocked").alias(f"_blocked_{k}"))
                for k, cards in enumerate(states)]
    joined = reduce(lambda a, b: a.join(b, "card_id"), balances)
    last = len(STEPS)
    return joined.select("card_id", F.col("_0").alias("opening_balance"),
                         *[(F.col(f"_{k + 1}") - F.col(f"_{k}")).alias(step) for k, step in enumerate(STEPS)],
                         F.col(f"_{last}").alias("closing_balance"), F.col(f"_blocked_{last}").alias("is_blocked"))


def run_bank_day(spark: SparkSession, base: str | BankTables, root: str, version: str, as_of: str,
                 inboxes: str | None = None) -> DataFrame:
    """Run the day that ends at ``as_of`` and publish its closing tables as ``version``.

    ``base`` is a folder of tables or the tables of an earlier version; ``inboxes`` is the
    folder of the request tables, by default ``base``. Returns one row per card: ``card_id,
    opening_balance``, the change that each of the four jobs made, ``closing_balance,
    is_blocked``; the version has it as ``result``. A version that is complete is not run again.
    """
    opening = base if isinstance(base, BankTables) else BankTables(spark, base)
    inbox = BankTables(spark, inboxes or opening.base)
    if version not in complete_versions(spark, root):
        steps, t, states = f"{root.rstrip('/')}/steps", opening, [opening.cards]
        for number, name in enumerate(STEPS, 1):
            done = f"{version}-{number}-{name}"
            if done not in complete_versions(spark, steps):
                publish_change(t, _step(name, inbox, t, as_of), steps, done, as_of)
            t = snapshot_tables(spark, steps, done)
            states.append(t.cards)
        publish_snapshot(spark, {"result": balance_changes(states)}, root, version,
                         kept={name: parts for name, parts in t.parts.items() if name != "result"}, marks=t.marks)
    return spark.read.parquet(*[part["path"] for part in snapshot_tables(spark, root, version).parts["result"]])
