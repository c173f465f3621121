"""Jobs that change state: run an operator over the bank tables and publish the changed
tables, the new rows and the run's result as one complete version, which names the folders
of all else (see ``bankflow.sources.store``).

``CHANGES`` names every job. Each is a function of the tables and the run's settings that
decides a ``Change``; ``run_job`` publishes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.functions import clock
from bankflow.operators import activity, history, models, operations, rules, services, settlement, synthetic
from bankflow.operators.ledger import Change, apply_postings, next_users
from bankflow.operators.sequence import numbered
from bankflow.policy import DEFAULT_POLICY
from bankflow.session import written
from bankflow.sources.store import publish_snapshot
from bankflow.sources.tables import RESULT_TABLES, SCHEMAS, BankTables, current_transactions

BANK_TABLES = ["users", "cards", "card_transactions", "scheduled_payments", "fraud_detection",
               "blocked_users", "vip_users", "logs"]


@dataclass(frozen=True)
class Run:
    """Settings of one run: its clock; the number that ids of new transactions and payments
    start after; and the time up to which this rule has handled arrivals before, if any."""

    as_of: str
    id_offset: int = 0
    since: str | None = None


def _replaced(table: DataFrame, key: str, news: DataFrame, **values: str) -> DataFrame:
    """``table`` with columns taken from ``news`` where it has a row of the same key."""
    news = news.select(F.col(key), *[F.col(v).alias(f"_new_{k}") for k, v in values.items()])
    out = table.join(news, key, "left")
    for k in values:
        out = out.withColumn(k, F.coalesce(f"_new_{k}", k))
    return out.select(table.columns)


def _flagged(t: BankTables, ids: DataFrame) -> DataFrame:
    """Current transactions, with those in ``ids`` (transaction_id) flagged."""
    ids = ids.select(F.col("transaction_id").alias("id"), F.lit(True).alias("flag")).distinct()
    return _replaced(current_transactions(t.card_transactions), "id", ids, is_flagged="flag")


def _raised(t: BankTables, alerts: DataFrame) -> DataFrame:
    """Alerts not raised before, dated by their transaction."""
    times = current_transactions(t.card_transactions.select("id", "created_at", "recorded_at"))
    return (alerts.join(t.fraud_detection, ["transaction_id", "reason"], "left_anti")
            .join(times.select(F.col("id").alias("transaction_id"), F.col("created_at").alias("raised_at")), "transaction_id")
            .select("transaction_id", "user_id", "reason", "status", "raised_at"))


def _large(t: BankTables, run: Run) -> Change:
    alerts = rules.flag_large_transactions(t.card_transactions, t.cards)
    return Change(alerts, {"card_transactions": rules.flagged_transactions(t.card_transactions)},
                  {"fraud_detection": _raised(t, alerts)})


def _velocity(t: BankTables, run: Run) -> Change:
    alerts = rules.velocity_alerts(t.card_transactions, t.cards)
    return Change(alerts, {"cards": apply_postings(t.cards, None, alerts)}, {"fraud_detection": _raised(t, alerts)})


def _arrived(t: BankTables, run: Run) -> DataFrame:
    """``transaction_id`` of those first recorded since the rule's last run and before this
    one. What a settlement made is left out; it went through the rules there."""
    ids = t.card_transactions.select(F.col("id").alias("transaction_id"), "recorded_at").where(F.col("recorded_at") < clock(run.as_of))
    new = ids if run.since is None else (ids.where(F.col("recorded_at") >= clock(run.since))
                                         .join(ids.where(F.col("recorded_at") < clock(run.since)), "transaction_id", "left_anti"))
    settled = t.postings.select("transaction_id").where("transaction_id is not null")
    return new.select("transaction_id").distinct().join(settled, "transaction_id", "left_anti")


def _anomalies(t: BankTables, run: Run) -> Change:
    found = rules.anomalous_activity(t.card_transactions).join(_arrived(t, run), "transaction_id", "left_semi")
    logs = found.select("transaction_id", F.lit("anomaly").alias("event_code"),
                        F.format_string("Unusual amount %d on card %d", "amount", "card_id").alias("message"),
                        clock(run.as_of).alias("created_at"))
    return Change(found, {"card_transactions": _flagged(t, found)}, {"logs": logs})


def _sweep(t: BankTables, run: Run) -> Change:
    sweeps = rules.savings_sweep(t.card_transactions, t.cards).join(_arrived(t, run), "transaction_id", "left_semi")
    postings = rules.sweep_postings(sweeps).withColumn("transaction_id", F.col("request_id"))
    return Change(sweeps, {"cards": apply_postings(t.cards, postings)}, {"postings": postings})


def _since(run: Run, time: str) -> Column:
    """Whether ``time`` lies between the rule's last run and this one."""
    before = F.col(time) < clock(run.as_of)
    return before if run.since is None else before & (F.col(time) >= clock(run.since))


def _status_audit(t: BankTables, run: Run) -> Change:
    changes = rules.audit_status_changes(t.card_transactions).where(_since(run, "changed_at"))
    return Change(changes, {}, {"logs": rules.status_change_logs(changes)})


def _welcome(t: BankTables, run: Run) -> Change:
    rows = rules.welcome_logs(t.users.where(_since(run, "created_at")))
    return Change(rows, {}, {"logs": rows.drop("user_id")})


def _last_activity(t: BankTables, run: Run) -> Change:
    seen = activity.refresh_last_activity(t.users, t.cards, t.card_transactions)
    return Change(seen, {"users": _replaced(t.users, "id", seen, last_active_at="last_active_at")})


def _reports(*periods: str) -> Callable[[BankTables, Run], Change]:
    def change(t: BankTables, run: Run) -> Change:
        rows = activity.turnover_reports(t.card_transactions, run.as_of, periods)
        return Change(rows, {}, {"reports": rows})
    return change


CHANGES: dict[str, Callable[[BankTables, Run], Change]] = {
    "settle_operation_requests": lambda t, run: settlement.settle_operation_requests(
        t.operation_requests, t.cards, t.card_transactions, id_offset=run.id_offset),
    "settle_transfers": lambda t, run: settlement.settle_transfers(
        t.operation_requests, t.cards, t.card_transactions, id_offset=run.id_offset),
    "verified_transfers": lambda t, run: settlement.verified_transfers(
        t.operation_requests, t.cards, t.card_transactions, id_offset=run.id_offset),
    "settle_atm": lambda t, run: settlement.settle_atm(
        t.operation_requests, t.cards, t.card_transactions, id_offset=run.id_offset),
    "process_scheduled_payments": lambda t, run: settlement.process_scheduled_payments(
        t.scheduled_payments, t.cards, t.card_transactions, run.as_of, id_offset=run.id_offset),
    "daily_close": lambda t, run: settlement.daily_close(
        t.scheduled_payments, t.cards, t.card_transactions, run.as_of, id_offset=run.id_offset),
    "settle_service_requests": lambda t, run: services.settle_service_requests(
        t.service_requests, t.users, t.cards, id_offset=run.id_offset),
    "emergency_block": lambda t, run: operations.emergency_block(t.service_requests, t.cards, run.id_offset),
    "apply_loans": lambda t, run: operations.apply_loans(t.service_requests, t.cards, id_offset=run.id_offset),
    "transfer_to_heirs": lambda t, run: operations.transfer_to_heirs(t.service_requests, t.users, t.cards, run.id_offset),
    "apply_cashback": lambda t, run: operations.apply_cashback(
        t.cashback_requests, t.card_transactions, t.cards, t.logs, run.id_offset),
    "cashback_campaign": lambda t, run: operations.cashback_campaign(
        t.card_transactions, t.cards, t.logs, run.as_of, log_id_offset=run.id_offset),
    "refresh_customer_state": lambda t, run: Change(
        rules.customer_state(t.users, t.cards, t.vip_users), {"cards": rules.apply_blocks(t.cards)}),
    "refresh_total_balances": lambda t, run: Change(
        rules.refresh_total_balances(t.users, t.cards), {"users": next_users(t.users, t.cards, DEFAULT_POLICY.vip_balance)}),
    "promote_vips": lambda t, run: Change(rules.promote_vips(t.users, t.vip_users), {"users": t.users}),
    "block_over_limit": lambda t, run: Change(rules.block_over_limit(t.cards), {"cards": rules.apply_blocks(t.cards)}),
    "apply_card_changes": lambda t, run: Change(
        changed := rules.apply_card_changes(t.cards, t.card_changes), {"cards": changed}),
    "card_state_history": lambda t, run: Change(
        states := history.card_state_history(t.cards, t.card_changes), {}, {"card_states": states}),
    "refresh_last_activity": _last_activity,
    "flag_large_transactions": _large,
    "velocity_alerts": _velocity,
    "anomalous_activity": _anomalies,
    "savings_sweep": _sweep,
    "audit_status_changes": _status_audit,
    "welcome_logs": _welcome,
    "daily_report": _reports("daily"),
    "turnover_by_period": _reports("daily", "weekly", "monthly"),
}


ONCE = ["anomalous_activity", "savings_sweep", "audit_status_changes", "welcome_logs"]  # act once on each arrival


def _with_vips(t: BankTables, users: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Users with those at the VIP balance promoted, and the VIP records that they need."""
    vips = written(rules.promote_vips(users, t.vip_users), "vips")
    records = vips.where("new_vip_row").select("user_id", F.lit("total balance").alias("reason"), clock(as_of).alias("added_at"))
    return _replaced(users, "id", vips.withColumnRenamed("user_id", "id"), is_vip="is_vip"), records


def _rows_to_add(t: BankTables, name: str, rows: DataFrame) -> DataFrame:
    """New rows in the form of their table. Log rows are numbered on from the last one."""
    if name not in SCHEMAS:
        return rows
    fields = SCHEMAS[name].fields
    if name == "logs":
        values = ["transaction_id", "event_code", "created_at", "message"]
        rows = rows.drop("log_id") if "transaction_id" in rows.columns else rows.withColumn("transaction_id", F.lit(None))
        last = t.logs.agg(F.max("log_id")).first()[0] or 0
        rows = numbered(rows, "log_id", last, values, F.pmod(F.xxhash64(*values), F.lit(1 << 16)))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def publish_change(t: BankTables, change: Change, out_root: str, version: str, as_of: str,
                   marks: dict[str, str] | None = None) -> DataFrame:
    """Publish the bank after ``change``. Only changed tables and new rows are written. Totals
    follow the new cards; whoever reaches the VIP balance becomes VIP and gets a record."""
    changed, added = dict(change.tables), dict(change.appends)
    if "cards" in changed:
        changed["cards"] = written(changed["cards"], "next-cards")
        changed["users"] = next_users(changed.get("users", t.users), changed["cards"], DEFAULT_POLICY.vip_balance)
    if "users" in changed:
        changed["users"], added["vip_users"] = _with_vips(t, written(changed["users"], "next-users"), as_of)
    added = {name: _rows_to_add(t, name, rows) for name, rows in added.items()}
    for name in set(changed) & set(added):
        changed[name] = changed[name].unionByName(added.pop(name))
    kept = {name: t.stored(name) for name in BANK_TABLES + RESULT_TABLES if name not in changed}
    return publish_snapshot(t.spark, changed | added | {"result": change.result}, out_root, version,
                            kept={name: parts for name, parts in kept.items() if parts}, marks=t.marks | (marks or {}))


def _last_id(t: BankTables) -> int:
    """The highest id of all transactions and payments."""
    highest = t.card_transactions.select("id").unionByName(t.scheduled_payments.select("id")).agg(F.max("id"))
    return highest.first()[0] or 0


def run_job(spark: SparkSession, base: str | BankTables, name: str, out_root: str, version: str, as_of: str,
            id_offset: int | None = None) -> DataFrame:
    """Run the job ``name`` of ``CHANGES`` and publish the bank after it as ``version``.

    ``base`` is a folder of tables, or the tables of an earlier version
    (``store.snapshot_tables``). New transactions and payments get ids above ``id_offset``, by
    default the highest there is. Run again on its own version, a rule of ``ONCE`` handles only
    what arrived in between.
    """
    t = base if isinstance(base, BankTables) else BankTables(spark, base)
    run = Run(as_of, _last_id(t) if id_offset is None else id_offset, t.marks.get(name))
    return publish_change(t, CHANGES[name](t, run), out_root, version, as_of, {name: as_of} if name in ONCE else None)


def generate_bank_job(spark: SparkSession, out_root: str, version: str, n_users: int, seed: int,
                      as_of: str) -> DataFrame:
    """Write a synthetic bank of ``n_users`` customers with their cards and payments."""
    return publish_snapshot(spark, synthetic.generate_bank(spark, n_users, seed, as_of), out_root, version)


def train_models_job(spark: SparkSession, base: str, folder: str) -> dict[str, float]:
    """Train both risk models, save them under ``folder``, which must hold none yet, and return their held-out AUC."""
    t = BankTables(spark, base)
    runs = {"fraud_alerts": models.fraud_alert_classifier(t.fraud_detection, t.card_transactions, t.cards),
            "payment_failures": models.payment_failure_model(t.scheduled_payments, t.cards)}
    for name, run in runs.items():
        run.model.save(f"{folder.rstrip('/')}/{name}")
    return {name: run.auc for name, run in runs.items()}
