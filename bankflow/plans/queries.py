"""Runnable queries: each reads the bank tables stored under ``base`` and returns the
result DataFrame of one operator, without writing anything.

These are the entry points a scheduler or notebook calls with a folder of tables;
the jobs in ``bankflow.plans.jobs`` run the same operators and also write the next
table versions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from bankflow.operators import (activity, approx, graph, history, operations, quality, round_trips, rules,
                                services, settlement, synthetic, tuning)
from bankflow.plans import day, live
from bankflow.session import checkpoint_dir
from bankflow.sources import ingest, store
from bankflow.sources.tables import BankTables, table_path
from bankflow.streaming import rules as streams
from bankflow.streaming.engine import stream_root

# Clock of the nightly batch: the bank tables are a snapshot cut at this moment and
# the day's requests arrive after it. Every query that needs "now" takes ``as_of``
# and defaults to this cut-off.
SNAPSHOT_AS_OF = "2026-07-01 00:00:00"


def _t(spark: SparkSession, base: str) -> BankTables:
    return BankTables(spark, base)


STANDING_REPORTS = [
                    
                    ]


def publish_report_views(spark: SparkSession, base: str) -> DataFrame:
    """Make each standing report readable by its name in ``spark.sql``; a second run
    replaces the views. Returns ``view_name, row_count`` as read through each view."""
    for report in STANDING_REPORTS:
        report(spark, base).createOrReplaceTempView(report.__name__)
    counts = [spark.table(r.__name__).agg(F.lit(r.__name__).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
              for r in STANDING_REPORTS]
    return reduce(DataFrame.unionByName, counts)


# Activity reports.

def customer_360(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return activity.customer_360(t.users, t.cards, t.card_transactions, t.blocked_users,
                                 t.fraud_detection)


def card_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity.card_activity_summary(_t(spark, base).card_transactions)


def turnover_by_period(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return activity.turnover_reports(_t(spark, base).card_transactions, as_of)


def generate_report(spark: SparkSession, base: str, report_type: str = "daily",
                    as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return activity.generate_report(_t(spark, base).card_transactions, report_type, as_of)


def payment_collection_forecast(spark: SparkSession, base: str,
                                as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return activity.payment_collection_forecast(t.scheduled_payments, t.cards, as_of)


def loan_exposure_by_user(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return activity.loan_exposure_by_user(t.scheduled_payments, t.users, as_of)


def dormant_balances(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return activity.dormant_balances(t.users, t.cards, as_of)


def top_receivers(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return activity.top_receivers(_t(spark, base).card_transactions, k)


def transfer_corridors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return activity.transfer_corridors(t.card_transactions, t.cards)


def rolling_7day_card_spend(spark: SparkSession, base: str) -> DataFrame:
    return activity.rolling_7day_card_spend(_t(spark, base).card_transactions)


def user_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return activity.user_daily_spend(t.card_transactions, t.cards)


def log_event_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity.log_event_summary(_t(spark, base).logs)


def active_cards(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_cards(_t(spark, base).cards)


def refresh_last_activity(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return activity.refresh_last_activity(t.users, t.cards, t.card_transactions)


# Data-quality checks.

def normalize_phones(spark: SparkSession, base: str) -> DataFrame:
    return quality.normalize_phones(_t(spark, base).users)


def transaction_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    return quality.transaction_feed_quality(_t(spark, base).card_transactions)


def referential_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    names = {src for _, src, _, _, _ in quality.REFERENCE_CHECKS}
    names |= {tgt for _, _, _, tgt, _ in quality.REFERENCE_CHECKS}
    return quality.referential_integrity_check({n: t.table(n) for n in names})


def total_balance_drift(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.total_balance_drift(t.users, t.cards)


def vip_flag_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.vip_flag_mismatch(t.users, t.vip_users)


def alert_flag_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.alert_flag_mismatch(t.card_transactions, t.fraud_detection)


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_emails(_t(spark, base).users)


def card_number_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.card_number_check(_t(spark, base).cards)


def parse_log_messages(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_log_messages(_t(spark, base).logs)


def detect_request_retries(spark: SparkSession, base: str) -> DataFrame:
    return quality.detect_request_retries(_t(spark, base).operation_requests)


# Rules.

def refresh_total_balances(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.refresh_total_balances(t.users, t.cards)


def block_over_limit(spark: SparkSession, base: str) -> DataFrame:
    return rules.block_over_limit(_t(spark, base).cards)


def flag_large_transactions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.flag_large_transactions(t.card_transactions, t.cards)


def promote_vips(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.promote_vips(t.users, t.vip_users)


def welcome_logs(spark: SparkSession, base: str) -> DataFrame:
    return rules.welcome_logs(_t(spark, base).users)


def velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.velocity_alerts(t.card_transactions, t.cards)


def savings_sweep(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.savings_sweep(t.card_transactions, t.cards)


def audit_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return rules.audit_status_changes(_t(spark, base).card_transactions)


def anomalous_activity(spark: SparkSession, base: str) -> DataFrame:
    return rules.anomalous_activity(_t(spark, base).card_transactions)


def apply_card_changes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.apply_card_changes(t.cards, t.card_changes)


def refresh_customer_state(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rules.customer_state(t.users, t.cards, t.vip_users)


# Bulk operations (the result of each; jobs also write the changed tables).

def emergency_block(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return operations.emergency_block(t.service_requests, t.cards).result


def apply_loans(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return operations.apply_loans(t.service_requests, t.cards).result


def transfer_to_heirs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return operations.transfer_to_heirs(t.service_requests, t.users, t.cards).result


def apply_cashback(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return operations.apply_cashback(t.cashback_requests, t.card_transactions, t.cards,
                                     t.logs).result


def cashback_campaign(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return operations.cashback_campaign(t.card_transactions, t.cards, t.logs, as_of).result


# Ordered settlement.

def settle_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return settlement.settle_transfers(t.operation_requests, t.cards, t.card_transactions).result


def verified_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return settlement.verified_transfers(t.operation_requests, t.cards,
                                         t.card_transactions).result


def settle_atm(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return settlement.settle_atm(t.operation_requests, t.cards, t.card_transactions).result


def settle_operation_requests(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return settlement.settle_operation_requests(t.operation_requests, t.cards,
                                                t.card_transactions).result


def settle_service_requests(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return services.settle_service_requests(t.service_requests, t.users, t.cards).result


def process_scheduled_payments(spark: SparkSession, base: str,
                               as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return settlement.process_scheduled_payments(t.scheduled_payments, t.cards,
                                                 t.card_transactions, as_of).result


def daily_close(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return settlement.daily_close(t.scheduled_payments, t.cards, t.card_transactions,
                                  as_of).result


# History.

def card_state_history(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return history.card_state_history(t.cards, t.card_changes)


def monthly_card_statements(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return history.monthly_card_statements(t.cards, t.card_transactions)


def restate_daily_reports(spark: SparkSession, base: str) -> DataFrame:
    return history.restate_daily_reports(_t(spark, base).card_transactions)


def round_trip_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return round_trips.round_trip_transfers(t.card_transactions, t.cards)


def tune_fraud_rules(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return tuning.tune_fraud_rules(t.card_transactions, t.fraud_detection)


# Synthetic data, sized by the given tables.

GENERATOR_SEED = 20260701


def generate_cards(spark: SparkSession, base: str, seed: int = GENERATOR_SEED,
                   as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return synthetic.generate_cards(_t(spark, base).users, seed, as_of)


def generate_scheduled_payments(spark: SparkSession, base: str, n_per_card: int = 1,
                                seed: int = GENERATOR_SEED, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return synthetic.generate_scheduled_payments(_t(spark, base).cards, n_per_card, seed, as_of)


def generate_bank_dataset(spark: SparkSession, base: str, seed: int = GENERATOR_SEED,
                          as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """A synthetic bank with as many customers as the given users table; returns the
    generated cards (the largest generated table) joined to their owners' names."""
    n = _t(spark, base).users.count()
    bank = synthetic.generate_bank(spark, n, seed, as_of)
    return bank["cards"].join(bank["users"].select(F.col("id").alias("user_id"), "name"),
                              "user_id")


# Approximate analytics and sampling.

def approx_daily_active_cards(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_active_cards(_t(spark, base).card_transactions)


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_amount_quantiles(_t(spark, base).card_transactions)


def approx_top_receivers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_receivers(_t(spark, base).card_transactions)


def audit_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                 seed: int = 7) -> DataFrame:
    return approx.audit_sample(_t(spark, base).card_transactions, fraction, seed)


# Streams: each runs over the feed files in ``base`` until they are consumed and
# returns the resulting table.

def stream_large_transactions(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_large_transactions(spark, base, _t(spark, base).cards)


def stream_velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_velocity_alerts(spark, base, _t(spark, base).cards)


def stream_anomalous_activity(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_anomalous_activity(spark, base)


def fraud_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    return streams.fraud_monitor_stream(spark, base, _t(spark, base).cards)


def stream_card_sessions(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_card_sessions(spark, base)


def stream_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_daily_summary(spark, base)


def stream_hourly_turnover(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_hourly_turnover(spark, base)


def stream_transaction_ingest(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_transaction_ingest(spark, base)


def stream_card_changes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return streams.stream_card_changes(spark, base, t.cards, t.users)


# Graph analytics.

def transfer_network_components(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return graph.transfer_network_components(t.card_transactions, t.cards)


def funds_trace_from_flagged(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return graph.funds_trace_from_flagged(t.card_transactions, t.fraud_detection)


def card_risk_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.card_risk_rank(_t(spark, base).card_transactions)


# Models.


# Storage.

def ingest_card_transactions(spark: SparkSession, base: str) -> DataFrame:
    valid, _ = ingest.ingest_card_transactions(
        ingest.read_feed_checked(spark, table_path(base, "card_transactions")))
    return valid


def publish_bank_snapshot(spark: SparkSession, base: str, version: str = "nightly",
                          root: str | None = None) -> DataFrame:
    """Publish the eight bank tables of ``base`` unchanged as a complete version under
    ``root`` (default: ``snapshots`` in the session's checkpoint folder)."""
    t = _t(spark, base)
    names = ["users", "cards", "card_transactions", "scheduled_payments", "fraud_detection",
             "blocked_users", "vip_users", "logs"]
    root = root or checkpoint_dir(spark).rstrip("/") + "/snapshots"
    return store.publish_snapshot(spark, {n: t.table(n) for n in names}, root, version)


def run_bank_day(spark: SparkSession, base: str, as_of: str = "2026-07-02 00:00:00", root: str | None = None) -> DataFrame:
    """Close the day under ``root`` (default: a new folder in the session's checkpoint folder)."""
    root = root or f"{checkpoint_dir(spark).rstrip('/')}/day-{uuid.uuid4().hex}"
    return day.run_bank_day(spark, base, root, as_of[:10], as_of)


def take_over_streams(spark: SparkSession, base: str, as_of: str = "2026-07-02 00:00:00") -> DataFrame:
    """Run the fraud monitor and the card change feed, and publish the bank with the alerts,
    logs, blocked cards, totals and VIP records that follow, under a new folder in the
    session's checkpoint folder. One row per table: table_name, row_count."""
    t = _t(spark, base)
    out, fraud, changes = (stream_root(spark, name) for name in ("bank", "monitor", "card_changes"))
    streams.fraud_monitor_stream(spark, base, t.cards, root=fraud)
    live.take_over(t, "fraud_monitor_stream", fraud, out, "1", as_of)
    streams.stream_card_changes(spark, base, t.cards, t.users, root=changes)
    return live.take_over(store.snapshot_tables(spark, out, "1"), "stream_card_changes", changes, out, "2", as_of)
