"""Streaming forms of the bank's rules and summaries over the transaction feed and
the card change feed.

Each function starts a stream over the files of ``folder``, runs it until the
available input is consumed, and returns the current result table. The verdicts are
produced by the same batch rules as the nightly jobs (``bankflow.operators``), so a
stream and a batch over the same rows agree by construction; ``engine`` explains how
late rows, replays and restarts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.operators import reports, rules
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.session import written
from bankflow.sources.tables import SCHEMAS, current_transactions, first_versions
from bankflow.streaming.engine import (KeyedRecompute, read_feed, read_results,
                                       run_keyed_stream, stream_root)

ALERT_SCHEMA = "transaction_id long, user_id long, reason string, status string"
VELOCITY_SCHEMA = "transaction_id long, card_id long, user_id long, reason string, status string"
ANOMALY_SCHEMA = "transaction_id long, card_id long, amount long, prior_mean long"
MONITOR_SCHEMA = "transaction_id long, rule string, card_id long, user_id long"
SESSION_SCHEMA = ("card_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
                  "tx_count long, total_amount long")
HOURLY_SCHEMA = ("window_start timestamp_ntz, transaction_type string, tx_count long, "
                 "success_amount long, distinct_cards long")


def _run(spark, folder, name, job, schema, table="card_transactions", root=None,
         max_files=None, stop_after=None) -> DataFrame:
    root = root or stream_root(spark, name)
    source = read_feed(spark, folder, table, max_files_per_trigger=max_files)
    run_keyed_stream(spark, source, job, root, stop_after)
    return read_results(spark, root, job, schema)


def _by_card(compute, once=None) -> KeyedRecompute:
    return KeyedRecompute(["from_card_id"], lambda b: b.select("from_card_id"), compute, once=once)


def large_alerts_job(cards: DataFrame, policy: Policy = DEFAULT_POLICY) -> KeyedRecompute:
    def compute(rows):
        return (rules.flag_large_transactions(first_versions(rows), cards, policy)
                .withColumn("id", F.col("transaction_id")))
    return KeyedRecompute(["id"], lambda b: b.select("id"), compute, once=["transaction_id"])


def stream_large_transactions(spark: SparkSession, folder: str, cards: DataFrame,
                              policy: Policy = DEFAULT_POLICY, **run) -> DataFrame:
    """A pending 'large_amount' alert per transaction id, judged on its first row."""
    out = _run(spark, folder, "large", large_alerts_job(cards, policy), ALERT_SCHEMA, **run)
    return out.select("transaction_id", "user_id", "reason", "status")


def velocity_job(cards: DataFrame, policy: Policy = DEFAULT_POLICY) -> KeyedRecompute:
    return _by_card(lambda rows: rules.velocity_alerts(rows, cards, policy, versions=first_versions)
                    .withColumn("from_card_id", F.col("card_id")), ["transaction_id"])


def stream_velocity_alerts(spark: SparkSession, folder: str, cards: DataFrame,
                           policy: Policy = DEFAULT_POLICY, **run) -> DataFrame:
    """Velocity alerts by event time, late rows placed where they belong."""
    out = _run(spark, folder, "velocity", velocity_job(cards, policy), VELOCITY_SCHEMA, **run)
    return out.select("transaction_id", "card_id", "user_id", "reason", "status")


def anomaly_job(policy: Policy = DEFAULT_POLICY) -> KeyedRecompute:
    return _by_card(lambda rows: rules.anomalous_activity(rows, policy, versions=first_versions)
                    .withColumn("from_card_id", F.col("card_id")), ["transaction_id"])


def stream_anomalous_activity(spark: SparkSession, folder: str,
                              policy: Policy = DEFAULT_POLICY, **run) -> DataFrame:
    """Anomalous amounts against each card's previous ten, by event time."""
    out = _run(spark, folder, "anomaly", anomaly_job(policy), ANOMALY_SCHEMA, **run)
    return out.select("transaction_id", "card_id", "amount", "prior_mean")


def monitor_rules(first: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The three fraud rules over one row per transaction, as one alert feed."""
    owners = cards.select(F.col("id").alias("card_id"), "user_id")
    large = (rules.flag_large_transactions(first, cards, policy)
             .join(first.where(F.col("amount") >= policy.large_amount)
                   .select(F.col("id").alias("transaction_id"), F.col("from_card_id").alias("card_id")), "transaction_id")
             .select("transaction_id", F.lit("large_amount").alias("rule"), "card_id", "user_id"))
    velocity = rules.velocity_alerts(first, cards, policy, versions=None).select(
        "transaction_id", F.lit("velocity").alias("rule"), "card_id", "user_id")
    anomaly = (rules.anomalous_activity(first, policy, versions=None).join(owners, "card_id", "left")
               .select("transaction_id", F.lit("anomaly").alias("rule"), "card_id", "user_id"))
    return large.unionByName(velocity).unionByName(anomaly)


def monitor_job(cards: DataFrame, policy: Policy = DEFAULT_POLICY) -> KeyedRecompute:
    def compute(rows):
        first = first_versions(rows.select("id", "from_card_id", "amount", "created_at", "recorded_at"))
        return (monitor_rules(written(first, "monitored-transactions"), cards, policy)
                .withColumn("from_card_id", F.col("card_id")))
    return _by_card(compute, ["transaction_id", "rule"])


def fraud_monitor_stream(spark: SparkSession, folder: str, cards: DataFrame,
                         policy: Policy = DEFAULT_POLICY, **run) -> DataFrame:
    """Large-amount, velocity and anomaly alerts in one feed: (transaction_id, rule)."""
    out = _run(spark, folder, "monitor", monitor_job(cards, policy), MONITOR_SCHEMA, **run)
    return out.select("transaction_id", "rule", "card_id", "user_id")


def sessions_job(policy: Policy = DEFAULT_POLICY) -> KeyedRecompute:
    return _by_card(lambda rows: rules.card_sessions(rows, policy, versions=first_versions)
                    .withColumn("from_card_id", F.col("card_id")))


def stream_card_sessions(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
                         **run) -> DataFrame:
    """Each card's bursts of activity; late rows may merge sessions."""
    out = _run(spark, folder, "sessions", sessions_job(policy), SESSION_SCHEMA, **run)
    return out.select("card_id", "session_start", "session_end", "tx_count", "total_amount")


def _rows_of_touched_ids(key_col, key_expr):
    def select(seen, touched):
        ids = (seen.withColumn(key_col, key_expr).join(touched, [key_col], "left_semi")
               .select("id").distinct())
        return seen.join(ids, "id", "left_semi")
    return select


def daily_summary_job() -> KeyedRecompute:
    day = F.to_date("created_at")
    return KeyedRecompute(
        ["operation_date"], lambda b: b.select(day.alias("operation_date")),
        lambda rows: reports.daily_summary(current_transactions(rows)),
        _rows_of_touched_ids("operation_date", day))


def stream_daily_summary(spark: SparkSession, folder: str, **run) -> DataFrame:
    """Daily turnover kept current as rows arrive, each id by its latest version."""
    out = _run(spark, folder, "daily", daily_summary_job(),
               "operation_date date, total_transactions_count long, successful_volume long, "
               "flagged_count long, transfer_count long, withdrawal_count long, "
               "deposit_count long", **run)
    return out.select("operation_date", "total_transactions_count", "successful_volume",
                      "flagged_count", "transfer_count", "withdrawal_count", "deposit_count")


def hourly_turnover(first: DataFrame) -> DataFrame:
    """Per clock hour of created_at and type: count, successful amount, cards."""
    return (first.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz")
                          .alias("window_start"), "transaction_type")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("amount"))),
                            F.lit(0)).cast("long").alias("success_amount"),
                 F.countDistinct("from_card_id").alias("distinct_cards")))


def hourly_job() -> KeyedRecompute:
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz")
    return KeyedRecompute(
        ["window_start"], lambda b: b.select(hour.alias("window_start")),
        lambda rows: hourly_turnover(first_versions(rows)),
        _rows_of_touched_ids("window_start", hour))


def stream_hourly_turnover(spark: SparkSession, folder: str, **run) -> DataFrame:
    """Hourly tumbling windows of turnover per transaction type, by event time."""
    out = _run(spark, folder, "hourly", hourly_job(), HOURLY_SCHEMA, **run)
    return out.select("window_start", "transaction_type", "tx_count", "success_amount",
                      "distinct_cards")


def ingest_job() -> KeyedRecompute:
    return KeyedRecompute(["id"], lambda b: b.select("id"),
                          lambda rows: current_transactions(rows).withColumn(
                              "event_date", F.to_date("created_at")))


def stream_transaction_ingest(spark: SparkSession, folder: str, **run) -> DataFrame:
    """The current version of every transaction, with its event date."""
    schema = T.StructType(SCHEMAS["card_transactions"].fields
                          + [T.StructField("event_date", T.DateType(), True)])
    out = _run(spark, folder, "ingest", ingest_job(), schema, **run)
    return out.select("id", "from_card_id", "to_card_id", "amount", "status", "transaction_type",
                      "is_flagged", "created_at", "recorded_at", "event_date")


def card_changes_job() -> KeyedRecompute:
    def compute(rows):
        last = rules.latest_changes(rows)
        return last.select("card_id", "_c", "_first_at", F.col("_c.change_id").alias("change_id"))
    return KeyedRecompute(["card_id"], lambda b: b.select("card_id"), compute, once=["card_id", "change_id"])


def stream_card_changes(spark: SparkSession, folder: str, cards: DataFrame, users: DataFrame,
                        policy: Policy = DEFAULT_POLICY, **run) -> DataFrame:
    """Customer totals and VIP flags kept current from the card change feed.

    Per card, the latest change (by changed_at, change_id) decides; repeated
    deliveries count once. Output per customer: id, total_balance, is_vip.
    """
    schema = ("card_id long, _c struct<change_id:long, op:string, changed_at:timestamp_ntz, "
              "user_id:long, balance:long, is_blocked:boolean, card_type:string, "
              "limit_amount:long>, _first_at timestamp_ntz, change_id long")
    latest = _run(spark, folder, "card_changes", card_changes_job(), schema,
                  table="card_changes", **run)
    changes = latest.select("card_id", F.col("_c.*"), "_first_at").drop("_first_at")
    final = rules.apply_blocks(rules.apply_card_changes(cards, changes))
    sums = rules.card_sums(final)
    return (users.select("id", "is_vip").join(sums, "id", "left")
            .select("id", F.coalesce(F.col("_sum"), F.lit(0)).cast("long").alias("total_balance"),
                    (F.coalesce(F.col("is_vip"), F.lit(False))
                     | (F.coalesce(F.col("_sum"), F.lit(0)) >= policy.vip_balance)).alias("is_vip")))
