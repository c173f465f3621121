import pytest

from bankflow.operators import activity, quality
from bankflow.plans import queries
from bankflow.plans.queries import SNAPSHOT_AS_OF
from oracle import assert_same, duck

CASES = [
    (queries.customer_360, activity.CUSTOMER_360_SQL,
     ["id", "total_cards", "card_balance", "sent_count", "sent_amount", "received_amount",
      "block_count", "alert_count"]),
    (queries.card_activity_summary, activity.CARD_ACTIVITY_SUMMARY_SQL,
     ["card_id", "sent_count", "sent_amount", "received_count", "received_amount", "first_at",
      "last_at"]),
    (queries.turnover_by_period, activity.TURNOVER_REPORT_SQL,
     ["report_type", "total_amount", "total_transactions", "flagged_transactions",
      "created_at"]),
    (queries.payment_collection_forecast, activity.PAYMENT_COLLECTION_FORECAST_SQL,
     ["due_date", "payments", "due_amount", "ready_count", "ready_amount",
      "low_balance_count"]),
    (queries.loan_exposure_by_user, activity.LOAN_EXPOSURE_BY_USER_SQL,
     ["user_id", "name", "open_count", "open_amount", "overdue_count", "overdue_amount"]),
    (queries.dormant_balances, activity.DORMANT_BALANCES_SQL,
     ["id", "name", "inactive_days", "card_balance", "total_balance"]),
    (queries.top_receivers, activity.TOP_RECEIVERS_SQL,
     ["rank", "card_id", "received_amount", "transfer_count"]),
    (queries.transfer_corridors, activity.TRANSFER_CORRIDORS_SQL,
     ["sender_user_id", "receiver_user_id", "transfer_count", "total_amount"]),
    (queries.rolling_7day_card_spend, activity.ROLLING_7DAY_CARD_SPEND_SQL,
     ["card_id", "day", "day_amount", "spend_7d", "tx_7d"]),
    (queries.user_daily_spend, activity.USER_DAILY_SPEND_SQL,
     ["user_id", "day", "tx_count", "amount", "cards_used"]),
    (queries.log_event_summary, activity.LOG_EVENT_SUMMARY_SQL,
     ["log_date", "event_code", "events", "with_transaction"]),
    (queries.active_cards, activity.ACTIVE_CARDS_SQL, ["id", "user_id"]),
    (queries.refresh_last_activity, activity.REFRESH_LAST_ACTIVITY_SQL,
     ["id", "last_active_at", "updated"]),
    (queries.normalize_phones, quality.NORMALIZE_PHONES_SQL,
     ["id", "phone_number", "phone_clean"]),
    (queries.transaction_feed_quality, quality.TRANSACTION_FEED_QUALITY_SQL,
     ["event_date", "feed_rows", "exact_repeats", "extra_versions", "late_rows",
      "null_amounts", "nonpositive_amounts"]),
    (queries.referential_integrity_check, quality.REFERENTIAL_INTEGRITY_CHECK_SQL,
     ["check_name", "missing_count"]),
    (queries.total_balance_drift, quality.TOTAL_BALANCE_DRIFT_SQL,
     ["id", "stored_total", "card_sum", "difference"]),
    (queries.vip_flag_mismatch, quality.VIP_FLAG_MISMATCH_SQL,
     ["user_id", "is_vip", "vip_rows"]),
    (queries.alert_flag_mismatch, quality.ALERT_FLAG_MISMATCH_SQL,
     ["transaction_id", "mismatch", "alerts"]),
    (queries.duplicate_emails, quality.DUPLICATE_EMAILS_SQL,
     ["email_key", "user_count", "user_ids"]),
    (queries.card_number_check, quality.CARD_NUMBER_CHECK_SQL,
     ["id", "card_number", "problem"]),
    (queries.parse_log_messages, quality.PARSE_LOG_MESSAGES_SQL,
     ["log_id", "event_code", "customer_id", "amount"]),
    (queries.detect_request_retries, quality.DETECT_REQUEST_RETRIES_SQL,
     ["request_id", "original_request_id", "seconds_apart"]),
]


@pytest.mark.parametrize("run,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql, columns):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), duck(base), sql.replace("{as_of}", SNAPSHOT_AS_OF), columns)


def test_phone_examples(spark):
    rows = [(1, "+998 (90) 123-45-67"), (2, "8 90 123 45 67"), (3, "99 812 34 56"), (4, ""),
            (5, None)]
    users = spark.createDataFrame(rows, "id long, phone_number string")
    got = {r.id: r.phone_clean for r in quality.normalize_phones(users).collect()}
    assert got == {1: "998901234567", 2: "998901234567", 3: "998123456", 4: "998", 5: None}


def test_generate_report_unknown_type_gives_no_row(spark, sf_small):
    assert queries.generate_report(spark, sf_small, "yearly").count() == 0
    row = queries.generate_report(spark, sf_small, "daily", "2030-01-01 00:00:00").collect()[0]
    assert (row.total_amount, row.total_transactions, row.flagged_transactions) == (0, 0, None)


def test_log_parse_examples(spark):
    # Made-up log lines for the test.
    rows = [(1, "Loan issued to customer 42: 1005"), (2, "  CUSTOMER\t7 : 3"),
            (3, "customers 9: 1"), (4, "no id here"), (5, "Card blocked. Customer 12")]
    logs = spark.createDataFrame(rows, "log_id long, message string").withColumn(
        "event_code", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    got = {r.log_id: (r.customer_id, r.amount) for r in quality.parse_log_messages(logs).collect()}
    assert got == {1: (42, 1005), 2: (7, None), 3: (None, None), 4: (None, None), 5: (12, None)}
