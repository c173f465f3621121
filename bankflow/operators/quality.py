"""Data-quality checks over the bank tables: feed profile, dangling references,
stale totals, VIP records, alert/flag reconciliation, shared e-mails, card numbers,
phone cleaning, free-text log parsing and client request retries.

Every check is a set-based DataFrame program: anti joins for references, grouped
counts for duplicates, a ranged window for retries. None collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import clean_phone, luhn_valid, ntz_micros, strip_space
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.sources.tables import CURRENT_TX_SQL, code, current_transactions


def normalize_phones(users: DataFrame, column: str = "phone_number") -> DataFrame:
    """Each customer's raw phone next to its 998-prefixed national digit form."""
    return users.select("id", F.col(column).alias("phone_number"),
                        clean_phone(column).alias("phone_clean"))


NORMALIZE_PHONES_SQL = """
WITH d AS (SELECT id, phone_number, regexp_replace(phone_number, '[^0-9]', '', 'g') AS g FROM users)
SELECT id, phone_number,
       substr(CASE WHEN starts_with(g, '998') THEN g
                   ELSE '998' || CASE WHEN length(g) > 9 THEN right(g, 9) ELSE g END END, 1, 12)
           AS phone_clean
FROM d
"""


def transaction_feed_quality(transactions: DataFrame) -> DataFrame:
    """Per date of ``created_at``: rows, exact repeats, extra versions, late arrivals
    and bad amounts in the raw feed.

    Three aggregations: copies per distinct row, then rows per (date, id), then the
    day; each level is smaller than the one before, and partial aggregation absorbs
    hot keys before every shuffle.
    """
    cols = transactions.columns
    late = F.col("recorded_at") > F.col("created_at") + F.expr("INTERVAL 5 MINUTES")
    copies = transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_id = (copies.groupBy(F.to_date("created_at").alias("event_date"), "id")
              .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                   F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late"),
                   F.sum(F.when(F.col("amount").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
                   F.sum(F.when(F.col("amount") <= 0, F.col("c")).otherwise(0)).alias("nonpos")))
    return (per_id.groupBy("event_date")
            .agg(F.sum("rows").cast("long").alias("feed_rows"),
                 (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
                 (F.sum("distinct_rows") - F.count(F.lit(1))).cast("long").alias("extra_versions"),
                 F.sum("late").cast("long").alias("late_rows"),
                 F.sum("nulls").cast("long").alias("null_amounts"),
                 F.sum("nonpos").cast("long").alias("nonpositive_amounts")))


TRANSACTION_FEED_QUALITY_SQL = """
WITH t AS (SELECT *, CAST(created_at AS DATE) AS d FROM card_transactions),
dist AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY d),
ids AS (SELECT d, count(DISTINCT id) AS n FROM t GROUP BY d)
SELECT t.d AS event_date, count(*) AS feed_rows,
       CAST(count(*) - any_value(dist.n) AS BIGINT) AS exact_repeats,
       CAST(any_value(dist.n) - any_value(ids.n) AS BIGINT) AS extra_versions,
       count(*) FILTER (WHERE recorded_at > created_at + INTERVAL 5 MINUTE) AS late_rows,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount <= 0) AS nonpositive_amounts
FROM t JOIN dist ON dist.d = t.d JOIN ids ON ids.d = t.d
GROUP BY t.d
"""

# (check name, source table, source column, target table, target column)
REFERENCE_CHECKS = [
    ("card_transactions.from_card_id", "card_transactions", "from_card_id", "cards", "id"),
    ("card_transactions.to_card_id", "card_transactions", "to_card_id", "cards", "id"),
    ("scheduled_payments.card_id", "scheduled_payments", "card_id", "cards", "id"),
    ("operation_requests.from_card_id", "operation_requests", "from_card_id", "cards", "id"),
    ("operation_requests.to_card_id", "operation_requests", "to_card_id", "cards", "id"),
    ("cards.user_id", "cards", "user_id", "users", "id"),
    ("scheduled_payments.user_id", "scheduled_payments", "user_id", "users", "id"),
    ("blocked_users.user_id", "blocked_users", "user_id", "users", "id"),
    ("vip_users.user_id", "vip_users", "user_id", "users", "id"),
    ("fraud_detection.transaction_id", "fraud_detection", "transaction_id",
     "card_transactions", "id"),
    ("logs.transaction_id", "logs", "transaction_id", "card_transactions", "id"),
    ("cashback_requests.transaction_id", "cashback_requests", "transaction_id",
     "card_transactions", "id"),
]


def referential_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference 'table.column': rows (repeats included) naming no existing row.

    Each source column is first counted per distinct value, then anti-joined with the
    distinct target keys, so the join moves one row per value, not per source row.
    """
    parts = []
    for name, src, col, tgt, key in REFERENCE_CHECKS:
        values = (tables[src].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        targets = tables[tgt].select(F.col(key).alias("_k")).distinct()
        missing = values.join(targets, "_k", "left_anti").agg(F.sum("_n").alias("_m"))
        parts.append(missing.select(F.lit(name).alias("check_name"),
                                    F.coalesce(F.col("_m"), F.lit(0)).cast("long")
                                    .alias("missing_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS missing_count FROM {src} s "
    f"WHERE s.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {tgt} x WHERE x.{key} = s.{col})"
    for name, src, col, tgt, key in REFERENCE_CHECKS)


def total_balance_drift(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Customers whose stored total differs from the sum of their cards."""
    sums = (cards.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"))
            .agg(F.sum("balance").alias("_s")))
    card_sum = F.coalesce(F.col("_s"), F.lit(0)).cast("long")
    return (users.select("id", F.col("total_balance").alias("stored_total"))
            .join(sums, "id", "left")
            .select("id", "stored_total", card_sum.alias("card_sum"))
            .where(~F.col("stored_total").eqNullSafe(F.col("card_sum")))
            .withColumn("difference", F.col("stored_total") - F.col("card_sum")))


TOTAL_BALANCE_DRIFT_SQL = """
SELECT u.id, u.total_balance AS stored_total, CAST(coalesce(c.s, 0) AS BIGINT) AS card_sum,
       u.total_balance - CAST(coalesce(c.s, 0) AS BIGINT) AS difference
FROM users u LEFT JOIN (SELECT user_id, sum(balance) AS s FROM cards GROUP BY user_id) c
  ON c.user_id = u.id
WHERE u.total_balance IS DISTINCT FROM CAST(coalesce(c.s, 0) AS BIGINT)
"""


def vip_flag_mismatch(users: DataFrame, vip_users: DataFrame) -> DataFrame:
    """Customers whose VIP flag and VIP records disagree, in either direction."""
    rows = vip_users.groupBy("user_id").agg(F.count(F.lit(1)).alias("vip_rows"))
    flags = users.select(F.col("id").alias("user_id"), "is_vip")
    both = flags.join(rows, "user_id", "full_outer")
    mismatch = ((F.col("is_vip") & F.col("vip_rows").isNull())
                | (F.col("vip_rows").isNotNull() & ~F.coalesce(F.col("is_vip"), F.lit(False))))
    return both.where(mismatch).select(
        "user_id", "is_vip", F.coalesce(F.col("vip_rows"), F.lit(0)).cast("long").alias("vip_rows"))


VIP_FLAG_MISMATCH_SQL = """
WITH v AS (SELECT user_id, count(*) AS n FROM vip_users GROUP BY user_id)
SELECT coalesce(u.id, v.user_id) AS user_id, u.is_vip, CAST(coalesce(v.n, 0) AS BIGINT) AS vip_rows
FROM users u FULL OUTER JOIN v ON v.user_id = u.id
WHERE (u.is_vip AND v.n IS NULL) OR (v.n IS NOT NULL AND NOT coalesce(u.is_vip, false))
"""


def alert_flag_mismatch(transactions: DataFrame, fraud_detection: DataFrame) -> DataFrame:
    """Flagged transactions without alerts, and alerts on unflagged or missing ones."""
    cur = current_transactions(transactions.select("id", "is_flagged", "recorded_at")).select(
        F.col("id").alias("transaction_id"), "is_flagged", F.lit(True).alias("_tx"))
    alerts = fraud_detection.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("alerts"))
    both = cur.join(alerts, "transaction_id", "full_outer")
    mismatch = (F.when(F.col("_tx").isNull(), "alert_orphan")
                .when(F.col("alerts").isNull() & F.col("is_flagged"), "flag_without_alert")
                .when(F.col("alerts").isNotNull() & ~F.coalesce(F.col("is_flagged"), F.lit(False)),
                      "alert_unflagged"))
    return (both.select("transaction_id", mismatch.alias("mismatch"),
                        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"))
            .where(F.col("mismatch").isNotNull()))


ALERT_FLAG_MISMATCH_SQL = f"""
WITH {CURRENT_TX_SQL},
a AS (SELECT transaction_id, count(*) AS n FROM fraud_detection GROUP BY transaction_id)
SELECT * FROM (
  SELECT coalesce(t.id, a.transaction_id) AS transaction_id,
         CASE WHEN t.id IS NULL THEN 'alert_orphan'
              WHEN a.n IS NULL AND t.is_flagged THEN 'flag_without_alert'
              WHEN a.n IS NOT NULL AND NOT coalesce(t.is_flagged, false) THEN 'alert_unflagged'
         END AS mismatch,
         CAST(coalesce(a.n, 0) AS BIGINT) AS alerts
  FROM current_tx t FULL OUTER JOIN a ON a.transaction_id = t.id)
WHERE mismatch IS NOT NULL
"""


def duplicate_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses held by several customers, ignoring case and padding."""
    key = F.lower(strip_space("email"))
    return (users.where(F.col("email").isNotNull()).groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("user_count"),
                 F.sort_array(F.collect_list("id")).alias("user_ids"))
            .where(F.col("user_count") >= 2))


DUPLICATE_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(*) AS user_count,
       list_sort(list(id)) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def card_number_check(cards: DataFrame) -> DataFrame:
    """Cards whose number is malformed, fails the Luhn check, or is shared."""
    digits = F.regexp_replace(F.col("card_number"), " ", "")
    numbered = cards.select("id", "card_number", digits.alias("digits"))
    shared = (numbered.groupBy("digits").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("digits", F.lit(True).alias("_dup")))
    problem = (F.when(~F.col("digits").rlike("^[0-9]{16}$") | F.col("digits").isNull(), "format")
               .when(~luhn_valid("digits"), "checksum")
               .when(F.col("_dup"), "duplicate"))
    return (numbered.join(shared, "digits", "left")
            .select("id", "card_number", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def parse_log_messages(logs: DataFrame) -> DataFrame:
    """Customer id and amount named in free-text log messages.

    The id is the digit run after the first word 'customer' (any case) and white
    space; the amount is the digit run after that id, a colon and optional space.
    """
    msg = strip_space("message")
    rest = F.regexp_extract(msg, r"(?is)^.*?customer(.*)$", 1)
    cid = F.regexp_extract(rest, r"^\s+([0-9]+)", 1)
    amt = F.regexp_extract(rest, r"^\s+[0-9]+:\s*([0-9]+)", 1)
    return logs.select("log_id", "event_code", _digits_to_long(cid).alias("customer_id"),
                       _digits_to_long(amt).alias("amount"))


def _digits_to_long(digits):
    """A digit run as bigint; null when empty or too long for 64 bits."""
    return F.when(digits != "", digits).try_cast("long")


def detect_request_retries(operation_requests: DataFrame,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Requests repeating an identical earlier request within a minute.

    A ranged window per identical request (operation, cards, amount) finds the
    earliest match in the trailing minute; the frame is bounded by time, and Spark
    spills window partitions that do not fit in memory.
    """
    keyed = operation_requests.select(
        "request_id", "requested_at", code("operation").alias("_op"), "from_card_id",
        "to_card_id", "amount", ntz_micros("requested_at").alias("_t"))
    span = policy.retry_window_seconds * 1_000_000
    win = (Window.partitionBy("_op", "from_card_id", "to_card_id", "amount")
           .orderBy("_t").rangeBetween(-span, 0))
    first = F.min(F.struct("_t", "request_id", "requested_at")).over(win)
    found = keyed.select("request_id", "requested_at", "_t", first.alias("_o"))
    return (found.where(F.col("_o.request_id") != F.col("request_id"))
            .select("request_id", F.col("_o.request_id").alias("original_request_id"),
                    F.expr("(_t - _o._t) div 1000000").alias("seconds_apart")))


CARD_NUMBER_CHECK_SQL = """
WITH n AS (SELECT id, card_number, replace(card_number, ' ', '') AS g FROM cards),
d AS (SELECT g FROM n GROUP BY g HAVING count(*) > 1),
j AS (
  SELECT n.id, n.card_number, n.g, d.g IS NOT NULL AS dup,
         regexp_full_match(coalesce(n.g, ''), '[0-9]{16}') AS ok_format
  FROM n LEFT JOIN d ON d.g = n.g)
SELECT id, card_number,
       CASE WHEN NOT ok_format THEN 'format'
            WHEN list_sum(list_transform(range(1, 17), lambda i:
                   CASE WHEN i % 2 = 0 THEN
                          CASE WHEN TRY_CAST(substr(g, 17 - i, 1) AS INTEGER) * 2 > 9
                               THEN TRY_CAST(substr(g, 17 - i, 1) AS INTEGER) * 2 - 9
                               ELSE TRY_CAST(substr(g, 17 - i, 1) AS INTEGER) * 2 END
                        ELSE TRY_CAST(substr(g, 17 - i, 1) AS INTEGER) END)) % 10 <> 0
                 THEN 'checksum'
            WHEN dup THEN 'duplicate' END AS problem
FROM j WHERE problem IS NOT NULL
"""

PARSE_LOG_MESSAGES_SQL = r"""
WITH m AS (SELECT log_id, event_code,
                  regexp_extract(regexp_replace(message, '^\s+|\s+$', '', 'g'),
                                 '(?is)^.*?customer(.*)$', 1) AS rest
           FROM logs)
SELECT log_id, event_code,
       TRY_CAST(nullif(regexp_extract(rest, '^\s+([0-9]+)', 1), '') AS BIGINT) AS customer_id,
       TRY_CAST(nullif(regexp_extract(rest, '^\s+[0-9]+:\s*([0-9]+)', 1), '') AS BIGINT) AS amount
FROM m
"""

DETECT_REQUEST_RETRIES_SQL = """
WITH r AS (SELECT request_id, requested_at, lower(trim(operation)) AS op, from_card_id,
                  to_card_id, amount FROM operation_requests),
m AS (SELECT b.request_id, a.request_id AS orig, a.requested_at AS orig_at, b.requested_at,
             row_number() OVER (PARTITION BY b.request_id
                                ORDER BY a.requested_at, a.request_id) AS rn
      FROM r a JOIN r b
        ON a.op IS NOT DISTINCT FROM b.op AND a.from_card_id IS NOT DISTINCT FROM b.from_card_id
       AND a.to_card_id IS NOT DISTINCT FROM b.to_card_id
       AND a.amount IS NOT DISTINCT FROM b.amount
       AND (a.requested_at < b.requested_at
            OR (a.requested_at = b.requested_at AND a.request_id < b.request_id))
       AND a.requested_at >= b.requested_at - INTERVAL 60 SECOND)
SELECT request_id, orig AS original_request_id,
       CAST((epoch_us(requested_at) - epoch_us(orig_at)) // 1000000 AS BIGINT) AS seconds_apart
FROM m WHERE rn = 1
"""
