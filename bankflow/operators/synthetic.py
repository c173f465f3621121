"""Synthetic bank data at any size: customers, their cards and scheduled payments.

Every value is drawn from a hash of (seed, row id, field), so the same parameters
give the same rows whatever the partitioning or the number of executors, and rows
are generated inside tasks from ``spark.range`` - nothing is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.functions import clean_phone, clock, hash_int, hash_unit

# Given names and family names used for synthetic customers (Uzbek names).
FIRST_NAMES = ["Aziz", "Bekzod", "Dilshod", "Elyor", "Farrux", "Jasur", "Javlon", "Sardor",
               "Sherzod", "Ulug'bek", "Otabek", "Rustam", "Akmal", "Botir", "Nodir", "Dilnoza",
               "Gulnora", "Madina", "Malika", "Nilufar", "Shahnoza", "Zarina", "Feruza",
               "Kamola", "Sevara", "Nargiza", "Munisa", "Lola", "Yulduz", "Dildora"]
LAST_NAMES = ["Karimov", "Rahimov", "Aliyev", "Tursunov", "Yusupov", "Ismoilov", "Nazarov",
              "Saidov", "Qodirov", "Ergashev", "Xolmatov", "Abdullayev", "Mirzayev", "Rasulov",
              "Sobirov", "Jo'rayev", "Usmonov", "Hamidov", "Sultonov", "Umarov"]
MOBILE_CODES = ["90", "91", "93", "94", "95", "97", "98", "99", "33", "88", "77", "50"]

USER_STATUSES = ["active", "blocked", "inactive"]
CARD_TYPES = ["debit", "credit", "savings"]
PAYMENT_STATUSES = ["pending", "completed"]

_DAY = 86_400


def _pick(values: list[str], seed: int, col: str, tag: str):
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (hash_int(seed, 0, len(values) - 1, col, tag=tag) + 1).cast("int"))


def _seconds_before(now, seconds):
    return now - F.make_interval(secs=seconds.cast("decimal(18,6)"))


def generate_users(spark: SparkSession, n: int, seed: int, as_of,
                   first_id: int = 1) -> DataFrame:
    """``n`` customers: unique e-mail, cleaned phone, registered between two years and
    31 days before ``as_of``, last active between registration and ``as_of``."""
    now = clock(as_of)
    base = spark.range(first_id, first_id + n).select(F.col("id"))
    first = _pick(FIRST_NAMES, seed, "id", "first")
    last = _pick(LAST_NAMES, seed, "id", "last")
    raw_phone = F.concat(F.lit("+998 ("), _pick(MOBILE_CODES, seed, "id", "code"), F.lit(") "),
                         F.lpad(hash_int(seed, 0, 9_999_999, "id", tag="phone").cast("string"), 7, "0"))
    reg_ago = hash_int(seed, 31 * _DAY, 730 * _DAY, "id", tag="reg")
    out = base.select(
        "id", F.concat_ws(" ", first, last).alias("name"),
        clean_phone(raw_phone).alias("phone_number"),
        F.concat(F.lower(first), F.lit("."), F.lower(F.regexp_replace(last, "'", "")),
                 F.col("id").cast("string"), F.lit("@example.test")).alias("email"),
        _seconds_before(now, reg_ago).alias("created_at"),
        reg_ago.alias("_reg_ago"),
        _pick(USER_STATUSES, seed, "id", "status").alias("status"))
    active_ago = (hash_unit(seed, "id", tag="active") * F.col("_reg_ago")).cast("long")
    return out.select("id", "name", "phone_number", "email", "created_at",
                      _seconds_before(now, active_ago).alias("last_active_at"), "status",
                      F.lit(False).alias("is_vip"), F.lit(0).cast("long").alias("total_balance"))


def generate_cards(users: DataFrame, seed: int, as_of) -> DataFrame:
    """One or two cards per customer: unique id and 16-digit number, balance uniform in
    [100,000, 500,000,000], type uniform, one in ten blocked, created in the year
    before ``as_of``, limit 150,000,000."""
    now = clock(as_of)
    per_user = users.select(F.col("id").alias("user_id")).withColumn(
        "_k", hash_int(seed, 1, 2, "user_id", tag="count"))
    cards = (per_user.select("user_id", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int")))
                             .alias("_j"))
             .withColumn("id", F.col("user_id") * 2 + F.col("_j") - 1))
    return cards.select(
        "id", "user_id",
        F.concat(F.lit("52"), F.lpad(F.col("id").cast("string"), 14, "0")).alias("card_number"),
        hash_int(seed, 100_000, 500_000_000, "id", tag="balance").alias("balance"),
        (hash_unit(seed, "id", tag="blocked") < 0.1).alias("is_blocked"),
        _seconds_before(now, hash_int(seed, 0, 365 * _DAY, "id", tag="created")).alias("created_at"),
        _pick(CARD_TYPES, seed, "id", "type").alias("card_type"),
        F.lit(150_000_000).cast("long").alias("limit_amount"))


def generate_scheduled_payments(cards: DataFrame, n_per_card: int, seed: int,
                                as_of) -> DataFrame:
    """Exactly ``n_per_card`` payments per card: amount uniform in [5,000, 500,000], due
    within ten days either side of ``as_of``, pending or completed, created one to five
    whole days before the due date."""
    now = clock(as_of)
    rows = (cards.select(F.col("id").alias("card_id"), "user_id")
            .select("card_id", "user_id",
                    F.explode(F.sequence(F.lit(1), F.lit(int(n_per_card)))).alias("_j"))
            .withColumn("id", F.col("card_id") * int(n_per_card) + F.col("_j") - 1))
    offset = hash_int(seed, -10 * _DAY, 10 * _DAY, "id", tag="due")
    due = now + F.make_interval(secs=offset.cast("decimal(18,6)"))
    return rows.select(
        "id", "user_id", "card_id",
        hash_int(seed, 5_000, 500_000, "id", tag="amount").alias("amount"),
        due.alias("payment_date"), _pick(PAYMENT_STATUSES, seed, "id", "status").alias("status"),
        (due - F.make_interval(days=hash_int(seed, 1, 5, "id", tag="lead").cast("int")))
        .alias("created_at"))


def generate_bank(spark: SparkSession, n_users: int, seed: int, as_of,
                  payments_per_card: int = 1) -> dict[str, DataFrame]:
    """A whole synthetic bank: users, cards and scheduled payments."""
    users = generate_users(spark, n_users, seed, as_of)
    cards = generate_cards(users, seed, as_of)
    payments = generate_scheduled_payments(cards, payments_per_card, seed, as_of)
    return {"users": users, "cards": cards, "scheduled_payments": payments}
