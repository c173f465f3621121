"""Declared schemas of the bank tables and readers that enforce them.

Money is whole units in ``bigint``; times are zone-less ``timestamp_ntz``. Reading
with a declared schema (never inference) keeps the plan stable and lets Parquet
prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _B, _TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("id", _L), ("name", _S), ("phone_number", _S), ("email", _S),
                     ("created_at", _TS), ("last_active_at", _TS), ("status", _S),
                     ("is_vip", _B), ("total_balance", _L)),
    "cards": _schema(("id", _L), ("user_id", _L), ("card_number", _S), ("balance", _L),
                     ("is_blocked", _B), ("created_at", _TS), ("card_type", _S),
                     ("limit_amount", _L)),
    "card_transactions": _schema(("id", _L), ("from_card_id", _L), ("to_card_id", _L),
                                 ("amount", _L), ("status", _S), ("transaction_type", _S),
                                 ("is_flagged", _B), ("created_at", _TS),
                                 ("recorded_at", _TS)),
    "scheduled_payments": _schema(("id", _L), ("user_id", _L), ("card_id", _L),
                                  ("amount", _L), ("payment_date", _TS), ("status", _S),
                                  ("created_at", _TS)),
    "fraud_detection": _schema(("transaction_id", _L), ("user_id", _L), ("reason", _S),
                               ("status", _S), ("raised_at", _TS)),
    "blocked_users": _schema(("user_id", _L), ("reason", _S), ("blocked_at", _TS)),
    "vip_users": _schema(("user_id", _L), ("reason", _S), ("added_at", _TS)),
    "logs": _schema(("log_id", _L), ("transaction_id", _L), ("event_code", _S),
                    ("message", _S), ("created_at", _TS)),
    "operation_requests": _schema(("request_id", _L), ("requested_at", _TS),
                                  ("operation", _S), ("from_card_id", _L),
                                  ("to_card_id", _L), ("amount", _L),
                                  ("otp_code", T.IntegerType()),
                                  ("expected_otp", T.IntegerType())),
    "service_requests": _schema(("request_id", _L), ("requested_at", _TS),
                                ("request_type", _S), ("user_id", _L), ("card_id", _L),
                                ("amount", _L), ("reason", _S)),
    "cashback_requests": _schema(("request_id", _L), ("requested_at", _TS),
                                 ("transaction_id", _L),
                                 ("percent", T.DecimalType(4, 2))),
    "card_changes": _schema(("change_id", _L), ("card_id", _L), ("op", _S),
                            ("changed_at", _TS), ("user_id", _L), ("balance", _L),
                            ("is_blocked", _B), ("card_type", _S), ("limit_amount", _L)),
    "reports": _schema(("report_type", _S), ("total_amount", _L),
                       ("total_transactions", _L), ("flagged_transactions", _L),
                       ("created_at", _TS)),
    "postings": _schema(("request_id", _L), ("transaction_id", _L), ("card_id", _L), ("delta", _L), ("kind", _S)),
}

RESULT_TABLES = ["reports", "postings"]  # only jobs write these
TRANSACTION_COLUMNS = [f.name for f in SCHEMAS["card_transactions"].fields]
CARD_COLUMNS = [f.name for f in SCHEMAS["cards"].fields]
USER_COLUMNS = [f.name for f in SCHEMAS["users"].fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one bank table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class BankTables:
    """Lazy access to the bank tables: those stored under the folder ``base``, or those of a
    published version, whose ``parts`` name each table's folders and row counts. ``marks``
    says up to which time each rule has handled what arrived."""

    spark: SparkSession
    base: str
    parts: dict[str, list[dict]] | None = None
    marks: dict[str, str] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        """A table; one that does not exist yet is empty."""
        if self.parts is None and name not in RESULT_TABLES:
            return read_table(self.spark, self.base, name)
        paths = [part["path"] for part in (self.parts or {}).get(name, [])]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])

    def stored(self, name: str) -> list[dict]:
        """The folders and row counts of a table."""
        if self.parts is not None or name in RESULT_TABLES:
            return (self.parts or {}).get(name, [])
        return [{"path": table_path(self.base, name), "rows": self.table(name).count()}]


def code(col: str | Column) -> Column:
    """A code column compared without case or surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def _versions(transactions: DataFrame, pick, bound) -> DataFrame:
    """One row per id, chosen by ``recorded_at``. Columns of fixed width are chosen one by
    one, which Spark does by hashing; beside strings the whole row is chosen, which sorts."""
    others = [c for c in transactions.columns if c != "id"]
    fixed = all(isinstance(transactions.schema[c].dataType, (T.NumericType, T.DatetimeType, T.TimestampNTZType, T.BooleanType))
                for c in others)
    if fixed:
        chosen = [(bound(c) if c == "recorded_at" else pick(F.col(c), F.col("recorded_at"))).alias(c) for c in others]
        return transactions.groupBy("id").agg(*chosen)
    return (transactions.groupBy("id").agg(pick(F.struct(*others), F.col("recorded_at")).alias("_v"))
            .select("id", *[F.col(f"_v.{c}").alias(c) for c in others]))


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Current version of each transaction: its row with the latest ``recorded_at``.

    Rows equal in (id, recorded_at) are copies, so any of them may stand. An aggregation
    rather than a ranking window, so Spark combines repeats before the shuffle by id.
    """
    return _versions(transactions, F.max_by, F.max)


def first_versions(transactions: DataFrame) -> DataFrame:
    """Each transaction as first recorded: its row with the earliest ``recorded_at``."""
    return _versions(transactions, F.min_by, F.min)


# SQL form of ``current_transactions`` for reference queries: a CTE named current_tx.
CURRENT_TX_SQL = """current_tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) AS rn
        FROM card_transactions) WHERE rn = 1)"""
