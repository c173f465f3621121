"""Column-level helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_phone(col: str | Column) -> Column:
    """National 998-prefixed digits of a raw phone number.

    Keep only ASCII digits; unless they start with 998, put 998 before the last nine
    digits (all of them when shorter); keep the first twelve characters. Null stays
    null, and an empty number becomes ``998``.
    """
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    last_nine = F.when(F.length(digits) > 9, F.substring(digits, -9, 9)).otherwise(digits)
    prefixed = F.when(digits.startswith("998"), digits).otherwise(
        F.concat(F.lit("998"), last_nine))
    return F.substring(prefixed, 1, 12)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``.

    Counts midnights crossed, so 23:59 to 00:01 on the next day is one day.
    """
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def percent_of(amount: str | Column, percent: str | Column | float | int) -> Column:
    """``amount * percent / 100`` truncated toward zero, computed in exact decimals."""
    pct = percent if isinstance(percent, Column) else (
        F.col(percent) if isinstance(percent, str) else F.lit(percent))
    exact = _c(amount).cast("decimal(20,0)") * pct.cast("decimal(6,2)") / F.lit(100)
    return exact.cast("long")


def luhn_valid(digits: str | Column) -> Column:
    """True when a digit string passes the Luhn check.

    From the right, every second digit is doubled (minus 9 above 9) and the total
    must be divisible by ten.
    """
    chars = F.reverse(F.split(_c(digits), ""))
    weighted = F.transform(
        chars,
        lambda ch, i: F.when(
            i % 2 == 1,
            F.when(ch.cast("int") * 2 > 9, ch.cast("int") * 2 - 9).otherwise(ch.cast("int") * 2),
        ).otherwise(ch.cast("int")))
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    return total % 10 == 0


def hash_unit(seed: int, *cols: str | Column, tag: str = "") -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed``, ``tag`` and ``cols``.

    Deterministic per row, so results do not depend on partitioning or order.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def hash_int(seed: int, low: int, high: int, *cols: str | Column, tag: str = "") -> Column:
    """A uniform integer in [low, high], deterministic per row like ``hash_unit``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_c(c) for c in cols])
    return F.lit(int(low)) + F.pmod(h, F.lit(int(high) - int(low) + 1))


def clock(as_of) -> Column:
    """A zone-less timestamp literal for a run's clock (string or datetime)."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(as_of, "strftime") else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def ntz_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the
    session time zone; used to order or range over event times numerically."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(col))


def strip_space(col: str | Column) -> Column:
    """The value without leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")
