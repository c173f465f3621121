"""Ordered per-key neighbours without putting a whole key in one window partition.

Rules such as "the transaction two places before" or "the ten previous
transactions" are naturally a window partitioned by card. One card (the payroll
agent, the collection account) can hold a large share of all rows, and a window
partition is processed by one task. ``sequence_blocks`` splits every key into blocks
of at most ``block_rows`` consecutive rows and copies the last ``context`` rows of
each block into the next one, so a window over (key, block) with a frame reaching at
most ``context`` rows back gives exactly the same answer as a window over the whole
key, while no partition exceeds ``block_rows + context`` rows.

Only busy keys, which have more rows than a block, need this. They are few, at most one for
every ``block_rows`` rows. Every other key is one block, so its rows are shuffled only once.

Steps for busy keys (all DataFrame operations):
1. count rows per (key, minute) - partial aggregation absorbs hot keys;
2. running total of those counts per key gives each minute's starting position (one
   row per key and active minute, bounded by the history length);
3. position of a row = minute offset + its rank within (key, minute);
4. block = position div block_rows; the tail of each block is duplicated forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def busy_keys(rows: DataFrame, key: str, most: int) -> list:
    """The values of ``key`` that more than ``most`` rows have."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col(key).isNotNull() & (F.col("_n") > most)).select(key).collect()]


def sequence_blocks(df: DataFrame, key: str, order: list[str], context: int,
                    block_rows: int = 1 << 16, bucket: str | None = None, busy: list | None = None) -> DataFrame:
    """Return ``df`` with ``_block`` and ``_context`` (true for copied rows that only serve
    as history). Rows without a key or a time are left out.

    ``bucket`` is a column name (default: the minute of ``order[0]``) used to spread a
    key's ranking over several tasks; it must be monotone in ``order``. ``busy`` names the
    keys that may have more than ``block_rows`` rows; by default, they are counted in ``df``.
    """
    if context >= block_rows:
        raise ValueError("context must be smaller than block_rows")
    bcol = F.col(bucket) if bucket else F.date_trunc("minute", F.col(order[0]))
    busy = busy_keys(df, key, block_rows) if busy is None else busy
    df = df.where(F.col(key).isNotNull() & bcol.isNotNull())
    whole = (df.where(~F.col(key).isin(busy)) if busy else df).withColumns({"_block": F.lit(0).cast("long"), "_context": F.lit(False)})
    if not busy:
        return whole
    framed = df.where(F.col(key).isin(busy)).withColumn("_bucket", bcol)
    counts = framed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        key, "_bucket",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)) - 1
    seq = (framed.join(offsets, [key, "_bucket"])
           .withColumn("_seq", F.col("_offset") + rank)
           .drop("_offset", "_bucket"))
    own = seq.withColumn("_block", F.expr(f"_seq div {block_rows}")).withColumn(
        "_context", F.lit(False))
    if context <= 0:
        return whole.unionByName(own.drop("_seq"))
    carried = (own.where(F.expr(f"_seq % {block_rows} >= {block_rows - context}"))
               .withColumn("_block", F.col("_block") + 1)
               .withColumn("_context", F.lit(True)))
    return whole.unionByName(own.unionByName(carried).drop("_seq"))


def block_window(key: str, order: list[str]) -> Window:
    """The window spec to use over the output of ``sequence_blocks``."""
    return Window.partitionBy(key, "_block").orderBy(*order)


def bucketed_prefix(df: DataFrame, key: str, order: list[str], value: str,
                    bucket: str, busy: list | None = None) -> DataFrame:
    """Exclusive running sum of ``value`` per ``key`` in ``order``, and its running max.

    Adds ``_before`` (sum of ``value`` over the key's earlier rows) and
    ``_before_max`` (the largest ``_before`` of this row and all earlier rows). The
    windows run per (key, bucket) - ``bucket`` must be monotone in ``order`` - and
    per key over one row per bucket, so a hot key is spread over its buckets. If ``busy``
    names the keys with many rows, only those are spread, and the others shuffled once.
    """
    if busy is not None:
        before = Window.partitionBy(key).orderBy(*order)
        whole = df.where(F.col(key).isNotNull() & ~F.col(key).isin(busy)) if busy else df.where(F.col(key).isNotNull())
        whole = (whole.withColumn("_before", F.coalesce(F.sum(value).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("_before_max", F.max("_before").over(before.rowsBetween(Window.unboundedPreceding, 0))))
        return whole.unionByName(bucketed_prefix(df.where(F.col(key).isin(busy)), key, order, value, bucket)) if busy else whole
    local = Window.partitionBy(key, bucket).orderBy(*order)
    with_local = (df.withColumn("_lb", F.coalesce(
        F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_lm", F.max("_lb").over(local.rowsBetween(Window.unboundedPreceding, 0))))
    per_bucket = with_local.groupBy(key, bucket).agg(
        F.sum(value).alias("_bs"), F.max("_lb").alias("_bm"))
    across = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, bucket, F.coalesce(F.sum("_bs").over(across), F.lit(0)).alias("_off"),
        "_bm")
    offsets = offsets.withColumn(
        "_prev_max", F.max(F.col("_off") + F.col("_bm")).over(
            Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)))
    return (with_local.join(offsets.select(key, bucket, "_off", "_prev_max"), [key, bucket])
            .withColumn("_before", F.col("_off") + F.col("_lb"))
            .withColumn("_before_max", F.greatest(F.col("_prev_max"), F.col("_off") + F.col("_lm")))
            .drop("_lb", "_lm", "_off", "_prev_max"))


def numbered(df: DataFrame, name: str, start: int, order: list[str], bucket: Column) -> DataFrame:
    """Add ``name``: ``start`` + 1, 2, ... by (``bucket``, ``order``). Rows are ranked within
    their bucket, so buckets should be many and of similar size."""
    df = df.withColumn("_bucket", bucket)
    counts = df.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (df.join(counts, "_bucket").withColumn(name, (F.lit(int(start)) + F.col("_before") + rank).cast("long"))
            .drop("_bucket", "_before"))
