"""A restartable, exactly-once pattern for streaming rules that must see late rows.

The bank's ordered rules (velocity, anomaly, sessions) and its summaries must give,
after the whole stream, exactly what the batch rule gives on the same rows - late
rows included, none dropped. A watermark would bound state but drop rows later
than it, so these streams keep their history in a durable table instead of the
state store, and re-judge only what a micro-batch can have changed:

* every micro-batch is appended to ``<root>/seen/batch_id=N`` (overwritten when a
  batch is replayed after a restart, so a replay never doubles rows);
* the keys the batch touches (cards, days, hours, ids) are computed, and the
  batch rule is re-run over the stored rows of just those keys;
* the new verdicts for those keys go to ``<root>/results/batch_id=N`` together
  with the list of keys in ``<root>/keys/batch_id=N``; a key's current verdicts are
  the ones of the latest batch that touched it;
* verdicts that no earlier batch gave also go to ``<root>/new/batch_id=N``, each exactly
  once: what consumers who act on a verdict read (``new_results``).

The source offsets live in the Structured Streaming checkpoint, so a stop and a
restart resume after the last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.session import checkpoint_dir
from bankflow.sources.tables import SCHEMAS


def stream_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def read_feed(spark: SparkSession, folder: str, table: str = "card_transactions",
              files: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with its declared schema: everything in ``folder`` named
    ``<table>*.parquet``, be it single files or folders of part files. Fails if there is
    nothing of that name, rather than waiting for a feed that lies elsewhere."""
    path = f"{folder.rstrip('/')}/{files or f'{table}*.parquet'}"
    spark.read.schema(SCHEMAS[table]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class KeyedRecompute:
    """A stream whose verdicts are recomputed per touched key.

    ``keys(batch)`` returns the touched keys (columns ``key_cols``); ``compute(rows)``
    runs the batch rule over the stored rows of those keys and returns verdict rows
    carrying ``key_cols``; ``select_rows(seen, keys)`` picks the stored rows a key's
    verdicts depend on (by default a semi join on ``key_cols``). ``once`` names the columns
    that tell a verdict from those given before; without it, no new verdicts are recorded.
    """

    key_cols: list[str]
    keys: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    select_rows: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    once: list[str] | None = None


def run_keyed_stream(spark: SparkSession, source: DataFrame, job: KeyedRecompute, root: str,
                     stop_after_batches: int | None = None) -> None:
    """Run ``job`` over ``source`` until the available input is consumed (or, for
    tests of restarts, until ``stop_after_batches`` micro-batches have committed)."""
    seen_path, res_path, keys_path = f"{root}/seen", f"{root}/results", f"{root}/keys"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        seen = (spark.read.parquet(seen_path)
                .where(F.col("batch_id") <= batch_id).drop("batch_id"))
        touched = job.keys(batch).distinct()
        touched.write.mode("overwrite").parquet(f"{keys_path}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{keys_path}/batch_id={batch_id}")
        if job.select_rows:
            rows = job.select_rows(seen, touched)
        elif batch_id:
            rows = seen.join(touched, job.key_cols, "left_semi")
        else:  # the first batch touches the keys of all rows
            rows = seen.dropna(subset=job.key_cols)
        job.compute(rows).write.mode("overwrite").parquet(f"{res_path}/batch_id={batch_id}")
        if job.once:
            news = spark.read.parquet(f"{res_path}/batch_id={batch_id}")
            if batch_id:  # a replay compares with the same earlier batches as the first attempt
                news = news.join(_batches(spark, f"{root}/new", news.schema, -1, batch_id - 1), job.once, "left_anti")
            news.write.mode("overwrite").parquet(f"{root}/new/batch_id={batch_id}")

    writer = (source.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
            if not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


def read_results(spark: SparkSession, root: str, job: KeyedRecompute,
                 schema) -> DataFrame:
    """Current verdicts: for each key, the rows of the latest batch that touched it."""
    keys_path, res_path = f"{root}/keys", f"{root}/results"
    if not _exists(spark, keys_path):
        return spark.createDataFrame([], schema)
    keys = spark.read.parquet(keys_path)
    newest = keys.agg(F.max("batch_id")).first()[0]
    res = spark.read.parquet(res_path).dropna(subset=job.key_cols)
    current = res.where(F.col("batch_id") == newest)  # no later batch can have touched these
    if res.where(F.col("batch_id") < newest).isEmpty():
        return current.drop("batch_id")
    last = keys.groupBy(*job.key_cols).agg(F.max("batch_id").alias("batch_id"))
    older = res.where(F.col("batch_id") < newest).join(last, job.key_cols + ["batch_id"], "left_semi")
    return current.unionByName(older).drop("batch_id")


def _batches(spark: SparkSession, path: str, schema: T.StructType, after: int, last: int) -> DataFrame:
    rows = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(path)
    return rows.where((F.col("batch_id") > after) & (F.col("batch_id") <= last)).drop("batch_id")


def last_committed(spark: SparkSession, root: str) -> int:
    """The last micro-batch whose output is complete; -1 if there is none."""
    commits = f"{root}/checkpoint/commits"
    if not _exists(spark, commits):
        return -1
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max((int(f.getPath().getName()) for f in files if f.getPath().getName().isdigit()), default=-1)


def new_results(spark: SparkSession, root: str, after: int, last: int) -> DataFrame:
    """Verdicts first given by the micro-batches after ``after`` up to ``last``."""
    schema = spark.read.parquet(f"{root}/new/batch_id={last}").schema
    return _batches(spark, f"{root}/new", schema, after, last)


def seen_rows(spark: SparkSession, root: str, table: str, last: int) -> DataFrame:
    """All rows that the stream had read by the end of a micro-batch."""
    return _batches(spark, f"{root}/seen", SCHEMAS[table], -1, last)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

