"""Versioned table snapshots that readers see whole or not at all.

Plain Parquet folders have no transactions, so a snapshot is published as:

    <root>/version=<v>/attempt=<id>/<table>/       one folder per table
    <root>/version=<v>/_complete-<id>.json         written last, names the folders of each table

A reader lists only versions that have a completion marker and, per version, reads
the attempt of its newest marker. A crashed or concurrent attempt leaves a folder
without a marker, which no reader sees; rerunning a version writes a new attempt, so
files of two attempts are never mixed and nothing has to be deleted.

A table may consist of several folders. A version names those of earlier versions for rows
that stand, so that only new tables and new rows are written. A folder can be let expire
once no version that is still needed names it.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.sources.tables import SCHEMAS, BankTables


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str,
                     partition_by: dict[str, list[str]] | None = None, kept: dict[str, list[dict]] | None = None,
                     marks: dict[str, str] | None = None) -> DataFrame:
    """Write every table under a new attempt of ``version``, then mark it complete.

    ``kept`` names folders written before (``path, rows``) by table; a table's new rows are
    added to them. ``marks`` is stored with the version. Returns one row per table:
    table_name, row_count (rows of its folders, as read back when written).
    """
    attempt = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/version={version}"
    parts = {name: list(folders) for name, folders in (kept or {}).items()}
    for name, df in tables.items():
        path = f"{folder}/attempt={attempt}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        parts.setdefault(name, []).append({"path": path, "rows": spark.read.parquet(path).count()})
    _write_text(spark, f"{folder}/_complete-{attempt}.json",
                json.dumps({"version": version, "attempt": attempt, "tables": parts, "marks": marks or {}}))
    counts = sorted((name, sum(part["rows"] for part in folders)) for name, folders in parts.items())
    return spark.createDataFrame(counts, "table_name string, row_count long")


def complete_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Map of each complete version to the folder of its newest complete attempt."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[str, tuple[str, str]] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        version = name[len("version="):]
        for marker in fs.listStatus(status.getPath()):
            mname = marker.getPath().getName()
            if mname.startswith("_complete-") and mname.endswith(".json"):
                attempt = mname[len("_complete-"):-len(".json")]
                if version not in found or attempt > found[version][0]:
                    found[version] = (attempt, f"{root.rstrip('/')}/{name}/attempt={attempt}")
    return {v: folder for v, (_, folder) in found.items()}


def read_snapshot(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    """One table of a complete version; fails if the version is not complete."""
    paths = [part["path"] for part in snapshot_manifest(spark, root, version)["tables"][table]]
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(*paths)


def snapshot_tables(spark: SparkSession, root: str, version: str) -> BankTables:
    """The bank tables of a complete version."""
    manifest = snapshot_manifest(spark, root, version)
    return BankTables(spark, root, manifest["tables"], manifest["marks"])


def snapshot_manifest(spark: SparkSession, root: str, version: str) -> dict:
    """The completion marker of a version's newest complete attempt."""
    versions = complete_versions(spark, root)
    if version not in versions:
        raise FileNotFoundError(f"no complete version {version!r} under {root}")
    folder = versions[version]
    attempt = folder.rsplit("attempt=", 1)[1]
    return json.loads(_read_text(spark, f"{folder.rsplit('/', 1)[0]}/_complete-{attempt}.json"))


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("created_at"))
