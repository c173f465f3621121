"""Shared storage for files and intermediate tables that all executors must see."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from bankflow.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back: it is computed once, and a lost
    executor costs no earlier work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str):
    """Arrow's file system for a folder's address, and the folder's path in it."""
    from pyarrow.fs import FileSystem

    folder = re.sub(r"^file:/+", "file:///", folder)
    return FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
