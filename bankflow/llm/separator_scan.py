"""Document lengths from flat token files that have no index.

A file is a run of little-endian token ids in which an end id closes each document. It is
read in blocks, by as many tasks as there are blocks; a document may cross any number of
them. Each block reports where documents end, and a prefix scan over the blocks of a file
numbers the documents and finds where each one began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.store import file_system, written


def document_lengths(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = 1 << 25) -> DataFrame:
    """``path, number, start, n_tokens, closed`` of every document in the files.

    ``files`` has a ``path`` column with full addresses; null paths are ignored and
    repeated ones read once. Ids have ``width`` bytes (2, 4 or 8). ``number`` and ``start``
    count from 0 within a file, ``n_tokens`` includes the end id. Ids after the last end id
    form a document that is not ``closed``; an empty file has none. Fails if a file's size
    is no multiple of ``width``.
    """
    block = block_bytes // width

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            found = []
            for path in paths:
                store, name = file_system(path)
                size = store.get_file_info(name).size
                if size is None or size % width:
                    raise ValueError(f"{path} is not a file of {width}-byte ids")
                found.append(size // width)
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(found, pa.int64())], names=["path", "ids"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(*(batch.column(c).to_pylist() for c in ("path", "block"))):
                store, name = file_system(path)
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(block * width, number * block * width), f"<u{width}")
                at = np.flatnonzero(ids == end_id) + number * block
                if len(at):
                    before = np.append(-1, at[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(at)), pa.array(np.full(len(at), number)), pa.array(np.arange(len(at))),
                         pa.array(at), pa.array(before)], names=["path", "block", "place", "end", "before"])

    files = written(files.select("path").where("path is not null").distinct()
                    .mapInArrow(sizes, "path string, ids long").where("ids > 0"), "token-files")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("ids") - 1) / block))).alias("block"))
    found = written(blocks.repartition("path", "block").mapInArrow(
        ends, "path string, block long, place long, end long, before long"), "document-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = (found.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
            .select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                    F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried")))
    start = F.greatest("before", "carried") + 1
    closed = found.join(scan, ["path", "block"]).select(
        "path", (F.col("documents") + F.col("place")).alias("number"), start.alias("start"),
        (F.col("end") + 1 - start).alias("n_tokens"), F.lit(True).alias("closed"))
    totals = found.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
    begun = F.coalesce(F.col("last") + 1, F.lit(0))
    rest = files.join(totals, "path", "left").where(F.col("ids") > begun).select(
        "path", F.coalesce("n", F.lit(0)).alias("number"), begun.alias("start"), (F.col("ids") - begun).alias("n_tokens"),
        F.lit(False).alias("closed"))
    return closed.unionByName(rest)
