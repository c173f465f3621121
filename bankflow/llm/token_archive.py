"""Archive of token ids: each document is its own zstandard frame, and one dictionary
trained on id arrays is shared by all, so that short documents stay small and any document
can be read alone.

A folder holds ``dictionary`` (shared), ``data/*.ids`` (frames) and ``index`` (a Parquet
table with a row per document: shard, place and size of its frame, number of ids, ids
before it in the shard). A data file starts with ``MAGIC``, the dictionary's SHA-256 and
the bytes per id (2 or 4, little-endian). Data files carry the name of the task attempt
that wrote them, and only those of successful attempts reach the index.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.store import file_system
from bankflow.llm.tokens import encoder, releasing
from bankflow.llm.words import by_size

MAGIC = b"TOKIDS01"
INDEX = "doc_id long, shard string, position long, bytes long, n_tokens long, before long"


def train_dictionary(docs: DataFrame, tokenizer: str, sample_rows: int = 1000,
                     sample_chars: int = 8000, size: int = 1 << 16) -> bytes:
    """Dictionary of at most ``size`` bytes, trained on about ``sample_rows`` rows picked by
    a hash of their id, with up to ``sample_chars`` characters of each. It affects the
    size of the archive only, never what is stored."""
    import zstandard

    every = max(1, docs.count() // sample_rows)
    rows = (docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & F.col("text").isNotNull())
            .select(F.substring("text", 1, sample_chars).alias("text")).limit(2 * sample_rows)
            .toPandas())
    enc = encoder(tokenizer)
    ids, bounds = enc.encode(pa.array(rows["text"], pa.string()))
    ids = ids.astype(_width(enc.vocabulary))
    samples = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: its own bytes serve as well
        return b"".join(samples)[:size]


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _codec(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_archive(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                  level: int = 3, specials: bool = False) -> None:
    """Encode ``text`` of every row and store it in ascending ``doc_id`` order (nulls
    first, equal ids by text), each followed by ``end_id``. Null texts count as empty;
    repeated rows are stored repeatedly; other columns are ignored. A special string in a text
    is ordinary text, or with ``specials`` gives its own id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    files, path = file_system(folder)
    files.create_dir(f"{path}/data", recursive=True)
    with files.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        enc = encoder(tokenizer)
        width = _width(max(enc.vocabulary, end_id + 1))
        pack = zstandard.ZstdCompressor(level=level, **_codec(dictionary)).compress
        name = f"{uuid.uuid4().hex}.ids"
        files, path = file_system(folder)
        before = 0
        with files.open_output_stream(f"{path}/data/{name}") as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([int(width[-1])]))
            place = len(MAGIC) + 33
            for batch in _chain(first, batches):
                for part in by_size(batch, "text", 1 << 22):
                    ids, rows = enc.encode(part.column("text"), end_id, specials)
                    ids = ids.astype(width)
                    frames = [pack(ids[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                    sizes = np.array([len(x) for x in frames], np.int64)
                    out.write(b"".join(frames))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array([name] * len(frames)),
                         pa.array(place + np.cumsum(sizes) - sizes), pa.array(sizes),
                         pa.array(np.diff(rows)), pa.array(before + rows[:-1])],
                        names=["doc_id", "shard", "position", "bytes", "n_tokens", "before"])
                    place += int(sizes.sum())
                    before += int(rows[-1])

    (docs.repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(releasing(shard, tokenizer), INDEX).write.parquet(f"{folder}/index"))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: the ids of all documents before each one. Only one row per
    shard is summed in order."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"),
                                        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    order = Window.orderBy("first", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("earlier"))
    return index.join(shards, "shard").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``index`` (all, or those chosen); ``ids``
    holds little-endian unsigned 32-bit integers. Fails if the dictionary is not the one
    that a data file was written with."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, path = file_system(folder)
        with files.open_input_stream(f"{path}/dictionary") as f:
            dictionary = f.read()
        unpack = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
        name, data, width = None, None, ""
        for batch in batches:
            rows = batch.to_pydict()
            out: list[bytes] = []
            done = size = 0
            for i, (shard, at, n) in enumerate(zip(rows["shard"], rows["position"], rows["bytes"])):
                if shard != name:
                    name, data = shard, files.open_input_file(f"{path}/data/{shard}")
                    head = data.read_at(len(MAGIC) + 33, 0)
                    if head[:-1] != MAGIC + hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{shard} was written with another dictionary")
                    width, held, first = f"<u{head[-1]}", b"", 0
                if not first <= at <= at + n <= first + len(held):
                    held, first = data.read_at(max(n, 1 << 20), at), at
                out.append(np.frombuffer(unpack(held[at - first:at - first + n]), width).astype("<u4").tobytes())
                size += len(out[-1])
                if size > 1 << 23 or i + 1 == batch.num_rows:
                    part = batch.slice(done, i + 1 - done)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("start"),
                                                      pa.array(out, pa.binary())], names=["doc_id", "start", "ids"])
                    out, done, size = [], i + 1, 0

    return (index.select("doc_id", "start", "shard", "position", "bytes")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
