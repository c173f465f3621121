"""Toxic texts, told apart by how well two zstandard dictionaries compress their words.

One dictionary is made from words typical of texts labelled toxic, the other from words
typical of ordinary ones. A text is cut into windows of a few words. Where the first
dictionary saves clearly more of a window than the second, the window speaks for toxicity.
How much counts as clearly, and how likely such windows make a text toxic, is calibrated on
labelled texts that the dictionaries were not made from.

A byte saved on a five-letter word drowns in the noise of a compressor, so a word is
compressed as sixteen bytes: a code of its first five bytes, then one of its first eight.
Unknown words don't compress at all, and inflected forms of known ones by half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written
from bankflow.llm.words import by_size, mix, shingle_hashes, text_buffers

STEM = np.uint64((1 << 40) - 1)
# Letters keep their value, upper-case ASCII as lower; 0 separates words.
_LETTER = np.array([i + 32 if 65 <= i < 91 else i if 97 <= i < 123 or i >= 128 else 0 for i in range(256)], np.uint8)


@dataclass(frozen=True)
class Model:
    """``toxic`` and ``ordinary``: first eight bytes of the words in each dictionary, the most
    typical last. ``least``: bytes by which a window must shrink more with the first.
    ``weights``: of a constant and the two ``evidence`` values."""

    toxic: np.ndarray
    ordinary: np.ndarray
    least: int
    weights: np.ndarray


def word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First eight bytes of each word of all rows in turn, and the offsets of each row's words."""
    data, offsets = text_buffers(texts)
    letters = np.concatenate([_LETTER[data], np.zeros(8, np.uint8)])
    starts = letters[:-8] != 0
    before = starts[:-1].copy()
    starts[1:] &= ~before
    fresh = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[fresh] = letters[fresh] != 0
    at = np.flatnonzero(starts)
    rows = np.searchsorted(at, offsets)
    last = np.repeat(offsets[1:], np.diff(rows))
    words, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for k in range(8):
        byte = letters[at + k]
        inside &= (byte != 0) & (at + k < last)
        words |= np.where(inside, byte, 0).astype(np.uint64) << np.uint64(8 * k)
    return words, rows


def _coded(words: np.ndarray) -> np.ndarray:
    return np.stack([mix(words & STEM), mix(~words)], axis=1)


def _compressor(words: np.ndarray) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    if not len(words):
        return zstandard.ZstdCompressor(compression_params=settings)
    content = zstandard.ZstdCompressionDict(_coded(words).tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def window_gains(docs: DataFrame, toxic: np.ndarray, ordinary: np.ndarray, window: int = 8) -> DataFrame:
    """Add ``windows``, their number, and ``gains``: for 1, 2, ... 16 bytes, how many windows
    shrink by that much more with the toxic dictionary. Needs ``text``; other columns stay."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, other = _compressor(toxic), _compressor(ordinary)
        for batch in batches:
            for part in by_size(batch, "text"):
                words, rows = word_starts(part.column("text"))
                data = memoryview(_coded(words).tobytes())
                count = -(-np.diff(rows) // window)
                first = np.cumsum(count) - count
                start = np.repeat(rows[:-1], count) + window * (np.arange(count.sum()) - np.repeat(first, count))
                end = np.minimum(start + window, np.repeat(rows[1:], count))
                gain = np.array([len(other.compress(x)) - len(mine.compress(x))
                                 for x in (data[16 * a:16 * b] for a, b in zip(start.tolist(), end.tolist()))], np.int64)
                found = np.flatnonzero(gain > 0)
                row = np.repeat(np.arange(len(count)), count)[found]
                exact = np.zeros((len(count), 17), np.int64)
                np.add.at(exact, (row, np.minimum(gain[found], 16)), 1)
                gains = exact[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
                lists = pa.ListArray.from_arrays(pa.array((16 * np.arange(len(count) + 1)).astype(np.int32)), pa.array(gains.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(count), lists], names=[*kept, "windows", "gains"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, "text").mapInArrow(run, f"{schema}windows long, gains array<long>")


def without_copies(rows: DataFrame, sketches: int = 4) -> DataFrame:
    """Rows (``doc_id, text, toxic``) without near copies, which would make all words of one
    text look typical. Each sketch is the least hash of three words in a row; of the rows
    that agree in one of them, the one with the smallest id stays."""
    names = [f"s{k}" for k in range(sketches)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                words, offsets = word_starts(part.column("text"))
                hashes, offsets = shingle_hashes(mix(words), offsets, 3)
                some = np.diff(offsets) > 0
                part = part.filter(pa.array(some))
                least = [np.minimum.reduceat(mix(hashes ^ np.uint64(k)), offsets[:-1][some]).view(np.int64) if some.any()
                         else np.zeros(0, np.int64) for k in range(sketches)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, least)], names=["doc_id", *names])

    kept = rows.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in names))
    for name in names:
        kept = kept.groupBy(name).agg(F.min_by(F.struct("doc_id", *names), "doc_id").alias("row")).select("row.*")
    return rows.join(F.broadcast(written(kept.select("doc_id").distinct(), "distinct-samples")), "doc_id")


def typical_words(rows: DataFrame, least: float = 5.0, most: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Words of toxic and of ordinary texts (``text, toxic``) that stand in a larger share of
    those than of the others, by ``least`` standard errors; the ``most`` typical ones if
    there are more, which is what a dictionary holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                words, offsets = word_starts(part.column("text"))
                toxic = np.array(part.column("toxic").to_pylist(), np.int64)
                row = np.repeat(np.arange(len(toxic)), np.diff(offsets))
                order = np.lexsort((row, words))
                words, row = words[order], row[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
                found, place = np.unique(words[new], return_inverse=True)
                n = [np.bincount(place, toxic[row[new]] == side, len(found)).astype(np.int64) for side in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.view(np.int64), *n)], names=["word", "a", "b"])

    total = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(total) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    a, b = F.col("a") / total[1], F.col("b") / total[0]
    both = (F.col("a") + F.col("b")) / (total[0] + total[1])
    spread = F.sqrt(both * (1 - both) * (1 / total[1] + 1 / total[0]))
    counted = (rows.mapInArrow(run, "word long, a long, b long").groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
               .where(both < 1).select("word", ((a - b) / spread).alias("z")).where(F.abs("z") >= least))
    side = lambda order, where: np.array([r["word"] for r in counted.where(where).orderBy(order, "word").limit(most).collect()],
                                         np.int64).view(np.uint64)[::-1]
    return side(F.desc("z"), "z > 0"), side(F.asc("z"), "z < 0")


def evidence(hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Of each text: a constant, whether windows speak for toxicity, and how densely."""
    return np.stack([np.ones(len(hits)), np.minimum(hits, 1), np.log1p(100 * hits / (windows + 10))], axis=1)


def _fitted(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression with a slight pull towards zero, by Newton's method."""
    w = np.zeros(x.shape[1])
    pull = np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000) -> Model:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``: 1 or 0).

    Takes all labelled rows, or about ``sample_rows`` of them, picked by a hash, if there are
    more. Two thirds make the dictionaries and one third the calibration. Labels other than 0
    and 1 are left out. If one of the two is missing, no text gets evidence, and all get the
    share of toxic labels as their score.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    share = sample_rows / max(1, labels.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # At most about sample_rows rows of two numbers.
    rows = without_copies(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                          .join(F.broadcast(labels.where(place < share)), "doc_id"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    toxic, ordinary = typical_words(rows.where(part > 0).select("text", "toxic"))
    seen = window_gains(rows.where(part == 0).select("toxic", "text"), toxic, ordinary).toPandas()
    y, windows = seen["toxic"].to_numpy(float), seen["windows"].to_numpy(float)
    if not len(toxic) or len(np.unique(y)) < 2:
        known = rows.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
        rate = ((known["t"] or 0) + 0.5) / (known["n"] + 1)
        return Model(toxic[:0], ordinary[:0], 1, np.array([np.log(rate / (1 - rate)), 0, 0]))
    gains = np.stack(seen["gains"].to_numpy())
    apart = [(gains[y == 1, k] > 0).mean() - (gains[y == 0, k] > 0).mean() for k in range(16)]
    least = int(np.argmax(apart))
    return Model(toxic, ordinary, least + 1, _fitted(evidence(gains[:, least], windows), y))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted, toxic_windows, windows`` for each row of ``docs``.

    ``score`` is the probability that the text is toxic, ``predicted`` is 1 from one half on.
    Null texts and texts without words have no windows; they score as a text without evidence.
    """
    hits, windows = F.col("gains")[model.least - 1], F.col("windows")
    constant, any_hit, density = map(float, model.weights)
    logit = constant + any_hit * F.least(hits, F.lit(1)) + density * F.log1p(100 * hits / (windows + 10))
    return (window_gains(docs.select("doc_id", "text"), model.toxic, model.ordinary)
            .select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), hits.alias("toxic_windows"), "windows")
            .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_windows", "windows"))
