"""Search for benchmark items inside training documents.

Windows of each item's size, from every word on, get a 64-bit SimHash of their word pairs,
but for those with too few of the items' shingles to match any. Fingerprints within a
Hamming radius of an item's are found through blocks of 16 bits: of four blocks, one must
differ by a quarter of the radius at most, so a table of those values misses none. The
windows found are then compared exactly, by the weighted similarity of their five-word
shingles. Case and ASCII punctuation don't count.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written
from bankflow.llm.words import byte_table, by_size, shingle_hashes, word_hashes

PLAIN = byte_table(drop=string.punctuation.encode())
HITS = "doc_id long, item_id long, start long, words long, similarity double"
_NEAR = [np.bitwise_count(np.arange(1 << 16, dtype=np.uint16)) <= r for r in range(17)]


@dataclass
class Window:
    """Items of one size, and what is looked up for them."""

    words: int
    needed: int  # shingles that a window shares with a similar item at least
    items: list[int] = field(default_factory=list)
    marks: np.ndarray | None = None
    near: np.ndarray | None = None


def _votes(pairs: np.ndarray) -> np.ndarray:
    """One row of 64 votes, +1 or -1, for each hash."""
    return np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list[int], texts: list[str | None], radius: int, size: int, percent: int):
        words, rows = word_hashes(pa.array(texts, pa.string()), PLAIN)
        self.ids, self.size, self.radius = ids, size, radius
        self.words = np.diff(rows)
        shingles, bounds = shingle_hashes(words, rows, size)
        self.shingles = [Counter(shingles[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
        self.known = np.unique(shingles)
        self.windows: list[Window] = []
        marks = np.zeros(len(ids), np.uint64)
        for k in np.argsort(self.words, kind="stable"):
            if self.words[k] < 2:
                continue
            pairs = shingle_hashes(words[rows[k]:rows[k + 1]], np.array([0, self.words[k]]), 2)[0]
            marks[k] = _fingerprints(_votes(pairs).sum(axis=0, dtype=np.int64, keepdims=True))[0]
            if not self.windows or self.words[k] > self.windows[-1].words:
                n = int(self.words[k])  # an item shorter than a shingle has one of its own kind
                self.windows.append(Window(n, max(0, -(-percent * (n - size + 1) // 100))))
            self.windows[-1].items.append(int(k))
        for w in self.windows:
            w.marks = marks[w.items]
            values = np.arange(1 << 16, dtype=np.uint16)
            blocks = w.marks.view(np.uint16).reshape(-1, 4)
            w.near = np.array([np.any([_NEAR[radius // 4][values ^ v] for v in blocks[:, b]], axis=0) for b in range(4)])

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """Shared weight over joint weight, where a shingle weighs as often as it occurs."""
        mine, other = Counter(shingles.tolist()), self.shingles[item]
        shared = sum((mine & other).values())
        return shared / (mine.total() + other.total() - shared)


def _running_votes(pairs: np.ndarray, kind: type) -> np.ndarray:
    """Votes of all pairs before each one. Sums of windows hold even if these wrap around."""
    sums = np.zeros((64, len(pairs) + 1), kind)
    for k in range(64):  # in the order of _votes: bytes in turn, the highest bit first
        bit = (pairs >> np.uint64(8 * (k // 8) + 7 - k % 8)).astype(np.int8) & np.int8(1)
        np.cumsum(2 * bit - np.int8(1), dtype=kind, out=sums[k, 1:])
    return np.ascontiguousarray(sums.T)


def _promising(items: Items, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[Window, np.ndarray, np.ndarray]]:
    """For each size, starts and ends of the windows that hold enough shingles of benchmark
    items to match one. Near the end of a row, a window is what is left of it."""
    seen = np.isin(shingle_hashes(words, np.array([0, len(words)]), items.size)[0], items.known)
    seen = np.concatenate([[0], np.cumsum(seen, dtype=np.int32)])
    seen = np.pad(seen, (0, len(words) + items.windows[-1].words), mode="edge")
    last = np.repeat(rows[1:], np.diff(rows))
    for w in items.windows:
        reach = max(w.words - items.size + 1, 0)
        starts = np.flatnonzero(seen[reach:reach + len(words)] - seen[:len(words)] >= w.needed)
        ends = np.minimum(starts + w.words, last[starts])
        enough = seen[np.maximum(ends - items.size + 1, starts)] - seen[starts] >= w.needed
        enough &= ends - starts > 1
        yield w, starts[enough], ends[enough]


def _candidates(items: Items, words: np.ndarray, rows: np.ndarray, chunk: int = 1 << 14) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, item) for the promising windows within the radius."""
    spans = list(_promising(items, words, rows))
    edges = np.zeros(len(words) + 1, np.int64)
    for _, starts, ends in spans:
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends - 1, -1)
    covered = np.cumsum(edges)[:len(words) - 1] > 0  # word pairs that lie in some window
    place = np.concatenate([[0], np.cumsum(covered)])
    pairs = shingle_hashes(words, np.array([0, len(words)]), 2)[0][:len(covered)][covered]
    sums = _running_votes(pairs, np.int8 if items.windows[-1].words <= 127 else np.int32)
    for w, all_starts, all_ends in spans:
        for a in range(0, len(all_starts), chunk):
            starts, ends = all_starts[a:a + chunk], all_ends[a:a + chunk]
            marks = _fingerprints(sums[place[ends - 1]] - sums[place[starts]])
            blocks = marks.view(np.uint16).reshape(-1, 4)
            hit = np.flatnonzero(np.any([w.near[b][blocks[:, b]] for b in range(4)], axis=0))
            for mark, item in zip(w.marks, w.items) if len(hit) else ():
                for k in hit[np.bitwise_count(marks[hit] ^ mark) <= items.radius]:
                    yield int(starts[k]), int(ends[k]), item


def find_items(docs: DataFrame, benchmark: DataFrame, percent: int = 75, size: int = 5, radius: int = 20,
               block_items: int = 20_000) -> DataFrame:
    """``doc_id, item_id, start, words, similarity``: the best window of each document for
    each item of ``item_id, text`` that is at least ``percent`` similar; ``start`` counts
    words. An item at the very threshold is expected to differ by 11 bits from its window; few
    such cases lie beyond the ``radius``.

    Items are searched in blocks of about ``block_items``, each in one pass over the
    documents, so memory doesn't grow with the benchmark. Null items and ones of fewer than
    two words match nothing, null and empty texts hold nothing, repeated rows are searched repeatedly.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = max(1, -(-items.count() // block_items))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        hits = _search(docs, [r.item_id for r in rows], [r.text for r in rows], percent, size, radius)
        found = hits if found is None else found.unionByName(hits)
    return found


def _search(docs, ids, texts, percent, size, radius) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, texts, radius, size, percent)
        for batch in batches if items.windows else ():
            for part in by_size(batch, "text", 1 << 20):
                words, rows = word_hashes(part.column("text"), PLAIN)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for start, end, item in _candidates(items, words, rows) if len(words) else ():
                    own = shingle_hashes(words[start:end], np.array([0, end - start]), size)[0]
                    alike = items.similarity(own, item)
                    row = int(np.searchsorted(rows, start, "right")) - 1
                    if 100 * alike >= percent and alike > best.get((row, item), (0,))[0]:
                        best[row, item] = alike, start - int(rows[row]), end - start
                if best:
                    at = pa.array([row for row, _ in best])
                    alike, start, length = zip(*best.values())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(at), pa.array([ids[i] for _, i in best], pa.int64()), pa.array(start, pa.int64()),
                         pa.array(length, pa.int64()), pa.array(alike, pa.float64())], names=[c.split()[0] for c in HITS.split(", ")])

    return docs.mapInArrow(run, HITS)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay. Rows without an id stay
    too, as nothing could name them."""
    out = written(find_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(out, "doc_id", "left_anti").select(docs.columns)
