"""Hard negatives for training embeddings: rows of another label that score nearly as high
for an anchor as a row of its own.

Scores are exact integer inner products. Several rows are scored by one multiplication: the
components of rows j = 0, 1, ... are packed into one wide number as the sum of
``x_j * 2**(j * width)``. An anchor's product with it holds the rows' scores in separate
fields, which are then read off. Vectors are handled in blocks, as matrix products; no
pair of rows is ever a table row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.store import written

EXACT_BITS = 53  # of integers in a double, whose matrix products are the fastest


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, x``: rows with a label and finite components, as whole numbers
    ``floor(scale * component)``. Rows with a null anywhere are left out."""
    values = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("x")))


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each row (both arrays of int64, one vector a row)."""
    length = lambda m: float(np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)))
    width = int(np.ceil(np.log2(length(anchors) * length(rows) * 1.001 + 1))) + 2  # no score needs more, with its sign
    fields = EXACT_BITS // width
    if not fields:
        return anchors @ rows.T  # exact for all scores of 64 bits, but slow
    count = -(-len(rows) // fields)
    padded = np.zeros((fields * count, rows.shape[1]))
    padded[:len(rows)] = rows
    shifts = 2.0 ** (width * np.arange(fields))
    wide = np.tensordot(shifts, padded.reshape(fields, count, -1), 1)
    left = (anchors.astype(float) @ wide.T).astype(np.int64)
    # A bias makes all fields positive, so that none borrows from the next.
    half = 1 << (width - 1)
    left += sum(half << (width * j) for j in range(fields))
    scores = [((left >> (width * j)) & ((1 << width) - 1)) - half for j in range(fields)]
    return np.concatenate(scores, axis=1)[:, :len(rows)]


def _blocks(rows: DataFrame, columns: dict[str, int], size: int) -> DataFrame:
    """Rows in blocks of at most ``size``: per column one binary value of int64. ``columns``
    gives lengths; 0 stands for the longest list of the block, shorter ones get zeros."""
    names = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[dict]) -> pa.RecordBatch:
            out = []
            for name in names:
                values = [r[name] for r in held]
                if isinstance(values[0], list):
                    flat = np.zeros((len(values), columns[name] or max(map(len, values))), np.int64)
                    for k, v in enumerate(values):
                        flat[k, :len(v)] = v
                else:
                    flat = np.array(values, np.int64)
                out.append(pa.array([flat.tobytes()], pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array([len(held)]), *out], names=["rows", *names])

        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= size:
                yield block(held[:size])
                held = held[size:]
        if held:
            yield block(held)

    return rows.select(*names).mapInArrow(run, "rows long, " + ", ".join(f"{c} binary" for c in names))


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of each anchor's ``k`` highest allowed scores, and of all that tie
    with the last of them."""
    low = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, low)
    if masked.shape[1] > k:
        least = np.partition(masked, masked.shape[1] - k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _scored(anchors: DataFrame, rows: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """Each anchor block against each block of rows: per anchor and block, the ``k`` best
    rows of the same label, or per anchor and positive the ``k`` best others in reach."""
    mining = "positives" in anchors.columns
    pairs = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]).crossJoin(rows)
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                read = lambda name, n: np.frombuffer(pair[name], np.int64).reshape(n, -1)
                a, b = pair["a_rows"], pair["rows"]
                left, right = read("a_x", a), read("x", b)
                shared = min(left.shape[1], right.shape[1])  # a shorter vector counts as ending in zeros
                scores = packed_products(left[:, :shared], right[:, :shared])
                ids, anchor = read("vec_id", b)[:, 0], read("a_vec_id", a)[:, 0]
                same = read("a_label", a) == read("label", b).T
                found = []
                if not mining:
                    row, column = _best(scores, same & (anchor[:, None] != ids[None, :]), ids, k)
                    found.append((anchor[row], ids[column] * 0, ids[column] * 0, ids[column], scores[row, column]))
                else:
                    positives, known = read("a_positives", a), read("a_found", a)[:, 0]
                    for j in range(int(known.max(initial=0))):
                        some = np.flatnonzero(known > j)
                        positive, target = positives[some, 2 * j], positives[some, 2 * j + 1]
                        s = scores[some]
                        reach = (low * target[:, None] <= 100 * s) & (100 * s <= high * target[:, None]) & ~same[some]
                        row, column = _best(s, reach, ids, k)
                        found.append((anchor[some][row], positive[row], target[row], ids[column], s[row, column]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                     names=[c.split()[0] for c in schema.split(", ")])

    return pairs.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, block_rows: int = 4096, block_anchors: int = 1024) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` and ``anchors`` hold ``vec_id, label, x`` as from ``usable_vectors``. An
    anchor's positives are its ``positives`` highest-scoring other rows of the same label.
    For each, the ``negatives`` highest-scoring rows of other labels are returned whose score
    is ``low`` to ``high`` percent of the positive's. Equal scores are ordered by ``vec_id``.
    Repeated rows count each; a repeated anchor counts once. Vectors of unequal length compare
    as if the shorter ended in zeros. Scores must fit 64 bits with two digits to spare.
    """
    once = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r")).select("vec_id", "r.label", "r.x")
    once = written(once, "anchors")
    rows = written(_blocks(vectors, {"vec_id": 1, "label": 1, "x": 0}, block_rows), "vector-blocks")
    top = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id"))

    blocks = written(_blocks(once, {"vec_id": 1, "label": 1, "x": 0}, block_anchors), "anchor-blocks")
    near = _scored(blocks, rows, positives, low, high).withColumn("rank", top("anchor_id")).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.flatten(F.sort_array(F.collect_list(F.array("rank", "vec_id", "score")))).alias("p"))
    pairs = F.filter("p", lambda v, i: i % 3 > 0)
    with_positives = (once.join(near, F.col("vec_id") == F.col("anchor_id"))
                      .select("vec_id", "label", "x", pairs.alias("positives"), (F.size("p") / 3).cast("long").alias("found")))
    columns = {"vec_id": 1, "label": 1, "x": 0, "positives": 2 * positives, "found": 1}
    blocks = written(_blocks(with_positives, columns, block_anchors), "anchors-with-positives")
    return (_scored(blocks, rows, negatives, low, high).withColumn("rank", top("anchor_id", "positive_id"))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
