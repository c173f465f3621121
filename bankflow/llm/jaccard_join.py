"""Exact similarity join on word shingles, for finding near copies.

Two documents link if the Jaccard similarity of their sets of distinct five-word shingles
reaches a threshold; each document gets the smallest id it can reach through links. The
search asks which documents occur in enough of a document's inverted lists (the
T-occurrence problem) by DivideSkip: the shortest lists are merged, and the long ones are
only probed for what the short ones brought up. All bounds below are exact, so no link
between different texts is lost, whatever the sizes of lists and groups:

1. ``shingle_facts``: each set's size, fingerprint and lowest hashes. Equal sets become
   one class at once.
2. ``shared_enough``: drops documents too few of whose lowest hashes occur elsewhere.
3. ``short_lists``: of the rest, the lists that have to be merged: the rarest shingles,
   as many as leave fewer than the needed overlap to the lists skipped.
4. ``link``: members of a list are first compared with one of them only; pairs are formed
   just between those that this leaves unconnected and whose marks, 256 bits for each set,
   do not rule it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bankflow.llm.store import written
from bankflow.llm.words import by_size, distinct_sorted, own_copy, shingle_hashes, word_hashes
from bankflow.operators.graph import connected_components

FACTS = "doc_id long, n long, high long, low long, need long, known long, asked array<long>"


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` shares with any set similar to it; also the size of the
    smallest such set."""
    return -(-percent * n // 100)


def _extra(n: np.ndarray) -> np.ndarray:
    """How many shared hashes to look for among a set's lowest ones."""
    return np.maximum(1, 15 * n // 100)


def _block(held: list[tuple], percent: int) -> pa.RecordBatch:
    doc_id = pa.concat_arrays([h[0] for h in held])
    n, first, low, high, also = (np.concatenate([h[k] for h in held]) for k in range(1, 6))
    row = np.repeat(np.arange(len(n)), first)
    values, back, count = np.unique(low, return_inverse=True, return_counts=True)
    alone = count[back] == 1
    asked, marks = np.bincount(row[alone], minlength=len(n)), values[count > 1]
    whole = lambda x, last: pa.array(np.append(x, last).astype(np.int64))
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(asked), [asked.sum() + len(marks)]]).astype(np.int32)),
        pa.array(np.concatenate([low[alone], marks]).view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([doc_id, pa.nulls(1, pa.int64())]), whole(n, -1), whole(high.view(np.int64), 0),
         whole(also.view(np.int64), 0), whole(_extra(_least_overlap(n, percent)), 0), whole(first - asked, 0), lists],
        names=[c.split()[0] for c in FACTS.split(", ")])


def shingle_facts(docs: DataFrame, percent: int, size: int, block_hashes: int = 1 << 20) -> DataFrame:
    """One row per document: set size ``n``, a 128-bit fingerprint (``high, low``), and the
    lowest hashes of its set. In every order of shingles, the first common ones of two
    similar sets are among the first ``n - overlap + k`` of either, ``k`` at least. Hashes
    that a block of documents repeats are counted in ``known``; the others are ``asked``
    of all blocks. A row with ``n = -1`` passes on what a block repeats, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hashes = [], 0
        for batch in batches:
            for part in by_size(batch, "text"):
                sets, rows = distinct_sorted(*shingle_hashes(*word_hashes(part.column("text")), size))
                n = np.diff(rows)
                first = np.minimum(n, n - _least_overlap(n, percent) + _extra(n))
                low = sets[np.arange(first.sum()) + np.repeat(rows[:-1] - np.cumsum(first) + first, first)]
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])
                        for x in (sets, (sets ^ (sets >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25))]
                held.append((own_copy(part.column("doc_id")), n, first, low, *(s[rows[1:]] - s[rows[:-1]] for s in sums)))
                hashes += len(low)
                if hashes > block_hashes:
                    yield _block(held, percent)
                    held, hashes = [], 0
        if held:
            yield _block(held, percent)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FACTS)


def shared_enough(facts: DataFrame) -> DataFrame:
    """Ids of documents with ``need`` lowest hashes that other documents have as well.
    Documents whose own block settles that only answer for the others."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).fill_null(0).to_numpy(zero_copy_only=False),
                 b.column(2).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        if not held:
            return
        value, doc_id, settled = (np.concatenate(x) for x in zip(*held))
        del held
        order = np.argsort(value)
        value, same = value[order], np.zeros(len(order), bool)
        same[1:] = value[1:] == value[:-1]
        same[:-1] |= same[1:]
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[order[same & ~settled[order]]])], names=["doc_id"])

    asked = facts.select(F.explode("asked").alias("value"), "doc_id", ((F.col("n") < 0) | (F.col("known") >= F.col("need"))).alias("settled"))
    found = (asked.where("settled or doc_id is not null").repartition("value")
             .mapInArrow(shared, "doc_id long").groupBy("doc_id").agg(F.count(F.lit(1)).alias("found")))
    return (facts.where("n > 0").join(found, "doc_id", "left")
            .where(F.col("known") + F.coalesce("found", F.lit(0)) >= F.col("need")).select("doc_id").distinct())


def _marks(sets: np.ndarray, rows: np.ndarray) -> pa.Array:
    """256 bits for each set, in four words; every shingle flips one. Sets whose marks differ
    in some number of bits differ in as many shingles at least."""
    bits = np.append(np.uint64(1) << (sets & np.uint64(63)), np.uint64(0))
    word = np.append((sets >> np.uint64(6)) & np.uint64(3), np.uint64(0))
    marks = [np.where(np.diff(rows) > 0, np.bitwise_xor.reduceat(np.where(word == k, bits, np.uint64(0)), rows[:-1]), np.uint64(0))
             for k in range(4)]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, 4 * len(rows), 4, dtype=np.int32)),
                                    pa.array(np.stack(marks, axis=1).ravel().view(np.int64)))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                sets, rows = distinct_sorted(*shingle_hashes(*word_hashes(part.column("text")), size))
                lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, _marks(sets, rows)], names=["id", "shingles", "marks"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "id long, shingles array<long>, marks array<long>"))


def short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, id, n, left``: the lists to merge. Of a set's shingles in ascending
    frequency, all but ``overlap - 1`` are listed, less those that no other set has;
    ``left`` counts the set's shingles from this one on."""
    postings = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = written(postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), "shingle-frequency")
    mine = Window.partitionBy("id")
    return (postings.join(common, "shingle")
            .withColumn("shared", F.count(F.lit(1)).over(mine))
            .withColumn("place", F.row_number().over(mine.orderBy("df", "shingle")))
            .where(F.col("place") <= F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1)
            .select("shingle", "id", "n", (F.col("shared") - F.col("place") + 1).alias("left")))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether a shingle can be the first one that two similar sets have in common: enough
    of both must be left for the overlap they need. Some list passes for each similar
    pair, while heavily edited copies fail in the long lists of their group."""
    return (100 + percent) * F.least(f"{a}left", f"{b}left") >= percent * (F.col(f"{a}n") + F.col(f"{b}n"))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether the marks of two sets leave it possible that they are similar."""
    differ = sum(F.bit_count(F.get(f"{a}marks", k).bitwiseXOR(F.get(f"{b}marks", k))) for k in range(4))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}n") + F.col(f"{b}n"))


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``src < dst``) whose sets are similar, by probing one in the other."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("src_set", "dst_set"))
    return (pairs.join(side("src"), "src").join(side("dst"), "dst")
            .where(100 * both >= percent * (F.size("src_set") + F.size("dst_set") - both)).select("src", "dst"))


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def link(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``id, label``: the smallest id that each listed set reaches through links."""
    heads = lists.groupBy("shingle").agg(F.min(F.struct("id", "n", "left")).alias("head"))
    tried = written(lists.join(written(heads, "list-heads"), "shingle")
                    .where((F.col("id") != F.col("head.id")) & _possible("", "head.", percent))
                    .select(*_pair(F.col("id"), F.col("head.id"))).distinct(), "head-pairs")
    links = written(_near(tried, sets, percent), "head-links")
    nodes = lists.select("id").distinct()
    labels = connected_components(nodes, links)
    # What one comparison per member left apart: lists that still hold several components.
    labelled = written(lists.join(labels, "id"), "labelled-lists")
    mixed = written(labelled.groupBy("shingle").agg(F.min("label").alias("a"), F.max("label").alias("b"))
                    .where("a < b").select("shingle"), "mixed-lists")
    labelled = labelled.join(mixed, "shingle", "left_semi").join(sets.select("id", "marks"), "id")
    a, b = labelled.alias("a"), labelled.alias("b")
    rest = (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
            .where((F.col("a.label") < F.col("b.label")) & _possible("a.", "b.", percent) & _alike("a.", "b.", percent))
            .select(*_pair(F.col("a.id"), F.col("b.id"))).distinct().join(tried, ["src", "dst"], "left_anti"))
    more = written(_near(rest, sets, percent), "other-links")
    return connected_components(nodes, links.unionByName(more))


def near_copies(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest id reachable through links of at least ``percent``
    similarity. Texts without words and null texts link with nothing. Nor do rows without an
    id, whose ``component_id`` is null.
    Rows with equal ids are one document, linked by any of their texts.
    """
    facts = written(shingle_facts(docs, percent, size), "shingle-facts")
    rows = facts.where("n >= 0").select("doc_id", "n", "high", "low")
    classes = written(rows.where("n > 0 and doc_id is not null").groupBy("high", "low", "n")
                      .agg(F.min("doc_id").alias("first")), "equal-sets")
    active = written(shared_enough(facts).join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"),
                     "shared-sets")
    sets = written(_sets(docs.join(active, "doc_id", "left_semi"), size), "shingle-sets")
    lists = written(short_lists(sets, percent), "short-lists")
    labels = link(lists, sets, percent)
    classes = (classes.join(labels.withColumnRenamed("id", "first"), "first", "left")
               .select("high", "low", "n", F.coalesce("label", "first").alias("component_id")))
    found = (rows.join(classes, ["high", "low", "n"], "left")
             .select("doc_id", F.col("n").alias("n_shingles"),
                     F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
    return _joined_by_id(written(found, "row-components"))


def _joined_by_id(rows: DataFrame) -> DataFrame:
    """Unite the components that hold different texts of one document."""
    split = (rows.groupBy("doc_id").agg(F.min("component_id").alias("src"), F.max("component_id").alias("last"))
             .where("src < last").select("doc_id", "src"))
    links = written(rows.join(split, "doc_id").where("src < component_id")
                    .select("src", F.col("component_id").alias("dst")).distinct(), "split-documents")
    if links.isEmpty():
        return rows
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    labels = connected_components(nodes, links)
    return (rows.join(labels, rows["component_id"] == labels["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "component_id").alias("component_id")))


def first_copies(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """The documents that are no near copies of ones with a smaller id; all columns stay. Of
    several rows with one id, the one with the smallest text stays. Rows without an id all stay."""
    groups = written(near_copies(docs, percent, size), "copy-groups")
    extra = groups.where("doc_id != component_id").select("doc_id")
    repeated = written(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
                       .where("rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    once = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*"))
    return docs.join(extra.union(repeated), "doc_id", "left_anti").select(docs.columns).unionByName(once)
