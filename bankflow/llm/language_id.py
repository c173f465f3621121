"""Language identification by Bayesian fusion of several kinds of evidence.

For each document, the likelihood of its text under each language is combined with the
language that its markup declares, and with a prior for its host. Host priors are smoothed
towards those of the address suffix (``de`` in ``example.de``), and these towards the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written
from bankflow.llm.words import by_size, text_buffers

BUCKETS = 1 << 14
# Letters keep their value, upper-case ASCII as lower; all else separates words.
_FOLD = np.array([i + 32 if 65 <= i < 91 else i if 97 <= i < 123 or i >= 128 else 32 for i in range(256)], np.uint32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the three bytes from each byte on, offsets of rows, and which buckets
    count: those around a letter with another beside it. Rows get a blank on either side."""
    data, offsets = text_buffers(pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " "))
    folded = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(18)
    counts = (folded[1:-1] != 32) & ((folded[:-2] != 32) | (folded[2:] != 32))
    return bucket, offsets, counts


def train(docs: DataFrame, label: str = "lang", sample_rows: int = 5_000, least_rows: int = 5) -> pd.DataFrame:
    """Log-probability of each bucket of byte trigrams (rows) in each language (columns).

    Trained on all rows of a label, or on about ``sample_rows`` of them if it has more, picked
    by a hash. So the cost does not grow with the corpus, and a rare language is known however
    large the others are. Labels with fewer than ``least_rows`` rows are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.trim(F.lower(F.col(label))).alias("label"))
    rows = rows.where("text is not null and label != ''")
    shares = (rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_rows)
              .select("label", (F.lit(float(sample_rows)) / F.col("n")).alias("share")))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    # One row for each label, as many as the model has columns.
    rows = rows.join(F.broadcast(shares), "label").where(place < F.col("share")).select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in by_size(batch, "text"):
                bucket, offsets, counts = _trigrams(part.column("text"))
                for k, label in enumerate(part.column("label").to_pylist()):
                    one = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                    own = slice(offsets[k], offsets[k + 1])
                    one += np.bincount(bucket[own][counts[own]], minlength=BUCKETS)
        for label, one in totals.items():
            seen = np.flatnonzero(one)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(seen)), pa.array(seen), pa.array(one[seen])],
                                             names=["label", "bucket", "n"])

    found = (rows.mapInArrow(run, "label string, bucket long, n long").groupBy("label", "bucket")
             .agg(F.sum("n").alias("n")))
    table = found.toPandas().pivot(index="bucket", columns="label", values="n").reindex(range(BUCKETS)).fillna(0) + 0.1
    return np.log(table / table.sum())


def text_evidence(docs: DataFrame, model: pd.DataFrame, weight: float = 0.25) -> DataFrame:
    """Add ``trigrams`` (how many the text has) and ``likelihood``, the log-likelihood of
    the text under each language of the model.

    Neighbouring trigrams overlap, so each counts with ``weight``. Needs columns ``text``;
    all others pass through.
    """
    table = model.to_numpy(np.float32)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                bucket, offsets, counts = _trigrams(part.column("text"))
                rows = np.concatenate([[0], np.cumsum(counts)])[offsets]
                sums = np.zeros((len(rows), table.shape[1]))
                sums[1:] = [table[b].sum(axis=0, dtype=float) for b in np.split(bucket[counts], rows[1:-1])]
                flat = pa.array((weight * sums[1:]).ravel())
                lists = pa.ListArray.from_arrays(pa.array((np.arange(len(rows)) * table.shape[1]).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(np.diff(rows)), lists],
                                                 names=[*kept, "trigrams", "likelihood"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(run, f"{schema}, trigrams long, likelihood array<double>")


def _normal(scores: Column) -> Column:
    """Probabilities from logarithms."""
    top = F.array_max(scores)
    raw = F.transform(F.array(F.struct(scores.alias("s"), top.alias("t"))),
                      lambda x: F.transform(x["s"], lambda v: F.exp(v - x["t"])))[0]
    return F.transform(F.array(raw), lambda r: F.transform(
        r, lambda v: v / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))[0]


def _counts(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Expected documents per language for each value of ``key``."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.col("share")[k]) for k in range(n)]).alias(f"{key}_counts"))


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array(total), lambda t: F.zip_with(
        counts, prior, lambda c, p: (c + strength * p) / (t + strength)))[0]


def identify(docs: DataFrame, host: str, declared: str | None, model: pd.DataFrame | None = None,
             strength: float = 20.0, least_confidence: float = 0.5) -> DataFrame:
    """``doc_id, language, confidence, text_language, accepted`` for each row.

    ``host`` and ``declared`` name columns with the host (or source) and the language that
    the markup declares; both may hold nulls. Without ``model``, one is trained on the rows
    with a declared language. A document is accepted if its text has letters, some
    language explains it about as well as chance or better, and the best one reaches
    ``least_confidence``. Texts without letters, and null ones, have a null language and are
    not accepted; so are all texts if there is nothing to train on.
    """
    model = train(docs, declared) if model is None else model
    languages = list(model.columns)
    if not languages:
        return docs.select(F.col("doc_id"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("accepted"))
    n, weight = len(languages), 0.25
    blank = F.lit("")
    rows = docs.select(
        "doc_id", "text", F.coalesce(F.lower(F.col(host)), blank).alias("host"),
        F.coalesce(F.trim(F.lower(F.col(declared))), blank).alias("declared") if declared else blank.alias("declared"))
    rows = rows.withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1))
    rows = written(text_evidence(rows, model, weight), "text-evidence")

    known = rows.where("trigrams > 0").withColumn("share", _normal(F.col("likelihood")))
    even = F.array(*[F.lit(1.0 / n)] * n)
    corpus = known.agg(F.array(*[F.coalesce(F.sum(F.col("share")[k]), F.lit(0.0)) for k in range(n)]).alias("c")).first()["c"]
    overall = F.array(*[F.lit((c + 1) / (sum(corpus) + n)) for c in corpus])
    hosts = known.groupBy("host", "suffix").agg(F.array(*[F.sum(F.col("share")[k]) for k in range(n)]).alias("host_counts"))
    suffixes = _counts(known, "suffix", n)
    priors = written(hosts.join(suffixes, "suffix")
                     .withColumn("prior", _smoothed(F.col("suffix_counts"), overall, strength))
                     .select("host", _smoothed(F.col("host_counts"), F.col("prior"), strength).alias("prior")), "host-priors")
    # How often each language's documents declare a value; an absent one says nothing.
    says = _counts(known.where("declared != ''"), "declared", n)
    says = written(says.select("declared", F.zip_with("declared_counts", F.array(*[F.lit(float(c)) for c in corpus]),
                                                      lambda d, c: (d + 0.5) / (c + 1.0)).alias("says")), "declared-rates")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + F.log(y))
    scores = reduce(add, [F.coalesce("prior", even), F.coalesce("says", even)], F.col("likelihood"))
    best = lambda c: F.element_at(F.array(*map(F.lit, languages)), F.array_position(c, F.array_max(c)).cast("int"))
    letters = F.col("trigrams") > 0
    # A short text with names and numbers may fall slightly below chance; that proves nothing.
    chance = F.array_max("likelihood") > -weight * (float(np.log(BUCKETS)) * F.col("trigrams") + 20)
    return (rows.join(priors, "host", "left").join(says, "declared", "left")
            .withColumn("share", _normal(scores)).withColumn("top", F.array_max("share"))
            .select("doc_id", F.when(letters, best(F.col("share"))).alias("language"),
                    F.when(letters, F.col("top")).otherwise(0.0).alias("confidence"),
                    F.when(letters, best(F.col("likelihood"))).alias("text_language"),
                    (letters & chance & (F.col("top") >= least_confidence)).alias("accepted")))


def accepted_documents(docs: DataFrame, host: str, declared: str) -> DataFrame:
    """The documents in a known language; all columns stay. Rows without an id stay too."""
    out = written(identify(docs, host, declared).where("not accepted").select("doc_id"), "unknown-language")
    return docs.join(out, "doc_id", "left_anti").select(docs.columns)
