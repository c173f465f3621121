"""Quality rules for documents: repetition inside a text, and lines that a host repeats.

Everything here is built from Spark's own functions. Words are runs of characters other
than space and the controls 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written

SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a computed value several times, or inside a lambda, while computing it once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int) -> Column:
    """Number of words inside runs of ``size`` words that occur twice or more."""
    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        places = _let(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)), lambda x: x["i"])))
        steps = _let(places, lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - x, F.lit(size)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.xxhash64(F.slice(h, i, size))))
        .otherwise(F.array().cast("array<bigint>")))
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long"))
                .otherwise(covered(r)))


def measures(run_words: int = 8) -> Column:
    """Counts of ``text`` that tell prose from junk, as a struct; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of ``run_words`` words found twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    bare = lambda c: F.translate(c, SPACE, "")
    count = lambda c, name: c.cast("long").alias(name)
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: bare(x) != ""), lambda x: F.xxhash64(x))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(words, lambda w: F.struct(
        count(F.size(w), "n_words"), count(F.length(bare(text)), "word_chars"),
        count(F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")), "n_symbols"),
        count(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
        count(_repeated_words(w, run_words), "n_repeat_words")))


def base_failed(m: Column) -> Column:
    """Too short, or more than 30% of the words in repeated runs."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def normal_line(line: Column) -> Column:
    """Hash of a line without case, digits and outer blanks."""
    return F.xxhash64(F.trim(F.translate(F.lower(line), "0123456789\t\r", "")))


def boilerplate_lines(docs: DataFrame, max_documents: int = 20, own_share: float = 0.5) -> DataFrame:
    """``doc_id, total, removed, lines``: for each document that holds boilerplate of its
    host, its characters, those in such lines, and the lines' hashes.

    A line is boilerplate if it stands in more than ``max_documents`` documents of a host
    (``source``; null counts as a host) that otherwise have text of their own: at least
    ``own_share`` of their characters lie in lines below that limit. So a page copied a
    thousand times doesn't make its own text boilerplate; removing copies is another job.
    Lines of digits and blanks alone are never boilerplate.
    Rows with equal ids count as one document; rows without an id are left out.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                                 lambda x: F.struct(normal_line(x).alias("line"), F.length(x).alias("chars"))),
                     lambda x: x["line"] != F.xxhash64(F.lit("")))
    marked = _let(F.sort_array(lines), lambda s: F.transform(s, lambda x, k: F.struct(
        x["line"].alias("line"), x["chars"].alias("chars"),
        (~F.coalesce(F.get(s, k - 1)["line"] == x["line"], F.lit(False))).alias("first"))))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.length("text").alias("total"),
                     F.explode(marked).alias("x"))
             .select("doc_id", "host", "total", "x.line", "x.chars", "x.first"))
    common = written(lines.where("first").groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > max_documents).select("host", "line"), "common-lines")
    hits = written(lines.join(common, ["host", "line"]), "line-hits")
    own = (hits.groupBy("doc_id").agg(F.sum("chars").alias("shared"), F.max("total").alias("total"))
           .where(F.col("shared") <= (1 - own_share) * F.col("total")).select("doc_id"))
    boilerplate = (hits.join(own, "doc_id", "left_semi").groupBy("host", "line")
                   .agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") > max_documents)
                   .select("host", "line"))
    return (hits.join(boilerplate, ["host", "line"], "left_semi").groupBy("doc_id")
            .agg(F.max("total").alias("total"), F.sum("chars").alias("removed"),
                 F.collect_set("line").alias("lines")))


def judge(docs: DataFrame, max_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """``doc_id``, its ``measures``, ``base_failed`` and ``kept``: false for documents that
    fail the base rules or have less than ``least_left`` of their text left without their
    host's boilerplate. Every row gets a verdict."""
    depleted = (boilerplate_lines(docs, max_documents)
                .where(F.col("total") - F.col("removed") < least_left * F.col("total"))
                .select("doc_id", F.lit(True).alias("depleted")))
    return (docs.select("doc_id", measures().alias("m")).select("doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"))
            .join(depleted, "doc_id", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull()).drop("depleted"))


def clean(docs: DataFrame, max_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """The documents that pass ``judge``, without their host's boilerplate lines. All
    columns stay; ``n_chars``, where there is one, counts the text left."""
    found = boilerplate_lines(docs, max_documents).select(
        F.col("doc_id").alias("_doc_id"), F.col("lines").alias("_lines"),
        (F.col("total") - F.col("removed") < least_left * F.col("total")).alias("_depleted"))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda x: ~F.array_contains("_lines", normal_line(x))), "\n"))
    left = (docs.withColumn("_measures", measures()).where(~base_failed(F.col("_measures"))).drop("_measures")
            .join(found, docs["doc_id"] == found["_doc_id"], "left")
            .where(~F.coalesce("_depleted", F.lit(False))).withColumn("text", text))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)
