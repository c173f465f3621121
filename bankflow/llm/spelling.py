"""Spelling variants: rare words next to the frequent words that they misspell.

Two words are near if they differ by one inserted, deleted or replaced character. To find
such pairs without comparing all words, letters are hashed to a few symbols. Words that are
near have reduced forms that are equal or near as well, and over so few symbols a word has
few enough near forms to list them all and look them up. What is found is checked on the
words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written
from bankflow.llm.words import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def running_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """``doc_id, word``: each run of Latin letters in ``text``, with A-Z in lower case, that
    has ``least_length`` characters. Null texts have none."""
    runs = F.split(F.translate("text", UPPER, LOWER), "[^a-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where(F.length("word") >= least_length)


def vocabulary(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: how often each ``word`` occurs, for those long and frequent enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def reduced_forms(words: DataFrame, symbols: int, near: bool) -> DataFrame:
    """``word, n, form``: the hash of each word's reduced form, or with ``near`` those of all
    forms next to it as well. An insertion is the other word's deletion, and a replacement
    by a smaller symbol the other's by a larger one; so only one of each two is listed."""
    value = mix(np.arange(1, symbols + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in words], np.int64)
            for size in np.unique(lengths):
                for rows in np.array_split(at := np.flatnonzero(lengths == size), 1 + len(at) * int(size) * symbols // (1 << 21)):
                    code = np.frombuffer("".join([words[k] for k in rows]).encode("utf-32-le"), np.uint32).reshape(-1, size)
                    symbol = (mix(code.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)
                    power = np.array([pow(_STEP, k, 1 << 64) for k in range(size)], np.uint64)
                    part = value[symbol] * power
                    total = part.sum(axis=1, dtype=np.uint64)
                    forms, owner = [total], [np.arange(len(rows))]
                    if near:
                        before = np.cumsum(part, axis=1, dtype=np.uint64) - part
                        forms.append((before + (total[:, None] - before - part) * _BACK).ravel())
                        owner.append(np.repeat(owner[0], size))
                        for other in range(1, symbols):
                            row, place = np.nonzero(symbol < other)
                            forms.append(total[row] - part[row, place] + value[other] * power[place])
                            owner.append(row)
                    forms, owner = np.concatenate(forms), np.concatenate(owner)
                    if near:  # deleting either of two equal symbols gives one form
                        order = np.lexsort((forms, owner))
                        forms, owner = forms[order], owner[order]
                        new = np.ones(len(forms), bool)
                        new[1:] = (forms[1:] != forms[:-1]) | (owner[1:] != owner[:-1])
                        forms, owner = forms[new], owner[new]
                    part = batch.take(pa.array(rows[owner]))
                    yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array(forms.view(np.int64))],
                                                     names=["word", "n", "form"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, form long")


def near_words(words: DataFrame, symbols: int = 12) -> DataFrame:
    """``word, n, other, other_n`` for all near words, each pair both ways."""
    side = reduced_forms(words, symbols, near=False).select(F.col("word").alias("other"), F.col("n").alias("other_n"), "form")
    found = (reduced_forms(words, symbols, near=True).join(side, "form")
             .where(F.abs(F.length("word") - F.length("other")) <= 1)
             .where(F.levenshtein("word", "other", 1) == 1)
             .select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b"),
                     F.when(F.col("word") < F.col("other"), F.col("n")).otherwise(F.col("other_n")).alias("a_n"),
                     F.when(F.col("word") < F.col("other"), F.col("other_n")).otherwise(F.col("n")).alias("b_n")).distinct())
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("other"), F.col("a_n").alias("other_n"))))
    return found.select(both.alias("x")).select("x.*")


def spelling_variants(words: DataFrame, ratio: int = 5, symbols: int = 12) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (distinct ``word``, ``n``).

    ``form`` is the word that this one is a variant of: its most frequent near word (of
    equals, the first in code-point order), if at least ``ratio`` times as frequent; else
    null. ``root`` is where the chain of forms ends, the word itself if it has no form.
    ``n_near`` counts near words. An empty table gives an empty one.
    """
    words = written(words.select("word", "n"), "vocabulary")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("m"), F.col("other").alias("w"))).alias("best"))
    frequent = -F.col("best.m") >= ratio * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.w")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.m")).alias("form_n")), "spelling-forms")
    # A form is ``ratio`` times as frequent as its variant, so chains are short; each round halves them.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.select("word", "root")
    return (found.join(steps.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
