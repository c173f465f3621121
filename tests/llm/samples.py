"""Small tables for the tests. All texts are made up."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ba", "ne") for b in ("n", "ra", "st", "li", "po", "m", "ve", "du")]
ODD = [None, "", " \n\t ", "one", "One  two", "x" * 50_000, "é ü ß 日本 語 🙂", "a\tb\x0bc\x0cd\re", "it's  the\n\n end. "]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=words))


def documents(spark, texts, start=0, **columns):
    """A table of documents with these texts, and columns whose names clash with the ones
    that jobs make themselves."""
    clash = {"n": 1, "id": 7, "start": "x", "label": "y", "lines": 2.5, "row": 3, "host": "h", "template": "t", "path": "p"}
    rows = [(start + i, t, *[v[i] if isinstance(v, list) else v for v in columns.values()], *clash.values())
            for i, t in enumerate(texts)]
    kinds = {int: "bigint", float: "double", str: "string"}
    kind = lambda v: kinds[type(next((x for x in v if x is not None), "")) if isinstance(v, list) else type(v)]
    schema = "doc_id long, text string" + "".join(f", {k} {kind(v)}" for k, v in (*columns.items(), *clash.items()))
    return spark.createDataFrame(rows, schema)
