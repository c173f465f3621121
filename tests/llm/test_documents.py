import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from samples import ODD, documents, prose

from bankflow.llm import decontamination, jaccard_join, language_id, license_scan, line_quality


def split(text):
    return [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text or "").split(" ") if w]


def shingles(text, size=5):
    words = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def groups(texts):
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))

    def top(k):
        return k if first[k] == k else top(first[k])

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                first[y] = x
    return {k: (len(sets[k]), top(k)) for k in range(len(texts))}


def test_near_copies_equal_brute_force(spark):
    passage = prose("shared", 40)
    texts = ODD + ODD + [edited(prose(0, 80), k % 7, k) for k in range(70)]
    texts += [f"{prose(k, 10 + k)} {passage} {prose(-k, 10)}" for k in range(100, 170)]  # some lie near the threshold
    texts += [prose(9, n) for n in range(40, 140, 4)] + [prose(5).upper(), prose(5)]
    got = jaccard_join.near_copies(documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(texts)
    assert len(got) == len(texts)


def test_near_copies_of_nothing_and_without_ids(spark):
    assert jaccard_join.near_copies(documents(spark, [])).count() == 0
    docs = documents(spark, [prose(1)] * 3).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    assert {(r.doc_id, r.component_id) for r in jaccard_join.near_copies(docs).collect()} == {(0, 0), (2, 0), (None, None)}
    kept = jaccard_join.first_copies(documents(spark, [prose(1)] * 3))
    assert [r.doc_id for r in kept.collect()] == [0] and kept.columns == documents(spark, []).columns


def test_rows_with_one_id_are_one_document(spark):
    rows = [(1, prose(1)), (2, prose(2)), (2, prose(2)), (3, prose(3)), (3, prose(1)), (4, prose(3)), (5, prose(5)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in jaccard_join.near_copies(docs).collect()}
    assert got == {(1, 1), (2, 2), (3, 1), (4, 1), (5, 5)}
    assert sorted(r.doc_id for r in jaccard_join.first_copies(docs).collect()) == [1, 2, 5]


def measures(text):
    text = text or ""
    words, seen, repeated = split(text), set(), 0
    for line in text.split("\n"):
        if split(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_quality_measures_equal_plain_python(spark):
    texts = ODD + ["a b c d e f g h " * 9, "# x | y\n# x | y\n\n \n# x | y ", prose(1, 30) + "\n" + prose(2, 9) + " " + prose(1, 30), prose(3, 4000)]
    for r in line_quality.judge(documents(spark, texts, source="s")).collect():
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_host_boilerplate(spark):
    menu = "\n".join(prose(f"menu{k}", 12) for k in range(3))
    pages = [f"{menu}\n{prose(k, 80)}" for k in range(30)]  # text of their own below a menu
    shells = [f"{menu}\n{k}" for k in range(5)]  # nothing but the menu
    copies = ["\n".join(prose(f"copied{k}", 20) for k in range(5))] * 40
    texts = pages + shells + copies
    docs = documents(spark, texts, source="s", n_chars=[len(t) for t in texts])
    kept = {r.doc_id: r.kept for r in line_quality.judge(docs).collect()}
    assert [k for k, v in kept.items() if not v and k not in range(30, 35)] == [] and not any(kept[k] for k in range(30, 35))
    left = {r.doc_id: r for r in line_quality.clean(docs).collect()}
    assert set(left) == {k for k, v in kept.items() if v}
    assert left[3].text == prose(3, 80) and left[3].n_chars == len(prose(3, 80)) and left[40].text == copies[0]
    apart = documents(spark, texts, source=[f"s{k}" if k % 2 else None for k in range(len(texts))])
    assert all(r.kept for r in line_quality.judge(apart).collect() if r.doc_id % 2)


def test_numbers_and_blank_lines_are_no_boilerplate(spark):
    texts = [f"{prose(k, 40)}\n\n{k}\n \n{k + 7}" for k in range(30)]
    left = {r.doc_id: r.text for r in line_quality.clean(documents(spark, texts, source="s")).collect()}
    assert left == dict(enumerate(texts))


def test_every_copy_of_a_line_counts(spark):
    line = prose("menu", 6)
    pages = [f"{line} 100\n{prose(k, 80)}" for k in range(30)]
    stuffed = "\n".join([prose("own", 15)] + [f"{line} {k}" for k in range(100, 160)])
    kept = {r.doc_id: r for r in line_quality.judge(documents(spark, [*pages, stuffed], source="s")).collect()}
    assert all(kept[k].kept for k in range(30)) and not kept[30].kept and not kept[30].base_failed


def test_quality_of_nothing(spark):
    none = documents(spark, [], source="s")
    assert line_quality.judge(none).count() == 0 and line_quality.clean(none).count() == 0


def tongue(seed, letters, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def test_languages_held_out_and_fused(spark):
    texts = [tongue(k, ("abcdei", "opqrsué")[k % 2], 5 + k % 40) for k in range(200)]
    names = [("xx", "yy")[k % 2] for k in range(200)]
    model = language_id.train(documents(spark, texts, lang=names))
    new = [tongue(f"new{k}", ("abcdei", "opqrsué")[k % 2]) for k in range(100)] + [None, "", "123 !", "日本語" * 30, "ao"]
    hosts = [f"www.{'xy'[k % 2]}.org" for k in range(100)] + [None, "a.org", "a.org", "a.org", "www.y.org"]
    said = [None] * 100 + ["xx"] * 4 + [" YY "]
    got = {r.doc_id: r for r in language_id.identify(documents(spark, new, site=hosts, said=said), "site", "said", model).collect()}
    assert all(got[k].language == names[k] and got[k].accepted for k in range(100))
    assert [got[k].language for k in (100, 101, 102)] == [None] * 3 and not any(got[k].accepted for k in range(100, 104))
    assert got[104].language == "yy"  # its text could be either; its host and declared language decide


def test_rare_languages_stay_known_in_a_large_corpus(spark):
    names = ["xx"] * 1500 + ["yy"] * 6 + ["zz"] * 4 + [None] * 1500
    texts = [tongue(k, {"xx": "abcdei", "yy": "opqrsu"}.get(name, "ghjklm"), 8) for k, name in enumerate(names)]
    model = language_id.train(documents(spark, texts, lang=names), sample_rows=100)
    assert list(model.columns) == ["xx", "yy"]


def test_languages_of_nothing(spark):
    none = documents(spark, [], lang="xx", source="s")
    assert language_id.identify(none, "source", "lang").count() == 0
    unlabelled = documents(spark, ["some text"], lang=[None], source="s")
    assert [r.accepted for r in language_id.identify(unlabelled, "source", "lang").collect()] == [False]


def test_benchmark_items_are_found(spark):
    items = [prose(f"item{k}", 15 + 4 * k) for k in range(12)] + [None, "", "one", "Two words"]
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)] + [(0, items[0], 2)], "item_id long, text string, start int")
    texts = ODD + [prose(k, 200) for k in range(20)]
    texts += [f"{prose(k, 30 * k)} {items[k].upper()}, {prose(-k - 1, 20)}" for k in range(12)]
    texts += [" ".join([*prose(-k, 50).split(), *items[k].split()[:20], "changed", *items[k].split()[21:], "end"]) for k in range(9, 12)]
    got = decontamination.find_items(documents(spark, texts), benchmark).collect()
    first = len(ODD) + 20
    assert {(r.doc_id, r.item_id) for r in got} == {(first + k, k) for k in range(12)} | {(first + 12 + k, 9 + k) for k in range(3)}
    assert {r.doc_id - first: r.start for r in got if r.doc_id < first + 12} == {k: 30 * k for k in range(12)}
    in_blocks = decontamination.find_items(documents(spark, texts), benchmark, block_items=5)
    assert sorted(map(tuple, in_blocks.collect())) == sorted(map(tuple, got))
    clean = decontamination.clean_documents(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(first))


def test_documents_that_are_just_an_item(spark):
    items = [prose(f"whole{n}", n) for n in range(15, 60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, want = [], set()
    for before in range(3):  # words ahead of a document in its batch must not matter
        for k, item in enumerate(items):
            for text in (item, f"{item} more", f"more {item}"):
                texts += [text, " ".join(["pad"] * ((before - len(text.split())) % 3))]
                want.add((len(texts) - 2, k))
        texts.append("pad")
    got = decontamination.find_items(documents(spark, texts).coalesce(1), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_marks_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    shingles = [rng.integers(0, 2**64, n, dtype=np.uint64) for n in (0, 1, 40, 300, 0)]
    shingles += [np.concatenate([shingles[3][k:], shingles[2][:k]]) for k in range(0, 40, 3)]
    rows = np.concatenate([[0], np.cumsum([len(s) for s in shingles])])
    marks = [sum(int(np.uint64(w & (2**64 - 1))) << 64 * k for k, w in enumerate(m))
             for m in jaccard_join._marks(np.concatenate(shingles), rows).to_pylist()]
    assert marks[0] == marks[4] == 0 and marks[5] == marks[3]
    for a, x in zip(shingles, marks):
        for b, y in zip(shingles, marks):
            assert (x ^ y).bit_count() <= len(set(a.tolist()) ^ set(b.tolist()))


def _similarity(a, b):
    """Weighted similarity of two word lists' five-word shingles."""
    a, b = (Counter(tuple(x[i:i + 5]) for i in range(max(1, len(x) - 4))) for x in (a, b))
    return (a & b).total() / (a | b).total()


def test_search_finds_edited_items_as_brute_force_does(spark):
    rng = random.Random(3)
    items = [prose(f"edited{n}", 15 + n % 45) for n in range(60)]
    texts, want = [], {}
    for k in range(900):
        item = items[k % 60].split()
        for place in sorted(rng.sample(range(len(item)), rng.randint(0, 2)), reverse=True):
            item[place:place + 1] = rng.choice([[], ["changed"], [item[place], "added"]])
        text = prose(f"before{k}", rng.randint(0, 40)).split() + item + prose(f"after{k}", rng.randint(0, 40)).split()
        whole = items[k % 60].split()
        alike = max(_similarity(text[i:i + len(whole)], whole) for i in range(len(text)))
        if alike >= 0.75:
            want[len(texts), k % 60] = alike
        texts.append(" ".join(text))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert set(got) <= set(want)
    close = {pair for pair, alike in want.items() if alike < 0.8}
    assert len(close) > 50 and len(close & set(got)) >= 0.95 * len(close)
    assert set(want) - close <= set(got)
    assert sum(abs(got[pair] - want[pair]) < 1e-9 for pair in got) >= 0.98 * len(got)


def test_search_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(documents(spark, ODD), none).count() == 0
    assert decontamination.find_items(documents(spark, []), spark.createDataFrame([(1, prose(1))], "item_id long, text string")).count() == 0


def test_licences_and_inheritance(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {
        "r/LICENSE": f"{prose(1)}\n{mit}", "r/a.c": prose(2), "r/x/y/b.c": prose(3), "r/x/COPYING.txt": gpl, "r/x/c.c": None,
        "r/x/own.c": f"// Licensed under the Apache License, Version 2.0\n{prose(4)}", "r/LICENSES.c": gpl, "s/d.c": "the license of this",
        "s/LICENSE": "all rights kept", None: "", "/r/e.c": prose(5), "top.c": "", "r/x/y/same": ODD[5]}
    table = spark.createDataFrame([(k, p, t, "x") for k, (p, t) in enumerate(files.items())], "doc_id long, path string, text string, license string")
    got = {r.path: (r.license, r.license_path) for r in license_scan.licenses(table).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "r/LICENSE"), "r/a.c": ("MIT", "r/LICENSE"), "r/x/y/b.c": ("GPL-3.0-only", "r/x/COPYING.txt"),
        "r/x/COPYING.txt": ("GPL-3.0-only", "r/x/COPYING.txt"), "r/x/c.c": ("GPL-3.0-only", "r/x/COPYING.txt"),
        "r/x/own.c": ("Apache-2.0", "r/x/own.c"), "r/LICENSES.c": ("GPL-3.0-only", "r/LICENSES.c"), "s/d.c": (None, None),
        "s/LICENSE": (None, None), None: (None, None), "/r/e.c": (None, None), "top.c": (None, None),
        "r/x/y/same": ("GPL-3.0-only", "r/x/COPYING.txt")}
    assert license_scan.licenses(table.limit(0)).count() == 0


def test_licences_are_told_apart(spark):
    gnu = ("# This file is part of a made-up program.\n#\n# This program is free software; you can redistribute it and/or modify\n"
           "# it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n"
           "# (at your option) any later version.\nrun")
    texts = license_scan.TEXTS
    want = {
        "a.c": ("// SPDX-License-Identifier: Apache-2.0\nx", "Apache-2.0"), "b.c": ("/* SPDX-License-Identifier: (MIT OR ISC) */", "(MIT OR ISC)"),
        "c.c": ("GNU General Public License, version 2", "GPL-2.0-only"), "d.sh": (gnu.format("General", 2), "GPL-2.0-or-later"),
        "e.sh": (gnu.format("Lesser General", "2.1"), "LGPL-2.1-or-later"), "f.sh": (gnu.format("Affero General", 3), "AGPL-3.0-or-later"),
        "g.txt": ("      Apache License\n   Version 2.0, January 2004\n\n" + prose(1), "Apache-2.0"), "h.txt": ("mit\nLicense\nversion 2", None)}
    want |= {f"{name}/LICENSE": (f"Copyright (c) 2020 Some One\n\n{text}", name) for name, (text,) in texts.items()}
    want |= {f"src/{name}.c": (f"/*\n * Copyright 2020 Some One\n *\n * {text.strip()}\n */\nint x;", name) for name, (text,) in texts.items() if len(text) < 2500}
    table = spark.createDataFrame([(k, p, t) for k, (p, (t, _)) in enumerate(want.items())], "doc_id long, path string, text string")
    got = {r.path: r.license for r in license_scan.licenses(table).collect()}
    assert got == {p: name for p, (_, name) in want.items()}
