"""Licences of source files: from notices in their text, or from a licence file above them.

An SPDX tag states the licence by itself. Otherwise the lines and paragraphs of a file, its
leading comment and, for licence files, the whole text are compared with licence notices
and texts by the cosine of sparse TF-IDF vectors. Names and versions have to agree, as they
weigh little in a long notice. A file without a notice inherits the licence of the licence
file in its nearest ancestor directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written
from bankflow.llm.words import byte_table, by_size, word_hashes

TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004"], "MIT": ["MIT License"], "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"], "0BSD": ["Zero-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "Zlib": ["zlib License"], "Unlicense": ["The Unlicense"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"], "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"], "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
_GNU = {"GPL": ("General", "1.0", "2.0", "3.0"), "LGPL": ("Lesser General", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _notices() -> dict[str, list[str]]:
    """Notices by which projects commonly state their licence, by SPDX identifier."""
    found = {name: [*titles, *(f"{verb} under the {titles[0].removeprefix('The ')}." for verb in ("Licensed", "Released", "This project is licensed"))]
             for name, titles in TITLES.items()}
    for texts in found.values():
        texts.append(f"{texts[-1].removesuffix('.')} - see the LICENSE file for details.")
    found["Apache-2.0"].append("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.")
    found["Apache-2.0"].append(found["Apache-2.0"][-1] + " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
    found["MIT"].append("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files")
    found["Unlicense"].append("This is free and unencumbered software released into the public domain.")
    found["BSL-1.0"].append("Distributed under the Boost Software License, Version 1.0.")
    for version in ("1.1", "2.0"):
        found[f"MPL-{version}"].append(f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.")
    found["MPL-2.0"].append(found["MPL-2.0"][-1] + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    for short, (name, *versions) in _GNU.items():
        for version in versions:
            title, v = f"GNU {name} Public License", version.removesuffix(".0")
            free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
            found[f"{short}-{version}-only"] = [
                f"{title} version {v}", f"Licensed under the {title}, version {v}.", f"This work is licensed under the {title}, version {v}.",
                f"{free} {title} version {v}", f"{free} {title} as published by the Free Software Foundation, version {v} of the License."]
            found[f"{short}-{version}-or-later"] = [
                f"{title} version {v} or later", f"Licensed under the {title}, version {v} or later.",
                f"{free} {title} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."]
    for short, name in _CC.items():
        found[f"CC-{short}-4.0"] = [f"Licensed under CC {short} 4.0.", f"{name} 4.0 International",
                                    f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    return found


NOTICES = _notices()
# Whole licences, named by their SPDX identifiers.
TEXTS = {p.stem: [p.read_text("utf-8")] for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
# Both have the same text but for the name, the preamble and one section.
TEXTS["AGPL-3.0-only"] = [re.sub("(?i)GNU (?=General)", "GNU Affero ", TEXTS["GPL-3.0-only"][0])]
# Words that tell licences apart. Different ways to write a version are one word here.
_SAME = {"1": "10 v1 v10", "2": "20 v2 v20", "3": "30 v3 v30", "4": "40 v4 v40", "11": "v11", "21": "v21", "lesser": "library"}
_NAMES = """apache mit isc bsd boost zlib unlicense unencumbered mozilla eclipse cc0 affero later zero-clause 2-clause 3-clause by by-sa by-nd by-nc
    by-nc-sa by-nc-nd attribution attribution-sharealike attribution-noderivatives attribution-noncommercial
    attribution-noncommercial-sharealike attribution-noncommercial-noderivatives""".split()
_TERMS = "endorse appear subject".split()  # in whole texts, whose titles may be missing
TITLE_WORDS = 7
TAG = r"SPDX-License-Identifier:[ \t]*(?P<id>\(*[A-Za-z0-9](?:[\w.-]*\w)?\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9](?:[\w.-]*\w)?\+?\)*)*)"
COMMENT = r"^(?P<head>(?:\s*(?:/\*(?:[^*]|\*+[^*/])*\*+/|<!--(?:[^-]|-[^-])*-->|(?://|#|--|;|%)[^\n]*(?:\n|$)))+)"
COPYRIGHT = r"(?i)^[^\pL\n]*(?:copyright|\(c\)|©)[^\pL\n]*(?:\(c\)|©|[0-9]{4}|by )"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([-._].*)?$"
PLAIN = byte_table(drop=b"!\"#'()*,./:;<>?[]`{}~")
FOUND = "doc_id long, path string, license string, similarity double"


def _deciding(words: list[str]) -> dict[int, int]:
    """The hash of each of these words, and of other ways to write it, with one for all."""
    pairs = [(w, w) for w in words] + [(other, w) for w in words for other in _SAME.get(w, "").split()]
    hashes = word_hashes(pa.array([x for pair in pairs for x in pair]), PLAIN)[0].tolist()
    return dict(zip(hashes[::2], hashes[1::2]))


class Templates:
    """Notices, or whole texts, as vectors."""

    def __init__(self, texts: dict[str, list[str]], whole: bool):
        self.whole = whole
        self.names = [name for name, some in texts.items() for _ in some]
        words, rows = word_hashes(pa.array([t for some in texts.values() for t in some]), PLAIN)
        self.versions, self.terms = _deciding([*_SAME, *_NAMES]), _deciding(_TERMS)
        self.titled = set(_deciding([*_SAME, "affero"]).values())
        self.marks = [self.mark(words[a:b].tolist()) for a, b in zip(rows[:-1], rows[1:])]
        self.vocabulary, place = np.unique(words, return_inverse=True)
        counts = np.zeros((len(self.names), len(self.vocabulary)))
        np.add.at(counts, (np.repeat(np.arange(len(self.names)), np.diff(rows)), place), 1)
        self.counts = self.damped(counts)

    def damped(self, counts: np.ndarray) -> np.ndarray:
        """In whole texts, the hundreds of articles must not outweigh all else."""
        return np.log1p(counts) if self.whole else counts

    def mark(self, words: list[int]) -> frozenset[int]:
        """What has to agree: in whole texts, which cite other licences, only the title's names."""
        named = {self.versions[w] for w in (words[:TITLE_WORDS] if self.whole else words) if w in self.versions}
        return frozenset(named & self.titled if self.whole else named) | {w for w in words if self.whole and w in self.terms}

    def weigh(self, weight: np.ndarray, unseen: float) -> None:
        self.weights = np.append(weight, unseen)
        self.vectors = self.counts * weight
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-9)

    def best(self, words: np.ndarray, least: float) -> tuple[float, str] | None:
        """The most similar template that agrees, the first by name among equals."""
        mark = self.mark(words.tolist())
        fits = [k for k, m in enumerate(self.marks) if m == mark]
        if not fits:
            return None
        kinds, n = np.unique(words, return_counts=True)
        place = _known(kinds, self.vocabulary)
        own = self.damped(n) * self.weights[place]
        alike = self.vectors[fits][:, place[place >= 0]] @ own[place >= 0] / np.linalg.norm(own)
        score, name = min((-round(float(x), 9), self.names[k]) for x, k in zip(alike, fits))
        return (-score, name) if -score >= least else None


def _known(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return parts.flatten(), pc.list_parent_indices(parts).to_numpy()


def _rarity(files: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse document frequency of the vocabulary over all files, and of an unseen word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for part in by_size(batch, "text"):
                words, rows = word_hashes(part.column("text"), PLAIN)
                place, row = _known(words, vocabulary), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                pairs = np.unique(row[place >= 0] * len(vocabulary) + place[place >= 0])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    counts = files.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(len(vocabulary) + 1)
    for row in counts:  # one row for each word of the notices
        n[row.word] = row.n
    return np.log((n[-1] + 1) / (n[:-1] + 1)) + 1, float(np.log(n[-1] + 1) + 1)


def _passages(texts: pa.Array, lines: pa.Array, parent: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines from and to which paragraphs reach, and the leading comment of each text. Lines
    without words and ones that name a copyright holder part paragraphs."""
    holder = pc.match_substring_regex(lines, COPYRIGHT).to_numpy(zero_copy_only=False)
    inside = (np.diff(rows) > 0) & ~holder
    fresh = np.append(True, parent[1:] != parent[:-1])
    starts = np.flatnonzero(inside & (fresh | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
    first = np.flatnonzero(fresh)
    head = pc.struct_field(pc.extract_regex(texts, COMMENT), "head")
    size = pc.fill_null(pc.count_substring(pc.utf8_rtrim_whitespace(head), "\n"), -1).to_numpy(zero_copy_only=False) + 1
    held = np.flatnonzero(size)
    top = [first[k] + max(np.flatnonzero(holder[first[k]:first[k] + size[k]]), default=-1) + 1 for k in held]
    return np.stack([starts, ends], 1), np.stack([np.array(top, np.int64), first[held] + size[held]], 1)


def notices_in(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.7,
               texts: dict[str, list[str]] = TEXTS) -> DataFrame:
    """``doc_id, path, license, similarity`` of files with an SPDX tag, or with a passage at
    least ``least`` similar to a notice or licence text and of the same name and version.

    A tag counts first, then a whole text, a paragraph and a line, as a longer passage says
    more (such as "or any later version"); among these the most similar one."""
    short, whole = Templates(notices, False), Templates(texts, True)
    vocabulary = np.union1d(short.vocabulary, whole.vocabulary)
    rarity, unseen = _rarity(files, vocabulary)
    for t in (short, whole):
        t.weigh(rarity[np.searchsorted(vocabulary, t.vocabulary)], unseen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text", 1 << 20):
                column = pc.fill_null(part.column("text"), "")
                lines, parent = _lines(column)
                words, rows = word_hashes(lines, PLAIN)
                place = _known(words, short.vocabulary)
                squares = short.weights[place] ** 2
                total, known = (np.concatenate([[0], np.cumsum(x)]) for x in (squares, squares * (place >= 0)))
                named = np.concatenate([[0], np.cumsum(np.isin(words, list(short.versions)))])
                best: dict[int, tuple[int, float, str]] = {}

                def compare(templates: Templates, rank: int, spans: np.ndarray) -> None:
                    for a, b in spans:
                        found = templates.best(words[rows[a]:rows[b]], least) if a < b and rows[a] < rows[b] else None
                        if found and (rank, found[0]) > best.get(int(parent[a]), (0, 0.0))[:2]:
                            best[int(parent[a])] = rank, *found

                paragraphs, heads = _passages(column, lines, parent, rows)
                single = np.stack([np.arange(len(lines)), np.arange(1, len(lines) + 1)], 1)
                for rank, spans in ((1, single), (2, paragraphs[np.diff(paragraphs)[:, 0] > 1])):
                    a, b = rows[spans[:, 0]], rows[spans[:, 1]]
                    # A repeated word counts for more than its single uses in the length of a
                    # passage, so one with too little in common here has too little at all.
                    some = (named[b] > named[a]) & (b - a > 1) & (known[b] - known[a] >= least ** 2 * (total[b] - total[a]) * 0.999)
                    compare(short, rank, spans[some])
                compare(short, 3, heads)
                compare(whole, 4, heads)
                names = [(p or "").rsplit("/", 1)[-1] for p in part.column("path").to_pylist()]
                files_of = np.array([k for k, name in enumerate(names) if re.match(LICENSE_FILE, name)], np.int64)
                starts = np.append(paragraphs[:, 0], len(lines))  # after the copyright holders
                first = starts[np.searchsorted(starts[:-1], np.searchsorted(parent, files_of))]
                compare(whole, 4, np.stack([first, np.searchsorted(parent, files_of + 1)], 1))
                tags = pc.struct_field(pc.extract_regex(column, TAG), "id")
                for k in np.flatnonzero(pc.is_valid(tags).to_numpy(zero_copy_only=False)):
                    best[int(k)] = 5, 1.0, tags[int(k)].as_py()
                if best:
                    at = pa.array(list(best))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(at), part.column("path").take(at),
                         pa.array([x[2] for x in best.values()]), pa.array([x[1] for x in best.values()])],
                        names=["doc_id", "path", "license", "similarity"])

    return files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text").mapInArrow(run, FOUND)


def licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """``doc_id, path, license, similarity, license_path`` for each row of ``doc_id, path, text``.

    ``license_path`` is the file that states the licence: the file itself or a licence file
    above it. A file with neither, or with a null path and no notice, has nulls. Where a
    directory has several licence files, the most similar notice counts. Rows are told
    apart by id and path; repeated rows get equal results.
    """
    own = written(notices_in(files, notices, least).groupBy("doc_id", "path")
                  .agg(F.max(F.struct("similarity", "license")).alias("own")), "license-notices")
    parts = F.split("path", "/")
    folder = lambda n: F.array_join(F.slice(parts, 1, n), "/")
    above = (own.where(F.element_at(parts, -1).rlike(LICENSE_FILE))
             .groupBy(folder(F.size(parts) - 1).alias("folder"))
             .agg(F.max(F.struct("own.similarity", "own.license", "path")).alias("found")))
    above = written(above, "licensed-folders")
    # Only folders are joined with their ancestors, not each of their files.
    folders = files.where("path is not null").select(folder(F.size(parts) - 1).alias("folder")).distinct()
    steps = F.split("folder", "/")
    inherited = (folders.select(F.col("folder").alias("below"), F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
                 .withColumn("folder", F.array_join(F.slice(F.split("below", "/"), 1, F.col("depth")), "/"))
                 .join(above, "folder").groupBy("below").agg(F.max_by("found", "depth").alias("found")))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & a["path"].eqNullSafe(b["path"])
    rows = files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", folder(F.size(parts) - 1).alias("below"))
    return (rows.join(own, same(rows, own), "left").join(inherited, "below", "left")
            .select(rows["doc_id"], rows["path"], F.coalesce("own.license", "found.license").alias("license"),
                    F.coalesce("own.similarity", "found.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), rows["path"]).otherwise(F.col("found.path")).alias("license_path")))
