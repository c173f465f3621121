import io
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from samples import ODD, documents, prose
from tokenizers import Tokenizer

from bankflow.llm import packing, token_archive
from bankflow.llm.separator_scan import document_lengths
from bankflow.llm.tokens import Encoder
from bankflow.llm.words import own_copy


def plain(tokenizer, texts):
    return [x.ids for x in Encoder(tokenizer).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_those_of_whole_texts(tokenizer):
    texts = ODD + ["a  x    y", " lead", "trail ", "x\n y\n\n z", "we'll  'll\t\tq", "a\u00a0b \u2003 c", "<|endoftext|> hi",
                   "a \u0085b", "\x1c a \x1cb", "\n", "a,b ,c!! d", *map(prose, range(20))]
    ids, rows = Encoder(tokenizer, remember=50).encode(pa.array(texts), end_id=9)
    for k, want in enumerate(plain(tokenizer, texts)):
        assert list(ids[rows[k]:rows[k + 1]]) == want + [9]


def test_special_strings_as_the_tokenizer_does(tokenizer):
    texts = ["a <|endoftext|> b", None, "c", "<|endoftext|><|endoftext|>", "", "d <|endof text|>"]
    library = Tokenizer.from_file(tokenizer)
    ids, rows = Encoder(tokenizer).encode(pa.array(texts), 9, specials=True)
    for k, text in enumerate(texts):
        assert list(ids[rows[k]:rows[k + 1]]) == library.encode(text or "", add_special_tokens=False).ids + [9]


def test_archive_round_trip(spark, tokenizer, folder):
    texts = ODD + [prose(1)] * 3 + [prose(2, 9000)]
    docs = documents(spark, texts).unionByName(documents(spark, ["no id"]).selectExpr(
        "cast(null as bigint) as doc_id", "text", "n", "id", "start", "label", "lines", "row", "host", "template", "path"))
    token_archive.write_archive(docs.repartition(5), folder, tokenizer, end_id=0)
    index = token_archive.read_index(spark, folder)
    rows = sorted(token_archive.read_documents(index, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    start = 0
    for row, want in zip(rows, plain(tokenizer, ["no id", *texts])):
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want + [0]
        start += len(want) + 1
    one = token_archive.read_documents(index.where("doc_id = 9"), folder).collect()
    assert len(one) == 1 and one[0].ids == rows[10].ids


def test_archive_of_nothing(spark, tokenizer, folder):
    token_archive.write_archive(documents(spark, []), folder, tokenizer)
    assert token_archive.read_documents(token_archive.read_index(spark, folder), folder).count() == 0


def test_archive_rejects_another_dictionary(spark, tokenizer, tmp_path, folder):
    token_archive.write_archive(documents(spark, [prose(k) for k in range(30)]), folder, tokenizer)
    (tmp_path / "store" / "dictionary").write_bytes(b"another")
    with pytest.raises(Exception, match="another dictionary"):
        token_archive.read_documents(token_archive.read_index(spark, folder), folder).collect()


def check_packing(rows, sizes, limits):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(sizes)
    for doc_id, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == sizes[doc_id]
            at += r.length
        assert at == sizes[doc_id]
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits.tokens and len(own) <= limits.segments
        assert sum(r.loss_tokens for r in own) <= limits.loss_tokens
    return Counter(sum(r.length for r in own) for own in sequences.values())


def test_packing_fills_sequences(spark, tokenizer):
    texts = ODD + [prose(k, 5 + 37 * k % 900) for k in range(150)]
    limits = packing.Limits(tokens=256, segments=40, loss_tokens=256)
    rows = packing.pack(documents(spark, texts).repartition(2), tokenizer, 1, limits, block_tokens=20_000).collect()
    ids = plain(tokenizer, texts)
    lengths = check_packing(rows, {k: len(x) + 1 for k, x in enumerate(ids)}, limits)
    assert all(n & (n - 1) == 0 for n in lengths) and lengths[256] > 0.8 * sum(lengths.values())
    for r in rows:
        want = np.array(ids[r.doc_id] + [1], "<u4")[r.start:r.start + r.length]
        assert zlib.crc32(r.ids) == zlib.crc32(want.tobytes())


def test_packing_keeps_all_limits_for_instructions(spark, tokenizer):
    texts = [prose(k, 10 + k % 50) for k in range(200)]
    asked = [prose(-k, 3 + 7 * k % 60) if k % 9 else None for k in range(200)]
    limits = packing.Limits(tokens=512, segments=6, loss_tokens=300)
    rows = packing.pack(documents(spark, texts, question=asked), tokenizer, 1, limits, cut=False, context="question").collect()
    sizes = {k: len(a) + len(b) + 1 for k, (a, b) in enumerate(zip(plain(tokenizer, texts), plain(tokenizer, asked)))}
    check_packing(rows, sizes, limits)
    assert len(rows) == 200  # nothing fits badly enough to be cut
    assert len({r.sequence_id for r in rows}) <= 1.25 * max(sum(sizes.values()) / 512, 200 / 6, sum(r.loss_tokens for r in rows) / 300) + 1


def test_packing_of_nothing(spark, tokenizer):
    assert packing.pack(documents(spark, []), tokenizer, 1).count() == 0


def test_packing_needs_little_more_memory_than_the_ids():
    sizes = np.full(2_000, 1_000)
    ids = np.arange(sizes.sum(), dtype=np.uint32)
    held = [(pa.array(np.arange(len(sizes))), ids, sizes, sizes)]
    tracemalloc.start()
    total = sum(pa.compute.sum(rows.column("length")).as_py() for rows, _ in packing._block(held, packing.Limits(), True, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == len(ids) and peak < 3 * ids.nbytes


def test_kept_ids_do_not_keep_their_texts():
    rows = pa.record_batch({"doc_id": pa.array([5, None, 7]), "text": ["x" * 1_000_000] * 3})
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, rows.schema) as stream:
        stream.write_batch(rows)
    sent = io.BytesIO(sent.getvalue().to_pybytes())
    tracemalloc.start()
    received = pa.ipc.open_stream(sent).read_next_batch()
    kept = own_copy(received.column("doc_id").slice(1))
    del received
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept.to_pylist() == [None, 7] and held < 1_000_000


def test_separator_scan_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    want, paths = [], []
    for name, size, last in (("a", 5000, True), ("b", 777, False), ("empty", 0, False), ("whole", 300, None)):
        ids = rng.integers(1, 40, size).astype("<u2")
        if last is None:
            ids[:] = 5  # no end id at all
        else:
            ids[rng.random(size) < 0.01] = 0
            ids[-1:] = 0 if last else 3
        (tmp_path / name).write_bytes(ids.tobytes())
        paths.append(f"file://{tmp_path}/{name}")
        bounds = [0, *(np.flatnonzero(ids == 0) + 1)] + ([size] if size and ids[-1] else [])
        want += [(name, k, a, b - a, bool(ids[b - 1] == 0)) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
    files = spark.createDataFrame([(p, 1) for p in [*paths, paths[0], None]], "path string, ids int")
    got = document_lengths(files, 0, width=2, block_bytes=64).collect()
    assert sorted((r.path.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(want)
