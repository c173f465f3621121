import base64
import hashlib

import pytest

from bankflow.llm import url_templates, warc_store

PAGES = "page_id long, url string, html string, digest int, header string"


def test_web_records_come_back_exactly(spark, folder):
    html = ["<p>a</p>", "", None, "<p>a</p>", "é" * 70_000, "<p>b</p>", "<p>a</p>", "<p>a</p>"]
    ids = [5, 3, 2, 4, 9, 1, None, 4]
    pages = [(i, None if i == 3 else f"http://x.org/{i}\r\nWARC-Type: forged", h, 1, "x") for i, h in zip(ids, html)]
    warc_store.write_store(spark.createDataFrame(pages, PAGES), folder)
    rows = warc_store.read_store(spark, folder).collect()
    assert len(rows) == len(pages)
    got = {r.page_id: r for r in rows}
    for i, h in zip(ids, html):
        assert bytes(got[i].payload) == (h or "").encode()
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 4), 4: ("response", None), 3: ("revisit", 2), 2: ("response", None), 9: ("response", None),
        1: ("response", None), None: ("response", None)}
    for r in rows:
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and block[length:] == b"\r\n\r\n"
        assert block[:length].endswith(bytes(r.payload) if r.record_type == "response" else b"\r\n\r\n")
        digest = base64.b32encode(hashlib.sha1(bytes(r.payload)).digest())
        assert b"sha1:" + digest + b"\r\n" in head + b"\r\n"
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_small_payloads_are_never_revisits(spark, folder):
    pages = spark.createDataFrame([(k, "u", "same", 1, "x") for k in range(3)], PAGES)
    warc_store.write_store(pages, folder, revisit_bytes=5)
    assert {r.record_type for r in warc_store.read_store(spark, folder).collect()} == {"response"}


def test_damaged_payload_is_noticed(spark, tmp_path, folder):
    warc_store.write_store(spark.createDataFrame([(1, "u", "text", 1, "x")], PAGES), folder)
    stored = spark.read.parquet(f"{folder}/payloads")
    stored.selectExpr("digest", "cast('other' as binary) as payload").write.parquet(f"{folder}-2/payloads")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{folder}-2/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc_store.read_store(spark, f"{folder}-2").collect()


def test_no_pages(spark, folder):
    warc_store.write_store(spark.createDataFrame([], PAGES), folder)
    assert warc_store.read_store(spark, folder).count() == 0
    assert url_templates.judge_urls(spark.createDataFrame([], PAGES), {"com/": "allow"}).count() == 0


RULES = {"com/": "allow", "bad.com/": "block", "ok.bad.com/x/": "allow"}


def test_rules_and_parts_of_addresses(spark):
    urls = ["http://A.com/", "https://bad.com/x/1", "https://ok.bad.com/x/1?q=/", "https://ok.bad.com/y#f", "http://notbad.com/",
            "http://bad.com", "mailto:x@y.com", None, "", "HTTP://Ü.Bad.COM/É/?", "x://a.org?u=http://bad.com/", "http://h.com\n/a\nb"]
    pages = spark.createDataFrame([(k, u, "", 0, "") for k, u in enumerate(urls)], PAGES)
    got = {r.page_id: tuple(r)[1:] for r in url_templates.judge_urls(pages, RULES).collect()}
    assert got == {
        0: ("a.com", "/", "com/", "allow"), 1: ("bad.com", "/x/1", "bad.com/", "block"),
        2: ("ok.bad.com", "/x/1", "ok.bad.com/x/", "allow"), 3: ("ok.bad.com", "/y", "bad.com/", "block"),
        4: ("notbad.com", "/", "com/", "allow"), 5: ("bad.com", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("Ü.bad.com", "/É/", "bad.com/", "block"),
        10: ("a.org", "", None, "allow"), 11: ("h.com\n", "/a\nb", None, "allow")}


def test_rules_do_not_block_other_rare_sections(spark):
    paths = [f"/{s}/{'abcdefgh'[k]}.html" for s in ("es", "fr") for k in range(4)] + ["/de/x.html", "/it/y.html"]
    paths += [f"/en/{'q' * k}.html" for k in range(1, 400)]
    pages = spark.createDataFrame([(k, f"http://a.net{p}", "", 0, "") for k, p in enumerate(paths)], PAGES)
    got = url_templates.judge_urls(pages, {"net/es/": "block", "net/fr/": "block"}).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(8))


def test_varying_segments_become_wildcards(spark):
    rows = [("h", f"/news/{k}/{'ab'[k % 2]}{'xyzuvw'[k % 6]}") for k in range(40)] + [("h", f"/u{'q' * k}/") for k in range(60)]
    got = url_templates.path_templates(spark.createDataFrame(rows, "host string, path string"), least_rows=10)
    assert {tuple(r.template) for r in got.collect()} == {("news", "0", "*"), ("*",)}


def test_bad_templates_and_alike_branches(spark):
    def rows(template, good, bad):
        return [("h", template, 0)] * good + [("h", template, 1)] * bad

    data = rows(["ads", "*"], 2, 90) + rows(["art", "*"], 300, 3) + rows(["m", "p"], 1, 6) + rows(["m", "q"], 2, 40) + rows(["new"], 0, 1)
    found = url_templates.rejected_templates(spark.createDataFrame(data, "host string, template array<string>, bad long"))
    # Alone, m/p has too few URLs to be rejected; merged with m/q, which is alike, it has enough.
    assert {tuple(r.template) for r in found.collect()} == {("ads", "*"), ("m", "p"), ("m", "q")}
