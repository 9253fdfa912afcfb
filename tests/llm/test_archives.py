"""WARC archives: round trips of pages, and records and archives that are damaged."""

import base64
import hashlib
import io

import pytest
import zstandard

from marketflow.llm import warc_archives as W

SCHEMA = "page_id long, url string, html string, digest string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "another column") for i, url, html in rows], SCHEMA)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_pages_come_back_and_copies_refer_to_the_first(spark):
    rows = [(5, "http://a/", "<p>one</p>"), (2, "http://b/\r\nWARC-Type: x", "<p>one</p>"), (9, None, None), (7, "", ""),
            (3, "http://é/", "ünï " * 50_000), (2, "http://c/", "other"), (None, "http://d/", "<p>one</p>"), (5, "http://a/", "<p>one</p>")]
    got = sorted(map(tuple, W.archived_pages(pages(spark, rows)).collect()), key=str)
    first = {"<p>one</p>": 2, "": 7}
    want = []
    for i, _, html in rows:
        html = html or ""
        copy = i is not None and first.get(html, i) < i
        want.append((i, len(html.encode()), digest(html), "revisit" if copy else "response", first[html] if copy else None))
    assert got == sorted(want, key=str)


def test_contents_and_addresses_are_stored_whole(spark, tmp_path):
    rows = [(i, f"http://host/{i} b", f"page {i} " * (i % 7)) for i in range(300)]
    archives = W.write_archives(W.stored_once(pages(spark, rows), smallest=10**6), str(tmp_path / "archives"), "2024-01-01T00:00:00Z")
    got = W.read_archives(archives).collect()
    assert {r.problem for r in got} == {None}
    assert sorted((r.record_id, r.uri, bytes(r.payload).decode()) for r in got) == sorted(
        (f"urn:x-page:{i}", url.replace(" ", "%20"), html) for i, url, html in rows)


def test_small_contents_are_never_revisits(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    got = {r.page_id: r.refers_to for r in W.archived_pages(pages(spark, rows), smallest=3).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark):
    assert W.archived_pages(pages(spark, [])).count() == 0


def record(html="text"):
    return W.page_record(1, "http://a/", html, hashlib.sha1(html.encode()).digest(), None, "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("change, reason", [
    (lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1", 1), "version"),
    (lambda r: r.replace(b"WARC-Date", b"Date"), "warc-date"),
    (lambda r: r[:-1], "Content-Length differs"),
    (lambda r: r.replace(b"\r\n\r\ntext", b"\r\n\r\ntexts"), "Content-Length differs"),
    (lambda r: r.replace(b"\r\n\r\ntext", b"\r\n\r\ntexs"), "digest"),
    (lambda r: r.replace(b"Content-Length: 4", b"Content-Length: 3"), "HTTP length"),
    (lambda r: r.replace(b"Content-Length: ", b"Content-Length: -", 1), "no valid"),
])
def test_damaged_records_say_what_is_wrong(change, reason):
    assert W.parse_record(record())["payload"] == b"text"
    with pytest.raises(ValueError, match=reason):
        W.parse_record(change(record()))


def test_archives_without_dictionary_and_cut_off_ones(spark, tmp_path):
    whole = b"".join(zstandard.compress(record(f"text {i}")) for i in range(3))
    assert [W.parse_record(r)["payload"] for r in W.frames(io.BytesIO(whole))] == [b"text 0", b"text 1", b"text 2"]
    (tmp_path / "cut.warc.zst").write_bytes(whole[:-9])
    got = W.read_archives(spark.createDataFrame([(str(tmp_path / "cut.warc.zst"),)], "archive string")).collect()
    assert [r.payload and bytes(r.payload) for r in got] == [b"text 0", b"text 1", None]
    assert got[2].problem.startswith("unreadable frame")
