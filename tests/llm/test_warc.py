"""Archives written and read back, and their bytes against the format's rules."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import re

import pytest

from cartoflux.llm.warc import read_pages, read_segments, write_archives

TRAP = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nxyz"  # made up: a page that looks like records
HTMLS = [None, "", "\n", "a\n", "a\r\n\r\n", "é" * 40, TRAP, "<p>one</p>\n<p>two</p>\n", "same page", " line\r", "x" * 5000, "\n" * 30]


def _rows():
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(HTMLS)]
    rows += [(100 + i, None if i % 2 else "http://a.example/\r\nWARC-Type: x", "same page") for i in range(20)]
    return rows + [(-7, "http://example.org/first", "é" * 40), (None, "http://example.org/no-id", "same page"), (100, None, "another page, same id")]


def _expected(rows, min_bytes):
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if p is not None and (h or "") == (html or "")]
        first = min(same) if page is not None and len(data) >= min_bytes else page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, len(data), digest, "response" if first == page else "revisit", None if first == page else first))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("min_bytes", "chunk_bytes"), [(0, 7), (10, 1 << 20)])
def test_round_trip(spark, scratch_dir, min_bytes, chunk_bytes):
    pages = spark.createDataFrame(_rows(), "page_id bigint, url string, html string").repartition(3)
    write_archives(pages, f"{scratch_dir}/a", min_bytes, chunk_bytes)
    assert sorted(map(tuple, read_pages(spark, f"{scratch_dir}/a").collect()), key=repr) == _expected(_rows(), min_bytes)

    segments = read_segments(spark, f"{scratch_dir}/a").where("record_type = 'response'").collect()
    assert max(len(s.payload) for s in segments) <= chunk_bytes
    texts = {}
    for s in sorted(segments, key=lambda s: s.chunk):
        texts.setdefault(s.record_id, []).append(bytes(s.payload))
    assert b"".join(texts["<urn:page:6>"]).decode() == TRAP
    assert b"".join(texts["<urn:page:10>"]) == b"x" * 5000


def test_records_follow_the_format(spark, scratch_dir):
    pages = spark.createDataFrame(_rows(), "page_id bigint, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch_dir}/b", chunk_bytes=1000)
    data = b"".join(gzip.open(name).read() for name in glob.glob(f"{scratch_dir}/b/*.gz"))
    kinds = []
    while data:  # every record is a head, as many bytes as it states, and two line ends
        head, _, data = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
        kinds.append(re.search(rb"WARC-Type: (\w+)", head)[1].decode())
    assert kinds.count("continuation") == 4
    assert kinds.count("response") + kinds.count("revisit") == len(_rows())


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch_dir}/c")
    assert read_pages(spark, f"{scratch_dir}/c").collect() == []
