"""WARC archives: round trips of made-up pages."""

from __future__ import annotations

import base64
import hashlib
import tempfile
from collections import Counter

import pytest

from tablewright.llm import warc

# Made-up pages: NULLs, equal payloads, a line break in a URL, a payload of several chunks.
PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "x\r\ny", ""), (5, "u", "q" * 3_000_000),
         (6, "u", "q" * 3_000_000), (7, "v", "WARC/1.1\r\n\r\n"), (8, "w", "alone"), (8, "w", "alone"), (None, "n", "<p>é</p>")]


@pytest.mark.parametrize("least", [0, 5, 10**9])
def test_records_come_back(spark, least):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS id", "'k' AS sha1")
    archives = warc.write_archives(frame.repartition(3), f"file://{tempfile.mkdtemp(prefix='warc-')}/a", revisit_from=least)
    chunks = warc.read_chunks(archives, chunk=1 << 20).collect()
    payload = lambda h: (h or "").encode()
    top = {}
    for i, _, h in PAGES:
        top[payload(h)] = max(i or -1, top.get(payload(h), -1))
    want, got = Counter(), Counter()
    for i, _, h in PAGES:
        data = payload(h)
        refers = top[data] if len(data) >= least and i is not None and i != top[data] else None
        want[str(i) if i else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
             str(refers) if refers else None, b"" if refers else data] += 1
    single = [c for c in chunks if c.record_id not in ("8",)]
    for c in single:
        if c.last:
            parts = sorted((d for d in single if d.record_id == c.record_id), key=lambda d: d.chunk_no)
            data, running = b"", hashlib.sha1()
            for part in parts:
                data += part.data
                running.update(part.data)
                assert len(part.data) <= 1 << 20 and part.digest == base64.b32encode(running.digest()).decode()
            name = None if c.record_id == "None" or c.record_id is None else c.record_id
            got[name, c.payload_bytes, c.payload_digest, c.refers_to, data] += 1
    for c in chunks:
        if c.record_id == "8":
            got["8", c.payload_bytes, c.payload_digest, c.refers_to, bytes(c.data)] += 1
    assert got == want
    assert all((c.record_type == "revisit") == (c.refers_to is not None) for c in chunks)


def test_no_pages(spark):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(frame).count() == 0
