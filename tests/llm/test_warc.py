"""Archives: round trips, revisits and payloads of many chunks.  The pages are made up."""

from __future__ import annotations

import gzip
import io
import os
import tempfile
from hashlib import sha1

import duckdb
import pytest

from tests.compare import assert_same
from wayfarer.llm import queries, warc
from wayfarer.llm.warc import payload_chunks, read_archives, read_records, write_archives


def archive(spark, rows, schema="page_id long, url string, html string"):
    files = write_archives(payload_chunks(spark.createDataFrame(rows, schema)), tempfile.mkdtemp(prefix="wayfarer-warc-"))
    return files, read_archives(files).collect()


def test_payloads_return_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    texts = {1: "é" * 1700, 2: None, 3: "", 4: "x" * 1000, 5: "WARC/1.1\r\n\r\n" * 300, 6: "x" * 1000, 7: "short", 8: "short"}
    _, chunks = archive(spark, [(i, f"https://a.example/{i} é\r\n", t) for i, t in texts.items()])
    found = {}
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk_no)):
        before = found.get(int(c.record_id), b"")
        assert c.chunk_no == len(before) // 1000
        whole = found[int(c.record_id)] = before + bytes(c.data or b"")
        if c.record_type == "response":
            assert (c.payload_bytes, c.payload_digest) == (len(whole), sha1(whole).hexdigest())
    assert found == {i: b"" if i == 4 else (t or "").encode() for i, t in texts.items()}
    assert [(c.refers_to, c.payload_bytes, c.payload_digest) for c in chunks if c.record_type == "revisit"] == [
        ("6", 1000, sha1(b"x" * 1000).hexdigest())]


def test_odd_rows(spark):
    rows = [(None, None, "y" * 2000), (3, None, "y" * 2000), (3, None, "y" * 2000), (2, "", "y" * 2000), (None, None, None)]
    files, chunks = archive(spark, rows)
    assert sorted((c.record_id or "", c.record_type, c.refers_to or "") for c in chunks) == [
        ("", "response", ""), ("", "revisit", "3"), ("2", "revisit", "3"), ("3", "response", ""), ("3", "response", "")]
    assert sum(f.n_records for f in files.collect()) == 5
    assert archive(spark, [])[1] == []


def test_records_of_other_writers():
    """Another order and case of headers, other record types, and a record that is cut off."""
    info = b"WARC/1.0\r\nContent-Length: 3\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nabc\r\n\r\n"
    rows = list(read_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(info) * 2))))
    assert [(r["record_id"], r["record_type"], r["data"]) for r in rows] == [("urn:uuid:1", "warcinfo", b"abc")] * 2
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(info[:-6])))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_archived_pages_match_sql(spark, root, name):
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    assert_same(queries.archived_pages(spark, folder).toPandas(), con.sql(queries.ARCHIVED_PAGES_SQL).df())
