"""Web pages in WARC archives, as a table of chunks.

A payload of any size is handled as rows of (record, chunk number, data), none larger
than a megabyte.  Each chunk carries the size and the SHA-1 digest of the payload up to
its end, so the last one has those of the whole payload and no step ever holds it all.

Archives are compressed record by record, which lets a reader start at any record.
Writers name files at random and report them when they are complete, so what a lost or
repeated task has left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from wayfarer.llm.token_files import _store

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # of payload, after which a writer starts another file
BATCH_BYTES = 8 << 20

CHUNKS = ("record_id string, chunk_no int, data binary, record_type string, target_uri string, refers_to string, "
          "payload_bytes bigint, payload_digest string, is_last boolean")


def payload_chunks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 1000) -> DataFrame:
    """The chunks of every page's payload, in order within a partition.

    Of pages with equal payloads of at least `revisit_bytes`, that with the largest id is
    a response (all of them, if several share that id); the others revisit it and have a
    single chunk without data.  A null payload counts as empty, and has one empty chunk.
    """
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"), body.alias("body"))
    named = named.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body").cast("long")})
    # Copies are found by digests alone; each payload moves once, by its page's id.
    light = named.where(F.col("size") >= revisit_bytes).select("id", "digest", "size")
    latest = light.groupBy("digest", "size").agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = light.join(latest, ["digest", "size"]).where("NOT id <=> latest").select(
        F.col("id").alias("copy"), F.col("digest").alias("copied"), F.col("latest").cast("string").alias("refers_to")).distinct()
    rows = named.join(revisits, F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copied")), "left")
    stored = F.col("refers_to").isNull()
    last = F.when(stored, F.greatest(F.ceil(F.col("size") / CHUNK_BYTES), F.lit(1)) - 1).otherwise(0).cast("int")
    rows = rows.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    return rows.select(
        F.col("id").cast("string").alias("record_id"), "chunk_no",
        F.when(stored, F.substring("body", F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).alias("data"),
        F.when(stored, "response").otherwise("revisit").alias("record_type"), "target_uri", "refers_to",
        F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        (F.col("chunk_no") == F.col("last")).alias("is_last"))


def _uri(record_id: str | None) -> str:
    return "<urn:null>" if record_id is None else f"<urn:row:{quote(record_id, safe='')}>"


def _record_id(uri: str | None) -> str | None:
    """The id in a record's URI; other archives' URIs are ids as they are."""
    if uri is None or uri == "<urn:null>":
        return None
    inner = uri.strip("<>")
    return unquote(inner[8:]) if inner.startswith("urn:row:") else inner


def _head(row: dict, date: str) -> bytes:
    """A record's headers and those of the HTTP response that it holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    stored = row["record_type"] == "response"
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": _uri(row["record_id"]), "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"] and quote(row["target_uri"], safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Refers-To": None if stored else _uri(row["refers_to"]),
        "WARC-Profile": None if stored else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (row["payload_bytes"] if stored else 0),
    }
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", http]).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the records of `payload_chunks` as archives under `folder`, which all workers
    share.  Returns one row for each file: path and n_records."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, n, size = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz", 0, 0
            store, place = _store(path)
            store.create_dir(os.path.dirname(place), recursive=True)
            with store.open_output_stream(place, compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    packer = zlib.compressobj(wbits=31)
                    out.write(packer.compress(_head(row, date)))
                    while True:
                        out.write(packer.compress(row["data"] or b""))
                        if row["is_last"]:
                            break
                        row = next(rows)
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    n, size, row = n + 1, size + row["payload_bytes"], next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    # The list of files is kept, so no later step writes them again.
    return chunks.mapInArrow(write, "path string, n_records bigint").checkpoint()


def _fields(file) -> tuple[dict[str, str], int]:
    """Header fields up to an empty line, by their names in lower case, and their size."""
    fields, size = {}, 0
    while True:
        line = file.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()


def _hex(digest: str | None) -> str | None:
    """A `sha1:` digest in base 32 as hexadecimal digits."""
    kind, _, value = (digest or "").partition(":")
    return base64.b32decode(value.upper()).hex() if kind.lower() == "sha1" and len(value) == 32 else None


def read_records(file) -> Iterator[dict]:
    """The chunks of all records of an uncompressed archive stream."""
    while line := file.readline():
        if not line.strip():
            continue  # records end with empty lines
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        warc, _ = _fields(file)
        left = int(warc["content-length"])
        row = {"record_id": _record_id(warc.get("warc-record-id")), "record_type": warc.get("warc-type"),
               "target_uri": warc.get("warc-target-uri"), "refers_to": _record_id(warc.get("warc-refers-to"))}
        http = {}
        if left and warc.get("content-type", "").startswith("application/http"):
            http, size = _fields(file)
            left -= size
        if row["record_type"] == "revisit":
            file.read(left)
            size = http.get("content-length", "")
            yield row | {"chunk_no": 0, "data": None, "payload_bytes": int(size) if size.isdigit() else None,
                         "payload_digest": _hex(warc.get("warc-payload-digest")), "is_last": True}
            continue
        digest, size, number = sha1(), 0, 0
        while True:
            data = file.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"record {row['record_id']} is cut off")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield row | {"chunk_no": number, "data": data, "payload_bytes": size, "payload_digest": digest.hexdigest(),
                         "is_last": not left}
            number += 1
            if not left:
                break


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of the archives in column `path`, read as streams.

    Columns: record_id, chunk_no (from 0), data, record_type, target_uri, refers_to (the
    record that a revisit stands for), payload_bytes and payload_digest (of the payload up
    to the end of this chunk; of the whole payload where is_last).  A revisit has one chunk
    without data, with the size and digest that its headers state.
    """
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = to_arrow_schema(_parse_datatype_string(CHUNKS))

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _store(path)
                held, size = [], 0
                with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in read_records(file):
                        held.append(row)
                        size += len(row["data"] or b"") + 200
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("path").repartition(n, "path").mapInArrow(read, CHUNKS)
