"""Archives of pages: an exact round trip, and records that hold other records."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from matchlake.llm.warc import base32_sha1, header, read_records, write_pages
from matchlake.session import scratch_path


def record(content: bytes, kind: bytes = b"resource") -> bytes:
    return b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(content), content)


def plain_records(data: bytes) -> list[tuple[int, bytes]]:
    at, found = 0, []
    while data[at:at + 7] == b"WARC/1.":
        head, _, rest = data[at:].partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        if len(rest) < size + 4:
            break
        found.append((at, rest[:size]))
        at += len(head) + 8 + size
    return found


def test_pages_come_back_whole(spark):
    odd = "x WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3 + "é" * 50_000
    rows = [(1, "u1", "same"), (2, "u 2\r\nX: y", "same"), (3, None, "other"), (4, "u4", None), (5, "u5", ""),
            (6, "u6", odd), (None, "u7", "same"), (8, "u8", "WARC/1.")]
    path = scratch_path(spark, "archive")
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    found = {}
    for r in read_records(spark, path).select("content", *[header("head", h).alias(h[5:8]) for h in (
            "WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest")]).collect():
        found[r["Rec"]] = (r["Typ"], r["Ref"], r["Pay"], bytes(r["content"]).partition(b"\r\n\r\n")[2].decode())
    last = {"same": 2, "": 5}
    assert len(found) == len(rows)
    for page, _, html in rows:
        html = html or ""
        digest = "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first = last.get(html, page)
        expected = (("response", None, digest, html) if first == page
                    else ("revisit", f"<urn:page:{first}>", digest, ""))
        assert found[f"<urn:page:{'' if page is None else page}>"] == expected


def test_only_records_on_the_chain_count(spark, tmp_path):
    inner = record(b"inner")
    files = {
        "nested": record(b"a") + record(inner + inner) + record(b"\xff\x00WARC/1.0\r\n") + record(b"z") * 40,
        "ends_inside": record(inner[:-4]) + record(b"after") + record(record(inner)[:-4]) + record(b"last"),
        "cut": record(b"a") + record(b"long" * 99)[:-30],
        "no_start": b"junk" + record(b"a"),
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        rows = read_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, data in files.items():
        found = sorted((r.offset, bytes(r.content)) for r in rows if r.file.endswith(f"/{name}"))
        assert found == plain_records(data), name


def test_digest(spark):
    row = spark.range(1).select(base32_sha1(F.col("id").cast("string"))).first()
    assert row[0] == base64.b32encode(hashlib.sha1(b"0").digest()).decode()


def test_no_pages(spark):
    path = scratch_path(spark, "archive")
    write_pages(spark.createDataFrame([], "page_id long, url string, html string, head string"), path)
    assert read_records(spark, path).count() == 0
