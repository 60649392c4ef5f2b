"""Pages come back from the archive byte for byte."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from strokeflow.llm import warc


def sha(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def check(spark, pages: list, folder: str, least: int = 0) -> None:
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, first string")
    warc.write(df.repartition(3), f"{folder}/a", least)
    index = warc.normalise(spark, f"{folder}/a", f"{folder}/b")
    got = {r.page_id: r for r in warc.read(index).collect()}
    bodies = {i: (html or "").encode() for i, _, html in pages}
    last: dict = {}
    for i in sorted(bodies):
        last[bodies[i]] = i
    assert got.keys() == bodies.keys()
    for i, body in bodies.items():
        shared = len(body) >= least and last[body] != i
        want = ("revisit", last[body], None) if shared else ("response", None, body)
        r = got[i]
        assert (r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) == want
        assert (r.payload_bytes, r.payload_digest) == (len(body), sha(body))
    for r in index.limit(3).collect():  # each member is a gzip file of its own
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.start)
            assert gzip.decompress(f.read(r.length)).startswith(b"WARC/1.1\r\n")


def test_odd_pages(spark, scratch):
    #: Pages made up for the test.
    pages = [(1, "http://a/", None), (2, None, ""), (3, "u\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"), (4, "", "é\x00 <p>"), (5, "x", "é\x00 <p>"), (-6, "x", "é\x00 <p>"), (7, "big", "0123456789" * 500_000)]
    check(spark, pages, f"{scratch}/one")
    check(spark, pages, f"{scratch}/two", least=3)
    check(spark, [], f"{scratch}/three")


def test_given_pages(spark, data_dir, scratch):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet")).collect()
    check(spark, [(r.page_id, r.url, r.html) for r in rows], scratch)
    got = warc.archived_pages(spark, os.path.join(data_dir, "sf0.01"))
    assert got.where(F.col("payload_digest").isNull()).count() == 0
