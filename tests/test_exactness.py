"""Answers that have to be exact: products, JSON text, text round trips, repeated and late input."""

from __future__ import annotations

import itertools

import math

from pyspark.sql import functions as F
from strokeflow.plans import drawings
from strokeflow.sources.delimited import scan_delimited, write_delimited
from strokeflow.streaming import jobs


def test_only_whole_json_values_are_messages(spark):
    part = '{"ms":1,"x":2,"y":3}'
    #: Payloads made up for the test.
    payloads = {
        "ok": '{"parts":[%s]}' % part, "after": '{"parts":[]} junk', "two": '{"parts":[]},{"parts":[]}', "close": '{"parts":[]}],[1',
        "repeated": '{"a":1,"a":2,"parts":[%s]}' % part, "empty": "", "blank": "  ", "null": "null", "long": '{"parts":[%s]}' % ",".join([part] * 400_000),
    }
    rows = spark.createDataFrame([(k, 1, v) for k, v in payloads.items()], "message_key string, client_id long, payload string")
    bad = drawings.rejected_messages_of(rows.withColumn("received_at", F.current_timestamp()))
    assert {r.message_key: r.reason for r in bad.select("message_key", "reason").collect()} == {
        "after": "malformed", "two": "malformed", "close": "malformed", "empty": "malformed", "blank": "malformed", "null": "no_parts",
    }


def test_any_text_survives_delimited_files(spark, scratch):
    texts = [None, "", " a ", '"', 'a"b', "a\tb", "a,b", "line\r\nfeed\n", "\\", "null", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for sep, header in ((",", True), ("\t", False)):
        path = f"{scratch}/{header}"
        write_delimited(df, path, sep, header)
        back = scan_delimited(spark, path, df.schema, sep, header, multi_line=True)
        assert [r.t for r in back.orderBy("i").collect()] == texts


def test_each_ingest_run_keeps_the_others(spark, scratch):
    def run(keys: list[str], run_id: str) -> set:
        rows = spark.createDataFrame([(k, 1, '{"parts":[{"ms":1,"x":2,"y":3}]}') for k in keys], "message_key string, client_id long, payload string")
        drawings.ingest_messages_to(rows.withColumn("received_at", F.current_timestamp()), f"{scratch}/log", f"{scratch}/seen", f"{scratch}/bad", run_id)
        lines = spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/log").collect()
        return {r.value.split(",")[0] for r in lines}

    first = run(["a", "b"], "01")
    assert len(first) == 2 and run(["a", "b"], "01") == first
    assert len(run(["b", "c"], "1")) == 3 and len(run(["a", "b"], "01")) == 3


def test_a_late_press_corrects_a_published_stroke(spark, scratch):
    number = itertools.count()

    def batch(*events: tuple[int, str]) -> list[int]:
        rows = spark.createDataFrame([(1, s, s, k, s, s) for s, k in events], "client_id long, seq long, ms long, kind string, x int, y int")
        jobs.sessionize_batch(rows.withColumn("received_at", F.current_timestamp()), scratch, next(number))
        return sorted({r.stroke_seq for r in jobs.strokes_table(spark, scratch).collect()})

    assert batch((5, "down"), (6, "move"), (10, "up")) == [5]
    assert batch((7, "down")) == [7]
