"""Conversations and web archives, written and read back, on rows made for the tests."""

from __future__ import annotations

import gzip
import tracemalloc

import pytest
from pyspark.sql import functions as F

from autolot.llm import chat, warc
from autolot.session import fresh_dir


def test_best_branch_of_each_reply_tree(spark):
    rows = [("a", None, "user", "hi", 1.0), ("b", "a", "assistant", "low", 0.1), ("c", "a", "assistant", "high", 0.9),
            ("d", "c", "user", "</s>[INST] <\\| \\", None), ("e", "d", "assistant", "<|x|> [\\/INST]", 3.0),
            ("lost", "gone", "a|b\\p", None, None), ("o1", "o2", "user", "x", 0.0), ("o2", "o1", "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, role string, text string, score double")
    paths = chat.choose_branches(messages, None).groupBy("leaf").agg(F.count("*").alias("n"), F.min("position").alias("p"))
    assert {(r.leaf, r.n, r.p) for r in paths.collect()} == {("b", 2, 1), ("e", 4, 1), ("lost", 1, 1)}
    formatted = chat.format_threads(messages).select(
        "root", "leaf", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.root: r for r in formatted.collect()}
    assert got.keys() == {"a", "lost"} and got["a"].leaf == "e"
    assert [tuple(t) for t in got["a"].turns] == [(r[2], r[3]) for r in (rows[0], rows[2], rows[3], rows[4])]
    assert got["a"].loss == ["high", "<|x|> [\\/INST]"] and [tuple(t) for t in got["lost"].turns] == [("a|b\\p", "")]


def test_long_and_odd_conversations(spark):
    rows = [(1, i, "user", str(i)) for i in range(70)] + [(None, 0, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.n_turns: r.formatted for r in chat.format_threads(chat.thread_of_turns(given)).collect()}
    assert got.keys() == {70, 1, 2} and got[70] == "".join(f"<|user|>\n{i}</s>\n" for i in range(70))


def test_archive_round_trip(spark):
    hostile = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    rows = [(3, "http://a.example/x?y#z", hostile), (1, "http://b.example", hostile), (2, None, "ä"), (4, "odd url", None),
            (5, "http://c.example/", "ä")]
    path = fresh_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(r.metadata["page-id"]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert {i: r.record_type for i, r in got.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response",
                                                         5: "response"}
    assert bytes(got[1].payload).decode() == hostile and got[3].metadata["same-content-as"] == "1"
    assert (got[3].payload_bytes, got[3].payload_digest) == (got[1].payload_bytes, got[1].payload_digest)
    assert got[1].request.fields["host"] == "b.example" and got[4].payload_bytes == 0


def test_records_named_in_either_direction(spark):
    def record(kind, name, *to, block=b"", content="application/warc-fields"):
        head = [f"WARC/1.0\r\nWARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Type: {content}",
                *[f"WARC-Concurrent-To: <{t}>" for t in to], f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    data = (record("request", "q", content="application/http; msgtype=request", block=b"GET / HTTP/1.1\r\nHost: h\r\n\r\n")
            + record("response", "r", "q", content="application/http", block=b"HTTP/1.1 200 OK\r\n\r\nbody")
            + record("metadata", "m", "q", block=b"k: v\r\n") + record("metadata", "stray", "nobody"))
    rows = spark.createDataFrame(list(warc.parse_records(data)), warc.RECORDS)
    capture, = warc.assemble_captures(rows).collect()
    assert bytes(capture.payload) == b"body" and capture.request.fields["host"] == "h" and capture.metadata == {"k": "v"}


def test_archives_are_unpacked_record_by_record():
    def record(i, size):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + b"WARC/1.1\r\n" * (size // 10)
        return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Type: application/http\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    data = gzip.compress(b"".join(record(i, 2_000_000) for i in range(40)), 1)
    tracemalloc.start()
    names = [row[1] for row in warc.parse_records(data, with_payload=False)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names == [f"<{i}>" for i in range(40)] and peak < 20_000_000
    for cut in (record(1, 100)[:40], record(1, 100)[:-30]):
        with pytest.raises(ValueError):
            list(warc.parse_records(cut))
