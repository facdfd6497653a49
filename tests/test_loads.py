"""Load operators on built rows: replays, conflicts, mirror gaps, admission rules and strict bundles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from autolot.operators import loads


def test_upsert_replay_changes_nothing(spark):
    target = spark.createDataFrame([(1, 10, "A"), (2, 20, "A")], "id bigint, price bigint, status string")
    batch = spark.createDataFrame(
        [(1, 11, "B", 2, 5, "UPSERT"), (1, 12, "C", 1, 9, "UPSERT"), (2, None, None, 1, 3, "DELETE"), (3, 30, "A", 1, 4, "UPSERT")],
        "id bigint, price bigint, status string, entity_version bigint, seq bigint, operation string")
    once = loads.keyed_upsert(target, batch, "id", ["entity_version", "seq"], operation="operation")
    twice = loads.keyed_upsert(once, batch, "id", ["entity_version", "seq"], operation="operation")
    expected = [(1, 11, "B"), (3, 30, "A")]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_swapped_identity_is_a_conflict_and_blocks_the_append(spark):
    target = spark.createDataFrame([(1, "UC-1"), (2, "UC-2")], "id bigint, listing_number string")
    batch = spark.createDataFrame([(1, "UC-1"), (2, "UC-9"), (3, "UC-1"), (4, "UC-4"), (5, "UC-5"), (6, "UC-5")],
                                  "id bigint, listing_number string")
    report = {(r.id, r.action) for r in loads.classify_immutable_rows(batch, target, "id", "listing_number").collect()}
    # UC-1 is paired with ids 1 and 3 inside the batch, so both rows conflict.
    assert report == {(1, "conflict"), (2, "conflict"), (3, "conflict"), (4, "insert"), (5, "conflict"), (6, "conflict")}
    path = tempfile.mkdtemp(prefix="immutable-") + "/t"
    target.write.parquet(path)
    rep = loads.classify_immutable_rows(batch, spark.read.parquet(path), "id", "listing_number")
    with pytest.raises(loads.ConflictError):
        loads.append_if_clean(rep, batch, path)
    assert spark.read.parquet(path).count() == 2


def test_changed_checksum_is_a_conflict(spark):
    t = dt.datetime(2025, 1, 1)
    schema = "event_id string, run_id bigint, operation string, listing_id bigint, entity_version bigint, " \
             "occurred_at timestamp, source_checksum string"
    log = spark.createDataFrame([("a", 1, "UPSERT", 1, 1, t, "x"), ("b", 1, "UPSERT", 2, 1, t, "y")], schema)
    batch = spark.createDataFrame([("a", 1, "UPSERT", 1, 1, t, "x"), ("b", 1, "UPSERT", 2, 1, t, "CHANGED"),
                                   ("c", 1, "UPSERT", 3, 1, t, "z"), ("d", 1, "UPSERT", 4, 1, t, "p"),
                                   ("d", 1, "UPSERT", 4, 2, t, "p")], schema)
    got = {r.event_id: r.action for r in loads.classify_events(batch, log).collect()}
    assert got == {"a": "skip", "b": "conflict", "c": "insert", "d": "conflict"}


def test_backfill_from_first_gap_and_unknown_mirror_ids_fail(spark):
    source = spark.createDataFrame([(i, f"e{i}") for i in range(1, 8)], "seq bigint, event_id string")
    mirror = spark.createDataFrame([("e1",), ("e2",), ("e4",)], "event_id string")
    assert [r.seq for r in loads.first_missing_from(source, mirror).orderBy("seq").collect()] == [3, 4, 5, 6, 7]
    full = source.select("event_id")
    assert loads.first_missing_from(source, full).count() == 0
    with pytest.raises(Exception):
        loads.first_missing_from(source, full.union(spark.createDataFrame([("zz",)], "event_id string"))).collect()


def test_admission_rules(spark):
    runs = spark.createDataFrame(
        [(1, "done", 5, 1, 5, "SUCCESS"), (2, "half", 5, 6, 10, "PARTIAL_FAILED"), (3, "later", 5, 11, 15, "FAILED")],
        "id bigint, run_key string, requested_count bigint, sequence_start bigint, sequence_end bigint, status string")
    listings = spark.createDataFrame([(20,)], "id bigint")
    requests = spark.createDataFrame(
        [(1, "done", 5), (2, "done", 6), (3, "half", 5), (4, "later", 5), (5, "fresh", 3), (6, "has space", 3),
         (7, "x" * 121, 3), (8, "키", 3)],
        "request_no bigint, run_key string, requested_count bigint")
    got = {r.request_no: (r.decision, r.range_start, r.range_end)
           for r in loads.batch_admission(requests, runs, listings).collect()}
    assert got == {1: ("replay", None, None), 2: ("rejected", None, None), 3: ("resume", 6, 10),
                   4: ("rejected", None, None), 5: ("rejected", None, None), 6: ("rejected", None, None),
                   7: ("rejected", None, None), 8: ("rejected", None, None)}
    clean = runs.filter(F.col("status") == "SUCCESS")
    new = loads.batch_admission(requests.filter("request_no = 5"), clean, listings).first()
    assert (new.decision, new.range_start, new.range_end) == ("new", 21, 23)


def test_of_equal_versions_the_first_in_the_batch_counts(spark):
    target = spark.createDataFrame([(1, 0)], "id bigint, price bigint")
    for operations, want in [(["UPSERT", "DELETE"], [(1, 5)]), (["DELETE", "UPSERT"], [])]:
        batch = spark.createDataFrame([(1, 5, 2, op) for op in operations], "id bigint, price bigint, version bigint, op string")
        assert [tuple(r) for r in loads.keyed_upsert(target, batch, "id", ["version"], "op").collect()] == want
