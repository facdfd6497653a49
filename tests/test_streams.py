"""Streaming jobs: SQL result statements, restarts, late publication and epoch checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from autolot.plans import streams as plans
from autolot.streaming import feeds
from autolot.streaming.keyed_table import KeyedTable
from autolot.tables import SCHEMAS

from .conftest import assert_same_as_sql

CASES = [
    (plans.change_feed_stream, plans.PUBLISHED_CHANGE_ROWS_SQL),
    (plans.event_dedup_stream, plans.DISTINCT_EVENTS_SQL),
    (plans.upsert_stream, plans.CURRENT_LISTING_STATE_SQL),
    (plans.running_counts_stream, plans.RUNNING_DIMENSION_COUNTS_SQL),
]

T = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, medium, job, sql):
    assert_same_as_sql(job(spark, medium), medium, sql)


def _change(seq, run, listing, version=1, op="UPSERT", payload=None):
    body = payload if payload is not None else (
        "null" if op == "DELETE" else f'{{"id": {listing}, "price": {seq * 100}, "status": "AVAILABLE"}}')
    return (seq, f"ev-{seq}", run, listing, f"UC-{listing}", version, op, body, "00", T + dt.timedelta(seconds=seq))


def _run(rid, status):
    return (rid, f"run-{rid}", 1, 0, 0, status, 0, 0, None, T, None)


def _append(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_feed_releases_late_runs_and_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="feed-root-")
    state = tempfile.mkdtemp(prefix="feed-state-") + "/s"
    _append(spark, root, "generation_runs", [_run(1, "SUCCESS"), _run(2, "PARTIAL_FAILED")])
    _append(spark, root, "listing_changes", [_change(1, 1, 10), _change(2, 1, 11), _change(3, 2, 12), _change(1, 1, 10)])

    def seqs():
        return sorted(r.seq for r in feeds.change_feed(spark, root, state, "e1").collect())

    assert seqs() == [1, 2]
    assert seqs() == [1, 2]
    _append(spark, root, "listing_changes", [_change(4, 1, 13), _change(2, 1, 11)])
    assert seqs() == [1, 2, 4]
    _append(spark, root, "generation_runs", [_run(2, "SUCCESS")])
    assert seqs() == [1, 2, 3, 4]
    with pytest.raises(feeds.EpochMismatch):
        feeds.change_feed(spark, root, state, "e2")


def test_replayed_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="feed-root-")
    state = tempfile.mkdtemp(prefix="feed-state-") + "/s"
    _append(spark, root, "generation_runs", [_run(1, "SUCCESS")])
    _append(spark, root, "listing_changes", [_change(1, 1, 10)])
    feed = feeds.CommitGatedFeed(spark, root, state, "e1")
    batch = spark.createDataFrame([_change(1, 1, 10)], SCHEMAS["listing_changes"])
    feed._on_batch(batch, 0)
    feed._on_batch(batch, 0)
    assert [r.seq for r in feed.output().collect()] == [1]


def test_upsert_state_applies_versions_deletes_and_bad_payloads(spark):
    root = tempfile.mkdtemp(prefix="upsert-root-")
    state = tempfile.mkdtemp(prefix="upsert-state-") + "/s"
    listing = (10, "UC-10", 1, 1, "E", "A", "old", None, 2020, dt.date(2020, 1, 1), 5, "디젤", "AT", 7, "KRW",
               None, None, 0, 0, "OK", "AVAILABLE", None, T, T)
    other = (11,) + listing[1:]
    _append(spark, root, "listings", [listing, other])
    _append(spark, root, "generation_runs", [_run(1, "SUCCESS"), _run(2, "FAILED")])
    _append(spark, root, "listing_changes", [
        _change(1, 1, 10, 1), _change(2, 1, 10, 3), _change(3, 1, 10, 2),
        _change(4, 1, 10, 4, payload='{"id": 10, "pri'),  # truncated payload: keeps the previous state
        _change(7, 1, 10, 5, payload="null"),  # no object either
        _change(5, 1, 11, 2, op="DELETE", payload='{"id": 1'), _change(6, 2, 12, 1),  # a delete needs no payload
    ])
    first = {r.listing_id: r for r in feeds.upsert_state(spark, root, state, "e1").collect()}
    assert set(first) == {10}
    assert (first[10].price, first[10].entity_version) == (200, 3)
    again = {r.listing_id: tuple(r) for r in feeds.upsert_state(spark, root, state, "e1").collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_upsert_state_resumed_equals_a_fresh_run(spark):
    root = tempfile.mkdtemp(prefix="upsert-root-")
    state = tempfile.mkdtemp(prefix="upsert-state-")
    listing = (10, "UC-10", 1, 1, "E", "A", "old", None, 2020, dt.date(2020, 1, 1), 5, "디젤", "AT", 7, "KRW",
               None, None, 0, 0, "OK", "AVAILABLE", None, T, T)

    def current(folder):
        return sorted(map(tuple, feeds.upsert_state(spark, root, f"{state}/{folder}", "e1").collect()))

    _append(spark, root, "listings", [listing])
    _append(spark, root, "generation_runs", [_run(1, "SUCCESS"), _run(2, "FAILED")])
    _append(spark, root, "listing_changes", [_change(1, 2, 10, 2), _change(2, 1, 10, 3, op="DELETE")])
    assert current("resumed") == []
    _append(spark, root, "generation_runs", [_run(2, "SUCCESS")])  # version 2 is published after the delete
    _append(spark, root, "listings", [(11,) + listing[1:]])
    assert [r[0] for r in current("resumed")] == [11]
    assert current("resumed") == current("fresh")


def _files(folder):
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


def test_a_small_batch_rewrites_only_its_buckets(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("x").alias("x"))

    table = KeyedTable(spark, f"{tmp_path}/t", "k", "k bigint, x bigint", newest, buckets=32)
    assert table.rows().isEmpty() and table.version() == -1
    table.merge(spark.range(1000).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("x")), 0)
    before = _files(f"{tmp_path}/t/rows")
    batch = spark.createDataFrame([(k, 2) for k in (3, 500, 2000)] + [(4, 0)], "k bigint, x bigint")
    table.merge(batch, 5)
    table.merge(batch.withColumn("x", F.lit(9).cast("bigint")), 5)  # the same version again
    written = {os.path.dirname(f) for f in _files(f"{tmp_path}/t/rows") - before}
    assert len(written) <= 4 and table.version() == 5
    assert dict(map(tuple, table.rows().collect())) == {**dict.fromkeys(range(1000), 1), 3: 2, 500: 2, 2000: 2}
    table.merge(batch.limit(0), 6)
    assert table.version() == 6 and table.rows().count() == 1001


def test_held_rows_are_written_once_and_released_in_place(spark):
    root, state = tempfile.mkdtemp(prefix="feed-root-"), tempfile.mkdtemp(prefix="feed-state-") + "/s"
    _append(spark, root, "generation_runs", [_run(1, "SUCCESS"), _run(2, "RUNNING"), _run(3, "RUNNING")])
    _append(spark, root, "listing_changes", [_change(1, 1, 10), _change(2, 2, 11), _change(3, 3, 12)])
    feed = feeds.CommitGatedFeed(spark, root, state, "e1")
    feed.run()
    held = _files(feed.log)
    _append(spark, root, "listing_changes", [_change(4, 1, 13), _change(5, 2, 14)])
    _append(spark, root, "generation_runs", [_run(2, "SUCCESS")])
    through = feed.last_version()
    feed.run()
    assert held < _files(feed.log) and not any("waits_for=2" in f or "waits_for=3" in f for f in _files(feed.log) - held)
    assert sorted(r.seq for r in feed.output().collect()) == [1, 2, 4, 5]
    assert sorted(r.seq for r in feed.output(after=through).collect()) == [2, 4, 5]


def test_folders_of_held_rows_do_not_follow_the_number_of_runs(spark):
    root, state = tempfile.mkdtemp(prefix="feed-root-"), tempfile.mkdtemp(prefix="feed-state-") + "/s"
    _append(spark, root, "generation_runs", [_run(i, "RUNNING") for i in range(1, 101)])
    _append(spark, root, "listing_changes", [_change(i, i, i) for i in range(1, 101)])
    feed = feeds.CommitGatedFeed(spark, root, state, "e1")
    feed.run()
    assert feed.output().isEmpty() and len({os.path.dirname(f) for f in _files(feed.log)}) <= 20
    _append(spark, root, "generation_runs", [_run(7, "SUCCESS"), _run(99, "SUCCESS")])
    feed.run()
    assert sorted(r.seq for r in feed.output().collect()) == [7, 99]


def test_slot_stream_equals_batch(spark, small):
    from autolot.plans import feeds as feed_plans

    state = tempfile.mkdtemp(prefix="slots-") + "/s"
    streamed = sorted(map(tuple, feeds.slot_counts(spark, small, state, 3600).collect()))
    batch = sorted(map(tuple, feed_plans.slot_batches(spark, small, 3600).collect()))
    assert streamed == batch and streamed


def test_quota_stream_equals_batch(spark, small):
    from autolot.plans import pages as page_plans
    from autolot.plans import streams as stream_plans

    state = tempfile.mkdtemp(prefix="quota-") + "/s"
    for limit, window in [(60, 60), (2, 30)]:
        streamed = sorted(map(tuple, stream_plans.quota_replay_stream(spark, small, state + str(limit), limit, window).collect()))
        batch = sorted(map(tuple, page_plans.quota_replay(spark, small, limit, window).collect()))
        assert streamed == batch and streamed


def test_quota_windows_go_on_in_the_next_run(spark):
    from autolot.operators import pages

    root, state = tempfile.mkdtemp(prefix="quota-root-"), tempfile.mkdtemp(prefix="quota-state-") + "/s"
    rows = [(i, "hot" if i % 3 else f"c{i % 2}", 1, "u", "text/html", 200, T + dt.timedelta(seconds=i * 0.7), "")
            for i in range(90)]
    for part in (rows[:31], rows[31:33], rows[33:]):
        _append(spark, root, "crawled_pages", part)
        streamed = sorted(map(tuple, feeds.quota_stream(spark, root, state, 4, 10).collect()))
    whole = spark.createDataFrame(rows, SCHEMAS["crawled_pages"])
    assert streamed == sorted(map(tuple, pages.quota_replay(whole, 4, 10).collect())) and len(streamed) == 90
    _append(spark, root, "crawled_pages", [(99, *rows[1][1:])])
    with pytest.raises(Exception, match="out of time order"):
        feeds.quota_stream(spark, root, state, 4, 10)


def _split_copy(spark, source, names, parts):
    """A table folder whose listed tables are stored as several files, the others copied as they are."""
    root = tempfile.mkdtemp(prefix="split-root-")
    for name in ["brands", "car_models", "locations", "listings", "listing_changes", "generation_runs"]:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.repartition(parts) if name in names else df.coalesce(1)).write.parquet(f"{root}/{name}.parquet")
    return root


def test_counts_and_dedup_over_many_micro_batches(spark, small):
    root = _split_copy(spark, small, {"listings", "listing_changes"}, 4)
    counts = sorted(map(tuple, feeds.running_counts(spark, root, tempfile.mkdtemp() + "/c", max_files=1).collect()))
    assert_rows = sorted(map(tuple, plans.running_counts_stream(spark, small).collect()))
    assert counts == assert_rows
    events = feeds.dedup_events(spark, root, tempfile.mkdtemp() + "/d", "e1", max_files=1)
    assert events.count() == events.select("event_id").distinct().count()
    assert events.count() == spark.read.parquet(f"{small}/listing_changes.parquet").select("event_id").distinct().count()


def test_redelivered_events_are_dropped_after_any_time(spark):
    root, state = tempfile.mkdtemp(), tempfile.mkdtemp() + "/events"
    _append(spark, root, "listing_changes", [_change(1, 1, 10), _change(2, 1, 11), _change(2, 1, 11)])
    first = feeds.dedup_events(spark, root, state, "e1")
    assert sorted(r.event_id for r in first.collect()) == ["ev-1", "ev-2"]
    # Two days later one of them comes again, beside an event that is late.
    late = _change(86_400 * 2, 2, 12)
    _append(spark, root, "listing_changes", [late])
    feeds.dedup_events(spark, root, state, "e1")
    _append(spark, root, "listing_changes", [_change(1, 1, 10), _change(3, 1, 13), late])
    for _ in range(2):  # the second run finds nothing new
        rows = feeds.dedup_events(spark, root, state, "e1").collect()
        assert sorted(r.event_id for r in rows) == ["ev-1", f"ev-{86_400 * 2}", "ev-2", "ev-3"] and rows[0].epoch == "e1"
