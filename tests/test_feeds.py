"""Change-feed and run-bookkeeping jobs against their SQL result statements and built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from autolot.operators import feeds
from autolot.plans import feeds as plans

from .conftest import assert_same_as_sql

CASES = [
    (plans.committed_changes, plans.PUBLISHED_CHANGES_SQL),
    (plans.run_event_feed, plans.RUN_EVENTS_WITH_RUNS_SQL),
    (plans.run_feed_pages, plans.RUN_FEED_PAGES_SQL),
    (plans.dataset_stats, plans.DATASET_SUMMARY_SQL),
    (plans.feed_watermarks, plans.FEED_WATERMARKS_SQL),
    (plans.latest_run_state, plans.LATEST_RUN_STATE_SQL),
    (plans.run_history, plans.RUN_STATUS_PATHS_SQL),
    (plans.key_set_diff, plans.CHANGE_KEY_GAPS_SQL),
    (plans.change_feed_page, plans.FIRST_CHANGE_PAGE_SQL),
    (plans.run_count_check, plans.RUN_COUNTS_SQL),
    (plans.recoverable_runs, plans.RECOVERABLE_RUNS_SQL),
    (plans.slot_batches, plans.LISTING_SLOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_result_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, root), root, sql)


def test_run_feed_pages_within_bounds(spark, small):
    ids = sorted({r.event_id for r in plans.run_event_feed(spark, small).collect()})
    pages = plans.run_feed_pages(spark, small, after=ids[2], until=ids[9], limit=3).orderBy("page_no").collect()
    assert [p.event_ids for p in pages] == [ids[3:6], ids[6:9], ids[9:10]]
    assert [(p.after_id, p.next_after, p.has_more) for p in pages] == [
        (ids[2], ids[5], True), (ids[5], ids[8], True), (ids[8], None, False)]
    empty = plans.run_feed_pages(spark, small, after=ids[-1], until=ids[-1] + 5).collect()
    assert [(p.page_no, p.returned, p.has_more, p.event_ids) for p in empty] == [(1, 0, False, [])]
    with pytest.raises(ValueError):
        plans.run_feed_pages(spark, small, after=5, until=4)


def test_slot_of_last_millisecond(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 11, 9, 59, 59, 999000),)], "created_at timestamp")
    row = feeds.slot_batches(df, "created_at", 3600).first()
    assert row.run_key == "scheduled:3600000:2026-08-11T09:00:00.000Z"


def test_change_page_chain_covers_published_once(spark, medium):
    t_changes = spark.read.parquet(f"{medium}/listing_changes.parquet")
    t_runs = spark.read.parquet(f"{medium}/generation_runs.parquet")
    seen, after = [], 0
    bound = None
    while True:
        rows = feeds.change_feed_page(t_changes, t_runs, after, bound, 500).collect()
        if not rows:
            break
        bound = rows[0].until_seq
        assert all(r.until_seq == bound for r in rows)
        seen += [r.seq for r in rows]
        after = rows[0].next_after
        if not rows[0].has_more:
            break
    expected = sorted(r.seq for r in feeds.committed_changes(t_changes, t_runs).collect())
    assert seen == expected


def test_range_below_after_is_refused(spark, medium):
    t_changes = spark.read.parquet(f"{medium}/listing_changes.parquet")
    t_runs = spark.read.parquet(f"{medium}/generation_runs.parquet")
    with pytest.raises(ValueError):
        feeds.change_feed_page(t_changes, t_runs, 10, 5)


def test_ids_in_ranges_matches_brute_force(spark):
    ranges = [(1, 0, 5), (2, 1000, 3100), (3, 3100, 3100), (4, 9, 2)]
    ids = list(range(0, 4000, 7)) + [3100]
    got = sorted(
        (r.id, r.run) for r in feeds.ids_in_ranges(
            spark.createDataFrame([(i,) for i in ids], "id bigint"), "id",
            spark.createDataFrame(ranges, "run int, s bigint, e bigint"), "s", "e", bucket=64).collect()
    )
    want = sorted((i, run) for i in ids for run, s, e in ranges if s <= i <= e)
    assert got == want


def test_retry_path_is_flagged(spark):
    rows = [(1, 7, "RUNNING"), (2, 7, "PARTIAL_FAILED"), (3, 7, "RUNNING"), (4, 7, "SUCCESS"),
            (5, 8, "RUNNING"), (6, 8, "SUCCESS")]
    df = spark.createDataFrame(
        [(e, r, s, 0, 0, None, dt.datetime(2025, 1, 1, 0, 0, e), None) for e, r, s in rows],
        "event_id bigint, run_id bigint, status string, primary_count bigint, mirror_count bigint, "
        "error_message string, occurred_at timestamp, finished_at timestamp",
    )
    got = {r.run_id: (r.path, r.retried, r.transitions) for r in feeds.run_history(df).collect()}
    assert got[7] == (["RUNNING", "PARTIAL_FAILED", "RUNNING", "SUCCESS"], True, 4)
    assert got[8] == (["RUNNING", "SUCCESS"], False, 2)


def test_feed_scan_prunes_payload_text(spark, medium):
    df = plans.committed_changes(spark, medium, after=5)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "payload_json" not in plan
    assert any(line.startswith("PushedFilters") and "GreaterThan(seq,5)" in line for line in plan.splitlines())
