"""Entry points of the load-bookkeeping and change-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feeds
from .context import Tables


def committed_changes(spark: SparkSession, root: str, after: int = 0, until: int | None = None) -> DataFrame:
    """Published change events (run SUCCESS) with their run key, one per seq, in (after, until]."""
    t = Tables(spark, root)
    return feeds.committed_changes(t.changes, t.runs, after, until)


def run_event_feed(spark: SparkSession, root: str, after: int = 0, until: int | None = None) -> DataFrame:
    """Every run status change in (after, until] with its run's key, id range and start time."""
    t = Tables(spark, root)
    return feeds.run_event_feed(t.run_events, t.runs, after, until)


def run_feed_pages(spark: SparkSession, root: str, after: int = 0, until: int | None = None, limit: int = 50) -> DataFrame:
    """The run event feed as the chain of pages that its readers follow."""
    t = Tables(spark, root)
    return feeds.run_feed_pages(t.run_events, t.runs, after, until, limit)


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row dataset summary."""
    t = Tables(spark, root)
    return feeds.dataset_stats(t.listings, t.changes, t.runs, t.run_events, t.brands, t.models, t.locations)


def feed_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Highest listing id, published change seq and run event id."""
    t = Tables(spark, root)
    return feeds.feed_watermarks(t.listings, t.changes, t.runs, t.run_events)


def latest_run_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every run that has events."""
    t = Tables(spark, root)
    return feeds.latest_run_state(t.run_events, t.runs)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Status path of every run in event order, with retries flagged."""
    return feeds.run_history(Tables(spark, root).run_events)


def key_set_diff(spark: SparkSession, root: str) -> DataFrame:
    """Change-log listing ids with no listing, and run-range listing ids with no change."""
    t = Tables(spark, root)
    return feeds.key_set_diff(t.changes, t.listings, t.runs)


def change_feed_page(spark: SparkSession, root: str, after_seq: int = 0, until_seq: int | None = None,
                     limit: int = 100) -> DataFrame:
    """One cursor page of published changes with has_more, next cursor and the fixed bound."""
    t = Tables(spark, root)
    return feeds.change_feed_page(t.changes, t.runs, after_seq, until_seq, limit)


def run_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Listings and events of every run against its requested count."""
    t = Tables(spark, root)
    return feeds.run_count_check(t.runs, t.listings, t.changes)


def recoverable_runs(spark: SparkSession, root: str, as_of=None, stale_seconds: int = 300,
                     limit: int = 10) -> DataFrame:
    """The first runs to recover by reserved range."""
    return feeds.recoverable_runs(Tables(spark, root).runs, as_of, stale_seconds, limit)


def slot_batches(spark: SparkSession, root: str, interval_seconds: int = 240) -> DataFrame:
    """Listings grouped into tumbling UTC slots by creation time, with scheduled run keys."""
    return feeds.slot_batches(Tables(spark, root).listings, "created_at", interval_seconds)


# ---------------------------------------------------------------------------
# Result statements (DuckDB) for the jobs above with their default parameters.

PUBLISHED_CHANGES_SQL = """
SELECT DISTINCT c.seq, c.event_id, c.run_id, r.run_key, c.operation, c.listing_id, c.listing_number,
       c.entity_version, c.occurred_at, c.source_checksum
FROM listing_changes c JOIN generation_runs r ON c.run_id = r.id
WHERE r.status = 'SUCCESS' AND c.seq > 0
"""

RUN_EVENTS_WITH_RUNS_SQL = """
SELECT e.event_id, e.run_id, r.run_key, e.status, r.requested_count, r.sequence_start, r.sequence_end,
       e.primary_count, e.mirror_count, e.error_message, r.started_at, e.occurred_at, e.finished_at
FROM run_events e JOIN generation_runs r ON e.run_id = r.id WHERE e.event_id > 0
"""

RUN_FEED_PAGES_SQL = """
WITH e AS (SELECT DISTINCT event_id FROM run_events WHERE event_id > 0 AND run_id IN (SELECT id FROM generation_runs)),
n AS (SELECT event_id, (row_number() OVER (ORDER BY event_id) - 1) // 50 + 1 AS page_no FROM e),
p AS (SELECT page_no, list(event_id ORDER BY event_id) AS event_ids, max(event_id) AS last FROM n GROUP BY page_no)
SELECT page_no, coalesce(lag(last) OVER (ORDER BY page_no), 0)::BIGINT AS after_id,
       (SELECT max(event_id) FROM run_events) AS until_id, len(event_ids)::BIGINT AS returned,
       page_no < max(page_no) OVER () AS has_more,
       CASE WHEN page_no < max(page_no) OVER () THEN last END AS next_after, event_ids
FROM p
"""

DATASET_SUMMARY_SQL = """
WITH c AS (SELECT c.seq, coalesce(r.status = 'SUCCESS', false) AS pub
           FROM listing_changes c LEFT JOIN generation_runs r ON c.run_id = r.id)
SELECT (SELECT count(*) FROM listings)::BIGINT AS listings, (SELECT count(*) FROM brands)::BIGINT AS brands,
       (SELECT count(*) FROM car_models)::BIGINT AS models, (SELECT count(*) FROM locations)::BIGINT AS locations,
       (SELECT count(*) FROM listings WHERE status = 'AVAILABLE')::BIGINT AS available,
       (SELECT count(DISTINCT seq) FROM c WHERE pub)::BIGINT AS published_changes,
       (SELECT count(DISTINCT seq) FROM c WHERE NOT pub)::BIGINT AS pending_changes,
       (SELECT count(*) FROM generation_runs WHERE status <> 'SUCCESS')::BIGINT AS incomplete_runs,
       (SELECT coalesce(max(id), 0) FROM listings)::BIGINT AS latest_listing_id,
       (SELECT coalesce(max(event_id), 0) FROM run_events)::BIGINT AS latest_run_event_id,
       (SELECT max(updated_at) FROM listings) AS latest_update
"""

FEED_WATERMARKS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM listings)::BIGINT AS listing_id,
       (SELECT coalesce(max(c.seq), 0) FROM listing_changes c JOIN generation_runs r ON c.run_id = r.id
         WHERE r.status = 'SUCCESS')::BIGINT AS change_seq,
       (SELECT coalesce(max(event_id), 0) FROM run_events)::BIGINT AS run_event_id
"""

LATEST_RUN_STATE_SQL = """
SELECT r.run_key, e.run_id, e.event_id AS latest_event_id, e.status, e.primary_count, e.mirror_count,
       e.error_message, e.finished_at
FROM run_events e JOIN generation_runs r ON e.run_id = r.id
QUALIFY row_number() OVER (PARTITION BY e.run_id ORDER BY e.event_id DESC) = 1
"""

RUN_STATUS_PATHS_SQL = """
WITH p AS (
  SELECT run_id, list(status ORDER BY event_id) AS path, min(occurred_at) AS first_at, max(occurred_at) AS last_at
  FROM run_events GROUP BY run_id)
SELECT run_id, path, len(path)::BIGINT AS transitions,
       coalesce(list_position(path, 'RUNNING') IS NOT NULL AND EXISTS (
         SELECT 1 FROM range(2, len(path) + 1) t(i)
         WHERE path[i] = 'RUNNING' AND len(list_filter(path[1:i - 1], lambda s: s <> 'RUNNING')) > 0), false) AS retried,
       first_at, last_at
FROM p
"""

CHANGE_KEY_GAPS_SQL = """
WITH src AS (SELECT DISTINCT listing_id FROM listing_changes),
tgt AS (SELECT DISTINCT l.id AS listing_id FROM listings l JOIN generation_runs r
          ON l.id BETWEEN r.sequence_start AND r.sequence_end)
SELECT listing_id, 'missing' AS side FROM src WHERE listing_id NOT IN (SELECT id FROM listings)
UNION ALL
SELECT listing_id, 'extra' AS side FROM tgt WHERE listing_id NOT IN (SELECT listing_id FROM src)
"""

FIRST_CHANGE_PAGE_SQL = """
WITH pub AS (SELECT DISTINCT c.seq, c.event_id, c.listing_id FROM listing_changes c
             JOIN generation_runs r ON c.run_id = r.id WHERE r.status = 'SUCCESS'),
b AS (SELECT coalesce(max(seq), 0) AS hi FROM pub),
rng AS (SELECT pub.* FROM pub, b WHERE seq > 0 AND seq <= b.hi),
pg AS (SELECT * FROM rng ORDER BY seq LIMIT 100)
SELECT seq, event_id, listing_id, (SELECT count(*) FROM rng) > 100 AS has_more,
       (SELECT max(seq) FROM pg) AS next_after, (SELECT hi FROM b)::BIGINT AS until_seq
FROM pg
"""

RUN_COUNTS_SQL = """
WITH inr AS (SELECT r.id AS run_id, count(l.id) AS n FROM generation_runs r
             LEFT JOIN listings l ON l.id BETWEEN r.sequence_start AND r.sequence_end GROUP BY r.id),
ev AS (SELECT run_id, count(DISTINCT seq) AS n FROM listing_changes
       WHERE operation = 'UPSERT' AND entity_version = 1 GROUP BY run_id)
SELECT r.id AS run_id, r.requested_count, coalesce(inr.n, 0)::BIGINT AS listings_in_range,
       coalesce(ev.n, 0)::BIGINT AS events,
       coalesce(coalesce(inr.n, 0) = r.requested_count AND coalesce(ev.n, 0) = r.requested_count, false) AS ok
FROM generation_runs r LEFT JOIN inr ON inr.run_id = r.id LEFT JOIN ev ON ev.run_id = r.id
"""

RECOVERABLE_RUNS_SQL = """
WITH c AS (
  SELECT id, run_key, status, sequence_start FROM generation_runs
  WHERE status IN ('FAILED', 'PARTIAL_FAILED')
     OR (status = 'RUNNING' AND started_at <= (SELECT max(started_at) FROM generation_runs) - INTERVAL 300 SECOND))
SELECT (row_number() OVER (ORDER BY sequence_start, id))::INTEGER AS rank, id, run_key, status, sequence_start
FROM c QUALIFY rank <= 10
"""

LISTING_SLOTS_SQL = """
WITH s AS (SELECT to_timestamp(floor(epoch_us(created_at) / 240000000) * 240) AS slot_start FROM listings)
SELECT slot_start, 'scheduled:240000:' || strftime(slot_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS run_key,
       count(*)::BIGINT AS row_count
FROM s GROUP BY slot_start
"""
