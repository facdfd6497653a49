"""Entry points of the streaming jobs.

Each call runs its stream once with ``availableNow`` over the folder's change
log or listings and returns the job's table.  Pass the same ``state_dir`` on
the next run to resume; without one, a new state folder is taken under the
shared folder (a first run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir
from ..streaming import feeds
from .sqlparts import trim as _trim

DEFAULT_EPOCH = "epoch-0001"


def change_feed_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                       epoch: str = DEFAULT_EPOCH) -> DataFrame:
    """Published change rows, one per seq, released once their run succeeds."""
    return feeds.change_feed(spark, root, state_dir or fresh_dir(spark, "change-feed"), epoch)


def upsert_stream(spark: SparkSession, root: str, state_dir: str | None = None, epoch: str = DEFAULT_EPOCH) -> DataFrame:
    """Current state of every listing: the baseline with the published changes applied."""
    return feeds.upsert_state(spark, root, state_dir or fresh_dir(spark, "upsert-stream"), epoch)


def event_dedup_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                       epoch: str = DEFAULT_EPOCH) -> DataFrame:
    """Change events with redeliveries dropped by event id within the epoch."""
    return feeds.dedup_events(spark, root, state_dir or fresh_dir(spark, "event-dedup"), epoch)


def running_counts_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Listing counts per brand, location, area and availability kept as listings stream in."""
    return feeds.running_counts(spark, root, state_dir or fresh_dir(spark, "running-counts"))


def slot_batches_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                        interval_seconds: int = 240) -> DataFrame:
    """Listings per tumbling UTC creation slot with scheduled run keys, kept by a stream."""
    return feeds.slot_counts(spark, root, state_dir or fresh_dir(spark, "slot-batches"), interval_seconds)


def quota_replay_stream(spark: SparkSession, root: str, state_dir: str | None = None, limit: int = 60,
                        window_seconds: int = 60) -> DataFrame:
    """Crawler fetches labelled allowed or refused under a per-crawler fixed-window quota, as a stream."""
    return feeds.quota_stream(spark, root, state_dir or fresh_dir(spark, "quota-stream"), limit, window_seconds)


# ---------------------------------------------------------------------------
# Result statements (DuckDB): the final result of each stream over the whole tables.

PUBLISHED_CHANGE_ROWS_SQL = """
SELECT DISTINCT c.seq, c.event_id, c.run_id, c.listing_id, c.listing_number, c.entity_version, c.operation,
       c.payload_json, c.source_checksum, c.occurred_at
FROM listing_changes c JOIN generation_runs r ON c.run_id = r.id WHERE r.status = 'SUCCESS'
"""

DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT '{DEFAULT_EPOCH}' AS epoch, event_id, seq, listing_id, operation, entity_version, occurred_at
FROM listing_changes
"""


def _current_state_sql() -> str:
    from .sqlparts import utc_text_ts

    ts = utc_text_ts("json_extract_string(payload_json, '$.updatedAt')")
    return f"""
WITH pub AS (
  SELECT DISTINCT c.* FROM listing_changes c JOIN generation_runs r ON c.run_id = r.id WHERE r.status = 'SUCCESS'),
ok AS (SELECT * FROM pub WHERE json_valid(payload_json) AND json_type(payload_json) = 'OBJECT' OR operation = 'DELETE'),
win AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY entity_version DESC, seq DESC) = 1)
SELECT id AS listing_id, listing_number, title, price, status, mileage_km, model_year,
       NULL::BIGINT AS entity_version, updated_at
FROM listings WHERE id NOT IN (SELECT listing_id FROM win)
UNION ALL
SELECT listing_id, json_extract_string(payload_json, '$.listingNumber'), json_extract_string(payload_json, '$.title'),
       TRY_CAST(json_extract(payload_json, '$.price') AS BIGINT), json_extract_string(payload_json, '$.status'),
       TRY_CAST(json_extract(payload_json, '$.mileageKm') AS BIGINT),
       TRY_CAST(json_extract(payload_json, '$.modelYear') AS INTEGER), entity_version, {ts}
FROM win WHERE operation <> 'DELETE'
"""


CURRENT_LISTING_STATE_SQL = _current_state_sql()

RUNNING_DIMENSION_COUNTS_SQL = """
WITH l AS (
  SELECT l.*, b.slug AS brand_slug FROM listings l
  LEFT JOIN car_models m ON l.model_id = m.id LEFT JOIN brands b ON m.brand_id = b.id),
p AS (
  SELECT 'brand' AS dimension, brand_slug AS value FROM l
  UNION ALL SELECT 'location', location_id::VARCHAR FROM l
  UNION ALL SELECT 'area', {area} FROM l
  UNION ALL SELECT 'available', 'AVAILABLE' FROM l WHERE status = 'AVAILABLE')
SELECT dimension, value, count(*)::BIGINT AS count FROM p WHERE value IS NOT NULL GROUP BY dimension, value
""".format(area=_trim("business_area_id"))
