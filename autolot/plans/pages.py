"""Entry points of the jobs over saved crawler pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as pg
from ..operators import quality
from . import sqlparts as _sql
from .context import Tables
from ..session import checkpointed


def _html(spark: SparkSession, root: str) -> DataFrame:
    return pg.parsed_html(Tables(spark, root).pages)


def html_listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listing card of every saved HTML page."""
    return pg.listing_cards(_html(spark, root))


def html_listing_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing detail article, with year and mileage from anywhere on its page."""
    return pg.listing_details(_html(spark, root))


def html_faq_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per FAQ article of every saved HTML page."""
    return pg.faq_items(_html(spark, root))


def html_run_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per run-event article of every saved HTML page."""
    return pg.run_events(_html(spark, root))


def html_change_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per change-event article of every saved HTML page."""
    return pg.change_events(_html(spark, root))


def html_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """Next and detail links of every saved HTML page, resolved against the page URL."""
    return pg.page_links(_html(spark, root))


def json_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing document of every accepted JSON listing page."""
    return pg.listing_page_rows(spark, Tables(spark, root).pages).drop("fetched_at")


def json_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """JSON listing pages that were rejected, with the reason."""
    return pg.listing_page_check(Tables(spark, root).pages).filter(F.col("reason").isNotNull()) \
        .select("page_id", "crawl_id", "reason")


def ingest_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: candidate cards, invalid, duplicate and valid unique ones."""
    return pg.ingest_accounting(pg.card_candidates(Tables(spark, root).pages))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Listings against the records collected from board pages, by id."""
    t = Tables(spark, root)
    records = pg.collected_records(pg.card_candidates(t.pages)).withColumnRenamed("car_id", "id")
    cols = ["listing_number", "status", "model_year", "mileage_km"]
    return quality.snapshot_diff(t.listings.select("id", *cols), records.select("id", *cols), "id", cols)


def html_api_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Latest HTML card per car against the latest JSON API row per listing id."""
    t = Tables(spark, root)
    cols = ["listing_number", "status", "model_year", "mileage_km"]
    html = pg.latest_by(pg.listing_cards(pg.parsed_html(t.pages)).select("page_id", "ordinal", "car_id", *cols), "car_id", t.pages,
                        "ordinal")
    api = pg.latest_by(pg.listing_page_rows(spark, t.pages).select("page_id", "position", "id", *cols), "id", t.pages,
                       "position")
    diff = quality.snapshot_diff(html.withColumnRenamed("car_id", "id"), api, "id", cols)
    return diff.select(
        F.col("a_rows").alias("html_rows"), F.col("b_rows").alias("api_rows"),
        F.col("only_a").alias("only_html"), F.col("only_b").alias("only_api"), "differing",
    )


def faq_groups(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """FAQ items grouped by brand with categories and ids in first-seen order."""
    return pg.faq_groups(pg.faq_items(_html(spark, root)), brand)


def page_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl of change-feed JSON pages: pages, items, completion and broken-chain flags."""
    return pg.cursor_page_audit(Tables(spark, root).pages)


def quota_replay(spark: SparkSession, root: str, limit: int = 60, window_seconds: int = 60) -> DataFrame:
    """Every crawler fetch labelled allowed or refused under a per-crawl fixed-window quota."""
    return pg.quota_replay(Tables(spark, root).pages, limit, window_seconds)


def crawl_collect(spark: SparkSession, root: str, current: str | None = None, out: str | None = None) -> DataFrame:
    """Collect listing records from all saved board pages into a current-record table.

    Every candidate card is classed once; the per-crawl counts (candidates =
    invalid + duplicate + kept) are written next to the table, and the kept
    records are merged with the current-record table read from ``current``
    (none: an empty table) and written to a new folder.  A record remembers when
    it was fetched, so collecting an older crawl later changes nothing that a
    newer one said.  Returns the current records.
    """
    from ..session import fresh_dir

    t = Tables(spark, root)
    base = out or fresh_dir(spark, "crawl-collect")
    candidates = checkpointed(pg.card_candidates(t.pages))
    pg.ingest_accounting(candidates).write.mode("errorifexists").parquet(f"{base}/counts")
    records = pg.collected_records(candidates)
    if current:
        records = records.unionByName(spark.read.parquet(current))
    pg.current_records(records).write.mode("errorifexists").parquet(f"{base}/current")
    return spark.read.parquet(f"{base}/current").drop("fetched_at")


def change_pages_collect(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collect the change events of all saved change-feed pages into one table per dataset epoch.

    Under ``out`` stand the table ``events`` (a folder per epoch) and, for each
    collection, the reports ``counts`` (candidates = invalid + duplicate + kept),
    ``rejected`` pages and ``unseen`` (published source events that no page
    holds).  Only events that the table lacks are added, so collecting the same
    pages again changes nothing.  Returns the table's current events, each
    checked against the change log.
    """
    from ..operators import feeds
    from ..session import fresh_dir
    from ..tables import is_directory

    t = Tables(spark, root)
    base = out or fresh_dir(spark, "change-pages")
    report = f"{base}/reports/{uuid.uuid4().hex}"
    checked = pg.change_page_check(t.pages)
    checked.filter(F.col("reason").isNotNull()).select("page_id", "crawl_id", "reason").write.parquet(f"{report}/rejected")
    candidates = checkpointed(pg.change_page_events(checked))
    kept = pg.latest_page_events(candidates.filter("valid").drop("valid"))
    pg.change_page_counts(candidates, kept).write.parquet(f"{report}/counts")
    feeds.published_changes(t.changes, t.runs).select("seq", "event_id").join(kept, "event_id", "left_anti") \
        .write.parquet(f"{report}/unseen")
    table = f"{base}/events"
    place = ["dataset_epoch", "event_id", "fetched_at", "page_id", "position"]
    new = kept.join(spark.read.schema(kept.schema).parquet(table), place, "left_anti") if is_directory(spark, table) else kept
    new.write.mode("append").partitionBy("dataset_epoch").parquet(table)
    current = pg.latest_page_events(spark.read.schema(kept.schema).parquet(table))
    return pg.with_source_state(current, t.changes).select(
        "dataset_epoch", "event_id", "seq", "listing_id", "listing_number", "operation", "entity_version",
        "occurred_at", "source_checksum", "page_id", "source_state")


# ---------------------------------------------------------------------------
# Result statements (DuckDB) for the jobs above that SQL can state.

CURSOR_CHAIN_AUDIT_SQL = """
WITH p AS (
  SELECT crawl_id, page_no, page_id,
         coalesce(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END, 0) AS items,
         TRY_CAST(json_extract(body, '$.meta.has_more') AS BOOLEAN) AS has_more,
         json_extract_string(body, '$.meta.until_seq') AS until_seq,
         json_extract_string(body, '$.meta.dataset_epoch') AS epoch,
         json_extract_string(body, '$.meta.after_seq') AS after_seq
  FROM crawled_pages
  WHERE http_status = 200 AND lower(content_type) LIKE 'application/json%'
    AND regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/api/v1/changes'
    AND json_valid(body) AND json_type(body, '$.meta') = 'OBJECT'),
w AS (
  SELECT *, lag(after_seq) OVER (PARTITION BY crawl_id ORDER BY page_no, page_id) AS prev_after,
         first_value(until_seq) OVER (PARTITION BY crawl_id ORDER BY page_no, page_id) AS first_until,
         first_value(epoch) OVER (PARTITION BY crawl_id ORDER BY page_no, page_id) AS first_epoch,
         row_number() OVER (PARTITION BY crawl_id ORDER BY page_no DESC, page_id DESC) AS from_end
  FROM p)
SELECT crawl_id, count(*)::BIGINT AS pages, sum(items)::BIGINT AS items,
       coalesce(NOT bool_or(CASE WHEN from_end = 1 THEN has_more END), false) AS finished,
       bool_or(until_seq IS DISTINCT FROM first_until) AS bound_changed,
       bool_or(epoch IS DISTINCT FROM first_epoch) AS epoch_changed,
       coalesce(bool_or(prev_after IS NOT NULL AND prev_after IS NOT DISTINCT FROM after_seq), false) AS stuck,
       coalesce(bool_or(items = 0 AND coalesce(has_more, false)), false) AS empty_claims_more
FROM w GROUP BY crawl_id
"""

COLLECTED_CHANGE_EVENTS_SQL = f"""
WITH p AS (
  SELECT page_id, fetched_at, body, json_extract_string(body, '$.meta.dataset_epoch') AS dataset_epoch
  FROM crawled_pages
  WHERE http_status = 200 AND lower(content_type) LIKE 'application/json%'
    AND regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) = '/api/v1/changes'
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
i AS (SELECT *, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos FROM p WHERE trim(dataset_epoch) <> ''),
e AS (SELECT dataset_epoch, page_id, fetched_at, pos, json_extract(body, '$.data[' || pos || ']') AS d FROM i),
k AS (
  SELECT *, json_extract_string(d, '$.eventId') AS event_id, TRY_CAST(json_extract(d, '$.seq') AS BIGINT) AS seq,
         json_extract_string(d, '$.sourceChecksum') AS source_checksum
  FROM e WHERE json_type(d, '$.seq') IN ('BIGINT', 'UBIGINT') AND trim(json_extract_string(d, '$.eventId')) <> ''
  QUALIFY row_number() OVER (PARTITION BY dataset_epoch, json_extract_string(d, '$.eventId')
                             ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1)
SELECT dataset_epoch, event_id, seq, TRY_CAST(json_extract(d, '$.listingId') AS BIGINT) AS listing_id,
       json_extract_string(d, '$.listingNumber') AS listing_number, json_extract_string(d, '$.operation') AS operation,
       TRY_CAST(json_extract(d, '$.entityVersion') AS BIGINT) AS entity_version,
       {_sql.utc_text_ts("json_extract_string(d, '$.occurredAt')")} AS occurred_at, source_checksum, page_id,
       CASE WHEN event_id NOT IN (SELECT event_id FROM listing_changes) THEN 'missing'
            WHEN (event_id, seq, source_checksum) IN (SELECT (event_id, seq, source_checksum) FROM listing_changes)
            THEN 'match' ELSE 'differs' END AS source_state
FROM k
"""
