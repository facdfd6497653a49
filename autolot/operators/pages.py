"""Records collected from saved crawler pages: HTML cards, details, FAQ, feeds, JSON pages.

HTML structure comes from one parsing pass (``sources.html_pages``); every
job below is ordinary DataFrame code over its ``article``, ``page`` and
``link`` rows.  JSON pages are read with the variant type, so a page of any
shape parses and its checks are column expressions.

Records are numbered per page by the parser itself (it counts the articles
of each class and attribute in document order), so no job regroups pages.  Deduplication of records across pages ("latest fetch wins") is
a ``max_by`` aggregate keyed by the record id, which combines partially on
the map side, so a listing fetched a million times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, digits_to_long
from ..functions.times import parse_utc_text
from ..sources import html_pages as hp
from ..session import checkpointed

CARD_CLASS = "car-card"
DETAIL_CLASS = "car-detail"
FAQ_CLASS = "faq-item"
RUN_EVENT_ATTR = "data-generation-run-event"
CHANGE_EVENT_ATTR = "data-change-event"
# A price shown in units of ten thousand won ends with this suffix.
MANWON = "만원"


def attr_or_field(name: str) -> Column:
    """The ``data-<name>`` attribute when present, else the ``data-field=<name>`` text."""
    return F.coalesce(F.col("attrs")[f"data-{name}"], F.col("fields")[name])


def field(name: str) -> Column:
    return F.col("fields")[name]


def with_class(arts: DataFrame, name: str) -> DataFrame:
    """Articles whose class list holds ``name``, with ``ordinal`` 1.. among them on their page.

    The parser counted them in document order, so no regrouping of pages is needed.
    """
    return arts.filter(F.coalesce(F.array_contains("classes", name), F.lit(False))).withColumn(
        "ordinal", F.col("class_seq")[name].cast("int"))


def with_attr(arts: DataFrame, name: str) -> DataFrame:
    """Articles carrying the attribute ``name``, with ``ordinal`` 1.. among them on their page."""
    return arts.filter(F.coalesce(F.map_contains_key("attrs", name), F.lit(False))).withColumn(
        "ordinal", F.col("attr_seq")[name].cast("int"))


def parsed_html(pages: DataFrame) -> DataFrame:
    """The parsed parts of every HTML page, kept in memory-or-disk for the selections that follow."""
    return hp.page_parts(hp.html_pages(pages))


def _card_rows(parts: DataFrame) -> DataFrame:
    cards = with_class(hp.articles(parts), CARD_CLASS)
    return cards.select(
        "page_id", "ordinal",
        F.trim(attr_or_field("car-id")).alias("car_id_text"),
        digits_to_long(attr_or_field("car-id")).alias("car_id"),
        attr_or_field("listing-number").alias("listing_number"),
        attr_or_field("brand").alias("brand"),
        digits_to_long(attr_or_field("model-year")).cast("int").alias("model_year"),
        attr_or_field("status").alias("status"),
        digits_to_long(attr_or_field("row-number")).cast("int").alias("row_number"),
        field("title").alias("title"),
        field("fuel").alias("fuel"),
        field("location").alias("location"),
        digits_to_long(field("mileage")).alias("mileage_km"),
        field("price").alias("price_text"),
        field("created-at").alias("created_at"),
    )


def listing_cards(parts: DataFrame) -> DataFrame:
    """One typed row per ``car-card`` article, attributes preferred over display text."""
    return _card_rows(parts).drop("car_id_text")


def listing_details(parts: DataFrame) -> DataFrame:
    """One row per ``car-detail`` article; year and mileage may sit anywhere on the page."""
    # Each article row carries its page's fields, so no join back to the page row is needed.
    details = with_class(hp.articles(parts), DETAIL_CLASS)

    def page_field(name: str) -> Column:
        return F.col("page_fields")[name]

    return details.select(
        "page_id",
        digits_to_long(F.col("attrs")["data-car-id"]).alias("car_id"),
        F.col("attrs")["data-listing-number"].alias("listing_number"),
        field("title").alias("title"),
        field("status").alias("status"),
        digits_to_long(field("price")).alias("price"),
        digits_to_long(page_field("model-year")).cast("int").alias("model_year"),
        digits_to_long(page_field("mileage")).alias("mileage_km"),
    )


def faq_items(parts: DataFrame) -> DataFrame:
    """One row per ``faq-item`` article in document order."""
    items = with_class(hp.articles(parts), FAQ_CLASS)
    return items.select(
        "page_id", "ordinal",
        attr_or_field("faq-id").alias("faq_id"),
        attr_or_field("brand").alias("brand"),
        attr_or_field("category").alias("category"),
        F.try_to_date(attr_or_field("reviewed-at"), "yyyy-MM-dd").alias("reviewed_at"),
        F.coalesce(F.col("attrs")["data-source-url"], field("source")).alias("source_url"),
        field("question").alias("question"),
        field("answer").alias("answer"),
    )


def run_events(parts: DataFrame) -> DataFrame:
    """One row per run-event article."""
    rows = with_attr(hp.articles(parts), RUN_EVENT_ATTR)
    return rows.select(
        "page_id", "ordinal",
        digits_to_long(F.col("attrs")["data-event-id"]).alias("event_id"),
        digits_to_long(F.col("attrs")["data-run-id"]).alias("run_id"),
        F.col("attrs")["data-status"].alias("status"),
        field("run-key").alias("run_key"),
        digits_to_long(field("requested-count")).alias("requested_count"),
        field("error-message").alias("error_message"),
    )


def change_events(parts: DataFrame) -> DataFrame:
    """One row per change-event article."""
    rows = with_attr(hp.articles(parts), CHANGE_EVENT_ATTR)
    return rows.select(
        "page_id", "ordinal",
        digits_to_long(F.col("attrs")["data-seq"]).alias("seq"),
        F.col("attrs")["data-event-id"].alias("event_id"),
        F.col("attrs")["data-operation"].alias("operation"),
        field("listing-number").alias("listing_number"),
        digits_to_long(field("entity-version")).alias("entity_version"),
        field("occurred-at").alias("occurred_at"),
        field("run-key").alias("run_key"),
    )


def page_links(parts: DataFrame) -> DataFrame:
    """Next-page and detail links per page, with ``is_last`` when a page has no next link."""
    rel_next = F.coalesce(F.array_contains(F.split(F.lower(F.trim(F.col("rel"))), r"\s+"), "next"), F.lit(False))
    path = F.regexp_extract(F.col("url"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    kind = F.when(rel_next, F.lit("next")).when(path.rlike(r"^/cars/[0-9]+"), F.lit("detail"))
    # Several steps below read these few columns; without the checkpoint each of them would parse all pages again.
    found = checkpointed(parts.select("page_id", "part", F.when(F.col("part") == "link", kind).alias("kind"), "url")
                         .filter((F.col("part") == "page") | F.col("kind").isNotNull()))
    kept = found.filter(F.col("kind").isNotNull()).select("page_id", "kind", "url").distinct()
    pages = found.filter(F.col("part") == "page").select("page_id")
    has_next = kept.filter(F.col("kind") == "next").select("page_id").distinct().withColumn("_next", F.lit(True))
    flagged = pages.join(has_next, "page_id", "left").select(
        "page_id", F.col("_next").isNull().alias("is_last")
    )
    rows = kept.join(flagged, "page_id")
    # A last page without any kept link still reports that it ends its crawl.
    bare = flagged.filter("is_last").join(kept.select("page_id").distinct(), "page_id", "left_anti").select(
        "page_id", F.lit("none").alias("kind"), F.lit(None).cast("string").alias("url"), "is_last"
    )
    return rows.select("page_id", "kind", "url", "is_last").unionByName(bare)


# ---------------------------------------------------------------------------
# JSON API pages


def json_pages(pages: DataFrame, path: str) -> DataFrame:
    """Status-200 JSON pages whose URL path is ``path``, with the body parsed as a variant."""
    return pages.filter(
        (F.col("http_status") == 200)
        & F.lower(F.col("content_type")).startswith("application/json")
        & (F.try_parse_url(F.col("url"), F.lit("PATH")) == F.lit(path))
    ).select("page_id", "crawl_id", "page_no", "fetched_at", F.try_parse_json("body").alias("v"))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def listing_page_check(pages: DataFrame) -> DataFrame:
    """Each listing JSON page with ``reason``: null when accepted, else why it is rejected."""
    jp = json_pages(pages, "/api/v1/cars")
    v = F.col("v")
    reason = (
        F.when(F.coalesce(~F.schema_of_variant(v).startswith("OBJECT"), F.lit(True)), F.lit("not a JSON object"))
        .when(F.coalesce(~_type_of(v, "$.data").startswith("ARRAY"), F.lit(True)), F.lit("no data array"))
        .when(F.coalesce(~_type_of(v, "$.links").startswith("OBJECT"), F.lit(True)), F.lit("no links object"))
    )
    return jp.withColumn("reason", reason)


def listing_page_rows(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """One row per listing document in the data array of each accepted listing page."""
    accepted = listing_page_check(pages).filter(F.col("reason").isNull()).select(
        "page_id", "fetched_at", F.variant_get("v", "$.data", "variant").alias("data")
    )
    exploded = spark.sql(
        "SELECT a.page_id, a.fetched_at, e.pos, e.value AS d FROM {a} a, LATERAL variant_explode(a.data) e",
        a=accepted,
    )

    def g(path: str, t: str) -> Column:
        return F.try_variant_get("d", path, t)

    return exploded.select(
        "page_id",
        F.col("pos").cast("int").alias("position"),
        g("$.id", "bigint").alias("id"),
        g("$.listingNumber", "string").alias("listing_number"),
        g("$.title", "string").alias("title"),
        g("$.brand.slug", "string").alias("brand_slug"),
        g("$.model.id", "int").alias("model_id"),
        g("$.price", "bigint").alias("price"),
        g("$.mileageKm", "bigint").alias("mileage_km"),
        g("$.modelYear", "int").alias("model_year"),
        g("$.status", "string").alias("status"),
        parse_utc_text(g("$.createdAt", "string")).alias("created_at"),
        "fetched_at",
    )


def change_page_check(pages: DataFrame) -> DataFrame:
    """Each change-feed JSON page with its dataset epoch and ``reason``: null when accepted, else why it is rejected."""
    v = F.col("v")
    epoch = F.try_variant_get(v, "$.meta.dataset_epoch", "string")
    reason = (
        F.when(F.coalesce(~F.schema_of_variant(v).startswith("OBJECT"), F.lit(True)), F.lit("not a JSON object"))
        .when(F.coalesce(~_type_of(v, "$.data").startswith("ARRAY"), F.lit(True)), F.lit("no data array"))
        .when(blank_to_null(epoch).isNull(), F.lit("no dataset epoch"))
    )
    return json_pages(pages, "/api/v1/changes").withColumn("dataset_epoch", epoch).withColumn("reason", reason)


def change_page_events(checked: DataFrame) -> DataFrame:
    """Every element of the data arrays of accepted change pages, with ``valid``.

    An element is valid when its event id is not blank and its seq is a JSON
    integer of 64 bits.  Other fields that are absent or unreadable are null.
    """
    accepted = checked.filter(F.col("reason").isNull()).select(
        "dataset_epoch", "page_id", "fetched_at", F.variant_get("v", "$.data", "variant").alias("data"))
    elements = checked.sparkSession.sql(
        "SELECT a.dataset_epoch, a.page_id, a.fetched_at, e.pos, e.value AS d "
        "FROM {a} a, LATERAL variant_explode(a.data) e", a=accepted)

    def g(path: str, t: str) -> Column:
        return F.try_variant_get("d", path, t)

    valid = blank_to_null(g("$.eventId", "string")).isNotNull() & (_type_of(F.col("d"), "$.seq") == "BIGINT")
    return elements.select(
        "dataset_epoch", g("$.eventId", "string").alias("event_id"), g("$.seq", "bigint").alias("seq"),
        g("$.listingId", "bigint").alias("listing_id"), g("$.listingNumber", "string").alias("listing_number"),
        g("$.operation", "string").alias("operation"), g("$.entityVersion", "bigint").alias("entity_version"),
        parse_utc_text(g("$.occurredAt", "string")).alias("occurred_at"),
        g("$.sourceChecksum", "string").alias("source_checksum"), "page_id", "fetched_at",
        F.col("pos").alias("position"), F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def latest_page_events(events: DataFrame) -> DataFrame:
    """Of the events with one epoch and event id, that of the latest fetch, then page, then place in the page."""
    key = ["dataset_epoch", "event_id"]
    rest = [c for c in events.columns if c not in key]
    return events.groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id", "position")).alias("_row")).select(*key, "_row.*")


def change_page_counts(events: DataFrame, kept: DataFrame) -> DataFrame:
    """Per dataset epoch: candidates = invalid + duplicate + kept."""
    found = events.groupBy("dataset_epoch").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(~F.col("valid")).alias("invalid"))
    counts = found.join(kept.groupBy("dataset_epoch").agg(F.count(F.lit(1)).alias("kept")), "dataset_epoch", "left") \
        .fillna(0, ["kept"])
    return counts.withColumn("duplicate", F.col("candidates") - F.col("invalid") - F.col("kept"))


def with_source_state(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Add source_state: whether the change log has the event, with equal seq and checksum (match) or not (differs)."""
    known = changes.select("event_id").distinct().withColumn("_known", F.lit(True))
    same = changes.select("event_id", "seq", "source_checksum").distinct().withColumn("_same", F.lit(True))
    return events.join(known, "event_id", "left").join(same, ["event_id", "seq", "source_checksum"], "left").withColumn(
        "source_state", F.when(F.col("_same"), "match").when(F.col("_known"), "differs").otherwise("missing")
    ).drop("_known", "_same")


def cursor_page_audit(pages: DataFrame) -> DataFrame:
    """Per crawl of change-feed JSON pages: counts, completion and broken-chain flags.

    A crawl may hold a large share of all fetches, so nothing here puts one
    crawl into one task: first and last page values are ``min_by`` / ``max_by``
    aggregates, and "the previous page" comes from a global rank over
    (crawl, page number, page id) computed with range partitioning, then an
    equi-join of each page with the page ranked just before it.
    """
    from .ranking import global_rank

    jp = json_pages(pages, "/api/v1/changes").filter(
        F.coalesce(_type_of(F.col("v"), "$.meta").startswith("OBJECT"), F.lit(False)))

    def g(path: str, t: str) -> Column:
        return F.try_variant_get("v", path, t)

    rows = jp.select(
        "crawl_id", "page_no", "page_id",
        F.greatest(F.coalesce(F.size(g("$.data", "array<variant>")), F.lit(0)), F.lit(0)).alias("items"),
        g("$.meta.has_more", "boolean").alias("has_more"),
        g("$.meta.until_seq", "string").alias("until_seq"),
        g("$.meta.dataset_epoch", "string").alias("epoch"),
        g("$.meta.after_seq", "string").alias("after_seq"),
    ).withColumn("_order", F.struct("crawl_id", "page_no", "page_id"))
    ranked = global_rank(rows, "_order", "_rank")
    order = F.struct("page_no", "page_id")
    firsts = ranked.groupBy("crawl_id").agg(
        F.min_by(F.struct("until_seq", "epoch"), order).alias("_first"),
        F.max_by("has_more", order).alias("_last_more"),
    )
    previous = ranked.select("crawl_id", (F.col("_rank") + 1).alias("_rank"), F.col("after_seq").alias("_prev_after"))
    joined = ranked.join(previous, ["crawl_id", "_rank"], "left").join(firsts, "crawl_id")
    return joined.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(~F.first("_last_more"), F.lit(False)).alias("finished"),
        F.max(~F.col("_first.until_seq").eqNullSafe(F.col("until_seq"))).alias("bound_changed"),
        F.max(~F.col("_first.epoch").eqNullSafe(F.col("epoch"))).alias("epoch_changed"),
        F.coalesce(F.max(F.col("_prev_after").isNotNull() & F.col("_prev_after").eqNullSafe(F.col("after_seq"))),
                   F.lit(False)).alias("stuck"),
        F.coalesce(F.max((F.col("items") == 0) & F.coalesce(F.col("has_more"), F.lit(False))), F.lit(False))
        .alias("empty_claims_more"),
    )


# ---------------------------------------------------------------------------
# Collected listing records


def card_candidates(pages: DataFrame) -> DataFrame:
    """Every card of status-200 HTML pages, classed as invalid, duplicate or kept.

    A card is invalid when its car id is missing or not an integer, or its
    listing number is blank.  Among valid cards of one car id the one from the
    latest fetch (then highest page id) is kept; the others are duplicates.
    The winner per car id is a ``max_by`` aggregate, so a car on many pages
    costs one partial row per task before the shuffle.
    """
    ok_pages = pages.filter(F.col("http_status") == 200)
    # The parsed cards feed both the winner aggregate and the classification join; they are
    # materialised once in the shared checkpoint folder so the HTML is parsed only once.
    cards = checkpointed(
        _card_rows(parsed_html(ok_pages)).join(ok_pages.select("page_id", "crawl_id", "fetched_at"), "page_id"))
    valid = F.col("car_id_text").rlike(r"^[0-9]+$") & F.col("car_id_text").try_cast("bigint").isNotNull() & blank_to_null("listing_number").isNotNull()
    classed = cards.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumn(
        "car_id", F.when(F.col("_valid"), F.col("car_id_text").try_cast("bigint"))
    )
    keep = classed.filter("_valid").groupBy("car_id").agg(
        F.max_by(F.struct("page_id", "ordinal"), F.struct("fetched_at", "page_id", -F.col("ordinal"))).alias("_keep")
    )
    out = classed.join(keep, "car_id", "left")
    cls = (
        F.when(~F.col("_valid"), F.lit("invalid"))
        .when((F.col("page_id") == F.col("_keep.page_id")) & (F.col("ordinal") == F.col("_keep.ordinal")), F.lit("kept"))
        .otherwise(F.lit("duplicate"))
    )
    return out.withColumn("class", cls).drop("_valid", "_keep", "car_id_text")


def price_won(text: Column) -> Column:
    """Whole won from display text: digits, times 10,000 when the text ends in 만원."""
    digits = digits_to_long(text)
    return F.when(F.trim(text).endswith(MANWON), digits * 10000).otherwise(digits)


def collected_records(candidates: DataFrame) -> DataFrame:
    """The kept card of each car id as a typed current record."""
    return candidates.filter(F.col("class") == "kept").select(
        "car_id", "listing_number", F.trim("title").alias("title"), price_won(F.col("price_text")).alias("price_won"),
        "mileage_km", "model_year", "status", "page_id", "fetched_at",
    )


def current_records(records: DataFrame) -> DataFrame:
    """The record of each car id from its latest fetch (ties: highest page id), whatever order they were collected in."""
    cols = [c for c in records.columns if c != "car_id"]
    latest = records.groupBy("car_id").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("r"))
    return latest.select("car_id", "r.*")


def ingest_accounting(candidates: DataFrame) -> DataFrame:
    """Per crawl: candidates = invalid + duplicate + valid unique."""
    return candidates.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        F.count_if(F.col("class") == "invalid").cast("bigint").alias("invalid"),
        F.count_if(F.col("class") == "duplicate").cast("bigint").alias("duplicate"),
        F.count_if(F.col("class") == "kept").cast("bigint").alias("valid_unique"),
    )


def latest_by(df: DataFrame, key: str, pages: DataFrame, place: str) -> DataFrame:
    """One row per ``key``: from the latest fetched page (ties: highest page id), the first by ``place`` on it."""
    timed = df.filter(F.col(key).isNotNull()).join(pages.select("page_id", "fetched_at"), "page_id")
    cols = [c for c in timed.columns if c not in (key, place)]
    picked = timed.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", -F.col(place))).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def faq_groups(items: DataFrame, brand: str | None = None) -> DataFrame:
    """Per brand: item count and distinct categories and ids in first-seen order.

    Items repeat when a page was fetched twice; the earliest page and position
    of each faq id wins.  A brand's FAQ is editorial content, so the per-brand
    lists are short.
    """
    first = items.filter(F.col("faq_id").isNotNull()).groupBy("faq_id").agg(
        F.min_by(F.struct("page_id", "ordinal", "brand", "category"), F.struct("page_id", "ordinal")).alias("r")
    ).select("faq_id", "r.*")
    if brand is not None:
        first = first.filter(F.col("brand") == F.lit(brand))
    grouped = first.groupBy("brand").agg(
        F.array_sort(F.collect_list(F.struct("page_id", "ordinal", "faq_id", "category"))).alias("_items")
    )
    return grouped.select(
        "brand",
        F.size("_items").cast("bigint").alias("item_count"),
        F.array_distinct(F.filter(F.transform("_items", lambda x: x["category"]), lambda c: c.isNotNull()))
        .alias("categories"),
        F.transform("_items", lambda x: x["faq_id"]).alias("faq_ids"),
    )


# ---------------------------------------------------------------------------
# Request quota replay

# Width, in requests, of the rank buckets used to find each request's window start.
START_BUCKET = 1 << 16
QUOTA_SCHEMA = "page_id bigint, crawl_id string, allowed boolean, remaining int, reset_seconds int"

def quota_replay(requests: DataFrame, limit: int = 60, window_seconds: int = 60, key: str = "crawl_id",
                 ts: str = "fetched_at", id_col: str = "page_id", bucket: int = START_BUCKET) -> DataFrame:
    """Each request labelled allowed or refused, with the requests and seconds left in its window.

    The first ``limit`` requests of a window are allowed.
    """
    return quota_labels(quota_windows(requests, window_seconds, key, ts, id_col, bucket), limit, window_seconds)


def quota_labels(windows: DataFrame, limit: int, window_seconds: int) -> DataFrame:
    """The labels of requests placed by ``quota_windows``."""
    allowed = F.col("pos") <= F.lit(int(limit))
    end = F.col("opened") + F.lit(int(window_seconds) * 1_000_000)
    return windows.select(
        F.col("rid").alias("page_id"), F.col("k").alias("crawl_id"), allowed.alias("allowed"),
        F.when(allowed, F.lit(int(limit)) - F.col("pos")).otherwise(F.lit(0)).cast("int").alias("remaining"),
        (-F.floor((F.col("t") - end) / F.lit(1_000_000))).cast("int").alias("reset_seconds"),
    )


def quota_windows(requests: DataFrame, window_seconds: int = 60, key: str = "crawl_id", ts: str = "fetched_at",
                  id_col: str = "page_id", bucket: int = START_BUCKET, carried: DataFrame | None = None) -> DataFrame:
    """The window of each request, with every key spread over all tasks.

    Returns k (key), rid (request id), t and opened (microseconds) and pos, the request's position in its
    window from 1.  A window opens at a key's first request and again at its first request at or after the
    window's end.  ``carried`` (k, opened, pos) are windows that earlier requests left open: they go on as
    if their opening request stood before the others.

    Each window depends on the one before, yet one key may hold a large share
    of all requests, so the windows are computed in parallel:

    1. Requests get a global rank in (key, time, id) order (range-partitioned).
    2. For each request, the first request at or after its time + window is
       found by ranking the requests together with one probe per request:
       the rank of that request is ``probe rank - own rank + 1``.
    3. Window starts are the chain first request, next(first), next(next(first))...
       found by doubling: each round adds the nodes ``2^m`` steps ahead of every
       known start and squares the jump table, so ``log2(windows)`` rounds of
       balanced joins enumerate every start.
    4. Each request's start is the last start at or before it: a running max
       within bounded rank buckets, carried across buckets by a prefix max.
    """
    from .ranking import global_rank

    w_us = int(window_seconds) * 1_000_000
    req = requests.select(F.col(key).alias("k"), F.col(id_col).alias("rid"), F.unix_micros(F.col(ts)).alias("t"),
                          F.lit(None).cast("bigint").alias("before"))
    if carried is not None:  # an opening request stands for all requests of its window so far
        req = req.unionByName(carried.select("k", F.lit(None).cast("bigint").alias("rid"), F.col("opened").alias("t"),
                                             F.col("pos").cast("bigint").alias("before")))
    req = checkpointed(global_rank(req.withColumn("_o", F.struct("k", "t", "rid")), "_o", "r").drop("_o"))
    bounds = req.groupBy("k").agg(F.min("r").alias("first_r"), F.max("r").alias("last_r"))

    probes = req.select("k", (F.col("t") + F.lit(w_us)).alias("t"), F.lit(0).alias("typ"), "rid", F.col("r").alias("src"))
    plain = req.select("k", "t", F.lit(1).alias("typ"), "rid", F.lit(None).cast("bigint").alias("src"))
    both = probes.unionByName(plain).withColumn("_o", F.struct("k", "t", "typ", "rid"))
    probed = global_rank(both, "_o", "p").filter(F.col("typ") == 0)
    jump = checkpointed(probed.join(bounds, "k").select(
        F.col("src").alias("r"),
        F.when(F.col("p") - F.col("src") + 1 <= F.col("last_r"), F.col("p") - F.col("src") + 1).alias("j"),
    ))

    starts = checkpointed(bounds.select(F.col("first_r").alias("r")))
    while True:
        reached = starts.join(jump.filter(F.col("j").isNotNull()), "r").select(F.col("j").alias("r"))
        new = checkpointed(reached.join(starts, "r", "left_anti").distinct())
        if new.isEmpty():
            break
        starts = checkpointed(starts.unionByName(new))
        later = jump.select(F.col("r").alias("j"), F.col("j").alias("j2"))
        jump = checkpointed(jump.join(later, "j", "left").select("r", F.col("j2").alias("j")))

    marked = req.join(starts.withColumn("is_start", F.lit(True)), "r", "left").withColumn(
        "_b", F.floor((F.col("r") - 1) / F.lit(bucket)))
    start_rank = F.when(F.col("is_start"), F.col("r"))
    local = marked.withColumn(
        "_local", F.max(start_rank).over(Window.partitionBy("_b").orderBy("r").rowsBetween(Window.unboundedPreceding, 0)))
    # One row per bucket (ranks divided by the bucket width, so about N / bucket rows): the last
    # start of every earlier bucket, carried forward in bucket order.
    per_bucket = marked.groupBy("_b").agg(F.max(start_rank).alias("_last"))
    carried = per_bucket.select(
        "_b", F.max("_last").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    with_start = local.join(carried, "_b").withColumn("s", F.coalesce(F.col("_local"), F.col("_carry")))
    openings = req.select(F.col("r").alias("s"), F.col("t").alias("opened"), F.col("before").alias("_before"))
    return with_start.where("before is null").join(openings, "s").select(
        "k", "rid", "t", "opened", (F.col("r") - F.col("s") + F.coalesce("_before", F.lit(1))).alias("pos"))
