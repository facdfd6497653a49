"""Load bookkeeping and the change feed: published changes, run events, watermarks.

A change is *published* when its run's status is SUCCESS.  The runs table has
one row per load run, so it is small next to the change log; Spark's
size-checked broadcast (AQE reads the real size at run time) keeps the log
from shuffling for that join, and falls back to a shuffle join when the runs
outgrow the threshold.

Redelivered change events are whole-row copies with the same ``seq``; a
``dropDuplicates`` on ``seq`` keeps one.  Each copy group is small, so the
hash shuffle that dedups stays balanced.

Runs reserve listing id ranges.  Matching ids to ranges is a range join,
done as an equi-join on fixed-width id buckets plus a ``between`` test (see
``ids_in_ranges``), so no nested-loop or cartesian plan appears however many
runs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import global_rank

PUBLISHED = "SUCCESS"
INCOMPLETE_FAILURES = ("FAILED", "PARTIAL_FAILED")
RUNNING = "RUNNING"
# Width of the id buckets used to match ids to reserved id ranges.
RANGE_BUCKET = 1024


def published_changes(changes: DataFrame, runs: DataFrame, with_run_key: bool = False) -> DataFrame:
    """Change rows whose run is SUCCESS, one per ``seq`` (redelivered copies are equal)."""
    ok = runs.filter(F.col("status") == PUBLISHED).select(
        F.col("id").alias("run_id"), *([F.col("run_key")] if with_run_key else [])
    )
    return changes.join(ok, "run_id", "left_semi" if not with_run_key else "inner").dropDuplicates(["seq"])


def check_range(after: int, until: int | None) -> None:
    if until is not None and until < after:
        raise ValueError(f"until ({until}) must not be below after ({after})")


def committed_changes(changes: DataFrame, runs: DataFrame, after: int = 0, until: int | None = None) -> DataFrame:
    """Published changes with their run key in ``after < seq <= until``.

    Without ``until`` the bound is the highest published seq, which every
    published row already satisfies, so no extra pass is needed for it.
    """
    check_range(after, until)
    cond = F.col("seq") > F.lit(after)
    if until is not None:
        cond = cond & (F.col("seq") <= F.lit(until))
    # Filter before the join and dedup so the range prunes row groups at the scan.
    rows = published_changes(changes.filter(cond), runs, with_run_key=True)
    return rows.select(
        "seq", "event_id", "run_id", "run_key", "operation", "listing_id", "listing_number", "entity_version",
        "occurred_at", "source_checksum",
    )


def run_event_feed(events: DataFrame, runs: DataFrame, after: int = 0, until: int | None = None) -> DataFrame:
    """Every status change with ``after < event_id <= until`` whose run exists, with run details."""
    check_range(after, until)
    cond = F.col("event_id") > F.lit(after)
    if until is not None:
        cond = cond & (F.col("event_id") <= F.lit(until))
    r = runs.select(
        F.col("id").alias("run_id"), "run_key", "requested_count", "sequence_start", "sequence_end", "started_at"
    )
    return events.filter(cond).join(r, "run_id").select(
        "event_id", "run_id", "run_key", "status", "requested_count", "sequence_start", "sequence_end",
        "primary_count", "mirror_count", "error_message", "started_at", "occurred_at", "finished_at",
    )


FEED_PAGES = ("page_no bigint, after_id bigint, until_id bigint, returned bigint, has_more boolean, next_after bigint, "
              "event_ids array<bigint>")


def run_feed_pages(events: DataFrame, runs: DataFrame, after: int = 0, until: int | None = None,
                   limit: int = 50) -> DataFrame:
    """The run event feed cut into its chain of cursor pages of ``limit`` events, all computed at once.

    The bound ``until``, at most the highest event id, is fixed for the whole chain.  A feed without events
    is one empty page.
    """
    check_range(after, until)
    if limit < 1:
        raise ValueError("a page holds at least one event")
    highest = events.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
    until = highest if until is None else min(until, highest)
    feed = run_event_feed(events.where(F.col("event_id") <= until), runs, after).select("event_id").distinct()
    ranked = global_rank(feed, "event_id").withColumn("page_no", F.floor((F.col("rank") - 1) / limit) + 1)
    pages = checkpointed(ranked.groupBy("page_no").agg(F.array_sort(F.collect_list("event_id")).alias("event_ids")))
    total = pages.count()
    if not total:
        return events.sparkSession.createDataFrame([(1, after, until, 0, False, None, [])], FEED_PAGES)
    last = F.element_at("event_ids", -1)
    cursors = pages.select((F.col("page_no") + 1).alias("page_no"), last.alias("_before"))
    more = F.col("page_no") < total
    return pages.join(cursors, "page_no", "left").select(
        "page_no", F.coalesce("_before", F.lit(after)).cast("bigint").alias("after_id"),
        F.lit(until).cast("bigint").alias("until_id"), F.size("event_ids").cast("bigint").alias("returned"),
        more.alias("has_more"), F.when(more, last).alias("next_after"), "event_ids")


def highest_published_seq(changes: DataFrame, runs: DataFrame) -> Column:
    """Scalar: the highest published seq, 0 when there is none."""
    ok = runs.filter(F.col("status") == PUBLISHED).select(F.col("id").alias("run_id"))
    return changes.join(ok, "run_id", "left_semi").select(F.coalesce(F.max("seq"), F.lit(0))).scalar()


def feed_watermarks(listings: DataFrame, changes: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """One row: highest listing id, published change seq and run event id (0 when empty)."""
    return listings.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("listing_id")).select(
        "listing_id",
        highest_published_seq(changes, runs).cast("bigint").alias("change_seq"),
        events.select(F.coalesce(F.max("event_id"), F.lit(0))).scalar().cast("bigint").alias("run_event_id"),
    )


def dataset_stats(listings: DataFrame, changes: DataFrame, runs: DataFrame, events: DataFrame,
                  brands: DataFrame, models: DataFrame, locations: DataFrame) -> DataFrame:
    """One summary row; each figure is one aggregate pass over its table."""
    status = runs.select(F.col("id").alias("run_id"), (F.col("status") == PUBLISHED).alias("_pub"))
    change_counts = (
        changes.select("seq", "run_id").join(status, "run_id", "left")
        .select("seq", F.coalesce(F.col("_pub"), F.lit(False)).alias("_pub"))
        .agg(
            F.count_distinct(F.when(F.col("_pub"), F.col("seq"))).alias("published_changes"),
            F.count_distinct(F.when(~F.col("_pub"), F.col("seq"))).alias("pending_changes"),
        )
    )
    base = listings.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("status") == "AVAILABLE").alias("available"),
        F.coalesce(F.max("id"), F.lit(0)).alias("latest_listing_id"),
        F.max("updated_at").alias("latest_update"),
    )
    return base.select(
        F.col("listings").cast("bigint"),
        brands.select(F.count(F.lit(1))).scalar().cast("bigint").alias("brands"),
        models.select(F.count(F.lit(1))).scalar().cast("bigint").alias("models"),
        locations.select(F.count(F.lit(1))).scalar().cast("bigint").alias("locations"),
        F.col("available").cast("bigint"),
        change_counts.select("published_changes").scalar().cast("bigint").alias("published_changes"),
        change_counts.select("pending_changes").scalar().cast("bigint").alias("pending_changes"),
        runs.select(F.count_if(F.col("status") != PUBLISHED)).scalar().cast("bigint").alias("incomplete_runs"),
        F.col("latest_listing_id").cast("bigint"),
        events.select(F.coalesce(F.max("event_id"), F.lit(0))).scalar().cast("bigint").alias("latest_run_event_id"),
        F.col("latest_update"),
    )


def latest_run_state(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's state from its highest event id (``max_by`` in a partial hash aggregate)."""
    state = events.groupBy("run_id").agg(
        F.max("event_id").alias("latest_event_id"),
        F.max_by(F.struct("status", "primary_count", "mirror_count", "error_message", "finished_at"),
                 "event_id").alias("s"),
    )
    return state.join(runs.select(F.col("id").alias("run_id"), "run_key"), "run_id").select(
        "run_key", "run_id", "latest_event_id", "s.status", "s.primary_count", "s.mirror_count",
        "s.error_message", "s.finished_at",
    )


def run_history(events: DataFrame) -> DataFrame:
    """Ordered status path per run; ``retried`` when RUNNING follows another status.

    A run has one event per status change, so each group holds a handful of
    rows; the path is sorted by event id inside the aggregate.
    """
    grouped = events.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("event_id", "status"))).alias("_steps"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    path = F.transform("_steps", lambda s: s["status"])
    # RUNNING at position i with a non-RUNNING status somewhere before it.
    retried = F.exists(
        F.sequence(F.lit(1), F.size("_steps")),
        lambda i: (F.element_at(F.col("path"), i) == RUNNING)
        & F.exists(F.slice(F.col("path"), 1, i - 1), lambda s: s != RUNNING),
    )
    return grouped.withColumn("path", path).select(
        "run_id", "path", F.size("path").cast("bigint").alias("transitions"),
        F.coalesce(retried, F.lit(False)).alias("retried"), "first_at", "last_at",
    )


def ids_in_ranges(ids: DataFrame, id_col: str, ranges: DataFrame, start: str, end: str,
                  bucket: int = RANGE_BUCKET) -> DataFrame:
    """Pairs of ``ids`` rows and ``ranges`` rows with ``start <= id <= end``.

    Each range is exploded into the id buckets it touches (``id div bucket``),
    the ids carry their own bucket, and the two meet in an equi-join on the
    bucket followed by the ``between`` test.  A range covering ``w`` ids adds
    about ``w / bucket + 1`` rows, so the join stays linear in its inputs.
    """
    b = F.lit(bucket)
    spread = ranges.filter(F.col(start) <= F.col(end)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(start) / b), F.floor(F.col(end) / b)))
    )
    keyed = ids.withColumn("_bucket", F.floor(F.col(id_col) / b))
    return keyed.join(spread, "_bucket").filter(F.col(id_col).between(F.col(start), F.col(end))).drop("_bucket")


def key_set_diff(changes: DataFrame, listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Ids in the change log that no listing has, and ids in run ranges that no change has."""
    source = changes.select("listing_id").distinct()
    all_ids = listings.select(F.col("id").alias("listing_id"))
    in_ranges = ids_in_ranges(all_ids, "listing_id", runs.select("sequence_start", "sequence_end"),
                              "sequence_start", "sequence_end").select("listing_id").distinct()
    missing = source.join(all_ids, "listing_id", "left_anti").withColumn("side", F.lit("missing"))
    extra = in_ranges.join(source, "listing_id", "left_anti").withColumn("side", F.lit("extra"))
    return missing.unionByName(extra)


def change_feed_page(changes: DataFrame, runs: DataFrame, after_seq: int = 0, until_seq: int | None = None,
                     limit: int = 100) -> DataFrame:
    """One cursor page of published changes in ``(after_seq, min(until_seq, highest)]``.

    The bound is clamped to the highest published seq, so every page of a
    chain started with the same ``until_seq`` carries the same bound.  Reading
    ``limit + 1`` rows tells whether more remain.
    """
    check_range(after_seq, until_seq)
    if limit < 1:
        raise ValueError("limit must be at least 1")
    highest = highest_published_seq(changes, runs)
    bound = highest if until_seq is None else F.least(F.lit(until_seq), highest)
    cond = F.col("seq") > F.lit(after_seq)
    if until_seq is not None:
        cond = cond & (F.col("seq") <= F.lit(until_seq))
    rows = published_changes(changes.filter(cond), runs).filter(F.col("seq") <= bound)
    head = rows.select("seq", "event_id", "listing_id").orderBy("seq").limit(limit + 1)
    has_more = head.select(F.count(F.lit(1)) > F.lit(limit)).scalar()
    kept = head.orderBy("seq").limit(limit)
    last = kept.select(F.max("seq")).scalar()
    return kept.select(
        "seq", "event_id", "listing_id", has_more.alias("has_more"), last.alias("next_after"),
        bound.cast("bigint").alias("until_seq"),
    )


def run_count_check(runs: DataFrame, listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per run: listings in its reserved range and its first-version UPSERT events, against the request."""
    r = runs.select(F.col("id").alias("run_id"), "requested_count", "sequence_start", "sequence_end")
    in_range = ids_in_ranges(listings.select("id"), "id", r.select("run_id", "sequence_start", "sequence_end"),
                             "sequence_start", "sequence_end") \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("listings_in_range"))
    events = changes.filter((F.col("operation") == "UPSERT") & (F.col("entity_version") == 1)) \
        .groupBy("run_id").agg(F.count_distinct("seq").alias("events"))
    joined = r.join(in_range, "run_id", "left").join(events, "run_id", "left")
    n_in = F.coalesce(F.col("listings_in_range"), F.lit(0)).cast("bigint")
    n_ev = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_id", "requested_count", n_in.alias("listings_in_range"), n_ev.alias("events"),
        F.coalesce((n_in == F.col("requested_count")) & (n_ev == F.col("requested_count")), F.lit(False)).alias("ok"),
    )


def recoverable_runs(runs: DataFrame, as_of=None, stale_seconds: int = 300, limit: int = 10) -> DataFrame:
    """Failed, partly failed or stale RUNNING runs, the first ``limit`` by reserved range then id."""
    at = runs.select(F.max("started_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    stale_before = at - F.make_dt_interval(secs=F.lit(stale_seconds))
    cand = runs.filter(
        F.col("status").isin(*INCOMPLETE_FAILURES)
        | ((F.col("status") == RUNNING) & (F.col("started_at") <= stale_before))
    )
    order = [F.col("sequence_start").asc(), F.col("id").asc()]
    top = cand.select("id", "run_key", "status", "sequence_start").orderBy(*order).limit(limit)
    # At most `limit` rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "run_key", "status",
                      "sequence_start")


def slot_batches(df: DataFrame, ts: str = "created_at", interval_seconds: int = 240) -> DataFrame:
    """Rows grouped into tumbling UTC slots aligned to the epoch, with a scheduled run key.

    ``window`` aligns slots to 1970-01-01T00:00:00Z whatever the session time
    zone, and a row exactly at a slot's start belongs to that slot.
    """
    from ..functions.times import iso_millis

    slots = df.groupBy(F.window(ts, f"{interval_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return slots.select(
        F.col("w.start").alias("slot_start"),
        F.concat(F.lit(f"scheduled:{interval_seconds * 1000}:"), iso_millis(F.col("w.start"))).alias("run_key"),
        F.col("row_count").cast("bigint"),
    )
