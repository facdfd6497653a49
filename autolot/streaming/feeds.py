"""Structured Streaming jobs over the change log and the listings.

Every stream runs with ``trigger(availableNow=True)``: it reads what exists
when it starts (the bound fixed at start), stops, and the next run resumes
from its checkpoint.  State and output live under one state folder per
dataset epoch; a folder written under one epoch refuses to run under another.

Publishing is commit-gated: a change is released only when its run's status
is SUCCESS.  A stream-static join would consume a pending change and lose it,
so each micro-batch files the changes of unfinished runs apart, by run, and a
release pass at the start and end of every run publishes those whose run has
since succeeded, even when no new change arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import loads
from ..session import checkpointed
from ..tables import SCHEMAS, current_runs, is_directory, read_table, read_table_stream
from .keyed_table import KeyedTable
from .versions import new_attempt, versions

CHANGE_COLUMNS = [
    "seq", "event_id", "run_id", "listing_id", "listing_number", "entity_version", "operation", "payload_json",
    "source_checksum", "occurred_at",
]


class EpochMismatch(RuntimeError):
    """A state folder written under one dataset epoch was used under another."""


def claim_epoch(spark: SparkSession, state_dir: str, epoch: str) -> None:
    """Record the epoch of a state folder on first use; refuse a different one later."""
    marker = f"{state_dir}/epoch"
    if is_directory(spark, marker):
        held = [r.epoch for r in spark.read.parquet(marker).collect()]
        if held != [epoch]:
            raise EpochMismatch(f"state folder {state_dir} belongs to epoch {held}, not {epoch!r}")
        return
    spark.createDataFrame([(epoch,)], "epoch string").coalesce(1).write.mode("errorifexists").parquet(marker)


class CommitGatedFeed:
    """Published change rows of a change-log stream, released once their run succeeds.

    Layout under ``state_dir``: ``epoch`` (marker), ``checkpoint`` (stream state), ``log/v=<n>/a=<stamp>``
    with the rows of batch n, and ``index/v=<n>/a=<stamp>``.  Rows whose run has not succeeded lie in the
    folders ``waits_for=<run id modulo HELD_FOLDERS>``, so their number does not follow that of the runs.
    Rows are written once and never moved: when the run succeeds, the next index names it and its folder as
    released, and readers open no other one.  Batch ``b`` writes version ``b * BLOCK``; release passes after
    it take the next free numbers.
    """

    BLOCK = 1_000_000
    HELD_FOLDERS = 13
    # What an index row says of the attempt ``a`` in the log: all its rows of succeeded runs are published
    # (batch), rows of one run still wait, or they are published from this version on (released).
    # Without a folder they lie in that of the run id itself, as older logs have them.
    INDEX = "kind string, v bigint, a string, run_id bigint, folder bigint"

    def __init__(self, spark: SparkSession, root: str, state_dir: str, epoch: str):
        self.spark = spark
        self.root = root
        self.state_dir = state_dir.rstrip("/")
        self.epoch = epoch
        self.log = f"{self.state_dir}/log"
        self.index = f"{self.state_dir}/index"

    def _ok_runs(self) -> DataFrame:
        runs = current_runs(read_table(self.spark, self.root, "generation_runs"))
        return runs.filter(F.col("status") == "SUCCESS").select(F.col("id").alias("run_id"), F.lit(True).alias("_ok"))

    def versions(self) -> dict[int, str]:
        return versions(self.spark, self.index)

    def _read_index(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.INDEX).parquet(*paths) if paths else self.spark.createDataFrame([], self.INDEX)

    def _read_log(self, attempts: list[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.log}/v={v}/a={a}" for v, a in attempts]
        schema = f"{SCHEMAS['listing_changes']}, v bigint, a string, waits_for bigint"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.log).parquet(*paths)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id * self.BLOCK
        known = self.versions()
        if version in known:
            return  # an earlier attempt already recorded this batch
        attempt = new_attempt(self.log, version)
        name = attempt.rsplit("a=", 1)[1]
        # The runs are read once, so that no run can succeed between two looks at them.
        rows = batch.select(*CHANGE_COLUMNS).join(self._ok_runs(), "run_id", "left")
        folder = F.pmod(F.coalesce("run_id", F.lit(-1)), F.lit(self.HELD_FOLDERS))
        rows.select(*CHANGE_COLUMNS, F.when(F.col("_ok").isNull(), folder).alias("waits_for")) \
            .write.mode("errorifexists").partitionBy("waits_for").parquet(attempt)
        held = self._read_log([(version, name)]).where("waits_for is not null") \
            .select("run_id", F.col("waits_for").alias("folder")).distinct()
        here = [F.lit(version).alias("v"), F.lit(name).alias("a")]
        earlier = [path for v, path in known.items() if v < version]
        self._read_index(earlier[-1:]).where("kind = 'waiting'") \
            .unionByName(held.select(F.lit("waiting").alias("kind"), *here, "run_id", "folder")) \
            .unionByName(self.spark.range(1).select(F.lit("batch").alias("kind"), *here), allowMissingColumns=True) \
            .coalesce(1).write.mode("errorifexists").parquet(new_attempt(self.index, version))

    def release(self) -> None:
        """Publish held rows whose run has succeeded since they were held."""
        known = self.versions()
        if not known:
            return
        last = max(known)
        waiting = self._read_index([known[last]]).where("kind = 'waiting'").join(self._ok_runs(), "run_id", "left")
        if waiting.where("_ok").isEmpty():
            return
        waiting.withColumn("kind", F.when(F.col("_ok"), "released").otherwise("waiting")) \
            .select("kind", "v", "a", "run_id", "folder").coalesce(1) \
            .write.mode("errorifexists").parquet(new_attempt(self.index, last + 1))

    def run(self, max_files: int | None = None) -> None:
        """Release what can be released, then process every change file present at start."""
        claim_epoch(self.spark, self.state_dir, self.epoch)
        self.release()
        stream = read_table_stream(self.spark, self.root, "listing_changes", max_files).dropDuplicates(["seq"])
        query = (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.release()

    def last_version(self) -> int:
        return max(self.versions(), default=-1)

    def output(self, after: int = -1) -> DataFrame:
        """The rows published by versions later than ``after``, one per seq."""
        index = self._read_index([path for v, path in self.versions().items() if v > after])
        # One row for each micro-batch that is read.
        batches = [(r.v, r.a) for r in index.where("kind = 'batch'").select("v", "a").distinct().collect()]
        released = index.where("kind = 'released'").select(
            "v", "a", "run_id", F.coalesce("folder", "run_id").alias("waits_for"))
        earlier = [(r.v, r.a) for r in released.select("v", "a").distinct().collect()]
        return self._read_log(batches).where("waits_for is null").select(*CHANGE_COLUMNS).unionByName(
            self._read_log(earlier).join(released, ["v", "a", "waits_for", "run_id"], "left_semi").select(*CHANGE_COLUMNS))


def change_feed(spark: SparkSession, root: str, state_dir: str, epoch: str) -> DataFrame:
    """Run the commit-gated feed once and return all published rows, ordered by seq."""
    feed = CommitGatedFeed(spark, root, state_dir, epoch)
    feed.run()
    return feed.output().orderBy("seq")


STATE_COLUMNS = ["listing_id", "listing_number", "title", "price", "status", "mileage_km", "model_year",
                 "entity_version", "updated_at"]
STATE_SCHEMA = ("listing_id bigint, listing_number string, title string, price bigint, status string, mileage_km bigint, "
                "model_year int, entity_version bigint, updated_at timestamp, seq bigint, operation string")


def _decoded(published: DataFrame) -> DataFrame:
    """Published changes as state rows: deletes whatever their payload is, others if it is a JSON object."""
    from ..functions.times import parse_utc_text

    v = F.try_parse_json("payload_json")

    def g(path: str, t: str):
        return F.try_variant_get(v, path, t)

    usable = F.col("operation").eqNullSafe(loads.DELETE) | F.schema_of_variant(v).startswith("OBJECT")
    return published.where(usable).select(
        "listing_id",
        g("$.listingNumber", "string").alias("listing_number"),
        g("$.title", "string").alias("title"),
        g("$.price", "bigint").alias("price"),
        g("$.status", "string").alias("status"),
        g("$.mileageKm", "bigint").alias("mileage_km"),
        g("$.modelYear", "int").alias("model_year"),
        "entity_version",
        parse_utc_text(g("$.updatedAt", "string")).alias("updated_at"),
        "seq", "operation",
    )


def latest_states(rows: DataFrame) -> DataFrame:
    """The row with the highest (entity_version, seq) of each listing, deletes included."""
    rank = F.struct(F.coalesce("entity_version", F.lit(-1)), F.coalesce("seq", F.lit(-1)))
    rest = [c for c in STATE_COLUMNS if c != "listing_id"] + ["seq", "operation"]
    return rows.groupBy("listing_id").agg(F.max_by(F.struct(*rest), rank).alias("r")).select("listing_id", "r.*")


def upsert_state(spark: SparkSession, root: str, state_dir: str, epoch: str) -> DataFrame:
    """Keep the current-state listing table from the baseline plus the published stream.

    Each run merges the changes published since the last one into a table of
    changed listings, of which it reads and rewrites only the buckets that hold
    their ids.  Deleted listings stay in it with their version, so an older
    change published late does not bring a listing back.  The baseline is read
    anew each time, so listings added later appear.  A crash anywhere is
    repaired by running again.
    """
    feed = CommitGatedFeed(spark, root, state_dir, epoch)
    feed.run()
    changed = KeyedTable(spark, f"{feed.state_dir}/changed", "listing_id", STATE_SCHEMA, latest_states)
    through = feed.last_version()
    if through > changed.version():
        changed.merge(latest_states(_decoded(feed.output(after=changed.version()))), through)
    states = changed.rows()
    baseline = read_table(spark, root, "listings").select(
        F.col("id").alias("listing_id"), "listing_number", "title", "price", "status", "mileage_km", "model_year",
        F.lit(None).cast("bigint").alias("entity_version"), "updated_at")
    return baseline.join(states, "listing_id", "left_anti").unionByName(
        states.where(~F.col("operation").eqNullSafe(loads.DELETE)).select(*STATE_COLUMNS))


EVENT_COLUMNS = {"epoch": "string", "event_id": "string", "seq": "bigint", "listing_id": "bigint",
                 "operation": "string", "entity_version": "bigint", "occurred_at": "timestamp"}


def dedup_events(spark: SparkSession, root: str, state_dir: str, epoch: str, max_files: int | None = None) -> DataFrame:
    """Stream the change log, dropping redelivered events by (epoch, event id); nothing is dropped for lateness.

    The written events are themselves the memory of the stream, so its state does not
    grow.  Copies of an event are equal and so lie in the same day of
    ``occurred_at``: a micro-batch is compared only with the ids written for its own days, however
    long ago that was.  A micro-batch that is replayed after a crash adds nothing.
    """
    claim_epoch(spark, state_dir, epoch)
    stream = read_table_stream(spark, root, "listing_changes", max_files).select(
        F.lit(epoch).alias("epoch"), "event_id", "seq", "listing_id", "operation", "entity_version", "occurred_at")
    out = f"{state_dir.rstrip('/')}/events"
    columns = ", ".join(f"{name} {kind}" for name, kind in EVENT_COLUMNS.items()) + ", day int"

    def written() -> DataFrame:
        paths = versions(spark, out).values()
        if not paths:
            return spark.createDataFrame([], columns)
        found = spark.read.schema(columns).option("basePath", out).parquet(*paths)
        return found.select(*EVENT_COLUMNS, "day")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versions(spark, out):
            return
        # Days of UTC, whatever the session's time zone is.
        day = F.coalesce(F.floor(F.unix_seconds("occurred_at") / 86_400), F.lit(-1)).cast("int")
        batch = batch.withColumn("day", day)
        days = [r.day for r in batch.select("day").distinct().collect()]
        earlier = written().filter(F.col("day").isin(days)).select("event_id")
        batch.dropDuplicates(["event_id"]).join(earlier, "event_id", "left_anti") \
            .hint("rebalance", "day").write.partitionBy("day").parquet(new_attempt(out, batch_id))

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return written().drop("day")


def running_counts(spark: SparkSession, root: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Listing counts by brand, location, area and availability, kept up to date as listings arrive.

    The listing stream joins the model and brand dimensions (stream-static,
    broadcast by size), explodes each listing into its (dimension, value)
    pairs and keeps a streaming count per pair.  Each micro-batch writes the
    full, small count table to its own version folder.
    """
    listings = read_table_stream(spark, root, "listings", max_files)
    models = read_table(spark, root, "car_models").select(F.col("id").alias("model_id"), "brand_id")
    brands = read_table(spark, root, "brands").select(F.col("id").alias("brand_id"), F.col("slug").alias("brand_slug"))
    from ..functions.text import trim_all

    joined = listings.join(models.join(brands, "brand_id"), "model_id", "left")
    pairs = F.array(
        F.struct(F.lit("brand").alias("dimension"), F.col("brand_slug").alias("value")),
        F.struct(F.lit("location").alias("dimension"), F.col("location_id").cast("string").alias("value")),
        F.struct(F.lit("area").alias("dimension"), trim_all("business_area_id").alias("value")),
        F.struct(F.lit("available").alias("dimension"),
                 F.when(F.col("status") == "AVAILABLE", F.lit("AVAILABLE")).alias("value")),
    )
    counts = joined.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull()) \
        .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    base = state_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in versions(spark, f"{base}/counts"):
            batch.write.mode("errorifexists").parquet(new_attempt(f"{base}/counts", batch_id))

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    counted = versions(spark, f"{base}/counts")
    if not counted:
        return spark.createDataFrame([], "dimension string, value string, count bigint")
    return spark.read.parquet(counted[max(counted)]).select(
        "dimension", "value", F.col("count").cast("bigint").alias("count"))


def slot_counts(spark: SparkSession, root: str, state_dir: str, interval_seconds: int = 240) -> DataFrame:
    """The listing slot batches kept by a stream: rows per tumbling UTC slot of creation time.

    Slots are epoch-aligned ``window`` groups; the streaming count keeps one
    row per slot, so the final table equals the batch job's result however
    the files arrive.  Each micro-batch records the full slot table as a new
    version.
    """
    from ..functions.times import iso_millis

    listings = read_table_stream(spark, root, "listings")
    counts = listings.groupBy(F.window("created_at", f"{interval_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"))
    base = state_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in versions(spark, f"{base}/slots"):
            batch.select(F.col("w.start").alias("slot_start"), "row_count").write.mode("errorifexists") \
                .parquet(new_attempt(f"{base}/slots", batch_id))

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    written = versions(spark, f"{base}/slots")
    if not written:
        return spark.createDataFrame([], "slot_start timestamp, run_key string, row_count bigint")
    slots = spark.read.parquet(written[max(written)])
    return slots.select(
        "slot_start",
        F.concat(F.lit(f"scheduled:{interval_seconds * 1000}:"), iso_millis(F.col("slot_start"))).alias("run_key"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


QUOTA_WINDOWS = "k string, opened bigint, pos bigint, last bigint"


def _latest_windows(windows: DataFrame) -> DataFrame:
    """The last window of each key, the requests it has had, and the time of the last one."""
    return windows.groupBy("k").agg(F.max(F.struct("opened", "pos")).alias("w"), F.max("last").alias("last")).select(
        "k", "w.opened", "w.pos", "last")


def quota_stream(spark: SparkSession, root: str, state_dir: str, limit: int = 60, window_seconds: int = 60,
                 max_files: int | None = None) -> DataFrame:
    """Label crawler fetches with the per-key fixed-window quota as they stream in.

    Each micro-batch is replayed by the batch job, which spreads a crawler's
    backlog over all tasks.  Only the window that each crawler left open is
    carried to the next one.  Fetches must reach the stream in time order per
    key: a fetch older than one already labelled fails the query rather than
    being labelled wrongly.
    """
    from ..operators.pages import QUOTA_SCHEMA, quota_labels, quota_windows

    base = state_dir.rstrip("/")
    open_windows = KeyedTable(spark, f"{base}/windows", "k", QUOTA_WINDOWS, _latest_windows)

    def replay(batch: DataFrame, batch_id: int) -> None:
        if open_windows.version() >= batch_id:
            return  # the windows are written last, so an earlier attempt did all of this batch
        starts = batch.groupBy(F.col("crawl_id").alias("k")).agg(F.min(F.unix_micros("fetched_at")).alias("first"))
        carried = checkpointed(open_windows.rows().join(starts, "k"))
        late = carried.where("first < last").select("k").first()
        if late:
            raise RuntimeError(f"fetches of crawler {late.k!r} arrived out of time order")
        windows = checkpointed(quota_windows(batch, window_seconds, carried=carried))
        quota_labels(windows, limit, window_seconds).write.mode("errorifexists").parquet(
            new_attempt(f"{base}/labels", batch_id))
        open_windows.merge(_latest_windows(windows.withColumnRenamed("t", "last")), batch_id)

    fetches = read_table_stream(spark, root, "crawled_pages", max_files).select("crawl_id", "page_id", "fetched_at")
    query = (
        fetches.writeStream.foreachBatch(replay).option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    labels = list(versions(spark, f"{base}/labels").values())
    return spark.read.schema(QUOTA_SCHEMA).parquet(*labels) if labels else spark.createDataFrame([], QUOTA_SCHEMA)
