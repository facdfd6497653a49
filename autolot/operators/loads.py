"""Incremental loads: keyed upserts, immutable appends, admission of batches, mirror checks.

Tables are Parquet folders.  A load never rewrites a folder that is being
read: an upsert writes the merged table to a new folder, and an append adds
files to a folder only after every check of the batch has passed, so a failed
job leaves no partial state and a rerun converges.

Merging is a union plus a latest-row-per-key aggregate (``max_by`` on an
order struct), which Spark combines partially before the shuffle; conflicts
are found with equi-joins on the two identity keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import global_rank

DELETE = "DELETE"
UPSERT = "UPSERT"


def keyed_upsert(target: DataFrame, batch: DataFrame, key: str, order: list[str],
                 operation: str | None = None) -> DataFrame:
    """The target with the batch applied: the latest row per key wins, deletes remove the key.

    ``order`` names batch columns giving the row's version (highest wins, of
    equal ones the first in the batch); target rows rank below every batch row.  With ``operation`` set, a batch
    row whose operation is DELETE removes its key.  Applying the same batch
    again yields the same table.
    """
    cols = [c for c in target.columns]
    t = target.select(*cols, F.lit(0).alias("_src"), *[F.lit(None).cast(batch.schema[o].dataType).alias(o)
                                                       for o in order if o not in cols],
                      F.lit(None).cast("string").alias("_op"))
    b = batch.select(*cols, F.lit(1).alias("_src"), *[F.col(o) for o in order if o not in cols],
                     (F.col(operation) if operation else F.lit(UPSERT)).alias("_op"),
                     (-F.monotonically_increasing_id()).alias("_first"))
    both = t.unionByName(b, allowMissingColumns=True)
    rank = F.struct("_src", *order, "_first")
    picked = both.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key], "_op"), rank).alias("_r"))
    return picked.filter(F.coalesce(F.col("_r._op"), F.lit(UPSERT)) != DELETE).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key]
    ).select(*cols)


def identity_conflicts(batch: DataFrame, target: DataFrame, id_col: str, number_col: str) -> DataFrame:
    """Batch rows whose id or number is paired with another value in the target or in the batch."""
    pairs = batch.select(id_col, number_col).distinct()
    # Only rows that share an id or a number with the batch pass these joins; repeats go at the end.
    t = target.select(id_col, number_col)
    by_id = pairs.join(t.withColumnRenamed(number_col, "_t_number"), id_col).filter(
        ~F.col(number_col).eqNullSafe(F.col("_t_number"))).select(id_col, number_col)
    by_number = pairs.join(t.withColumnRenamed(id_col, "_t_id"), number_col).filter(
        ~F.col(id_col).eqNullSafe(F.col("_t_id"))).select(id_col, number_col)
    # Within the batch: an id with two numbers, or a number with two ids.
    multi_id = pairs.groupBy(id_col).agg(F.count_distinct(number_col).alias("_n")).filter("_n > 1").select(id_col)
    multi_number = pairs.groupBy(number_col).agg(F.count_distinct(id_col).alias("_n")).filter("_n > 1").select(number_col)
    inner = pairs.join(multi_id, id_col, "left_semi").unionByName(pairs.join(multi_number, number_col, "left_semi"))
    return by_id.unionByName(by_number).unionByName(inner).distinct()


def classify_immutable_rows(batch: DataFrame, target: DataFrame, id_col: str, number_col: str) -> DataFrame:
    """``(id, number, action)`` per distinct batch pair: conflict, skip (already there) or insert."""
    pairs = batch.select(id_col, number_col).distinct()
    conflicts = identity_conflicts(batch, target, id_col, number_col).withColumn("_conflict", F.lit(True))
    known = target.select(id_col, number_col).join(pairs, [id_col, number_col], "left_semi")
    present = known.distinct().withColumn("_present", F.lit(True))
    j = pairs.join(conflicts, [id_col, number_col], "left").join(present, [id_col, number_col], "left")
    action = F.when(F.col("_conflict"), F.lit("conflict")).when(F.col("_present"), F.lit("skip")).otherwise(F.lit("insert"))
    return j.select(id_col, number_col, action.alias("action"))


EVENT_IDENTITY = ["run_id", "operation", "listing_id", "entity_version", "occurred_at", "source_checksum"]


def classify_events(batch: DataFrame, log: DataFrame, fields: list[str] = EVENT_IDENTITY) -> DataFrame:
    """``(event_id, action)`` per distinct batch event id against an append-only log.

    skip: the log holds the id with equal fields (null-safe); conflict: it
    holds the id with any field different, or copies of the id in the batch
    disagree; insert: the id is new.
    """
    distinct_batch = batch.select("event_id", *fields).distinct()
    per_id = distinct_batch.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*fields)).alias("_b")
    )
    # Only the log rows of the batch's ids are grouped, however long the log is.
    logged = log.select("event_id", F.struct(*fields).alias("_l")).join(
        batch.select("event_id"), "event_id", "left_semi").dropDuplicates(["event_id", "_l"])
    log_versions = logged.groupBy("event_id").agg(F.count(F.lit(1)).alias("_lv"), F.first("_l").alias("_l"))
    j = per_id.join(log_versions, "event_id", "left")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"_b.{f}").eqNullSafe(F.col(f"_l.{f}"))
    action = (
        F.when(F.col("_versions") > 1, F.lit("conflict"))
        .when(F.col("_l").isNull(), F.lit("insert"))
        .when((F.col("_lv") == 1) & same, F.lit("skip"))
        .otherwise(F.lit("conflict"))
    )
    return j.select("event_id", action.alias("action"))


def first_missing_from(source: DataFrame, mirror_ids: DataFrame, order: str = "seq", key: str = "event_id") -> DataFrame:
    """Source rows from the first one (by ``order``) whose key the mirror lacks; empty when none lacks.

    Fails when the mirror holds a key the source does not know.
    """
    unknown = mirror_ids.join(source.select(key), key, "left_anti")
    guard = unknown.select(
        F.when(F.count(F.lit(1)) > 0, F.raise_error(F.lit("the mirror holds events the source does not know")))
        .otherwise(F.lit(None)).alias("_g")
    ).scalar()
    first_gap = source.join(mirror_ids, key, "left_anti").select(F.min(order)).scalar()
    return source.filter((F.col(order) >= first_gap) & F.coalesce(guard, F.lit(True)))


# Buckets of keys that are compared by their checksums.
CHECK_BUCKETS = 4_096


def _unlike(source: DataFrame, mirror: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables whose bucket of keys is not the same in both.

    A bucket is compared by its number of rows and the sum of their 64-bit hashes, which does not
    depend on their order, so equal tables are found equal without bringing rows together.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(CHECK_BUCKETS))

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(bucket.alias("_bucket"), F.lit(sign).alias("n"),
                           (F.xxhash64(*source.columns).cast("decimal(20,0)") * sign).alias("hash"))

    # At most CHECK_BUCKETS rows.
    differing = checkpointed(signed(source, 1).unionByName(signed(mirror, -1)).groupBy("_bucket").agg(
        F.sum("n").alias("n"), F.sum("hash").alias("hash")).where("n <> 0 or hash <> 0").select("_bucket"))
    return tuple(rows.withColumn("_bucket", bucket).join(F.broadcast(differing), "_bucket", "left_semi").drop("_bucket")
                 for rows in (source, mirror))


def mirror_check(source: DataFrame, mirror_events: DataFrame, mirror_doc_ids: DataFrame) -> DataFrame:
    """One row: events missing, checksum and run-key mismatches, documents missing, and ok.

    Only keys in buckets that differ between source and mirror are joined.
    """
    columns = ["event_id", "run_key", "source_checksum"]
    events, held = _unlike(source.select(columns), mirror_events.select(columns), "event_id")
    m = held.select("event_id", F.col("run_key").alias("_m_run_key"),
                    F.col("source_checksum").alias("_m_checksum"), F.lit(True).alias("_in"))
    counts = events.join(m, "event_id", "left").agg(
        F.count_if(F.col("_in").isNull()).cast("bigint").alias("events_missing"),
        F.count_if(F.col("_in") & ~F.col("source_checksum").eqNullSafe(F.col("_m_checksum"))).cast("bigint")
        .alias("checksum_mismatch"),
        F.count_if(F.col("_in") & ~F.col("run_key").eqNullSafe(F.col("_m_run_key"))).cast("bigint")
        .alias("run_key_mismatch"),
    )
    listings, documents = _unlike(source.select("listing_id").distinct(), mirror_doc_ids.select("listing_id").distinct(),
                                  "listing_id")
    missing_docs = listings.join(documents, "listing_id", "left_anti").select(
        F.count(F.lit(1)).cast("bigint")).scalar()
    out = counts.select("*", missing_docs.alias("documents_missing"))
    ok: Column = (F.col("events_missing") == 0) & (F.col("checksum_mismatch") == 0) & \
        (F.col("run_key_mismatch") == 0) & (F.col("documents_missing") == 0)
    return out.withColumn("ok", ok)


class ConflictError(RuntimeError):
    """A batch was refused because it conflicts with what the target already holds."""


def append_if_clean(report: DataFrame, inserts: DataFrame, target_path: str) -> None:
    """Append ``inserts`` to the table at ``target_path`` unless ``report`` holds a conflict.

    The report is checked first, so a refused batch writes nothing.
    """
    conflicts = report.filter(F.col("action") == "conflict").count()
    if conflicts:
        raise ConflictError(f"{conflicts} conflicting rows; nothing was appended to {target_path}")
    inserts.write.mode("append").parquet(target_path)


# Run keys: 1 to 120 printable ASCII characters without spaces.
SAFE_RUN_KEY = r"^[\x21-\x7E]{1,120}$"


def batch_admission(requests: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Decide each requested load batch alone against the runs and listings (first rule wins).

    Rules: an unsafe key is rejected; a known key with another count is
    rejected; a known SUCCESS run is a replay; a known incomplete run resumes
    only if it is the incomplete run with the smallest (sequence_start, id);
    a new key is rejected while any run is incomplete; otherwise the batch is
    new and reserves ids after the highest listing id and reserved id.
    The run facts are one-row aggregates read as scalar subqueries.
    """
    incomplete = runs.filter(F.col("status") != "SUCCESS")
    first_incomplete = incomplete.select(F.min_by("id", F.struct("sequence_start", "id"))).scalar()
    any_incomplete = incomplete.select(F.count(F.lit(1)) > 0).scalar()
    next_start = (F.lit(1) + F.greatest(
        listings.select(F.coalesce(F.max("id"), F.lit(0))).scalar(),
        runs.select(F.coalesce(F.max("sequence_end"), F.lit(0))).scalar(),
    )).cast("bigint")
    known = runs.select(
        F.col("run_key").alias("_key"), F.col("id").alias("_run_id"), F.col("requested_count").alias("_count"),
        F.col("status").alias("_status"), F.col("sequence_start").alias("_start"), F.col("sequence_end").alias("_end"),
    )
    j = requests.join(known, requests["run_key"] == known["_key"], "left")
    is_known = F.col("_key").isNotNull()
    decision = (
        F.when(~F.coalesce(F.col("run_key").rlike(SAFE_RUN_KEY), F.lit(False)), F.lit("rejected"))
        .when(is_known & ~F.col("_count").eqNullSafe(F.col("requested_count")), F.lit("rejected"))
        .when(is_known & (F.col("_status") == "SUCCESS"), F.lit("replay"))
        .when(is_known & (F.col("_run_id") == first_incomplete), F.lit("resume"))
        .when(is_known, F.lit("rejected"))
        .when(any_incomplete, F.lit("rejected"))
        .otherwise(F.lit("new"))
    )
    decided = j.withColumn("decision", decision)
    start = F.when(F.col("decision") == "new", next_start).when(F.col("decision") == "resume", F.col("_start"))
    end = F.when(F.col("decision") == "new", next_start + F.col("requested_count") - 1) \
        .when(F.col("decision") == "resume", F.col("_end"))
    return decided.select(
        "request_no", "run_key", "decision", start.cast("bigint").alias("range_start"),
        end.cast("bigint").alias("range_end"),
    )


def recovery_plan(runs: DataFrame, listings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each incomplete run still needs, and which runs can be completed.

    Runs are taken by their reserved range.  A run can be completed when its
    range spans the requested count and each id of the range gets exactly one
    first event; the first run for which that fails becomes FAILED, and the runs
    after it are left as they are.  Returns the runs (with position,
    previous_status, status, listings_added, events_added) and the ids that
    completed runs lack (run_id, listing_id, no_listing, no_event).
    """
    open_runs = runs.where("status <> 'SUCCESS'").withColumn("_order", F.struct("sequence_start", "id"))
    open_runs = checkpointed(global_rank(open_runs, "_order", "position").drop("_order")
                             .withColumnsRenamed({"id": "run_id", "status": "previous_status"}))
    whole = (F.col("requested_count") > 0) & (
        F.col("sequence_end") - F.col("sequence_start") + 1 == F.col("requested_count"))
    ids = open_runs.where(whole).select(
        "position", "run_id", F.explode(F.sequence("sequence_start", "sequence_end")).alias("listing_id"))
    firsts = changes.where((F.col("operation") == UPSERT) & (F.col("entity_version") == 1)).join(
        open_runs.select("run_id"), "run_id", "left_semi").select("run_id", "listing_id", "seq").distinct()
    logged = firsts.select("run_id", "listing_id").distinct().withColumn("_logged", F.lit(True))
    lacking = ids.join(listings.select(F.col("id").alias("listing_id")), "listing_id", "left_anti").groupBy("listing_id") \
        .agg(F.min("position").alias("position")).withColumn("no_listing", F.lit(True))
    wanted = checkpointed(
        ids.join(logged, ["run_id", "listing_id"], "left").join(lacking, ["listing_id", "position"], "left").select(
            "run_id", "listing_id", F.coalesce("no_listing", F.lit(False)).alias("no_listing"),
            F.col("_logged").isNull().alias("no_event")).where("no_listing or no_event"))
    counts = wanted.groupBy("run_id").agg(F.count_if("no_listing").alias("listings_added"),
                                          F.count_if("no_event").alias("events_added"))
    planned = open_runs.join(counts, "run_id", "left").join(
        firsts.groupBy("run_id").agg(F.count(F.lit(1)).alias("_firsts")), "run_id", "left"
    ).fillna(0, ["listings_added", "events_added", "_firsts"])
    planned = checkpointed(planned.withColumn(
        "_whole", whole & (F.col("_firsts") + F.col("events_added") == F.col("requested_count"))))
    stop = planned.where("not _whole").agg(F.min("position")).first()[0]
    done = F.lit(True) if stop is None else F.col("position") < stop
    status = F.when(done, "SUCCESS").when(F.col("position") == stop, "FAILED").otherwise(F.col("previous_status"))
    report = planned.withColumn("status", status).drop("_whole", "_firsts")
    for c in ("listings_added", "events_added"):
        report = report.withColumn(c, F.when(done, F.col(c)).otherwise(0).cast("bigint"))
    return report, wanted.join(report.where("status = 'SUCCESS'").select("run_id"), "run_id", "left_semi")


class DatasetNotReady(RuntimeError):
    """The dataset is being rebuilt (or was never built); readers must wait."""


class StaleEpoch(RuntimeError):
    """A reader asked for an epoch that is no longer the published one."""


class DatasetState:
    """The one-row state of a dataset (epoch, status), kept as append-only versions.

    Each change of state is a new ``state/v=<n>`` folder; the highest version
    is the current state.  Writers append RESETTING before rebuilding and
    READY only after every table of the new epoch is written.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = f"{self.root}/state"

    def _versions(self) -> dict[int, str]:
        from ..streaming.versions import versions

        return versions(self.spark, self.folder)

    def current(self) -> tuple[str, str, str] | None:
        """(epoch, status, folder of the epoch's tables), or null when the dataset was never built."""
        versions = self._versions()
        if not versions:
            return None
        row = self.spark.read.parquet(versions[max(versions)]).first()
        return row.epoch, row.status, row.folder

    def write(self, epoch: str, status: str, folder: str) -> None:
        from ..streaming.versions import new_attempt

        versions = self._versions()
        nxt = max(versions) + 1 if versions else 0
        self.spark.createDataFrame([(epoch, status, folder)], "epoch string, status string, folder string").coalesce(1) \
            .withColumn("at", F.current_timestamp()).write.mode("errorifexists").parquet(new_attempt(self.folder, nxt))

    def open(self, epoch: str | None = None) -> str:
        """The folder of the published epoch; refuses a dataset being reset and an older epoch."""
        state = self.current()
        if state is None or state[1] != "READY":
            raise DatasetNotReady(f"dataset {self.root} is not ready: {state}")
        if epoch is not None and epoch != state[0]:
            raise StaleEpoch(f"epoch {epoch!r} is not the published epoch {state[0]!r}")
        return f"{self.root}/{state[2]}"
