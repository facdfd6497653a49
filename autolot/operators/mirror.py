"""The mirror: copies of published changes, listing documents and run events that other systems read.

A mirror table is a folder of numbered batches that only grows.  Of the rows
with one key the one from the latest batch counts, and a row marked ``removed``
hides its key, so a repair writes only what it changes.  One writer works on a
mirror at a time; a write that fails leaves no rows and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import redact_message
from ..session import checkpointed, fresh_dir
from ..tables import is_directory
from . import loads

STATE_FIELDS = ["event_id", "run_id", "status", "primary_count", "mirror_count", "error_message", "occurred_at",
                "finished_at"]


class MirrorError(RuntimeError):
    """The mirror still differs from its source after a repair."""


def read_mirror(spark: SparkSession, path: str, key: str, columns: list[str | Column], like: DataFrame | None = None,
                only: DataFrame | None = None) -> DataFrame:
    """The current row of each key, with the given further columns or named expressions.

    A table never written is an empty one with the columns of ``like``.  ``only``
    names the keys to read.
    """
    if like is not None and not is_directory(spark, path):
        return like.select(key, *columns).limit(0)
    rows = spark.read.parquet(path)
    if only is not None:
        rows = rows.join(only, key, "left_semi")
    newest = rows.groupBy(key).agg(
        F.max_by(F.struct("removed", *columns), "batch").alias("_row"))
    return newest.where("not _row.removed").select(key, "_row.*").drop("removed")


def write_mirror(rows: DataFrame, path: str) -> None:
    """Add ``rows`` as the next batch; they may carry a boolean column ``removed``."""
    spark = rows.sparkSession
    last = spark.read.parquet(path).agg(F.max("batch")).first()[0] if is_directory(spark, path) else None
    if "removed" not in rows.columns:
        rows = rows.withColumn("removed", F.lit(False))
    rows.write.mode("append").parquet(f"{path}/batch={0 if last is None else last + 1}")


def mirrored_run_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Run events as the mirror holds them: with the run's key, and secrets removed from error messages."""
    keys = runs.select(F.col("id").alias("run_id"), "run_key")
    return events.join(keys, "run_id").select(
        "event_id", "run_id", "run_key", "status", "primary_count", "mirror_count",
        F.when(F.col("error_message").isNotNull(), redact_message("error_message")).alias("error_message"),
        "occurred_at", "finished_at")


def copy_run_events(source: DataFrame, mirror: str) -> DataFrame:
    """Copy run events into the mirror from the first missing one on; returns the events written.

    Fails, and writes nothing, when the mirror holds an event that the source
    lacks.  The current state of each run is written before the events: after a
    crash in between the gap is still there, so the next copy writes both again.
    """
    held = read_mirror(source.sparkSession, f"{mirror}/run_events", "event_id", [], source)
    rows = checkpointed(loads.first_missing_from(source, held, order="event_id", key="event_id"))
    if not rows.isEmpty():
        states = rows.groupBy("run_key").agg(F.max_by(F.struct(*STATE_FIELDS), "event_id").alias("s"))
        write_mirror(states.select("run_key", "s.*"), f"{mirror}/run_states")
        write_mirror(rows, f"{mirror}/run_events")
    return rows


def current_events(changes: DataFrame) -> DataFrame:
    """One change per event id: that with the highest seq."""
    rest = [c for c in changes.columns if c != "event_id"]
    return changes.groupBy("event_id").agg(F.max_by(F.struct(*rest), "seq").alias("_row")).select("event_id", "_row.*")


def listing_documents(events: DataFrame) -> DataFrame:
    """(listing_id, seq, removed, payload_json) of the latest version of each listing; a deleted one is removed."""
    latest = events.groupBy("listing_id").agg(
        F.max_by(F.struct("seq", (F.col("operation") == loads.DELETE).alias("removed"), "payload_json"),
                 F.struct("entity_version", "seq")).alias("_row"))
    return latest.select("listing_id", "_row.*")


def _digest() -> Column:
    """A digest in place of the payload, so that comparisons do not move the texts."""
    return F.unhex(F.sha2("payload_json", 256)).alias("payload_json")


def _differences(events: DataFrame, mirror: str, whole: bool) -> DataFrame:
    """(kind, item_id, reason, seq, removed) of source events and documents that the mirror lacks or holds differently.

    ``events`` have the digests of their payloads.
    """
    spark = events.sparkSession
    held = read_mirror(spark, f"{mirror}/events", "event_id", ["run_key", "source_checksum"], events,
                       None if whole else events).select(
        "event_id", F.struct("run_key", "source_checksum").alias("_held"))
    event_reason = F.when(F.col("_held").isNull(), "missing").when(
        ~F.struct("run_key", "source_checksum").eqNullSafe(F.col("_held")), "different")
    wrong_events = events.join(held, "event_id", "left").select(
        F.lit("event").alias("kind"), F.col("event_id").alias("item_id"), event_reason.alias("reason"), "seq",
        F.lit(False).alias("removed"))

    held = read_mirror(spark, f"{mirror}/documents", "listing_id", [_digest()], events,
                       None if whole else events).select(
        "listing_id", F.struct("payload_json").alias("_held"))
    wanted = ~F.coalesce("removed", F.lit(True))
    document_reason = (
        F.when(wanted & F.col("_held").isNull(), "missing")
        .when(wanted & ~F.struct("payload_json").eqNullSafe(F.col("_held")), "different")
        .when(~wanted & F.col("_held").isNotNull(), "extra"))
    wrong_documents = listing_documents(events).join(held, "listing_id", "full").select(
        F.lit("document").alias("kind"), F.col("listing_id").cast("string").alias("item_id"),
        document_reason.alias("reason"), "seq", (~wanted).alias("removed"))
    return wrong_events.unionByName(wrong_documents).where("reason is not null")


def repair_mirror(changes: DataFrame, mirror: str, whole: bool = True) -> DataFrame:
    """Rewrite the events and documents of the mirror that differ from the published changes.

    Unless ``whole``, ``changes`` are all those of some listings, and only these are compared.
    ``changes`` are published changes with their run_key, one per seq.  Returns (kind,
    item_id, reason, seq) per repaired item; a document that no published change
    knows is removed and has no seq.  The mirror is compared again afterwards.
    """
    spark = changes.sparkSession
    changes = checkpointed(changes)
    events = checkpointed(current_events(changes.select(
        "event_id", "seq", "listing_id", "entity_version", "operation", "run_key", "source_checksum", _digest())))
    found = fresh_dir(spark, "mirror-repair")
    _differences(events, mirror, whole).write.parquet(found)
    wrong = spark.read.parquet(found)
    if not wrong.isEmpty():
        # Spark knows the size of files, so it broadcasts these keys only while they are few.
        rows = checkpointed(changes.join(wrong.select("seq"), "seq", "left_semi"))
        lost_events, documents = (
            rows.join(wrong.where(F.col("kind") == kind).select("seq", "removed"), "seq") for kind in ("event", "document"))
        unknown = wrong.where("seq is null").select(
            F.col("item_id").cast(changes.schema["listing_id"].dataType).alias("listing_id"), "seq", "removed",
            F.lit(None).cast("string").alias("payload_json"))
        for repaired, table in ((lost_events, "events"),
                                (documents.select(unknown.columns).unionByName(unknown), "documents")):
            if not repaired.isEmpty():
                write_mirror(repaired, f"{mirror}/{table}")
    if not _differences(events, mirror, whole).isEmpty():
        raise MirrorError(f"the mirror {mirror} still differs from the published changes")
    return wrong.drop("removed")
