"""Repairs of the mirror and copies of run events, on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from autolot.operators import masters, mirror
from autolot.session import fresh_dir

CHANGES = ("seq bigint, event_id string, listing_id bigint, entity_version bigint, operation string, "
           "payload_json string, source_checksum string, run_key string")


def test_repair_mends_every_difference_and_only_those(spark):
    changes = spark.createDataFrame([
        (1, "a", 1, 1, "UPSERT", "one", "c1", "r"),
        (2, "b", 2, 1, "UPSERT", "two", "c2", "r"),
        (3, "c", 2, 2, "DELETE", "null", "c3", "r"),
        (4, "d", 3, 1, "UPSERT", "not json", "c4", "r"),
        (5, "e", 4, 1, "UPSERT", "four", "c5", "r"),
    ], CHANGES)
    root = fresh_dir(spark, "mirror-test")
    held = changes.where("event_id <> 'c'").withColumn(
        "run_key", F.when(F.col("event_id") == "a", "other").otherwise(F.col("run_key")))
    mirror.write_mirror(held, f"{root}/events")
    documents = spark.createDataFrame([(1, "one"), (2, "two"), (3, "changed"), (9, "unknown")],
                                      "listing_id bigint, payload_json string").withColumn("seq", F.lit(0).cast("bigint"))
    mirror.write_mirror(documents, f"{root}/documents")
    got = {tuple(r) for r in mirror.repair_mirror(changes, root).collect()}
    assert got == {
        ("event", "a", "different", 1), ("event", "c", "missing", 3), ("document", "2", "extra", 3),
        ("document", "3", "different", 4), ("document", "4", "missing", 5), ("document", "9", "extra", None),
    }
    assert mirror.repair_mirror(changes, root).isEmpty()
    now = mirror.read_mirror(spark, f"{root}/documents", "listing_id", ["payload_json"])
    assert {tuple(r) for r in now.collect()} == {(1, "one"), (3, "not json"), (4, "four")}


def test_repair_compares_digests_and_copies_whole_texts(spark, monkeypatch):
    compared, plain = [], mirror.listing_documents

    def watched(events):
        compared.append(events.select(F.max(F.length("payload_json"))).first()[0])
        return plain(events)

    monkeypatch.setattr(mirror, "listing_documents", watched)
    # Made-up texts: a long one, an empty one, none at all, and two versions in one listing.
    texts = {1: "long " * 1000, 2: "", 3: None, 4: "second"}
    changes = spark.createDataFrame(
        [(i, f"e{i}", i, 2, "UPSERT", text, None, "r") for i, text in texts.items()]
        + [(9, "e9", 4, 1, "UPSERT", "first", "c", "r")], CHANGES)
    root = fresh_dir(spark, "mirror-test")
    assert mirror.repair_mirror(changes, root).where("reason = 'missing'").count() == 9
    assert compared == [32, 32]
    assert dict(mirror.read_mirror(spark, f"{root}/documents", "listing_id", ["payload_json"]).collect()) == texts
    events = mirror.read_mirror(spark, f"{root}/events", "event_id", ["payload_json", "seq"])
    assert {(r.event_id, r.payload_json) for r in events.collect()} == {(f"e{i}", t) for i, t in texts.items()} | {("e9", "first")}
    assert mirror.repair_mirror(changes, root).isEmpty()


def _run_events(spark, ids):
    # The password is made up for the test.
    events = spark.createDataFrame([(i, i % 2, f"S{i}", "login failed, password=made-up") for i in ids],
                                   "event_id bigint, run_id bigint, status string, error_message string")
    for name, kind in (("primary_count", "bigint"), ("mirror_count", "bigint"), ("occurred_at", "timestamp"),
                       ("finished_at", "timestamp")):
        events = events.withColumn(name, F.lit(None).cast(kind))
    runs = spark.createDataFrame([(0, "even"), (1, "odd")], "id bigint, run_key string")
    return mirror.mirrored_run_events(events, runs)


def test_run_events_are_copied_from_the_first_gap_on(spark):
    source = _run_events(spark, range(1, 8))
    root = fresh_dir(spark, "mirror-test")
    mirror.write_mirror(source.where("event_id not in (4, 7)"), f"{root}/run_events")
    written = mirror.copy_run_events(source, root)
    assert sorted(r.event_id for r in written.collect()) == [4, 5, 6, 7]
    assert "made-up" not in written.first().error_message
    states = mirror.read_mirror(spark, f"{root}/run_states", "run_key", ["status"])
    assert {tuple(r) for r in states.collect()} == {("even", "S6"), ("odd", "S7")}
    assert mirror.copy_run_events(source, root).isEmpty()


def test_a_mirror_with_unknown_events_is_refused(spark):
    root = fresh_dir(spark, "mirror-test")
    mirror.write_mirror(_run_events(spark, [1, 2, 99]), f"{root}/run_events")
    with pytest.raises(Exception, match="does not know"):
        mirror.copy_run_events(_run_events(spark, [1, 2, 3]), root)
    assert mirror.read_mirror(spark, f"{root}/run_events", "event_id", []).count() == 3


def test_rollup_counts_a_cycle_once_and_everything_below_it(spark):
    # x and y form a cycle with z below it; s is its own parent; the rest is a chain below r with an unknown parent.
    parents = [("x", "y"), ("y", "x"), ("z", "y"), ("s", "s"), ("r", "ghost"), ("r1", "r"), ("r2", "r1"), ("r3", "r2")]
    areas = spark.createDataFrame(parents, "area_id string, parent_area_id string")
    listings = spark.createDataFrame(
        [(a, "SOLD" if a == "y" else "AVAILABLE") for a in "x y z s r1 r3 r3 nowhere".split()],
        "business_area_id string, status string")
    got = {r[0]: tuple(r)[1:] for r in masters.area_rollup(areas, listings).collect()}
    assert got == {
        "x": (2, 1, 3, 2), "y": (2, 1, 3, 2), "z": (0, 1, 1, 1), "s": (0, 1, 1, 1),
        "r": (3, 0, 3, 3), "r1": (2, 1, 3, 3), "r2": (1, 0, 2, 2), "r3": (0, 2, 2, 2),
    }
    assert masters.area_rollup(areas.limit(0), listings).isEmpty()


def test_an_intact_mirror_joins_no_rows(spark):
    from pyspark.sql import functions as F

    from autolot.operators import loads

    source = spark.range(500).select(F.concat(F.lit("e"), "id").alias("event_id"), (F.col("id") % 90).alias("listing_id"),
                                     F.lit("run").alias("run_key"), F.md5(F.col("id").cast("string")).alias("source_checksum"))
    assert all(rows.isEmpty() for rows in loads._unlike(source, source.repartition(7), "event_id"))
    assert tuple(loads.mirror_check(source, source, source).first()) == (0, 0, 0, 0, True)
    broken = source.where("event_id <> 'e7'").withColumn("run_key", F.when(F.col("event_id") == "e9", "x").otherwise("run"))
    assert tuple(loads.mirror_check(source, broken, source.where("listing_id <> 3")).first()) == (1, 0, 1, 1, False)
