"""Property checks against plain-Python versions on generated rows (hot keys, padding, ties)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autolot.operators import loads, masters
from autolot.operators.ranking import global_rank

SPACES = ["", " ", "\t", " ", "　"]
KEYS = st.builds(lambda pad1, core, pad2: pad1 + core + pad2,
                 st.sampled_from(SPACES), st.sampled_from(["a", "b", "A", "hot", ""]), st.sampled_from(SPACES))
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 5)), min_size=1, max_size=60)
QUICK = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _strip(s: str) -> str:
    return s.strip(" \t 　")


@QUICK
@given(rows=ROWS)
def test_first_row_per_trimmed_key(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "K string, V int, position bigint")
    got = {r.key: (r.V, r.position) for r in masters.first_per_key(df, "K").collect()}
    want = {}
    for i, (k, v) in enumerate(rows):
        key = _strip(k)
        if key and key not in want:
            want[key] = (v, i)
    assert got == want


@QUICK
@given(rows=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(1, 50),
                               st.sampled_from(["UPSERT", "UPSERT", "DELETE"])), max_size=40))
def test_keyed_upsert_keeps_the_latest_version(spark, rows):
    target = spark.createDataFrame([(i, 0) for i in range(1, 5)], "id bigint, price bigint")
    batch = spark.createDataFrame([(k, v * 100 + s, v, s, op) for k, v, s, op in rows],
                                  "id bigint, price bigint, entity_version bigint, seq bigint, operation string")
    got = {r.id: r.price for r in loads.keyed_upsert(target, batch, "id", ["entity_version", "seq"], "operation").collect()}
    want = {i: 0 for i in range(1, 5)}
    best = {}
    for k, v, s, op in rows:
        if k not in best or (v, s) > best[k][0]:
            best[k] = ((v, s), op, v * 100 + s)
    for k, (_, op, price) in best.items():
        if op == "DELETE":
            want.pop(k, None)
        else:
            want[k] = price
    assert got == want


@QUICK
@given(values=st.lists(st.integers(-1000, 1000), unique=True, min_size=1, max_size=80),
       parts=st.integers(1, 9))
def test_global_rank_is_the_sorted_position(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(parts)
    got = {r.v: r.rank for r in global_rank(df, "v", "rank", partitions=parts).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_hot_key_does_not_change_first_rows(spark):
    hot = spark.range(0, 200_000).select(F.lit(" hot ").alias("K"), F.col("id").alias("position"))
    cold = spark.createDataFrame([("cold", 5)], "K string, position bigint")
    got = {r.key: r.position for r in masters.first_per_key(hot.unionByName(cold), "K").collect()}
    assert got == {"hot": 0, "cold": 5}
