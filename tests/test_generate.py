"""Generation jobs: proportions of drawn values, independence of partitioning, and valid keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from autolot.operators import generate
from autolot.plans import generate as plans
from autolot.plans.context import Tables


def test_values_are_drawn_in_their_proportions(spark):
    given = spark.createDataFrame([("a", 1)] * 30 + [("b", 2)] * 10, "x string, y int")
    found = generate.measure(given, {"xy": (["x", "y"], None)}, {"y": (F.col("y"), 1)})
    assert found.quantiles["y"][0] == 1 and found.quantiles["y"][-1] == 2 and len(found.quantiles["y"]) == 51
    got = spark.range(4000).select(found.drawn(F.col("id"), "xy").alias("d")).groupBy("d").count()
    counts = {tuple(r["d"]): r["count"] for r in got.collect()}
    assert set(counts) == {("a", 1), ("b", 2)} and 2800 < counts["a", 1] < 3200


def test_listings_do_not_depend_on_partitioning(spark, medium):
    from autolot.operators import masters

    t = Tables(spark, medium)
    eligible = masters.eligible_areas(t.areas(), t.employees())

    def rows(parts):
        given = t.listings.repartition(parts)
        made = generate.synth_listings(spark, 1000, 300, t.models, t.brands, t.locations, eligible, given)
        return sorted(map(tuple, made.repartition(parts + 1).collect()))

    first = rows(1)
    assert first == rows(7) == rows(40)


def test_listings_have_valid_keys_and_ranges(spark, small):
    t = Tables(spark, small)
    rows = plans.synth_listings(spark, small, start=50_000, n=200)
    r = rows.orderBy("id").first()
    assert (r.id, r.listing_number) == (50_001, "UC-00050001")
    models = t.models.select(F.col("id").alias("model_id"))
    locations = t.locations.select(F.col("id").alias("location_id"))
    assert rows.join(models, "model_id", "left_anti").count() == 0
    assert rows.join(locations, "location_id", "left_anti").count() == 0
    areas = t.areas().select(F.col("area_id").alias("business_area_id"), F.col("manager_emp_no").alias("dealer_emp_no"))
    assert rows.join(areas, ["business_area_id", "dealer_emp_no"], "left_anti").count() == 0
    stats = rows.agg(F.min("model_year"), F.max("model_year"), F.min("price"), F.min("mileage_km"), F.max("mileage_km")).first()
    given = t.listings.agg(F.min("model_year"), F.max("model_year"), F.max("mileage_km")).first()
    assert given[0] <= stats[0] <= stats[1] <= given[1] and stats[2] > 0 and 0 <= stats[3] <= stats[4] <= given[2]
    assert rows.filter(F.col("description").contains("EMP")).count() == 0


def test_areas_are_two_levels(spark, small):
    areas = plans.synth_areas(spark, small, n=250)
    rows = areas.collect()
    roots = [r for r in rows if r.parent_area_id is None]
    assert len(rows) == 250 and 1 <= len(roots) < 250
    root_ids = {r.area_id for r in roots}
    assert all(r.parent_area_id in root_ids for r in rows if r.parent_area_id)
    assert {r.area_id for r in rows} == {f"BIZ_{i:05d}" for i in range(1, 251)}


def test_employees_resemble_the_given_ones(spark, small):
    given = {(r.dept_name, r.position_name) for r in Tables(spark, small).employees().collect()}
    rows = plans.synth_employees(spark, small, n=340).collect()
    assert len({r.emp_no for r in rows}) == 340 and {(r.dept_name, r.position_name) for r in rows} <= given
