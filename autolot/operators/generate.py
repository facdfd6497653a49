"""Generated tables that resemble given ones: each value is drawn from what the given tables hold.

Shares of categories, quantiles of numbers and the fall of prices with age are
measured first, in one pass for each given table.  All of it rests on exact
counts and sums of integers, which come out equal however the given rows are
partitioned.  A row's draws depend only on its number and the column's name
(``xxhash64``), so the same numbers give the same rows under any partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import global_rank

# Values rarer than this among the measured rows are taken for errors and not drawn.
RAREST_SHARE = 0.005
# Numbers are drawn between this many measured quantiles.
QUANTILES = 50
# Widths of the bins in which numbers and times (in seconds) are counted.
KILOMETRES = 100
DAY = 86_400
# Logarithms of prices are summed as whole multiples of this.
LEVEL_UNIT = 1e-6


def chance(number: Column, purpose: str) -> Column:
    """A number from 0 up to 1 that is fixed for a row number and a purpose."""
    return F.pmod(F.xxhash64(number, F.lit(purpose)), F.lit(2**40)) / 2**40


def numbered(df: DataFrame, order: str, out: str = "_pos") -> DataFrame:
    """Rows with their 0-based position by ``order`` (a unique key), without a single-task window."""
    return global_rank(df, order, out).withColumn(out, F.col(out) - 1)


@dataclass
class Measures:
    """What ``measure`` found: common values with their counts, and quantiles, by the name of the measure."""

    types: dict[str, str]
    values: dict[str, list[tuple[str, int]]]
    quantiles: dict[str, list[float]]

    def drawn(self, number: Column, name: str) -> Column:
        """A struct of the columns of ``name``, drawn together in the proportions in which they were found."""
        found = self.values.get(name)
        if not found:
            raise ValueError(f"there are no common values of {name} to draw from")
        values = [F.from_json(F.lit(value), self.types[name]) for value, _ in found]
        left, ends = sum(n for _, n in found), []
        for _, n in found:
            ends.append(n + (ends[-1] if ends else 0))
        at = chance(number, name) * left
        return reduce(lambda rest, i: F.when(at < ends[i], values[i]).otherwise(rest),
                      reversed(range(len(values) - 1)), values[-1])

    def drawn_number(self, number: Column, name: str) -> Column:
        """A number between two neighbouring quantiles of ``name``."""
        found = self.quantiles.get(name)
        if not found:
            raise ValueError(f"there are no values of {name} to draw from")
        place = chance(number, name) * QUANTILES
        low = F.floor(place).cast("int")
        points = F.array(*map(F.lit, found))
        below = F.get(points, low)
        return below + (F.get(points, low + 1) - below) * (place - low)

    def drawn_time(self, number: Column, name: str) -> Column:
        return F.timestamp_seconds(self.drawn_number(number, name).cast("bigint"))


def _quantiles(bins: list[tuple[int, int]], width: int) -> list[float]:
    """The lower ends of the bins in which the quantiles lie."""
    total, found, seen = sum(n for _, n in bins), [], 0
    for at, n in sorted(bins):
        seen += n
        while len(found) <= QUANTILES and len(found) * (total - 1) < seen * QUANTILES:
            found.append(float(at * width))
    return found


def measure(rows: DataFrame, values: dict[str, tuple[list[str], Column | None]],
            numbers: dict[str, tuple[Column, int]]) -> Measures:
    """Count values and binned numbers of ``rows`` in one pass.

    ``values`` names columns that are counted together, and the rows that count (None: all).  ``numbers``
    names a number and the width of its bins; null numbers do not count.
    """
    none = F.lit(None)
    counted = [F.struct(F.lit(name).alias("name"), (F.to_json(F.struct(*columns)) if which is None else F.when(
        which, F.to_json(F.struct(*columns)))).alias("value"), none.cast("bigint").alias("bin"))
        for name, (columns, which) in values.items()]
    counted += [F.struct(F.lit(name).alias("name"), none.cast("string").alias("value"),
                         F.floor(number / width).cast("bigint").alias("bin")) for name, (number, width) in numbers.items()]
    counts = checkpointed(rows.select(F.explode(F.array(*counted)).alias("m")).select("m.*")
                          .where("value is not null or bin is not null")
                          .groupBy("name", "value", "bin").agg(F.count(F.lit(1)).alias("n")))
    common = counts.groupBy("name").agg((F.sum("n") * RAREST_SHARE).alias("least"))
    # At most 1 / RAREST_SHARE values are common, and bins are as many as fit between the extremes.
    found = counts.join(common, "name").where("bin is not null or n >= least").collect()
    types = {name: rows.select(*columns).schema.simpleString() for name, (columns, _) in values.items()}
    return Measures(
        types,
        {name: sorted(((r.value, r.n) for r in found if r["name"] == name), key=lambda v: (-v[1], v[0])) for name in values},
        {name: _quantiles([(r.bin, r.n) for r in found if r["name"] == name], width)
         for name, (_, width) in numbers.items()})


def _seconds(column: str) -> Column:
    return F.unix_timestamp(F.col(column).cast("timestamp"))


def synth_employees(spark: SparkSession, n: int, staff: DataFrame) -> DataFrame:
    """``n`` employees whose department, position, activity and hiring time follow those of ``staff``."""
    i = F.col("id")
    found = measure(staff, {"job": (["dept_name", "position_name", "is_active"], None)},
                    {"hire_date": (_seconds("hire_date"), DAY)})
    return spark.range(1, n + 1).select(
        F.format_string("EMP%06d", i).alias("emp_no"), F.format_string("직원 %d", i).alias("emp_name"),
        found.drawn(i, "job").alias("_job"), F.to_date(found.drawn_time(i, "hire_date")).alias("hire_date"),
    ).select("emp_no", "emp_name", "_job.dept_name", "_job.position_name", "hire_date", "_job.is_active")


def synth_areas(spark: SparkSession, n: int, employees: DataFrame, areas: DataFrame) -> DataFrame:
    """``n`` areas in two levels, with as large a share of roots as ``areas`` has, one at least.

    Parents are drawn among the roots, managers among the employees.
    """
    found = measure(areas.withColumn("_root", F.col("parent_area_id").isNull()), {"root": (["_root"], None)},
                    {"registered_at": (_seconds("registered_at"), DAY)})
    levels = {value: count for value, count in found.values["root"]}
    roots = min(n, max(1, round(n * levels.get('{"_root":true}', 0) / max(1, sum(levels.values())))))
    staff = numbered(employees.select("emp_no"), "emp_no", "_manager")
    i = F.col("id")

    def area_id(number: Column) -> Column:
        return F.format_string("BIZ_%05d", number)

    def name(number: Column) -> Column:
        return F.format_string("권역 %d", number)

    parent = F.when(i > roots, F.floor(chance(i, "parent") * roots) + 1)
    rows = spark.range(1, n + 1).select(
        area_id(i).alias("area_id"),
        F.when(parent.isNull(), name(i)).otherwise(F.concat(name(parent), F.format_string(" 지점 %d", i))).alias("area_name"),
        F.when(parent.isNotNull(), area_id(parent)).alias("parent_area_id"),
        F.when(parent.isNotNull(), name(parent)).alias("parent_area_name"),
        F.floor(chance(i, "manager") * staff.count()).alias("_manager"),
        found.drawn_time(i, "registered_at").alias("registered_at"),
    )
    return rows.join(staff, "_manager").select(
        "area_id", "area_name", "parent_area_id", "parent_area_name", F.col("emp_no").alias("manager_emp_no"),
        "registered_at")


def _catalogue_positions(df: DataFrame, key: str, pos: str) -> DataFrame:
    """0-based positions of a catalogue's rows by ``key``.

    Catalogues (brands, models, locations) are small fixed lists, so one
    ordered window over them is cheaper than a range-partitioned rank.
    """
    return df.withColumn(pos, F.row_number().over(Window.orderBy(key)) - 1)


def synth_listings(spark: SparkSession, start: int, n: int, models: DataFrame, brands: DataFrame,
                   locations: DataFrame, eligible_areas: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings with ids ``start + 1 .. start + n`` and valid keys, like those of ``listings``."""
    return synth_listings_for(spark.range(start + 1, start + n + 1), models, brands, locations, eligible_areas, listings)


def _price_levels(offers: DataFrame) -> tuple[float, float, float, DataFrame]:
    """A line through the logarithms of prices over the car's age, from offers (model_id, age, price).

    Returns its slope, at most 0, its level at age 0, the standard deviation of the logarithms, and each
    model's own level (model_id, _level).
    """
    def total(value: Column) -> Column:
        return F.sum(value.cast("decimal(20,0)"))

    x, y = F.col("age"), F.round(F.log("price") / LEVEL_UNIT).cast("bigint")
    sums = checkpointed(offers.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), total(x).alias("x"), total(y).alias("y"), total(x * x).alias("xx"),
        total(x * y).alias("xy"), total(y * y).alias("yy")))
    n, x, y, xx, xy, yy = (int(v or 0) for v in sums.agg(*[F.sum(c) for c in ("n", "x", "y", "xx", "xy", "yy")]).first())
    if not n:
        raise ValueError("there are no priced listings to learn from")
    slope = (n * xy - x * y) / (n * xx - x * x) if n * xx > x * x else 0.0
    common = (y - slope * x) / n
    slope = min(slope, 0.0)
    spread = math.sqrt((n * yy - y * y) / (n * (n - 1))) if n > 1 else 0.0
    levels = sums.select("model_id", ((F.col("y").cast("double") - slope * F.col("x").cast("double")) / F.col("n")
                                      * LEVEL_UNIT).alias("_level"))
    return slope * LEVEL_UNIT, common * LEVEL_UNIT, spread * LEVEL_UNIT, levels


def synth_listings_for(ids: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                       eligible_areas: DataFrame, listings: DataFrame) -> DataFrame:
    """A listing with valid keys for each id of ``ids``, like those of ``listings``.

    Prices follow a line fitted to the logarithm of the given prices over the
    car's age; each model has its own level, or the common one if it was never
    offered, and each listing its own deviation.
    """
    given = listings.where("price > 0 and mileage_km >= 0 and currency = 'KRW'").join(
        models.select(F.col("id").alias("model_id")), "model_id", "left_semi")
    age = F.year("created_at") - F.col("model_year")
    usual = age.between(0, 40)
    slope, common, spread, levels = _price_levels(given.where(usual).select("model_id", age.alias("age"), "price"))
    found = measure(given, {
        "engine": (["fuel_type", "transmission", "displacement_cc"], None),
        "past": (["accident_count", "owner_change_count"], None), "state": (["inspection_status", "status"], None),
        "color": (["color"], None), "model_year": (["model_year"], usual),
    }, {"mileage_km": (F.col("mileage_km"), KILOMETRES), "created_at": (_seconds("created_at"), DAY)})

    named = models.join(brands.select(F.col("id").alias("brand_id"), F.col("name").alias("_brand")), "brand_id").select(
        F.col("id").alias("model_id"), F.concat_ws(" ", "_brand", "name").alias("_car"))
    cars = _catalogue_positions(named.join(levels, "model_id", "left"), "model_id", "_car_at")
    places = _catalogue_positions(locations.select(F.col("id").alias("location_id")), "location_id", "_place_at")
    areas = numbered(eligible_areas.select(F.col("area_id").alias("business_area_id"),
                                           F.col("manager_emp_no").alias("dealer_emp_no")), "business_area_id", "_area_at")
    i = F.col("id")

    def position(table: DataFrame, purpose: str) -> Column:
        return F.floor(chance(i, purpose) * table.count())

    rows = ids.select(
        "id", position(cars, "model").alias("_car_at"), position(places, "location").alias("_place_at"),
        position(areas, "area").alias("_area_at"),
        found.drawn(i, "engine").alias("_engine"), found.drawn(i, "past").alias("_past"),
        found.drawn(i, "state").alias("_state"), found.drawn(i, "color")["color"].alias("color"),
        found.drawn(i, "model_year")["model_year"].alias("model_year"),
        found.drawn_number(i, "mileage_km").cast("bigint").alias("mileage_km"),
        found.drawn_time(i, "created_at").alias("created_at"),
    )
    age = F.greatest(F.year("created_at") - F.col("model_year"), F.lit(0))
    level = F.coalesce("_level", F.lit(common)) + slope * age + (chance(i, "price") - 0.5) * spread / 2
    title = F.concat_ws(" ", F.col("model_year").cast("string"), "_car")
    return rows.join(cars, "_car_at").join(places, "_place_at").join(areas, "_area_at").select(
        "id", F.format_string("UC-%08d", i).alias("listing_number"), "model_id", "location_id", "dealer_emp_no",
        "business_area_id", title.alias("title"), F.lit(None).cast("string").alias("trim_name"), "model_year",
        F.date_add(F.make_date("model_year", F.lit(1), F.lit(1)), F.floor(chance(i, "registration") * 365).cast("int"))
        .alias("first_registration"),
        "mileage_km", "_engine.fuel_type", "_engine.transmission",
        (F.ceil(F.exp(level) / 10_000) * 10_000).cast("bigint").alias("price"), F.lit("KRW").alias("currency"), "color",
        "_engine.displacement_cc", "_past.accident_count", "_past.owner_change_count", "_state.inspection_status",
        "_state.status", F.concat(title, F.format_string(", %,d km", "mileage_km")).alias("description"),
        "created_at", F.col("created_at").alias("updated_at"),
    )


def catalog_flatten(nested: DataFrame) -> DataFrame:
    """Brand and model rows from one row per brand holding its models, ids taken from position.

    ``nested`` has ``position`` (brand order), ``models`` (array of structs in
    model order) and the brand fields.  The catalogue is a small fixed list,
    so the brand-order windows below run over a handful of rows.
    """
    order = Window.orderBy("position")
    brands = nested.withColumn("brand_id", F.row_number().over(order).cast("int")).withColumn(
        "_offset", F.coalesce(F.sum(F.size("models")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    models = brands.select("brand_id", "_offset", F.posexplode("models").alias("_p", "m"))
    return models.select(
        (F.col("_offset") + F.col("_p") + 1).cast("int").alias("model_id"),
        "brand_id", F.col("m.name").alias("name"), F.col("m.slug").alias("slug"), F.col("m.body_type").alias("body_type"),
    )
