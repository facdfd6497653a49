"""Master data: typed employees and areas from raw CSV-shaped rows.

Raw master rows are all strings, keys may carry white space, and a key can
repeat.  Every job here keys on the trimmed value and keeps the first row in
file order.  "First row" is computed with ``min_by`` in a hash aggregate, so
the map side already keeps one row per key and a key that repeats millions
of times never gathers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, trim_all
from ..functions.times import parse_day_text, parse_utc_text
from ..session import checkpointed

TOP_LEVEL = "TOP_LEVEL"


def first_per_key(df: DataFrame, key: str, order: str = "position", key_out: str = "key") -> DataFrame:
    """The first row (lowest ``order``) of each non-blank trimmed key, all columns as given.

    Adds the trimmed key as ``key_out``.  Rows with a blank key are dropped.
    """
    cols = [c for c in df.columns]
    keyed = df.withColumn(key_out, blank_to_null(key)).filter(F.col(key_out).isNotNull())
    picked = keyed.groupBy(key_out).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(key_out, *[F.col(f"_row.{c}").alias(c) for c in cols])


def normalize_employees(raw: DataFrame, order: str = "position") -> DataFrame:
    """Typed employees from employee master rows read with a file position.

    Trimmed numbers, first row per number, names and departments trimmed (a
    blank name is null), hire dates in three formats, and ``is_active`` only
    for a flag that is exactly ``Y`` after trimming.
    """
    first = first_per_key(raw, "EMP_NO", order=order, key_out="_key")
    return first.select(
        F.col("_key").alias("emp_no"),
        blank_to_null("EMP_NM").alias("emp_name"),
        trim_all("DEPT_NM").alias("dept_name"),
        trim_all("POSITION_NM").alias("position_name"),
        parse_day_text(trim_all("HIRE_DT")).alias("hire_date"),
        F.coalesce(trim_all("ACTIVE_YN") == "Y", F.lit(False)).alias("is_active"),
        F.coalesce(trim_all("ACTIVE_YN") == "N", F.lit(False)).alias("is_inactive"),
    )


def normalize_areas(raw: DataFrame, order: str = "position") -> DataFrame:
    """Typed areas from area master rows read with a file position.

    Trimmed ids (first row per id), blank parents and managers as null, the
    registration text parsed as UTC, and the parent's kept name.
    """
    first = first_per_key(raw, "AREA_ID", order=order, key_out="_key").select(
        F.col("_key").alias("area_id"),
        trim_all("AREA_NM").alias("area_name"),
        blank_to_null("PARENT_AREA_ID").alias("parent_area_id"),
        blank_to_null("MANAGER_EMP_NO").alias("manager_emp_no"),
        parse_utc_text(trim_all("REG_DT")).alias("registered_at"),
        trim_all("REG_DT").alias("registered_text"),
    )
    names = first.select(F.col("area_id").alias("parent_area_id"), F.col("area_name").alias("parent_area_name"))
    return first.join(names, "parent_area_id", "left").select(
        "area_id", "area_name", "parent_area_id", "manager_emp_no", "registered_at",
        "parent_area_name", "registered_text",
    )


def root_area_lookup(areas: DataFrame) -> DataFrame:
    """The parent lookup derived from areas: every area without a parent, labelled TOP_LEVEL."""
    return areas.filter(F.col("parent_area_id").isNull()).select(
        "area_id", "area_name", F.lit(TOP_LEVEL).alias("area_level"), "registered_at"
    )


def area_denormalize(areas: DataFrame, employees: DataFrame, manager_required: bool = True) -> DataFrame:
    """The join-ready snapshot: parent name (left) and the manager's details.

    With ``manager_required`` the manager join is inner, so areas with an
    unknown or null manager drop out; otherwise they stay with null details.
    """
    managers = employees.select(
        F.col("emp_no").alias("manager_emp_no"),
        F.col("emp_name").alias("manager_emp_name"),
        F.col("dept_name").alias("manager_dept_name"),
        F.col("position_name").alias("manager_position_name"),
    )
    how = "inner" if manager_required else "left"
    return areas.join(managers, "manager_emp_no", how).select(
        "area_id", "area_name", "parent_area_id", "parent_area_name", "manager_emp_no",
        "manager_emp_name", "manager_dept_name", "manager_position_name", "registered_at",
    )


def eligible_areas(areas: DataFrame, employees: DataFrame) -> DataFrame:
    """Areas a new listing may go to, from the first non-empty tier.

    Tier 1 holds child areas whose manager is a known active employee; tier 2
    any area whose manager is a known employee.  The lowest tier present is
    found by a scalar subquery; a job with neither tier fails at run time.
    """
    known = areas.join(
        employees.select(F.col("emp_no").alias("manager_emp_no"), "is_active"), "manager_emp_no"
    )
    tiered = known.select(
        "area_id",
        "manager_emp_no",
        F.when(F.col("parent_area_id").isNotNull() & F.col("is_active"), F.lit(1)).otherwise(F.lit(2)).alias("tier"),
    )
    best = tiered.select(
        F.coalesce(F.min("tier"), F.raise_error(F.lit("no area has a known manager"))).alias("t")
    ).scalar()
    # Tier 2 is every area with a known manager, tier-1 areas included.
    return tiered.filter((F.col("tier") <= best) | (best == 2)).select("area_id", "manager_emp_no")


def area_ancestry(areas: DataFrame) -> DataFrame:
    """Each area's root, found by pointer doubling over parent links.

    Every round joins each area's current ancestor to that ancestor's own
    ancestor, so a chain of length ``d`` resolves in ``log2(d)`` rounds and
    every round is one shuffle join of the area table with itself.  ``status``
    is ``ok`` for a chain ending at an area without a parent, ``orphan`` when it
    reaches an id that is no area (the root is then the last known area) and
    ``cycle`` when the chain repeats (root and depth null).
    """
    nodes = areas.select("area_id", "parent_area_id").cache()
    known = nodes.select(F.col("area_id").alias("parent_area_id"), F.lit(True).alias("_known"))
    # anc: the furthest known ancestor reached so far; hops: links followed;
    # end: 'ok' (parent null), 'orphan' (parent unknown) or null (still going).
    step = nodes.join(known, "parent_area_id", "left").select(
        "area_id",
        F.when(F.col("_known"), F.col("parent_area_id")).otherwise(F.col("area_id")).alias("anc"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        F.when(F.col("parent_area_id").isNull(), F.lit("ok"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .alias("end"),
    )
    # Each round: a chain that is still open takes its ancestor's state, which
    # doubles the links covered.  A chain open after more links than there are
    # areas must repeat an area: it is a cycle.
    total = nodes.count()
    while True:
        nxt = step.select(
            F.col("area_id").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("hops").alias("hops2"),
            F.col("end").alias("end2"),
        )
        moving = F.col("end").isNull()
        step = step.join(nxt, "anc", "left").select(
            "area_id",
            F.when(moving, F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("hops") + F.col("hops2")).otherwise(F.col("hops")).alias("hops"),
            F.when(moving, F.col("end2")).otherwise(F.col("end")).alias("end"),
        )
        # Cut the lineage in the shared checkpoint folder so rounds do not nest plans.
        step = checkpointed(step)
        open_chains, longest = step.agg(
            F.count_if(F.col("end").isNull()), F.max(F.when(F.col("end").isNull(), F.col("hops")))
        ).first()
        if open_chains == 0 or longest > total:
            break
    nodes.unpersist()
    return step.select(
        "area_id",
        F.when(F.col("end").isNull(), F.lit(None)).otherwise(F.col("anc")).alias("root_id"),
        F.when(F.col("end").isNull(), F.lit(None)).otherwise(F.col("hops")).cast("int").alias("depth"),
        F.coalesce(F.col("end"), F.lit("cycle")).alias("status"),
    )


def _cycle_names(areas: DataFrame) -> DataFrame | None:
    """(area_id, cycle) for every area that is part of a cycle; null when there is none.

    ``far`` is the area 2^k links above and ``low`` the smallest id among the 2^k
    areas from the area itself on.  The inner join drops a chain once it ends, so
    what stays leads into cycles; its far ends are then the cycles' own areas.
    """
    known = areas.select(F.col("area_id").alias("far"))
    chains = checkpointed(
        areas.select("area_id", F.col("parent_area_id").alias("far"), F.col("area_id").alias("low"))
        .join(known, "far", "left_semi"))
    left, links = chains.count(), 1
    while left:
        above = chains.select(F.col("area_id").alias("far"), F.col("far").alias("_far"), F.col("low").alias("_low"))
        chains = checkpointed(chains.join(above, "far").select(
            "area_id", F.col("_far").alias("far"), F.least("low", "_low").alias("low")))
        before, left, links = left, chains.count(), links * 2
        if left == before and links >= left:
            ends = chains.select(F.col("far").alias("area_id")).distinct()
            return chains.join(ends, "area_id", "left_semi").select("area_id", F.col("low").alias("cycle"))
    return None


def area_rollup(areas: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings of each area itself and of all areas below it, at any depth.

    The areas of a cycle all lie below each other, so a cycle is counted as one
    node.  What remains is a forest, whose subtree sums are built by doubling:
    the sums of everything less than 2^k links below a node, plus those of the
    nodes exactly 2^k links below, cover 2^(k+1) links.  Each round is one
    aggregate and two joins on the area id, and no table of all pairs of an area
    and an area below it is ever made.
    """
    own = listings.groupBy(F.col("business_area_id").alias("area_id")).agg(
        F.count(F.lit(1)).alias("own_listings"), F.count_if(F.col("status") == "AVAILABLE").alias("own_available"))
    nodes = areas.select("area_id", "parent_area_id").join(own, "area_id", "left") \
        .fillna(0, ["own_listings", "own_available"])
    cycles = _cycle_names(areas)
    if cycles is None:
        named = nodes.withColumn("node", F.col("area_id")).withColumn("above", F.col("parent_area_id"))
    else:
        parents = cycles.select(F.col("area_id").alias("parent_area_id"), F.col("cycle").alias("_parent_cycle"))
        named = nodes.join(cycles, "area_id", "left").join(parents, "parent_area_id", "left") \
            .withColumn("node", F.coalesce("cycle", "area_id")) \
            .withColumn("above", F.when(F.col("cycle").isNull(), F.coalesce("_parent_cycle", "parent_area_id")))
    named = checkpointed(named.select("area_id", "node", "above", "own_listings", "own_available"))
    sums = checkpointed(named.groupBy("node").agg(
        F.max("above").alias("above"), F.count(F.lit(1)).alias("areas"), F.sum("own_listings").alias("listings"),
        F.sum("own_available").alias("available")))
    figures = ["areas", "listings", "available"]
    while not sums.where("above is not null").isEmpty():
        below = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            *[F.sum(c).alias(f"_{c}") for c in figures])
        higher = sums.select(F.col("node").alias("above"), F.col("above").alias("_above"))
        sums = checkpointed(sums.join(below, "node", "left").join(higher, "above", "left").select(
            "node", F.col("_above").alias("above"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in figures]))
    return named.join(sums.drop("above"), "node").select(
        "area_id", (F.col("areas") - 1).alias("areas_below"), "own_listings",
        F.col("listings").alias("total_listings"), F.col("available").alias("total_available"))
