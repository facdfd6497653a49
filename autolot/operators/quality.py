"""Data-quality reports over master files and listings.

Every report is a handful of rows of counts; no employee number or name
leaves these functions.  Each measure is one aggregate pass: values are
grouped with map-side partial aggregation first (so a hot key costs one row
per task), then joined to the few distinct keys of the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, trim_all, trimmed_text
from ..functions.times import parse_utc_text, wall_clock

LISTING_REQUIRED = [
    "id", "listing_number", "model_id", "location_id", "dealer_emp_no", "business_area_id", "title",
    "model_year", "first_registration", "mileage_km", "fuel_type", "transmission", "price", "currency",
    "accident_count", "owner_change_count", "inspection_status", "status", "created_at", "updated_at",
]
# Allowed listing statuses and fuel types.
LISTING_STATUSES = ["AVAILABLE", "RESERVED", "SOLD"]
FUEL_TYPES = ["가솔린", "디젤", "하이브리드", "전기", "LPG"]
MIN_MODEL_YEAR, MAX_MODEL_YEAR = 1990, 2030


def percent(num: Column, den: Column) -> Column:
    """100 * num / den rounded to 6 decimals; null when den is 0."""
    return F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), 6)


def pk_profile(df: DataFrame, key: str, label: str) -> DataFrame:
    """Rows, blank keys and duplicates (non-blank rows minus distinct trimmed keys)."""
    k = blank_to_null(key)
    return df.agg(
        F.lit(label).alias("file"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(k.isNull()).alias("blank_keys"),
        (F.count(k) - F.count_distinct(k)).alias("duplicates"),
    )


def fk_profile(src: DataFrame, col: str, dst: DataFrame, key: str, ignore_blank: bool, label: str) -> DataFrame:
    """Ten measures of one relation from ``src.col`` to ``dst.key`` (trimmed text).

    A blank value is an orphan row unless blanks are ignored.  Values are
    counted per distinct value first; only those distinct values meet the
    target keys.
    """
    per_value = src.groupBy(blank_to_null(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    targets = dst.select(blank_to_null(key).alias("v")).filter(F.col("v").isNotNull()).distinct() \
        .withColumn("hit", F.lit(True))
    joined = per_value.join(targets, "v", "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    blank = F.col("v").isNull()
    source_rows = F.coalesce(F.sum("n"), F.lit(0))
    blank_rows = F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0))
    considered = source_rows - blank_rows if ignore_blank else source_rows
    matched = F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    distinct_values = F.count_if(~blank)
    matched_distinct = F.count_if(hit)
    out = joined.agg(
        source_rows.alias("source_rows"),
        considered.alias("considered_rows"),
        blank_rows.alias("blank_rows"),
        matched.alias("matched_rows"),
        (considered - matched).alias("orphan_rows"),
        distinct_values.alias("distinct_values"),
        matched_distinct.alias("matched_distinct"),
        (distinct_values - matched_distinct).alias("orphan_distinct"),
    )
    return out.select(
        F.lit(label).alias("relation"),
        *[F.col(c).cast("bigint").alias(c) for c in out.columns],
        percent(F.col("matched_rows"), F.col("considered_rows")).alias("row_match_pct"),
        percent(F.col("matched_distinct"), F.col("distinct_values")).alias("distinct_match_pct"),
    )


AGREEMENT_FIELDS = [
    # (join-ready column, column of the derived snapshot)
    ("AREA_NM", "area_name"),
    ("PARENT_AREA_ID", "parent_area_id"),
    ("PARENT_AREA_NM", "parent_area_name"),
    ("MANAGER_EMP_NO", "manager_emp_no"),
    ("MANAGER_EMP_NM", "manager_emp_name"),
    ("MANAGER_DEPT_NM", "manager_dept_name"),
    ("MANAGER_POSITION_NM", "manager_position_name"),
    ("REG_DT", "registered_text"),
]


def field_agreement(join_ready_first: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per field: comparable, equal and different rows and the equal percentage.

    ``join_ready_first`` holds one join-ready row per trimmed id (column
    ``_key``); ``snapshot`` the derived snapshot keyed by ``area_id``.  Only
    ids on both sides count; values compare as trimmed text, null as blank.
    """
    right = snapshot.select(
        F.col("area_id").alias("_key"), *[F.col(r).cast("string").alias(f"_r_{r}") for _, r in AGREEMENT_FIELDS]
    )
    both = join_ready_first.join(right, "_key")
    aggs = []
    for left, r in AGREEMENT_FIELDS:
        aggs.append(F.count_if(trimmed_text(left) == trimmed_text(f"_r_{r}")).alias(f"eq_{left}"))
    counted = both.agg(F.count(F.lit(1)).alias("comparable"), *aggs)
    stacked = counted.select(
        "comparable",
        F.explode(F.array(*[
            F.struct(F.lit(left).alias("field"), F.col(f"eq_{left}").alias("equal")) for left, _ in AGREEMENT_FIELDS
        ])).alias("f"),
    )
    return stacked.select(
        F.col("f.field").alias("field"),
        F.col("comparable").cast("bigint").alias("comparable"),
        F.col("f.equal").cast("bigint").alias("equal"),
        (F.col("comparable") - F.col("f.equal")).cast("bigint").alias("different"),
        percent(F.col("f.equal"), F.col("comparable")).alias("equal_pct"),
    )


def hierarchy_check(areas: DataFrame, lookup_raw: DataFrame) -> DataFrame:
    """Roots of the normalised areas against the distinct trimmed ids of the lookup."""
    roots = areas.filter(F.col("parent_area_id").isNull()).select(F.col("area_id").alias("k"), F.lit(True).alias("root"))
    lookup = lookup_raw.select(blank_to_null("AREA_ID").alias("k")).filter(F.col("k").isNotNull()).distinct() \
        .withColumn("listed", F.lit(True))
    both = roots.join(lookup, "k", "full")
    return both.agg(
        F.count_if(F.col("root").isNotNull()).cast("bigint").alias("roots"),
        F.count_if(F.col("listed").isNotNull()).cast("bigint").alias("lookup_ids"),
        F.count_if(F.col("root").isNotNull() & F.col("listed").isNull()).cast("bigint").alias("roots_missing_from_lookup"),
        F.count_if(F.col("listed").isNotNull() & F.col("root").isNull()).cast("bigint").alias("lookup_not_root"),
    )


def inactive_manager_report(employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Inactive employees (flag exactly N) and the share of kept areas they manage."""
    inactive = employees.filter(F.col("is_inactive")).select(F.col("emp_no").alias("manager_emp_no"), F.lit(True).alias("inactive"))
    per_area = areas.select("area_id", "manager_emp_no").join(inactive, "manager_emp_no", "left")
    counted = per_area.agg(
        F.count(F.lit(1)).alias("areas"),
        F.count_if(F.col("inactive").isNotNull()).alias("areas_with_inactive_manager"),
    )
    n_inactive = employees.select(F.count_if(F.col("is_inactive"))).scalar()
    return counted.select(
        n_inactive.cast("bigint").alias("inactive_employees"),
        F.col("areas").cast("bigint"),
        F.col("areas_with_inactive_manager").cast("bigint"),
        percent(F.col("areas_with_inactive_manager"), F.col("areas")).alias("share_pct"),
    )


def validation_report(pk_rows: DataFrame, fk_rows: DataFrame, agreement: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Failed checks as (code, count, message); no rows means the bundle is valid.

    Inputs are the outputs of ``pk_profile`` (four files), ``fk_profile``
    (five relations), ``field_agreement`` and ``hierarchy_check``.
    """
    pk = pk_rows.select(
        F.explode(F.array(
            F.struct(F.concat(F.col("file"), F.lit(".blank_key")).alias("code"), F.col("blank_keys").alias("count"),
                     F.concat(F.col("file"), F.lit(" has rows with a blank key")).alias("message")),
            F.struct(F.concat(F.col("file"), F.lit(".duplicate_key")).alias("code"), F.col("duplicates").alias("count"),
                     F.concat(F.col("file"), F.lit(" repeats keys")).alias("message")),
        )).alias("c")
    ).select("c.*")
    fk = fk_rows.select(
        F.concat(F.col("relation"), F.lit(".orphan")).alias("code"),
        F.col("orphan_rows").alias("count"),
        F.concat(F.col("relation"), F.lit(": rows refer to unknown keys")).alias("message"),
    )
    agree = agreement.select(
        F.concat(F.lit("join_ready."), F.col("field"), F.lit(".mismatch")).alias("code"),
        F.col("different").alias("count"),
        F.concat(F.lit("join-ready "), F.col("field"), F.lit(" differs from the masters")).alias("message"),
    )
    hier = hierarchy.select(
        F.explode(F.array(
            F.struct(F.lit("hierarchy.root_missing_lookup").alias("code"), F.col("roots_missing_from_lookup").alias("count"),
                     F.lit("root areas are missing from the parent lookup").alias("message")),
            F.struct(F.lit("hierarchy.lookup_not_root").alias("code"), F.col("lookup_not_root").alias("count"),
                     F.lit("parent lookup ids are not root areas").alias("message")),
        )).alias("c")
    ).select("c.*")
    checks = reduce(DataFrame.unionByName, [pk, fk, agree, hier])
    return checks.filter(F.col("count") > 0).select("code", F.col("count").cast("bigint"), "message")


def orphan_counts(listings: DataFrame, models: DataFrame, locations: DataFrame, employees: DataFrame,
                  areas: DataFrame) -> DataFrame:
    """Orphans of each listing foreign key in one pass over the listings.

    Listings are first reduced to their distinct key combinations with a row
    count; only those combinations meet the key tables.
    """
    combos = listings.groupBy(
        "model_id", "location_id",
        trim_all("dealer_emp_no").alias("dealer"), trim_all("business_area_id").alias("area"),
    ).agg(F.count(F.lit(1)).alias("n"))
    j = (
        combos.join(models.select(F.col("id").alias("model_id"), F.lit(True).alias("m_ok")), "model_id", "left")
        .join(locations.select(F.col("id").alias("location_id"), F.lit(True).alias("l_ok")), "location_id", "left")
        .join(employees.select(F.col("emp_no").alias("dealer"), F.lit(True).alias("d_ok")), "dealer", "left")
        .join(areas.select(F.col("area_id").alias("area"), F.lit(True).alias("a_ok")), "area", "left")
        .join(areas.select(F.col("area_id").alias("area"), F.col("manager_emp_no").alias("dealer"), F.lit(True).alias("p_ok")),
              ["area", "dealer"], "left")
    )

    def orphans(value: Column, ok: str) -> Column:
        return F.coalesce(F.sum(F.when(value.isNotNull() & F.col(ok).isNull(), F.col("n"))), F.lit(0)).cast("bigint")

    counted = j.agg(
        orphans(F.col("model_id"), "m_ok").alias("model_id"),
        orphans(F.col("location_id"), "l_ok").alias("location_id"),
        orphans(F.col("dealer"), "d_ok").alias("dealer_emp_no"),
        orphans(F.col("area"), "a_ok").alias("business_area_id"),
        orphans(F.when(F.col("area").isNotNull() & F.col("dealer").isNotNull(), F.lit(1)), "p_ok").alias("area_dealer"),
    )
    return _stack(counted, "foreign_key", "orphans")


def constraint_violations(listings: DataFrame, models: DataFrame, locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Violations of the listing table's declared rules, one row per rule."""
    combos = listings.groupBy(
        "model_id", "location_id", trim_all("dealer_emp_no").alias("dealer"), trim_all("business_area_id").alias("area"),
    ).agg(F.count(F.lit(1)).alias("n"))
    fk = (
        combos.join(models.select(F.col("id").alias("model_id"), F.lit(True).alias("m_ok")), "model_id", "left")
        .join(locations.select(F.col("id").alias("location_id"), F.lit(True).alias("l_ok")), "location_id", "left")
        .join(areas.select(F.col("area_id").alias("area"), F.col("manager_emp_no").alias("dealer"), F.lit(True).alias("p_ok")),
              ["area", "dealer"], "left")
    )
    fk_counts = fk.agg(
        F.coalesce(F.sum(F.when(F.col("model_id").isNotNull() & F.col("m_ok").isNull(), F.col("n"))), F.lit(0)).alias("model_fk"),
        F.coalesce(F.sum(F.when(F.col("location_id").isNotNull() & F.col("l_ok").isNull(), F.col("n"))), F.lit(0)).alias("location_fk"),
        F.coalesce(F.sum(F.when(F.col("p_ok").isNull(), F.col("n"))), F.lit(0)).alias("area_dealer"),
    )
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LISTING_REQUIRED])
    row_rules = listings.agg(
        F.count_if(any_null).alias("not_null"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("unique_id"),
        (F.count(F.lit(1)) - F.count_distinct("listing_number")).alias("unique_listing_number"),
        F.count_if((F.col("model_year") < MIN_MODEL_YEAR) | (F.col("model_year") > MAX_MODEL_YEAR)).alias("model_year_range"),
        F.count_if(F.coalesce(~F.col("status").isin(LISTING_STATUSES), F.lit(True))).alias("status_allowed"),
        F.count_if(F.coalesce(~F.col("fuel_type").isin(FUEL_TYPES), F.lit(True))).alias("fuel_allowed"),
        F.count_if(F.col("price") <= 0).alias("price_positive"),
    )
    combined = row_rules.select(
        "*",
        fk_counts.select("model_fk").scalar().alias("model_fk"),
        fk_counts.select("location_fk").scalar().alias("location_fk"),
        fk_counts.select("area_dealer").scalar().alias("area_dealer"),
    )
    return _stack(combined, "rule", "violations")


def _stack(one_row: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row table of counts into one row per column."""
    return one_row.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("bigint").alias(value_col)) for c in one_row.columns
        ])).alias("s")
    ).select("s.*")


def lookup_drift(areas: DataFrame, lookup_first: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Root areas joined to the first lookup row per trimmed id: ids, names and times compared."""
    if grain not in ("timestamp", "date"):
        raise ValueError("grain must be 'timestamp' or 'date'")
    roots = areas.filter(F.col("parent_area_id").isNull()).select("area_id", "area_name", "registered_at")
    lk = lookup_first.select(
        F.col("_key").alias("area_id"), trim_all("AREA_NM").alias("lk_name"),
        parse_utc_text(trim_all("REG_DT")).alias("lk_at"),
    )
    both = roots.join(lk, "area_id")
    if grain == "date":
        # Compare UTC calendar dates, whatever the session time zone.
        a = F.to_date(wall_clock(F.col("registered_at"), "UTC"))
        b = F.to_date(wall_clock(F.col("lk_at"), "UTC"))
    else:
        a, b = F.col("registered_at"), F.col("lk_at")
    return both.agg(
        F.lit(grain).alias("grain"),
        F.count(F.lit(1)).cast("bigint").alias("matched_ids"),
        F.count_if(F.col("area_name").eqNullSafe(F.col("lk_name"))).cast("bigint").alias("matched_names"),
        F.count_if(~a.eqNullSafe(b)).cast("bigint").alias("time_differs"),
    )


def snapshot_diff(a: DataFrame, b: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows on each side, one-sided keys and keys whose fields differ (null-safe)."""
    left = a.select(F.col(key).alias("_k"), *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    right = b.select(F.col(key).alias("_k"), *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    both = left.join(right, "_k", "full")
    differs = reduce(lambda x, y: x | y, [~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in cols])
    return both.agg(
        F.count_if(F.col("_a").isNotNull()).cast("bigint").alias("a_rows"),
        F.count_if(F.col("_b").isNotNull()).cast("bigint").alias("b_rows"),
        F.count_if(F.col("_b").isNull()).cast("bigint").alias("only_a"),
        F.count_if(F.col("_a").isNull()).cast("bigint").alias("only_b"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & differs).cast("bigint").alias("differing"),
    )
