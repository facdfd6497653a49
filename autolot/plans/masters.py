"""Entry points of the master-data and data-quality jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import mask_name
from ..operators import masters, quality
from ..operators.ranking import global_rank
from . import sqlparts as _sql
from ..tables import STORAGE_ORDER
from .context import Tables

# Public dealer alias: a code prefix and a display label, each followed by the ordinal.
DEALER_CODE_PREFIX = "DLR-"
DEALER_NAME_LABEL = "인증딜러"


def normalize_employees(spark: SparkSession, root: str) -> DataFrame:
    """Typed employees: trimmed numbers, first row per number, parsed date and flag."""
    return Tables(spark, root).employees().drop("is_inactive")


def normalize_areas(spark: SparkSession, root: str) -> DataFrame:
    """Typed areas: trimmed ids, null blank parents and managers, UTC times, parent names."""
    return Tables(spark, root).areas().drop("registered_text")


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first area-master row per trimmed key, with its storage position."""
    raw = Tables(spark, root).ordered("area_master")
    first = masters.first_per_key(raw, "AREA_ID", key_out="_key")
    return first.select(F.col("_key").alias("area_key"), "position", "AREA_ID", "AREA_NM", "PARENT_AREA_ID",
                        "MANAGER_EMP_NO", "REG_DT")


def root_area_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The parent lookup derived from the areas: roots labelled TOP_LEVEL."""
    return masters.root_area_lookup(Tables(spark, root).areas())


def area_denormalize(spark: SparkSession, root: str) -> DataFrame:
    """The join-ready area snapshot built from the normalised masters."""
    t = Tables(spark, root)
    return masters.area_denormalize(t.areas(), t.employees())


def eligible_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas a new listing may be assigned to, with their manager."""
    t = Tables(spark, root)
    return masters.eligible_areas(t.areas(), t.employees())


def area_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Each area's root, depth and chain status (ok, orphan or cycle)."""
    return masters.area_ancestry(Tables(spark, root).areas())


def area_ancestry_deep(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and chain status of each area under reporting lines of any depth."""
    return masters.area_ancestry(Tables(spark, root).deep_areas())


def area_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each area and of all areas below it, under reporting lines of any depth."""
    t = Tables(spark, root)
    return masters.area_rollup(t.deep_areas(), t.listings)


def mask_names(spark: SparkSession, root: str) -> DataFrame:
    """Masked employee names for every employee-master row, by storage position."""
    raw = Tables(spark, root).ordered("employee_master")
    return raw.select("position", mask_name("EMP_NM").alias("masked_name"))


def ordinal_alias(spark: SparkSession, root: str) -> DataFrame:
    """Employees numbered 1..n by number, with a sequential dealer code and display name."""
    employees = Tables(spark, root).employees().select("emp_no")
    ranked = global_rank(employees, "emp_no", "ordinal")
    return ranked.select(
        "emp_no",
        "ordinal",
        F.concat(F.lit(DEALER_CODE_PREFIX), F.format_string("%05d", F.col("ordinal"))).alias("public_code"),
        F.concat(F.lit(DEALER_NAME_LABEL + " "), F.format_string("%04d", F.col("ordinal"))).alias("public_name"),
    )


MASTER_FILES = [
    ("employees", "employee_master", "EMP_NO"),
    ("areas", "area_master", "AREA_ID"),
    ("parent_lookup", "area_parent_lookup", "AREA_ID"),
    ("join_ready", "area_join_ready", "AREA_ID"),
]


def pk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, blank keys and duplicate keys of each master file."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [quality.pk_profile(t.raw(name), key, label) for label, name, key in MASTER_FILES])


def _relations(t: Tables) -> list[DataFrame]:
    areas_raw, employees_raw = t.raw("area_master"), t.raw("employee_master")
    lookup_raw, join_raw = t.raw("area_parent_lookup"), t.raw("area_join_ready")
    return [
        quality.fk_profile(areas_raw, "PARENT_AREA_ID", areas_raw, "AREA_ID", True, "area_parent_to_area"),
        quality.fk_profile(areas_raw, "MANAGER_EMP_NO", employees_raw, "EMP_NO", False, "area_manager_to_employee"),
        quality.fk_profile(lookup_raw, "AREA_ID", areas_raw, "AREA_ID", False, "lookup_to_area"),
        quality.fk_profile(join_raw, "AREA_ID", areas_raw, "AREA_ID", False, "join_ready_to_area"),
        quality.fk_profile(join_raw, "MANAGER_EMP_NO", employees_raw, "EMP_NO", False, "join_ready_manager_to_employee"),
    ]


def fk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ten measures for each of the five master relations."""
    return reduce(DataFrame.unionByName, _relations(Tables(spark, root)))


def _agreement(t: Tables) -> DataFrame:
    join_first = masters.first_per_key(t.in_order("area_join_ready"), "AREA_ID", order=STORAGE_ORDER, key_out="_key")
    areas = t.areas()
    snapshot = masters.area_denormalize(areas, t.employees(), manager_required=False).join(
        areas.select("area_id", "registered_text"), "area_id"
    )
    return quality.field_agreement(join_first, snapshot)


def field_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per field, how often the join-ready snapshot agrees with the normalised masters."""
    return _agreement(Tables(spark, root))


def hierarchy_check(spark: SparkSession, root: str) -> DataFrame:
    """Root areas against the parent lookup."""
    t = Tables(spark, root)
    return quality.hierarchy_check(t.areas(), t.raw("area_parent_lookup"))


def inactive_manager_report(spark: SparkSession, root: str) -> DataFrame:
    """Inactive employees and the share of areas they manage (a warning only)."""
    t = Tables(spark, root)
    return quality.inactive_manager_report(t.employees(), t.areas())


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every failed master check as (code, count, message); empty when the bundle is valid."""
    t = Tables(spark, root)
    return quality.validation_report(
        pk_profile(spark, root), reduce(DataFrame.unionByName, _relations(t)), _agreement(t),
        quality.hierarchy_check(t.areas(), t.raw("area_parent_lookup")),
    )


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orphans of every listing foreign key."""
    t = Tables(spark, root)
    return quality.orphan_counts(t.listings, t.models, t.locations, t.employees(), t.areas())


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each declared listing rule."""
    t = Tables(spark, root)
    return quality.constraint_violations(t.listings, t.models, t.locations, t.areas())


def lookup_drift(spark: SparkSession, root: str, grain: str = "timestamp") -> DataFrame:
    """Root areas against the first lookup row per id: ids, names and times at a grain."""
    t = Tables(spark, root)
    lookup_first = masters.first_per_key(t.in_order("area_parent_lookup"), "AREA_ID", order=STORAGE_ORDER,
                                         key_out="_key")
    return quality.lookup_drift(t.areas(), lookup_first, grain)


# ---------------------------------------------------------------------------
# Result statements (DuckDB) for the jobs above with their default parameters.


_T = _sql.trim
_W = f"WITH {_sql.EMPLOYEES_CTE}, {_sql.AREAS_CTE}"

TYPED_EMPLOYEES_SQL = f"""{_W}
SELECT emp_no, emp_name, dept_name, position_name, hire_date, is_active FROM employees_n"""

TYPED_AREAS_SQL = f"""{_W}
SELECT area_id, area_name, parent_area_id, manager_emp_no, registered_at, parent_area_name FROM areas_n"""

FIRST_AREA_ROWS_SQL = f"""
SELECT k AS area_key, pos AS position, AREA_ID, AREA_NM, PARENT_AREA_ID, MANAGER_EMP_NO, REG_DT
FROM {_sql.first_rows('area_master', 'AREA_ID')}"""

ROOT_AREAS_SQL = f"""{_W}
SELECT area_id, area_name, 'TOP_LEVEL' AS area_level, registered_at FROM areas_n WHERE parent_area_id IS NULL"""

AREAS_WITH_MANAGERS_SQL = f"""{_W}
SELECT a.area_id, a.area_name, a.parent_area_id, a.parent_area_name, a.manager_emp_no,
       e.emp_name AS manager_emp_name, e.dept_name AS manager_dept_name, e.position_name AS manager_position_name,
       a.registered_at
FROM areas_n a JOIN employees_n e ON a.manager_emp_no = e.emp_no"""

ASSIGNABLE_AREAS_SQL = f"""{_W},
known AS (
  SELECT a.area_id, a.manager_emp_no,
         CASE WHEN a.parent_area_id IS NOT NULL AND e.is_active THEN 1 ELSE 2 END AS tier
  FROM areas_n a JOIN employees_n e ON a.manager_emp_no = e.emp_no),
best AS (SELECT min(tier) AS b FROM known)
SELECT area_id, manager_emp_no FROM known, best WHERE tier <= b OR b = 2"""

MASKED_EMPLOYEE_NAMES_SQL = f"""
SELECT pos AS position,
       CASE WHEN coalesce(n, '') = '' THEN '담당자'
            ELSE substr(n, 1, 1) || repeat('○', least(greatest(length(n) - 1, 1), 2)) END AS masked_name
FROM (SELECT pos, {_T('EMP_NM')} AS n FROM (SELECT row_number() OVER () - 1 AS pos, * FROM employee_master))"""

EMPLOYEE_ORDINALS_SQL = f"""{_W}
SELECT emp_no, o AS ordinal, 'DLR-' || printf('%05d', o) AS public_code, '인증딜러 ' || printf('%04d', o) AS public_name
FROM (SELECT emp_no, row_number() OVER (ORDER BY emp_no) AS o FROM employees_n)"""


def _pk(label: str, table: str, key: str) -> str:
    return (
        f"SELECT '{label}' AS file, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE k IS NULL)::BIGINT AS blank_keys, "
        f"(count(k) - count(DISTINCT k))::BIGINT AS duplicates FROM (SELECT {_sql.blank_null(key)} AS k FROM {table})"
    )


MASTER_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    _pk(label, table, key) for label, table, key in MASTER_FILES
)


def _fk(label: str, src: str, col: str, dst: str, key: str, ignore_blank: bool) -> str:
    considered = "(sum(n) - coalesce(sum(n) FILTER (WHERE v IS NULL), 0))" if ignore_blank else "sum(n)"
    return f"""
SELECT '{label}' AS relation, source_rows, considered_rows, blank_rows, matched_rows,
       considered_rows - matched_rows AS orphan_rows, distinct_values, matched_distinct,
       distinct_values - matched_distinct AS orphan_distinct,
       round(100.0 * matched_rows / nullif(considered_rows, 0), 6) AS row_match_pct,
       round(100.0 * matched_distinct / nullif(distinct_values, 0), 6) AS distinct_match_pct
FROM (
  SELECT coalesce(sum(n), 0)::BIGINT AS source_rows, coalesce({considered}, 0)::BIGINT AS considered_rows,
         coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS blank_rows,
         coalesce(sum(n) FILTER (WHERE t IS NOT NULL), 0)::BIGINT AS matched_rows,
         count(v)::BIGINT AS distinct_values, count(t)::BIGINT AS matched_distinct
  FROM (SELECT v, count(*) AS n FROM (SELECT {_sql.blank_null(col)} AS v FROM {src}) GROUP BY v) s
  LEFT JOIN (SELECT DISTINCT {_sql.blank_null(key)} AS t FROM {dst}) d ON s.v = d.t)"""


MASTER_RELATIONS_SQL = "\nUNION ALL\n".join([
    _fk("area_parent_to_area", "area_master", "PARENT_AREA_ID", "area_master", "AREA_ID", True),
    _fk("area_manager_to_employee", "area_master", "MANAGER_EMP_NO", "employee_master", "EMP_NO", False),
    _fk("lookup_to_area", "area_parent_lookup", "AREA_ID", "area_master", "AREA_ID", False),
    _fk("join_ready_to_area", "area_join_ready", "AREA_ID", "area_master", "AREA_ID", False),
    _fk("join_ready_manager_to_employee", "area_join_ready", "MANAGER_EMP_NO", "employee_master", "EMP_NO", False),
])

_AGREE = [
    ("AREA_NM", "area_name"), ("PARENT_AREA_ID", "parent_area_id"), ("PARENT_AREA_NM", "parent_area_name"),
    ("MANAGER_EMP_NO", "manager_emp_no"), ("MANAGER_EMP_NM", "manager_emp_name"),
    ("MANAGER_DEPT_NM", "manager_dept_name"), ("MANAGER_POSITION_NM", "manager_position_name"),
    ("REG_DT", "registered_text"),
]

SNAPSHOT_AGREEMENT_SQL = f"""{_W},
snap AS (
  SELECT a.area_id, a.area_name, a.parent_area_id, a.parent_area_name, a.manager_emp_no,
         e.emp_name AS manager_emp_name, e.dept_name AS manager_dept_name, e.position_name AS manager_position_name,
         a.registered_text
  FROM areas_n a LEFT JOIN employees_n e ON a.manager_emp_no = e.emp_no),
pairs AS (
  SELECT {", ".join(f"coalesce({_T('jr.' + l)}, '') = coalesce({_T('s.' + r + '::VARCHAR')}, '') AS eq_{l}" for l, r in _AGREE)}
  FROM {_sql.first_rows('area_join_ready', 'AREA_ID')} jr JOIN snap s ON jr.k = s.area_id),
counted AS (SELECT {", ".join(f"count(*) FILTER (WHERE eq_{l}) AS eq_{l}" for l, _ in _AGREE)}, count(*) AS comparable FROM pairs)
{" UNION ALL ".join(
    f"SELECT '{l}' AS field, comparable::BIGINT AS comparable, eq_{l}::BIGINT AS equal, (comparable - eq_{l})::BIGINT AS different, "
    f"round(100.0 * eq_{l} / nullif(comparable, 0), 6) AS equal_pct FROM counted" for l, _ in _AGREE)}"""

ROOTS_AGAINST_LOOKUP_SQL = f"""{_W},
roots AS (SELECT area_id AS k FROM areas_n WHERE parent_area_id IS NULL),
lk AS (SELECT DISTINCT {_sql.blank_null('AREA_ID')} AS k FROM area_parent_lookup WHERE {_sql.blank_null('AREA_ID')} IS NOT NULL)
SELECT (SELECT count(*) FROM roots)::BIGINT AS roots, (SELECT count(*) FROM lk)::BIGINT AS lookup_ids,
       (SELECT count(*) FROM roots WHERE k NOT IN (SELECT k FROM lk))::BIGINT AS roots_missing_from_lookup,
       (SELECT count(*) FROM lk WHERE k NOT IN (SELECT k FROM roots))::BIGINT AS lookup_not_root"""

INACTIVE_MANAGERS_SQL = f"""{_W},
c AS (SELECT count(*) AS areas,
             count(*) FILTER (WHERE manager_emp_no IN (SELECT emp_no FROM employees_n WHERE is_inactive)) AS hit
      FROM areas_n)
SELECT (SELECT count(*) FROM employees_n WHERE is_inactive)::BIGINT AS inactive_employees, areas::BIGINT AS areas,
       hit::BIGINT AS areas_with_inactive_manager, round(100.0 * hit / nullif(areas, 0), 6) AS share_pct
FROM c"""

LISTING_ORPHANS_SQL = f"""{_W},
l AS (SELECT model_id, location_id, {_T('dealer_emp_no')} AS dealer, {_T('business_area_id')} AS area FROM listings)
SELECT 'model_id' AS foreign_key, count(*) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT id FROM car_models))::BIGINT AS orphans FROM l
UNION ALL SELECT 'location_id', count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations))::BIGINT FROM l
UNION ALL SELECT 'dealer_emp_no', count(*) FILTER (WHERE dealer IS NOT NULL AND dealer NOT IN (SELECT emp_no FROM employees_n))::BIGINT FROM l
UNION ALL SELECT 'business_area_id', count(*) FILTER (WHERE area IS NOT NULL AND area NOT IN (SELECT area_id FROM areas_n))::BIGINT FROM l
UNION ALL SELECT 'area_dealer', count(*) FILTER (WHERE area IS NOT NULL AND dealer IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM areas_n a WHERE a.area_id = l.area AND a.manager_emp_no = l.dealer))::BIGINT FROM l"""

_REQUIRED = [
    "id", "listing_number", "model_id", "location_id", "dealer_emp_no", "business_area_id", "title",
    "model_year", "first_registration", "mileage_km", "fuel_type", "transmission", "price", "currency",
    "accident_count", "owner_change_count", "inspection_status", "status", "created_at", "updated_at",
]

LISTING_RULE_VIOLATIONS_SQL = f"""{_W},
l AS (SELECT *, {_T('dealer_emp_no')} AS dealer, {_T('business_area_id')} AS area FROM listings)
SELECT 'not_null' AS rule, count(*) FILTER (WHERE {" OR ".join(c + " IS NULL" for c in _REQUIRED)})::BIGINT AS violations FROM l
UNION ALL SELECT 'unique_id', (count(*) - count(DISTINCT id))::BIGINT FROM l
UNION ALL SELECT 'unique_listing_number', (count(*) - count(DISTINCT listing_number))::BIGINT FROM l
UNION ALL SELECT 'model_year_range', count(*) FILTER (WHERE model_year < 1990 OR model_year > 2030)::BIGINT FROM l
UNION ALL SELECT 'status_allowed', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('AVAILABLE', 'RESERVED', 'SOLD'))::BIGINT FROM l
UNION ALL SELECT 'fuel_allowed', count(*) FILTER (WHERE fuel_type IS NULL OR fuel_type NOT IN ('가솔린', '디젤', '하이브리드', '전기', 'LPG'))::BIGINT FROM l
UNION ALL SELECT 'price_positive', count(*) FILTER (WHERE price <= 0)::BIGINT FROM l
UNION ALL SELECT 'model_fk', count(*) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT id FROM car_models))::BIGINT FROM l
UNION ALL SELECT 'location_fk', count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations))::BIGINT FROM l
UNION ALL SELECT 'area_dealer', count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM areas_n a WHERE a.area_id = l.area AND a.manager_emp_no = l.dealer))::BIGINT FROM l"""

LOOKUP_DRIFT_BY_TIMESTAMP_SQL = f"""{_W},
lk AS (SELECT k, {_T('AREA_NM')} AS lk_name, {_sql.utc_text_ts(_T('REG_DT'))} AS lk_at
       FROM {_sql.first_rows('area_parent_lookup', 'AREA_ID')})
SELECT 'timestamp' AS grain, count(*)::BIGINT AS matched_ids,
       count(*) FILTER (WHERE a.area_name IS NOT DISTINCT FROM lk.lk_name)::BIGINT AS matched_names,
       count(*) FILTER (WHERE a.registered_at IS DISTINCT FROM lk.lk_at)::BIGINT AS time_differs
FROM areas_n a JOIN lk ON a.area_id = lk.k WHERE a.parent_area_id IS NULL"""

MASTER_VALIDATION_SQL = f"""
SELECT code, "count", message FROM (
  SELECT file || '.blank_key' AS code, blank_keys AS "count", file || ' has rows with a blank key' AS message
  FROM ({MASTER_KEY_PROFILE_SQL})
  UNION ALL SELECT file || '.duplicate_key', duplicates, file || ' repeats keys' FROM ({MASTER_KEY_PROFILE_SQL})
  UNION ALL SELECT relation || '.orphan', orphan_rows, relation || ': rows refer to unknown keys'
  FROM ({MASTER_RELATIONS_SQL})
  UNION ALL SELECT 'join_ready.' || field || '.mismatch', different, 'join-ready ' || field || ' differs from the masters'
  FROM ({SNAPSHOT_AGREEMENT_SQL})
  UNION ALL SELECT 'hierarchy.root_missing_lookup', roots_missing_from_lookup,
                   'root areas are missing from the parent lookup' FROM ({ROOTS_AGAINST_LOOKUP_SQL})
  UNION ALL SELECT 'hierarchy.lookup_not_root', lookup_not_root, 'parent lookup ids are not root areas'
  FROM ({ROOTS_AGAINST_LOOKUP_SQL})
) WHERE "count" > 0"""


def _area_roots(table: str) -> str:
    return f"""WITH RECURSIVE {_sql.areas_cte(table)},
walk AS (
  SELECT area_id, area_id AS cur, parent_area_id AS nxt, 0 AS depth, [area_id] AS seen FROM areas_n
  UNION ALL
  SELECT w.area_id, w.nxt, p.parent_area_id, w.depth + 1, list_append(w.seen, w.nxt)
  FROM walk w JOIN areas_n p ON p.area_id = w.nxt
  WHERE NOT list_contains(w.seen, w.nxt)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY depth DESC) = 1)
SELECT area_id,
       CASE WHEN nxt IS NULL OR nxt NOT IN (SELECT area_id FROM areas_n) THEN cur END AS root_id,
       CASE WHEN nxt IS NULL OR nxt NOT IN (SELECT area_id FROM areas_n) THEN depth END::INTEGER AS depth,
       CASE WHEN nxt IS NULL THEN 'ok' WHEN nxt NOT IN (SELECT area_id FROM areas_n) THEN 'orphan' ELSE 'cycle' END
         AS status
FROM last"""


AREA_ROOTS_SQL = _area_roots("area_master")

DEEP_AREA_ROOTS_SQL = _area_roots("area_deep")

LISTINGS_UP_THE_AREAS_SQL = f"""WITH RECURSIVE {_sql.areas_cte("area_deep")},
up AS (
  SELECT a.area_id, p.area_id AS above FROM areas_n a JOIN areas_n p ON a.parent_area_id = p.area_id
  UNION
  SELECT up.area_id, p.area_id FROM up JOIN areas_n a ON up.above = a.area_id JOIN areas_n p ON a.parent_area_id = p.area_id),
own AS (
  SELECT area_id, count(l.id) AS listings, count(*) FILTER (WHERE l.status = 'AVAILABLE') AS available
  FROM areas_n LEFT JOIN listings l ON l.business_area_id = area_id GROUP BY area_id),
below AS (
  SELECT above AS area_id, count(*) AS areas, sum(listings) AS listings, sum(available) AS available
  FROM up JOIN own USING (area_id) WHERE area_id <> above GROUP BY above)
SELECT own.area_id, coalesce(areas, 0) AS areas_below, own.listings AS own_listings,
       (own.listings + coalesce(below.listings, 0))::BIGINT AS total_listings,
       (own.available + coalesce(below.available, 0))::BIGINT AS total_available
FROM own LEFT JOIN below USING (area_id)"""
