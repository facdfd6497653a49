"""Fragments of DuckDB SQL shared by the result statements of the jobs.

Each job that can be stated in plain SQL keeps that statement next to its
code as a top-level constant; the tests run it with DuckDB over the same
Parquet tables (registered as views under their table names) and compare.
These fragments spell out the normalisation rules once so the statements
stay readable.  File order is ``row_number() OVER ()`` over a single-file
scan, which DuckDB returns in storage order.
"""

from __future__ import annotations

# Unicode white space trimmed from both ends of master values (RE2 syntax).
_EDGE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGE}', '', 'g')"


def blank_null(expr: str) -> str:
    return f"nullif({trim(expr)}, '')"


def utc_text_ts(expr: str) -> str:
    """SQL text as UTC or ISO text with Z / offset; anything else null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"THEN TRY_CAST({expr} || '+00:00' AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN TRY_CAST(regexp_replace({expr}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END"
    )


def day_text_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({expr}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({expr}, '\\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE "
        f"WHEN regexp_full_match({expr}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN try_strptime({expr}, '%Y/%m/%d')::DATE END"
    )


def first_rows(table: str, key_col: str) -> str:
    """Rows of ``table`` with trimmed key ``k`` and file position ``pos``, first row per key only."""
    return (
        f"(SELECT * FROM (SELECT *, {blank_null(key_col)} AS k FROM "
        f"(SELECT row_number() OVER () - 1 AS pos, * FROM {table})) "
        f"WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY pos) = 1)"
    )


# Normalised employees: one row per trimmed number, first in file order.
EMPLOYEES_CTE = f"""employees_n AS (
  SELECT k AS emp_no, {blank_null('EMP_NM')} AS emp_name, {trim('DEPT_NM')} AS dept_name,
         {trim('POSITION_NM')} AS position_name, {day_text_date(trim('HIRE_DT'))} AS hire_date,
         coalesce({trim('ACTIVE_YN')} = 'Y', false) AS is_active,
         coalesce({trim('ACTIVE_YN')} = 'N', false) AS is_inactive
  FROM {first_rows('employee_master', 'EMP_NO')})"""

# Normalised areas: one row per trimmed id, blank parent and manager null, parent name attached.
def areas_cte(table: str) -> str:
    return f"""areas_k AS (
  SELECT k AS area_id, {trim('AREA_NM')} AS area_name, {blank_null('PARENT_AREA_ID')} AS parent_area_id,
         {blank_null('MANAGER_EMP_NO')} AS manager_emp_no, {utc_text_ts(trim('REG_DT'))} AS registered_at,
         {trim('REG_DT')} AS registered_text
  FROM {first_rows(table, 'AREA_ID')}),
areas_n AS (
  SELECT a.*, p.area_name AS parent_area_name FROM areas_k a LEFT JOIN areas_k p ON a.parent_area_id = p.area_id)"""


AREAS_CTE = areas_cte("area_master")
