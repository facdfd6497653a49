"""Master-data jobs against their SQL result statements, plus planted defects."""

from __future__ import annotations

import pytest

from autolot.operators import masters, quality
from autolot.plans import masters as plans

from .conftest import assert_same_as_sql

CASES = [
    (plans.normalize_employees, plans.TYPED_EMPLOYEES_SQL),
    (plans.normalize_areas, plans.TYPED_AREAS_SQL),
    (plans.first_per_key, plans.FIRST_AREA_ROWS_SQL),
    (plans.root_area_lookup, plans.ROOT_AREAS_SQL),
    (plans.area_denormalize, plans.AREAS_WITH_MANAGERS_SQL),
    (plans.eligible_areas, plans.ASSIGNABLE_AREAS_SQL),
    (plans.mask_names, plans.MASKED_EMPLOYEE_NAMES_SQL),
    (plans.ordinal_alias, plans.EMPLOYEE_ORDINALS_SQL),
    (plans.pk_profile, plans.MASTER_KEY_PROFILE_SQL),
    (plans.fk_profile, plans.MASTER_RELATIONS_SQL),
    (plans.field_agreement, plans.SNAPSHOT_AGREEMENT_SQL),
    (plans.hierarchy_check, plans.ROOTS_AGAINST_LOOKUP_SQL),
    (plans.inactive_manager_report, plans.INACTIVE_MANAGERS_SQL),
    (plans.orphan_counts, plans.LISTING_ORPHANS_SQL),
    (plans.constraint_violations, plans.LISTING_RULE_VIOLATIONS_SQL),
    (plans.lookup_drift, plans.LOOKUP_DRIFT_BY_TIMESTAMP_SQL),
    (plans.validation_report, plans.MASTER_VALIDATION_SQL),
    (plans.area_ancestry, plans.AREA_ROOTS_SQL),
    (plans.area_ancestry_deep, plans.DEEP_AREA_ROOTS_SQL),
    (plans.area_rollup, plans.LISTINGS_UP_THE_AREAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_result_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, root), root, sql)


def test_pk_profile_counts_blank_and_padded_keys(spark):
    df = spark.createDataFrame([("a",), (" a ",), ("a",), ("  ",), ("A",)], "K string")
    row = quality.pk_profile(df, "K", "t").first()
    assert (row.row_count, row.blank_keys, row.duplicates) == (5, 1, 2)


def test_fk_profile_blank_handling(spark):
    src = spark.createDataFrame([("a",), ("a",), ("x",), ("",)], "V string")
    dst = spark.createDataFrame([("a",)], "K string")
    counted = quality.fk_profile(src, "V", dst, "K", False, "r").first()
    assert counted.orphan_rows == 2 and counted.row_match_pct == 50.0
    ignored = quality.fk_profile(src, "V", dst, "K", True, "r").first()
    assert ignored.orphan_rows == 1 and ignored.row_match_pct == pytest.approx(66.666667)
    empty = quality.fk_profile(src.limit(0), "V", dst, "K", True, "r").first()
    assert empty.row_match_pct is None and empty.distinct_match_pct is None


def test_mask_marks_by_length(spark):
    from autolot.functions.text import mask_name

    df = spark.createDataFrame([("김",), ("김철",), ("김철수",), ("남궁민수아",), (" \t",), (None,)], "n string")
    got = [r[0] for r in df.select(mask_name("n")).collect()]
    assert got == ["김○", "김○", "김○○", "남○○", "담당자", "담당자"]


def _brute_ancestry(pairs):
    parent = dict(pairs)
    out = {}
    for a in parent:
        seen, cur, depth = {a}, a, 0
        while True:
            p = parent[cur]
            if p is None:
                out[a] = (cur, depth, "ok")
                break
            if p not in parent:
                out[a] = (cur, depth, "orphan")
                break
            if p in seen:
                out[a] = (None, None, "cycle")
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_ancestry_matches_brute_force_on_deep_chains(spark):
    pairs = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(40)]
    pairs += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("t", "c1")]
    pairs += [("o1", "ghost"), ("o2", "o1")]
    df = spark.createDataFrame(pairs, "area_id string, parent_area_id string")
    got = {r.area_id: (r.root_id, r.depth, r.status) for r in masters.area_ancestry(df).collect()}
    assert got == _brute_ancestry(pairs)
