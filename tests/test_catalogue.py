"""Catalogue jobs against their SQL result statements, plus edge cases on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from autolot.operators import catalogue as cat
from autolot.plans import catalogue as plans

from .conftest import assert_same_as_sql, rows_of

CASES = [
    (plans.listing_search, plans.FIRST_PAGE_NEWEST_SQL),
    (plans.listing_filter, plans.ALL_LISTING_IDS_SQL),
    (plans.search_substring, plans.SUBSTRING_MATCH_IDS_SQL),
    (plans.search_tokens, plans.TOKEN_MATCH_IDS_SQL),
    (plans.listing_lookup, plans.LISTINGS_BY_ID_SQL),
    (plans.latest_n_scope, plans.LATEST_TEN_THOUSAND_SQL),
    (plans.sorted_page, plans.FIRST_PAGE_POSITIONS_SQL),
    (plans.keyset_page, plans.FIRST_KEYSET_PAGE_SQL),
    (plans.listing_star_join, plans.WIDE_LISTINGS_SQL),
    (plans.brand_counts, plans.LISTINGS_PER_BRAND_SQL),
    (plans.location_counts, plans.LISTINGS_PER_LOCATION_SQL),
    (plans.accident_free_averages, plans.ACCIDENT_FREE_MEANS_SQL),
    (plans.price_comparison, plans.PRICES_AGAINST_MEDIAN_SQL),
    (plans.area_directory, plans.FIRST_AREA_PAGE_SQL),
    (plans.board_report, plans.FIRST_BOARD_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_result_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, root), root, sql)


def _listings(spark, n=240):
    base = dt.datetime(2025, 1, 1)
    rows = [
        (i, f"UC-{i:08d}", 1 + i % 3, 1, "E1", "A1", f"Car {i}", None, 2010 + i % 10, dt.date(2015, 1, 1),
         1000 * (i % 7), "디젤", "AT", 100 * (i % 5), "KRW", None, None, i % 2, 0, "OK", "AVAILABLE", None,
         base + dt.timedelta(minutes=i // 2), base)
        for i in range(1, n + 1)
    ]
    from autolot.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["listings"])


def test_pages_cover_every_row_once(spark):
    # 60 rows where pairs share a creation time, read 7 at a time: ties fall across page boundaries.
    df = _listings(spark, 60)
    for sort in cat.SORT_ORDERS:
        seen = []
        for page in range(1, 11):
            rows = cat.sorted_page(df, sort, page, 7).collect()
            if page == 10:
                assert rows == []
            seen += [r.id for r in rows]
            if rows:
                assert rows[0].total == 60 and rows[0].total_pages == 9
        assert sorted(seen) == list(range(1, 61))


def test_deep_pages_equal_those_of_one_sort(spark, monkeypatch):
    df = _listings(spark, 40)
    nulls = df.filter("id % 9 = 0").withColumn("price", F.lit(None).cast("bigint")).withColumn(
        "created_at", F.lit(None).cast("timestamp")).withColumn("id", F.col("id") + 100)
    twice = df.filter("id in (7, 8, 30)")  # repeated rows, which may fall across two pages
    df = df.unionByName(nulls.select(df.columns)).unionByName(twice).select("id", "created_at", "price", "mileage_km", "model_year")
    for sort in cat.SORT_ORDERS:
        monkeypatch.setattr(cat, "TOP_ROWS", 10_000)
        expected = [(r.position, r.id, r.total) for r in cat.sorted_page(df, sort, 1, 100).collect()]
        monkeypatch.setattr(cat, "TOP_ROWS", 0)
        found = [cat.sorted_page(df, sort, page, 17).collect() for page in (1, 2, 3, 4)]
        assert [len(rows) for rows in found] == [17, 17, 13, 0]
        assert sorted((r.position, r.id, r.total) for rows in found for r in rows) == expected


def test_second_page_of_five(spark):
    rows = cat.sorted_page(_listings(spark), "newest", 2, 5).collect()
    assert len(rows) == 5 and rows[0].total == 240 and rows[0].total_pages == 48
    assert [r.position for r in rows] == [6, 7, 8, 9, 10]


def test_keyset_pages(spark):
    df = _listings(spark).select("id")
    first = cat.keyset_page(df, "id", 0, None, 7).collect()
    assert [r.id for r in first] == list(range(1, 8))
    assert first[0].has_more and first[0].next_after == 7 and first[0].until_bound == 240
    last = cat.keyset_page(df, "id", 238, 9999, 5).collect()
    assert [r.id for r in last] == [239, 240] and not last[0].has_more and last[0].until_bound == 240
    with pytest.raises(ValueError):
        cat.keyset_page(df, "id", 10, 5, 5)


def test_latest_scope_hides_old_ids(spark):
    df = _listings(spark, 10_025)
    got = {r.id for r in cat.listing_lookup(df, [25, 26], 10_000).collect()}
    assert got == {26}
    scoped = cat.latest_n_scope(df, 10_000)
    assert cat.sorted_page(scoped, "newest", 101, 100).collect() == []


def test_token_and_substring_edge_queries(spark):
    rows = [(1, "50% 할인", "정비 이력 있음"), (2, "a_b c", None), (3, "Plain", "nothing")]
    df = spark.createDataFrame(rows, "id bigint, title string, description string")
    assert [r.id for r in cat.search_tokens(df, "!!!").collect()] == []
    assert sorted(r.id for r in cat.search_tokens(df, "").collect()) == [1, 2, 3]
    assert [r.id for r in cat.search_tokens(df, "있음 정비").collect()] == [1]
    assert cat.query_tokens("a b c d e f g h i j k l m n") == list("abcdefghijkl")
    wide = df.withColumn("brand_name", F.lit(None).cast("string")).withColumn("model_name", F.lit("M")) \
        .withColumn("trim_name", F.lit(None).cast("string"))
    assert [r.id for r in cat.search_substring(wide, "%").collect()] == [1]
    assert [r.id for r in cat.search_substring(wide, "A_B").collect()] == [2]
    assert sorted(r.id for r in cat.search_substring(wide, "nothing m").collect()) == [3]


def test_brand_with_no_listings_counts_zero(spark):
    listings = _listings(spark, 10)
    models = spark.createDataFrame([(1, 1, "m1", "m1", "SUV"), (2, 1, "m2", "m2", "SUV"), (3, 2, "m3", "m3", "SUV")],
                                   "id int, brand_id int, name string, slug string, body_type string")
    brands = spark.createDataFrame([(1, "b1", "b1", "KR"), (2, "b2", "b2", "KR"), (3, "b3", "b3", "KR")],
                                   "id int, name string, slug string, country string")
    got = {r.brand_id: r.listing_count for r in cat.brand_counts(listings, models, brands).collect()}
    assert got == {1: 7, 2: 3, 3: 0}


def test_search_plan_prunes_columns_and_uses_top_k(spark, medium):
    df = plans.listing_search(spark, medium, q="무사고", min_price=1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in plan
    assert rows_of(df) is not None


def test_filters_reach_the_scan(spark, medium):
    df = plans.listing_filter(spark, medium, min_price=1_000_000, max_year=2020, fuel="디젤")
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(price,1000000)" in pushed[0] and "LessThanOrEqual(model_year,2020)" in pushed[0]
