"""Entry points of the catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogue as cat
from . import sqlparts as _sql
from .context import Tables


def listing_search(spark: SparkSession, root: str, **params) -> DataFrame:
    """The catalogue query: one page of listings with total and page count.

    Keyword parameters: ``n`` (latest-N scope), ``q``, ``brand`` (slug),
    ``location`` (id), ``fuel``, ``status``, ``min_price``, ``max_price``,
    ``min_year``, ``max_year``, ``max_mileage``, ``accident_free``, ``sort``,
    ``page`` and ``size`` (20 by default).
    """
    t = Tables(spark, root)
    return cat.listing_search(t.listings, t.models, t.brands, t.locations, **params)


def listing_filter(spark: SparkSession, root: str, **params) -> DataFrame:
    """Ids of listings passing every given optional test (none given: every listing)."""
    t = Tables(spark, root)
    return cat.listing_filter(t.listings, t.models, t.brands, t.locations, **params).select("id")


def search_substring(spark: SparkSession, root: str, q: str = "무사고") -> DataFrame:
    """Ids of listings whose combined catalogue text holds ``q`` literally, any case."""
    t = Tables(spark, root)
    wide = t.listings.join(
        t.models.select(F.col("id").alias("model_id"), "brand_id", F.col("name").alias("model_name")),
        "model_id",
    ).join(t.brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name")), "brand_id")
    return cat.search_substring(wide, q).select("id")


def search_tokens(spark: SparkSession, root: str, q: str = "정비이력 2020") -> DataFrame:
    """Ids of listings whose title or description holds every token of ``q``."""
    t = Tables(spark, root)
    return cat.search_tokens(t.listings, q).select("id")


DEFAULT_LOOKUP_IDS = (1, 2, 3, 25, 26, 1000, 4199, 4200, 41999, 42000, 10**12)


def listing_lookup(spark: SparkSession, root: str, ids=DEFAULT_LOOKUP_IDS, n: int | None = None) -> DataFrame:
    """Listings by id, optionally limited to the latest-n scope."""
    t = Tables(spark, root)
    return cat.listing_lookup(t.listings, list(ids), n).select("id", "listing_number", "title", "price", "status")


def latest_n_scope(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The n listings with the highest ids."""
    t = Tables(spark, root)
    return cat.latest_n_scope(t.listings, n).select("id", "created_at", "status")


def sorted_page(spark: SparkSession, root: str, sort: str = "newest", page: int = 1, size: int = 20) -> DataFrame:
    """One page of listings in a chosen order with its position, total and page count."""
    t = Tables(spark, root)
    return cat.sorted_page(t.listings, sort, page, size).select("position", "id", "total", "total_pages")


def keyset_page(spark: SparkSession, root: str, after: int = 0, until: int | None = None, limit: int = 100) -> DataFrame:
    """Listings after a cursor id in id order, with has_more, next cursor and bound."""
    t = Tables(spark, root)
    page = cat.keyset_page(t.listings.select("id"), "id", after, until, limit)
    return page.select("id", "has_more", "next_after", F.col("until_bound").alias("until_id"))


def listing_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Listings widened by catalogue, dealer, area and parent area names."""
    t = Tables(spark, root)
    wide = cat.listing_star_join(t.listings, t.models, t.brands, t.locations, t.employees(), t.areas())
    return wide.select(
        "id", "brand_name", "model_name", F.col("location_city").alias("city"), "dealer_name",
        "area_name", "parent_area_name",
    )


def brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings per brand, brands with none included."""
    t = Tables(spark, root)
    return cat.brand_counts(t.listings, t.models, t.brands)


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings per location, locations with none included."""
    t = Tables(spark, root)
    return cat.location_counts(t.listings, t.locations)


def accident_free_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and mileage per brand over accident-free listings."""
    t = Tables(spark, root)
    return cat.accident_free_averages(t.listings, t.models, t.brands)


def area_directory(spark: SparkSession, root: str, q: str | None = None, parent_id: str | None = None,
                   page: int = 1, size: int = 20) -> DataFrame:
    """A page of business areas with parent, masked manager and listing count."""
    t = Tables(spark, root)
    return cat.area_directory(t.areas(), t.employees(), t.listings, q, parent_id, page, size)


def price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The price of each available car against the median of its model and year."""
    t = Tables(spark, root)
    return cat.price_comparison(t.listings, t.models, t.brands)


# ---------------------------------------------------------------------------
# Result statements (DuckDB) for the jobs above with their default parameters.


_CATALOGUE_JOIN = (
    "listings l JOIN car_models m ON l.model_id = m.id JOIN brands b ON m.brand_id = b.id "
    "JOIN locations loc ON l.location_id = loc.id"
)

FIRST_PAGE_NEWEST_SQL = f"""
WITH w AS (
  SELECT l.id, l.listing_number, l.title, b.slug AS brand_slug, m.name AS model_name, l.price, l.mileage_km,
         l.model_year, l.created_at
  FROM {_CATALOGUE_JOIN}),
t AS (SELECT count(*) AS n FROM w)
SELECT w.*, t.n AS total, greatest(1, ceil(t.n / 20.0))::BIGINT AS total_pages
FROM w, t ORDER BY created_at DESC, id DESC LIMIT 20
"""

ALL_LISTING_IDS_SQL = "SELECT id FROM listings"

SUBSTRING_MATCH_IDS_SQL = """
SELECT l.id FROM listings l JOIN car_models m ON l.model_id = m.id JOIN brands b ON m.brand_id = b.id
WHERE contains(lower(concat_ws(' ', l.title, l.description, b.name, m.name, l.trim_name)), lower('무사고'))
"""

TOKEN_MATCH_IDS_SQL = """
SELECT id FROM listings
WHERE (contains(lower(coalesce(title, '')), '정비이력') OR contains(lower(coalesce(description, '')), '정비이력'))
  AND (contains(lower(coalesce(title, '')), '2020') OR contains(lower(coalesce(description, '')), '2020'))
"""

LISTINGS_BY_ID_SQL = f"""
SELECT id, listing_number, title, price, status FROM listings
WHERE id IN ({", ".join(str(i) for i in DEFAULT_LOOKUP_IDS)})
"""

LATEST_TEN_THOUSAND_SQL = "SELECT id, created_at, status FROM listings ORDER BY id DESC LIMIT 10000"

FIRST_PAGE_POSITIONS_SQL = """
WITH t AS (SELECT count(*) AS n FROM listings)
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::BIGINT AS position, id, t.n AS total,
       greatest(1, ceil(t.n / 20.0))::BIGINT AS total_pages
FROM listings, t QUALIFY position <= 20
"""

FIRST_KEYSET_PAGE_SQL = """
WITH b AS (SELECT coalesce(max(id), 0) AS hi FROM listings),
r AS (SELECT id FROM listings, b WHERE id > 0 AND id <= b.hi),
p AS (SELECT id FROM r ORDER BY id LIMIT 100)
SELECT id, (SELECT count(*) FROM r) > 100 AS has_more, (SELECT max(id) FROM p) AS next_after,
       (SELECT hi FROM b) AS until_id
FROM p
"""

WIDE_LISTINGS_SQL = f"""
WITH {_sql.EMPLOYEES_CTE}, {_sql.AREAS_CTE}
SELECT l.id, b.name AS brand_name, m.name AS model_name, loc.city, e.emp_name AS dealer_name, a.area_name,
       a.parent_area_name
FROM {_CATALOGUE_JOIN}
JOIN employees_n e ON {_sql.trim('l.dealer_emp_no')} = e.emp_no
JOIN areas_n a ON {_sql.trim('l.business_area_id')} = a.area_id
"""

LISTINGS_PER_BRAND_SQL = """
SELECT b.id AS brand_id, b.slug, count(l.id)::BIGINT AS listing_count
FROM brands b LEFT JOIN car_models m ON m.brand_id = b.id LEFT JOIN listings l ON l.model_id = m.id
GROUP BY b.id, b.slug
"""

LISTINGS_PER_LOCATION_SQL = """
SELECT loc.id AS location_id, loc.slug, count(l.id)::BIGINT AS listing_count
FROM locations loc LEFT JOIN listings l ON l.location_id = loc.id
GROUP BY loc.id, loc.slug
"""

ACCIDENT_FREE_MEANS_SQL = """
SELECT b.id AS brand_id, count(*)::BIGINT AS listing_count, avg(l.price::DOUBLE) AS avg_price,
       avg(l.mileage_km::DOUBLE) AS avg_mileage
FROM listings l JOIN car_models m ON l.model_id = m.id JOIN brands b ON m.brand_id = b.id
WHERE l.accident_count = 0
GROUP BY b.id
"""

FIRST_AREA_PAGE_SQL = f"""
WITH {_sql.EMPLOYEES_CTE}, {_sql.AREAS_CTE},
t AS (SELECT count(*) AS n FROM areas_n),
pg AS (SELECT * FROM areas_n ORDER BY area_id LIMIT 20),
cnt AS (SELECT {_sql.trim('business_area_id')} AS area_id, count(*) AS n FROM listings GROUP BY 1)
SELECT pg.area_id, pg.area_name, pg.parent_area_id, pg.parent_area_name,
       CASE WHEN e.emp_no IS NULL THEN NULL
            WHEN coalesce(e.emp_name, '') = '' THEN '담당자'
            ELSE substr(e.emp_name, 1, 1) || repeat('○', least(greatest(length(e.emp_name) - 1, 1), 2)) END
         AS manager_name,
       coalesce(cnt.n, 0)::BIGINT AS listing_count, pg.registered_at, t.n AS total
FROM pg CROSS JOIN t LEFT JOIN employees_n e ON pg.manager_emp_no = e.emp_no LEFT JOIN cnt ON cnt.area_id = pg.area_id
"""


def board_report(spark: SparkSession, root: str, sort: str = "newest", page: int = 1, size: int = 20) -> DataFrame:
    """Display table of one listing page with grouped numbers, labels, Seoul dates and escaped text."""
    t = Tables(spark, root)
    return cat.board_report(t.listings, t.models, t.brands, sort, page, size)


def _escape_sql(e: str) -> str:
    return (f"replace(replace(replace(replace(replace({e}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#39;')")


FIRST_BOARD_PAGE_SQL = f"""
WITH pg AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM listings
            QUALIFY position <= 20),
w AS (SELECT pg.*, m.name AS model_name, b.name AS brand_name, {_sql.trim('pg.title')} AS t
      FROM pg LEFT JOIN car_models m ON pg.model_id = m.id LEFT JOIN brands b ON m.brand_id = b.id)
SELECT position::BIGINT AS row_no, id,
       {_escape_sql("CASE WHEN coalesce(t, '') = '' THEN concat_ws(' ', brand_name, model_name, model_year::VARCHAR) ELSE t END")} AS title,
       {_escape_sql("format('{:,}', mileage_km) || ' km'")} AS mileage,
       {_escape_sql("CASE WHEN price > 0 THEN format('{:,}', (floor(price / 10000))::BIGINT) || '만원' ELSE '가격상담' END")} AS price,
       {_escape_sql("CASE status WHEN 'AVAILABLE' THEN '판매중' WHEN 'RESERVED' THEN '예약중' WHEN 'SOLD' THEN '판매완료' ELSE status END")} AS status_label,
       strftime(created_at AT TIME ZONE 'Asia/Seoul', '%Y-%m-%d') AS created_date,
       {_escape_sql(f"substr({_sql.trim('description')}, 1, 80)")} AS excerpt
FROM w
"""

PRICES_AGAINST_MEDIAN_SQL = """
WITH g AS (SELECT model_id, model_year, count(*) AS comparable, median(price)::DOUBLE AS median_price
           FROM listings WHERE price > 0 GROUP BY ALL)
SELECT l.id AS listing_id, b.name AS brand_name, m.name AS model_name, l.model_year, l.price, g.comparable,
       g.median_price, l.price / g.median_price AS price_ratio
FROM listings l JOIN g USING (model_id, model_year) LEFT JOIN car_models m ON l.model_id = m.id
LEFT JOIN brands b ON m.brand_id = b.id
WHERE l.status = 'AVAILABLE' AND l.price > 0
"""
