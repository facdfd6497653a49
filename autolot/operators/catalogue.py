"""Catalogue queries: star join, filters, search, ordered pages and counts.

Design notes for scale:

* Catalogue dimensions (brands, models, locations) are tiny and fixed; Spark's
  size-checked broadcast (``autoBroadcastJoinThreshold`` plus AQE's runtime
  sizes) turns their joins into broadcast hash joins, so the listing fact is
  never shuffled for them and the hot model key causes no skew.
* Counts aggregate listings by the fact's own key first (partial aggregation
  on the map side), then join the few aggregated rows to the dimension.
* Early pages are top-k plans (``TakeOrderedAndProject``) that keep at most
  ``page * size`` rows per task; deep pages are found by rank, so no task holds
  the rows before them.  Totals are scalar subqueries, so no cross join and no
  driver round trip.
* The latest-N scope only sends ids through the global top-k and then filters
  the fact by the n-th highest id, so wide rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import literal_contains, mask_name, trim_all
from .ranking import rank_by

# The five page orders as (column, descending) pairs; ids break every tie.
SORT_ORDERS = {
    "newest": [("created_at", True), ("id", True)],
    "price_asc": [("price", False), ("id", False)],
    "price_desc": [("price", True), ("id", True)],
    "mileage_asc": [("mileage_km", False), ("id", False)],
    "year_desc": [("model_year", True), ("mileage_km", False), ("id", True)],
}
DEFAULT_PAGE_SIZE = 20
MAX_SEARCH_TOKENS = 12
# Pages that end within this many rows are taken by one top-k; later ones are found by rank.
TOP_ROWS = 10_000


def sort_columns(sort: str) -> list[Column]:
    if sort not in SORT_ORDERS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {sorted(SORT_ORDERS)}")
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in SORT_ORDERS[sort]]


def latest_n_scope(listings: DataFrame, n: int | None, key: str = "id") -> DataFrame:
    """Rows whose key is among the ``n`` highest; all rows when ``n`` is None.

    Keys are unique, so the rows at or above the n-th highest key are exactly
    the n highest.  Only the key column goes through the global top-k.
    """
    if n is None:
        return listings
    if n <= 0:
        return listings.limit(0)
    top = listings.select(key).orderBy(F.col(key).desc()).limit(n)
    floor = top.select(F.min(key)).scalar()
    return listings.filter(F.col(key) >= F.coalesce(floor, F.lit(0)))


def with_catalogue(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                   how: str = "inner") -> DataFrame:
    """Listings with brand, model and location columns (prefixed) joined on."""
    m = models.select(
        F.col("id").alias("model_id"), F.col("brand_id"), F.col("name").alias("model_name"),
        F.col("slug").alias("model_slug"), F.col("body_type").alias("model_body_type"),
    )
    b = brands.select(
        F.col("id").alias("brand_id"), F.col("name").alias("brand_name"),
        F.col("slug").alias("brand_slug"), F.col("country").alias("brand_country"),
    )
    loc = locations.select(
        F.col("id").alias("location_id"), F.col("province").alias("location_province"),
        F.col("city").alias("location_city"), F.col("slug").alias("location_slug"),
    )
    model_brand = m.join(b, "brand_id", how)
    return listings.join(model_brand, "model_id", how).join(loc, "location_id", how)


def with_dealer_and_area(df: DataFrame, employees: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Add the dealer (by trimmed number) and the business area with its parent."""
    dealers = employees.select(
        F.col("emp_no").alias("_dealer_key"), F.col("emp_name").alias("dealer_name"),
        F.col("dept_name").alias("dealer_dept_name"), F.col("position_name").alias("dealer_position_name"),
    )
    area_cols = areas.select(
        F.col("area_id").alias("_area_key"), F.col("area_name"),
        F.col("parent_area_id"), F.col("parent_area_name"),
    )
    return (
        df.withColumn("_dealer_key", trim_all("dealer_emp_no"))
        .withColumn("_area_key", trim_all("business_area_id"))
        .join(dealers, "_dealer_key", how)
        .join(area_cols, "_area_key", how)
        .drop("_dealer_key", "_area_key")
    )


def listing_star_join(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                      employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Listings widened by model, brand, location, dealer and area (inner) and the parent (left)."""
    wide = with_catalogue(listings, models, brands, locations)
    return with_dealer_and_area(wide, employees, areas)


def listing_filter(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                   brand: int | str | None = None, location: int | str | None = None,
                   fuel: str | None = None, status: str | None = None,
                   min_price: int | None = None, max_price: int | None = None,
                   min_year: int | None = None, max_year: int | None = None,
                   max_mileage: int | None = None, accident_free: bool | None = None) -> DataFrame:
    """Listings passing every given test.

    Brand and location tests go through the listing's model and location
    (left joins, so a listing with an unknown model fails a brand test and
    keeps every other chance).  Text tests compare exact values.
    """
    df = listings
    if brand is not None:
        m = models.select(F.col("id").alias("model_id"), F.col("brand_id").alias("_brand_id"))
        b = brands.select(F.col("id").alias("_brand_id"), F.col("slug").alias("_brand_slug"))
        df = df.join(m.join(b, "_brand_id"), "model_id", "left")
    if location is not None:
        loc = locations.select(F.col("id").alias("_location_id"), F.col("slug").alias("_location_slug"))
        df = df.join(loc, F.col("location_id") == F.col("_location_id"), "left")
    cond = listing_conditions(
        brand=brand, location=location, fuel=fuel, status=status, min_price=min_price,
        max_price=max_price, min_year=min_year, max_year=max_year, max_mileage=max_mileage,
        accident_free=accident_free,
    )
    return df.filter(cond) if cond is not None else df


def listing_conditions(brand=None, location=None, fuel=None, status=None, min_price=None, max_price=None,
                       min_year=None, max_year=None, max_mileage=None, accident_free=None,
                       brand_id_col: str = "_brand_id", brand_slug_col: str = "_brand_slug",
                       location_id_col: str = "_location_id", location_slug_col: str = "_location_slug") -> Column | None:
    """The AND of the given optional tests as one Column (None when no test is given)."""
    tests: list[Column] = []
    if brand is not None:
        tests.append(F.col(brand_id_col) == F.lit(brand) if isinstance(brand, int) else F.col(brand_slug_col) == F.lit(brand))
    if location is not None:
        tests.append(F.col(location_id_col) == F.lit(location) if isinstance(location, int)
                     else F.col(location_slug_col) == F.lit(location))
    if fuel is not None:
        tests.append(F.col("fuel_type") == F.lit(fuel))
    if status is not None:
        tests.append(F.col("status") == F.lit(status))
    if min_price is not None:
        tests.append(F.col("price") >= F.lit(min_price))
    if max_price is not None:
        tests.append(F.col("price") <= F.lit(max_price))
    if min_year is not None:
        tests.append(F.col("model_year") >= F.lit(min_year))
    if max_year is not None:
        tests.append(F.col("model_year") <= F.lit(max_year))
    if max_mileage is not None:
        tests.append(F.col("mileage_km") <= F.lit(max_mileage))
    if accident_free is True:
        tests.append(F.col("accident_count") == 0)
    elif accident_free is False:
        tests.append(F.col("accident_count") > 0)
    if not tests:
        return None
    cond = tests[0]
    for t in tests[1:]:
        cond = cond & t
    # Used as a filter, where a null result drops the row: a null in a tested column fails the
    # test.  The plain conjunction keeps each comparison pushable to the Parquet scan.
    return cond


def search_haystack(df: DataFrame) -> Column:
    """Title, description, brand, model and trim joined by single spaces, nulls skipped."""
    return F.concat_ws(" ", "title", "description", "brand_name", "model_name", "trim_name")


def search_substring(df: DataFrame, q: str) -> DataFrame:
    """Rows whose search haystack holds ``q`` as a case-insensitive literal substring."""
    return df.filter(literal_contains(search_haystack(df), q))


def query_tokens(q: str | None) -> list[str] | None:
    """Up to 12 lower-cased maximal runs of Unicode letters or digits (None: no search)."""
    if q is None or q == "":
        return None
    tokens, cur = [], []
    for ch in q:
        # Letters and numbers of any script (Unicode L and N categories) form tokens.
        if ch.isalpha() or ch.isnumeric():
            cur.append(ch)
        elif cur:
            tokens.append("".join(cur))
            cur = []
    if cur:
        tokens.append("".join(cur))
    return [t.lower() for t in tokens[:MAX_SEARCH_TOKENS]]


def search_tokens(df: DataFrame, q: str | None) -> DataFrame:
    """Rows whose title or description contains every token of ``q``.

    An empty query keeps every row; a query without tokens keeps none.
    """
    tokens = query_tokens(q)
    if tokens is None:
        return df
    if not tokens:
        return df.filter(F.lit(False))
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    desc = F.lower(F.coalesce(F.col("description"), F.lit("")))
    cond = None
    for t in tokens:
        test = title.contains(F.lit(t)) | desc.contains(F.lit(t))
        cond = test if cond is None else cond & test
    return df.filter(cond)


def sorted_page(df: DataFrame, sort: str = "newest", page: int = 1, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page in one of the five orders with ``position``, ``total`` and ``total_pages``.

    Ids break every tie, so pages never overlap.  A page past the end is empty.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    order = sort_columns(sort)
    offset = (page - 1) * size
    total = df.select(F.count(F.lit(1))).scalar()
    if offset + size <= TOP_ROWS:
        rows = df.orderBy(*order).offset(offset).limit(size) if offset else df.orderBy(*order).limit(size)
        # At most `size` rows reach this window, all in the single partition of the top-k.
        position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
        positioned = rows.withColumn("position", position.cast("bigint"))
    else:
        positioned = _deep_page(df, sort, offset, size)
    return positioned.withColumn("total", total).withColumn(
        "total_pages", F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("bigint")
    )


def _deep_page(df: DataFrame, sort: str, offset: int, size: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of an order, with ``position``.

    Only the sort columns are ranked, in ranges spread over all tasks.  The first
    and last key of the page then select its rows from ``df``.
    """
    keys = SORT_ORDERS[sort]
    ranked = rank_by(df.select(*[c for c, _ in keys]), sort_columns(sort), "_rank")
    key = F.struct(*[c for c, _ in keys])
    ends = ranked.filter((F.col("_rank") > offset) & (F.col("_rank") <= offset + size)).agg(
        F.min_by(key, "_rank").alias("first"), F.max_by(key, "_rank").alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()

    def before(a: Column, b: Column) -> Column:
        """Whether key a comes before key b; nulls are the lowest values, as Spark sorts them."""
        found = F.lit(False)
        for c, desc in reversed(keys):
            low, high = (b[c], a[c]) if desc else (a[c], b[c])
            less = F.coalesce(low < high, low.isNull() & high.isNotNull())
            found = less | (a[c].eqNullSafe(b[c]) & found)
        return found

    rows = df.filter(first.isNotNull() & ~before(key, first) & ~before(last, key))
    # Repeated rows may share the page's first key with rows of the page before.
    start = ranked.filter(key.eqNullSafe(first)).agg(F.min("_rank")).scalar()
    # The page and such repeats are all that reaches this window.
    position = F.row_number().over(Window.orderBy(*sort_columns(sort))) + start - 1
    return rows.withColumn("position", position.cast("bigint")).filter(
        (F.col("position") > offset) & (F.col("position") <= offset + size))


def listing_search(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                   n: int | None = None, q: str | None = None, brand: str | None = None,
                   location: int | None = None, fuel: str | None = None, status: str | None = None,
                   min_price: int | None = None, max_price: int | None = None,
                   min_year: int | None = None, max_year: int | None = None,
                   max_mileage: int | None = None, accident_free: bool | None = None,
                   sort: str = "newest", page: int = 1, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The catalogue query: scope, join, search, filter, sort and one page.

    The scope applies before anything else; listings with an unknown model,
    brand or location drop out at the inner join.
    """
    scoped = latest_n_scope(listings, n)
    wide = with_catalogue(scoped, models, brands, locations)
    if q is not None and q != "":
        wide = search_substring(wide, q)
    cond = listing_conditions(
        brand=brand, location=location, fuel=fuel, status=status, min_price=min_price,
        max_price=max_price, min_year=min_year, max_year=max_year, max_mileage=max_mileage,
        accident_free=accident_free, brand_id_col="brand_id", brand_slug_col="brand_slug",
        location_id_col="location_id", location_slug_col="location_slug",
    )
    if cond is not None:
        wide = wide.filter(cond)
    slim = wide.select("id", "listing_number", "title", "brand_slug", "model_name", "price",
                       "mileage_km", "model_year", "created_at")
    page_rows = sorted_page(slim, sort, page, size)
    return page_rows.select("id", "listing_number", "title", "brand_slug", "model_name", "price",
                            "mileage_km", "model_year", "created_at", "total", "total_pages")


def keyset_page(df: DataFrame, key: str = "id", after: int = 0, until: int | None = None,
                limit: int = 100) -> DataFrame:
    """Rows with ``after < key <= min(until, highest key)`` in key order, first ``limit`` of them.

    Every row carries ``has_more``, ``next_after`` (the last returned key) and
    the clamped bound.  Reading ``limit + 1`` rows tells whether more remain.
    """
    if until is not None and until < after:
        raise ValueError("until must not be below after")
    highest = df.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    bound = highest if until is None else F.least(F.lit(until), highest)
    window = df.filter((F.col(key) > F.lit(after)) & (F.col(key) <= bound))
    head = window.orderBy(F.col(key).asc()).limit(limit + 1)
    ranked = head.withColumn("_rank", F.row_number().over(Window.orderBy(F.col(key).asc())))
    has_more = ranked.select(F.count(F.lit(1)) > F.lit(limit)).scalar()
    kept = ranked.filter(F.col("_rank") <= limit)
    last = kept.select(F.max(key)).scalar()
    return kept.drop("_rank").withColumn("has_more", has_more).withColumn(
        "next_after", last
    ).withColumn("until_bound", bound.cast("bigint"))


def listing_lookup(listings: DataFrame, ids: list[int], n: int | None = None) -> DataFrame:
    """Listings by id; with ``n``, ids outside the latest-n scope are absent."""
    scoped = latest_n_scope(listings, n)
    wanted = sorted({int(i) for i in ids})
    return scoped.filter(F.col("id").isin(wanted))


def brand_counts(listings: DataFrame, models: DataFrame, brands: DataFrame) -> DataFrame:
    """Listings per brand through their models; brands with none count 0."""
    per_model = listings.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    per_brand = per_model.join(models.select(F.col("id").alias("model_id"), "brand_id"), "model_id") \
        .groupBy("brand_id").agg(F.sum("n").alias("n"))
    return brands.select(F.col("id").alias("brand_id"), "slug").join(per_brand, "brand_id", "left").select(
        "brand_id", "slug", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("listing_count")
    )


def location_counts(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Listings per location; locations with none count 0."""
    per_loc = listings.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    return locations.select(F.col("id").alias("location_id"), "slug").join(per_loc, "location_id", "left").select(
        "location_id", "slug", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("listing_count")
    )


def accident_free_averages(listings: DataFrame, models: DataFrame, brands: DataFrame) -> DataFrame:
    """Mean price and mileage per brand over listings without accidents.

    Sums and counts are taken per model first, so the large side aggregates
    before it meets the dimension join.
    """
    per_model = listings.filter(F.col("accident_count") == 0).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"), F.sum("mileage_km").alias("sm")
    )
    m = models.select(F.col("id").alias("model_id"), "brand_id")
    b = brands.select(F.col("id").alias("brand_id"))
    joined = per_model.join(m, "model_id").join(b, "brand_id")
    return joined.groupBy("brand_id").agg(
        F.sum("n").cast("bigint").alias("listing_count"),
        (F.sum(F.col("sp").cast("double")) / F.sum("n")).alias("avg_price"),
        (F.sum(F.col("sm").cast("double")) / F.sum("n")).alias("avg_mileage"),
    )


def area_directory(areas: DataFrame, employees: DataFrame, listings: DataFrame, q: str | None = None,
                   parent_id: str | None = None, page: int = 1, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of areas by id with parent name, masked manager, listing count and total.

    Listings are counted per area before the join; the manager join is left,
    so areas without a known manager stay with a null name.
    """
    df = areas
    if q is not None and q != "":
        df = df.filter(literal_contains(F.col("area_id"), q)
                       | literal_contains(F.coalesce(F.col("area_name"), F.lit("")), q))
    if parent_id is not None:
        df = df.filter(F.col("parent_area_id") == F.lit(parent_id))
    total = df.select(F.count(F.lit(1))).scalar()
    offset = (page - 1) * size
    ordered = df.orderBy("area_id")
    rows = ordered.offset(offset).limit(size) if offset else ordered.limit(size)
    # Only listings of the page's areas are counted: the page is at most `size` rows.
    counts = (
        listings.select(trim_all("business_area_id").alias("area_id"))
        .join(rows.select("area_id"), "area_id", "left_semi")
        .groupBy("area_id").agg(F.count(F.lit(1)).alias("listing_count"))
    )
    managers = employees.select(F.col("emp_no").alias("manager_emp_no"), "emp_name", F.lit(True).alias("_known"))
    return (
        rows.join(managers, "manager_emp_no", "left")
        .join(counts, "area_id", "left")
        .select(
            "area_id", "area_name", "parent_area_id", "parent_area_name",
            F.when(F.col("_known"), mask_name("emp_name")).alias("manager_name"),
            F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint").alias("listing_count"),
            "registered_at",
            total.alias("total"),
        )
        .orderBy("area_id")
    )


# Display labels of listing statuses on the board.
STATUS_LABELS = {"AVAILABLE": "판매중", "RESERVED": "예약중", "SOLD": "판매완료"}
# Shown instead of a price that is zero or negative.
PRICE_ON_REQUEST = "가격상담"
EXCERPT_CHARS = 80
BOARD_TIME_ZONE = "Asia/Seoul"


def board_report(listings: DataFrame, models: DataFrame, brands: DataFrame, sort: str = "newest", page: int = 1,
                 size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Display rows of one listing page: numbers grouped with units, labels, Seoul dates, escaped text.

    Only the page's rows (at most ``size``) meet the model and brand tables,
    which supply the fallback title of a listing whose title is blank.
    """
    from ..functions.text import html_escape
    from ..functions.times import wall_clock

    page_rows = sorted_page(listings, sort, page, size).select(
        "id", "position", "title", "description", "mileage_km", "price", "status", "created_at", "model_id",
        "model_year",
    )
    m = models.select(F.col("id").alias("model_id"), F.col("brand_id"), F.col("name").alias("_model_name"))
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("_brand_name"))
    wide = page_rows.join(m, "model_id", "left").join(b, "brand_id", "left")
    title = trim_all("title")
    fallback = F.concat_ws(" ", "_brand_name", "_model_name", F.col("model_year").cast("string"))
    label = F.col("status")
    for raw, text in reversed(list(STATUS_LABELS.items())):
        label = F.when(F.col("status") == raw, F.lit(text)).otherwise(label)
    price = F.when(F.col("price") > 0, F.concat(F.format_number(F.floor(F.col("price") / 10000), 0), F.lit("만원"))) \
        .otherwise(F.lit(PRICE_ON_REQUEST))
    return wide.select(
        # The page position already counts the rows of earlier pages.
        F.col("position").cast("bigint").alias("row_no"),
        "id",
        html_escape(F.when(F.coalesce(title, F.lit("")) == "", fallback).otherwise(title)).alias("title"),
        html_escape(F.concat(F.format_number("mileage_km", 0), F.lit(" km"))).alias("mileage"),
        html_escape(price).alias("price"),
        html_escape(label).alias("status_label"),
        F.date_format(wall_clock("created_at", BOARD_TIME_ZONE), "yyyy-MM-dd").alias("created_date"),
        html_escape(F.substring(trim_all("description"), 1, EXCERPT_CHARS)).alias("excerpt"),
    )


def price_comparison(listings: DataFrame, models: DataFrame, brands: DataFrame) -> DataFrame:
    """Each available car against the exact median price of cars of its model and year.

    Prices are counted before the median is taken, so however many cars share a
    model and year, one row per different price reaches its group.
    """
    priced = listings.filter(F.col("price") > 0)
    group = ["model_id", "model_year"]
    medians = priced.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("n")).groupBy(*group).agg(
        F.sum("n").alias("comparable"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    names = models.join(brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name")), "brand_id", "left") \
        .select(F.col("id").alias("model_id"), "brand_name", F.col("name").alias("model_name"))
    return priced.filter(F.col("status") == "AVAILABLE").join(medians, group).join(names, "model_id", "left").select(
        F.col("id").alias("listing_id"), "brand_name", "model_name", "model_year", "price", "comparable",
        "median_price", (F.col("price") / F.col("median_price")).alias("price_ratio"))
