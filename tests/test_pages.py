"""Jobs over saved pages, checked on small pages built here (all content made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from autolot.operators import pages as pg
from autolot.plans import pages as plans
from autolot.tables import SCHEMAS

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)

CARD = (
    '<article class="car-card x" data-car-id="{id}" data-listing-number="UC-{id:08d}" data-status="AVAILABLE">'
    '<span data-field="title"> Car &amp; Co {id} </span><span data-field="model-year">2019년</span>'
    '<span data-field="mileage">12,345 km</span><span data-field="price">1,250만원</span>'
    '<span data-field="brand">Brand</span><a href="/cars/{id}">detail</a></article>'
)


def _pages(spark, rows):
    full = [
        (pid, crawl, no, url, ctype, status, T0 + dt.timedelta(seconds=sec), body)
        for pid, crawl, no, url, ctype, status, sec, body in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["crawled_pages"])


def test_cards_prefer_attributes_and_survive_truncation(spark):
    card8 = CARD.format(id=8)
    body = "<html><main>" + CARD.format(id=7) + card8[:card8.index("Co 8")]
    body2 = ('<article class="car-card"><span data-field="car-id">x9y</span>'
             '<span data-field="model-year">2001</span></article>')
    pages = _pages(spark, [
        (1, "c1", 1, "https://m.test/cars?page=1", "text/html", 200, 0, body),
        (2, "c1", 2, "https://m.test/cars?page=2", "text/html", 200, 1, body2),
    ])
    rows = {(r.page_id, r.ordinal): r for r in pg.listing_cards(pg.parsed_html(pages)).collect()}
    first = rows[(1, 1)]
    assert (first.car_id, first.listing_number, first.title, first.model_year) == (7, "UC-00000007", "Car & Co 7", 2019)
    assert (first.mileage_km, first.price_text, first.status) == (12345, "1,250만원", "AVAILABLE")
    cut = rows[(1, 2)]
    assert cut.car_id == 8 and cut.title is None
    assert rows[(2, 1)].car_id == 9 and rows[(2, 1)].model_year == 2001


def test_links_resolve_and_mark_last_pages(spark):
    body1 = '<a href="/cars/5">a</a><a href="/cars/5">again</a><a rel="next nofollow" href="?page=2">n</a><a href="/faq">f</a>'
    body2 = '<a href="../cars/6?x=1">d</a>'
    body3 = "<p>nothing</p>"
    pages = _pages(spark, [
        (1, "c", 1, "https://m.test/cars?page=1", "text/html", 200, 0, body1),
        (2, "c", 2, "https://m.test/list/cars?page=2", "text/html", 200, 1, body2),
        (3, "c", 3, "https://m.test/x", "text/html", 200, 2, body3),
    ])
    got = {(r.page_id, r.kind, r.url, r.is_last) for r in pg.page_links(pg.parsed_html(pages)).collect()}
    assert got == {
        (1, "detail", "https://m.test/cars/5", False),
        (1, "next", "https://m.test/cars?page=2", False),
        (2, "detail", "https://m.test/cars/6?x=1", True),
        (3, "none", None, True),
    }


def test_links_parse_each_page_once(spark):
    pages = _pages(spark, [(1, "c", 1, "https://m.test/cars", "text/html", 200, 0, '<a href="/cars/5">a</a>')])
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    links = pg.page_links(pg.parsed_html(pages.mapInArrow(count, pages.schema)))
    assert [tuple(r) for r in links.collect()] == [(1, "detail", "https://m.test/cars/5", True)]
    assert parsed.value == 1


def test_candidates_add_up_and_latest_fetch_wins(spark):
    bad = '<article class="car-card" data-car-id="12a" data-listing-number="UC-1"></article>'
    blank = '<article class="car-card" data-car-id="13" data-listing-number="  "></article>'
    pages = _pages(spark, [
        (1, "a", 1, "https://m.test/cars", "text/html", 200, 0, CARD.format(id=1) + CARD.format(id=2) + bad),
        (2, "b", 1, "https://m.test/cars", "text/html", 200, 5, CARD.format(id=1) + blank),
        (3, "b", 2, "https://m.test/cars", "text/html", 429, 9, CARD.format(id=3)),
    ])
    cands = pg.card_candidates(pages)
    acc = {r.crawl_id: (r.candidates, r.invalid, r.duplicate, r.valid_unique) for r in pg.ingest_accounting(cands).collect()}
    assert acc == {"a": (3, 1, 1, 1), "b": (2, 1, 0, 1)}
    rec = {r.car_id: r for r in pg.collected_records(cands).collect()}
    assert set(rec) == {1, 2} and rec[1].page_id == 2 and rec[1].price_won == 12_500_000


def test_json_pages_rejected_and_flattened(spark):
    good = json.dumps({"data": [{"id": 5, "listingNumber": "UC-5", "brand": {"slug": "b"}, "createdAt": "2025-01-01T00:00:00.000Z"},
                                {"id": 6}], "links": {"self": "x"}})
    pages = _pages(spark, [
        (1, "j", 1, "https://m.test/api/v1/cars?page=1", "application/json", 200, 0, good),
        (2, "j", 2, "https://m.test/api/v1/cars?page=2", "application/json", 200, 1, json.dumps({"data": []})),
        (3, "j", 3, "https://m.test/api/v1/cars?page=3", "application/json", 200, 2, "[1, 2]"),
        (4, "j", 4, "https://m.test/api/v1/cars?page=4", "application/json", 200, 3, '{"data": [1'),
    ])
    reasons = {r.page_id: r.reason for r in pg.listing_page_check(pages).collect()}
    assert reasons == {1: None, 2: "no links object", 3: "not a JSON object", 4: "not a JSON object"}
    rows = sorted((r.page_id, r.position, r.id, r.brand_slug) for r in pg.listing_page_rows(spark, pages).collect())
    assert rows == [(1, 0, 5, "b"), (1, 1, 6, None)]


def test_cursor_audit_flags(spark):
    def page(after, until, epoch, n, more):
        return json.dumps({"data": [{}] * n, "meta": {"after_seq": after, "until_seq": until, "dataset_epoch": epoch,
                                                      "has_more": more}, "links": {}})
    url = "https://m.test/api/v1/changes?after_seq=0"
    pages = _pages(spark, [
        (1, "ok", 1, url, "application/json", 200, 0, page(0, 9, "e", 5, True)),
        (2, "ok", 2, url, "application/json", 200, 1, page(5, 9, "e", 4, False)),
        (3, "bad", 1, url, "application/json", 200, 2, page(0, 9, "e", 5, True)),
        (4, "bad", 2, url, "application/json", 200, 3, page(0, 12, "f", 0, True)),
    ])
    got = {r.crawl_id: tuple(r)[1:] for r in pg.cursor_page_audit(pages).collect()}
    assert got["ok"] == (2, 9, True, False, False, False, False)
    assert got["bad"] == (2, 5, False, True, True, True, True)


@pytest.mark.parametrize("limit,window,times,expected", [
    (2, 1, [1.0, 1.0, 1.0, 2.0], [(True, 1), (True, 0), (False, 0), (True, 1)]),
    (1, 1, [0.9, 1.1], [(True, 0), (False, 0)]),
])
def test_quota_replay_windows(spark, limit, window, times, expected):
    rows = [(i + 1, "k", 1, "u", "text/html", 200, 0, "") for i in range(len(times))]
    pages = _pages(spark, rows)
    from pyspark.sql import functions as F

    timed = pages.withColumn("fetched_at", F.element_at(F.array(*[F.lit(T0 + dt.timedelta(seconds=t)) for t in times]),
                                                       F.col("page_id").cast("int")))
    got = sorted((r.page_id, r.allowed, r.remaining) for r in pg.quota_replay(timed, limit, window).collect())
    assert [(a, r) for _, a, r in got] == expected


def test_faq_groups_keep_first_seen_order(spark, medium):
    groups = plans.faq_groups(spark, medium).collect()
    items = plans.html_faq_items(spark, medium).collect()
    for g in groups:
        mine = sorted((i.page_id, i.ordinal, i.faq_id, i.category) for i in items if i.brand == g.brand)
        seen, ids, cats = set(), [], []
        for _, _, fid, cat in mine:
            if fid in seen:
                continue
            seen.add(fid)
            ids.append(fid)
            if cat not in cats:
                cats.append(cat)
        assert g.faq_ids == ids and g.categories == cats and g.item_count == len(ids)


def test_crawl_collect_writes_counts_and_table(spark, medium):
    import tempfile

    out = tempfile.mkdtemp(prefix="collect-") + "/run"
    table = plans.crawl_collect(spark, medium, out=out)
    counts = spark.read.parquet(f"{out}/counts").collect()
    assert sum(r.valid_unique for r in counts) == table.count()
    assert all(r.candidates == r.invalid + r.duplicate + r.valid_unique for r in counts)
    again = plans.crawl_collect(spark, medium, current=f"{out}/current", out=out + "-2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_an_older_crawl_collected_later_changes_nothing(spark, tmp_path):
    def crawl(name, hour, cards):
        body = "".join(f'<article class="car-card" data-car-id="{i}" data-listing-number="UC-{i}" data-status="{s}"></article>'
                       for i, s in cards)
        rows = [(hour, name, 1, "http://example.com/cars", "text/html", 200, T0 + dt.timedelta(hours=hour), body)]
        spark.createDataFrame(rows, SCHEMAS["crawled_pages"]).write.parquet(f"{tmp_path}/{name}/crawled_pages.parquet")
        return f"{tmp_path}/{name}"

    newer, older = crawl("newer", 5, [(1, "SOLD"), (2, "AVAILABLE")]), crawl("older", 2, [(1, "AVAILABLE"), (3, "RESERVED")])
    plans.crawl_collect(spark, newer, out=f"{tmp_path}/a")
    table = plans.crawl_collect(spark, older, current=f"{tmp_path}/a/current", out=f"{tmp_path}/b")
    assert {r.car_id: (r.status, r.page_id) for r in table.collect()} == {
        1: ("SOLD", 5), 2: ("AVAILABLE", 5), 3: ("RESERVED", 2)}


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_cursor_audit_matches_sql(spark, request, folder):
    from .conftest import assert_same_as_sql

    root = request.getfixturevalue(folder)
    assert_same_as_sql(plans.page_chain_audit(spark, root), root, plans.CURSOR_CHAIN_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_collected_changes_match_sql_and_stay_when_collected_again(spark, request, folder):
    from autolot.session import fresh_dir

    from .conftest import assert_same_as_sql

    root, out = request.getfixturevalue(folder), fresh_dir(spark, "collect-test")
    assert_same_as_sql(plans.change_pages_collect(spark, root, out), root, plans.COLLECTED_CHANGE_EVENTS_SQL)
    rows = spark.read.parquet(f"{out}/events").count()
    assert_same_as_sql(plans.change_pages_collect(spark, root, out), root, plans.COLLECTED_CHANGE_EVENTS_SQL)
    assert spark.read.parquet(f"{out}/events").count() == rows


def test_change_pages_reject_and_count(spark):
    bodies = [
        '{"meta": {"dataset_epoch": "e1"}, "data": [{"eventId": "a", "seq": 1}, {"eventId": "a", "seq": 2}, {"eventId": " ", "seq": 3},'
        ' {"eventId": "b", "seq": 1.5}, {"eventId": "c", "seq": "4"}, 5]}',
        '{"meta": {"dataset_epoch": "e2"}, "data": [{"eventId": "a", "seq": 9, "entityVersion": "x"}]}',
        '{"meta": {"dataset_epoch": " "}, "data": []}', '{"meta": {"dataset_epoch": "e1"}}', "[1]", "broken {",
    ]
    pages = spark.createDataFrame(
        [(i, "c", i, "https://h.test/api/v1/changes?x=1", "application/json", 200, dt.datetime(2025, 1, 1), b)
         for i, b in enumerate(bodies)],
        "page_id bigint, crawl_id string, page_no int, url string, content_type string, http_status int, "
        "fetched_at timestamp, body string")
    checked = pg.change_page_check(pages)
    assert [r.page_id for r in checked.where("reason is not null").orderBy("page_id").collect()] == [2, 3, 4, 5]
    events = pg.change_page_events(checked)
    kept = pg.latest_page_events(events.where("valid"))
    assert {(r.dataset_epoch, r.event_id, r.seq) for r in kept.collect()} == {("e1", "a", 2), ("e2", "a", 9)}
    counts = {r.dataset_epoch: (r.candidates, r.invalid, r.duplicate, r.kept)
              for r in pg.change_page_counts(events, kept).collect()}
    assert counts == {"e1": (6, 4, 1, 1), "e2": (1, 0, 0, 1)}


def _replay_brute_force(rows, limit, window):
    """Plain sequential replay: rows are (page_id, key, seconds); times in whole microseconds."""
    out = {}
    for key in {k for _, k, _ in rows}:
        end, count = None, 0
        timed = sorted(((pid, round(t * 1_000_000)) for pid, k, t in rows if k == key), key=lambda r: (r[1], r[0]))
        for pid, t in timed:
            if end is None or t >= end:
                end, count = t + window * 1_000_000, 0
            if count < limit:
                count += 1
                out[pid] = (True, limit - count)
            else:
                out[pid] = (False, 0)
            out[pid] += (-((t - end) // 1_000_000),)
    return out


def test_quota_replay_matches_sequential_replay_with_a_hot_key(spark):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(7)
    rows, pid = [], 0
    for key, n, spread in [("hot", 900, 400.0), ("warm", 120, 300.0), ("one", 1, 5.0), ("ties", 40, 3.0)]:
        for _ in range(n):
            pid += 1
            rows.append((pid, key, round(rnd.uniform(0, spread), 3)))
    df = spark.createDataFrame(rows, "page_id bigint, crawl_id string, sec double").withColumn(
        "fetched_at", F.timestamp_micros((F.col("sec") * 1_000_000).cast("bigint")))
    for limit, window, bucket in [(5, 10, 64), (60, 60, 1 << 16), (1, 1, 7)]:
        want = _replay_brute_force(rows, limit, window)
        parallel = {r.page_id: (r.allowed, r.remaining, r.reset_seconds)
                    for r in pg.quota_replay(df, limit, window, bucket=bucket).collect()}
        assert parallel == want


def test_details_run_events_and_change_events_have_their_values(spark):
    detail = ('<h1 data-field="model-year">2018년식</h1><article class="car-detail wide" data-car-id="31" data-listing-number="UC-31">'
              '<b data-field="title"> A &amp; B </b><i data-field="status">SOLD</i><i data-field="price">12,500,000원</i></article>'
              '<p data-field="mileage">45,100 km</p>')
    runs = ('<article data-generation-run-event data-event-id="8" data-run-id="3" data-status="FAILED">'
            '<b data-field="run-key">slot-3</b><b data-field="requested-count">1,200 rows</b>'
            '<b data-field="error-message">no space</b></article>'
            '<article data-generation-run-event data-event-id="9" data-run-id="3" data-status="SUCCESS">'
            '<b data-field="requested-count">none</b></article>')
    changes = ('<article data-change-event data-seq="17" data-event-id="e-17" data-operation="DELETE">'
               '<b data-field="listing-number"> UC-5 </b><b data-field="entity-version">v2</b>'
               '<b data-field="occurred-at">2025-05-01T00:00:00Z</b><b data-field="run-key">slot-3</b></article>')
    parts = pg.parsed_html(_pages(spark, [
        (i, "c", i, f"https://m.test/{i}", "text/html", 200, i, body) for i, body in enumerate([detail, runs, changes], 1)]))
    assert [tuple(r) for r in pg.listing_details(parts).collect()] == [
        (1, 31, "UC-31", "A & B", "SOLD", 12_500_000, 2018, 45_100)]
    assert sorted(tuple(r) for r in pg.run_events(parts).collect()) == [
        (2, 1, 8, 3, "FAILED", "slot-3", 1_200, "no space"), (2, 2, 9, 3, "SUCCESS", None, None, None)]
    assert [tuple(r) for r in pg.change_events(parts).collect()] == [
        (3, 1, 17, "e-17", "DELETE", "UC-5", 2, "2025-05-01T00:00:00Z", "slot-3")]


def test_board_cards_are_compared_with_json_rows_and_listings(spark, tmp_path):
    def item(i, **changed):
        return {"id": i, "listingNumber": f"UC-{i:08d}", "status": "AVAILABLE", "modelYear": 2019, "mileageKm": 12345, **changed}

    api = [json.dumps({"data": data, "links": {}}) for data in (
        [item(2, status="SOLD"), item(3), item(4)], [item(2), item(3, mileageKm=None)])]
    _pages(spark, [
        (1, "a", 1, "https://m.test/cars", "text/html", 200, 0, "".join(CARD.format(id=i) for i in (1, 2, 3))),
        *[(i, "j", i, f"https://m.test/api/v1/cars?page={i}", "application/json", 200, i, body) for i, body in enumerate(api, 2)],
    ]).write.parquet(f"{tmp_path}/crawled_pages.parquet")
    # The later page counts: car 2 agrees by now, and car 3 lost its mileage.
    assert tuple(plans.html_api_reconcile(spark, str(tmp_path)).first()) == (3, 3, 1, 1, 1)

    listings = spark.createDataFrame(
        [(1, "UC-00000001", "AVAILABLE", 2019, 12345), (2, "", "AVAILABLE", 2019, 12345), (7, None, None, None, None)],
        "id bigint, listing_number string, status string, model_year int, mileage_km bigint")
    whole = spark.createDataFrame([], SCHEMAS["listings"]).unionByName(listings, allowMissingColumns=True)
    whole.write.parquet(f"{tmp_path}/listings.parquet")
    assert tuple(plans.snapshot_diff(spark, str(tmp_path)).first()) == (3, 3, 1, 1, 1)
