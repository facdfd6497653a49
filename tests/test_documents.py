"""Privacy and publishing jobs: SQL result statements, round trips and brute-force checks."""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from autolot.functions.privacy import Pseudonymizer, redact_message
from autolot.functions.text import BLANK_NAME_LABEL, mask_name
from autolot.operators import documents as docs
from autolot.plans import documents as plans
from autolot.session import checkpointed

from .conftest import assert_same_as_sql

CASES = [
    (plans.redact_logs, plans.REDACTED_ERRORS_SQL),
    (plans.normalize_timestamps, plans.NORMALIZED_REGISTRATION_TIMES_SQL),
    (plans.payload_decode, plans.DECODED_PAYLOADS_SQL),
]

# Made up for the test: a pseudonym secret of the required length.
SECRET = "test-secret-0123456789-abcdefghijklmnop"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_result_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, root), root, sql)


def _hmac_code(secret: str, domain: str, value: str) -> str:
    digest = hmac.new(secret.encode(), domain.encode() + b"\x00" + value.encode(), hashlib.sha256).hexdigest()
    return "DLR-" + digest[:10]


def test_pseudonyms_match_hmac_and_hide_the_secret(spark, small):
    df = plans.pseudonymize(spark, small, secret=SECRET)
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.dealer_code == _hmac_code(SECRET, "dealer", r.dealer_emp_no)
        assert re.fullmatch(r"DLR-[a-f0-9]{10}", r.dealer_code)
    other = {r.dealer_emp_no: r.dealer_code for r in plans.pseudonymize(spark, small, secret=SECRET + "x").collect()}
    assert all(other[r.dealer_emp_no] != r.dealer_code for r in rows)
    plan = df._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan


def test_long_secret_is_hashed_first(spark):
    secret = "k" * 100
    p = Pseudonymizer(spark, secret)
    got = spark.createDataFrame([("EMP-1",)], "v string").select(p.code(F.col("v"))).first()[0]
    assert got == _hmac_code(secret, "dealer", "EMP-1")


def test_short_secret_is_refused(spark):
    with pytest.raises(ValueError):
        Pseudonymizer(spark, "short")


def test_redaction_removes_credentials(spark):
    # Made-up credentials and hosts for the test.
    msg = ("connect failed: mongodb+srv://user:pa55@cluster0.example.net/db?x=1 token=abc123&y=2 "
           "ak_live_AbC-9_z at 10.1.2.3:27017 getaddrinfo ENOTFOUND db.internal.example\r\n"
           "ECONNREFUSED 192.168.0.9:3306 key supersecretvalue")
    df = spark.createDataFrame([(msg,), ("   ",)], "m string")
    got = [r[0] for r in df.select(redact_message("m", ["supersecretvalue", "abc"])).collect()]
    text = got[0]
    for leaked in ["pa55", "abc123", "AbC-9_z", "10.1.2.3", "db.internal.example", "192.168.0.9", "supersecretvalue"]:
        assert leaked not in text
    assert "[REDACTED_DB_URI]" in text and "token=[REDACTED]" in text and "[REDACTED_HOST]" in text
    assert "\n" not in text and "  " not in text
    assert got[1] == "알 수 없는 오류"


def test_export_round_trip_keeps_order_nulls_and_privacy(spark, small):
    out = plans.document_export(spark, small, secret=SECRET)
    rows = out.collect()
    assert len(rows) == out.select("id").distinct().count()
    keys = ["id", "listingNumber", "title", "description", "brand", "model", "trim", "modelYear",
            "firstRegistration", "mileageKm", "fuelType", "transmission", "price", "currency", "color",
            "displacementCc", "accidentCount", "ownerChangeCount", "inspectionStatus", "status", "location",
            "dealer", "businessArea", "createdAt", "updatedAt"]
    employees = {r[0].strip() for r in spark.read.parquet(f"{small}/employee_master.parquet").select("EMP_NO").collect()}
    for r in rows:
        doc = json.loads(r.json)
        assert list(doc) == keys and doc["id"] == r.id
        assert list(doc["dealer"]) == ["code", "displayName", "department", "position"]
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", doc["createdAt"])
        assert not any(e and e in r.json for e in employees)


def test_change_events_hash_their_payloads(spark, small):
    events = plans.change_event_build(spark, small, epoch="e1", run_key="run-1", base_seq=100, secret=SECRET)
    rows = sorted(events.collect(), key=lambda r: r.listing_id)
    assert [r.seq for r in rows] == list(range(101, 101 + len(rows)))
    for r in rows[:50]:
        assert r.source_checksum == hashlib.sha256(r.payload_json.encode()).hexdigest()
        joined = "\x00".join(["listing-change", "e1", "run-1", str(r.listing_id)])
        assert r.event_id == hashlib.sha256(joined.encode()).hexdigest()


def _payloads(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "seq bigint, payload_json string")


def test_private_scan_finds_nested_keys(spark):
    # Made-up documents that leak employee data at several depths.
    texts = [
        json.dumps({"id": 1, "dealer": {"code": "DLR-1", "displayName": "김○", "name": "김철수"}}),
        json.dumps({"id": 2, "dealer": {"code": "DLR-2"}, "history": [{"x": 1}, {"managerEmpNo": "E"}]}),
        json.dumps({"id": 3, "dealer": {"code": "DLR-3", "displayName": "x"}, "notes": ["ok", "by EMP-00001234"]}),
        json.dumps({"id": 4, "a": {"b": {"c": {"EmployeeNo": 5}}}, "dealer": {"code": "c", "displayName": "d"}}),
        "null",
        "{truncated",
    ]
    got = {(r.seq, r.kind, r.path) for r in docs.private_field_scan(spark, _payloads(spark, texts)).collect()}
    assert got == {
        (1, "forbidden_key", "dealer.name"),
        (2, "missing_dealer_field", "dealer.displayName"),
        (2, "forbidden_key", "history[1].managerEmpNo"),
        (3, "employee_value", "notes[1]"),
        (4, "forbidden_key", "a.b.c.EmployeeNo"),
    }


def test_private_scan_reads_copies_and_odd_texts(spark):
    # Made-up payloads: copies of one change, texts that are no JSON object, and values of other types.
    leak = '{"emp_no": 1, "dealer": {"code": null, "displayName": "x"}}'
    rows = [(1, leak), (1, leak), (2, None), (3, ""), (4, '[{"emp_no": 1}]'), (5, ' \t\r\n{"emp_no": 1}'), (6, "{}"),
            (7, '{"dealer": ["EMP-00000001", {"name": "x"}]}'), (8, '{"dealer": "EMP-1", "n": 12345678, "b": true, "z": null}'),
            (9, '"EMP-00000001"'), (10, '{"a": [[], {}, [{"x": "EMP-00000002"}]]}')]
    changes = spark.createDataFrame(rows, "seq bigint, payload_json string")
    assert sorted(tuple(r) for r in docs.private_field_scan(spark, changes).collect()) == [
        (1, "forbidden_key", "emp_no"), (1, "missing_dealer_field", "dealer.code"), (5, "forbidden_key", "emp_no"),
        (7, "employee_value", "dealer[0]"), (10, "employee_value", "a[2][0].x")]
    assert docs.private_field_scan(spark, changes.limit(0)).collect() == []


def test_private_scan_stores_only_containers_and_findings(spark, monkeypatch):
    stored = []

    def kept(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        out = checkpointed(df)
        stored.append((sorted(r.path for r in out.select("path").collect()), "Exchange" in plan))
        return out

    monkeypatch.setattr(docs, "checkpointed", kept)
    # A made-up document with one leaked key.
    text = json.dumps({"id": 1, "title": "t", "brand": {"id": 2, "name": "b"}, "tags": ["x"], "emp_no": "E"})
    assert docs.private_field_scan(spark, _payloads(spark, [text])).count() == 1
    assert stored == [(["brand", "emp_no", "tags"], False), ([], False)]


def test_strict_decode_fails_on_bad_payload(spark):
    df = _payloads(spark, ['{"id": 1}', "{bad"])
    lenient = {r.seq: (r.valid, r.listing_id) for r in docs.decode_payloads(df).collect()}
    assert lenient == {1: (True, 1), 2: (False, None)}
    with pytest.raises(Exception):
        docs.decode_payloads(df, strict=True).collect()


def test_parquet_export_holds_the_same_documents(spark, small):
    jsonl = {r.id: r.json for r in plans.document_export(spark, small, secret=SECRET).collect()}
    parquet = {r.id: r.json for r in plans.document_export(spark, small, secret=SECRET, fmt="parquet").collect()}
    assert jsonl == parquet
    with pytest.raises(ValueError):
        plans.document_export(spark, small, secret=SECRET, fmt="xml")


def test_public_documents_hold_the_catalogue_and_pseudonyms(spark, small):
    secret = "made-up-secret-for-this-test-0123456789"
    expected = {r[0]: r[1:] for r in duckdb.sql(f"""
        SELECT l.id, b.slug, m.slug, p.slug, trim(l.dealer_emp_no), trim(l.business_area_id)
        FROM '{small}/listings.parquet' l JOIN '{small}/car_models.parquet' m ON l.model_id = m.id
        JOIN '{small}/brands.parquet' b ON m.brand_id = b.id
        JOIN '{small}/locations.parquet' p ON l.location_id = p.id""").fetchall()}
    masked = {r.emp_no: r.name for r in plans.Tables(spark, small).employees().select(
        "emp_no", mask_name("emp_name").alias("name")).collect()}
    parents = {r.area_id: r.parent_area_id for r in plans.Tables(spark, small).areas().collect()}
    rows = plans.public_documents(spark, small, secret).collect()
    assert len(rows) == len(expected)
    for r in rows:
        brand, model, place, dealer, area = expected[r.id]
        assert (r.brand.slug, r.model.slug, r.location.slug, r.area.id) == (brand, model, place, area)
        assert r.dealer_code == _hmac_code(secret, "dealer", dealer)
        assert r.dealer_name == masked.get(dealer, BLANK_NAME_LABEL)
        assert (r.area.parent.id if r.area.parent else None) == parents.get(area)
