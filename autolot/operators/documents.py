"""Public listing documents, their JSON text, change events, decoding and privacy scans.

A public document nests a listing with its catalogue rows, a pseudonymous
dealer and its business area.  It never carries an employee number or a raw
employee name: the dealer appears as a keyed code and a masked name.

The catalogue joins are to small fixed dimensions (broadcast by size); the
dealer and area joins are to master tables keyed by trimmed text, which grow
with the organisation but stay far smaller than the listings, so Spark picks
broadcast or sort-merge by their measured size.

JSON text is produced by ``to_json`` with null fields kept, so field order and
nulls are exactly those of the struct; the SHA-256 checksum covers that text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import Pseudonymizer
from ..functions.text import BLANK_NAME_LABEL, mask_name, trim_all
from ..functions.times import iso_millis
from .ranking import global_rank
from ..session import checkpointed

JSON_OPTIONS = {"ignoreNullFields": "false"}
EVENT_DOMAIN = "listing-change"
UPSERT = "UPSERT"


def _catalogue_structs(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame) -> DataFrame:
    m = models.select(
        F.col("id").alias("model_id"), F.col("brand_id").alias("_brand_id"),
        F.struct("id", "name", "slug", "body_type").alias("_model"),
    )
    b = brands.select(F.col("id").alias("_brand_id"), F.struct("id", "name", "slug", "country").alias("_brand"))
    loc = locations.select(F.col("id").alias("location_id"), F.struct("id", "province", "city", "slug").alias("_location"))
    return listings.join(m.join(b, "_brand_id"), "model_id").join(loc, "location_id")


def _dealer_and_area(df: DataFrame, employees: DataFrame, areas: DataFrame, pseudonyms: Pseudonymizer) -> DataFrame:
    dealers = employees.select(
        F.col("emp_no").alias("_dealer_key"), F.col("emp_name").alias("_dealer_name"),
        F.col("dept_name").alias("_dealer_dept"), F.col("position_name").alias("_dealer_position"),
        F.lit(True).alias("_dealer_known"),
    )
    area_rows = areas.select(
        F.col("area_id").alias("_area_key"), F.col("area_name").alias("_area_name"),
        F.col("parent_area_id").alias("_parent_id"), F.col("parent_area_name").alias("_parent_name"),
    )
    keyed = df.withColumn("_dealer_key", trim_all("dealer_emp_no")).withColumn("_area_key", trim_all("business_area_id"))
    return (
        keyed.join(dealers, "_dealer_key", "left")
        .join(area_rows, "_area_key", "left")
        .withColumn("_dealer_code", pseudonyms.code(F.col("_dealer_key")))
        .withColumn(
            "_dealer_display",
            F.when(F.col("_dealer_known"), mask_name("_dealer_name")).otherwise(F.lit(BLANK_NAME_LABEL)),
        )
        .withColumn(
            "_parent",
            F.when(F.col("_parent_id").isNotNull(),
                   F.struct(F.col("_parent_id").alias("id"), F.col("_parent_name").alias("name"))),
        )
    )


def public_documents(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                     employees: DataFrame, areas: DataFrame, pseudonyms: Pseudonymizer) -> DataFrame:
    """One nested row per listing that joins its model, brand and location."""
    wide = _dealer_and_area(_catalogue_structs(listings, models, brands, locations), employees, areas, pseudonyms)
    return wide.select(
        "id",
        F.col("_brand").alias("brand"),
        F.col("_model").alias("model"),
        F.col("_location").alias("location"),
        F.col("_dealer_code").alias("dealer_code"),
        F.col("_dealer_display").alias("dealer_name"),
        F.struct(F.col("_area_key").alias("id"), F.col("_area_name").alias("name"),
                 F.col("_parent").alias("parent")).alias("area"),
    )


def document_struct(listings: DataFrame, models: DataFrame, brands: DataFrame, locations: DataFrame,
                    employees: DataFrame, areas: DataFrame, pseudonyms: Pseudonymizer) -> DataFrame:
    """``(id, doc)``: the public listing document as a struct with fields in publishing order."""
    wide = _dealer_and_area(_catalogue_structs(listings, models, brands, locations), employees, areas, pseudonyms)
    doc = F.struct(
        F.col("id").alias("id"),
        F.col("listing_number").alias("listingNumber"),
        F.col("title").alias("title"),
        F.col("description").alias("description"),
        F.struct(F.col("_brand.id").alias("id"), F.col("_brand.name").alias("name"),
                 F.col("_brand.slug").alias("slug"), F.col("_brand.country").alias("country")).alias("brand"),
        F.struct(F.col("_model.id").alias("id"), F.col("_model.name").alias("name"),
                 F.col("_model.slug").alias("slug"), F.col("_model.body_type").alias("bodyType")).alias("model"),
        F.col("trim_name").alias("trim"),
        F.col("model_year").alias("modelYear"),
        F.date_format("first_registration", "yyyy-MM-dd").alias("firstRegistration"),
        F.col("mileage_km").alias("mileageKm"),
        F.col("fuel_type").alias("fuelType"),
        F.col("transmission").alias("transmission"),
        F.col("price").alias("price"),
        F.col("currency").alias("currency"),
        F.col("color").alias("color"),
        F.col("displacement_cc").alias("displacementCc"),
        F.col("accident_count").alias("accidentCount"),
        F.col("owner_change_count").alias("ownerChangeCount"),
        F.col("inspection_status").alias("inspectionStatus"),
        F.col("status").alias("status"),
        F.struct(F.col("_location.id").alias("id"), F.col("_location.province").alias("province"),
                 F.col("_location.city").alias("city"), F.col("_location.slug").alias("slug")).alias("location"),
        F.struct(F.col("_dealer_code").alias("code"), F.col("_dealer_display").alias("displayName"),
                 F.col("_dealer_dept").alias("department"), F.col("_dealer_position").alias("position")).alias("dealer"),
        F.struct(F.col("_area_key").alias("id"), F.col("_area_name").alias("name"),
                 F.col("_parent").alias("parent")).alias("businessArea"),
        iso_millis("created_at").alias("createdAt"),
        iso_millis("updated_at").alias("updatedAt"),
    )
    return wide.select("id", doc.alias("doc"))


def document_json(docs: DataFrame) -> DataFrame:
    """``(id, json)``: the document's JSON text with nulls written as null."""
    return docs.select("id", F.to_json("doc", JSON_OPTIONS).alias("json"))


def change_events(docs_json: DataFrame, epoch: str, run_key: str | Column, base_seq: int = 0,
                  domain: str = EVENT_DOMAIN, order: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One first-version UPSERT event per document.

    ``seq`` is ``base_seq`` plus the listing id's 1-based rank, computed with a
    range-partitioned global rank (no single-task window).  The event id hashes
    domain, epoch, run key and listing id joined by NUL, so a replay of the
    same run produces the same ids.  Documents of several runs name their run key
    by a column, a unique ``order`` to number them in, and columns to ``keep``.
    """
    ranked = global_rank(docs_json, order, "_rank")
    nul = "\u0000"
    return ranked.select(
        (F.lit(base_seq) + F.col("_rank")).cast("bigint").alias("seq"),
        F.sha2(F.concat_ws(nul, F.lit(domain), F.lit(epoch), F.lit(run_key), F.col("id").cast("string")), 256)
        .alias("event_id"),
        F.col("id").alias("listing_id"),
        F.lit(UPSERT).alias("operation"),
        F.lit(1).cast("bigint").alias("entity_version"),
        F.col("json").alias("payload_json"),
        F.sha2(F.col("json"), 256).alias("source_checksum"),
        *keep,
    )


def write_json_lines(docs_json: DataFrame, path: str) -> None:
    """Write the JSON texts as one JSON Lines folder (one file per task, committed atomically)."""
    docs_json.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(id, json)`` read back from a JSON Lines folder written by ``write_json_lines``."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def decode_payloads(changes: DataFrame, strict: bool = False, keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed fields of each payload; invalid text gives nulls, or fails the job when strict.

    ``valid`` is true for a JSON object and for the JSON ``null`` of a delete.
    Parsing uses the variant type, which reads any JSON without a schema; the
    fields are then extracted with ``try_variant_get``.
    """
    v = F.try_parse_json("payload_json")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    is_null = F.coalesce(F.is_variant_null(v), F.lit(False))
    parsed = changes.select(*keys, "payload_json", v.alias("_v"), is_object.alias("_obj"), is_null.alias("_null"))
    valid = F.col("_obj") | F.col("_null")
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid payload at seq "), F.col("seq").cast("string")))
        )
    doc = F.when(F.col("_obj"), F.col("_v"))

    def field(path: str, dtype: str) -> Column:
        return F.try_variant_get(doc, path, dtype)

    return parsed.select(
        *keys,
        valid.alias("valid"),
        field("$.id", "bigint").alias("listing_id"),
        field("$.title", "string").alias("title"),
        field("$.price", "bigint").alias("price"),
        field("$.brand.slug", "string").alias("brand_slug"),
        field("$.businessArea.parent.id", "string").alias("parent_area_id"),
        field("$.updatedAt", "string").alias("updated_at"),
    )


# Keys that must never appear in a published document, compared case-insensitively.
FORBIDDEN_KEYS = ["employeeno", "emp_no", "dealerempno", "managerempno", "employeename"]
EMPLOYEE_VALUE = r"EMP-[0-9]{8}"
DEALER_REQUIRED = ["code", "displayName"]


def _explode_level(spark: SparkSession, frontier: DataFrame) -> DataFrame:
    """Children of the object and array nodes of ``frontier`` as new nodes."""
    return spark.sql(
        """
        SELECT f.seq,
               CASE WHEN e.key IS NOT NULL THEN CASE WHEN f.path = '' THEN e.key ELSE f.path || '.' || e.key END
                    ELSE f.path || '[' || e.pos || ']' END AS path,
               e.key AS key, f.key AS parent_key, e.value AS v
        FROM {frontier} f, LATERAL variant_explode(f.v) e
        """,
        frontier=frontier,
    )


def private_field_scan(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Findings ``(seq, kind, path)`` of private data in published payloads.

    The documents are walked level by level: every round explodes the object
    and array nodes of the current level (``variant_explode``) and checks the new
    nodes.  Only containers and nodes with a finding are stored, in the shared folder,
    so lineage stays short.  Every round strips one level, so the loop ends with the
    deepest document.  Copies of a change are equal, so they are scanned where they
    lie, and only the findings are made distinct.
    """
    # Of the texts that parse, those that begin with a brace are objects.
    docs = changes.where(F.col("payload_json").rlike(r"^\s*\{")).select("seq", F.try_parse_json("payload_json").alias("v"))
    frontier = docs.select("seq", F.lit("").alias("path"), F.lit(None).cast("string").alias("key"), "v")

    key, kind = F.lower("key"), F.schema_of_variant("v")
    container = kind.rlike("^(OBJECT|ARRAY)")
    forbidden = key.isin(FORBIDDEN_KEYS) | ((key == "name") & (F.lower("parent_key") == "dealer"))
    # Of the values without children, only strings can match.
    employee = F.try_variant_get("v", "$", "string").rlike(EMPLOYEE_VALUE)
    dealer = (F.col("key") == "dealer") & kind.startswith("OBJECT")

    def finding(found: Column, name: str, path: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("kind"), path.alias("path")))

    path = F.col("path")
    found = F.array_compact(F.array(
        finding(forbidden, "forbidden_key", path), finding(~container & employee, "employee_value", path),
        *[finding(dealer & F.try_variant_get("v", f"$.{name}", "string").isNull(), "missing_dealer_field",
                  F.concat(path, F.lit(f".{name}"))) for name in DEALER_REQUIRED]))

    findings = [docs.limit(0).select("seq", F.lit("").alias("kind"), F.lit("").alias("path"))]
    while True:
        nodes = checkpointed(_explode_level(spark, frontier).where(container | forbidden | employee)
                             .select("seq", "path", "key", "v", found.alias("found")))
        if nodes.isEmpty():
            return reduce(DataFrame.unionByName, findings).distinct()
        findings.append(nodes.select("seq", F.explode("found").alias("_f")).select("seq", "_f.kind", "_f.path"))
        frontier = nodes.drop("found")
