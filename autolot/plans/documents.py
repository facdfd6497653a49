"""Entry points of the privacy and publishing jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import DEALER_DOMAIN, Pseudonymizer, redact_message
from ..functions.times import iso_millis, parse_utc_text
from ..functions.text import trim_all
from ..operators import documents as docs
from ..session import fresh_dir
from .context import Tables, pseudonym_secret

# Labels and defaults of the change events built by ``change_event_build``.
DEFAULT_EPOCH = "epoch-0001"
DEFAULT_RUN_KEY = "manual:document-export"


def _documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    p = Pseudonymizer(spark, pseudonym_secret(spark, secret))
    return docs.document_struct(t.listings, t.models, t.brands, t.locations, t.employees(), t.areas(), p)


def pseudonymize(spark: SparkSession, root: str, secret: str | None = None, domain: str = DEALER_DOMAIN) -> DataFrame:
    """Each distinct dealer number of the listings with its keyed pseudonym."""
    p = Pseudonymizer(spark, pseudonym_secret(spark, secret), domain)
    dealers = Tables(spark, root).listings.select("dealer_emp_no").distinct()
    return dealers.select("dealer_emp_no", p.code(F.col("dealer_emp_no")).alias("dealer_code"))


def redact_logs(spark: SparkSession, root: str, secrets: list[str] | None = None,
                key_prefix: str | None = None) -> DataFrame:
    """Run error messages of both run tables with secrets, URIs, keys, endpoints and hosts removed."""
    t = Tables(spark, root)
    kwargs = {} if key_prefix is None else {"key_prefix": key_prefix}
    parts = [
        t.runs.filter(F.col("error_message").isNotNull()).select(
            F.lit("generation_runs").alias("source"), F.col("id"), redact_message("error_message", secrets, **kwargs).alias("redacted")),
        t.run_events.filter(F.col("error_message").isNotNull()).select(
            F.lit("run_events").alias("source"), F.col("event_id").alias("id"),
            redact_message("error_message", secrets, **kwargs).alias("redacted")),
    ]
    return reduce(DataFrame.unionByName, parts)


TIME_SOURCES = ["area_master", "area_parent_lookup", "area_join_ready"]


def normalize_timestamps(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every REG_DT of the three area files as ISO UTC text with milliseconds, or unchanged when unparsable."""
    t = Tables(spark, root)
    parts = []
    for name in TIME_SOURCES:
        raw = t.ordered(name)
        ts = parse_utc_text(trim_all("REG_DT"))
        ok = F.col("REG_DT").isNull() | ts.isNotNull()
        if strict:
            ok = F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"unparsable time in {name}: "), F.col("REG_DT"))))
        parts.append(raw.select(
            F.lit(name).alias("source"), "position", F.col("REG_DT").alias("original"),
            F.coalesce(iso_millis(ts), F.col("REG_DT")).alias("normalized"), ok.alias("ok"),
        ))
    return reduce(DataFrame.unionByName, parts)


def public_documents(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Nested public documents: catalogue structs, dealer pseudonym and masked name, area with parent."""
    t = Tables(spark, root)
    p = Pseudonymizer(spark, pseudonym_secret(spark, secret))
    return docs.public_documents(t.listings, t.models, t.brands, t.locations, t.employees(), t.areas(), p)


def document_export(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None,
                    fmt: str = "jsonl") -> DataFrame:
    """Write every joinable listing's public document; return what was written as ``(id, json)``.

    ``fmt`` is ``jsonl`` (JSON Lines text, nulls written) or ``parquet`` (the
    nested documents as columns).  The folder is ``out`` or a new one under the
    shared folder; the result is read back from it, so it shows what is on
    storage.
    """
    path = out or fresh_dir(spark, "document-export")
    structs = _documents(spark, root, secret)
    if fmt == "jsonl":
        docs.write_json_lines(docs.document_json(structs), path)
        return docs.read_json_lines(spark, path)
    if fmt == "parquet":
        structs.write.mode("errorifexists").parquet(path)
        return docs.document_json(spark.read.parquet(path))
    raise ValueError(f"unknown document format {fmt!r}; expected 'jsonl' or 'parquet'")


def change_event_build(spark: SparkSession, root: str, epoch: str = DEFAULT_EPOCH, run_key: str = DEFAULT_RUN_KEY,
                       domain: str = docs.EVENT_DOMAIN, base_seq: int = 0, secret: str | None = None) -> DataFrame:
    """One UPSERT change event per joinable listing: payload, checksum, event id and seq."""
    return docs.change_events(docs.document_json(_documents(spark, root, secret)), epoch, run_key, base_seq, domain)


def payload_decode(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed fields of every change payload, one row per change-log row with its copy number."""
    from pyspark.sql import Window

    changes = Tables(spark, root).changes
    numbered = changes.withColumn(
        "copy", (F.row_number().over(Window.partitionBy("seq").orderBy("event_id")) - 1).cast("int")
    )
    return docs.decode_payloads(numbered, strict, keys=("seq", "copy"))


def private_field_scan(spark: SparkSession, root: str) -> DataFrame:
    """Private keys, employee-like values and missing dealer fields in change payloads."""
    return docs.private_field_scan(spark, Tables(spark, root).changes)


# ---------------------------------------------------------------------------
# Result statements (DuckDB) for the jobs above with their default parameters.

_JS_SPACE = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_NON_SPACE = "[^" + _JS_SPACE[1:]


def _redact_sql(col: str) -> str:
    e = col
    steps = [
        ("(?i)(?:mongodb(?:\\+srv)?|mysql)://" + _NON_SPACE + "+", "[REDACTED_DB_URI]"),
        ("ak_live_[A-Za-z0-9_-]+", "[REDACTED_API_KEY]"),
        ("(?i)((?:password|passwd|pwd|token|secret)=)[^&" + _JS_SPACE[1:-1] + "]+", "\\1[REDACTED]"),
        ("\\b(?:[0-9]{1,3}\\.){3}[0-9]{1,3}(?::[0-9]+)?\\b", "[REDACTED_ENDPOINT]"),
        ("(?i)(getaddrinfo" + _JS_SPACE + "+" + _NON_SPACE + "+" + _JS_SPACE + "+)[A-Za-z0-9.-]+", "\\1[REDACTED_HOST]"),
        ("(?i)((?:ECONNREFUSED|ECONNRESET|ETIMEDOUT)" + _JS_SPACE + "+)[A-Za-z0-9.-]+(?::[0-9]+)?", "\\1[REDACTED_ENDPOINT]"),
        ("[\\r\\n\\x00]+", " "),
        (_JS_SPACE + "+", " "),
        ("^" + _JS_SPACE + "+|" + _JS_SPACE + "+$", ""),
    ]
    for pattern, repl in steps:
        e = f"regexp_replace({e}, '{pattern}', '{repl}', 'g')"
    return f"substr(CASE WHEN {e} = '' THEN '알 수 없는 오류' ELSE {e} END, 1, 500)"


REDACTED_ERRORS_SQL = f"""
SELECT 'generation_runs' AS source, id, {_redact_sql('error_message')} AS redacted
FROM generation_runs WHERE error_message IS NOT NULL
UNION ALL
SELECT 'run_events' AS source, event_id AS id, {_redact_sql('error_message')} AS redacted
FROM run_events WHERE error_message IS NOT NULL
"""


def _normalized_sql(table: str) -> str:
    from . import sqlparts

    ts = sqlparts.utc_text_ts(sqlparts.trim("REG_DT"))
    return f"""
SELECT '{table}' AS source, pos AS position, REG_DT AS original,
       coalesce(strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), REG_DT) AS normalized,
       REG_DT IS NULL OR ({ts}) IS NOT NULL AS ok
FROM (SELECT row_number() OVER () - 1 AS pos, REG_DT FROM {table})"""


NORMALIZED_REGISTRATION_TIMES_SQL = "\nUNION ALL".join(_normalized_sql(t) for t in TIME_SOURCES)

DECODED_PAYLOADS_SQL = """
WITH c AS (SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY event_id) - 1)::INTEGER AS copy, payload_json,
                  coalesce(json_valid(payload_json) AND json_type(payload_json) = 'OBJECT', false) AS obj,
                  coalesce(json_valid(payload_json) AND json_type(payload_json) = 'NULL', false) AS json_null
           FROM listing_changes)
SELECT seq, copy, obj OR json_null AS valid,
       CASE WHEN obj THEN TRY_CAST(json_extract(payload_json, '$.id') AS BIGINT) END AS listing_id,
       CASE WHEN obj THEN json_extract_string(payload_json, '$.title') END AS title,
       CASE WHEN obj THEN TRY_CAST(json_extract(payload_json, '$.price') AS BIGINT) END AS price,
       CASE WHEN obj THEN json_extract_string(payload_json, '$.brand.slug') END AS brand_slug,
       CASE WHEN obj THEN json_extract_string(payload_json, '$.businessArea.parent.id') END AS parent_area_id,
       CASE WHEN obj THEN json_extract_string(payload_json, '$.updatedAt') END AS updated_at
FROM c
"""
