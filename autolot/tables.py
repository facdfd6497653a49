"""Table schemas and readers for a marketplace table folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads use the
declared schema (no inference), so Spark prunes columns and pushes filters into
the scan from the first plan on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MASTER_COLUMNS = {
    "employee_master": ["EMP_NO", "EMP_NM", "DEPT_NM", "POSITION_NM", "HIRE_DT", "ACTIVE_YN"],
    "area_master": ["AREA_ID", "AREA_NM", "PARENT_AREA_ID", "MANAGER_EMP_NO", "REG_DT"],
    "area_parent_lookup": ["AREA_ID", "AREA_NM", "AREA_LEVEL", "REG_DT"],
    "area_join_ready": [
        "AREA_ID", "AREA_NM", "PARENT_AREA_ID", "PARENT_AREA_NM", "MANAGER_EMP_NO",
        "MANAGER_EMP_NM", "MANAGER_DEPT_NM", "MANAGER_POSITION_NM", "REG_DT",
    ],
    "area_deep": ["AREA_ID", "AREA_NM", "PARENT_AREA_ID", "MANAGER_EMP_NO", "REG_DT"],
}

SCHEMAS = {
    "brands": "id int, name string, slug string, country string",
    "car_models": "id int, brand_id int, name string, slug string, body_type string",
    "locations": "id int, province string, city string, slug string",
    "listings": (
        "id bigint, listing_number string, model_id int, location_id int, dealer_emp_no string, "
        "business_area_id string, title string, trim_name string, model_year int, "
        "first_registration date, mileage_km bigint, fuel_type string, transmission string, "
        "price bigint, currency string, color string, displacement_cc int, accident_count int, "
        "owner_change_count int, inspection_status string, status string, description string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "generation_runs": (
        "id bigint, run_key string, requested_count bigint, sequence_start bigint, "
        "sequence_end bigint, status string, primary_count bigint, mirror_count bigint, "
        "error_message string, started_at timestamp, finished_at timestamp"
    ),
    "run_events": (
        "event_id bigint, run_id bigint, status string, primary_count bigint, mirror_count bigint, "
        "error_message string, occurred_at timestamp, finished_at timestamp"
    ),
    "listing_changes": (
        "seq bigint, event_id string, run_id bigint, listing_id bigint, listing_number string, "
        "entity_version bigint, operation string, payload_json string, source_checksum string, "
        "occurred_at timestamp"
    ),
    "crawled_pages": (
        "page_id bigint, crawl_id string, page_no int, url string, content_type string, "
        "http_status int, fetched_at timestamp, body string"
    ),
}
for _name, _cols in MASTER_COLUMNS.items():
    SCHEMAS[_name] = ", ".join(f"{c} string" for c in _cols)


# Column holding a row's storage order (file path, row index) when no dense position is needed.
STORAGE_ORDER = "_storage_order"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_in_file_order(spark: SparkSession, root: str, name: str, position: str = "position") -> DataFrame:
    """Read a table with each row's position in storage order, from 0.

    The position is the Parquet row index within its file plus the number of
    rows in the files before it (files ordered by path).  Only the per-file row
    counts are aggregated and ranked, so the cost stays one extra pass over the
    footers' worth of data however many rows there are.
    """
    raw = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return with_file_position(raw, position)


def read_in_storage_order(spark: SparkSession, root: str, name: str, order: str = STORAGE_ORDER) -> DataFrame:
    """Read a table with ``order`` = (file path, row index within the file): its storage order.

    Comparing these pairs orders rows exactly as ``position`` does, but costs
    nothing beyond the scan, so "first row per key" needs no extra pass.
    """
    raw = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return raw.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.row_index").alias("row")).alias(order))


def with_file_position(raw: DataFrame, position: str = "position") -> DataFrame:
    """Add the storage-order position to a DataFrame read straight from files."""
    base = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: the running total of earlier files gives each file's offset.
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        base.join(offsets, "_file")
        .withColumn(position, F.col("_offset") + F.col("_row"))
        .drop("_file", "_row", "_offset")
    )


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per run id: its current state.

    The runs table is append-only: a load that fails and later resumes adds a
    second row for the same id.  SUCCESS is final, so a SUCCESS row wins;
    otherwise the row that finished (or started) last.  For a table with one
    row per id this changes nothing.
    """
    cols = runs.columns
    rank = F.struct((F.col("status") == "SUCCESS").alias("_final"),
                    F.coalesce("finished_at", "started_at").alias("_at"))
    latest = runs.groupBy("id").agg(F.max_by(F.struct(*[c for c in cols if c != "id"]), rank).alias("_r"))
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "id"]).select(*cols)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Hadoop's file system so any storage works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table of a folder as a stream of its files.

    A table stored as a folder streams its files; a table stored as a single
    file streams from the parent folder filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
