"""CSV text of any size as records of text values: headers checked, ragged records reported.

Every value is kept exactly.  A file is read in parallel although its records may span lines:
a line starts inside a value if the lines before it hold an odd number of quotes.
These are counted for each split of the file, the counts are added up over the splits, and lines
that belong together are joined again.  The same sums number the records.
"""

from __future__ import annotations

import csv
import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed

BOM = "\ufeff"
# A comma and the value after it: in quotes, with doubled quotes inside, or plain.
_VALUE = r'(?s),(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


class HeaderError(ValueError):
    """A CSV header lacks a required column, or is blank or repeated when reading strictly."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, split, place, value): the lines of all files, in the order of place within each split."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of the CSV files at ``path``, BOM removed; all files must have the same."""
    first = _lines(spark, path).where("split = 0").groupBy("file").agg(F.min_by("value", "place").alias("line"))
    headers = [next(csv.reader([r.line.lstrip(BOM).rstrip("\r")]), []) for r in first.select("line").distinct().collect()]
    if any(h != headers[0] for h in headers):
        raise HeaderError(f"the files at {path} have different headers")
    return headers[0] if headers else []


def check_header(header: list[str], required: list[str], strict: bool) -> None:
    missing = [c for c in required if c not in header]
    if missing:
        raise HeaderError(f"missing required headers {missing}")
    problems = []
    if any(h.strip() == "" for h in header):
        problems.append("blank header")
    if len(set(header)) != len(header):
        problems.append("repeated header")
    if problems:
        if strict:
            raise HeaderError("; ".join(problems))
        warnings.warn("; ".join(problems), stacklevel=2)


def _records(lines: DataFrame) -> DataFrame:
    """(file, record_no, value): lines joined into records, which count from 0, the header, in each file."""
    split = Window.partitionBy("file", "split").orderBy("place")
    through = split.rowsBetween(Window.unboundedPreceding, 0)
    blank = F.col("value").isin("", "\r")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes).withColumn("before", F.sum("quotes").over(through) - F.col("quotes"))
    # Records that start up to here in the split, if it starts outside of a value, and if it starts inside of one.
    for name, odd in (("outside", 0), ("inside", 1)):
        counted = counted.withColumn(name, F.sum(((F.col("before") % 2 == odd) & ~blank).cast("long")).over(through))
    counted = checkpointed(counted)

    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = counted.groupBy("file", "split").agg(*[F.sum("quotes").alias("quotes")],
                                                  *[F.max(c).alias(c) for c in ("outside", "inside")])
    splits = splits.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).withColumn(
        "started", F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside")))
    splits = splits.select("file", "split", "odd", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("started"))

    here = F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside"))
    starts = (F.col("before") + F.col("odd")) % 2 == 0
    placed = counted.join(splits, ["file", "split"]).where(~(starts & blank)).select(
        "file", "split", "place", "value", (F.col("started") + here - 1).alias("record_no"),
        (starts & (F.col("quotes") % 2 == 0)).alias("whole"))
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "value")))
    joined = placed.where("not whole").groupBy("file", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    return placed.where("whole").select("file", "record_no", "value").unionByName(joined)


def _values(record: Column) -> tuple[Column, Column]:
    """The values of a record, and whether something stands between a closing quote and the next comma."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_VALUE), F.lit(0))

    def plain(value: Column) -> Column:
        quoted = F.replace(value.substr(F.lit(3), F.char_length(value) - 3), F.lit('""'), F.lit('"'))
        return F.when(value.startswith(',"') & value.endswith('"') & (F.char_length(value) > 2), quoted).otherwise(
            value.substr(F.lit(2), F.char_length(value)))

    return F.transform(found, plain), F.char_length(F.array_join(found, "")) <= F.char_length(record)


def read_csv_records(spark: SparkSession, path: str, required: list[str], strict: bool = False) -> DataFrame:
    """``(file, record_no, fields, ragged)``: each CSV record of the file or folder ``path``, all values as text.

    ``record_no`` counts records from 1 within each file, in file order; blank lines between records do not
    count.  In strict mode a record with too few or too many values fails the job; otherwise it is padded
    with empty values or cut, and flagged.
    """
    header = read_header(spark, path)
    check_header(header, required, strict)
    fields, loose = _values(F.regexp_replace("value", r"\r\z", ""))
    rows = _records(_lines(spark, path)).where("record_no > 0").select(
        "file", "record_no", fields.alias("fields"), loose.alias("_loose"))
    ragged = (F.size("fields") != len(header)) | F.col("_loose")
    if strict:
        ragged = F.when(ragged, F.raise_error(F.lit(f"ragged record in {path}"))).otherwise(F.lit(False))
    padded = F.slice(F.concat("fields", F.array_repeat(F.lit(""), len(header))), 1, len(header))
    return rows.select("file", "record_no", padded.alias("fields"), ragged.alias("ragged"))


def number_over_files(records: DataFrame, out: str = "row_no") -> DataFrame:
    """Add ``out``, which counts records from 1 over all files in the order of their names."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    offsets = records.groupBy("file").agg(F.max("record_no").alias("_n")).select(
        "file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return records.join(offsets, "file").withColumn(out, F.col("record_no") + F.col("_offset")).drop("_offset")
