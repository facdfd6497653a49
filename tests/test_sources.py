"""CSV master text on small files written here (made-up values)."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from autolot.sources import csv_text


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quotes_newlines_bom_and_crlf(spark):
    path = _write('﻿"A","B","C"\r\n"1","x, y","  sp "\r\n"2","line1\nline2",""\r\n"3","say ""hi""","\t"\r\n')
    rows = csv_text.read_csv_records(spark, path, ["A", "B"]).orderBy("record_no").collect()
    assert [r.fields for r in rows] == [["1", "x, y", "  sp "], ["2", "line1\nline2", ""], ["3", 'say "hi"', "\t"]]
    assert [r.record_no for r in rows] == [1, 2, 3]
    assert csv_text.read_header(spark, path) == ["A", "B", "C"]


def test_missing_header_always_fails(spark):
    path = _write('"A","B"\r\n"1","2"\r\n')
    with pytest.raises(csv_text.HeaderError):
        csv_text.read_csv_records(spark, path, ["A", "Z"])


def test_ragged_records(spark):
    path = _write('"A","B","C"\r\n"1","2","3"\r\n"4","5"\r\n"6","7","8","9"\r\n')
    rows = csv_text.read_csv_records(spark, path, ["A"]).orderBy("record_no").collect()
    assert [(r.fields, r.ragged) for r in rows] == [(["1", "2", "3"], False), (["4", "5", ""], True),
                                                     (["6", "7", "8"], True)]
    with pytest.raises(Exception):
        csv_text.read_csv_records(spark, path, ["A"], strict=True).collect()


def test_repeated_header_fails_only_when_strict(spark):
    path = _write('"A","A",""\r\n"1","2","3"\r\n')
    with pytest.warns(UserWarning):
        assert csv_text.read_csv_records(spark, path, ["A"]).count() == 1
    with pytest.raises(csv_text.HeaderError):
        csv_text.read_csv_records(spark, path, ["A"], strict=True)


def test_records_over_many_splits_match_the_standard_parser(spark):
    rnd = random.Random(2)
    pieces = ["", "a", ",", '"', "\n", "\r\n", " ", "é", "\ufeff", "x" * 30]
    folder, expected = tempfile.mkdtemp(prefix="csv-many-"), {}
    for name in ("a.csv", "b.csv"):
        rows = [["".join(rnd.choices(pieces, k=rnd.randrange(5))) for _ in range(3)] for _ in range(400)]
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            writer = csv.writer(f, quoting=rnd.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
            writer.writerow(["A", "B", "C"])
            writer.writerows(rows)
            f.write("\r\n")  # a blank line is no record
        expected[name] = rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        records = csv_text.read_csv_records(spark, folder, ["A"], strict=True)
        found = sorted((r.row_no, r.file[-5:], r.fields) for r in csv_text.number_over_files(records).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(i + 1, name, row) for i, (name, row) in enumerate((n, r) for n in expected for r in expected[n])]


def test_every_file_needs_the_same_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-headers-")
    for name, header in (("a.csv", "A,B"), ("b.csv", "B,A")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(f"{header}\n1,2\n")
    with pytest.raises(csv_text.HeaderError):
        csv_text.read_csv_records(spark, folder, ["A"])
