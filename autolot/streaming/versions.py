"""Versioned output of streams: nothing is overwritten, and readers see complete versions only.

Each attempt at a version writes its own ``v=<n>/a=<stamp>`` folder, and the earliest complete
attempt counts, so a micro-batch that is replayed after a crash adds a folder and changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def _subdirs(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def new_attempt(folder: str, version: int) -> str:
    """A fresh folder for one attempt at writing ``version``; stamps sort by start time."""
    return f"{folder}/v={version}/a={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, folder: str, parts: tuple[str, ...] = ("",)) -> dict[int, str]:
    """Each version under ``folder`` mapped to its earliest attempt whose parts are all committed."""
    out: dict[int, str] = {}
    for vname in _subdirs(spark, folder, "v="):
        vdir = f"{folder}/{vname}"
        for aname in _subdirs(spark, vdir, "a="):
            attempt = f"{vdir}/{aname}"
            if all(is_committed(spark, f"{attempt}/{part}" if part else attempt) for part in parts):
                out[int(vname[2:])] = attempt
                break
    return dict(sorted(out.items()))
