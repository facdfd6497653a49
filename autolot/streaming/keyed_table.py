"""A table with one row per key that is kept up to date by small batches.

Rows lie in buckets by a hash of their key.  A batch reads and rewrites only the
buckets that its keys fall into, and an index of bucket folders, one row per
bucket, carries all others forward.  The index is written last and publishes
the version, so a batch that was cut off leaves the version before it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .versions import new_attempt, versions

# Rows of a bucket, when a table starts, and buckets that it has at least.
BUCKET_ROWS = 500_000
FEWEST_BUCKETS = 64

_INDEX = "bucket int, buckets int, path string"


class KeyedTable:
    """The table in ``folder``, whose rows have ``key`` and the other columns of ``schema``.

    ``resolve`` takes all rows of some keys, old and new ones, and returns the row that counts for each key.
    The number of buckets follows the first batch, unless it is given, and stays.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str,
                 resolve: Callable[[DataFrame], DataFrame], buckets: int | None = None):
        self.spark, self.folder, self.key, self.schema = spark, folder.rstrip("/"), key, schema
        self.resolve, self.buckets = resolve, buckets

    def _latest(self) -> tuple[int, list]:
        """The newest version and its index rows."""
        known = versions(self.spark, f"{self.folder}/index")
        if not known:
            return -1, []
        last = max(known)
        return last, self.spark.read.schema(_INDEX).parquet(known[last]).collect()

    def version(self) -> int:
        """Number of the newest complete version, -1 before the first one."""
        return max(versions(self.spark, f"{self.folder}/index"), default=-1)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{path}" for path in paths])

    def merge(self, batch: DataFrame, version: int) -> None:
        """Bring ``batch`` into the table as ``version``; an equal or later version already there stays as it is."""
        last, index = self._latest()
        if last >= version:
            return
        batch = checkpointed(batch)  # read three times below
        buckets = index[0].buckets if index else self.buckets or max(
            FEWEST_BUCKETS, math.ceil(batch.count() / BUCKET_ROWS))
        touched = {r[0] for r in batch.select(self._bucket(buckets)).distinct().collect()}
        folders = {r.bucket: r.path for r in index if r.path is not None}
        if touched:
            old = self._read([folders[b] for b in sorted(touched) if b in folders])
            attempt = new_attempt(f"{self.folder}/rows", version)
            self.resolve(batch.unionByName(old)).withColumn("bucket", self._bucket(buckets)) \
                .hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(attempt)
            folders |= {b: f"{attempt[len(self.folder) + 1:]}/bucket={b}" for b in touched}
        rows = [(b, buckets, path) for b, path in sorted(folders.items())] or [(0, buckets, None)]
        self.spark.createDataFrame(rows, _INDEX).coalesce(1).write.mode("errorifexists").parquet(
            new_attempt(f"{self.folder}/index", version))

    def rows(self) -> DataFrame:
        """The current row of every key."""
        return self._read([r.path for r in self._latest()[1] if r.path is not None])
