"""Intermediate tables of iterative jobs, and batches of rows that fit in a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

from pyspark.sql import DataFrame

from ..session import fresh_dir

# Texts that a Python worker holds results for at a time.
PART_ROWS = 256

Batch = TypeVar("Batch")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read again.

    Cuts the lineage as a checkpoint does.  The next round is also planned by the table's
    true size, where estimates carried through many joins would grow beyond all bounds.
    """
    path = fresh_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[Batch], rows: int = PART_ROWS) -> Iterator[Batch]:
    """Arrow arrays or pandas objects cut into ones of at most ``rows`` rows, so results never pile up for a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start:start + rows]
