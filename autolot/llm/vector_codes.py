"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

The codebooks are learned by Lloyd's rounds over all vectors in exact integer
arithmetic.  Most entries soon stop moving, and a part whose own entry stayed
where it was knows its distance to it: it need only be compared with the
entries that moved.  Only parts whose entry moved are compared with the whole
codebook.

A round reads and writes every vector once, beside its assignments and their
distances.  Each task also writes the sums that the next codebooks are made of,
and only their totals, as many as the codebooks have components, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import in_parts, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# A component x becomes the integer floor(SCALE * x).
SCALE = 4096
# Integer components beyond this size are refused: distances and sums might not fit in 64 bits.
LARGEST = 1 << 26

# Rows compared at a time.
BATCH_ROWS = 4_096


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray, codes: np.ndarray | None = None,
                    distances: np.ndarray | None = None, moved: np.ndarray | None = None,
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry, the lowest of equals, for every part of every vector.

    ``vectors`` has the shape (vectors, parts, width) and ``codebooks`` (parts, entries, width).  With the
    ``codes`` and ``distances`` of the codebooks before, and ``moved`` (parts, entries), only what can have
    changed is compared.
    """
    if codes is None:
        codes, distances = np.zeros(vectors.shape[:2], np.uint8), np.zeros(vectors.shape[:2], np.int64)
        moved = np.ones(codebooks.shape[:2], bool)
    else:
        codes, distances = codes.copy(), distances.copy()
    for part, entries in enumerate(codebooks):
        active = np.flatnonzero(moved[part])
        if not len(active):
            continue
        code, distance = codes[:, part], distances[:, part]
        adrift = moved[part][code]
        for rows, candidates in ((np.flatnonzero(adrift), range(len(entries))), (np.flatnonzero(~adrift), active)):
            if not len(rows):
                continue
            values = vectors[rows, part]
            if len(candidates) == len(entries):
                best, at = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), len(entries))
            else:
                best, at = distance[rows], code[rows].astype(np.int64)
            for entry in candidates:
                gap = values - entries[entry]
                d = np.einsum("ij,ij->i", gap, gap)
                better = (d < best) | ((d == best) & (entry < at))
                best[better], at[better] = d[better], entry
            distance[rows], code[rows] = best, at
    return codes, distances


def _sums(vectors: np.ndarray, codes: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Componentwise sums (parts, entries, width) and counts (parts, entries) of the parts by their entry."""
    _, parts, width = vectors.shape
    sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
    for part in range(parts):
        for entry in np.unique(codes[:, part]):
            members = vectors[codes[:, part] == entry, part]
            sums[part, entry], counts[part, entry] = members.sum(axis=0), len(members)
    return sums, counts


class _Round:
    """Assigns parts to a codebook in batches of rows; each task ends with one more row that holds its sums."""

    def __init__(self, codebooks: np.ndarray, moved: np.ndarray | None):
        self.codebooks, self.moved = codebooks, moved

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = self.codebooks.shape
        sums, counts = np.zeros(self.codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        fields = None
        for batch in in_parts(batches, BATCH_ROWS):
            fields = batch.schema.field("row")
            n = len(batch)

            def numbers(column: str, dtype: type, *shape: int) -> np.ndarray:
                return np.frombuffer(b"".join(batch[column].to_pylist()), dtype).reshape(n, *shape)

            vectors = numbers("vector", np.int32, parts, width).astype(np.int64)
            if self.moved is None:
                codes, distances = nearest_entries(vectors, self.codebooks)
            else:
                codes, distances = nearest_entries(
                    vectors, self.codebooks, numbers("codes", np.uint8, parts), numbers("distances", np.int64, parts),
                    self.moved)
            more_sums, more_counts = _sums(vectors, codes, entries)
            sums += more_sums
            counts += more_counts
            yield self._batch(fields, row=batch["row"], vector=batch["vector"], codes=[c.tobytes() for c in codes],
                              distances=[d.tobytes() for d in distances], error=distances.sum(axis=1))
        if fields is not None:
            yield self._batch(fields, sums=[np.concatenate([sums.ravel(), counts.ravel()])])

    @staticmethod
    def _batch(row: pa.Field, /, **columns) -> pa.RecordBatch:
        schema = pa.schema([row, ("vector", pa.binary()), ("codes", pa.binary()), ("distances", pa.binary()),
                            ("error", pa.int64()), ("sums", pa.list_(pa.int64()))])
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if isinstance(columns.get(f.name), pa.Array)
             else pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
            schema=schema)


def _to_integers(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, BATCH_ROWS):
        if set(batch["vector"].value_lengths().to_pylist()) != {length}:
            raise ValueError(f"all vectors must have {length} components, as the first one has")
        values = np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if np.abs(values).max(initial=0) > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} are too large to be compared exactly")
        vectors = values.astype(np.int32).reshape(len(batch), length)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array([v.tobytes() for v in vectors], pa.binary())],
                                         ["row", "vector"])


def _next_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of the mean of its parts; entries without parts stay."""
    totals = state.where("sums is not null").select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x"))
    flat = np.array([total for _, total in sorted(totals.collect())], np.int64)
    sums, counts = flat[:codebooks.size].reshape(codebooks.shape), flat[codebooks.size:].reshape(codebooks.shape[:2])
    return np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)


@dataclass
class VectorCodes:
    """``codebooks`` (parts, entries, width); ``rows`` with code, two hex digits for each part, and error.

    ``error`` is the sum of the squared distances between the parts and their entries.
    """

    codebooks: np.ndarray
    rows: DataFrame


def learn_codes(rows: DataFrame, vector: str, order: str, parts: int = PARTS, entries: int = ENTRIES,
                rounds: int = ROUNDS) -> VectorCodes:
    """Learn codebooks from all vectors and encode each of them.

    The codebooks start as the parts of the first vectors in ascending ``order``, null last, or of all if
    there are fewer than ``entries``.  Rows whose vector is null or has null or non-finite components are
    left out.  All vectors must have the same number of components, a multiple of ``parts``.  Other columns
    pass through; columns named code or error are replaced.  An empty table gives empty codebooks and no rows.
    """
    kept = F.struct(*[c for c in rows.columns if c not in (vector, "code", "error")])
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & finite)
    start = [r[0] for r in usable.orderBy(F.col(order).asc_nulls_last(), vector).limit(entries).select(vector).collect()]
    if not start:
        empty = usable.select(kept.alias("row"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(np.zeros((parts, 0, 0), np.int64), empty.select("row.*", "code", "error"))
    length = len(start[0])
    if length % parts or any(len(v) != length for v in start):
        raise ValueError(f"vectors must have equal numbers of components, a multiple of {parts}")
    codebooks = np.floor(np.array(start, np.float64) * SCALE).astype(np.int64).reshape(
        len(start), parts, length // parts).transpose(1, 0, 2)

    source = usable.select(kept.alias("row"), F.col(vector).alias("vector"))
    row = source.schema["row"].dataType.simpleString()
    state = source.mapInArrow(lambda batches: _to_integers(batches, length), f"row {row}, vector binary")
    schema = f"row {row}, vector binary, codes binary, distances binary, error bigint, sums array<bigint>"
    moved = None
    for done in range(rounds + 1):
        state = stored(state.mapInArrow(_Round(codebooks, moved), schema))
        following = _next_codebooks(state, codebooks) if done < rounds else codebooks
        moved = (following != codebooks).any(axis=2)
        codebooks, state = following, state.where("vector is not null")
        if not moved.any():
            break
    return VectorCodes(codebooks, state.select("row.*", F.lower(F.hex("codes")).alias("code"), "error"))
