"""Near-duplicate texts: a similarity join on word shingles, and the groups it links.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.  The steps:

1. One pass over the texts gives each its shingle-set key and MinHash
   signature.  Texts with the same set collapse to one.
2. Texts that agree in a whole band of the signature meet in a bucket.  There
   MinHash values are compared a few at a time, and a pair is dropped as soon
   as the posterior probability that it reaches the threshold is below a
   tolerance.
3. What survives forms small clusters.  Within each, shingle sets are
   intersected exactly.

A bucket or cluster of any size is cut into blocks, and each pair of blocks is
one unit of work, so no task holds a whole group.  Units return a count per
text and the edges of a spanning forest, never all pairs.  A pair at the
threshold meets in no band with probability (1 - 0.8^4)^20, about 3 in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import connected_components
from .storage import in_parts
from .words import WordCodes, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 20, 4
HASHES = BANDS * BAND_ROWS
# MinHash values compared before each decision, and the posterior probability under which a pair is dropped.
STEP = 8
TOLERANCE = 1e-5
# Texts in a block, and rows that one Python call handles.
BLOCK = 256
ROWS_PER_CALL = {"signatures": 4_000, "texts": 500}

_MIX = np.random.default_rng(20240229).integers(1, 2**63, (2, HASHES, 1), dtype=np.uint64) | np.uint64(1)
_CODES = WordCodes()


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit codes of the word sequences of a text; a shorter text is one sequence."""
    words = words_of(text)
    codes = np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))
    n = max(min(len(codes), 1), len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for j in range(min(width, len(codes))):
        out = (out ^ codes[j:j + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One 32-bit minimum per hash function."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 1024):
        mixed = (shingles[None, start:start + 1024] * _MIX[0] + _MIX[1]) >> np.uint64(32)
        np.minimum(low, mixed.min(axis=1).astype(np.uint32), out=low)
    return low


def matches_needed(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair goes on.

    With a uniform prior, m matches in n values leave a Beta(m + 1, n - m + 1)
    posterior, whose tail above the threshold is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if tail(m, n) >= tolerance or m == n)
            for n in range(STEP, HASHES + 1, STEP)}


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items with links a[i]-b[i], the smallest item that each is connected to."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        split = root[a] != root[b]
        a, b = a[split], b[split]
    return root


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in in_parts(batches):
        keys, signatures = [], []
        for text in texts:
            found = shingle_set(text.as_py() or b"")
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(minhash(found).tobytes() if len(found) else None)
        yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                                         names=["set_key", "signature"])


def _likely_links(table: pa.Table) -> pa.Table:
    """Edges that connect the texts of each unit which may be similar, by their signatures."""
    unit = pd.factorize(pd.Series(table["unit"].to_numpy()))[0]
    order = np.argsort(unit, kind="stable")
    unit = unit[order]
    keys = np.array(table["set_key"].to_pylist(), dtype=object)[order]
    values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)[order]
    needed = matches_needed()
    left, right = [], []
    for apart in range(1, len(unit)):
        a = np.flatnonzero(unit[apart:] == unit[:-apart])
        if not len(a):
            break
        matches = np.zeros(len(a), np.int64)
        for start in range(0, HASHES, STEP):
            part = slice(start, start + STEP)
            matches += (values[a, part] == values[a + apart, part]).sum(axis=1)
            go_on = matches >= needed[start + STEP]
            a, matches = a[go_on], matches[go_on]
        left.append(a)
        right.append(a + apart)
    root = roots(len(unit), np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int))
    moved = np.flatnonzero(root != np.arange(len(unit)))
    return pa.table({"a": pa.array(keys[moved], pa.binary()), "b": pa.array(keys[root[moved]], pa.binary())})


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    return common


def _exact_links(table: pa.Table) -> pa.Table:
    """Per text of each unit: how many others it is linked to there, and an edge towards the others."""
    out: dict[str, list] = {"a": [], "b": [], "n_links": []}
    for _, rows in table.to_pandas().groupby("unit", sort=False):
        keys, home = rows["set_key"].tolist(), rows["home"].to_numpy()
        sets = [shingle_set(text or b"") for text in rows["text"]]
        sizes = np.array([len(s) for s in sets], float)
        common = common_counts(sets)
        union = sizes[:, None] + sizes[None, :] - common
        linked = common >= THRESHOLD * union - 1e-9
        np.fill_diagonal(linked, False)
        if rows["two_blocks"].iloc[0]:  # pairs within one block are counted where it meets itself
            linked &= home[:, None] != home[None, :]
        root = roots(len(keys), *np.nonzero(np.triu(linked)))
        out["a"] += keys
        out["b"] += [keys[i] for i in root]
        out["n_links"] += linked.sum(axis=1).tolist()
    return pa.table({"a": pa.array(out["a"], pa.binary()), "b": pa.array(out["b"], pa.binary()),
                     "n_links": pa.array(out["n_links"], pa.int64())})


def _in_units(members: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group to units of at most two blocks, so that every pair of rows shares one unit.

    A row of a group of k blocks goes to k units.  Adds unit, home (the row's
    own block) and two_blocks.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / BLOCK)
    return (
        members.join(sizes.where("_n > 1"), group)
        .withColumn("home", F.pmod(F.xxhash64("set_key"), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("two_blocks", F.col("home") != F.col("_other"))
        .withColumn("unit", F.xxhash64(group, F.least("home", "_other"), F.greatest("home", "_other")))
        .drop("_n", "_other")
    )


def _per_call(units: DataFrame, rows: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on whole units, about ``rows`` rows at a time."""
    calls = units.count() // rows + 1
    return units.withColumn("_call", F.pmod("unit", F.lit(calls))).groupBy("_call").applyInArrow(work, schema)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, class_size): one row per document.

    ``docs`` has columns doc_id and text.  class_id is the smallest doc_id of
    the texts connected by links, n_links the number of other shingle sets that
    this one is linked to (copies count once), class_size the number of
    documents in the class.  A text without words has no links and is a class of
    its own, as is every text that resembles no other.  Repeated rows share a
    class; a null id is carried along.
    """
    sketch = F.arrow_udf(_sketch, "set_key binary, signature binary")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_key"))
    sketches = checkpointed(texts.select("doc_id", "text_key", sketch("text").alias("s"))
                            .select("doc_id", "text_key", "s.*"))
    sets = sketches.where("set_key is not null")
    signatures = sets.select("set_key", "signature").dropDuplicates(["set_key"])

    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)])
    buckets = signatures.select("set_key", F.explode(bands).alias("bucket"))
    meetings = checkpointed(_in_units(buckets, "bucket").select("unit", "set_key"))
    likely = _per_call(meetings.join(signatures, "set_key"), ROWS_PER_CALL["signatures"], _likely_links,
                       "a binary, b binary")
    clusters = connected_components(likely).select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))

    # One text for each set in a cluster; equal text keys mean equal texts.
    chosen = sets.join(clusters, "set_key").groupBy("set_key", "cluster").agg(F.min("text_key").alias("text_key"))
    units = checkpointed(_in_units(chosen, "cluster"))
    unit_texts = texts.join(chosen.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    links = checkpointed(_per_call(units.join(unit_texts.select("text_key", "text"), "text_key"),
                                   ROWS_PER_CALL["texts"], _exact_links, "a binary, b binary, n_links long"))
    linked = connected_components(links).select(F.col("node").alias("set_key"), "component")
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("n_links"))

    per_set = (
        sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .join(linked, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    classes = per_set.groupBy("component").agg(F.min("first_id").alias("class_id"),
                                               F.sum("copies").alias("class_size"))
    found = per_set.join(classes, "component").join(counts, "set_key", "left").select(
        "set_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_size")
    return sketches.join(found, "set_key", "left").select(
        "doc_id",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest doc_id stays.

    Returns the columns of ``docs``.  Rows that share an id are kept or dropped
    together, so exact copies are best removed first.
    """
    dropped = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
