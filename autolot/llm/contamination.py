"""Benchmark passages in training texts: finding them, and removing the spans or the documents.

The benchmark's windows of 13 words are hashed and broadcast, the documents are
scanned where they are read, and a hash hit counts only if the words are the
same.  A benchmark with more windows than one broadcast may hold is scanned in
several passes, each with its own part of the items.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import words_of

WINDOW_WORDS = 13
# Benchmark words in one broadcast: a hundred bytes or so each.
WORDS_PER_PASS = 500_000
# A document is contaminated when at least this share of its words lies in benchmark windows.
CONTAMINATED_SHARE = 1 / 20

_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowIndex:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.codes: dict[bytes, int] = {}
        self.owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            for word in words:
                self.codes.setdefault(word, len(self.codes) + 1)
            length = min(len(words), WINDOW_WORDS)
            for i in range(len(words) - length + 1 if words else 0):
                self.owners[length][tuple(words[i:i + length])].add(item)
        self.owners = {length: dict(windows) for length, windows in self.owners.items()}
        self.hashes = {length: np.unique(np.array([self._hashes(self._encode(list(w)), length)[0] for w in windows]))
                       for length, windows in self.owners.items()}

    def _encode(self, words: list[bytes]) -> np.ndarray:
        code = self.codes.get
        return np.array([code(w, 0) for w in words], np.uint64)

    @staticmethod
    def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
        n = len(codes) - length + 1
        out = np.zeros(n, np.uint64)
        for j in range(length):
            out = (out + codes[j:j + n]) * np.uint64(_BASE)
        return out

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a benchmark window, and the items whose windows occur."""
        hit, found = np.zeros(len(words), bool), set()
        codes = self._encode(words)
        for length, hashes in self.hashes.items():
            if len(words) < length:
                continue
            here = self._hashes(codes, length)
            at = np.minimum(np.searchsorted(hashes, here), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == here):
                owners = self.owners[length].get(tuple(words[i:i + length]))
                if owners:
                    hit[i:i + length] = True
                    found |= owners
        return hit, found


def _scanner(index) -> Callable:
    """A column function that adds what one part of the benchmark hits to what earlier parts hit."""

    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        windows = index.value
        for texts, earlier_hits, earlier_items in batches:
            rows = []
            for text, hits, items in zip(texts, earlier_hits, earlier_items):
                words = words_of(text or b"")
                hit, found = windows.scan(words)
                for start, end in np.reshape(hits, (-1, 2)).astype(int):
                    hit[start:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                rows.append((len(words), edges.tolist(), sorted({str(x) for x in found if x is not None} | {*items})))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add n_words, spans, n_hit, items and contaminated to documents with a column text.

    ``benchmark`` has columns item_id and text.  spans are ranges of word
    positions (start, end exclusive) covered by windows; n_hit counts their words; items are
    the ids, as strings, whose windows occur.  An item of fewer than 13 words
    is one window; items without words never occur, and items without an id hit
    but are not listed.  A null or empty text has no words.  Other columns pass
    through; columns named like the results are replaced.
    """
    spark = docs.sparkSession
    words = benchmark.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    passes = int(words // WORDS_PER_PASS) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = docs.withColumn("_found", F.struct(F.lit(0).cast("long").alias("n_words"),
                                               F.array().cast("array<int>").alias("hits"),
                                               F.array().cast("array<string>").alias("items")))
    for i in range(passes):
        items = benchmark.where((part == i) & F.col("text").isNotNull()).select("item_id", F.col("text").cast("binary"))
        index = spark.sparkContext.broadcast(WindowIndex([(item, bytes(text)) for item, text in items.collect()]))
        if i:
            found = checkpointed(found)
        found = found.withColumn("_found", _scanner(index)(F.col("text").cast("binary"), "_found.hits", "_found.items"))
    spans = F.transform(F.sequence(F.lit(1), F.size("_found.hits"), F.lit(2)), lambda i: F.struct(
        F.element_at("_found.hits", i).alias("start"), F.element_at("_found.hits", i + 1).alias("end")))
    return (
        found.withColumn("n_words", F.col("_found.n_words"))
        .withColumn("spans", F.when(F.size("_found.hits") > 0, spans).otherwise(
            F.array().cast("array<struct<start:int,end:int>>")))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))
        .withColumn("items", F.col("_found.items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * CONTAMINATED_SHARE))
        .drop("_found")
    )


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: bytes | None, ranges) -> str | None:
        if text is None:
            return None
        words = [m.span() for m in _WORD.finditer(text)]
        kept, end = [], 0
        for span in ranges:
            kept.append(text[end:words[span["start"]][0]])
            end = words[span["end"] - 1][1]
        return b"".join([*kept, text[end:]]).decode()

    return pd.Series([cut(*x) for x in zip(texts, spans)], dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """The documents without contaminated ones, or with every benchmark span cut out of the text.

    ``remove`` is "documents" or "spans".  Returns the columns of ``docs``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    row = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    found = find_contamination(row, benchmark)
    if remove == "documents":
        return found.where(~F.col("contaminated")).select("_row.*")
    touched: Column = F.size("spans") > 0
    text = F.pandas_udf(_cut, "string")(F.when(touched, F.col("text").cast("binary")), "spans")
    return found.withColumn("text", F.when(touched, text).otherwise(F.col("text"))).select(
        *[F.col("text") if c == "text" else F.col(f"_row.{c}") for c in docs.columns])
