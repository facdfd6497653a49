"""Token ids of a corpus in files that are compressed by a grammar and can be read from any place.

Ids are written in the order of the documents, as one stream that is cut into
shards of equal size.  Each shard is compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, and the
shard stores these rules, how many ids each new symbol expands to, and the
symbols that are left.  With the lengths a reader finds the symbols that cover
any range of ids and expands those alone.

The files are Parquet tables with a shard in each row, so they appear whole or
not at all and are read from any store that Spark reads.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import byte_letters

# Ids in a shard.
SHARD_IDS = 1 << 18
# A pair is replaced where it occurs at least so often in a shard; rounds end when they save less than this share.
MIN_PAIRS = 6
MIN_SAVED = 0.01
_BUCKET_BITS = 17
# Bytes of text that are encoded together, or a single longer text.
TEXT_BYTES = 1 << 23
# Pieces of text that a worker remembers, and the longest of them.
MEMO_PIECES = 350_000
MEMO_CHARS = 40

ID = np.dtype("<u4")

# Latin text, and how the tokenizer cuts it into words once it is in lower case.
LATIN = re.compile("[\x00-\x7F\xA1-\u017F]*")
_LETTERS, _DIGITS = ("".join(c for c in map(chr, range(0xA1, 0x180)) if test(c)) for test in (str.isalpha, str.isnumeric))
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LETTERS}]+|[0-9{_DIGITS}]|[^\sa-z0-9{_LETTERS}{_DIGITS}]+", re.ASCII)
WORD_OR_LINE_END = re.compile(WORD.pattern + "|\n", re.ASCII)


class Grammar(NamedTuple):
    """Symbols from ``first`` on stand for the pairs in ``rules``, and expand to as many ids as ``lengths`` says."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs of neighbours by new symbols, many different pairs in each round.

    Pairs are counted in hash buckets, each for one of the pairs that fall into it; other hashes in the
    next round give the others their turn.  Where frequent pairs overlap, the more frequent one is replaced.
    """
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    rules, lengths, factor = [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32), 0x9E3779B1
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        mixed = (left * np.uint32(factor) ^ right * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
        bucket = (mixed >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        pair = left.astype(np.uint64) << np.uint64(32) | right
        owner = np.zeros(1 << _BUCKET_BITS, np.uint64)
        owner[bucket] = pair
        owned = owner[bucket] == pair
        count = np.bincount(bucket[owned], minlength=len(owner))
        # Different for different pairs, and zero for those that are rare or own no bucket.
        level = np.minimum(count, (1 << 31 - _BUCKET_BITS) - 1) << _BUCKET_BITS | np.arange(len(owner))
        weight = np.where(count >= MIN_PAIRS, level, 0).astype(np.int32)[bucket]
        weight *= owned
        chosen = weight > 0
        chosen[:-1] &= weight[:-1] >= weight[1:]
        repeats = np.concatenate([[False], weight[1:] == weight[:-1]]) & (weight > 0)
        chosen[1:] &= (weight[1:] > weight[:-1]) | repeats[1:]
        again = np.flatnonzero(repeats)  # one symbol again and again: every other pair
        run_start = np.maximum.accumulate(np.where(np.diff(again, prepend=-2) != 1, again, 0))
        chosen[again[(again - run_start) % 2 == 0]] = False
        new = np.flatnonzero(np.bincount(bucket[chosen], minlength=len(owner)) >= MIN_PAIRS)
        name = np.zeros(len(owner), np.uint32)
        name[new] = first + len(lengths) + np.arange(len(new))
        places = np.flatnonzero(chosen)
        places = places[name[bucket[places]] > 0]
        if len(places) < MIN_SAVED * len(symbols):
            break
        pairs = np.stack([owner[new] >> np.uint64(32), owner[new] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules.append(pairs)
        lengths = np.concatenate([lengths, _lengths(pairs, first, lengths).sum(axis=1, dtype=np.uint32)])
        symbols = symbols.copy()
        symbols[places] = name[bucket[places]]
        symbols = np.delete(symbols, places + 1)
        factor = (factor * 0x2C1B3C6D + 2) & 0xFFFFFFFF | 1
    return Grammar(first, np.concatenate(rules), lengths, symbols)


def _lengths(symbols: np.ndarray, first: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol expands to."""
    return np.concatenate([np.ones(1, np.uint32), lengths])[np.maximum(symbols.astype(np.int64) - first + 1, 0)]


def _spelled(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for, by replacing new symbols by their pairs until none is left."""
    while (nested := symbols >= first).any():
        both = np.stack([symbols, np.zeros_like(symbols)], axis=1)
        both[nested] = rules[symbols[nested] - first]
        symbols = both[np.stack([np.ones_like(nested), nested], axis=1)]
    return symbols


def expand(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to, but not including, ``end``; only the symbols that cover them are expanded."""
    first, rules, lengths, symbols = grammar
    if start > 0 or end is not None:
        ends = np.cumsum(_lengths(symbols, first, lengths), dtype=np.int64)
        end = int(ends[-1]) if end is None else end
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return expand(Grammar(first, rules, lengths, symbols[low:high]))[start - skipped:end - skipped]
    if len(symbols) < len(rules):
        return _spelled(symbols, first, rules).astype(ID, copy=False)
    # Each rule once, and then every symbol as a run of them, or as itself.
    spelled = _spelled(np.arange(first, first + len(rules), dtype=np.uint32), first, rules)
    source = np.arange(len(spelled), len(spelled) + len(symbols))
    nested = np.flatnonzero(symbols >= first)
    source[nested] = (np.cumsum(lengths, dtype=np.int64) - lengths)[symbols[nested] - first]
    sizes = _lengths(symbols, first, lengths)
    ends = np.cumsum(sizes, dtype=np.int64)
    places = np.repeat(source - ends + sizes, sizes)
    places += np.arange(len(places))
    return np.concatenate([spelled, symbols])[places].astype(ID, copy=False)


class PieceIds(dict):
    """Ids of texts without spaces or line ends, remembered while a worker lives.

    When it is full, the texts met since it was last full stay, until it is full again.

    The tokenizer drops white space and never joins what it separates, so the ids of a text are those of
    its pieces.  Pieces in Latin letters are cut into words here, as the tokenizer does, and only these are
    given to its model.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)").search
        self.other = "|".join(["[^\\x00-\\x7F\\x{A1}-\\x{17F}]", *map(re.escape, added)])
        self.letters = dict(enumerate(byte_letters()))

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.earlier.get(piece) or self._encode(piece)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = found
        return found

    def _encode(self, piece: str) -> bytes:
        if piece.isalpha() and piece.isascii() and piece.islower():
            return self._word(piece)
        if LATIN.fullmatch(piece) and not self.special(piece):
            words = WORD.findall(piece.lower())
            return self._word(piece) if words == [piece] else b"".join(map(self.__getitem__, words))
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and how many ids each has; a null text has none.

        What stands between spaces is looked up once for all texts, and its ids are copied to each of its places.
        """
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        between = split.flatten().dictionary_encode()
        _, ends, ids = self._of_pieces(between.dictionary).take(between.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // 4 if len(between) else np.zeros(1, np.int64)
        return np.frombuffer(ids or b"", ID)[:ends[-1]], np.diff(ends)

    def _of_pieces(self, pieces: pa.Array) -> pa.Array:
        """The packed ids of each piece."""
        # Latin pieces are cut into words all at once. Each ends with its line, and only line ends have no ids.
        other = pc.match_substring_regex(pieces, self.other)
        lines = "\n".join(pc.if_else(other, "", pieces).to_numpy(zero_copy_only=False).tolist()) + "\n"
        packed = list(map(self.__getitem__, WORD_OR_LINE_END.findall(lines.lower())))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        ends = np.concatenate([[0], np.cumsum(sizes)[sizes == 0]])
        ids = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(packed))])
        return pc.replace_with_mask(ids, other, pa.array([self[p] for p in pieces.filter(other).to_pylist()], pa.large_binary()))


@lru_cache(maxsize=1)
def _pieces(definition: str) -> PieceIds:
    return PieceIds(definition)


_PIECE = pa.struct([("doc", pa.int64()), ("doc_id", pa.int64()), ("skipped", pa.int64()), ("n", pa.int64()),
                    ("last", pa.bool_())])
_SHARD = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("pieces", pa.list_(_PIECE)),
    ("first_rule", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
SHARD_COLUMNS = ("part int, start bigint, n_ids bigint, "
                 "pieces array<struct<doc: bigint, doc_id: bigint, skipped: bigint, n: bigint, last: boolean>>, "
                 "first_rule bigint, rules binary, lengths binary, symbols binary")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TEXT_BYTES``."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _shards(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of a task's documents, cut into shards; a document that goes on in the next shard is in both."""
    pieces, ids_of = [], _pieces(definition)
    waiting, held, start, part, doc = [], 0, 0, 0, 0

    def shard() -> pa.RecordBatch:
        grammar = compress(np.concatenate(waiting))
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "n_ids": held, "pieces": pieces, "first_rule": grammar.first,
            "rules": grammar.rules.astype(ID).tobytes(), "lengths": grammar.lengths.astype(ID).tobytes(),
            "symbols": grammar.symbols.astype(ID).tobytes()}], _SHARD)

    for run in (run for batch in batches for run in _runs(batch)):
        ids, counts = ids_of.of(run["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        first = 0
        for part, doc_id, total in zip(run["part"].to_pylist(), run["doc_id"].to_pylist(), (counts + 1).tolist()):
            skipped = 0
            while skipped < total:
                n = min(total - skipped, SHARD_IDS - held)
                waiting.append(ids[first + skipped:first + skipped + n])
                pieces.append({"doc": doc, "doc_id": doc_id, "skipped": skipped, "n": n, "last": skipped + n == total})
                skipped, held = skipped + n, held + n
                if held == SHARD_IDS:
                    yield shard()
                    start, held, waiting, pieces = start + held, 0, [], []
            first += total
            doc += 1
    if held:
        yield shard()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write the ids of all documents (doc_id, text) to new files under ``path``, in ascending doc_id order.

    ``end_id`` follows each document, also an empty one; a null text is empty.  Null ids come first, and
    documents with equal ids stand in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    placed.mapInArrow(lambda batches: _shards(batches, definition.value, end_id), SHARD_COLUMNS) \
        .write.option("compression", "zstd").parquet(path)


def _is_whole(piece: dict) -> bool:
    return piece["last"] and not piece["skipped"]


def _read_pieces(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The whole documents of each shard, or else the pieces of those that other shards hold a part of."""
    for batch in batches:
        for shard in batch.to_pylist():
            ends = np.cumsum([0, *(p["n"] for p in shard["pieces"])]).tolist()
            wanted = [(p, a, b) for p, a, b in zip(shard["pieces"], ends, ends[1:]) if _is_whole(p) == whole]
            if not wanted:
                continue
            rules, lengths, symbols = (np.frombuffer(shard[c], ID) for c in ("rules", "lengths", "symbols"))
            grammar = Grammar(shard["first_rule"], rules.reshape(-1, 2), lengths, symbols)
            if whole:
                first = wanted[0][1]
                ids = expand(grammar, first, wanted[-1][2]).tobytes()
                found = [ids[4 * (a - first):4 * (b - first)] for _, a, b in wanted]
            else:
                found = [expand(grammar, a, b).tobytes() for _, a, b in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard["part"]] * len(wanted), pa.int32()), pa.array([p for p, _, _ in wanted], _PIECE),
                 pa.array([shard["start"] + a for _, a, _ in wanted], pa.int64()), pa.array(found, pa.binary())],
                ["part", "piece", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start and ids.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the files.
    offsets = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def pieces(whole: bool) -> DataFrame:
        return shards.mapInArrow(
            lambda batches: _read_pieces(batches, whole),
            "part int, piece struct<doc: bigint, doc_id: bigint, skipped: bigint, n: bigint, last: boolean>, "
            "start bigint, ids binary")

    parts = F.array_sort(F.collect_list(F.struct("piece.skipped", "start", "ids")))
    joined = pieces(whole=False).groupBy("part", "piece.doc", "piece.doc_id").agg(parts.alias("p")).select(
        "part", "doc_id", F.col("p")[0]["start"].alias("start"),
        F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
    return pieces(whole=True).select("part", "piece.doc_id", "start", "ids").unionByName(joined).join(
        F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("start")).alias("start"), "ids")


def id_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
