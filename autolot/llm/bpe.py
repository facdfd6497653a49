"""Byte-level BPE tokens of whole texts, and back.

Frequent words of the corpus are counted, encoded once and compiled into a
minimal acyclic transducer: an automaton that shares prefixes and suffixes and
numbers its words, with the token ids of each number behind it.  Its file is
memory-mapped by every Python worker of a machine.  Words outside it are merged
exactly, so the lexicon changes the speed and never the result.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import tempfile
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import in_parts

# Words in the transducer, the longest of them in bytes, and counters of the sketch that finds them.
LEXICON_WORDS = 20_000
LEXICON_WORD_BYTES = 40
SKETCH_COUNTERS = 65_536
# Words remembered by a worker, and beginnings of words whose place in the transducer it remembers.
MEMO_WORDS = 400_000
MEMO_STARTS = 50_000
START_BYTES = 5
# How the tokenizer splits a text into words before it merges their bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII characters only, which the standard library splits faster.
ASCII_PIECE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def split_words(text: str) -> list[str]:
    return (ASCII_PIECE if text.isascii() else PIECE).findall(text)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merge rules of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        ids = data["model"]["vocab"]
        letters = byte_letters()
        as_byte = {letter: b for b, letter in enumerate(letters)}
        self.byte_ids = [ids[letter] for letter in letters]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = {i: bytes(as_byte[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.rank_after: dict[int, dict[int, int]] = {i: {} for i in self.bytes_of}
        for (left, right), rank in self.ranks.items():
            self.rank_after[left][right] = rank
        spelled = [self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)]
        self.spelled = pa.array(spelled, pa.binary())

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the best-ranked pair merges first, the leftmost of equals."""
        ids = [self.byte_ids[b] for b in word]
        return self._merge_short(ids) if len(ids) <= 24 else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        after, merged, none = self.rank_after, self.merged, len(self.merged)
        found = [after[left].get(right, none) for left, right in zip(ids, ids[1:])]
        while found and (best := min(found)) < none:
            i = found.index(best)
            ids[i] = new = merged[best]
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = after[ids[i - 1]].get(new, none)
            if i < len(found):
                found[i] = after[new].get(ids[i + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue, in time that hardly grows faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            rank = self.ranks.get((ids[i], ids[j]))
            if rank is not None:
                heapq.heappush(queue, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                offer(i, k)
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]


def compile_transducer(words: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``words`` as 32-bit integers: table sizes, then the tables.

    Equal right parts of words share their states.  An arc carries how many
    words sort before those that take it, so the sum along a word is its number.
    """
    trie: dict = {}
    for word in words:
        node = trie
        for b in word:
            node = node.setdefault(b, {})
        node[-1] = {}
    register: dict[tuple, int] = {}
    size: list[int] = []

    def state(node: dict) -> int:
        key = (-1 in node, tuple((b, state(node[b])) for b in sorted(node) if b >= 0))
        if key not in register:
            register[key] = len(size)
            size.append(key[0] + sum(size[child] for _, child in key[1]))
        return register[key]

    root = state(trie)
    first, final, label, target, skipped = [0], [], [], [], []
    for is_final, arcs in register:
        passed = int(is_final)
        for b, child in arcs:
            label.append(b)
            target.append(child)
            skipped.append(passed)
            passed += size[child]
        first.append(len(label))
        final.append(int(is_final))
    outputs = [words[w] for w in sorted(words)]
    ends = np.cumsum([0, *map(len, outputs)]).tolist()
    tables = [first, final, label, target, skipped, ends, [i for ids in outputs for i in ids]]
    return array("i", [root, *map(len, tables), *(x for table in tables for x in table)]).tobytes()


class Transducer:
    """Looks words up in a compiled transducer without loading it into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("i")
        self.root, sizes = data[0], data[1:8].tolist()
        starts = np.cumsum([8, *sizes]).tolist()
        self.first, self.final, self.label, self.target, self.skipped, self.ends, self.ids = (
            data[a:b] for a, b in zip(starts, starts[1:]))

        self.start = lru_cache(MEMO_STARTS)(lambda start: self._follow(start, self.root, 0))

    def _follow(self, word: bytes, state: int, number: int) -> tuple[int, int] | None:
        """The state that ``word`` leads to from ``state``, and the words that sort before those that take its arcs."""
        for b in word:
            end = self.first[state + 1]
            arc = bisect_left(self.label, b, self.first[state], end)
            if arc == end or self.label[arc] != b:
                return None
            number += self.skipped[arc]
            state = self.target[arc]
        return state, number

    def find(self, word: bytes) -> list[int] | None:
        place = self.start(word[:START_BYTES])
        place = place and self._follow(word[START_BYTES:], *place)
        if not place or not self.final[place[0]]:
            return None
        return self.ids[self.ends[place[1]]:self.ends[place[1] + 1]].tolist()


def frequent_words(texts: DataFrame) -> list[str]:
    """About the ``LEXICON_WORDS`` most frequent words of all texts, as the tokenizer splits them.

    A frequency sketch counts what stands between spaces in every text; it never
    misses what is frequent, and nothing is shuffled but the sketches.  The
    tokenizer's rule then splits just the words found.
    """
    between = texts.select(F.explode(F.split("text", " ")).alias("word")).where(
        F.octet_length("word") <= LEXICON_WORD_BYTES)
    found = between.agg(F.expr(f"approx_top_k(word, {LEXICON_WORDS}, {SKETCH_COUNTERS})").alias("top")).first()["top"]
    return sorted({word for r in found or [] for word in split_words(" " + r["item"])})


class _Encoder(dict):
    """Ids of words, as packed 32-bit integers, remembered while a worker runs.

    When half the memory holds newly met words, the half before it is forgotten;
    a word met again moves over, so frequent words stay.
    """

    def __init__(self, vocabulary: Vocabulary, transducer: Transducer):
        super().__init__()
        self.vocabulary, self.transducer = vocabulary, transducer
        self.earlier: dict[str, bytes] = {}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.get(word)
        if packed is None:
            data = word.encode()
            packed = array("i", self.transducer.find(data) or self.vocabulary.merge(data)).tobytes()
        if len(self) >= MEMO_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        parts, end = [], 0
        for found in self.special.finditer(text):
            parts += map(self.__getitem__, split_words(text[end:found.start()]))
            parts.append(array("i", [self.vocabulary.special[found[0]]]).tobytes())
            end = found.end()
        parts += map(self.__getitem__, split_words(text[end:] if end else text))
        return b"".join(parts)


# A worker that serves many tasks reads the vocabulary once and keeps the words it has met.
@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str, lexicon: str) -> _Encoder:
    return _Encoder(_vocabulary(definition), Transducer(SparkFiles.get(lexicon)))


def _decode(rows: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    # The bytes of all tokens stand one after another, so those of a row are cut out by its first and last token.
    tokens = vocabulary.spelled.take(rows.flatten())
    if tokens.null_count:
        raise KeyError("an id that no token has")
    _, places, data = tokens.buffers()
    places = np.frombuffer(places, np.int32)[tokens.offset:] if places else np.zeros(1, np.int32)
    ends = places[np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])]
    known = pa.py_buffer(np.packbits(rows.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
    texts = pa.Array.from_buffers(pa.binary(), len(rows), [known, pa.py_buffer(ends), data])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # some tokens end within a character
        return pa.array([t if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


class Tokenizer:
    """Encodes and decodes text columns with the tokenizer file at ``path``.

    The file is read by the driver; ``texts`` (column text) is the corpus whose
    frequent words fill the lexicon.
    """

    def __init__(self, spark: SparkSession, path: str, texts: DataFrame):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        vocabulary = Vocabulary(definition)
        compiled = compile_transducer({w: vocabulary.merge(w) for w in map(str.encode, frequent_words(texts))})
        # Spark serves the file to every executor, also to later ones, so it stays for the life of the driver.
        handle, local = tempfile.mkstemp(prefix="bpe-lexicon-", suffix=".bin")
        with os.fdopen(handle, "wb") as file:
            file.write(compiled)
        spark.sparkContext.addFile(local)
        self._lexicon = os.path.basename(local)
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column) -> Column:
        """Token ids as array<int>; a null or empty text has none.  A special token's text becomes its id."""
        return self._run(text, "array<int>", lambda ids, _: ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the token ids and the text decoded from them, made in one pass."""
        return self._run(text, "struct<ids:array<int>,decoded:string>", lambda ids, vocabulary: pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], names=["ids", "decoded"]))

    def _run(self, text: Column, result: str, finish: Callable[[pa.Array, Vocabulary], pa.Array]) -> Column:
        definition, lexicon = self._definition, self._lexicon

        @F.arrow_udf(result)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(definition.value, lexicon)
            for texts in in_parts(batches):
                packed = [encoder.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                del packed
                yield finish(ids, encoder.vocabulary)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids, special tokens included; bytes that form no character become U+FFFD."""
        definition = self._definition

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in in_parts(batches):
                yield _decode(rows, _vocabulary(definition.value))

        return decode(ids)
