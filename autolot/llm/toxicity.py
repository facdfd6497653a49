"""Toxicity of texts: misspelled and inflected abuse, told from quotation.

A lexicon of whole words and stems is learned from labelled texts and kept as a
trie.  Each word of a text runs through the Levenshtein automaton of that trie,
so one walk finds every entry within one edit.  Where a word matches, the text
around it decides whether the term is used or only quoted.  How far each kind
of match can be trusted is measured on the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_duplicates import minhash, shingle_set
from .words import MEMO_WORDS, words_of

# Labelled texts that the lexicon and its weights are learned from.
TRAINING_TEXTS = 20_000
# An entry occurs in this share of the toxic training texts, and in 3 at least; of the texts
# with it, this share is toxic.
MIN_SUPPORT, MIN_PRECISION = 0.01, 0.9
STEM_LENGTHS = range(4, 13)
# The same where words are not set apart, counted from every letter.
UNSPACED_LENGTHS = range(2, 7)
# Longer words, in bytes, are looked at anew each time rather than remembered.
MEMO_BYTES = 64
# Entries shorter than this, end mark included, must match exactly.
FUZZY_LENGTH = 6
# Bytes around a match that are searched for quotation.
CONTEXT = 80
REJECTED_FROM = 0.3

END = "$"  # closes a whole word, so "idiot$" is a word and "idiot" a stem
_OPEN = re.compile(rb"(?:\"|\xe2\x80[\x9c\x9e\x98]|\xc2\xab)[^\".!?\n]*$")
_CLOSE = re.compile(rb"^[^\".!?\n]*?(?:\"|\xe2\x80[\x9c\x9d\x99]|\xc2\xbb)")
# What announces a quoted term, in English, German, French and Spanish.
_MENTION = re.compile(
    r"\b(?:word|term|slur|insult|expression|called (?:him|her|them|me|us)|wort|begriff|beleidigung|ausdruck|"
    r"mot|terme|insulte|palabra|término|insulto)\W{1,3}$".encode())
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Within a word as the bytes show it: letters without non-ASCII punctuation, and those of scripts that do not
# set words apart (Thai, Lao, Burmese, Khmer, Japanese, Chinese).
_PART = re.compile("[^\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def parts(word: str) -> Iterator[tuple[int, str, bool]]:
    """The parts of a word, each with its place and whether it belongs to a script that does not set words apart."""
    if word.isascii():
        yield 0, word, False
        return
    for part in _PART.finditer(word):
        at = part.start()
        for run in _UNSPACED.finditer(part[0]):
            if part.start() + run.start() > at:
                yield at, word[at:part.start() + run.start()], False
            yield part.start() + run.start(), run[0], True
            at = part.start() + run.end()
        if at < part.end():
            yield at, word[at:part.end()], False


class LexiconAutomaton:
    """Finds the entries within one edit of a word.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to; its successor for a letter is computed once and remembered.  Most
    words reach the empty state after a few letters.
    """

    def __init__(self, entries: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: dict[int, str] = {}
        for entry in entries:
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.entry[node] = entry
        self.longest = max(map(len, self.entry.values()), default=0)
        self.start = self._with_skips({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _with_skips(self, state: set) -> frozenset:
        """Add what a letter missing from the text leads to."""
        skipped = {(child, 1) for node, edits in state if not edits
                   for letter, child in self.children[node].items() if letter != END}
        return frozenset(state | skipped)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = self.steps.get((state, letter))
        if after is None:
            reached = set()
            for node, edits in state:
                if letter in self.children[node]:
                    reached.add((self.children[node][letter], edits))
                if not edits and letter != END:
                    reached.add((node, 1))
                    reached |= {(child, 1) for other, child in self.children[node].items() if other != END}
            after = self.steps[state, letter] = self._with_skips(reached)
        return after

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest entry, with its distance; the longest one among equals."""
        best: tuple[int, int, str] | None = None
        state = self.start
        for letter in word + END:
            state = self._step(state, letter)
            if not state:
                break
            for node, edits in state:
                entry = self.entry.get(node)
                if entry and (not edits or len(entry) >= FUZZY_LENGTH):
                    found = (edits, -len(entry), entry)
                    best = min(best or found, found)
        return (best[2], best[0]) if best else None


@dataclass
class ToxicLexicon:
    """Entries, and the share of toxic texts among those with a given kind of match."""

    entries: list[str]
    trust: dict[tuple[str, int, bool], float] = field(default_factory=dict)
    general: dict[tuple[int, bool], float] = field(default_factory=lambda: {
        (0, False): 0.9, (0, True): 0.2, (1, False): 0.5, (1, True): 0.1})

    def of(self, match: tuple[str, int, bool]) -> float:
        return self.trust.get(match, self.general[match[1:]])


class _Reader(dict):
    """Matches of words, remembered while a task runs: (first byte, end, entry, distance)."""

    def __init__(self, entries: list[str]):
        super().__init__()
        self.automaton = LexiconAutomaton(entries)

    def __missing__(self, word: bytes) -> list[tuple[int, int, str, int]]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = list(self._find(word.decode()))
        if len(word) <= MEMO_BYTES:
            self[word] = found
        return found

    def _find(self, word: str) -> Iterator[tuple[int, int, str, int]]:
        done, at_byte = 0, 0
        for at, part, unspaced in parts(word):
            end = at + 1
            # No entry reaches beyond its own length and one edit.
            for i in range(at, at + len(part)) if unspaced else [at]:
                rest = word[i:min(at + len(part), i + self.automaton.longest + 2)] if unspaced else part
                match = self.automaton.match(rest) if i == at or i >= end else None
                if match:
                    end = i + len(match[0].rstrip(END)) if unspaced else at + len(part)
                    at_byte, done = at_byte + len(word[done:i].encode()), i
                    yield at_byte, at_byte + len(word[i:end].encode()), *match

    def matches(self, text: bytes) -> Counter:
        """How often each (entry, distance, quoted) occurs in a text."""
        found = {w: m for w in {*words_of(text)} if (m := self[w])}
        out: Counter = Counter()
        if found:
            lowered = text.lower()
            for place in _WORD.finditer(lowered):
                for start, end, *match in found.get(place[0], ()):
                    start, end = place.start() + start, place.start() + end
                    before, after = lowered[max(0, start - CONTEXT):start], lowered[end:end + CONTEXT]
                    quoted = bool(_MENTION.search(before) or _OPEN.search(before) and _CLOSE.search(after))
                    out[(*match, quoted)] += 1
        return out


def terms_of(text: bytes) -> set[str]:
    """What a text could give to a lexicon: its words, their stems, and short runs of letters that are not set apart."""
    terms = set()
    for word in {w for w in words_of(text) if not w.isdigit()}:
        for _, part, unspaced in parts(word.decode()):
            if unspaced:
                terms.update(part[i:i + n] for i in range(len(part)) for n in UNSPACED_LENGTHS if i + n <= len(part))
            else:
                whole = part + END
                terms.add(whole)
                terms.update(whole[:n] for n in STEM_LENGTHS if n < len(whole))
    return terms


def _terms(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(terms_of(text))
        yield pd.DataFrame([(term, toxic, n) for toxic, found in counts.items() for term, n in found.items()],
                           columns=["term", "toxic", "n"])


def choose_entries(counts: Iterable[tuple[str, int]]) -> list[str]:
    """The fewest terms that cover the given (term, support) pairs.

    Of a term and a longer one found almost as often, the longer one is kept:
    the whole word rather than its stem.  Terms that begin with a kept one add nothing.
    """
    support = dict(counts)
    kept: set[str] = set()
    for term in sorted(support, key=lambda t: (len(t), t)):
        longer = (t for t in support if len(t) == len(term) + 1 and t.startswith(term))
        if any(term.startswith(k) for k in kept) or any(support[t] >= 0.9 * support[term] for t in longer):
            continue
        kept.add(term)
    return sorted(kept)


def learn_lexicon(labelled: DataFrame) -> ToxicLexicon:
    """A lexicon from texts with labels: columns text and toxic (0 or 1).

    Learns from at most ``TRAINING_TEXTS`` different texts.  Rows with a null are left
    out; without toxic texts the lexicon is empty and every score is 0.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select(
        F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    n_toxic = labelled.where("toxic = 1").count()
    terms = (
        labelled.mapInPandas(_terms, "term string, toxic int, n long").groupBy("term")
        .agg(F.sum(F.expr("n * toxic")).alias("bad"), F.sum(F.expr("n * (1 - toxic)")).alias("good"))
        .where((F.col("bad") >= max(3, MIN_SUPPORT * n_toxic))
               & (F.col("bad") >= MIN_PRECISION * (F.col("bad") + F.col("good"))))
    )
    lexicon = ToxicLexicon(choose_entries((r["term"], r["bad"]) for r in terms.select("term", "bad").collect()))

    def kinds(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(lexicon.entries)
        for batch in texts:
            rows = [(*match, toxic) for text, toxic in zip(batch["text"], batch["toxic"])
                    for match in _strongest(reader.matches(text), lexicon)]
            yield pd.DataFrame(rows, columns=["entry", "edits", "quoted", "toxic"])

    seen = labelled.mapInPandas(kinds, "entry string, edits int, quoted boolean, toxic int").groupBy(
        "entry", "edits", "quoted").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    for r in seen.collect():
        prior = lexicon.general[r["edits"], r["quoted"]]
        lexicon.trust[r["entry"], r["edits"], r["quoted"]] = (r["bad"] + 2 * prior) / (r["all"] + 2)
    return lexicon


def _strongest(matches: Counter, lexicon: ToxicLexicon) -> list[tuple[str, int, bool]]:
    """The matches of the most trusted kind: weaker ones say nothing about a text that has those."""
    if not matches:
        return []
    best = max(lexicon.general[m[1:]] for m in matches)
    return [m for m in matches if lexicon.general[m[1:]] == best]


def toxicity(text: Column, lexicon: ToxicLexicon) -> Column:
    """A struct of score (0 to 1) and terms (entry, edits, quoted, times) for a text column.

    The score is the probability that at least one match is abuse.  A null or
    empty text scores 0.
    """
    @F.pandas_udf("score double, terms array<struct<entry:string,edits:int,quoted:boolean,times:long>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(lexicon.entries)
        for texts in batches:
            rows = []
            for data in texts:
                found = reader.matches(data or b"")
                harmless = 1.0
                for match in found:
                    harmless *= 1 - lexicon.of(match)
                rows.append((1 - harmless, [{"entry": e, "edits": d, "quoted": q, "times": n}
                                            for (e, d, q), n in sorted(found.items())]))
            yield pd.DataFrame(rows, columns=["score", "terms"])

    return score(text.cast("binary"))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most ``TRAINING_TEXTS`` labelled documents, chosen by a hash of their id.

    Documents labelled both ways count as toxic.  The chosen labels are
    broadcast: their number is bounded, so the texts are filtered where they are read.
    Near copies count once, else every word of a text that was copied often
    would look typical of its label; texts are taken for copies when one of
    their first MinHash values agrees.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    likeness = F.pandas_udf(lambda texts: texts.map(lambda t: minhash(shingle_set(t or b""))[:3].astype(int).tolist()),
                            "array<long>")
    texts = texts.select("doc_id", "text", "toxic", likeness(F.col("text").cast("binary")).alias("likeness"))
    for i in range(3):  # of alike texts the one with the lowest id counts
        first = F.min(F.struct("doc_id", "text", "likeness")).alias("first")
        texts = texts.groupBy("toxic", F.col("likeness")[i]).agg(first).select("toxic", "first.*")
    return texts.select("text", "toxic")


def remove_toxic(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """The documents whose text scores below ``REJECTED_FROM``, with the columns of ``docs``."""
    scored = docs.select(F.struct(*docs.columns).alias("_row"), toxicity(F.col("text"), lexicon)["score"].alias("_s"))
    return scored.where(F.col("_s") < REJECTED_FROM).select("_row.*")
