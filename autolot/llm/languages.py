"""Languages of words and texts, by a linear-chain conditional random field.

Each word is scored by weights of its beginning, its end, its letter triples
and the word itself.  Learned transitions say how readily one language follows
another, and the forward-backward pass gives every word of code-switched text
its own probabilities.  A text's language is the one with most of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import words_of

# Labelled texts that the weights are learned from, shared out evenly, and how many each language may give at least.
TRAINING_TEXTS, LANGUAGE_TEXTS = 2_000, 20
BUCKETS = 2**17
WEIGHT_STEPS, TRANSITION_STEPS = 40, 15
# Texts are cut after this many words, so that pieces of all texts are worked through side by side; what the
# words before and after a piece say of it is carried over.
PIECE_WORDS = 512
# Words worked on at once, and different words remembered by a worker.
WORDS_PER_CALL, MEMO_WORDS = 200_000, 300_000
UNDETERMINED = "und"


def features(word: bytes) -> np.ndarray:
    """Buckets of a word's features."""
    marked = b"^" + word + b"$"
    parts = {marked[i:i + 3] for i in range(len(marked) - 2)}
    parts |= {marked, marked[:2], marked[:4], marked[:5], marked[-2:], marked[-4:], marked[-5:]}
    return np.fromiter((zlib.crc32(p) % BUCKETS for p in parts), np.int64, len(parts))


def pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces of at most ``PIECE_WORDS`` words start in the joined texts, how long they are, and their number in the text."""
    ends = np.cumsum(lengths)
    starts = [np.arange(end - n, end, PIECE_WORDS) for n, end in zip(lengths, ends)]
    sizes = [np.minimum(PIECE_WORDS, end - s) for s, end in zip(starts, ends)]
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate([np.arange(len(s)) for s in starts])


def _normal(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=-1, keepdims=True)


def carried_messages(weight: np.ndarray, move: np.ndarray, start: np.ndarray, size: np.ndarray,
                     number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each piece from the words before it, and from those after it.

    A piece acts on a message like one matrix, the product of those of its words.  These are made for all
    pieces side by side; then a message passes through a text piece by piece.
    """
    ahead, behind = np.full((len(start), len(move)), 1 / len(move)), np.ones((len(start), len(move)))
    longest = number.max(initial=0)
    if not longest:
        return ahead, behind
    cut = np.flatnonzero((number > 0) | np.append(number[1:] > 0, False))
    cut = cut[np.argsort(-size[cut], kind="stable")]
    act = np.where(number[cut][:, None, None] > 0, move, 1.0) * weight[start[cut]][:, None, :]
    for t in range(1, int(size[cut[0]])):
        n = np.searchsorted(-size[cut], -t, side="left")
        act[:n] = act[:n] @ move * weight[start[cut[:n]] + t][:, None, :]
        act[:n] /= act[:n].sum(axis=(1, 2), keepdims=True)
    through = np.empty((len(start), *move.shape))
    through[cut] = act
    by_number = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
    for at in by_number[1:]:
        ahead[at] = _normal((ahead[at - 1][:, None, :] @ through[at - 1])[:, 0])
    for at in reversed(by_number[1:]):
        behind[at - 1] = _normal((through[at] @ behind[at][:, :, None])[:, :, 0])
    return ahead, behind


def forward_backward(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of every label at every word, and the expected number of each transition.

    ``scores`` holds the log weights of all words of all texts, ``change`` those of the transitions.
    """
    start, size, number = pieces(lengths)
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(change)
    from_before, from_after = carried_messages(weight, move, start, size, number)
    ahead, behind = weight.copy(), np.ones_like(weight)
    inner = start[number > 0]
    ahead[inner] *= from_before[number > 0] @ move
    behind[start + size - 1] = from_after

    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    active = [start[:np.searchsorted(-size, -t, side="left")] + t for t in range(int(size.max(initial=0)))]
    for t, at in enumerate(active):
        if t:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] = _normal(ahead[at])
    moves = np.zeros_like(move)
    for at in [*reversed(active[1:]), inner]:
        later = behind[at] * weight[at]
        joint = ahead[at - 1].T[:, None, :] * move[:, :, None] * later.T[None, :, :]
        moves += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        behind[at - 1] = _normal(later @ move.T)
    return _normal(ahead * behind), moves


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # (BUCKETS, labels)
    change: np.ndarray  # (labels, labels): from, to


class _Reader(dict):
    """Scores of words, remembered while a task runs."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.labels)))

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at] = self.model.weights[features(word)].sum(axis=0)
        return at

    def label_words(self, texts: list[list[bytes]]) -> np.ndarray:
        """Probabilities of each label for all words of some texts, joined."""
        if len(self) > MEMO_WORDS:
            self.clear()
        at = np.fromiter((self[w] for words in texts for w in words), np.int64)
        return forward_backward(self.scores[at], np.array([*map(len, texts)]), self.model.change)[0]


def fit(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Learn from whole texts with one language each.

    First the word weights are fitted to the languages of the texts the words
    stand in.  A text may mix languages, so its words are then labelled anew
    by those weights and their neighbours, and the transitions are fitted to these chains.
    """
    labels = sorted(set(languages))
    known: dict[bytes, int] = {}
    words = [[known.setdefault(w, len(known)) for w in words_of(t)] for t in texts]
    lengths = np.array([*map(len, words)])
    tokens = np.fromiter((w for ws in words for w in ws), np.int64, lengths.sum())
    gold = np.repeat([labels.index(x) for x in languages], lengths)
    counts = np.bincount(tokens * len(labels) + gold, minlength=len(known) * len(labels)).reshape(-1, len(labels))

    lists = [features(w) for w in known]
    owner, bucket = np.repeat(np.arange(len(lists)), [*map(len, lists)]), np.concatenate(lists)
    model = LanguageModel(labels, np.zeros((BUCKETS, len(labels))), np.zeros((len(labels), len(labels))))

    def gather(values: np.ndarray, to: np.ndarray, source: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(to, v[source], size) for v in values.T], axis=1)

    # Frequent words count by the square root of their number, so that a few do not drown the rest.
    share = counts / np.sqrt(counts.sum(axis=1, keepdims=True))
    squares = np.full_like(model.weights, 1e-8)
    for _ in range(WEIGHT_STEPS):
        scores = gather(model.weights, owner, bucket, len(known))
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = gather(share - chance * share.sum(axis=1, keepdims=True), bucket, owner, BUCKETS) - 0.01 * model.weights
        squares += slope**2
        model.weights += 0.3 * slope / np.sqrt(squares)
    scores = gather(model.weights, owner, bucket, len(known))[tokens]

    same = np.log(0.9) * np.eye(len(labels)) + np.log(0.1) * (1 - np.eye(len(labels)))
    chain = forward_backward(scores, lengths, same)[0].argmax(axis=1)
    inner = np.ones(len(chain), bool)
    inner[np.cumsum(lengths)[lengths > 0] - lengths[lengths > 0]] = False
    later = np.flatnonzero(inner)
    seen = np.bincount(chain[later - 1] * len(labels) + chain[later], minlength=len(labels) ** 2).reshape(same.shape)
    model.change = same
    for _ in range(TRANSITION_STEPS):
        expected = forward_backward(scores, lengths, model.change)[1]
        model.change = model.change + 0.5 * np.log((seen + 1) / (expected + 1))
    return model


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of every language that some text has (columns doc_id, text, lang).

    Each language gives the same number of texts, chosen by a hash, or all it has.
    """
    labelled = labelled.where("doc_id is not null and lang is not null and text is not null")
    counts = labelled.groupBy("lang").agg(F.countDistinct("doc_id").alias("texts")).collect()
    if not counts:
        raise ValueError("there are no texts with a language to learn from")
    each = max(LANGUAGE_TEXTS, TRAINING_TEXTS // len(counts))
    # Of a common language only the ids with the lowest hashes, about twice as many as needed, are put in order.
    share = F.create_map(*[F.lit(v) for r in counts for v in (r.lang, min(1.0, 2 * each / r.texts))])
    order = F.xxhash64("doc_id")
    ids = labelled.select("doc_id", "lang").where(order / 2.0**64 + 0.5 <= share[F.col("lang")]).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = ids.withColumn("_place", place).where(F.col("_place") <= each).drop("_place")
    rows = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang")
            .agg(F.min("text").cast("binary").alias("text")).orderBy("doc_id", "lang").collect())
    return fit([bytes(r.text) for r in rows], [r.lang for r in rows])


def _has_letter(text: bytes) -> bool:
    return any(65 <= c <= 90 or 97 <= c <= 122 for c in text[:100]) or any(map(str.isalpha, text.decode()))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score and shares (of all languages, in a map) for a text column.

    score is the expected share of the text's words in that language.  A text
    that is null or has no letter is "und" with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares map<string,double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(shared.value)
        labels = shared.value.labels

        def rows(texts: list[list[bytes]]) -> list[tuple]:
            chance = reader.label_words([t for t in texts if t])
            ends = np.cumsum([*map(len, texts)])
            out = []
            for words, end in zip(texts, ends):
                mean = chance[end - len(words):end].mean(axis=0) if words else np.zeros(len(labels))
                out.append((labels[mean.argmax()] if words else UNDETERMINED, float(min(1, mean.max())),
                            dict(zip(labels, mean.tolist())) if words else {}))
            return out

        for batch in batches:
            out, waiting, n = [], [], 0
            for data in batch:
                waiting.append(words_of(data) if data and _has_letter(data) else [])
                n += len(waiting[-1])
                if n >= WORDS_PER_CALL:
                    out += rows(waiting)
                    waiting, n = [], 0
            out += rows(waiting) if n else [(UNDETERMINED, 0.0, {}) for _ in waiting]
            yield pd.DataFrame(out, columns=["lang", "score", "shares"])

    return predict(text.cast("binary"))

