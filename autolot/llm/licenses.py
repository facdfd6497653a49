"""License statements in texts: fixed phrases, and notices found by a set-similarity join.

A notice matches a passage, at most a few times as long as the notice, that
holds at least 80 % of the notice's different words.  Similar licenses differ in
a word or two, so the passage must also hold the words that name the license
(as "apache"), and none that name another one (as "noncommercial").  Passages run over
line breaks, since notices are usually wrapped.

The join of passages and notices orders a notice's words from the rarest in the
corpus to the commonest.  A matching passage must hold one of the first few
(prefix filter), must be long enough (length filter), and must still be able to
reach the threshold after the rare words it lacks (positional filter); only then
are the sets intersected.  The notices are a short fixed list, so the join runs
where the texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import WORD_BREAK, ascii_lower

CONTAINMENT = 0.8
# Length of a passage in lengths of the notice: links and comment marks put other words between its own.
SPREAD = 3
# Words after a match that may still name another license, as in "License, version 3".
FOLLOWING = 2

# Phrases that name a license, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


class Template(NamedTuple):
    """A license notice, the words a match must hold, and those that neither it nor the next words may hold."""

    text: str
    names: str = ""
    others: str = ""


_OTHER_GNU = "lesser library affero"
_CC = "This work is licensed under a Creative Commons Attribution"

# Notices by label: the sentences that grant or name each license.
NOTICES = {
    "mit-notice": Template(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "isc-notice": Template(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "bsd-notice": Template(
        "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "apache-2.0": Template("Licensed under the Apache License, Version 2.0", "apache 2"),
    "ecl-2.0": Template("Licensed under the Educational Community License, Version 2.0", "educational community 2"),
    "mpl-2.0": Template(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    "gpl-2.0": Template("This work is licensed under the GNU General Public License, version 2",
                        "general public version 2", f"3 {_OTHER_GNU}"),
    "gpl-3.0": Template("This work is licensed under the GNU General Public License, version 3",
                        "general public version 3", f"2 {_OTHER_GNU}"),
    "gpl-notice": Template(
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License", "general public license", _OTHER_GNU),
    "lgpl-notice": Template(
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License", "lesser public license"),
    "agpl-notice": Template(
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License", "affero public license"),
    "cc-by": Template(f"{_CC} License", "commons attribution license",
                      "noncommercial commercial noderivatives noderivs derivatives sharealike alike"),
    "cc-by-sa": Template(f"{_CC}-ShareAlike License", "commons sharealike license", "noncommercial"),
    "cc-by-nd": Template(f"{_CC}-NoDerivatives License", "commons noderivatives license", "noncommercial"),
    "cc-by-nc": Template(f"{_CC}-NonCommercial License", "commons noncommercial license",
                         "noderivatives noderivs derivatives sharealike alike"),
    "cc-by-nc-sa": Template(f"{_CC}-NonCommercial-ShareAlike License", "commons noncommercial sharealike license"),
    "cc-by-nc-nd": Template(f"{_CC}-NonCommercial-NoDerivatives License", "commons noncommercial noderivatives license"),
    "cc-by-4.0": Template("Licensed under CC BY 4.0", "cc by 4", "nc nd sa"),
    "cc-by-sa-4.0": Template("Licensed under CC BY-SA 4.0", "cc by sa 4", "nc"),
    "cc-by-nd-4.0": Template("Licensed under CC BY-ND 4.0", "cc by nd 4", "nc"),
    "cc-by-nc-4.0": Template("Licensed under CC BY-NC 4.0", "cc by nc 4", "nd sa"),
    "cc-by-nc-sa-4.0": Template("Licensed under CC BY-NC-SA 4.0", "cc by nc sa 4"),
    "cc-by-nc-nd-4.0": Template("Licensed under CC BY-NC-ND 4.0", "cc by nc nd 4"),
}


def words(text: Column) -> Column:
    """The words of a text, in order, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """The array ``use(value)``, with ``value`` computed once however often it is used."""
    return F.flatten(F.transform(F.array(value), use))


@dataclass(frozen=True)
class Notice:
    """A notice's different words, the rarest first, how long a passage is, and the words that tell licenses apart."""

    label: str
    words: tuple[str, ...]
    passage: int
    names: tuple[str, ...] = ()
    others: tuple[str, ...] = ()

    @property
    def needed(self) -> int:
        return math.ceil(CONTAINMENT * len(self.words) - 1e-9)

    @property
    def prefix(self) -> list[str]:
        """The rarest words: a passage without any of them lacks too many."""
        return list(self.words[:len(self.words) - self.needed + 1])

    def containment(self, held: Column) -> Column:
        """Share of the notice's words among some words, or 0 where a filter rules a match out."""
        first = reduce(lambda rest, i: F.when(F.array_contains(held, self.words[i]), F.lit(i)).otherwise(rest),
                       reversed(range(len(self.prefix))), F.lit(len(self.words)))
        share = F.size(F.array_intersect(held, _strings(list(self.words)))) / len(self.words)
        possible = reduce(lambda a, b: a & b, [F.array_contains(held, name) for name in self.names],
                          (F.size(held) >= self.needed) & (len(self.words) - first >= self.needed))
        return F.when(possible, F.when(share >= CONTAINMENT - 1e-9, share)).otherwise(F.lit(0.0))

    def _shortest_match(self, passage: Column) -> Column:
        """How many words from the start of a passage hold enough of the notice, or null if all of them do not."""
        first = {word: F.nullif(F.array_position(passage, word), F.lit(0)) for word in self.words}
        enough = F.get(F.array_sort(F.array(*first.values())), F.lit(self.needed - 1))
        named = [first[name] for name in self.names]
        complete = reduce(lambda a, b: a & b, [place.isNotNull() for place in named], enough.isNotNull())
        return F.when(complete, F.greatest(enough, *named) if named else enough)

    def _matches_in(self, block: Column, at: Column) -> Column:
        """The shortest matches that start in the first half of a block (two passages from word ``at`` of a text)."""
        ends = F.transform(F.sequence(F.lit(1), F.lit(self.passage + 1)),
                           lambda i: i + self._shortest_match(F.slice(block, i, self.passage)) - 1)

        def shortest(ends: Column) -> Column:
            # A start is the last one from which the match still ends at the same word.
            found = F.filter(
                F.transform(F.slice(ends, 1, self.passage), lambda end, i: F.struct(
                    i.alias("start"), end.alias("end"), F.get(ends, i + 1).alias("next"))),
                lambda m: m["end"].isNotNull() & (m["next"].isNull() | (m["next"] > m["end"])))
            if self.others:
                others = _strings(list(self.others))
                found = F.filter(found, lambda m: ~F.arrays_overlap(
                    F.slice(block, m["start"] + 1, m["end"] - m["start"] + FOLLOWING), others))
            return F.transform(found, lambda m: F.struct(
                (at - 1 + m["start"]).cast("int").alias("start"), (at - 1 + m["end"]).cast("int").alias("end")))

        return _once(ends, shortest)

    def matches(self, text: Column) -> Column:
        """label, score, start and end of every stretch of a text (array of words) that matches the notice.

        A match is the shortest run of words around its place that holds enough; those
        that overlap count as one.  Its score is the better one of the passages that start and end with it.  Blocks of two passages overlap by one, so every passage lies
        whole in a block; only blocks that match are searched passage by passage.
        """
        starts = F.sequence(F.lit(1), F.greatest(F.size(text), F.lit(1)), F.lit(self.passage))
        blocks = F.filter(F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.slice(text, i, 2 * self.passage + FOLLOWING - 1).alias("words"))), lambda b: self.containment(b["words"]) > 0)
        found = F.flatten(F.transform(blocks, lambda b: self._matches_in(b["words"], b["at"])))

        def share(start: Column) -> Column:
            passage = F.slice(text, start + 1, self.passage)
            return F.size(F.array_intersect(passage, _strings(list(self.words)))) / len(self.words)

        def joined(found: Column) -> Column:
            first = F.filter(found, lambda m, i: (i == 0) | (m["start"] >= F.get(found, i - 1)["end"]))
            last = F.filter(found, lambda m, i: (i == F.size(found) - 1) | (F.get(found, i + 1)["start"] >= m["end"]))
            return F.zip_with(first, last, lambda a, b: F.struct(
                F.lit(self.label).alias("label"),
                F.greatest(share(a["start"]), share(F.greatest(b["end"] - self.passage, F.lit(0)))).alias("score"),
                a["start"].alias("start"), b["end"].alias("end")))

        return _once(found, joined)


def order_notices(docs: DataFrame, notices: dict[str, Template] = NOTICES) -> list[Notice]:
    """The notices with their words ordered by the number of documents that hold each."""
    folded = {label: _fold(template.text) for label, template in notices.items()}
    vocabulary = sorted({w for ws in folded.values() for w in ws})
    counted = docs.select(F.explode(F.array_intersect(words(F.col("text")), _strings(vocabulary))).alias("word"))
    times = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    return [Notice(label, tuple(sorted(set(ws), key=lambda w: (times.get(w, 0), w))), SPREAD * len(ws),
                   tuple(_fold(notices[label].names)), tuple(_fold(notices[label].others)))
            for label, ws in folded.items()]


def _fold(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def _phrase_places(words: Column, label: str, phrase: str) -> Column:
    """(start, label) of each place where the words of a phrase stand in a row."""
    parts = phrase.split()
    last = F.size(words) - len(parts)

    def stands_at(i: Column) -> Column:
        # From the last word back: it is the rarer one.
        return reduce(lambda a, b: a & b, [F.get(words, i + j) == parts[j] for j in reversed(range(len(parts)))])

    starts = F.filter(F.sequence(F.lit(0), last), stands_at)
    # The cheap tests of the whole array come first; few texts go through the search by position.
    possible = F.array_contains(words, parts[-1]) & F.array_contains(words, parts[0]) & (last >= 0)
    found = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
    return F.when(possible, found).otherwise(F.array().cast("array<struct<start:int,label:string>>"))


def find_licenses(docs: DataFrame, notices: dict[str, Template] = NOTICES) -> DataFrame:
    """Add n_words, places, notices to documents with a column text.

    places is an array of start (word position) and label, one for each place where the words
    of a phrase stand in a row; notices an array of label, score (share of the notice's words), start and
    end (word positions, end exclusive), one for each passage that matches a notice.
    A null or empty text has neither.  Columns named like the results are replaced.
    """
    ordered = order_notices(docs, notices)
    vocabulary = sorted({w for n in ordered for w in n.words})
    docs = docs.withColumn("_words", words(F.col("text")))
    # A text that lacks too many of a notice's words as a whole has no passage to search for.
    docs = docs.withColumn("_held", F.array_intersect("_words", _strings(vocabulary)))

    places = F.concat(*[_phrase_places(F.col("_words"), label, phrase) for label, phrase in PHRASES.items()])
    none = F.array().cast("array<struct<label:string,score:double,start:int,end:int>>")
    found = F.concat(*[F.when(n.containment(F.col("_held")) > 0, n.matches(F.col("_words"))).otherwise(none)
                       for n in ordered])
    return (
        docs.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("places", F.array_sort(places))
        .withColumn("notices", found)
        .drop("_words", "_held")
    )
