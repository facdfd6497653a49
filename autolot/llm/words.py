"""Words of a text: runs of letters and digits, with A-Z in lower case.

Every character outside ASCII counts as a letter, so both forms below work on
any language: ``words_of`` inside Python tasks and ``ascii_lower`` with
``WORD_BREAK`` in column expressions give the same words.
"""

from __future__ import annotations

import string

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java and Python pattern of what stands between words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Different words that a Python worker remembers; a machine runs several workers, and words never run out.
MEMO_WORDS = 200_000

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(_FOLD).split()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class WordCodes(dict):
    """64-bit codes of words, remembered while a task runs; forgets them all when it has grown to ``limit``."""

    def __init__(self, limit: int = MEMO_WORDS):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code
