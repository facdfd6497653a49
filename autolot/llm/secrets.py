"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

A long run of base64 or hex is only a candidate.  It is reported once it has
been decoded and parsed to the end: a key as nested ASN.1 values whose lengths
fill each other, an OpenSSH key by its length-prefixed fields, a signed token
by its JSON header.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns whose matches are reported as they are, with the shortest length that counts.
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Candidates for decoding.  In base64 every key starts with M, or b for OpenSSH, also right after an escaped line break.
_KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}+")
# A key may run over lines, as in PEM blocks: indented ones as in YAML, or with escaped breaks as in JSON.
_KEY_LINE = re.compile(r"(?:(?:[ \t]*+(?:\r?\n|\\+[nr]))++[ \t]*+)?([A-Za-z0-9+/]++)")
_HEX_ANY_CASE = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]*+)")

KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

_SEQUENCE, _INTEGER, _OCTETS, _OID = 0x30, 0x02, 0x04, 0x06
# Names of password-based encryption, as ASN.1 object identifiers begin: PKCS #5 and PKCS #12.
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
# No key has more values side by side: an RSA key of several primes has ten.
_MOST_FIELDS = 10
_OPENSSH = b"openssh-key-v1\x00"

# Reads some bytes at a place; fewer come back at the end of the data.
Reader = Callable[[int, int], bytes]


def asn1_value(read: Reader, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the content of the value at a place, or None."""
    head = read(at, 6)
    if len(head) < 2:
        return None
    tag, length, start = head[0], head[1], at + 2
    if length & 0x80:
        n = length & 0x7F
        if not 1 <= n <= 4 or len(head) < 2 + n:
            return None
        length, start = int.from_bytes(head[2:2 + n], "big"), start + n
    return tag, start, start + length


def asn1_fields(read: Reader, start: int, end: int) -> list[tuple[int, int, int]]:
    """The values that fill a range exactly, or none."""
    fields: list[tuple[int, int, int]] = []
    while start < end:
        value = asn1_value(read, start)
        if value is None or value[2] > end or len(fields) == _MOST_FIELDS:
            return []
        fields.append(value)
        start = value[2]
    return fields


def key_size(read: Reader, available: int) -> int:
    """Bytes of the private key at the start of the data, or 0 without one.

    Known are RSA, DSA and EC keys, keys wrapped with their algorithm, also encrypted ones, and OpenSSH keys.
    Only the heads of nested values are read, so a false head costs little whatever length it claims.
    """
    if read(0, len(_OPENSSH)) == _OPENSSH:
        return _openssh_size(read, available)
    outer = asn1_value(read, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] > available:
        return 0
    fields = asn1_fields(read, outer[1], outer[2])
    tags = [tag for tag, _, _ in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        found = _algorithm(read, fields[0]).startswith(_ENCRYPTIONS)
    elif tags[:1] != [_INTEGER] or fields[0][2] - fields[0][1] != 1:
        found = False
    elif tags[1:3] == [_SEQUENCE, _OCTETS]:
        found = bool(_algorithm(read, fields[1]))
    else:
        found = tags in ([_INTEGER] * 9, [_INTEGER] * 6) or tags[1:2] == [_OCTETS] and read(fields[0][1], 1) == b"\x01"
    return outer[2] if found else 0


def _algorithm(read: Reader, value: tuple[int, int, int]) -> bytes:
    """The beginning of the object identifier that names an algorithm, or nothing."""
    fields = asn1_fields(read, value[1], value[2])
    return read(fields[0][1], min(fields[0][2] - fields[0][1], 16)) if fields and fields[0][0] == _OID else b""


def _openssh_size(read: Reader, available: int) -> int:
    def after(at: int) -> int:
        return at + 4 + int.from_bytes(read(at, 4), "big")

    at = after(after(after(len(_OPENSSH))))  # cipher, key derivation and its options
    keys, at = int.from_bytes(read(at, 4), "big"), at + 4
    if not keys:
        return 0
    while keys >= 0 and at + 4 <= available:  # the public keys, then the private ones together
        keys, at = keys - 1, after(at)
    return at if keys < 0 and at <= available else 0


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token is a JSON object that names a signature algorithm."""
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _is_hex_key(text: str) -> bool:
    data = bytes.fromhex(text[:len(text) // 2 * 2])
    return key_size(lambda at, n: data[at:at + n], len(data)) == len(data)


class _KeyLines:
    """Lines of base64 that follow each other from a place in a text, joined once for all keys that may start in them."""

    def __init__(self, text: str, start: int):
        self.starts, self.offsets, lines, length, end = [], [], [], 0, start
        while line := _KEY_LINE.match(text, end):
            self.starts.append(line.start(1))
            self.offsets.append(length)
            lines.append(line[1])
            length, end = length + len(line[1]), line.end()
        self.packed, self.end = "".join(lines), end
        self.offsets.append(length)

    def key_end(self, start: int) -> int | None:
        """Where the private key that starts at a place of the text ends, or None if there is none.

        The key takes as many lines as its own lengths ask for, and has to fill them.
        """
        first = start - self.starts[(line := bisect_right(self.starts, start) - 1)] + self.offsets[line]

        def read(at: int, n: int) -> bytes:
            begin = first + at // 3 * 4
            part = self.packed[begin:begin + (at % 3 + n + 2) // 3 * 4]
            part = part[:len(part) - (len(part) % 4 == 1)]  # a last single character holds no whole byte
            return base64.b64decode(part + "=" * (-len(part) % 4))[at % 3:at % 3 + n]

        size = key_size(read, (len(self.packed) - first) * 3 // 4)
        last = first + (size * 4 + 2) // 3
        line = bisect_left(self.offsets, last)
        if not size or self.offsets[line] != last:
            return None
        return self.starts[line - 1] + last - self.offsets[line - 1]


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the private keys in base64."""
    at, lines = 0, None
    while found := _KEY_START.search(text, at):
        if lines is None or found.start() >= lines.end:
            lines = _KeyLines(text, found.start())
        end = lines.key_end(found.start())
        if end is not None:
            end += len(text[end:end + 2]) - len(text[end:end + 2].lstrip("="))
            yield found.start(), end
        at = end or found.end()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then in the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("private_key", *span) for span in _encoded_keys(text)]
    found += [("private_key", *m.span()) for m in _HEX_ANY_CASE.finditer(text) if _is_hex_key(m[0])]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[1])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column: array of kind, start and end (characters, end exclusive).

    A null or empty text has none.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "")] for t in texts],
                            dtype=object)

    return scan(text)
