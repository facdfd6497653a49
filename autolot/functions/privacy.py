"""Privacy expressions: keyed pseudonyms and redaction of error messages.

The pseudonym is HMAC-SHA-256 (RFC 2104) written as two nested ``sha2`` calls
over binary concatenations.  The key-derived pads reach the plan as values of
a one-row table read through a scalar subquery, never as literals, so the
secret does not show in ``explain`` output or in the event log.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import trim_all

MIN_SECRET_LENGTH = 32
_BLOCK = 64  # SHA-256 block size in bytes

# Default hash domain label of dealer pseudonyms.
DEALER_DOMAIN = "dealer"

# Replacement tokens and fallback text of redacted messages.
REDACTED = "[REDACTED]"
REDACTED_DB_URI = "[REDACTED_DB_URI]"
REDACTED_API_KEY = "[REDACTED_API_KEY]"
REDACTED_ENDPOINT = "[REDACTED_ENDPOINT]"
REDACTED_HOST = "[REDACTED_HOST]"
UNKNOWN_ERROR = "알 수 없는 오류"
MAX_MESSAGE_CHARS = 500
# Prefix of issued API keys.
API_KEY_PREFIX = "ak_live_"


def check_secret(secret: str) -> str:
    if secret is None or len(secret) < MIN_SECRET_LENGTH:
        raise ValueError(f"the pseudonym secret must have at least {MIN_SECRET_LENGTH} characters")
    return secret


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = check_secret(secret).encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


class Pseudonymizer:
    """Keyed pseudonyms for one secret and domain label.

    ``code(col)`` gives ``DLR-`` and the first 10 hex digits of
    HMAC-SHA-256(secret, domain || NUL || value).  Equal values get equal codes
    in every table; another secret gives other codes.
    """

    def __init__(self, spark: SparkSession, secret: str, domain: str = DEALER_DOMAIN, prefix: str = "DLR-"):
        inner, outer = _pads(secret)
        pads = spark.createDataFrame([(bytearray(inner), bytearray(outer))], "inner_pad binary, outer_pad binary")
        self._inner = pads.select("inner_pad").scalar()
        self._outer = pads.select("outer_pad").scalar()
        self.domain = domain
        self.prefix = prefix

    def digest_hex(self, value: Column) -> Column:
        message = F.concat(
            F.lit(self.domain).cast("binary"), F.unhex(F.lit("00")), value.cast("binary")
        )
        inner = F.unhex(F.sha2(F.concat(self._inner, message), 256))
        return F.sha2(F.concat(self._outer, inner), 256)

    def code(self, value: Column | str, digits: int = 10) -> Column:
        col = F.col(value) if isinstance(value, str) else value
        return F.concat(F.lit(self.prefix), F.substring(self.digest_hex(col), 1, digits))


# White space as JavaScript-style text processing sees it (used by the redaction
# rules so that "up to white space" means the same everywhere).
JS_SPACE = r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
JS_NON_SPACE = JS_SPACE.replace("[", "[^", 1)
# ASCII word characters: the edges of an IPv4 endpoint must not touch one.
_NOT_WORD_BEFORE = r"(?<![A-Za-z0-9_])"
_NOT_WORD_AFTER = r"(?![A-Za-z0-9_])"


def redact_message(message: Column | str, secrets: list[str] | None = None, key_prefix: str = API_KEY_PREFIX) -> Column:
    """Remove secrets, credentials, endpoints and hosts from an error message.

    Steps, in order: known secrets of four or more characters (longest first);
    database URIs; API keys with the given prefix; values of password-like
    parameters; IPv4 endpoints; hosts after ``getaddrinfo``; endpoints after
    connection errors.  Then runs of CR, LF and NUL become a space, white space
    collapses, the text is trimmed, an empty text becomes a fixed label and the
    result is cut to 500 characters.
    """
    out = F.col(message) if isinstance(message, str) else message
    for secret in sorted({s for s in (secrets or []) if s and len(s) >= 4}, key=len, reverse=True):
        out = F.replace(out, F.lit(secret), F.lit(REDACTED))
    prefix = "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in key_prefix)
    rules = [
        (r"(?i)(?:mongodb(?:\+srv)?|mysql)://" + JS_NON_SPACE + "+", REDACTED_DB_URI),
        (prefix + r"[A-Za-z0-9_-]+", REDACTED_API_KEY),
        (r"(?i)((?:password|passwd|pwd|token|secret)=)[^&" + JS_SPACE[1:-1] + "]+", "$1" + REDACTED),
        (_NOT_WORD_BEFORE + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?" + _NOT_WORD_AFTER, REDACTED_ENDPOINT),
        (r"(?i)(getaddrinfo" + JS_SPACE + "+" + JS_NON_SPACE + "+" + JS_SPACE + r"+)[A-Za-z0-9.-]+", "$1" + REDACTED_HOST),
        (r"(?i)((?:ECONNREFUSED|ECONNRESET|ETIMEDOUT)" + JS_SPACE + r"+)[A-Za-z0-9.-]+(?::[0-9]+)?", "$1" + REDACTED_ENDPOINT),
        (r"[\r\n\x{00}]+", " "),
        (JS_SPACE + "+", " "),
    ]
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    out = F.regexp_replace(out, "^" + JS_SPACE + "+|" + JS_SPACE + "+$", "")
    out = F.when(out == "", F.lit(UNKNOWN_ERROR)).otherwise(out)
    return F.substring(out, 1, MAX_MESSAGE_CHARS)
