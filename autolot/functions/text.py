"""Text expressions: Unicode trimming, blanks, digits, masking and escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return, NEL and every
# space or line/paragraph separator (this covers the no-break space).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Label shown when an employee name is blank.
BLANK_NAME_LABEL = "담당자"
# Mask mark appended after the first character of a name.
MASK_MARK = "○"


def trim_all(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when it is null or empty after trimming."""
    return F.nullif(trim_all(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    return blank_to_null(c).isNull()


def trimmed_text(c: Column | str) -> Column:
    """Trimmed text with null read as empty: the form in which snapshot fields compare."""
    return F.coalesce(trim_all(c), F.lit(""))


def digits_to_long(c: Column | str) -> Column:
    """The digits of a display text as a number; null when it holds no digit."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.regexp_replace(col, r"[^0-9]", ""), F.lit("")).try_cast("bigint")


def mask_name(c: Column | str) -> Column:
    """Keep the first code point and add one or two marks; a blank name gets the label."""
    name = trim_all(c)
    marks = F.least(F.greatest(F.char_length(name) - 1, F.lit(1)), F.lit(2))
    return F.when(F.coalesce(name, F.lit("")) == "", F.lit(BLANK_NAME_LABEL)).otherwise(
        F.concat(F.substring(name, 1, 1), F.repeat(F.lit(MASK_MARK), marks))
    )


def html_escape(c: Column | str) -> Column:
    """Escape the five HTML-special characters; the ampersand goes first."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def literal_contains(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; % and _ are ordinary characters."""
    return F.lower(haystack).contains(F.lit(needle.lower()))
