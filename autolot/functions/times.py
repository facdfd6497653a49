"""Time expressions that do not depend on the session time zone.

Text without an offset is read as UTC by appending ``Z`` before parsing, and
instants are printed by first turning them into the wall clock of the wanted
zone, so the same job gives the same text on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL-style text: date, space, time, optional fraction of up to six digits.
SQL_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# ISO 8601 with T, optional fraction and a Z or a +hh:mm / -hh:mm offset.
ISO_TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_text(c: Column | str) -> Column:
    """SQL text read as UTC, or ISO text with Z or an offset; anything else is null."""
    text = _col(c)
    # ISO fractions beyond microseconds are cut to six digits before parsing.
    iso = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return (
        F.when(
            text.rlike(SQL_TIME_RE),
            F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")),
        )
        .when(
            text.rlike(ISO_TIME_RE),
            F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        )
    )


def wall_clock(ts: Column | str, zone: str) -> Column:
    """The local date-time of an instant in ``zone``, as a zone-less timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def iso_millis(ts: Column | str) -> Column:
    """ISO text in UTC cut to milliseconds with a Z, e.g. 2025-01-02T03:04:05.678Z."""
    return F.date_format(wall_clock(ts, "UTC"), ISO_MILLIS_FORMAT)


def utc_date_text(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def parse_day_text(c: Column | str) -> Column:
    """A date given as YYYY-MM-DD, YYYYMMDD or YYYY/MM/DD; anything else is null."""
    text = _col(c)
    return (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
        .when(text.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(text, "yyyy/MM/dd"))
    )
