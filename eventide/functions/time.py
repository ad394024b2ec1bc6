"""Time expressions: strict ISO-8601 parsing and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date and time, an optional 1-6 digit fraction and an optional zone.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
# Rewrites a match to "yyyy-MM-dd HH:mm:ss.ffffff000000|zone": the fraction is
# padded so its first six digits are the microseconds, the zone follows "|".
_FIXED_LAYOUT = "$1 $2.$3000000|$4"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(ts: Column | str) -> Column:
    """ISO-8601 text to an instant, exact to the microsecond, or null.

    Only ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS``, an optional fraction
    of 1 to 6 digits and an optional zone (``Z``, ``+HH:MM``, ``-HH:MM``) is
    read; text without a zone is UTC. Anything else (a bare time, a number,
    junk, an impossible calendar date) gives null instead of the lenient
    guesses of a plain cast. One regular-expression pass rewrites the text to
    a fixed layout, which a strict pattern then reads, so the result does not
    depend on the session time zone.
    """
    t = _col(ts)
    fixed = F.regexp_replace(t, ISO_DATETIME, _FIXED_LAYOUT)
    zone = F.substring_index(fixed, "|", -1)
    text = F.concat(F.substring(fixed, 1, 26), F.when(zone == "", F.lit("Z")).otherwise(zone))
    # Only a rewritten (matching) text contains the separator; others give null.
    return F.when(fixed != t, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
