"""Timestamp text parsing and local-time views.

The store writes instants as UTC text, either ``YYYY-MM-DD HH:MM:SS`` or the
ISO form with ``T``; a trailing ``Z`` or ``+HH:MM``/``-HH:MM`` offset is
honoured and a bare value is UTC.  Reports are shown in UTC+8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone the dashboards report in (UTC+8, no daylight saving).
REPORT_ZONE = "Asia/Shanghai"

#: Accepted shape: date, ``T`` or blank, time, optional ``Z`` or offset.
TIMESTAMP_SHAPE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"


def parse_instant(text: Column | str) -> Column:
    """Text -> TIMESTAMP instant; blank, impossible or other text -> NULL.

    One pattern check, then fixed-position substrings (the pattern pins the
    date to characters 1-10 and the clock to 12-19), so each value costs a
    single regular-expression match.
    """
    s = F.trim(F.col(text) if isinstance(text, str) else text)
    zone = F.substring(s, 20, 6)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    normal = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8), offset)
    return F.when(
        s.rlike(TIMESTAMP_SHAPE),
        F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def to_local(instant: Column, zone: str = REPORT_ZONE) -> Column:
    """Instant -> TIMESTAMP holding the wall clock of ``zone`` (read in a UTC session)."""
    return F.from_utc_timestamp(instant, zone)


def to_local_ntz(instant: Column, zone: str = REPORT_ZONE) -> Column:
    """Instant -> TIMESTAMP_NTZ wall clock of ``zone``."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")


def utc_literal(text: str) -> Column:
    """A UTC instant given as ``YYYY-MM-DD HH:MM:SS`` text."""
    return parse_instant(F.lit(text))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (floor), as BIGINT."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
