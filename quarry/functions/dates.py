"""Date and time columns that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
_DIGITS = r"^\d+$"
LAST_MILLI = 253_402_300_799_999  # the end of the year 9999


def parse_mixed_timestamp(raw: Column | str) -> Column:
    """Parse date text of mixed forms into an absolute (UTC) timestamp.

    * only digits: epoch milliseconds, up to the year 9999;
    * ``yyyy-MM-dd``: midnight UTC of that day;
    * ``yyyy-MM-ddTHH:mm:ss[.fff]`` with ``Z``, ``+hh:mm``, ``+hhmm`` or ``+hh``: that instant;
    * anything else (blank, junk, impossible dates, zone-less times): null.

    Surrounding white space is ignored and sub-millisecond digits are cut.
    """
    c = F.btrim(F.col(raw) if isinstance(raw, str) else raw, F.lit(" \t\n\r\x0b\x0c"))
    millis = c.try_cast("bigint")
    epoch = F.when(millis <= LAST_MILLI, F.timestamp_millis(millis))
    day = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))  # validated below, session-free conversion follows
    day_utc = F.timestamp_seconds(F.unix_date(F.to_date(day)).cast("bigint") * 86400)
    # The cast reads offsets only as +hh:mm.
    full_offset = F.regexp_replace(F.regexp_replace(c, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"(:\S*[+-]\d{2})$", "$1:00")
    instant = full_offset.try_cast("timestamp")
    instant_ms = F.timestamp_millis(F.unix_millis(instant))
    return (F.when(c.rlike(_DIGITS), epoch)
             .when(c.rlike(_ISO_DATE), day_utc)
             .when(c.rlike(_ISO_DATETIME), instant_ms))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * 3600)


def utc_instant(text: str) -> Column:
    """Literal instant from ISO text read as UTC (e.g. '2024-03-10 00:00:00')."""
    d = _dt.datetime.fromisoformat(text)
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    micros = int(d.timestamp()) * 1_000_000 + d.microsecond
    return F.timestamp_micros(F.lit(micros))


def day_range(lo_day: str, hi_day: str) -> tuple[Column, Column]:
    """Half-open bounds [lo 00:00, day after hi 00:00) for inclusive date-only
    bounds in ``yyyy-MM-dd`` format: the upper date covers its whole day."""
    lo = _dt.date.fromisoformat(lo_day)
    hi = _dt.date.fromisoformat(hi_day) + _dt.timedelta(days=1)
    return utc_instant(lo.isoformat()), utc_instant(hi.isoformat())
