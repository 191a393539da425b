"""Time: calendar months and ISO-8601 run stamps.

A run stamp is an ISO-8601 text: a date alone (midnight UTC), a date and time
without offset (UTC), or a date and time with ``Z`` or an explicit offset,
which is applied.  A space may stand for ``T``; surrounding white space is
ignored.  The same grammar is implemented twice: ``resolve_run_ts`` for a
single parameter on the driver, ``run_stamp`` as a Column for a table of
requests.  Both return UTC wall-clock time without a zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.keys import trim_whitespace

# date, optional time with optional fraction, optional zone designator
_STAMP = (
    r"(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?"
)
_STAMP_RE = re.compile(r"\A" + _STAMP + r"\Z")


def _offset_minutes(zone: str | None) -> int:
    if not zone or zone == "Z":
        return 0
    sign = -1 if zone[0] == "-" else 1
    digits = zone[1:].replace(":", "")
    hours = int(digits[:2])
    minutes = int(digits[2:4]) if len(digits) > 2 else 0
    return sign * (hours * 60 + minutes)


def resolve_run_ts(text: str | None, now: _dt.datetime | None = None) -> str:
    """Resolve a run parameter to ``'YYYY-MM-DD HH:MM:SS[.ffffff]'`` in UTC.

    ``None`` means the run's own clock (``now``, default the current UTC
    time).  Text that is not such a stamp raises ``ValueError``, so a junk
    parameter fails the run before any data is read.
    """
    if text is None:
        moment = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        return moment.isoformat(sep=" ")
    m = _STAMP_RE.match(text.strip(" \t\n\x0b\f\r"))
    if not m:
        raise ValueError(f"not an ISO-8601 date or time: {text!r}")
    day, clock, zone = m.groups()
    try:
        base = _dt.datetime.fromisoformat(day + ("T" + clock if clock else ""))
    except ValueError as exc:
        raise ValueError(f"impossible date or time: {text!r}") from exc
    utc = base - _dt.timedelta(minutes=_offset_minutes(zone))
    return utc.isoformat(sep=" ")


def run_stamp(text: Column | str) -> Column:
    """Column form of ``resolve_run_ts``: UTC ``timestamp_ntz``, or null when
    the text is null, not a stamp, or names an impossible date."""
    c = trim_whitespace(F.col(text) if isinstance(text, str) else text)
    pattern = "^" + _STAMP + "$"
    ok = c.rlike(pattern)
    day = F.regexp_extract(c, pattern, 1)
    clock = F.regexp_extract(c, pattern, 2)
    zone = F.regexp_extract(c, pattern, 3)
    wall = F.concat(day, F.when(clock != "", F.concat(F.lit(" "), clock)).otherwise(F.lit("")))
    local = F.when(ok, wall).try_cast("timestamp_ntz")
    digits = F.regexp_replace(F.substring(zone, 2, 5), ":", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(0)
    mins = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(0)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (hours * 60 + mins)
    return F.timestamp_add("MINUTE", -offset, local)


def run_stamp_valid(text: Column | str) -> Column:
    """True when the text is a usable stamp, false when junk, null when null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isNotNull(), run_stamp(c).isNotNull())


def month_start(ts: Column | str = "InvoiceDate") -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")
