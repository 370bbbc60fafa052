"""Billing periods, slices and zone suffixes.

Period bounds are parameters, so they are computed once on the driver and
enter plans as literals: Catalyst folds them and pushes the range filters
down to the scans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
_BOUND = re.compile(r"^20\d\d-\d\d-\d\d \d\d:\d\d$")


def utc(text: str) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM[:SS]' as a naive UTC datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt)


def _local_to_utc(local: datetime, tz: str) -> datetime:
    aware = local.replace(tzinfo=ZoneInfo(tz))
    return aware.astimezone(UTC).replace(tzinfo=None)


def _utc_to_local(moment: datetime, tz: str) -> datetime:
    return moment.replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def _month_start(d: datetime, months: int = 0) -> datetime:
    y, m = d.year, d.month + months
    y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
    return datetime(y, m, 1)


def parse_bound(text: str) -> datetime:
    """A period bound as the invoice command line accepts it."""
    if not _BOUND.match(text):
        raise ValueError(f"bound must be 'YYYY-MM-DD HH:MM' in years 20xx: {text!r}")
    return utc(text)


@dataclass(frozen=True)
class Period:
    """One billing period: local bounds as given and UTC bounds as queried."""

    local_since: datetime
    local_till: datetime
    from_utc: datetime
    till_utc: datetime
    explicit: bool
    tz: str

    @property
    def empty(self) -> bool:
        return self.from_utc >= self.till_utc


def billing_period(
    as_of: datetime, tz: str = "UTC", since: str | None = None, till: str | None = None
) -> Period:
    """The invoice run's period.

    ``since`` defaults to the first of the month before ``as_of`` (in ``tz``),
    ``till`` to the first of the month after ``since``.  Each local bound is
    converted to UTC and its minute is then *replaced* by 30.
    """
    local_since = parse_bound(since) if since else _month_start(_utc_to_local(as_of, tz), -1)
    local_till = parse_bound(till) if till else _month_start(local_since, 1)
    from_utc = _local_to_utc(local_since, tz).replace(minute=30, second=0)
    till_utc = _local_to_utc(local_till, tz).replace(minute=30, second=0)
    return Period(local_since, local_till, from_utc, till_utc, bool(since or till), tz)


def utc_lit(moment: datetime) -> Column:
    """A UTC time as a literal, whatever zone the driver's machine is in."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def zone_suffix(tz: str, at: datetime) -> str:
    """'UTC', or 'UTC+h' / 'UTC-h' with the zone's offset at the UTC time ``at`` in hours."""
    offset = at.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(tz)).utcoffset() or timedelta(0)
    hours = offset.total_seconds() / 3600
    if hours == 0:
        return "UTC"
    text = f"{hours:+.2f}".rstrip("0").rstrip(".")
    return f"UTC{text}"


def daily_slice_starts(since: str, till: str, tz: str = "UTC") -> list[datetime]:
    """UTC starts of the daily VDC slices of an explicit period.

    Both bounds are floored to local midnight; every local day ``d`` with
    since <= d < till becomes [d 00:30, d+1 00:30) in UTC terms.
    """
    first = parse_bound(since).replace(hour=0, minute=0)
    last = parse_bound(till).replace(hour=0, minute=0)
    starts = []
    d = first
    while d < last:
        starts.append(_local_to_utc(d, tz).replace(minute=30, second=0))
        d += timedelta(days=1)
    return starts


def daily_slice_range(since: str, till: str, tz: str = "UTC") -> tuple[datetime, datetime] | None:
    """[first slice start, last slice end) of an explicit period, None when empty."""
    starts = daily_slice_starts(since, till, tz)
    if not starts:
        return None
    last_day = parse_bound(till).replace(hour=0, minute=0)
    return starts[0], _local_to_utc(last_day, tz).replace(minute=30, second=0)


def month_start_of(moment: datetime) -> datetime:
    return _month_start(moment)


def as_date(moment: datetime) -> date:
    return moment.date()
