"""Date and time helpers for job arguments: timestamps, days and months."""

from calendar import monthrange
from collections.abc import Collection, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, time, timezone
from zoneinfo import ZoneInfo

from skyledger.domain import LOCAL_ZONE


@dataclass(frozen=True)
class DaySpan(Collection[date]):
    """A lazy date range from `first` to `last`, inclusive."""

    first: date
    last: date

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive timestamps are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def local_date(timestamp: datetime, zone: str = LOCAL_ZONE) -> date:
    """Return the timestamp's date in the given time zone."""
    return as_utc(timestamp).astimezone(ZoneInfo(zone)).date()


def utc_days_for_local_day(local_day: date, zone: str = LOCAL_ZONE) -> set[date]:
    """Return the one or two UTC days that a local day overlaps."""
    days = set()
    for boundary in (time.min, time.max):
        # Converting `date.min` or `date.max` to UTC can overflow the supported date range.
        with suppress(OverflowError):
            days.add(
                as_utc(datetime.combine(local_day, boundary, ZoneInfo(zone))).date()
            )
    return days


def days_of_month(year: int, month: int) -> list[date]:
    """Return all days of a month, in order. A month outside 1 to 12 raises `ValueError`."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    return [date(year, month, day + 1) for day in range(monthrange(year, month)[1])]


def resolve_month_days(
    year: int | None, month: int | None, as_of: datetime | None = None
) -> list[date]:
    """Return a month's days. Year and month default to the local date at `as_of`, or today."""
    today = local_date(as_of or datetime.now(timezone.utc))
    year = today.year if year is None else year
    return days_of_month(year, today.month if month is None else month)
