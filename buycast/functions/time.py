"""Date and time helpers. Times are ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


def to_datetime(day: date) -> datetime:
    """Convert a date to a datetime at midnight; return a datetime unchanged."""
    return day if isinstance(day, datetime) else datetime.combine(day, time.min)


def date_range(first: date, last: date, step: int = 1) -> tuple[date, ...]:
    """Return dates from ``first`` to ``last`` inclusive, ``step`` days apart."""
    return tuple(
        first + timedelta(days=n) for n in range(0, (last - first).days + 1, step)
    )


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: date) -> str:
    return f"TIMESTAMP_NTZ '{to_datetime(timestamp)}'"


def cutoff_predicate(*cutoffs: date) -> str:
    """Return a SQL predicate matching rows with the given cutoffs."""
    return f"cutoff IN ({', '.join(map(date_literal, cutoffs))})"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the elapsed hours, truncated to an integer.

    ``timestampdiff`` would convert to the session time zone and lose an hour across a DST gap.
    """
    return f"(({end} - {start}) DIV INTERVAL 1 HOUR)"


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. Dates are interpreted as midnight."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", to_datetime(self.start))
        object.__setattr__(self, "end", to_datetime(self.end))

    @classmethod
    def days_before(cls, end: date, days: int) -> Period:
        return cls(end - timedelta(days=days), end)

    @classmethod
    def days_from(cls, start: date, days: int) -> Period:
        return cls(start, start + timedelta(days=days))

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that contains all the given periods."""
        periods = list(periods)
        return cls(min(p.start for p in periods), max(p.end for p in periods))

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta(microseconds=1)).date()

    def holds(self, column: str = "action_time") -> str:
        """Return a range predicate on a timestamp column that supports Parquet pushdown."""
        return f"({column} >= {timestamp_literal(self.start)} AND {column} < {timestamp_literal(self.end)})"
