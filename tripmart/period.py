"""The pickup period that a warehouse covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A range of local dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"The period must start before it ends, got {self}")

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period in the format ``2024-01-01/2024-04-01``."""
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def extended_by(self, other: Period) -> Period:
        """Return the shortest period that covers both periods."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def months(self) -> list[Period]:
        """Return every calendar month that overlaps the period, each as a full month."""
        months = []
        month_start = self.start.replace(day=1)
        while month_start < self.end:
            next_month_start = (month_start + timedelta(days=31)).replace(day=1)
            months.append(Period(month_start, next_month_start))
            month_start = next_month_start
        return months

    def holds_time(self, column: str) -> str:
        """Return a SQL predicate that checks whether a ``TIMESTAMP_NTZ`` column is within the period."""
        return f"{column} >= TIMESTAMP_NTZ'{self.start}' AND {column} < TIMESTAMP_NTZ'{self.end}'"

    def holds_date(self, column: str) -> str:
        """Return a SQL predicate that checks whether a date column is within the period."""
        return f"{column} >= DATE'{self.start}' AND {column} < DATE'{self.end}'"


DEFAULT_PERIOD = Period(date(2024, 1, 1), date(2024, 4, 1))
