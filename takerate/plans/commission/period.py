"""Reporting periods that define which months a run processes."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order timestamps can only be parsed within this range.
FIRST_MONTH = "1900-01"
LAST_MONTH = "2099-12"


@dataclass(frozen=True)
class Period:
    """An inclusive range of ``yyyy-MM`` months from ``first`` to ``last``. Defaults to all months."""

    first: str = FIRST_MONTH
    last: str = LAST_MONTH

    def __post_init__(self) -> None:
        for month in (self.first, self.last):
            if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"a month is written yyyy-MM, not {month!r}")

    @classmethod
    def month(cls, month: str) -> "Period":
        """Create a period covering a single month."""
        return cls(month, month)

    @classmethod
    def before(cls, month: str) -> "Period":
        """Create a period covering all months before the given one."""
        year, month_number = map(int, month.split("-"))
        return cls(
            last=(
                f"{year - 1}-12"
                if month_number == 1
                else f"{year}-{month_number - 1:02d}"
            )
        )

    def __contains__(self, day_or_month: str) -> bool:
        """Return whether a date or month string falls within the period."""
        return self.first <= day_or_month[:7] <= self.last

    def holds(self, day: Column) -> Column:
        """Return a predicate that matches dates in the period and supports partition pruning."""
        first, last = (
            F.lit(f"{month}-01").cast("date") for month in (self.first, self.last)
        )
        return day.between(first, F.last_day(last))


@dataclass(frozen=True)
class Months:
    """A collection of ``yyyy-MM`` months, not necessarily contiguous."""

    labels: Collection[str]

    def __contains__(self, day_or_month: str) -> bool:
        """Return whether a date or month string falls within one of the months."""
        return day_or_month[:7] in self.labels


ALL_MONTHS = Period()
