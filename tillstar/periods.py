"""Date ranges and the default business dates for reports."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end on {self.last}, before its start {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month_before(cls, as_of_date: date) -> "Period":
        """Return the full calendar month before the one containing `as_of_date`."""
        end_date = as_of_date.replace(day=1) - timedelta(days=1)
        return cls(end_date.replace(day=1), end_date)

    @classmethod
    def days_before(cls, as_of_date: date, num_days: int) -> "Period":
        """Return the period of `num_days` days ending the day before `as_of_date`."""
        return cls(
            as_of_date - timedelta(days=num_days), as_of_date - timedelta(days=1)
        )

    @classmethod
    def days_from(cls, start_date: date, num_days: int) -> "Period":
        """Return the period of `num_days` days beginning on `start_date`."""
        return cls(start_date, start_date + timedelta(days=num_days - 1))

    @classmethod
    def year_until(cls, as_of_date: date) -> "Period":
        """Return the year-to-date period ending the day before `as_of_date`."""
        end_date = as_of_date - timedelta(days=1)
        return cls(date(end_date.year, 1, 1), end_date)


REPORTING_YEAR = Period.year(2026)
RUN_DATE = date(2026, 12, 1)
