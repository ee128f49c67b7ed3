"""Helpers for yyyyMM integer months, the granularity at which trips are published, curated and loaded."""

from datetime import date


def first_day(month: int) -> date:
    """Return the first day of ``month``. Raises ``ValueError`` if it is not a valid yyyyMM value."""
    return date(*divmod(month, 100), 1)


def next_month(month: int) -> int:
    """Return the month after ``month``."""
    start = first_day(month)
    return month + 1 if start.month < 12 else (start.year + 1) * 100 + 1


def month_range(first: int, last: int) -> tuple[int, ...]:
    """Return all months from ``first`` to ``last``, inclusive."""
    if first_day(first) > first_day(last):
        raise ValueError(f"the first month {first} is after the last month {last}")
    months = [first]
    while months[-1] < last:
        months.append(next_month(months[-1]))
    return tuple(months)
