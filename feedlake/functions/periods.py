"""Run months: the 'YYYY-MM' label of a monthly feed run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import as_col

RUN_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def run_month(run_date: Column | str) -> Column:
    """A run date or timestamp to its 'YYYY-MM' run month."""
    return F.date_format(as_col(run_date), "yyyy-MM")


def month_range(first: str, last: str, skip_months: tuple[int, ...] = ()) -> list[str]:
    """Every 'YYYY-MM' from ``first`` to ``last`` inclusive, leaving out the given calendar months."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        if m not in skip_months:
            out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def default_run_months() -> list[str]:
    """The scheduled run months: monthly from 2022-01 to 2024-12; February has no run day."""
    return month_range("2022-01", "2024-12", skip_months=(2,))


def due_run_months(first: date, last: date, day: int = 30) -> list[str]:
    """The run months of the runs due on ``day`` of each month from ``first`` to ``last``; a month without that day has none."""
    months = month_range(f"{first:%Y-%m}", f"{last:%Y-%m}", skip_months=(2,) if day > 28 else ())
    return [month for month in months if f"{first}" <= f"{month}-{day:02d}" <= f"{last}"]
