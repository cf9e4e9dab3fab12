"""The reporting period and forecast versions of a month-end close."""

import re
from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from closebook.functions.periods import WorkingCalendar, derive_working_calendar

FORECAST_LABEL = re.compile(r"RoFo\(([0-9]{3})\.([0-9]{4})\)")


def format_forecast_label(year: int, month: int) -> str:
    """The name of the rolling forecast issued in a month, such as ``RoFo(004.2024)``."""
    return f"RoFo({month:03d}.{year})"


@dataclass(frozen=True)
class ReportingContext:
    """The reporting period, the forecast reported against and the forecast being prepared."""

    year: int
    month: int
    quarter: int
    active_forecast: str
    working_forecast: str

    def __post_init__(self) -> None:
        if not (1 <= self.month <= 12 and 1 <= self.quarter <= 4):
            raise ValueError(
                f"no such period: month {self.month}, quarter {self.quarter}"
            )
        for label in (self.active_forecast, self.working_forecast):
            if not FORECAST_LABEL.fullmatch(label):
                raise ValueError(
                    f"a forecast is named like RoFo(004.2024), not {label!r}"
                )

    @classmethod
    def for_month(cls, year: int, month: int) -> "ReportingContext":
        """Build the default context for a month.

        The active forecast is the quarter's first, and the working forecast is next month's.
        """
        quarter = (month + 2) // 3
        active_forecast = format_forecast_label(year, 3 * quarter - 2)
        working_forecast = format_forecast_label(year + month // 12, month % 12 + 1)
        return cls(year, month, quarter, active_forecast, working_forecast)

    def __str__(self) -> str:
        period = f"{self.year}-{self.month:02d} Q{self.quarter}"
        return f"{period} {self.active_forecast} {self.working_forecast}"

    @property
    def month_end(self) -> date:
        """The last day of the reporting month."""
        return date(self.year, self.month, monthrange(self.year, self.month)[1])

    @property
    def active_forecast_issue(self) -> tuple[int, int]:
        """The year and month in which the active forecast was issued."""
        month, year = FORECAST_LABEL.fullmatch(self.active_forecast).groups()
        return int(year), int(month)

    @property
    def calendar(self) -> WorkingCalendar:
        """The derived periods, as expressions that Spark folds into constants."""
        return derive_working_calendar(
            F.lit(self.year), F.lit(self.month), F.lit(self.quarter)
        )


# The current close, which jobs use unless they are given another context.
CURRENT_CLOSE = ReportingContext.for_month(2024, 5)
